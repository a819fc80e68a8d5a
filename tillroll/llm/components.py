"""Connected components of links, by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.tables import ensure_checkpoint_dir

TASK_LINKS = 1 << 19
"""Links that one task handles, about.  Few links in many tasks would mostly write empty files."""


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches; columns ``node`` and ``component``.

    ``links`` has two columns of node ids; order, repeats and loops don't matter.
    Each round hangs all neighbours of a node on the smallest of them, first the
    larger neighbours, then the smaller ones, until every node hangs on the
    smallest of its component.  The number of rounds grows with the logarithm
    of the longest path.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct().checkpoint()
    tasks = links.count() // TASK_LINKS + 1
    links, before = links.coalesce(tasks), None
    while True:
        both = links.union(links.select("component", "node")).coalesce(tasks)
        lowest = both.groupBy("node").agg(
            F.least("node", F.min("component")).alias("lowest")).coalesce(tasks)
        larger = both.where("component > node").join(lowest, "node").select(
            F.col("component").alias("node"), F.col("lowest").alias("component"))
        larger = larger.where("node != component").coalesce(tasks).distinct().coalesce(tasks)
        lowest = larger.groupBy("node").agg(F.min("component").alias("lowest")).coalesce(tasks)
        smaller = larger.join(lowest, "node")
        links = smaller.select("node", F.col("lowest").alias("component")).union(
            smaller.where("component != lowest").select("component", "lowest")
        ).coalesce(tasks).distinct().coalesce(tasks).checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast(
            "decimal(38,0)"))).first()
        if state == before:
            return links
        before = state
