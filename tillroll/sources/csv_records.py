"""Finds the records of CSV files whose fields hold line breaks, many tasks to a file.

Spark splits a file at line breaks, and a line doesn't tell whether it begins inside a
quoted field.  The number of quotes before it does: the field is open if that is odd.
So only lines with an odd number of quotes matter.  Each task numbers them as it reads, and a
sum over the splits before, one row each, settles where a split's first line stands.  Most
records are single lines, spread evenly over the tasks that parse them; only the lines of
longer ones are brought together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def csv_records(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """The records of all files at ``path``, without headers and empty lines.

    Returns ``record``, its text, and ``file``, ``start`` and ``row`` of its first line: the
    file's path, the start of its split, and a number that grows within the split.
    A quote that nothing closes opens a field that runs on to the next quote.
    """
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"')))
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("row"), F.spark_partition_id().alias("task"),
        (quotes % 2).alias("odd"), "value")

    # A task may read several splits, so what it has counted before a split is taken off.
    in_file = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    in_task = Window.partitionBy("task").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file", "start", "task").agg(
        F.sum("odd").alias("n"), F.min("row").alias("first")).select(
        "file", "start", "first", (F.coalesce(F.sum("n").over(in_file), F.lit(0))
                                   - F.coalesce(F.sum("n").over(in_task), F.lit(0))).alias("more"))

    # Both reads must cut the files alike, so the lines are read at once, not after the sums.
    counted = lines.withColumn("before", _sum_before("odd")).repartition("row")

    # Of the lines with an odd number of quotes, every other one opens a field and the next closes it.
    text = F.col("value")
    if encoding.upper() != "UTF-8":
        text = F.decode(text.cast("binary"), encoding)
    placed = counted.join(F.broadcast(splits), ["file", "start"]).select(
        "file", "start", "row",
        ((F.col("before") + F.col("more")) * 2 + F.col("odd")).alias("state"),
        ((F.col("start") == 0) & (F.col("row") == F.col("first"))).alias("header"), text.alias("line"))
    single = F.col("state") % 4 == 0  # outside a field, and opening none
    whole = placed.where(single).select("file", "start", "row", "header", F.col("line").alias("record"))
    parts = F.array_sort(F.collect_list(F.struct("start", "row", "line")))
    joined = placed.where(~single).groupBy("file", F.shiftright("state", 2).alias("field")).agg(
        parts.alias("parts"), F.bool_or("header").alias("header")).select(
        "file", F.col("parts")[0]["start"].alias("start"), F.col("parts")[0]["row"].alias("row"),
        "header", F.array_join(F.col("parts.line"), "\n").alias("record"))
    record = F.when(F.col("header"), "").when(
        F.contains("record", F.lit("\r")), F.regexp_replace("record", "\r$", "")).otherwise(F.col("record"))
    return whole.union(joined).select(record.alias("record"), "file", "start", "row").where("record != ''")


def _sum_before(column: str) -> Column:
    """The sum of ``column`` over all earlier rows of the same task, in the order they are read."""

    @F.arrow_udf("bigint")
    def sum_before(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        total = 0
        for batch in batches:
            values = batch.to_numpy(zero_copy_only=False).astype(np.int64)
            sums = total + np.cumsum(values)
            yield pa.array(sums - values)
            total = int(sums[-1]) if len(sums) else total

    return sum_before.asNondeterministic()(column)
