"""Sorting, top-k and ranking that never funnel a growing input into one task.

A window with no ``PARTITION BY`` sends every row to a single task.  The
helpers here avoid that:

* with a limit, the top ``k`` rows are taken first (a distributed top-k), and
  ranks are computed over those ``k`` rows only; every row that outranks a
  kept row is itself kept, so the ranks are exact;
* without a limit, :func:`global_rank` ranks distinct values through a value
  histogram split into range buckets, then joins the ranks back; with
  ``partition_by`` it ranks within groups the same way, so a large group is
  spread over all buckets;
* :func:`running_sum` sums earlier rows of each group through buckets of the
  order column, for the same reason.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.tables import ensure_checkpoint_dir


def sort_rows(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Total order on the keys (a range-partitioned sort)."""
    return df.orderBy(*keys)


def top_k(df: DataFrame, keys: Sequence[Column | str], k: int) -> DataFrame:
    """At most ``k`` rows in key order; add tie-breakers to ``keys`` for a stable cut."""
    return df.orderBy(*keys).limit(k)


def rank_top_k(
    df: DataFrame,
    order: Sequence[Column],
    k: int,
    tiebreak: Sequence[Column] = (),
    rank_col: str | None = "rank",
    dense_col: str | None = None,
    number_col: str | None = None,
) -> DataFrame:
    """The ``k`` best rows by ``order`` with their rank among all rows.

    ``rank`` is 1 plus the number of rows strictly ahead; ``dense_rank`` counts
    distinct values ahead; ``number`` is a row number that uses the
    tie-breakers.  The window runs over ``k`` rows only.
    """
    kept = df.orderBy(*order, *tiebreak).limit(k)
    w = Window.orderBy(*order)
    out = kept
    if rank_col:
        out = out.withColumn(rank_col, F.rank().over(w))
    if dense_col:
        out = out.withColumn(dense_col, F.dense_rank().over(w))
    if number_col:
        out = out.withColumn(number_col, F.row_number().over(Window.orderBy(*order, *tiebreak)))
    return out


def _cut_points(values: DataFrame, col: str, buckets: int) -> list[float]:
    """Approximate quantiles of the distinct values, used as bucket boundaries."""
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    cuts = values.approxQuantile(col, probs, 1.0 / (4 * buckets))
    return sorted({float(c) for c in cuts if math.isfinite(c)})


def global_rank(
    df: DataFrame,
    value: str,
    *,
    partition_by: Sequence[str] = (),
    descending: bool = True,
    nulls_last: bool = True,
    rank_col: str | None = "rank",
    dense_col: str | None = None,
    buckets: int | None = None,
    materialize: bool = True,
) -> DataFrame:
    """Add SQL ``rank``/``dense_rank`` by a numeric value, over all rows or per group.

    1. A histogram of distinct (group, value) pairs with their row counts is
       built by an aggregate (map-side combined, so a value held by many rows
       costs one row per task).
    2. Values are split into range buckets at approximate quantiles; ranks
       inside each (group, bucket) come from a window over that cell, and the
       cell offsets from a prefix sum over the buckets of the group.
    3. The value-to-rank map is joined back to the rows.

    A group holding a large share of the rows is spread over all buckets, so
    no task receives a whole group or all rows.  Without ``partition_by`` the
    offsets table holds one row per bucket and is broadcast.

    Finding the bucket boundaries is a separate job, so with ``materialize``
    the rows are first written to the cluster's checkpoint folder; the
    boundaries and the final join then read that copy instead of recomputing
    ``df`` from its sources.
    """
    spark = df.sparkSession
    if materialize:
        ensure_checkpoint_dir(spark)
        df = df.checkpoint(eager=True)
    if buckets is None:
        buckets = max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    groups = list(partition_by)
    # All group columns travel as one struct key, which is never NULL itself, so
    # a group whose key values are NULL still matches in every join below.
    keys = ["_g"]
    base = df.withColumn("_g", F.struct(*groups) if groups else F.lit(0))
    v = F.col(value)
    hist = base.groupBy(*keys, v.alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    present = hist.where(F.col("_v").isNotNull())
    cuts = _cut_points(present, "_v", buckets)
    if cuts:
        splits = [float("-inf"), *cuts, float("inf")]
        bucketed = Bucketizer(
            splits=splits, inputCol="_vd", outputCol="_b", handleInvalid="keep"
        ).transform(present.withColumn("_vd", F.col("_v").cast("double"))).drop("_vd")
    else:
        bucketed = present.withColumn("_b", F.lit(0.0))
    # Bucket order follows the ranking direction: bucket index grows as rank grows.
    border = F.col("_b").desc() if descending else F.col("_b").asc()
    vorder = F.col("_v").desc() if descending else F.col("_v").asc()
    in_cell = Window.partitionBy(*keys, "_b").orderBy(vorder)
    ahead = in_cell.rowsBetween(Window.unboundedPreceding, -1)
    local = (
        bucketed.withColumn("_rows_ahead", F.coalesce(F.sum("_n").over(ahead), F.lit(0)))
        .withColumn("_vals_ahead", F.row_number().over(in_cell) - 1)
    )
    per_cell = bucketed.groupBy(*keys, "_b").agg(
        F.sum("_n").alias("_bn"), F.count(F.lit(1)).alias("_bv")
    )
    # At most one row per bucket within a group: the prefix sum stays small per task.
    prior = Window.partitionBy(*keys).orderBy(border).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_cell.select(
        *keys, "_b",
        F.coalesce(F.sum("_bn").over(prior), F.lit(0)).alias("_row_off"),
        F.coalesce(F.sum("_bv").over(prior), F.lit(0)).alias("_val_off"),
    )
    # Without groups the offsets have one row per bucket, a proven bound.
    ranks = local.join(offsets if groups else F.broadcast(offsets), [*keys, "_b"]).select(
        *keys, "_v",
        (F.col("_row_off") + F.col("_rows_ahead") + 1).alias("_rank"),
        (F.col("_val_off") + F.col("_vals_ahead") + 1).alias("_dense"),
    )
    # NULL values rank after (or before) every present value of their group.
    per_group = hist.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(F.col("_v").isNotNull(), F.col("_n"))), F.lit(0)).alias("_pn"),
        F.count(F.col("_v")).alias("_pv"),
        F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_n"))), F.lit(0)).alias("_nn"),
    )
    if groups:
        def with_group_totals(frame: DataFrame) -> DataFrame:
            return frame.join(per_group, keys)
    else:
        # A single group: its totals are scalar subqueries, not a join on a constant.
        def with_group_totals(frame: DataFrame) -> DataFrame:
            totals = {c: per_group.select(c).scalar() for c in ("_pn", "_pv", "_nn")}
            return frame.withColumns(totals)
    nulls = with_group_totals(hist.where(F.col("_v").isNull())).select(
        *keys, "_v",
        (F.lit(1) + (F.col("_pn") if nulls_last else F.lit(0))).alias("_rank"),
        (F.lit(1) + (F.col("_pv") if nulls_last else F.lit(0))).alias("_dense"),
    )
    if not nulls_last:
        ranks = with_group_totals(ranks).select(
            *keys, "_v", (F.col("_rank") + F.col("_nn")).alias("_rank"),
            (F.col("_dense") + F.when(F.col("_nn") > 0, 1).otherwise(0)).alias("_dense"),
        )
    # The group key is renamed so the join back names each side's columns apart.
    all_ranks = ranks.unionByName(nulls).select(
        F.col("_g").alias("_gk"), "_v", "_rank", "_dense")
    joined = base.join(
        all_ranks,
        [F.col("_g") == F.col("_gk"), F.col(value).eqNullSafe(F.col("_v"))],
        "inner",
    ).select(*df.columns, "_rank", "_dense")
    if rank_col:
        joined = joined.withColumn(rank_col, F.col("_rank").cast("int"))
    if dense_col:
        joined = joined.withColumn(dense_col, F.col("_dense").cast("int"))
    return joined.drop("_rank", "_dense")


def order_cuts(df: DataFrame, col: str, buckets: int | None = None) -> list[float]:
    """Approximate quantiles of ``col``, for splitting an ordering into range buckets."""
    if buckets is None:
        buckets = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))
    return _cut_points(df.where(F.col(col).isNotNull()), col, buckets)


def running_sum(
    df: DataFrame,
    partition_by: Sequence[str],
    order_col: str,
    value_col: str,
    out_col: str,
    cuts: Sequence[float] = (),
) -> DataFrame:
    """Add the sum of ``value_col`` over the earlier rows of each group, by ``order_col``.

    "Earlier" means strictly smaller ``order_col``; order values are expected to
    be unique within a group.  Rows are cut into range buckets of the order
    column at ``cuts`` (see :func:`order_cuts`): sums inside a (group, bucket)
    cell come from a window over that cell, and sums of earlier cells from a
    prefix over at most one row per bucket of the group.  A group holding many
    rows is thus spread over all buckets instead of one task.  Without cuts the
    input is taken to be small (the caller sizes the buckets from its row
    count) and a plain window per group is used.
    """
    keys = list(partition_by)
    if not cuts:
        # One bucket: the caller bounded the input, so a window per group suffices.
        earlier_rows = Window.partitionBy(*keys).orderBy(order_col).rowsBetween(
            Window.unboundedPreceding, -1)
        return df.withColumn(out_col, F.coalesce(F.sum(value_col).over(earlier_rows), F.lit(0)))
    splits = [float("-inf"), *sorted(cuts), float("inf")]
    bucketed = Bucketizer(
        splits=splits, inputCol="_od", outputCol="_rb", handleInvalid="keep"
    ).transform(df.withColumn("_od", F.col(order_col).cast("double"))).drop("_od")
    cell = Window.partitionBy(*keys, "_rb").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1)
    within = bucketed.withColumn("_within", F.coalesce(F.sum(value_col).over(cell), F.lit(0)))
    per_cell = bucketed.groupBy(*keys, "_rb").agg(F.sum(value_col).alias("_cell"))
    earlier = Window.partitionBy(*keys).orderBy("_rb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_cell.select(
        *keys, "_rb", F.coalesce(F.sum("_cell").over(earlier), F.lit(0)).alias("_before"))
    return (
        within.join(offsets, [*keys, "_rb"])
        .withColumn(out_col, F.col("_before") + F.col("_within"))
        .drop("_rb", "_within", "_before")
    )
