"""Property tests on generated frames."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators import clean, profiling, ranking

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 3) | st.none()),
    min_size=0, max_size=30,
)


@SETTINGS
@given(data=rows)
def test_dedupe_is_idempotent_and_matches_duplicate_count(spark, data):
    df = spark.createDataFrame(data, "k string, v int")
    once = clean.drop_duplicate_rows(df)
    assert once.count() == clean.drop_duplicate_rows(once).count()
    dups = profiling.duplicate_count(df).first()["duplicates"]
    assert dups == len(data) - once.count()


@SETTINGS
@given(values=st.lists(st.integers(-5, 5) | st.none(), min_size=1, max_size=40),
       buckets=st.integers(1, 6), descending=st.booleans())
def test_bucketed_rank_equals_window_rank(spark, values, buckets, descending):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = ranking.global_rank(df, "v", descending=descending, dense_col="dense",
                              buckets=buckets, materialize=False)
    order = F.col("v").desc_nulls_last() if descending else F.col("v").asc_nulls_last()
    w = Window.orderBy(order)
    expected = df.select("id", F.rank().over(w).alias("rank"),
                         F.dense_rank().over(w).alias("dense"))
    assert {tuple(r) for r in got.select("id", "rank", "dense").collect()} == \
        {tuple(r) for r in expected.collect()}


@SETTINGS
@given(data=rows, parts=st.integers(1, 5))
def test_results_survive_repartitioning(spark, data, parts):
    df = spark.createDataFrame(data, "k string, v int")
    a = profiling.null_counts(df).collect()
    b = profiling.null_counts(df.repartition(parts)).collect()
    assert sorted(a) == sorted(b)
    assert sorted(clean.drop_duplicate_rows(df).collect(), key=repr) == sorted(
        clean.drop_duplicate_rows(df.repartition(parts)).collect(), key=repr)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["x", "y", None]), st.integers(-3, 3) | st.none()),
                     min_size=1, max_size=40),
       buckets=st.integers(1, 5), descending=st.booleans(), nulls_last=st.booleans())
def test_grouped_bucketed_rank_equals_partitioned_window_rank(spark, rows, buckets, descending,
                                                              nulls_last):
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)],
                               "id int, g string, v int")
    got = ranking.global_rank(df, "v", partition_by=["g"], descending=descending,
                              nulls_last=nulls_last, dense_col="dense", buckets=buckets,
                              materialize=False)
    if descending:
        order = F.col("v").desc_nulls_last() if nulls_last else F.col("v").desc_nulls_first()
    else:
        order = F.col("v").asc_nulls_last() if nulls_last else F.col("v").asc_nulls_first()
    w = Window.partitionBy("g").orderBy(order)
    expected = df.select("id", F.rank().over(w).alias("rank"),
                         F.dense_rank().over(w).alias("dense"))
    assert {tuple(r) for r in got.select("id", "rank", "dense").collect()} == \
        {tuple(r) for r in expected.collect()}


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["p", "q"]), st.integers(0, 9)),
                     min_size=1, max_size=30, unique_by=lambda r: r),
       buckets=st.integers(1, 4))
def test_bucketed_running_sum_equals_window_sum(spark, rows, buckets):
    df = spark.createDataFrame([(g, o, o * 10 + 1) for g, o in rows], "g string, o int, v int")
    cuts = ranking.order_cuts(df, "o", buckets)
    got = ranking.running_sum(df, ["g"], "o", "v", "before", cuts)
    w = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    expected = df.withColumn("before", F.coalesce(F.sum("v").over(w), F.lit(0)))
    assert {tuple(r) for r in got.select("g", "o", "before").collect()} == \
        {tuple(r) for r in expected.select("g", "o", "before").collect()}
