"""Streaming jobs end equal to their batch counterparts, and resume without repeats."""

from __future__ import annotations

import os

import pytest

from tests.conftest import assert_matches_sql
from tillroll.plans import listings_jobs, store_reports
from tillroll.streaming import daily_sales_stream, listings_stream


@pytest.mark.parametrize("which", ["small", "odd"])
def test_stream_clean_listings_equals_batch_clean(spark, small_dir, odd_dir, scratch_dir, which):
    source = small_dir if which == "small" else odd_dir
    out = os.path.join(scratch_dir, "stream")
    got = listings_stream.stream_clean_listings(spark, source, out_dir=out)
    assert_matches_sql(got, source, listings_jobs.CLEAN_LISTINGS_EXPORT_SQL)
    first = got.count()
    again = listings_stream.stream_clean_listings(spark, source, out_dir=out)
    assert again.count() == first


@pytest.mark.parametrize("which", ["small", "odd"])
def test_stream_daily_sales_equals_cumulative_report(spark, small_dir, odd_dir, scratch_dir,
                                                     which):
    source = small_dir if which == "small" else odd_dir
    out = os.path.join(scratch_dir, "days")
    got = daily_sales_stream.stream_daily_sales(spark, source, out_dir=out)
    assert_matches_sql(got, source, store_reports.CUMULATIVE_DAILY_SALES_SQL)
    again = daily_sales_stream.stream_daily_sales(spark, source, out_dir=out)
    assert_matches_sql(again, source, store_reports.CUMULATIVE_DAILY_SALES_SQL)


def test_daily_sales_stream_counts_late_and_repeated_lines_once(spark, odd_dir, scratch_dir):
    from pyspark.sql import functions as F

    lines = spark.read.parquet(os.path.join(odd_dir, "store_lines.parquet"))
    src = os.path.join(scratch_dir, "src")
    folder = os.path.join(src, "store_lines.parquet")
    bucket = F.pmod(F.xxhash64("row_id", "sales"), F.lit(3))
    # The first arrival holds two thirds of the lines; the second holds the rest
    # plus repeats of lines already seen.
    lines.where(bucket < 2).coalesce(2).write.mode("append").parquet(folder)
    out = os.path.join(scratch_dir, "out")
    daily_sales_stream.stream_daily_sales(spark, src, out_dir=out, max_files_per_trigger=1)
    lines.where(bucket == 2).unionByName(lines.where(bucket == 0).limit(50)).coalesce(1) \
        .write.mode("append").parquet(folder)
    got = daily_sales_stream.stream_daily_sales(spark, src, out_dir=out, max_files_per_trigger=1)
    assert_matches_sql(got, odd_dir, store_reports.CUMULATIVE_DAILY_SALES_SQL)


def test_listings_stream_drops_repeats_across_batches(spark, odd_dir, scratch_dir):
    from pyspark.sql import functions as F

    rows = spark.read.parquet(os.path.join(odd_dir, "listings.parquet"))
    src = os.path.join(scratch_dir, "src")
    folder = os.path.join(src, "listings.parquet")
    bucket = F.pmod(F.xxhash64("listing_id", "title"), F.lit(2))
    rows.where(bucket == 0).coalesce(1).write.mode("append").parquet(folder)
    out = os.path.join(scratch_dir, "out")
    listings_stream.stream_clean_listings(spark, src, out_dir=out)
    rows.where(bucket == 1).unionByName(rows.where(bucket == 0).limit(40)).coalesce(1) \
        .write.mode("append").parquet(folder)
    got = listings_stream.stream_clean_listings(spark, src, out_dir=out)
    assert_matches_sql(got, odd_dir, listings_jobs.CLEAN_LISTINGS_EXPORT_SQL)


def test_continuous_daily_sales_picks_up_new_files(spark, odd_dir, scratch_dir):
    from pyspark.sql import functions as F

    lines = spark.read.parquet(os.path.join(odd_dir, "store_lines.parquet"))
    src = os.path.join(scratch_dir, "src")
    folder = os.path.join(src, "store_lines.parquet")
    half = F.pmod(F.xxhash64("row_id", "sales"), F.lit(2))
    lines.where(half == 0).coalesce(1).write.parquet(folder)
    out = os.path.join(scratch_dir, "out")
    query = daily_sales_stream.start_daily_sales_stream(spark, src, out, processing_time="1 second")
    try:
        query.processAllAvailable()
        lines.where(half == 1).coalesce(1).write.mode("append").parquet(folder)
        query.processAllAvailable()
    finally:
        query.stop()
    got = daily_sales_stream.current_daily_sales(spark, out)
    assert_matches_sql(got, odd_dir, store_reports.CUMULATIVE_DAILY_SALES_SQL)
