"""Inserting rows into stored tables, and files skipped by their range of keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql
from tillroll.plans import order_inserts
from tillroll.sources import keyed
from tillroll.sources.tables import claimed_names


@pytest.mark.parametrize("which", ["small", "odd"])
def test_inserts_sound_rows_once(spark, small_dir, odd_dir, tmp_path, which):
    source, out = small_dir if which == "small" else odd_dir, str(tmp_path)
    first = order_inserts.insert_order_rows(spark, source, out)
    assert_matches_sql(first, source, order_inserts.INSERT_ORDER_ROWS_SQL)
    again = order_inserts.insert_order_rows(spark, source, out)
    assert_matches_sql(again, source, order_inserts.INSERT_ORDER_ROWS_SQL)
    one, two = claimed_names(spark, f"{out}/inserts")
    for table in order_inserts.INCOMING:
        added = spark.read.parquet(f"{out}/added/{table}/{one}")
        assert added.count() == first.where(F.col("inserted") & (F.col("table_name") == table)).count() > 0
        assert spark.read.parquet(f"{out}/added/{table}/{two}").isEmpty()
        rejected = spark.read.parquet(f"{out}/rejected/{table}/{one}")
        assert rejected.where("size(broken_rules) = 0").isEmpty()
        stored = spark.read.parquet(*order_inserts.stored_paths(spark, out, table))
        assert stored.count() == stored.select(stored.columns[0]).distinct().count()
    assert spark.read.parquet(f"{out}/added/shop_orders/{one}").where("status != 'Pending'").isEmpty()


def test_key_lookup_reads_only_files_that_can_hold_the_keys(spark, tmp_path):
    rows = spark.range(0, 9000, 3).withColumn("name", F.col("id").cast("string"))
    old, new = str(tmp_path / "table" / "old"), str(tmp_path / "table" / "new")
    with_many_files = rows.repartitionByRange(10, "id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        keyed.write_by_key(with_many_files, old, "id")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    keyed.write_by_key(rows.limit(0), new, "id")
    files = len(spark.read.parquet(old).inputFiles())
    keys = spark.createDataFrame([(3,), (4,), (30,), (None,), (10**12,)], "id long")
    found = keyed.rows_with_keys(rows, [old, new], "id", keys)
    assert sorted(r.id for r in found.collect()) == [3, 30]
    assert files > 1 and len(found.inputFiles()) == 1
    everything = keyed.rows_with_keys(rows, [old, new], "id", rows.select("id"))
    assert everything.count() == rows.count() and len(everything.inputFiles()) == files
    assert keyed.rows_with_keys(rows, [new], "id", keys).isEmpty()
    assert keyed.files_with_keys(spark, [old], keys.where("id > 9000")) == []
