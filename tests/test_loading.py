"""Loading tables from CSV files and raw rows, and refreshing stored tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_matches_sql, normalized
from tillroll.plans import shop_checks, store_reports, store_tables
from tillroll.sources import csv as csv_io
from tillroll.sources.schemas import STORE_LINES
from tillroll.sources.tables import read_current, read_parts


@pytest.mark.parametrize("which", ["small", "odd"])
def test_jobs_match_sql(spark, small_dir, odd_dir, scratch_dir, which):
    source = small_dir if which == "small" else odd_dir
    assert_matches_sql(store_reports.products_bought_together(spark, source), source,
                       store_reports.PRODUCTS_BOUGHT_TOGETHER_SQL)
    assert_matches_sql(shop_checks.load_shop_tables(spark, source, scratch_dir), source,
                       shop_checks.LOAD_SHOP_TABLES_SQL)


def test_rejected_shop_rows_name_the_rules_they_break(spark, odd_dir, scratch_dir):
    shop_checks.load_shop_tables(spark, odd_dir, scratch_dir)
    rejected = read_current(spark, f"{scratch_dir}/shop_order_items_rejected")
    assert rejected.where("size(broken_rules) = 0").isEmpty()
    orders = read_current(spark, f"{scratch_dir}/shop_orders")
    items = read_current(spark, f"{scratch_dir}/shop_order_items")
    assert items.join(orders, "order_id", "left_anti").isEmpty()


def test_types_come_from_all_values(spark):
    df = spark.createDataFrame(
        [("1", "007", "1.5", "2024-06-01T10:00:00.000000Z", None, "1"),
         (None, "12", "2.0", "2024-06-02T10:00:00.000000Z", None, "x")],
        "whole string, code string, share string, at string, nothing string, mixed string")
    assert [t for _, t in csv_io.infer_types(df).dtypes] == [
        "bigint", "string", "double", "timestamp", "string", "string"]


def made_up_line(row_id: int, name: str | None, city: str) -> tuple:
    return (row_id, "SO-1", "1/2/2024", None, "Same Day", "C1", name, "Consumer", "France", city,
            "Île", "00123", "West", "P1", "Office", "Paper", 'A "big", pack', 1.25, 2, 0.0, -0.5)


def test_store_export_survives_windows_files(spark, scratch_dir):
    rows = [made_up_line(1, "Zoë – “Z”\r\nLtd", " Nice "), made_up_line(2, "N/A", "漢𝄞€\x81"),
            made_up_line(2, None, "<NA>")]
    headers = [f.name.replace("_", " ").title() for f in STORE_LINES.fields]
    csv_io.write_cp1252_csv(
        spark.createDataFrame(rows, STORE_LINES).toDF(*headers), f"{scratch_dir}/export")
    loaded = store_tables.load_store_csv(spark, f"{scratch_dir}/export", f"{scratch_dir}/tables")
    expected = [rows[0], made_up_line(2, None, "??€?"), rows[2]]
    assert normalized(loaded.collect()) == normalized(expected)
    assert read_current(spark, f"{scratch_dir}/tables/store_products").count() == 1


def test_refreshing_twice_adds_nothing(spark, scratch_dir):
    first = spark.createDataFrame([made_up_line(1, None, "Nice")], STORE_LINES)
    both = spark.createDataFrame(
        [made_up_line(1, None, "Nice"), made_up_line(2, "Zoë", "Nice")], STORE_LINES)

    def added(export):
        rows = store_tables.refresh_store_tables(export, scratch_dir).collect()
        return {r["table_name"]: (r["rows_before"], r["rows_added"]) for r in rows}

    assert set(added(first).values()) == {(0, 1)}
    assert added(both) == {
        "store_customers": (1, 1), "store_products": (1, 0), "store_order_lines": (1, 1)}
    assert {a for _, a in added(both).values()} == {0}
    assert read_parts(spark, f"{scratch_dir}/store_order_lines").count() == 2
