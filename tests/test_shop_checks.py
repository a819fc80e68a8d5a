"""Validation, stock updates, dated layout, store tables and ad hoc SQL."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.conftest import assert_matches_sql
from tillroll.operators import constraints
from tillroll.plans import shop_checks, store_tables
from tillroll.sources.schemas import SHOP_CUSTOMERS, SHOP_ORDER_ITEMS, SHOP_ORDERS, SHOP_PRODUCTS
from tillroll.sources.tables import latest_version


@pytest.mark.parametrize("which", ["small", "odd"])
def test_validate_shop_tables_matches_sql(spark, small_dir, odd_dir, which):
    source = small_dir if which == "small" else odd_dir
    assert_matches_sql(shop_checks.validate_shop_tables(spark, source), source,
                       shop_checks.VALIDATE_SHOP_TABLES_SQL)


def test_each_rule_has_a_failing_case(spark):
    # Made-up rows: a repeated email, a negative price, an unknown customer,
    # a NULL discount (which passes) and a repeated key.
    d = dt.date(2024, 1, 1)
    customers = spark.createDataFrame([
        (1, "A", "B", "same@x", "C", "S", d, None),
        (2, "C", "D", "same@x", "C", "S", d, True),
        (2, "C", "D", "other@x", "C", "S", d, True),
    ], SHOP_CUSTOMERS)
    products = spark.createDataFrame([(10, "P", "cat", "b", -1.0, 3)], SHOP_PRODUCTS)
    orders = spark.createDataFrame([(100, 99, d, "Delivered", 5.0)], SHOP_ORDERS)
    items = spark.createDataFrame([(1000, 100, 10, 1, 5.0, None)], SHOP_ORDER_ITEMS)
    found = constraints.validate_tables({
        "shop_customers": customers, "shop_products": products,
        "shop_orders": orders, "shop_order_items": items,
    })
    got = {(r["table_name"], r["rule"], r["column_name"], r["row_key"], r["offending_rows"])
           for r in found.collect()}
    assert got == {
        ("shop_customers", "primary_key", "customer_id", 2, 2),
        ("shop_customers", "unique", "email", 1, 1),
        ("shop_customers", "unique", "email", 2, 1),
        ("shop_products", "check", "unit_price", 10, 1),
        ("shop_orders", "foreign_key", "customer_id", 100, 1),
    }


@pytest.mark.parametrize("which", ["small", "odd"])
def test_adjust_stock_matches_sql(spark, small_dir, odd_dir, scratch_dir, which):
    source = small_dir if which == "small" else odd_dir
    out = os.path.join(scratch_dir, "products")
    assert_matches_sql(shop_checks.adjust_stock(spark, source, out_dir=out), source,
                       shop_checks.ADJUST_STOCK_SQL)
    # Running again writes a newer version; the first stays as it was.
    first = latest_version(spark, out)
    shop_checks.adjust_stock(spark, source, out_dir=out)
    assert latest_version(spark, out) > first and os.path.isdir(first)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_date_partitioned_orders(spark, small_dir, odd_dir, scratch_dir, which):
    source = small_dir if which == "small" else odd_dir
    out = os.path.join(scratch_dir, "orders")
    got = shop_checks.date_partitioned_orders(spark, source, out_dir=out)
    assert_matches_sql(got, source, shop_checks.DATE_PARTITIONED_ORDERS_SQL)
    version = latest_version(spark, out)
    assert sorted(p for p in os.listdir(version) if p.startswith("_year="))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "_year" in plan
    assert "PushedFilters" in plan and "order_date" in plan
    stored = spark.read.parquet(version)
    assert stored.count() == spark.read.parquet(os.path.join(source, "shop_orders.parquet")).count()


@pytest.mark.parametrize("which", ["small", "odd"])
def test_load_store_tables(spark, small_dir, odd_dir, scratch_dir, which):
    source = small_dir if which == "small" else odd_dir
    out = os.path.join(scratch_dir, "store")
    first = store_tables.load_store_tables(spark, source, out_dir=out)
    assert_matches_sql(first, source, store_tables.LOAD_STORE_TABLES_SQL)
    again = store_tables.load_store_tables(spark, source, out_dir=out)
    assert_matches_sql(again, source, store_tables.LOAD_STORE_TABLES_SQL)


def test_adhoc_sql_binds_named_tables(spark, small_dir):
    got = shop_checks.adhoc_sql(
        spark, small_dir, "SELECT count(*) AS n FROM {shop_orders} WHERE status = 'Delivered'")
    expected = spark.read.parquet(os.path.join(small_dir, "shop_orders.parquet")).where(
        "status = 'Delivered'").count()
    assert got.first()["n"] == expected
    assert shop_checks.adhoc_sql(spark, small_dir).count() > 0
