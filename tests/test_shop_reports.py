"""Shop queries against the SQL stating their results on the small and the odd tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_matches_sql
from tillroll.plans import shop_reports as sh

NAMES = [
    "all_shop_customers", "customer_contact_columns", "orders_with_status",
    "products_above_price", "customers_joined_between", "orders_in_period",
    "customers_joined_in_year", "order_by_id", "product_price_tiers", "distinct_categories",
    "avg_price_by_category", "categories_above_avg_price", "delivery_split", "order_count",
    "revenue_for_status", "status_summary", "price_range_by_category",
    "customer_order_history", "product_units_sold", "orders_with_customers",
    "customers_with_orders", "order_item_details", "orders_right_customers",
    "customers_orders_full", "category_item_revenue", "customer_cohorts",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_shop_query_matches_sql(spark, small_dir, odd_dir, which, name):
    source = small_dir if which == "small" else odd_dir
    job = getattr(sh, name)
    sql = getattr(sh, name.upper() + "_SQL")
    assert_matches_sql(job(spark, source), source, sql)


def test_status_summary_is_ordered_by_revenue(spark, odd_dir):
    rows = sh.status_summary(spark, odd_dir).collect()
    revenues = [r["revenue"] for r in rows if r["revenue"] is not None]
    assert revenues == sorted(revenues, reverse=True)
    assert all(r["revenue"] is not None for r in rows[: len(revenues)])
