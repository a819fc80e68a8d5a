"""Store reports against the SQL stating their results on the small and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql
from tillroll.operators.insights import lift_over_chance
from tillroll.plans import store_reports as sr

CASES = [
    ("extract_store_customers", sr.extract_store_customers, sr.EXTRACT_STORE_CUSTOMERS_SQL),
    ("extract_store_products", sr.extract_store_products, sr.EXTRACT_STORE_PRODUCTS_SQL),
    ("extract_store_order_lines", sr.extract_store_order_lines, sr.EXTRACT_STORE_ORDER_LINES_SQL),
    ("top_customers", sr.top_customers, sr.TOP_CUSTOMERS_SQL),
    ("top_customers_with_profit", sr.top_customers_with_profit, sr.TOP_CUSTOMERS_WITH_PROFIT_SQL),
    ("bottom_customers", sr.bottom_customers, sr.BOTTOM_CUSTOMERS_SQL),
    ("customer_ranking", sr.customer_ranking, sr.CUSTOMER_RANKING_SQL),
    ("customer_summary", sr.customer_summary, sr.CUSTOMER_SUMMARY_SQL),
    ("single_order_customers", sr.single_order_customers, sr.SINGLE_ORDER_CUSTOMERS_SQL),
    ("highest_sale_per_customer", sr.highest_sale_per_customer, sr.HIGHEST_SALE_PER_CUSTOMER_SQL),
    ("average_sale", sr.average_sale, sr.AVERAGE_SALE_SQL),
    ("above_average_lines", sr.above_average_lines, sr.ABOVE_AVERAGE_LINES_SQL),
    ("best_line_per_customer", sr.best_line_per_customer, sr.BEST_LINE_PER_CUSTOMER_SQL),
    ("above_average_spenders", sr.above_average_spenders, sr.ABOVE_AVERAGE_SPENDERS_SQL),
    ("above_average_customers", sr.above_average_customers, sr.ABOVE_AVERAGE_CUSTOMERS_SQL),
    ("rank_customers", sr.rank_customers, sr.RANK_CUSTOMERS_SQL),
    ("number_lines_per_customer", sr.number_lines_per_customer,
     sr.NUMBER_LINES_PER_CUSTOMER_SQL),
    ("cumulative_daily_sales", sr.cumulative_daily_sales, sr.CUMULATIVE_DAILY_SALES_SQL),
    ("monthly_sales_trend", sr.monthly_sales_trend, sr.MONTHLY_SALES_TREND_SQL),
    ("customer_scorecard", sr.customer_scorecard, sr.CUSTOMER_SCORECARD_SQL),
    ("revenue_concentration", sr.revenue_concentration, sr.REVENUE_CONCENTRATION_SQL),
    ("category_summary", sr.category_summary, sr.CATEGORY_SUMMARY_SQL),
    ("discount_vs_profit", sr.discount_vs_profit, sr.DISCOUNT_VS_PROFIT_SQL),
    ("regional_performance", sr.regional_performance, sr.REGIONAL_PERFORMANCE_SQL),
    ("above_average_by_category", sr.above_average_by_category, sr.ABOVE_AVERAGE_BY_CATEGORY_SQL),
    ("region_category_sales", sr.region_category_sales, sr.REGION_CATEGORY_SALES_SQL),
    ("shipping_delay_by_mode", sr.shipping_delay_by_mode, sr.SHIPPING_DELAY_BY_MODE_SQL),
    ("store_product_performance", sr.store_product_performance,
     sr.STORE_PRODUCT_PERFORMANCE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_store_report_matches_sql(spark, small_dir, odd_dir, which, name, job, sql):
    source = small_dir if which == "small" else odd_dir
    assert_matches_sql(job(spark, source), source, sql)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_deciles_are_customer_totals_within_rank_tolerance(spark, small_dir, odd_dir, which):
    from tests.conftest import sql_rows

    source = small_dir if which == "small" else odd_dir
    _, totals = sql_rows(source, """
        WITH l AS (SELECT DISTINCT row_id, order_id, order_date, ship_date, ship_mode,
                          customer_id, product_id, sales, quantity, discount, profit
                   FROM store_lines)
        SELECT sum(sales) AS t FROM l GROUP BY customer_id HAVING sum(sales) IS NOT NULL
        ORDER BY t""")
    values = [t[0] for t in totals]
    n = len(values)
    got = sr.customer_sales_deciles(spark, source).orderBy("decile").collect()
    assert [r["decile"] for r in got] == list(range(1, 10))
    previous = None
    for r in got:
        v = r["total_sales"]
        assert previous is None or v >= previous
        previous = v
        ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) <= 1e-6 * max(1.0, abs(v))]
        assert ranks, v
        target = r["decile"] * n / 10
        assert min(abs(rank - target) for rank in ranks) <= max(1.0, 0.01 * n)


def test_lift_holds_beyond_64_bits(spark):
    row = spark.createDataFrame([(2 * 10**9, 4 * 10**9, 5 * 10**9)],
                                "orders_together long, orders_a long, orders_b long")
    assert row.select(lift_over_chance(F.lit(10**10))).first()[0] == 1.0
