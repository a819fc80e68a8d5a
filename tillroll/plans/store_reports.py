"""Store sales reports over the flat sales export (``store_lines``).

Reports read the export once and derive what they need from it: the
order-lines table (distinct eleven-column lines), the customers table
(distinct customer and location rows) and the name pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import aggregates, insights, normalize, subqueries, windows
from tillroll.sources.tables import read_table


def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "store_lines")


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return normalize.extract_order_lines(_raw(spark, source_dir))


# Shared SQL pieces: the order-lines, customers and name-pair tables.
_LINES = """lines AS (
    SELECT DISTINCT row_id, order_id, order_date, ship_date, ship_mode, customer_id, product_id,
           CAST(sales AS DOUBLE) AS sales, CAST(quantity AS BIGINT) AS quantity,
           CAST(discount AS DOUBLE) AS discount, CAST(profit AS DOUBLE) AS profit
    FROM store_lines)"""
_CUSTOMERS = """customers AS (
    SELECT DISTINCT customer_id, customer_name, segment, city, state, region FROM store_lines)"""
_NAMES = """names AS (SELECT DISTINCT customer_id, customer_name FROM store_lines)"""
_TOTALS = """totals AS (
    SELECT customer_id, round(sum(sales), 2) AS total_sales FROM lines GROUP BY customer_id)"""


def extract_store_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customer identity and ship-to location rows of the export."""
    return normalize.extract_customers(_raw(spark, source_dir))


EXTRACT_STORE_CUSTOMERS_SQL = (
    "SELECT DISTINCT customer_id, customer_name, segment, city, state, region FROM store_lines"
)


def extract_store_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct product descriptions of the export."""
    return normalize.extract_products(_raw(spark, source_dir))


EXTRACT_STORE_PRODUCTS_SQL = (
    "SELECT DISTINCT product_id, product_name, category, sub_category FROM store_lines"
)


def extract_store_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order-lines fact table: one row per distinct line."""
    return _lines(spark, source_dir)


EXTRACT_STORE_ORDER_LINES_SQL = f"WITH {_LINES} SELECT * FROM lines"


def top_customers(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` customers with the highest total sales, by name, with rank."""
    raw = _raw(spark, source_dir)
    return windows.top_customers(normalize.extract_order_lines(raw), raw, k)


TOP_CUSTOMERS_SQL = f"""
WITH {_LINES}, {_TOTALS}, {_NAMES},
ranked AS (
    SELECT t.customer_id, n.customer_name, t.total_sales,
           CAST(rank() OVER (ORDER BY t.total_sales DESC NULLS LAST) AS INTEGER) AS rank
    FROM totals t JOIN names n ON n.customer_id = t.customer_id)
SELECT customer_name, total_sales, rank FROM ranked
ORDER BY rank, customer_id, customer_name LIMIT 5
"""


def top_customers_with_profit(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """Top ``k`` (customer, name, segment) groups by sales with profit and rank."""
    raw = _raw(spark, source_dir)
    return windows.top_customers_with_profit(
        normalize.extract_order_lines(raw), normalize.extract_customers(raw), k)


TOP_CUSTOMERS_WITH_PROFIT_SQL = f"""
WITH {_LINES}, {_CUSTOMERS},
grouped AS (
    SELECT l.customer_id, c.customer_name, c.segment, round(sum(l.sales), 2) AS total_sales,
           round(sum(l.profit), 2) AS total_profit
    FROM lines l JOIN customers c ON c.customer_id = l.customer_id
    GROUP BY l.customer_id, c.customer_name, c.segment)
SELECT customer_name, segment, total_sales, total_profit,
       CAST(rank() OVER (ORDER BY total_sales DESC NULLS LAST) AS INTEGER) AS rank
FROM grouped ORDER BY rank, customer_id, customer_name, segment LIMIT 3
"""


def bottom_customers(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Lowest ``k`` (customer, name, segment) groups by sales with ascending rank."""
    raw = _raw(spark, source_dir)
    return windows.bottom_customers(
        normalize.extract_order_lines(raw), normalize.extract_customers(raw), k)


BOTTOM_CUSTOMERS_SQL = f"""
WITH {_LINES}, {_CUSTOMERS},
grouped AS (
    SELECT l.customer_id, c.customer_name, c.segment, round(sum(l.sales), 2) AS total_sales
    FROM lines l JOIN customers c ON c.customer_id = l.customer_id
    GROUP BY l.customer_id, c.customer_name, c.segment)
SELECT customer_name, segment, total_sales,
       CAST(rank() OVER (ORDER BY total_sales ASC NULLS FIRST) AS INTEGER) AS low_rank
FROM grouped ORDER BY low_rank, customer_id, customer_name, segment LIMIT 5
"""


def customer_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customers row of a customer with lines, ranked by the customer's total."""
    raw = _raw(spark, source_dir)
    return windows.customer_ranking(
        normalize.extract_order_lines(raw), normalize.extract_customers(raw))


CUSTOMER_RANKING_SQL = f"""
WITH {_LINES}, {_CUSTOMERS}, {_TOTALS}
SELECT c.customer_name, t.total_sales,
       CAST(rank() OVER (ORDER BY t.total_sales DESC NULLS LAST) AS INTEGER) AS rank
FROM totals t JOIN customers c ON c.customer_id = t.customer_id
ORDER BY rank
"""


def customer_summary(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` customers by sales per name, segment and region as recorded."""
    raw = _raw(spark, source_dir)
    return aggregates.customer_summary(
        normalize.extract_order_lines(raw), normalize.extract_customers(raw), k)


CUSTOMER_SUMMARY_SQL = f"""
WITH {_LINES}, {_CUSTOMERS}
SELECT l.customer_id, c.customer_name, c.segment, c.region,
       round(sum(l.sales), 2) AS total_sales, round(sum(l.profit), 2) AS total_profit,
       count(DISTINCT l.order_id) AS total_orders
FROM lines l JOIN customers c ON c.customer_id = l.customer_id
GROUP BY l.customer_id, c.customer_name, c.segment, c.region
ORDER BY total_sales DESC NULLS LAST, l.customer_id, c.customer_name, c.segment, c.region
LIMIT 10
"""


def single_order_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with exactly one distinct order, by name."""
    raw = _raw(spark, source_dir)
    return aggregates.single_order_customers(
        normalize.extract_order_lines(raw), normalize.customer_names(raw))


SINGLE_ORDER_CUSTOMERS_SQL = f"""
WITH {_LINES}, {_NAMES},
once AS (SELECT customer_id, count(DISTINCT order_id) AS total_orders FROM lines
         GROUP BY customer_id HAVING count(DISTINCT order_id) = 1)
SELECT n.customer_name, o.total_orders FROM once o JOIN names n ON n.customer_id = o.customer_id
ORDER BY n.customer_name
"""


def highest_sale_per_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's largest single line, by name, largest first."""
    raw = _raw(spark, source_dir)
    return aggregates.highest_sale_per_customer(
        normalize.extract_order_lines(raw), normalize.customer_names(raw))


HIGHEST_SALE_PER_CUSTOMER_SQL = f"""
WITH {_LINES}, {_NAMES},
best AS (SELECT customer_id, round(max(sales), 2) AS highest_order_value FROM lines
         GROUP BY customer_id)
SELECT n.customer_name, b.highest_order_value FROM best b JOIN names n
    ON n.customer_id = b.customer_id
ORDER BY b.highest_order_value DESC NULLS LAST
"""


def average_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean order-line value, rounded to cents."""
    return aggregates.average_sale(_lines(spark, source_dir))


AVERAGE_SALE_SQL = f"WITH {_LINES} SELECT round(avg(sales), 2) AS avg_sale FROM lines"


def above_average_lines(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` largest lines among those above the mean line value."""
    return subqueries.above_average_lines(_lines(spark, source_dir), k)


ABOVE_AVERAGE_LINES_SQL = f"""
WITH {_LINES}
SELECT order_id, customer_id, product_id, round(sales, 2) AS sales FROM lines
WHERE sales > (SELECT avg(sales) FROM lines)
ORDER BY lines.sales DESC, row_id, order_id, product_id LIMIT 10
"""


def best_line_per_customer(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Each customer's best line joined to its customers rows; the ``k`` largest."""
    raw = _raw(spark, source_dir)
    return subqueries.best_line_per_customer(
        normalize.extract_order_lines(raw), normalize.extract_customers(raw), k)


BEST_LINE_PER_CUSTOMER_SQL = f"""
WITH {_LINES}, {_CUSTOMERS}
SELECT l.customer_id, c.customer_name, l.order_id, round(l.sales, 2) AS max_order_sales
FROM lines l JOIN customers c ON c.customer_id = l.customer_id
WHERE l.sales = (SELECT max(l2.sales) FROM lines l2 WHERE l2.customer_id = l.customer_id)
ORDER BY l.sales DESC, l.customer_id, l.row_id, l.order_id, c.customer_name NULLS FIRST
LIMIT 10
"""


def above_average_spenders(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` biggest customers among those above the mean customer total."""
    return subqueries.above_average_spenders(_lines(spark, source_dir), k)


ABOVE_AVERAGE_SPENDERS_SQL = f"""
WITH {_LINES},
t AS (SELECT customer_id, sum(sales) AS total_sales FROM lines GROUP BY customer_id)
SELECT customer_id, round(total_sales, 2) AS total_sales FROM t
WHERE total_sales > (SELECT avg(total_sales) FROM t)
ORDER BY t.total_sales DESC, customer_id LIMIT 10
"""


def above_average_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """All customers, by name, whose rounded total beats the mean rounded total."""
    raw = _raw(spark, source_dir)
    return subqueries.above_average_customers(
        normalize.extract_order_lines(raw), normalize.customer_names(raw))


ABOVE_AVERAGE_CUSTOMERS_SQL = f"""
WITH {_LINES}, {_TOTALS}, {_NAMES}
SELECT n.customer_name, t.total_sales FROM totals t JOIN names n ON n.customer_id = t.customer_id
WHERE t.total_sales > (SELECT avg(total_sales) FROM totals)
ORDER BY t.total_sales DESC
"""


def rank_customers(spark: SparkSession, source_dir: str, k: int = 15) -> DataFrame:
    """First ``k`` customers by total with rank and dense rank."""
    return windows.rank_customers(_lines(spark, source_dir), k)


RANK_CUSTOMERS_SQL = f"""
WITH {_LINES}, {_TOTALS}
SELECT customer_id, total_sales,
       CAST(rank() OVER (ORDER BY total_sales DESC NULLS LAST) AS INTEGER) AS rank,
       CAST(dense_rank() OVER (ORDER BY total_sales DESC NULLS LAST) AS INTEGER) AS dense_rank
FROM totals ORDER BY rank, customer_id LIMIT 15
"""


def number_lines_per_customer(spark: SparkSession, source_dir: str, k: int = 15) -> DataFrame:
    """Each customer's lines numbered from the largest sale; first ``k`` rows."""
    return windows.number_lines_per_customer(_lines(spark, source_dir), k)


NUMBER_LINES_PER_CUSTOMER_SQL = f"""
WITH {_LINES}
SELECT customer_id, order_id, round(sales, 2) AS sales,
       CAST(row_number() OVER (PARTITION BY customer_id
                               ORDER BY sales DESC NULLS LAST, row_id, order_id)
            AS INTEGER) AS sales_rank_per_customer
FROM lines ORDER BY customer_id, sales_rank_per_customer LIMIT 15
"""


def cumulative_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per order day with a running total."""
    return windows.cumulative_daily_sales(_lines(spark, source_dir))


CUMULATIVE_DAILY_SALES_SQL = f"""
WITH {_LINES},
days AS (SELECT CAST(try_strptime(order_date, '%m/%d/%Y') AS DATE) AS order_day,
                sum(sales) AS daily_sales
         FROM lines WHERE try_strptime(order_date, '%m/%d/%Y') IS NOT NULL GROUP BY 1)
SELECT order_day, daily_sales,
       sum(daily_sales) OVER (ORDER BY order_day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS cumulative_sales
FROM days ORDER BY order_day
"""


def monthly_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales, profit and orders with a running sales total."""
    return windows.monthly_sales_trend(_lines(spark, source_dir))


MONTHLY_SALES_TREND_SQL = f"""
WITH {_LINES},
months AS (SELECT CAST(date_trunc('month', try_strptime(order_date, '%m/%d/%Y')) AS DATE) AS month,
                  sum(sales) AS sales, sum(profit) AS profit,
                  count(DISTINCT order_id) AS orders
           FROM lines WHERE try_strptime(order_date, '%m/%d/%Y') IS NOT NULL GROUP BY 1)
SELECT month, sales, profit, orders,
       sum(sales) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS cumulative_sales
FROM months ORDER BY month
"""


def customer_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per customer combining totals, counts, rank and flags."""
    return insights.customer_scorecard(_lines(spark, source_dir))


CUSTOMER_SCORECARD_SQL = f"""
WITH {_LINES},
t AS (SELECT customer_id, round(sum(sales), 2) AS total_sales,
             round(sum(profit), 2) AS total_profit,
             count(DISTINCT order_id) AS orders, count(*) AS lines
      FROM lines GROUP BY customer_id)
SELECT customer_id, total_sales, total_profit, orders, lines,
       CAST(rank() OVER (ORDER BY total_sales DESC NULLS LAST) AS INTEGER) AS sales_rank,
       orders = 1 AS single_order,
       coalesce(total_sales > (SELECT avg(total_sales) FROM t), false) AS above_average
FROM t
"""


def customer_sales_deciles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate deciles of customer total sales."""
    return insights.customer_sales_deciles(_lines(spark, source_dir))


def revenue_concentration(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Share of all sales held by the ``k`` largest customers."""
    return insights.revenue_concentration(_lines(spark, source_dir), k)


REVENUE_CONCENTRATION_SQL = f"""
WITH {_LINES},
t AS (SELECT customer_id, sum(sales) AS total FROM lines GROUP BY customer_id
      HAVING sum(sales) IS NOT NULL),
top AS (SELECT total FROM t ORDER BY total DESC LIMIT 10),
a AS (SELECT (SELECT sum(total) FROM top) AS top_sales, (SELECT sum(sales) FROM lines) AS all_sales)
SELECT CAST(10 AS INTEGER) AS k, top_sales, all_sales,
       CASE WHEN all_sales = 0 THEN NULL ELSE top_sales / all_sales END AS share
FROM a
"""


def _rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.distinct_rows(_raw(spark, source_dir))


def category_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, profit and row count per product category."""
    return insights.category_summary(_rows(spark, source_dir))


_ROWS = "r AS (SELECT DISTINCT * FROM store_lines)"

CATEGORY_SUMMARY_SQL = f"""
WITH {_ROWS}
SELECT category, sum(sales) AS total_sales, sum(profit) AS total_profit, count(*) AS lines
FROM r GROUP BY category
"""


def discount_vs_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean discount and total profit per sub-category."""
    return insights.discount_vs_profit(_rows(spark, source_dir))


DISCOUNT_VS_PROFIT_SQL = f"""
WITH {_ROWS}
SELECT sub_category, avg(discount) AS avg_discount, sum(profit) AS total_profit,
       count(*) AS lines
FROM r GROUP BY sub_category
"""


def regional_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, profit and margin per region."""
    return insights.regional_performance(_rows(spark, source_dir))


REGIONAL_PERFORMANCE_SQL = f"""
WITH {_ROWS}, g AS (SELECT region, sum(sales) AS total_sales, sum(profit) AS total_profit
                    FROM r GROUP BY region)
SELECT region, total_sales, total_profit,
       CASE WHEN total_sales = 0 THEN NULL ELSE total_profit / total_sales END AS margin
FROM g
"""


def above_average_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and value of above-mean rows per category."""
    return insights.above_average_by_category(_rows(spark, source_dir))


ABOVE_AVERAGE_BY_CATEGORY_SQL = f"""
WITH {_ROWS}
SELECT category, count(*) AS above_avg_lines, sum(sales) AS above_avg_sales
FROM r WHERE sales > (SELECT avg(sales) FROM r) GROUP BY category
"""


def region_category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and profit per (region, category) with the share of the region."""
    return insights.region_category_sales(_rows(spark, source_dir))


REGION_CATEGORY_SALES_SQL = f"""
WITH {_ROWS},
g AS (SELECT region, category, sum(sales) AS sales, sum(profit) AS profit, count(*) AS lines
      FROM r GROUP BY region, category)
SELECT region, category, sales, profit, lines,
       CASE WHEN sum(sales) OVER (PARTITION BY region) = 0 THEN NULL
            ELSE sales / sum(sales) OVER (PARTITION BY region) END AS region_share
FROM g
"""


def shipping_delay_by_mode(spark: SparkSession, source_dir: str,
                           late_after_days: int = 4) -> DataFrame:
    """Days from order to shipment per ship mode, with the share shipped late."""
    return insights.shipping_delay_by_mode(_lines(spark, source_dir), late_after_days)


SHIPPING_DELAY_BY_MODE_SQL = f"""
WITH {_LINES},
d AS (SELECT ship_mode,
             date_diff('day', CAST(try_strptime(order_date, '%m/%d/%Y') AS DATE),
                       CAST(try_strptime(ship_date, '%m/%d/%Y') AS DATE)) AS days
      FROM lines)
SELECT ship_mode, count(*) AS lines, avg(days) AS avg_days_to_ship,
       count(*) FILTER (WHERE days > 4) / count(*) AS late_share
FROM d WHERE days IS NOT NULL GROUP BY ship_mode
"""


def store_product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, profit (to cents), units and orders per product with its rank in its category."""
    return insights.product_performance(_rows(spark, source_dir))


STORE_PRODUCT_PERFORMANCE_SQL = f"""
WITH {_ROWS},
p AS (SELECT category, product_id, round(sum(sales), 2) AS total_sales,
             round(sum(profit), 2) AS total_profit,
             sum(quantity) AS units, count(DISTINCT order_id) AS orders, count(*) AS lines
      FROM r GROUP BY category, product_id)
SELECT category, product_id, total_sales, total_profit, units, orders, lines,
       CAST(rank() OVER (PARTITION BY category ORDER BY total_sales DESC NULLS LAST) AS INTEGER)
           AS category_rank
FROM p
"""


def repeat_customer_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per segment and region, and the share who came back for another order."""
    return insights.repeat_customer_rate(_raw(spark, source_dir))


REPEAT_CUSTOMER_RATE_SQL = """
WITH c AS (SELECT customer_id, count(DISTINCT order_id) > 1 AS again
           FROM store_lines GROUP BY customer_id)
SELECT segment, region, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (WHERE again) / count(DISTINCT customer_id)
       AS repeat_rate
FROM store_lines JOIN c USING (customer_id) GROUP BY segment, region
"""


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products in the same order, how often, and how much more often than chance."""
    return insights.bought_together(_raw(spark, source_dir))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM store_lines),
s AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, sa.n AS orders_a, sb.n AS orders_b, orders_together,
       orders_together * (SELECT count(DISTINCT order_id) FROM store_lines) / (sa.n * sb.n) AS lift
FROM p JOIN s sa ON sa.product_id = product_a JOIN s sb ON sb.product_id = product_b
"""
