"""Queries over the four-table shop schema: filters, joins and aggregates."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import aggregates, filters, joins
from tillroll.sources.tables import read_table


def _t(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_table(spark, source_dir, name)


def all_shop_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer row with all its columns."""
    return filters.select_all(_t(spark, source_dir, "shop_customers"))


ALL_SHOP_CUSTOMERS_SQL = "SELECT * FROM shop_customers"


def customer_contact_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """First name, last name and city of every customer row."""
    return filters.select_columns(
        _t(spark, source_dir, "shop_customers"), ["first_name", "last_name", "city"])


CUSTOMER_CONTACT_COLUMNS_SQL = "SELECT first_name, last_name, city FROM shop_customers"


def orders_with_status(spark: SparkSession, source_dir: str,
                       status: str = "Delivered") -> DataFrame:
    """Orders whose status is exactly ``status``."""
    return filters.orders_with_status(_t(spark, source_dir, "shop_orders"), status)


ORDERS_WITH_STATUS_SQL = "SELECT * FROM shop_orders WHERE status = 'Delivered'"


def products_above_price(spark: SparkSession, source_dir: str, category: str = "Electronics",
                         price: float = 2000) -> DataFrame:
    """Products of one category priced above a threshold."""
    return filters.products_above_price(_t(spark, source_dir, "shop_products"), category, price)


PRODUCTS_ABOVE_PRICE_SQL = (
    "SELECT * FROM shop_products WHERE category = 'Electronics' AND unit_price > 2000"
)


def customers_joined_between(spark: SparkSession, source_dir: str, state: str = "Babaizu Vale",
                             start: str = "2024-01-01", end: str = "2024-12-31") -> DataFrame:
    """Customers of one state who joined within a date range."""
    return filters.customers_joined_between(
        _t(spark, source_dir, "shop_customers"), state, start, end)


CUSTOMERS_JOINED_BETWEEN_SQL = """
SELECT * FROM shop_customers
WHERE state = 'Babaizu Vale' AND join_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
"""


def orders_in_period(spark: SparkSession, source_dir: str, start: str = "2024-08-10",
                     end: str = "2024-08-25", exclude: str = "Cancelled") -> DataFrame:
    """Orders placed within a date range, cancelled ones left out."""
    return filters.orders_in_period(_t(spark, source_dir, "shop_orders"), start, end, exclude)


ORDERS_IN_PERIOD_SQL = """
SELECT * FROM shop_orders
WHERE order_date BETWEEN DATE '2024-08-10' AND DATE '2024-08-25' AND status <> 'Cancelled'
"""


def customers_joined_in_year(spark: SparkSession, source_dir: str, year: int = 2024
                             ) -> DataFrame:
    """Customers who joined in one calendar year."""
    return filters.customers_joined_in_year(_t(spark, source_dir, "shop_customers"), year)


CUSTOMERS_JOINED_IN_YEAR_SQL = """
SELECT * FROM shop_customers
WHERE join_date >= DATE '2024-01-01' AND join_date < DATE '2025-01-01'
"""


def order_by_id(spark: SparkSession, source_dir: str, order_id: int = 1011) -> DataFrame:
    """Every row of one order key."""
    return filters.order_by_id(_t(spark, source_dir, "shop_orders"), order_id)


ORDER_BY_ID_SQL = "SELECT * FROM shop_orders WHERE order_id = 1011"


def product_price_tiers(spark: SparkSession, source_dir: str, low: float = 1000,
                        high: float = 3000) -> DataFrame:
    """Every product with its price tier."""
    return filters.price_tiers(_t(spark, source_dir, "shop_products"), low, high)


PRODUCT_PRICE_TIERS_SQL = """
SELECT product_name, unit_price,
       CASE WHEN unit_price < 1000 THEN 'Budget'
            WHEN unit_price BETWEEN 1000 AND 3000 THEN 'Mid-Range'
            ELSE 'Premium' END AS price_tier
FROM shop_products
"""


def distinct_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct product categories."""
    return aggregates.distinct_categories(_t(spark, source_dir, "shop_products"))


DISTINCT_CATEGORIES_SQL = "SELECT DISTINCT category FROM shop_products"


def avg_price_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average product price per category."""
    return aggregates.avg_price_by_category(_t(spark, source_dir, "shop_products"))


AVG_PRICE_BY_CATEGORY_SQL = (
    "SELECT category, avg(unit_price) AS avg_price FROM shop_products GROUP BY category"
)


def categories_above_avg_price(spark: SparkSession, source_dir: str,
                               threshold: float = 2000) -> DataFrame:
    """Categories whose average price exceeds ``threshold``."""
    return aggregates.categories_above_avg_price(
        _t(spark, source_dir, "shop_products"), threshold)


CATEGORIES_ABOVE_AVG_PRICE_SQL = """
SELECT category, avg(unit_price) AS avg_price FROM shop_products GROUP BY category
HAVING avg(unit_price) > 2000
"""


def delivery_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered against all other orders, in one row."""
    return aggregates.delivery_split(_t(spark, source_dir, "shop_orders"))


DELIVERY_SPLIT_SQL = """
SELECT CAST(sum(CASE WHEN status = 'Delivered' THEN 1 ELSE 0 END) AS BIGINT) AS Delivered,
       CAST(sum(CASE WHEN status <> 'Delivered' THEN 1 ELSE 0 END) AS BIGINT) AS Not_Delivered
FROM shop_orders
"""


def order_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of order rows."""
    return aggregates.order_count(_t(spark, source_dir, "shop_orders"))


ORDER_COUNT_SQL = "SELECT count(*) AS total_orders FROM shop_orders"


def revenue_for_status(spark: SparkSession, source_dir: str,
                       status: str = "Delivered") -> DataFrame:
    """Total order value of orders with one status."""
    return aggregates.revenue_for_status(_t(spark, source_dir, "shop_orders"), status)


REVENUE_FOR_STATUS_SQL = (
    "SELECT sum(total_amount) AS revenue FROM shop_orders WHERE status = 'Delivered'"
)


def status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order count and value per status, highest value first."""
    return aggregates.status_summary(_t(spark, source_dir, "shop_orders"))


STATUS_SUMMARY_SQL = """
SELECT status, count(*) AS order_count, sum(total_amount) AS revenue FROM shop_orders
GROUP BY status ORDER BY revenue DESC NULLS LAST
"""


def price_range_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Highest and lowest price per category."""
    return aggregates.price_range_by_category(_t(spark, source_dir, "shop_products"))


PRICE_RANGE_BY_CATEGORY_SQL = """
SELECT category, max(unit_price) AS most_expensive, min(unit_price) AS cheapest
FROM shop_products GROUP BY category
"""


def customer_order_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, delivered revenue and first/last order dates per customer."""
    return aggregates.customer_order_history(
        _t(spark, source_dir, "shop_customers"), _t(spark, source_dir, "shop_orders"))


CUSTOMER_ORDER_HISTORY_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders),
c AS (SELECT DISTINCT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)
SELECT c.customer_id, count(DISTINCT o.order_id) AS orders,
       sum(CASE WHEN o.status = 'Delivered' THEN o.total_amount END) AS delivered_revenue,
       min(o.order_date) AS first_order_date, max(o.order_date) AS last_order_date
FROM c LEFT JOIN o ON o.customer_id = c.customer_id
GROUP BY c.customer_id
"""


def product_units_sold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units sold, item revenue after discount and stock per product."""
    return aggregates.product_units_sold(
        _t(spark, source_dir, "shop_products"), _t(spark, source_dir, "shop_order_items"))


PRODUCT_UNITS_SOLD_SQL = """
WITH i AS (SELECT DISTINCT * FROM shop_order_items)
SELECT p.product_id, p.product_name, CAST(coalesce(sum(i.quantity), 0) AS BIGINT) AS units_sold,
       coalesce(sum(i.quantity * i.unit_price * (1 - coalesce(i.discount_pct, 0) / 100.0)), 0)
           AS item_revenue,
       p.stock_qty
FROM shop_products p LEFT JOIN i ON i.product_id = p.product_id
GROUP BY p.product_id, p.product_name, p.stock_qty
"""


def orders_with_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order with its customer's name."""
    return joins.orders_with_customers(
        _t(spark, source_dir, "shop_orders"), _t(spark, source_dir, "shop_customers"))


ORDERS_WITH_CUSTOMERS_SQL = """
SELECT o.order_id, o.order_date, c.first_name, c.last_name, o.total_amount
FROM shop_orders o JOIN shop_customers c ON c.customer_id = o.customer_id
"""


def customers_with_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer with each of its orders, customers without orders kept."""
    return joins.customers_with_orders(
        _t(spark, source_dir, "shop_customers"), _t(spark, source_dir, "shop_orders"))


CUSTOMERS_WITH_ORDERS_SQL = """
SELECT c.*, o.order_id, o.order_date
FROM shop_customers c LEFT JOIN shop_orders o ON o.customer_id = c.customer_id
"""


def order_item_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each item with its order and product name at the item's price."""
    return joins.order_item_details(
        _t(spark, source_dir, "shop_orders"), _t(spark, source_dir, "shop_order_items"),
        _t(spark, source_dir, "shop_products"))


ORDER_ITEM_DETAILS_SQL = """
SELECT o.order_id, p.product_name, i.quantity, i.unit_price, i.discount_pct
FROM shop_orders o JOIN shop_order_items i ON i.order_id = o.order_id
JOIN shop_products p ON p.product_id = i.product_id
"""


def orders_right_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order with its customer, orders of unknown customers kept."""
    return joins.customers_orders_right(
        _t(spark, source_dir, "shop_customers"), _t(spark, source_dir, "shop_orders"))


ORDERS_RIGHT_CUSTOMERS_SQL = """
SELECT c.customer_id, c.first_name, c.last_name, o.order_id, o.customer_id AS order_customer_id,
       o.order_date, o.status, o.total_amount
FROM shop_customers c RIGHT JOIN shop_orders o ON o.customer_id = c.customer_id
"""


def customers_orders_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers matched with orders, unmatched rows of both sides kept."""
    return joins.customers_orders_full(
        _t(spark, source_dir, "shop_customers"), _t(spark, source_dir, "shop_orders"))


CUSTOMERS_ORDERS_FULL_SQL = """
SELECT c.customer_id, c.first_name, c.last_name, o.order_id, o.customer_id AS order_customer_id,
       o.order_date, o.status, o.total_amount
FROM shop_customers c FULL JOIN shop_orders o ON o.customer_id = c.customer_id
"""


def category_item_revenue(spark: SparkSession, source_dir: str,
                          status: str = "Delivered") -> DataFrame:
    """Item revenue after discount per product category, over delivered orders."""
    return aggregates.category_item_revenue(
        _t(spark, source_dir, "shop_orders"), _t(spark, source_dir, "shop_order_items"),
        _t(spark, source_dir, "shop_products"), status)


CATEGORY_ITEM_REVENUE_SQL = """
WITH done AS (SELECT DISTINCT order_id FROM shop_orders WHERE status = 'Delivered'),
i AS (SELECT DISTINCT * FROM shop_order_items)
SELECT p.category, count(*) AS items, CAST(sum(i.quantity) AS BIGINT) AS units,
       sum(i.quantity * i.unit_price * (1 - coalesce(i.discount_pct, 0) / 100.0)) AS revenue
FROM i JOIN shop_products p ON p.product_id = i.product_id
WHERE i.order_id IN (SELECT order_id FROM done)
GROUP BY p.category
"""


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active customers per join-month cohort and order month."""
    return aggregates.join_month_cohorts(
        _t(spark, source_dir, "shop_customers"), _t(spark, source_dir, "shop_orders"))


CUSTOMER_COHORTS_SQL = """
WITH c AS (SELECT customer_id, CAST(date_trunc('month', min(join_date)) AS DATE) AS cohort_month
           FROM shop_customers WHERE customer_id IS NOT NULL AND join_date IS NOT NULL
           GROUP BY customer_id),
a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month
      FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)
SELECT c.cohort_month, a.order_month,
       CAST(date_diff('month', c.cohort_month, a.order_month) AS INTEGER) AS months_since_join,
       count(*) AS active_customers,
       (SELECT count(*) FROM c e JOIN a b ON b.customer_id = e.customer_id
        WHERE e.cohort_month = c.cohort_month AND b.order_month < e.cohort_month)
       AS months_before_joining
FROM c JOIN a ON a.customer_id = c.customer_id
WHERE a.order_month >= c.cohort_month
GROUP BY c.cohort_month, a.order_month
"""
