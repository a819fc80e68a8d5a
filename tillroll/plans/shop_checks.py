"""Shop data checks and changes: validation, stock updates, dated layout, ad hoc SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import changes, constraints, loading
from tillroll.sources import partitioned
from tillroll.sources.keyed import write_by_key
from tillroll.sources.tables import (
    job_root,
    load_table,
    new_version,
    read_current,
    read_table,
    run_sql,
)

SHOP_TABLES = ["shop_customers", "shop_products", "shop_orders", "shop_order_items"]


def validate_shop_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every violation of the shop's keys, required columns, value rules and references."""
    tables = {name: read_table(spark, source_dir, name) for name in SHOP_TABLES}
    return constraints.validate_tables(tables)


VALIDATE_SHOP_TABLES_SQL = """
WITH
pk AS (
    SELECT 'shop_customers' AS table_name, 'customer_id' AS column_name, customer_id AS row_key,
           count(*) AS n FROM shop_customers GROUP BY customer_id
    UNION ALL SELECT 'shop_products', 'product_id', product_id, count(*) FROM shop_products
        GROUP BY product_id
    UNION ALL SELECT 'shop_orders', 'order_id', order_id, count(*) FROM shop_orders
        GROUP BY order_id
    UNION ALL SELECT 'shop_order_items', 'item_id', item_id, count(*) FROM shop_order_items
        GROUP BY item_id),
findings AS (
    SELECT table_name, 'primary_key' AS rule, column_name, row_key, n AS offending_rows FROM pk
    WHERE n > 1 OR row_key IS NULL
    UNION ALL
    SELECT 'shop_customers', 'unique', 'email', customer_id, count(*) FROM shop_customers
    WHERE email IN (SELECT email FROM shop_customers WHERE email IS NOT NULL
                    GROUP BY email HAVING count(*) > 1)
    GROUP BY customer_id
    UNION ALL
    SELECT table_name, rule, column_name, row_key, count(*) FROM (
        SELECT 'shop_customers' AS table_name, 'not_null' AS rule, c AS column_name,
               customer_id AS row_key
        FROM (UNPIVOT (SELECT customer_id,
                       (first_name IS NULL)::INT AS first_name, (last_name IS NULL)::INT AS last_name,
                       (email IS NULL)::INT AS email, (city IS NULL)::INT AS city,
                       (state IS NULL)::INT AS state, (join_date IS NULL)::INT AS join_date
                       FROM shop_customers)
              ON first_name, last_name, email, city, state, join_date INTO NAME c VALUE bad)
        WHERE bad = 1
        UNION ALL
        SELECT 'shop_products', 'not_null', c, product_id
        FROM (UNPIVOT (SELECT product_id, (product_name IS NULL)::INT AS product_name,
                       (category IS NULL)::INT AS category, (brand IS NULL)::INT AS brand,
                       (unit_price IS NULL)::INT AS unit_price, (stock_qty IS NULL)::INT AS stock_qty
                       FROM shop_products)
              ON product_name, category, brand, unit_price, stock_qty INTO NAME c VALUE bad)
        WHERE bad = 1
        UNION ALL
        SELECT 'shop_orders', 'not_null', c, order_id
        FROM (UNPIVOT (SELECT order_id, (customer_id IS NULL)::INT AS customer_id,
                       (order_date IS NULL)::INT AS order_date, (status IS NULL)::INT AS status,
                       (total_amount IS NULL)::INT AS total_amount FROM shop_orders)
              ON customer_id, order_date, status, total_amount INTO NAME c VALUE bad)
        WHERE bad = 1
        UNION ALL
        SELECT 'shop_order_items', 'not_null', c, item_id
        FROM (UNPIVOT (SELECT item_id, (order_id IS NULL)::INT AS order_id,
                       (product_id IS NULL)::INT AS product_id, (quantity IS NULL)::INT AS quantity,
                       (unit_price IS NULL)::INT AS unit_price FROM shop_order_items)
              ON order_id, product_id, quantity, unit_price INTO NAME c VALUE bad)
        WHERE bad = 1
        UNION ALL
        SELECT 'shop_products', 'check', 'unit_price', product_id FROM shop_products
        WHERE unit_price <= 0
        UNION ALL
        SELECT 'shop_products', 'check', 'stock_qty', product_id FROM shop_products
        WHERE stock_qty < 0
        UNION ALL
        SELECT 'shop_orders', 'check', 'total_amount', order_id FROM shop_orders
        WHERE total_amount < 0
        UNION ALL
        SELECT 'shop_order_items', 'check', 'quantity', item_id FROM shop_order_items
        WHERE quantity <= 0
        UNION ALL
        SELECT 'shop_order_items', 'check', 'unit_price', item_id FROM shop_order_items
        WHERE unit_price <= 0
        UNION ALL
        SELECT 'shop_order_items', 'check', 'discount_pct', item_id FROM shop_order_items
        WHERE NOT (discount_pct BETWEEN 0 AND 100)
        UNION ALL
        SELECT 'shop_orders', 'foreign_key', 'customer_id', order_id FROM shop_orders o
        WHERE customer_id IS NOT NULL AND NOT EXISTS (
            SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)
        UNION ALL
        SELECT 'shop_order_items', 'foreign_key', 'order_id', item_id FROM shop_order_items i
        WHERE order_id IS NOT NULL AND NOT EXISTS (
            SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
        UNION ALL
        SELECT 'shop_order_items', 'foreign_key', 'product_id', item_id FROM shop_order_items i
        WHERE product_id IS NOT NULL AND NOT EXISTS (
            SELECT 1 FROM shop_products p WHERE p.product_id = i.product_id)
    ) GROUP BY ALL)
SELECT table_name, rule, column_name, CAST(row_key AS BIGINT) AS row_key,
       CAST(offending_rows AS BIGINT) AS offending_rows FROM findings
"""


def adjust_stock(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lower each product's stock by its incoming ordered quantity; write and return products.

    The updated table is written as the newest version under the output folder.
    """
    products = read_table(spark, source_dir, "shop_products")
    items = read_table(spark, source_dir, "new_order_items")
    path = new_version(out_dir or f"{job_root(spark, 'adjust_stock', source_dir)}/shop_products")
    changes.adjust_stock(products, items).write.parquet(path)
    return spark.read.parquet(path)


ADJUST_STOCK_SQL = """
SELECT p.product_id, p.product_name, p.category, p.brand, p.unit_price,
       CAST(p.stock_qty - coalesce(d.q, 0) AS BIGINT) AS stock_qty
FROM shop_products p
LEFT JOIN (SELECT product_id, sum(quantity) AS q FROM new_order_items GROUP BY product_id) d
    ON d.product_id = p.product_id
"""


def date_partitioned_orders(spark: SparkSession, source_dir: str, start: str = "2024-08-01",
                            end: str = "2024-08-31", out_dir: str | None = None) -> DataFrame:
    """Store orders organised by order year, then read one date range back."""
    path = out_dir or f"{job_root(spark, 'date_partitioned_orders', source_dir)}/shop_orders"
    orders = read_table(spark, source_dir, "shop_orders")
    return partitioned.date_partitioned_scan(
        orders, path, "order_date", start, end, tiebreak=["order_id"])


DATE_PARTITIONED_ORDERS_SQL = """
SELECT * FROM shop_orders WHERE order_date BETWEEN DATE '2024-08-01' AND DATE '2024-08-31'
"""

# A representative ad hoc question: revenue and orders per customer state and order status.
DEFAULT_ADHOC_QUERY = """
SELECT c.state, o.status, count(*) AS orders, sum(o.total_amount) AS revenue
FROM {shop_orders} o JOIN {shop_customers} c ON c.customer_id = o.customer_id
GROUP BY c.state, o.status
"""

ADHOC_TABLES = ["listings", "store_lines", "shop_customers", "shop_products", "shop_orders",
                "shop_order_items"]


def adhoc_sql(spark: SparkSession, source_dir: str, query: str = DEFAULT_ADHOC_QUERY
              ) -> DataFrame:
    """Run ad hoc Spark SQL; ``{table}`` placeholders name the project tables."""
    tables = {name: read_table(spark, source_dir, name) for name in ADHOC_TABLES
              if "{" + name + "}" in query}
    return run_sql(spark, query, **tables)


def load_shop_tables(spark: SparkSession, source_dir: str, out_dir: str | None = None
                     ) -> DataFrame:
    """Fill the four shop tables with every sound row and report how many rows each took.

    Each filled table is a new version under the output folder, sorted by key.  Rejected rows go to
    ``<table>_rejected`` with the rules that they break.
    """
    root = out_dir or job_root(spark, "load_shop_tables", source_dir)
    filled: dict[str, DataFrame] = {}
    report = None
    for name in SHOP_TABLES:  # a table comes after those it refers to
        source = read_table(spark, source_dir, name)
        judged = loading.judge_rows(source, constraints.SHOP_RULES[name], filled)
        load_table(judged, f"{root}/{name}_judged")
        judged = read_current(spark, f"{root}/{name}_judged")
        sound = F.size(loading.BROKEN) == 0
        write_by_key(judged.where(sound).drop(loading.BROKEN), new_version(f"{root}/{name}"),
                     constraints.SHOP_RULES[name].key)
        load_table(judged.where(~sound), f"{root}/{name}_rejected")
        filled[name] = read_current(spark, f"{root}/{name}")
        counts = judged.agg(F.count_if(sound).alias("inserted"), F.count_if(~sound).alias("rejected"))
        row = counts.select(
            F.lit(name).alias("table_name"),
            F.lit(source.count()).cast("bigint").alias("rows_read"), "inserted", "rejected")
        report = row if report is None else report.unionByName(row)
    return report


_LOAD_TEMPLATE = """
{0}_d AS (SELECT DISTINCT * FROM shop_{0}),
{0}_s AS (SELECT * FROM {0}_d WHERE {2} AND {1} IN (
    SELECT {1} FROM {0}_d GROUP BY {1} HAVING count(*) = 1))"""
LOAD_STEPS_SQL = ",".join(_LOAD_TEMPLATE.format(*step) for step in [
    ("customers", "customer_id", "first_name IS NOT NULL AND last_name IS NOT NULL AND email IS NOT "
     "NULL AND city IS NOT NULL AND state IS NOT NULL AND join_date IS NOT NULL"),
    ("products", "product_id", "product_name IS NOT NULL AND category IS NOT NULL AND brand IS NOT "
     "NULL AND unit_price > 0 AND stock_qty >= 0"),
    ("orders", "order_id", "order_date IS NOT NULL AND status IS NOT NULL AND total_amount >= 0 AND "
     "customer_id IN (SELECT min(customer_id) FROM customers_s GROUP BY email)"),
    ("order_items", "item_id", "quantity > 0 AND unit_price > 0 AND coalesce(discount_pct BETWEEN 0 "
     "AND 100, true) AND order_id IN (SELECT order_id FROM orders_s) AND product_id IN (SELECT "
     "product_id FROM products_s)"),
])
LOAD_SHOP_TABLES_SQL = f"""
WITH {LOAD_STEPS_SQL},
n AS (
    SELECT 'shop_customers' AS table_name, (SELECT count(*) FROM shop_customers) AS rows_read,
           (SELECT count(DISTINCT email) FROM customers_s) AS inserted,
           (SELECT count(*) FROM customers_d) AS different
    UNION ALL SELECT 'shop_products', (SELECT count(*) FROM shop_products),
           (SELECT count(*) FROM products_s), (SELECT count(*) FROM products_d)
    UNION ALL SELECT 'shop_orders', (SELECT count(*) FROM shop_orders),
           (SELECT count(*) FROM orders_s), (SELECT count(*) FROM orders_d)
    UNION ALL SELECT 'shop_order_items', (SELECT count(*) FROM shop_order_items),
           (SELECT count(*) FROM order_items_s), (SELECT count(*) FROM order_items_d))
SELECT table_name, rows_read, inserted, different - inserted AS rejected FROM n
"""
