"""Inserting incoming orders and items into the stored shop tables, row by row.

Unlike an order batch, each row is judged by itself: sound rows are added and the others
set aside.  Storage layout under the output folder, where ``A`` names an attempt::

    shop_orders/v=...             the tables as first filled, with key ranges per file
    added/shop_orders/A           rows that one run added, likewise
    rejected/shop_orders/A        rows that it set aside, with the rules that they break
    inserts/N                     names the attempt that counts as run N

A run counts once it has created its file in ``inserts``, which only one attempt can.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import changes, constraints
from tillroll.operators.loading import BROKEN, judge_rows
from tillroll.plans.shop_checks import LOAD_STEPS_SQL, load_shop_tables
from tillroll.sources.keyed import rows_with_keys, write_by_key
from tillroll.sources.tables import (
    claim,
    claimed_names,
    job_root,
    latest_version,
    read_table,
)

INCOMING = {
    "shop_orders": ("new_orders", changes.ORDER_DEFAULTS),
    "shop_order_items": ("new_order_items", changes.ITEM_DEFAULTS),
}


def stored_paths(spark: SparkSession, root: str, table: str) -> list[str]:
    """The folders that hold the rows of a stored table, as first filled and as added."""
    added = claimed_names(spark, f"{root}/inserts") if table in INCOMING else []
    return [latest_version(spark, f"{root}/{table}"), *(f"{root}/added/{table}/{a}" for a in added)]


def insert_order_rows(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add every sound incoming order and item to the stored tables; say which keys were inserted.

    The tables are filled by :func:`load_shop_tables` the first time.  Incoming rows lack a
    status and a discount and take the defaults.  A row is set aside if it has a null,
    breaks a value rule, has a key that is stored or that a different incoming row has, or
    refers to a row that is neither stored nor inserted with it.  Stock doesn't change.
    Rows that an earlier run inserted count as inserted and aren't added again.
    """
    root = out_dir or job_root(spark, "insert_order_rows", source_dir)
    if latest_version(spark, f"{root}/shop_order_items_rejected") is None:  # written last
        load_shop_tables(spark, source_dir, root)
    run = len(claimed_names(spark, f"{root}/inserts")) + 1
    attempt, report, inserted = uuid.uuid4().hex, [], {}
    for table, (source, defaults) in INCOMING.items():  # orders before the items that need them
        like, rules = read_table(spark, source_dir, table), constraints.SHOP_RULES[table]
        incoming = changes.apply_defaults(
            read_table(spark, source_dir, source), defaults, like.schema).select(like.columns)
        paths, key = stored_paths(spark, root, table), rules.key
        earlier = rows_with_keys(like, paths[1:], key, incoming.select(key)) if paths[1:] else like.limit(0)
        earlier = earlier.select(key)
        parents = {}
        for column, (parent, parent_key) in rules.references.items():
            parents[parent] = rows_with_keys(
                read_table(spark, source_dir, parent), stored_paths(spark, root, parent), parent_key,
                incoming.select(column)).select(parent_key)
            if parent in inserted:
                parents[parent] = parents[parent].union(inserted[parent].select(parent_key))
        judged = judge_rows(incoming.join(earlier, key, "left_anti").select(like.columns), rules, parents)
        taken = rows_with_keys(like, paths[:1], key, incoming.select(key)).select(
            key, F.lit(f"stored_key:{key}").alias("_taken"))
        judged = judged.join(taken, key, "left").select(
            *like.columns, F.array_compact(F.array_append(BROKEN, F.col("_taken"))).alias(BROKEN))
        sound = F.size(BROKEN) == 0
        judged = judged.checkpoint()
        write_by_key(judged.where(sound).drop(BROKEN), f"{root}/added/{table}/{attempt}", key)
        judged.where(~sound).write.parquet(f"{root}/rejected/{table}/{attempt}")
        inserted[table] = judged.where(sound)
        report.append(judged.select(key, sound.alias("inserted")).union(
            earlier.withColumn("inserted", F.lit(True))).where(F.col(key).isNotNull()).groupBy(
            F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("row_key")).agg(
            F.bool_or("inserted").alias("inserted")))
    if claim(spark, f"{root}/inserts/{run}", attempt) != attempt:
        return insert_order_rows(spark, source_dir, root)  # judge again, after the run that won
    return report[0].union(report[1])


# The stored tables are those that filling empty tables gives.
INSERT_ORDER_ROWS_SQL = f"""
WITH {LOAD_STEPS_SQL},
customers_f AS (SELECT min(customer_id) AS customer_id FROM customers_s GROUP BY email),
o AS (SELECT DISTINCT order_id, customer_id, order_date, total_amount FROM new_orders),
o_ok AS (SELECT order_id FROM o WHERE order_date IS NOT NULL AND total_amount >= 0
    AND customer_id IN (SELECT customer_id FROM customers_f)
    AND order_id NOT IN (SELECT order_id FROM orders_s)
    AND order_id IN (SELECT order_id FROM o GROUP BY order_id HAVING count(*) = 1)),
i AS (SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price FROM new_order_items),
i_ok AS (SELECT item_id FROM i WHERE quantity > 0 AND unit_price > 0
    AND (order_id IN (SELECT order_id FROM orders_s) OR order_id IN (SELECT order_id FROM o_ok))
    AND product_id IN (SELECT product_id FROM products_s)
    AND item_id NOT IN (SELECT item_id FROM order_items_s)
    AND item_id IN (SELECT item_id FROM i GROUP BY item_id HAVING count(*) = 1))
SELECT DISTINCT 'shop_orders' AS table_name, order_id AS row_key,
       order_id IN (SELECT order_id FROM o_ok) AS inserted FROM o
UNION ALL
SELECT DISTINCT 'shop_order_items', item_id, item_id IN (SELECT item_id FROM i_ok) FROM i
"""
