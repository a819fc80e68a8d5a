"""Joins between the shop tables.

Equi-joins on single keys; Catalyst picks broadcast or sort-merge from table
sizes, and adaptive execution splits a skewed key (one customer may hold a
large share of orders) across tasks.  Null keys never match.

Adaptive execution can split a hot key only on a side whose rows the join
does not have to keep when unmatched: both sides of an inner join, the left
of a left outer or anti join, the right of a right outer join.  Outer joins
whose kept side is not the skewed one are therefore written as an inner join
plus the unmatched rows, found with an anti join against distinct keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def orders_with_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order with its customer's name (inner join)."""
    c = customers.select("customer_id", "first_name", "last_name")
    return orders.join(c, "customer_id").select(
        "order_id", "order_date", "first_name", "last_name", "total_amount"
    )


def customers_with_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every customer row with each of its orders; customers without orders once."""
    o = orders.select(
        F.col("customer_id").alias("_order_customer"), "order_id", "order_date"
    )
    matched = customers.join(o, customers["customer_id"] == o["_order_customer"], "inner")
    ordering = orders.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    alone = customers.join(ordering, "customer_id", "left_anti").select(
        *customers.columns,
        F.lit(None).cast("bigint").alias("order_id"),
        F.lit(None).cast("date").alias("order_date"),
    )
    return matched.select(*customers.columns, "order_id", "order_date").unionByName(alone)


def _customer_order_pairs(customers: DataFrame, orders: DataFrame, how: str) -> DataFrame:
    c = customers.select("customer_id", "first_name", "last_name")
    o = orders.select(
        "order_id",
        F.col("customer_id").alias("order_customer_id"),
        "order_date",
        "status",
        "total_amount",
    )
    return c.join(o, c["customer_id"] == o["order_customer_id"], how).select(
        "customer_id", "first_name", "last_name", "order_id", "order_customer_id",
        "order_date", "status", "total_amount",
    )


def customers_orders_right(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every order with its customer; orders with an unknown customer once."""
    return _customer_order_pairs(customers, orders, "right")


def customers_orders_full(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers matched with orders, unmatched rows of both sides kept."""
    matched = _customer_order_pairs(customers, orders, "inner")
    ordering = orders.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    lonely_customers = customers.join(ordering, "customer_id", "left_anti").select(
        "customer_id", "first_name", "last_name",
        *[F.lit(None).cast(t).alias(c) for c, t in (
            ("order_id", "bigint"), ("order_customer_id", "bigint"), ("order_date", "date"),
            ("status", "string"), ("total_amount", "double"))],
    )
    known = customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    lonely_orders = orders.join(known, "customer_id", "left_anti").select(
        F.lit(None).cast("bigint").alias("customer_id"),
        F.lit(None).cast("string").alias("first_name"),
        F.lit(None).cast("string").alias("last_name"),
        "order_id", F.col("customer_id").alias("order_customer_id"), "order_date", "status",
        "total_amount",
    )
    return matched.unionByName(lonely_customers).unionByName(lonely_orders)


def order_item_details(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Each item with its order and product name, at the price charged on the item."""
    i = items.select("order_id", "product_id", "quantity", "unit_price", "discount_pct")
    o = orders.select("order_id")
    p = products.select("product_id", "product_name")
    return (
        i.join(o, "order_id")
        .join(p, "product_id")
        .select("order_id", "product_name", "quantity", "unit_price", "discount_pct")
    )


def with_customer_names(df: DataFrame, names: DataFrame) -> DataFrame:
    """Attach customer names to per-customer results through distinct (id, name) pairs.

    ``names`` may hold several rows per customer (locations, spellings); only
    distinct (id, name) pairs are joined, so locations never multiply rows.
    """
    pairs = names.select("customer_id", "customer_name").distinct()
    return df.join(pairs, "customer_id")
