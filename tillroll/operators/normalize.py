"""Split the flat store sales export into customers, products and order lines."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CUSTOMER_COLUMNS = ["customer_id", "customer_name", "segment", "city", "state", "region"]
PRODUCT_COLUMNS = ["product_id", "product_name", "category", "sub_category"]
LINE_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
    "product_id", "sales", "quantity", "discount", "profit",
]
# Types of the fact columns; money stays double, quantity is a 64-bit integer.
LINE_TYPES = {"sales": "double", "quantity": "bigint", "discount": "double", "profit": "double"}


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename export headers such as ``Customer ID`` or ``Sub-Category`` to snake case."""
    def snake(name: str) -> str:
        return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")

    return df.select(*[F.col(f"`{c}`").alias(snake(c)) for c in df.columns])


def extract_customers(raw: DataFrame) -> DataFrame:
    """Every distinct (customer, name, segment, city, state, region) of the export.

    A customer who ships to several places, or whose name is spelled two
    ways, keeps several rows; reports that join this table see that fan-out.
    """
    return raw.select(*CUSTOMER_COLUMNS).distinct()


def extract_products(raw: DataFrame) -> DataFrame:
    """Every distinct (product, name, category, sub-category) of the export."""
    return raw.select(*PRODUCT_COLUMNS).distinct()


def extract_order_lines(raw: DataFrame) -> DataFrame:
    """One row per distinct order line: exact repeats once, restated versions each once.

    Dates stay as exported text; money columns are doubles and quantity a
    bigint, with values unchanged.
    """
    cols = [
        (F.col(c).try_cast(LINE_TYPES[c]) if c in LINE_TYPES else F.col(c)).alias(c)
        for c in LINE_COLUMNS
    ]
    return raw.select(*cols).distinct()


def customer_names(raw: DataFrame) -> DataFrame:
    """Distinct (customer_id, customer_name) pairs; a name spelled two ways gives two rows."""
    return raw.select("customer_id", "customer_name").distinct()


def one_location_per_customer(customers: DataFrame) -> DataFrame:
    """Reduce the customers table to one row per customer id.

    The row kept is the least by (region, state, city, name, segment).  The
    choice is an aggregate (``min`` of a struct), so a customer with many
    recorded locations collapses map-side.
    """
    order = ["region", "state", "city", "customer_name", "segment"]
    least = customers.groupBy("customer_id").agg(F.min(F.struct(*order)).alias("_least"))
    return least.select("customer_id", *[F.col(f"_least.{c}").alias(c) for c in order]).select(
        *CUSTOMER_COLUMNS)


def customers_as_joined(customers: DataFrame, fan_out: bool) -> DataFrame:
    """The customers table as recorded (``fan_out``) or reduced to one row per id."""
    return customers if fan_out else one_location_per_customer(customers)
