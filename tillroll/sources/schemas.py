"""Declared schemas of the project's tables.

Reading with a declared schema skips inference, fixes column order and types,
and still lets Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES = {
    "string": StringType(), "bigint": LongType(), "double": DoubleType(),
    "date": DateType(), "timestamp": TimestampType(), "boolean": BooleanType(),
}


def _schema(columns: str) -> StructType:
    """A nullable schema from ``"name type, name type"`` with simple type names."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

LISTINGS = _schema(
    "listing_id string, title string, brand string, category string, rating string, "
    "reviews_count bigint, initial_price string, final_price string, seller string, "
    "source string, scraped_at timestamp"
)

STORE_LINES = _schema(
    "row_id bigint, order_id string, order_date string, ship_date string, ship_mode string, "
    "customer_id string, customer_name string, segment string, country string, city string, "
    "state string, postal_code string, region string, product_id string, category string, "
    "sub_category string, product_name string, sales double, quantity bigint, "
    "discount double, profit double"
)

SHOP_CUSTOMERS = _schema(
    "customer_id bigint, first_name string, last_name string, email string, city string, "
    "state string, join_date date, is_premium boolean"
)

SHOP_PRODUCTS = _schema(
    "product_id bigint, product_name string, category string, brand string, "
    "unit_price double, stock_qty bigint"
)

SHOP_ORDERS = _schema(
    "order_id bigint, customer_id bigint, order_date date, status string, total_amount double"
)

SHOP_ORDER_ITEMS = _schema(
    "item_id bigint, order_id bigint, product_id bigint, quantity bigint, "
    "unit_price double, discount_pct double"
)

NEW_ORDERS = _schema(
    "order_id bigint, batch_id bigint, customer_id bigint, order_date date, "
    "total_amount double, received_at timestamp"
)

NEW_ORDER_ITEMS = _schema(
    "item_id bigint, batch_id bigint, order_id bigint, product_id bigint, quantity bigint, "
    "unit_price double, received_at timestamp"
)

# Cleaned listings as the export writes them.
CLEAN_LISTINGS = _schema(
    "listing_id string, title string, brand string, category string, rating double, "
    "reviews_count string, initial_price string, final_price double, seller string, "
    "source string, scraped_at timestamp, quantity bigint, total_amount double"
)

SCHEMAS: dict[str, StructType] = {
    "listings": LISTINGS,
    "store_lines": STORE_LINES,
    "shop_customers": SHOP_CUSTOMERS,
    "shop_products": SHOP_PRODUCTS,
    "shop_orders": SHOP_ORDERS,
    "shop_order_items": SHOP_ORDER_ITEMS,
    "new_orders": NEW_ORDERS,
    "new_order_items": NEW_ORDER_ITEMS,
}
