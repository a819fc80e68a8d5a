"""Projections and predicates over the shop tables.

Every filter is written so Catalyst can push it into the Parquet scan:
equality, comparisons and ``BETWEEN`` on columns; calendar years as date ranges.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import year_bounds


def _date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def select_all(df: DataFrame) -> DataFrame:
    """Every row and column."""
    return df.select("*")


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """A column subset; names with spaces or hyphens are quoted."""
    return df.select(*[F.col(f"`{c}`") for c in cols])


def rated_above(df: DataFrame, threshold: float = 4) -> DataFrame:
    """Rows whose rating is strictly above ``threshold``."""
    return df.where(F.col("rating") > F.lit(threshold))


def orders_with_status(orders: DataFrame, status: str = "Delivered") -> DataFrame:
    """Orders whose status equals ``status`` exactly."""
    return orders.where(F.col("status") == status)


def products_above_price(
    products: DataFrame, category: str = "Electronics", price: float = 2000
) -> DataFrame:
    """Products of one category priced strictly above ``price``."""
    return products.where((F.col("category") == category) & (F.col("unit_price") > F.lit(price)))


def customers_joined_between(
    customers: DataFrame,
    state: str = "Babaizu Vale",
    start: dt.date | str = "2024-01-01",
    end: dt.date | str = "2024-12-31",
) -> DataFrame:
    """Customers of one state who joined from ``start`` to ``end`` inclusive."""
    return customers.where(
        (F.col("state") == state)
        & F.col("join_date").between(F.lit(_date(start)), F.lit(_date(end)))
    )


def orders_in_period(
    orders: DataFrame,
    start: dt.date | str = "2024-08-10",
    end: dt.date | str = "2024-08-25",
    exclude: str = "Cancelled",
) -> DataFrame:
    """Orders from ``start`` to ``end`` inclusive whose status is not ``exclude`` (nor NULL)."""
    return orders.where(
        F.col("order_date").between(F.lit(_date(start)), F.lit(_date(end)))
        & (F.col("status") != exclude)
    )


def filter_year(df: DataFrame, date_col: str, year: int) -> DataFrame:
    """Rows whose date falls in calendar ``year``, as a pushable range."""
    start, end = year_bounds(year)
    return df.where((F.col(date_col) >= F.lit(start)) & (F.col(date_col) < F.lit(end)))


def customers_joined_in_year(customers: DataFrame, year: int = 2024) -> DataFrame:
    """Customers who joined in calendar ``year``."""
    return filter_year(customers, "join_date", year)


def order_by_id(orders: DataFrame, order_id: int = 1011) -> DataFrame:
    """Every row of one order key."""
    return orders.where(F.col("order_id") == F.lit(order_id))


def price_tiers(products: DataFrame, low: float = 1000, high: float = 3000) -> DataFrame:
    """Name, price and tier: Budget below ``low``, Mid-Range to ``high``, else Premium."""
    price = F.col("unit_price")
    tier = (
        F.when(price < F.lit(low), "Budget")
        .when(price.between(F.lit(low), F.lit(high)), "Mid-Range")
        .otherwise("Premium")
    )
    return products.select("product_name", "unit_price", tier.alias("price_tier"))
