"""Cleaning steps for the listings export and the whole clean-up job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import MISSING_MARKER, plain_number, pseudo_random_int, strip_chars

# Characters removed from price text before parsing: rupee sign, comma, double quote.
PRICE_NOISE = '₹,"'


def fill_missing(
    df: DataFrame,
    value: str = MISSING_MARKER,
    columns: Sequence[str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Replace NULL with a text marker.

    With ``columns=None`` string columns are filled.  A named non-string
    column is converted to text first, so it holds its values as text or the
    marker.  Columns in ``keep`` are never touched.
    """
    if columns is None:
        targets = {c for c, t in df.dtypes if t == "string"}
    else:
        targets = set(columns)
    targets -= set(keep)
    return df.select(
        *[
            F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(value)).alias(c)
            if c in targets
            else F.col(f"`{c}`")
            for c in df.columns
        ]
    )


def coerce_numeric(df: DataFrame, col: str, default: float | None = 0.0) -> DataFrame:
    """Parse ``col`` as a double; missing or non-numeric text becomes ``default``."""
    return df.withColumn(col, plain_number(col, default))


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of each row equal in every column (NULL equals NULL)."""
    return df.dropDuplicates()


def parse_price(df: DataFrame, col: str, strip: str = PRICE_NOISE) -> DataFrame:
    """Delete currency signs, commas and quotes, then parse; failures stay NULL."""
    return df.withColumn(col, plain_number(strip_chars(col, strip)))


def listing_key(df: DataFrame) -> Column:
    """Stable per-row key of a listing: its code and scrape time."""
    return F.concat_ws(":", F.col("listing_id"), F.unix_micros("scraped_at").cast("string"))


def add_quantity(
    df: DataFrame,
    key: Column | Sequence[str] | None = None,
    low: int = 1,
    high: int = 5,
    seed: int = 42,
    name: str = "quantity",
) -> DataFrame:
    """Add an integer from ``low`` to ``high`` fixed by the row key and seed.

    ``key`` is a column expression or a list of key column names; without it
    every column of the row is part of the key.
    """
    if key is None or not isinstance(key, Column):
        names = list(key) if key is not None else df.columns
        key = F.concat_ws("\u0001", *[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("\u0000"))
                                      for c in names])
    return df.withColumn(name, pseudo_random_int(key, low, high, seed))


def line_total(df: DataFrame, price: str = "final_price", quantity: str = "quantity",
               name: str = "total_amount") -> DataFrame:
    """``price * quantity``; NULL when the price is NULL."""
    return df.withColumn(name, F.col(price) * F.col(quantity))


def fill_and_rate(df: DataFrame, rating: str = "rating", keep: Sequence[str] = ("scraped_at",)
                  ) -> DataFrame:
    """The first two clean-up steps: fill gaps and repair ratings.

    Every NULL outside ``keep`` becomes the text marker (numeric columns turn
    into text), and the rating becomes a double with 0 for anything unreadable.
    """
    filled = fill_missing(df, columns=[c for c in df.columns if c not in keep], keep=keep)
    return coerce_numeric(filled, rating, 0.0)


def repair_listings(df: DataFrame, rating: str = "rating", keep: Sequence[str] = ("scraped_at",)
                    ) -> DataFrame:
    """The first three clean-up steps: fill gaps, repair ratings, drop repeated rows."""
    return drop_duplicate_rows(fill_and_rate(df, rating, keep))


def clean_listings(df: DataFrame, price: str = "final_price",
                   key_cols: Sequence[str] | None = None) -> DataFrame:
    """The whole listings clean-up, in order: fill, rating, dedupe, price, quantity, total.

    The order matters: deduplication follows the fills, so rows differing only
    by a missing or zero rating merge, and precedes price parsing, so rows
    differing only in price formatting both stay.  One shuffle (the dedupe).
    The quantity is keyed by ``key_cols`` when given, else by listing code and
    scrape time.
    """
    repaired = repair_listings(df)
    priced = parse_price(repaired, price)
    key = list(key_cols) if key_cols else listing_key(priced)
    with_qty = add_quantity(priced, key=key)
    return line_total(with_qty, price=price)
