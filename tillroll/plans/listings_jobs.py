"""Jobs over the raw product-listings export: profiling, browsing and the clean-up."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import clean, filters, listing_reports, profiling
from tillroll.sources.csv import infer_types, read_csv, read_written_csv, write_csv
from tillroll.sources.schemas import CLEAN_LISTINGS, LISTINGS
from tillroll.sources.tables import job_root, new_version, read_table, run_concurrently

log = logging.getLogger(__name__)

# Stable preview order of the listings export.
PREVIEW_ORDER = ["listing_id", "scraped_at", "title"]


def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "listings")


def listings_head(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """First ``n`` listings by code, scrape time and title."""
    return profiling.head_rows(_raw(spark, source_dir), PREVIEW_ORDER, n)


LISTINGS_HEAD_SQL = """
SELECT * FROM listings
ORDER BY listing_id NULLS FIRST, scraped_at NULLS FIRST, title NULLS FIRST LIMIT 5
"""


def listings_tail(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """Last ``n`` listings of the same order, returned ascending."""
    return profiling.tail_rows(_raw(spark, source_dir), PREVIEW_ORDER, n)


LISTINGS_TAIL_SQL = """
SELECT * FROM (
    SELECT * FROM listings
    ORDER BY listing_id DESC NULLS LAST, scraped_at DESC NULLS LAST, title DESC NULLS LAST
    LIMIT 5)
ORDER BY listing_id NULLS FIRST, scraped_at NULLS FIRST, title NULLS FIRST
"""


def listings_shape(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row and column counts of the export."""
    return profiling.table_shape(_raw(spark, source_dir))


LISTINGS_SHAPE_SQL = (
    f"SELECT count(*) AS row_count, CAST({len(LISTINGS.fields)} AS BIGINT) AS column_count "
    "FROM listings"
)


def listings_schema_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Position, name, type and non-null count of every column."""
    return profiling.schema_summary(_raw(spark, source_dir))


LISTINGS_SCHEMA_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{f.name}' AS column_name, "
    f"'{f.dataType.simpleString()}' AS data_type, count({f.name}) AS non_null FROM listings"
    for i, f in enumerate(LISTINGS.fields)
)


def listings_null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values per column."""
    return profiling.null_counts(_raw(spark, source_dir))


LISTINGS_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, count(*) - count({f.name}) AS null_count FROM listings"
    for f in LISTINGS.fields
)


def listings_duplicate_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows that repeat an earlier row in every column."""
    return profiling.duplicate_count(_raw(spark, source_dir))


LISTINGS_DUPLICATE_COUNT_SQL = (
    "SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicates FROM "
    f"(SELECT count(*) AS n FROM listings GROUP BY {', '.join(f.name for f in LISTINGS.fields)})"
)


def _repaired(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.repair_listings(_raw(spark, source_dir))


def listings_rated_above(spark: SparkSession, source_dir: str, threshold: float = 4
                         ) -> DataFrame:
    """Filled, rating-repaired, deduplicated listings rated above ``threshold``."""
    return filters.rated_above(_repaired(spark, source_dir), threshold)


# SQL for the clean-up steps, one expression per column.
_NUMBER = r"'^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'"


def _parse_sql(expr: str, default: str) -> str:
    trimmed = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({trimmed}, {_NUMBER}) "
            f"THEN TRY_CAST({trimmed} AS DOUBLE) ELSE {default} END")


_FILLED = ", ".join(
    f"coalesce(CAST({f.name} AS VARCHAR), 'Not Available') AS {f.name}"
    if f.name != "scraped_at" else f.name
    for f in LISTINGS.fields
)
_REPAIRED = (
    f"filled AS (SELECT {_FILLED} FROM listings), "
    "repaired AS (SELECT DISTINCT listing_id, title, brand, category, "
    f"{_parse_sql('rating', '0')} AS rating, reviews_count, initial_price, final_price, seller, "
    "source, scraped_at FROM filled)"
)
# Price text with the rupee sign, commas and double quotes deleted.
_PRICE_TEXT = "translate(final_price, '₹,\"', '')"
_CLEANED = (
    _REPAIRED + ", priced AS (SELECT listing_id, title, brand, category, rating, reviews_count, "
    f"initial_price, {_parse_sql(_PRICE_TEXT, 'NULL')} AS final_price, seller, source, "
    "scraped_at FROM repaired)"
)

LISTINGS_RATED_ABOVE_SQL = f"WITH {_REPAIRED} SELECT * FROM repaired WHERE rating > 4"


def listings_category_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per category of the cleaned listings: counts and average price and rating."""
    cleaned = clean.parse_price(_repaired(spark, source_dir), "final_price")
    return cleaned.groupBy("category").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count("final_price").alias("priced"),
        F.avg("final_price").alias("avg_final_price"),
        F.avg("rating").alias("avg_rating"),
    )


LISTINGS_CATEGORY_VALUE_SQL = f"""
WITH {_CLEANED}
SELECT category, count(*) AS listings, count(final_price) AS priced,
       avg(final_price) AS avg_final_price, avg(rating) AS avg_rating
FROM priced GROUP BY category
"""


def clean_listings_export(spark: SparkSession, source_dir: str, out_dir: str | None = None
                          ) -> DataFrame:
    """Clean the export end to end and save it as a CSV folder; return the saved rows.

    The repeated rows are counted (and logged) before they are removed.  Each
    run writes a new CSV folder under ``out_dir``; the result is read back
    from it, so it shows exactly what the files hold.
    """
    return _save_cleaned(
        _raw(spark, source_dir), out_dir or f"{job_root(spark, 'clean_listings_export', source_dir)}/csv")


def _save_cleaned(raw: DataFrame, out_dir: str) -> DataFrame:
    # Each export is a new folder under the output folder; nothing is replaced.
    path = new_version(out_dir)
    # Counting the repeats and writing the cleaned rows are independent jobs over the
    # same input; they run side by side.
    repeated, _ = run_concurrently([
        lambda: profiling.duplicate_count(raw).first()["duplicates"],
        lambda: write_csv(clean.clean_listings(raw), path),
    ])
    log.info("listings export: %d repeated rows before clean-up", repeated)
    return read_written_csv(raw.sparkSession, path, CLEAN_LISTINGS)


CLEAN_LISTINGS_EXPORT_SQL = f"""
WITH {_CLEANED},
q AS (SELECT *, CAST(CAST(('0x' || substr(md5('42:' || listing_id || ':' ||
                CAST(epoch_us(scraped_at) AS VARCHAR)), 1, 8)) AS BIGINT) % 5 + 1 AS BIGINT)
                AS quantity
      FROM priced)
SELECT *, final_price * quantity AS total_amount FROM q
"""


def listing_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per listing code: scrapes, first and last scrape time and price, lowest and highest."""
    return listing_reports.price_history(_raw(spark, source_dir))


LISTING_PRICE_HISTORY_SQL = f"""
WITH {_CLEANED},
t AS (SELECT listing_id, min(scraped_at) AS f, max(scraped_at) AS l FROM priced GROUP BY 1)
SELECT p.listing_id, count(*) AS scrapes, t.f AS first_scraped_at, t.l AS last_scraped_at,
       min(p.final_price) FILTER (WHERE p.scraped_at = t.f) AS first_price,
       max(p.final_price) FILTER (WHERE p.scraped_at = t.l) AS last_price,
       min(p.final_price) AS min_price, max(p.final_price) AS max_price
FROM priced p JOIN t ON t.listing_id = p.listing_id
GROUP BY p.listing_id, t.f, t.l
"""


def seller_listing_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller: cleaned listings, usable-price share, mean rating, repeats removed."""
    return listing_reports.seller_quality(_raw(spark, source_dir))


SELLER_LISTING_QUALITY_SQL = f"""
WITH {_CLEANED},
b AS (SELECT seller, count(*) AS n FROM filled GROUP BY seller)
SELECT p.seller, count(*) AS listings, count(p.final_price) / count(*) AS priced_share,
       avg(p.rating) AS avg_rating, b.n - count(*) AS repeats_removed
FROM priced p JOIN b ON b.seller = p.seller
GROUP BY p.seller, b.n
"""


def marketplace_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prices of the same product across marketplaces, with the cheapest marketplace."""
    return listing_reports.marketplace_prices(_raw(spark, source_dir))


MARKETPLACE_PRICES_SQL = f"""
WITH {_CLEANED},
t AS (SELECT trim(regexp_replace(lower(title), '\\s+', ' ', 'g')) AS product, source, scraped_at,
             final_price FROM priced WHERE final_price IS NOT NULL),
l AS (SELECT product, source, max(scraped_at) AS scraped_at FROM t
      WHERE product NOT IN ('', 'not available') GROUP BY 1, 2),
p AS (SELECT product, source, min(final_price) AS price FROM t JOIN l
      USING (product, source, scraped_at) GROUP BY 1, 2)
SELECT product, count(*) AS marketplaces, min(price) AS lowest_price, max(price) AS highest_price,
       first(source ORDER BY price, source) AS cheapest_source
FROM p GROUP BY product HAVING count(*) > 1
"""


def clean_listings_csv(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """Clean listings from CSV files whose column types the files' content tells."""
    return _save_cleaned(infer_types(read_csv(spark, csv_path, multi_line=True)), out_dir)
