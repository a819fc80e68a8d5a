"""Reports over the cleaned listings: price history per listing and quality per seller."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import clean


def price_history(raw: DataFrame) -> DataFrame:
    """Per listing code across its re-scrapes: scrapes, first/last time and prices.

    Rows are the cleaned listings (filled, rating repaired, repeats dropped,
    price parsed).  ``first_price`` is the lowest usable price among the
    earliest scrapes and ``last_price`` the highest among the latest; both
    come from ordered structs inside one aggregate, so a listing is scanned
    once and never joined back.
    """
    rows = clean.parse_price(clean.repair_listings(raw), "final_price")
    price = F.col("final_price")
    first = F.min(F.struct(F.col("scraped_at"), price.isNull(), price))
    last = F.max(F.struct(F.col("scraped_at"), price.isNotNull(), price))
    return rows.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("scrapes"),
        F.min("scraped_at").alias("first_scraped_at"),
        F.max("scraped_at").alias("last_scraped_at"),
        first.getField("final_price").alias("first_price"),
        last.getField("final_price").alias("last_price"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
    )


def seller_quality(raw: DataFrame) -> DataFrame:
    """Per seller: cleaned listings, share with a usable price, mean rating, repeats removed.

    Repeats removed are the filled and rating-repaired rows of the seller minus
    its rows after de-duplication.  Both counts are aggregates per seller, and
    a seller with most of the rows collapses map-side in each.
    """
    repaired = clean.fill_and_rate(raw)
    before = repaired.groupBy("seller").agg(F.count(F.lit(1)).alias("_before"))
    cleaned = clean.parse_price(clean.drop_duplicate_rows(repaired), "final_price")
    after = cleaned.groupBy("seller").agg(
        F.count(F.lit(1)).alias("listings"),
        (F.count("final_price") / F.count(F.lit(1))).alias("priced_share"),
        F.avg("rating").alias("avg_rating"),
    )
    return after.join(before, "seller").select(
        "seller", "listings", "priced_share", "avg_rating",
        (F.col("_before") - F.col("listings")).alias("repeats_removed"),
    )


def marketplace_prices(raw: DataFrame) -> DataFrame:
    """Per product on at least two marketplaces: its price range and the cheapest marketplace.

    A product is a title whatever its case and spacing.  A marketplace's price is that of its
    latest scrape, the lowest one if several share the time.
    """
    rows = clean.parse_price(clean.repair_listings(raw), "final_price")
    title = F.trim(F.regexp_replace(F.lower("title"), r"(?U)\s+", " "))
    latest = F.max(F.struct("scraped_at", (-F.col("final_price")).alias("negated")))
    prices = (
        rows.where("final_price is not null").withColumn("product", title)
        .where(~F.col("product").isin("", clean.MISSING_MARKER.lower()))
        .groupBy("product", "source").agg((-latest.getField("negated")).alias("price"))
    )
    return prices.groupBy("product").agg(
        F.count(F.lit(1)).alias("marketplaces"),
        F.min("price").alias("lowest_price"),
        F.max("price").alias("highest_price"),
        F.min(F.struct("price", "source")).getField("source").alias("cheapest_source"),
    ).where("marketplaces > 1")
