"""Ranking reports and running totals.

Global rankings with a limit rank only the top rows; the full ranking uses
the bucketed :func:`~tillroll.operators.ranking.global_rank`.  Running totals
run over one row per day or month, a set bounded by the calendar rather than
by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import money, parse_mdy
from tillroll.operators.aggregates import customer_totals, location_counts, sales_totals
from tillroll.operators.normalize import customers_as_joined
from tillroll.operators.ranking import global_rank, rank_top_k


def rank_customers(lines: DataFrame, k: int = 15) -> DataFrame:
    """First ``k`` customers by rounded total with ``rank`` and ``dense_rank``."""
    totals = sales_totals(lines)
    desc = F.col("total_sales").desc_nulls_last()
    return rank_top_k(
        totals, [desc], k, tiebreak=[F.col("customer_id")], rank_col="rank", dense_col="dense_rank"
    ).select("customer_id", "total_sales", "rank", "dense_rank")


def number_lines_per_customer(lines: DataFrame, k: int = 15) -> DataFrame:
    """Lines numbered per customer by sales descending; first ``k`` by customer and number.

    The first ``k`` rows in (customer, number) order are the first ``k`` lines in
    (customer, sales desc) order, and every line ahead of a kept line within its
    customer is kept too, so numbering the ``k`` kept rows gives the true numbers.
    """
    order = [F.col("customer_id").asc_nulls_first(), F.col("sales").desc_nulls_last(),
             F.col("row_id").asc_nulls_first(), F.col("order_id").asc_nulls_first()]
    kept = lines.orderBy(*order).limit(k)
    w = Window.partitionBy("customer_id").orderBy(*order[1:])
    return (
        kept.withColumn("sales_rank_per_customer", F.row_number().over(w))
        .select("customer_id", "order_id", money("sales").alias("sales"),
                "sales_rank_per_customer")
        .orderBy("customer_id", "sales_rank_per_customer")
    )


def _group_totals(lines: DataFrame, customers: DataFrame, with_profit: bool) -> DataFrame:
    """Totals per (customer, name, segment) after joining lines to customers rows as recorded."""
    totals = customer_totals(lines)
    groups = location_counts(customers, ["customer_id", "customer_name", "segment"])
    cols = [
        "customer_id", "customer_name", "segment",
        money(F.col("sales_sum") * F.col("_m")).alias("total_sales"),
    ]
    if with_profit:
        cols.append(money(F.col("profit_sum") * F.col("_m")).alias("total_profit"))
    return groups.join(totals, "customer_id").select(*cols)


def top_customers_with_profit(lines: DataFrame, customers: DataFrame, k: int = 3,
                              fan_out: bool = True) -> DataFrame:
    """Top ``k`` (customer, name, segment) groups by sales with profit and rank.

    With ``fan_out`` the customers table is joined as recorded, so a line counts
    once per matching customers row; without it, once per customer.
    """
    grouped = _group_totals(lines, customers_as_joined(customers, fan_out), with_profit=True)
    return rank_top_k(
        grouped, [F.col("total_sales").desc_nulls_last()], k,
        tiebreak=[F.col("customer_id"), F.col("customer_name"), F.col("segment")],
    ).select("customer_name", "segment", "total_sales", "total_profit", "rank")


def bottom_customers(lines: DataFrame, customers: DataFrame, k: int = 5,
                     fan_out: bool = True) -> DataFrame:
    """Lowest ``k`` (customer, name, segment) groups by sales, ascending ``low_rank``."""
    grouped = _group_totals(lines, customers_as_joined(customers, fan_out), with_profit=False)
    return rank_top_k(
        grouped, [F.col("total_sales").asc_nulls_first()], k,
        tiebreak=[F.col("customer_id"), F.col("customer_name"), F.col("segment")],
        rank_col="low_rank",
    ).select("customer_name", "segment", "total_sales", "low_rank")


def customer_ranking(lines: DataFrame, customers: DataFrame, fan_out: bool = True) -> DataFrame:
    """Every customers row of a customer with lines, ranked by the customer's total."""
    totals = sales_totals(lines)
    rows = customers_as_joined(customers, fan_out).select("customer_id", "customer_name").join(
        totals, "customer_id")
    ranked = global_rank(rows, "total_sales", descending=True, nulls_last=True)
    return ranked.select("customer_name", "total_sales", "rank").orderBy(
        "rank", "customer_name"
    )


def top_customers(lines: DataFrame, raw: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best customers by rounded total, one row per name spelling, with rank.

    Each customer has at least one name, so the ``k`` best name rows belong to
    the ``k`` best customers: totals are cut to ``k`` first, then names of just
    those customers are looked up and ranked.
    """
    totals = sales_totals(lines)
    desc = F.col("total_sales").desc_nulls_last()
    best = totals.orderBy(desc, "customer_id").limit(k)
    # At most k customers: broadcasting them filters the export where it is read.
    named = (
        raw.select("customer_id", "customer_name")
        .join(F.broadcast(best), "customer_id")
        .distinct()
    )
    return rank_top_k(
        named, [desc], k, tiebreak=[F.col("customer_id"), F.col("customer_name")]
    ).select("customer_name", "total_sales", "rank")


def _running(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Running sum of ``value`` in ``key`` order (one row per key)."""
    w = Window.orderBy(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.sum(value).over(w))


def daily_sales(lines: DataFrame) -> DataFrame:
    """Per order day (``M/D/YYYY`` text read as a date): the day's sales."""
    return (
        lines.withColumn("order_day", parse_mdy("order_date"))
        .where(F.col("order_day").isNotNull())
        .groupBy("order_day")
        .agg(F.sum("sales").alias("daily_sales"))
    )


def cumulative_daily_sales(lines: DataFrame) -> DataFrame:
    """Sales per order day with a running total across days."""
    return cumulative_daily_sales_from(daily_sales(lines))


def cumulative_daily_sales_from(day_totals: DataFrame) -> DataFrame:
    """Add ``cumulative_sales`` to a table of ``order_day, daily_sales`` rows."""
    return _running(day_totals, "order_day", "daily_sales", "cumulative_sales").select(
        "order_day", "daily_sales", "cumulative_sales"
    )


def monthly_sales_trend(lines: DataFrame) -> DataFrame:
    """Per month: sales, profit, distinct orders and a running sales total."""
    monthly = (
        lines.withColumn("month", F.trunc(parse_mdy("order_date"), "month"))
        .where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(
            F.sum("sales").alias("sales"),
            F.sum("profit").alias("profit"),
            F.count_distinct("order_id").alias("orders"),
        )
    )
    return _running(monthly, "month", "sales", "cumulative_sales").select(
        "month", "sales", "profit", F.col("orders").cast("bigint"), "cumulative_sales"
    )
