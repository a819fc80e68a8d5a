"""Reports built on scalar and correlated subqueries, expressed set-wise.

Scalar thresholds use ``DataFrame.scalar()``, which Spark runs once as a
subquery and feeds to the filter as a value; no cross join is formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import money
from tillroll.operators.aggregates import sales_totals
from tillroll.operators.joins import with_customer_names
from tillroll.operators.normalize import customers_as_joined
from tillroll.operators.ranking import sort_rows, top_k
from tillroll.sources.tables import ensure_checkpoint_dir


def above_average_lines(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest lines among those above the unrounded mean line value.

    The largest lines are cut first and compared with the mean afterwards.  The
    comparison then stays out of the work that finds the lines, so Spark does that
    work once for both.
    """
    mean = lines.agg(F.avg("sales")).scalar()
    top = top_k(lines, [F.col("sales").desc(), "row_id", "order_id", "product_id"], k)
    return top.where(F.col("sales") > mean).select(
        "order_id", "customer_id", "product_id", money("sales").alias("sales"))


def best_lines(lines: DataFrame) -> DataFrame:
    """Every line whose sales equals its customer's highest; ties all kept, NULL never.

    The per-customer maximum comes from an aggregate and is joined back on
    (customer, value): a customer holding a large share of the lines is spread
    over many join keys rather than forming one window partition.
    """
    best = lines.groupBy("customer_id").agg(F.max("sales").alias("sales"))
    return lines.join(best.where(F.col("sales").isNotNull()), ["customer_id", "sales"])


def best_line_per_customer(lines: DataFrame, customers: DataFrame, k: int = 10,
                           fan_out: bool = True) -> DataFrame:
    """Top ``k`` (best line, customers row) pairs by the line's rounded sales.

    Every best line has at least one customers row, so the ``k`` best pairs
    come from the ``k`` best lines: those are cut first, then fanned out to
    their customers rows (a broadcast of ``k`` rows), then cut again.
    """
    top = (
        best_lines(lines)
        .orderBy(F.col("sales").desc(), "customer_id", "row_id", "order_id")
        .limit(k)
        .select("customer_id", "order_id", "row_id", "sales")
    )
    fan = customers_as_joined(customers, fan_out).select("customer_id", "customer_name").join(
        F.broadcast(top), "customer_id"
    )
    return (
        fan.orderBy(F.col("sales").desc(), "customer_id", "row_id", "order_id",
                    F.col("customer_name").asc_nulls_first())
        .limit(k)
        .select("customer_id", "customer_name", "order_id",
                money("sales").alias("max_order_sales"))
    )


def above_average_spenders(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` biggest customers whose unrounded total beats the mean customer total."""
    totals = sales_totals(lines, rounded=False)
    mean = totals.agg(F.avg("total_sales")).scalar()
    kept = totals.where(F.col("total_sales") > mean)
    return top_k(kept, [F.col("total_sales").desc(), "customer_id"], k).select(
        "customer_id", money("total_sales").alias("total_sales"))


def above_average_customers(lines: DataFrame, names: DataFrame) -> DataFrame:
    """All customers, per name spelling, whose rounded total beats the mean rounded total.

    The mean is taken over customer ids before names are attached, so a name
    spelled two ways does not weigh twice.  The totals, one row per customer, are
    stored for the mean and the comparison.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    totals = sales_totals(lines, rounded=True).checkpoint()
    mean = totals.agg(F.avg("total_sales")).scalar()
    kept = totals.where(F.col("total_sales") > mean)
    return sort_rows(
        with_customer_names(kept, names).select("customer_name", "total_sales"),
        [F.col("total_sales").desc(), "customer_name"],
    )
