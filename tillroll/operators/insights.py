"""Store-level findings: category, sub-category, region and customer-spread summaries.

Reports over "rows" use the distinct rows of the flat export (exact repeats
count once); reports over "lines" use the normalized order-lines table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import money
from tillroll.operators.aggregates import customer_totals, sales_totals
from tillroll.operators.ranking import global_rank
from tillroll.sources.tables import ensure_checkpoint_dir


def distinct_rows(raw: DataFrame) -> DataFrame:
    """The export with exact repeated rows removed (all columns compared)."""
    return raw.dropDuplicates()


def category_summary(rows: DataFrame) -> DataFrame:
    """Sales, profit and row count per category text."""
    return rows.groupBy("category").agg(
        F.sum("sales").alias("total_sales"),
        F.sum("profit").alias("total_profit"),
        F.count(F.lit(1)).alias("lines"),
    )


def discount_vs_profit(rows: DataFrame) -> DataFrame:
    """Mean discount, total profit and row count per sub-category."""
    return rows.groupBy("sub_category").agg(
        F.avg("discount").alias("avg_discount"),
        F.sum("profit").alias("total_profit"),
        F.count(F.lit(1)).alias("lines"),
    )


def regional_performance(rows: DataFrame) -> DataFrame:
    """Sales, profit and margin (profit / sales) per ship-to region."""
    agg = rows.groupBy("region").agg(
        F.sum("sales").alias("total_sales"), F.sum("profit").alias("total_profit")
    )
    return agg.withColumn("margin", F.try_divide("total_profit", "total_sales"))


def above_average_by_category(rows: DataFrame) -> DataFrame:
    """Per category: count and value of rows whose sales beat the overall mean.

    Rows are compared with the mean while they are added up, not filtered before, so
    Spark prepares them once for the mean and the result.
    """
    above = F.col("sales") > rows.agg(F.avg("sales")).scalar()
    return rows.groupBy("category").agg(
        F.count_if(above).alias("above_avg_lines"),
        F.sum(F.when(above, F.col("sales"))).alias("above_avg_sales"),
    ).where("above_avg_lines > 0")


def region_category_sales(rows: DataFrame) -> DataFrame:
    """Sales and profit per (region, category) with each pair's share of its region."""
    pairs = rows.groupBy("region", "category").agg(
        F.sum("sales").alias("sales"),
        F.sum("profit").alias("profit"),
        F.count(F.lit(1)).alias("lines"),
    )
    # One row per category within a region: the window holds a handful of rows.
    region_total = F.sum("sales").over(Window.partitionBy("region"))
    return pairs.withColumn("region_share", F.try_divide(F.col("sales"), region_total))


def revenue_concentration(lines: DataFrame, k: int = 10) -> DataFrame:
    """Share of all sales held by the ``k`` customers with the largest totals."""
    totals = sales_totals(lines, rounded=False).where(F.col("total_sales").isNotNull())
    top = totals.orderBy(F.col("total_sales").desc(), "customer_id").limit(k)
    top_sales = top.agg(F.sum("total_sales")).scalar()
    return lines.agg(F.sum("sales").alias("all_sales")).select(
        F.lit(k).cast("int").alias("k"),
        top_sales.cast("double").alias("top_sales"),
        F.col("all_sales").cast("double").alias("all_sales"),
        F.try_divide(top_sales, F.col("all_sales")).alias("share"),
    )


def customer_sales_deciles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Deciles 1-9 of customer total sales, each an actual customer total.

    ``percentile_approx`` merges per-task sketches, so the spread is measured
    without sorting all customers; with the default accuracy the rank error
    is at most ``n / accuracy``.
    """
    totals = sales_totals(lines, rounded=False).where(F.col("total_sales").isNotNull())
    probs = F.array(*[F.lit(d / 10.0) for d in range(1, 10)])
    q = totals.agg(F.percentile_approx("total_sales", probs, accuracy).alias("_q"))
    return q.select(F.posexplode("_q").alias("_pos", "total_sales")).select(
        (F.col("_pos") + 1).cast("int").alias("decile"), "total_sales"
    )


def customer_scorecard(lines: DataFrame) -> DataFrame:
    """One row per customer: totals, order and line counts, rank and flags.

    The totals are stored once; the ranks and the mean both come from there.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    totals = customer_totals(lines).select(
        "customer_id",
        money("sales_sum").alias("total_sales"),
        money("profit_sum").alias("total_profit"),
        F.col("orders").cast("bigint").alias("orders"),
        F.col("lines").cast("bigint").alias("lines"),
    ).checkpoint()
    ranked = global_rank(totals, "total_sales", descending=True, nulls_last=True,
                         rank_col="sales_rank", materialize=False)
    mean = totals.agg(F.avg("total_sales")).scalar()
    return ranked.select(
        "customer_id", "total_sales", "total_profit", "orders", "lines", "sales_rank",
        (F.col("orders") == 1).alias("single_order"),
        F.coalesce(F.col("total_sales") > mean, F.lit(False)).alias("above_average"),
    )


def shipping_delay_by_mode(lines: DataFrame, late_after_days: int = 4) -> DataFrame:
    """Per ship mode: lines with readable dates, mean days to ship and share shipped late.

    Order and ship dates are ``M/D/YYYY`` text; lines where either does not read
    as a date are left out.
    """
    from tillroll.functions import parse_mdy

    days = F.datediff(parse_mdy("ship_date"), parse_mdy("order_date"))
    dated = lines.select("ship_mode", days.alias("_days")).where(F.col("_days").isNotNull())
    return dated.groupBy("ship_mode").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("_days").alias("avg_days_to_ship"),
        (F.count_if(F.col("_days") > late_after_days) / F.count(F.lit(1))).alias("late_share"),
    )


def product_performance(rows: DataFrame) -> DataFrame:
    """Per (category, product): sales, profit, units, orders, rows and rank in the category.

    Sales and profit are rounded to cents, and ``category_rank`` orders the
    products of a category by the rounded sales, highest first, so equal
    totals tie whatever order the sums were added in.  The rank comes from
    the bucketed grouped rank, so a category holding most of the products is
    still ranked across many tasks.
    """
    per_product = rows.groupBy("category", "product_id").agg(
        money(F.sum("sales")).alias("total_sales"),
        money(F.sum("profit")).alias("total_profit"),
        F.sum("quantity").alias("units"),
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
    )
    return global_rank(per_product, "total_sales", partition_by=["category"],
                       descending=True, nulls_last=True, rank_col="category_rank")


def repeat_customer_rate(raw: DataFrame) -> DataFrame:
    """Customers per segment and ship-to region, and the share with more than one order.

    A customer's orders count wherever they were shipped.
    """
    customer = raw.groupBy("customer_id").agg(
        (F.min("order_id") != F.max("order_id")).cast("double").alias("_repeat"))
    places = raw.select("segment", "region", "customer_id").distinct()
    return places.join(customer, "customer_id").groupBy("segment", "region").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("_repeat").alias("repeat_rate"))


def bought_together(raw: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with its lift over chance.

    An order's basket is its set of products, so repeated and restated lines count
    once.  ``product_a`` comes before ``product_b``.  ``lift`` compares the orders
    that hold both products with what their separate frequencies would give.
    """
    baskets = raw.select("order_id", "product_id").distinct()
    orders = raw.select("order_id").agg(F.count_distinct("order_id")).scalar()
    a = baskets.withColumnRenamed("product_id", "product_a")
    b = baskets.withColumnRenamed("product_id", "product_b")
    pairs = (a.join(b, "order_id").where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    for side in ("a", "b"):
        pairs = pairs.join(sold.select(F.col("product_id").alias(f"product_{side}"),
                                       F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    return pairs.select("product_a", "product_b", "orders_a", "orders_b", "orders_together",
                        lift_over_chance(F.lit(orders)).alias("lift"))


def lift_over_chance(orders: Column) -> Column:
    """How many times more ``orders_together`` there are than ``orders_a`` and ``orders_b`` lead to expect."""
    together, a, b = (F.col(f"orders_{name}").cast("double") for name in ("together", "a", "b"))
    return together * orders / (a * b)
