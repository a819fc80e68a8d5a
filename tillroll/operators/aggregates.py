"""Grouped and whole-table aggregates over the shop and store tables.

Aggregates always run before joins to dimension tables: a customer with a
third of all lines collapses to one row per task in the partial aggregate,
so no task ever receives the whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import money
from tillroll.operators.joins import with_customer_names
from tillroll.operators.normalize import customers_as_joined
from tillroll.operators.ranking import sort_rows, top_k

# ---------------------------------------------------------------- shop


def distinct_categories(products: DataFrame) -> DataFrame:
    """Distinct category values (a NULL category gives one row)."""
    return products.select("category").distinct()


def order_count(orders: DataFrame) -> DataFrame:
    """``total_orders``: rows of the table, repeats counted; 0 when empty."""
    return orders.agg(F.count(F.lit(1)).alias("total_orders"))


def revenue_for_status(orders: DataFrame, status: str = "Delivered") -> DataFrame:
    """``revenue``: sum of ``total_amount`` of orders with exactly this status."""
    return orders.where(F.col("status") == status).agg(
        F.sum("total_amount").cast("double").alias("revenue")
    )


def avg_price_by_category(products: DataFrame) -> DataFrame:
    """Unrounded mean of non-null ``unit_price`` per category."""
    return products.groupBy("category").agg(F.avg("unit_price").alias("avg_price"))


def status_summary(orders: DataFrame) -> DataFrame:
    """Order count and revenue per exact status text, highest revenue first."""
    summary = orders.groupBy("status").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_amount").cast("double").alias("revenue"),
    )
    return sort_rows(summary, [F.col("revenue").desc_nulls_last(),
                               F.col("status").asc_nulls_last()])


def price_range_by_category(products: DataFrame) -> DataFrame:
    """Highest and lowest price per category (prices, not products)."""
    return products.groupBy("category").agg(
        F.max("unit_price").alias("most_expensive"), F.min("unit_price").alias("cheapest")
    )


def categories_above_avg_price(products: DataFrame, threshold: float = 2000) -> DataFrame:
    """Categories whose average price is strictly above ``threshold``."""
    return avg_price_by_category(products).where(F.col("avg_price") > F.lit(threshold))


def delivery_split(orders: DataFrame) -> DataFrame:
    """One row: ``Delivered`` and ``Not_Delivered`` counts; NULL status counts in neither."""
    status = F.col("status")
    return orders.agg(
        F.sum(F.when(status == "Delivered", 1).otherwise(0)).cast("bigint").alias("Delivered"),
        F.sum(F.when(status != "Delivered", 1).otherwise(0)).cast("bigint").alias("Not_Delivered"),
    )


def customer_order_history(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per shop customer: distinct orders, delivered revenue, first and last order dates.

    Repeated order rows are exact copies, so orders are deduplicated first and
    each is counted once.  Orders are aggregated per customer before the join,
    so a customer holding many orders never forms a large join group.
    """
    distinct_orders = orders.select(
        "order_id", "customer_id", "order_date", "status", "total_amount"
    ).distinct()
    per_customer = distinct_orders.where(F.col("customer_id").isNotNull()).groupBy(
        "customer_id"
    ).agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum(F.when(F.col("status") == "Delivered", F.col("total_amount"))).alias(
            "delivered_revenue"
        ),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    ids = customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return ids.join(per_customer, "customer_id", "left").select(
        "customer_id",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.col("delivered_revenue").cast("double").alias("delivered_revenue"),
        "first_order_date",
        "last_order_date",
    )


def product_units_sold(products: DataFrame, items: DataFrame) -> DataFrame:
    """Per product: units sold, item revenue after discount, and current stock.

    Items are deduplicated (repeats are copies) and summed per product before
    the join; popular products collapse in the partial aggregate.
    """
    distinct_items = items.select(
        "item_id", "order_id", "product_id", "quantity", "unit_price", "discount_pct"
    ).distinct()
    revenue = (
        F.col("quantity") * F.col("unit_price")
        * (F.lit(1.0) - F.coalesce(F.col("discount_pct"), F.lit(0.0)) / 100.0)
    )
    per_product = distinct_items.groupBy("product_id").agg(
        F.sum("quantity").alias("_units"), F.sum(revenue).alias("_revenue")
    )
    return products.join(per_product, "product_id", "left").select(
        "product_id",
        "product_name",
        F.coalesce(F.col("_units"), F.lit(0)).cast("bigint").alias("units_sold"),
        F.coalesce(F.col("_revenue"), F.lit(0.0)).cast("double").alias("item_revenue"),
        "stock_qty",
    )


# ---------------------------------------------------------------- store


def customer_totals(lines: DataFrame) -> DataFrame:
    """Per customer_id: unrounded sales and profit sums, distinct orders and line count."""
    return lines.groupBy("customer_id").agg(
        F.sum("sales").alias("sales_sum"),
        F.sum("profit").alias("profit_sum"),
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
    )


def sales_totals(lines: DataFrame, rounded: bool = True) -> DataFrame:
    """Per customer_id: ``total_sales``, the sum of non-null sales (rounded to cents)."""
    total = F.sum("sales")
    return lines.groupBy("customer_id").agg(
        (money(total) if rounded else total).alias("total_sales")
    )


def average_sale(lines: DataFrame) -> DataFrame:
    """``avg_sale``: mean of non-null line sales, rounded to cents."""
    return lines.agg(money(F.avg("sales")).alias("avg_sale"))


def location_counts(customers: DataFrame, group: list[str]) -> DataFrame:
    """How many customers-table rows fall in each group (the fan-out of a join)."""
    return customers.groupBy(*group).agg(F.count(F.lit(1)).alias("_m"))


def customer_summary(lines: DataFrame, customers: DataFrame, k: int = 10,
                     fan_out: bool = True) -> DataFrame:
    """Top ``k`` (customer, name, segment, region) groups by sales, joined as recorded.

    Joining lines to every customers row of the customer makes each line count
    once per matching row; that equals the customer's line total times the
    number of customers rows in the group, which is what is computed here
    after aggregating, so the join never sees line-level data.
    """
    totals = customer_totals(lines)
    customers = customers_as_joined(customers, fan_out)
    groups = location_counts(customers, ["customer_id", "customer_name", "segment", "region"])
    joined = groups.join(totals, "customer_id").select(
        "customer_id",
        "customer_name",
        "segment",
        "region",
        money(F.col("sales_sum") * F.col("_m")).alias("total_sales"),
        money(F.col("profit_sum") * F.col("_m")).alias("total_profit"),
        F.col("orders").cast("bigint").alias("total_orders"),
    )
    return top_k(joined, [F.col("total_sales").desc_nulls_last(),
                          "customer_id", "customer_name", "segment", "region"], k)


def single_order_customers(lines: DataFrame, names: DataFrame) -> DataFrame:
    """Customers with exactly one distinct order, one row per name spelling, by name."""
    once = (
        lines.groupBy("customer_id")
        .agg(F.count_distinct("order_id").alias("total_orders"))
        .where(F.col("total_orders") == 1)
    )
    return sort_rows(
        with_customer_names(once, names).select(
            "customer_name", F.col("total_orders").cast("bigint")),
        [F.col("customer_name").asc_nulls_first()],
    )


def highest_sale_per_customer(lines: DataFrame, names: DataFrame) -> DataFrame:
    """Each customer's largest line value (rounded) per name spelling, largest first."""
    best = lines.groupBy("customer_id").agg(money(F.max("sales")).alias("highest_order_value"))
    return sort_rows(
        with_customer_names(best, names).select("customer_name", "highest_order_value"),
        [F.col("highest_order_value").desc_nulls_last(), "customer_name"],
    )


def category_item_revenue(orders: DataFrame, items: DataFrame, products: DataFrame,
                          status: str = "Delivered") -> DataFrame:
    """Per product category: item revenue after discount over orders with ``status``.

    Distinct items are joined to the distinct order ids having the status
    (both sides keyed by order), then to products; the revenue is summed per
    category.  Products are a dimension table, so Catalyst can broadcast them
    when they are small enough.
    """
    done = orders.where(F.col("status") == status).select("order_id").distinct()
    distinct_items = items.select(
        "item_id", "order_id", "product_id", "quantity", "unit_price", "discount_pct"
    ).distinct()
    revenue = (
        F.col("quantity") * F.col("unit_price")
        * (F.lit(1.0) - F.coalesce(F.col("discount_pct"), F.lit(0.0)) / 100.0)
    )
    per_product = (
        distinct_items.join(done, "order_id", "left_semi")
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("_items"), F.sum("quantity").alias("_units"),
             F.sum(revenue).alias("_revenue"))
    )
    return (
        products.select("product_id", "category").join(per_product, "product_id")
        .groupBy("category")
        .agg(
            F.sum("_items").cast("bigint").alias("items"),
            F.sum("_units").cast("bigint").alias("units"),
            F.sum("_revenue").cast("double").alias("revenue"),
        )
    )


def join_month_cohorts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Active customers per (join month, order month) cohort cell.

    A customer is active in a month when at least one distinct order of theirs
    falls in it.  Months before the one of joining are no retention, so they have
    no cell; ``months_before_joining`` counts them over all customers of the
    cohort that have cells.  Orders are reduced to distinct (customer, month) pairs before
    the join, so a customer with many orders adds one row per month.
    """
    joined_month = (
        customers.where(F.col("customer_id").isNotNull() & F.col("join_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.trunc(F.min("join_date"), "month").alias("cohort_month"))
    )
    active = (
        orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", F.trunc("order_date", "month").alias("order_month"))
        .distinct()
    )
    cells = joined_month.join(active, "customer_id").groupBy("cohort_month", "order_month").agg(
        F.count(F.lit(1)).alias("active_customers"))
    early = F.when(F.col("order_month") < F.col("cohort_month"), F.col("active_customers"))
    cohort = Window.partitionBy("cohort_month")  # one row for each month
    return (
        cells.withColumn("months_before_joining", F.coalesce(F.sum(early).over(cohort), F.lit(0)))
        .where("order_month >= cohort_month")
        .withColumn("months_since_join",
                    F.months_between("order_month", "cohort_month").cast("int"))
        .select("cohort_month", "order_month", "months_since_join", "active_customers",
                "months_before_joining")
    )
