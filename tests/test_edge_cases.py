"""Hand-made edge cases for parsing, cleaning, ranking, fan-out and constraints."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions import parse_mdy, plain_number
from tillroll.operators import (
    aggregates,
    changes,
    clean,
    constraints,
    filters,
    insights,
    normalize,
    profiling,
    ranking,
    subqueries,
    windows,
)
from tillroll.sources import csv as csv_io
from tillroll.sources.schemas import SHOP_CUSTOMERS, SHOP_PRODUCTS


def test_plain_number_accepts_only_plain_decimals(spark):
    df = spark.createDataFrame([(v,) for v in [
        "4", "4.1", " 4.2 ", "NaN", "1d", "", None, "4.2 out of 5", "-3e2", "0x1p3", "Infinity",
    ]], "v string")
    got = [r[0] for r in df.select(plain_number("v", 0.0)).collect()]
    assert got == [4.0, 4.1, 4.2, 0.0, 0.0, 0.0, 0.0, 0.0, -300.0, 0.0, 0.0]
    assert [r[0] for r in df.select(plain_number("v")).collect()][:4] == [4.0, 4.1, 4.2, None]


def test_price_parsing_strips_rupee_commas_and_quotes(spark):
    df = spark.createDataFrame([('"₹1,23,456.50"',), ("$5",), (None,), ("₹ 1,299",), ("on request",)],
                               "final_price string")
    got = [r[0] for r in clean.parse_price(df, "final_price").collect()]
    assert got == [123456.5, None, None, 1299.0, None]


def test_fill_leaves_numbers_unless_named(spark):
    df = spark.createDataFrame([("a", None), (None, 3)], "t string, n bigint")
    assert clean.fill_missing(df).collect()[0]["n"] is None
    named = clean.fill_missing(df, columns=["t", "n"]).collect()
    assert named[0]["n"] == "Not Available" and named[1]["n"] == "3"


def test_clean_order_merges_ratings_but_keeps_price_spellings(spark):
    ts = dt.datetime(2024, 7, 1, 12, 0)
    rows = [
        ("LS1", "t", "b", "c", None, 1, "x", "₹1,000", "s", "src", ts),
        ("LS1", "t", "b", "c", "0", 1, "x", "₹1,000", "s", "src", ts),
        ("LS2", "t", "b", "c", "4", 1, "x", "₹1,000", "s", "src", ts),
        ("LS2", "t", "b", "c", "4", 1, "x", "1000", "s", "src", ts),
    ]
    from tillroll.sources.schemas import LISTINGS
    df = spark.createDataFrame(rows, LISTINGS)
    out = clean.clean_listings(df)
    assert out.count() == 3
    got = out.collect()
    assert all(1 <= r["quantity"] <= 5 for r in got)
    assert all(r["total_amount"] == r["final_price"] * r["quantity"] for r in got)


def test_duplicate_count_treats_null_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, None), (2, "x")], "a int, b string")
    assert profiling.duplicate_count(df).first()["duplicates"] == 2
    assert clean.drop_duplicate_rows(df).count() == 2


def test_price_tiers_on_bounds(spark):
    df = spark.createDataFrame([(f"p{i}", p) for i, p in enumerate(
        [999.99, 1000.0, 3000.0, 3000.01, None, 0.0])], "product_name string, unit_price double")
    got = [r["price_tier"] for r in filters.price_tiers(df).collect()]
    assert got == ["Budget", "Mid-Range", "Mid-Range", "Premium", "Premium", "Budget"]


def _lines(spark, rows):
    return spark.createDataFrame(
        rows, "row_id bigint, order_id string, customer_id string, sales double, profit double")


def test_fan_out_multiplies_totals_as_recorded(spark):
    lines = _lines(spark, [(1, "O1", "C1", 10.0, 1.0), (2, "O2", "C1", 20.0, 2.0)])
    customers = spark.createDataFrame(
        [("C1", "Ann", "Home", "X", "S", "East"), ("C1", "Ann", "Home", "Y", "S", "East")],
        ", ".join(f"{c} string" for c in normalize.CUSTOMER_COLUMNS))
    top = windows.top_customers_with_profit(lines, customers, k=3).collect()
    assert [r["total_sales"] for r in top] == [60.0]
    single = windows.top_customers_with_profit(lines, customers, k=3, fan_out=False).collect()
    assert [r["total_sales"] for r in single] == [30.0]
    summary = aggregates.customer_summary(lines, customers).collect()
    assert summary[0]["total_sales"] == 60.0 and summary[0]["total_orders"] == 2
    ranking_rows = windows.customer_ranking(lines, customers).collect()
    assert [r["rank"] for r in ranking_rows] == [1, 1]


def test_ties_share_rank_and_cut_keeps_lower_id(spark):
    lines = _lines(spark, [(1, "O1", "C2", 50.0, 0.0), (2, "O2", "C1", 50.0, 0.0),
                           (3, "O3", "C3", 20.0, 0.0)])
    got = windows.rank_customers(lines, k=3).collect()
    assert [(r["rank"], r["dense_rank"]) for r in got] == [(1, 1), (1, 1), (3, 2)]
    assert [r["customer_id"] for r in windows.rank_customers(lines, k=1).collect()] == ["C1"]


def test_global_rank_equals_window_rank(spark):
    values = [5.0, 3.0, 5.0, None, 1.0, 3.0, 3.0, 9.0, None, 0.0] * 7
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v double")
    for descending in (True, False):
        for nulls_last in (True, False):
            ranked = ranking.global_rank(df, "v", descending=descending, nulls_last=nulls_last,
                                         dense_col="dense", buckets=3)
            if descending:
                order = F.col("v").desc_nulls_last() if nulls_last else F.col("v").desc_nulls_first()
            else:
                order = F.col("v").asc_nulls_last() if nulls_last else F.col("v").asc_nulls_first()
            w = Window.orderBy(order)
            expected = df.select("id", F.rank().over(w).alias("rank"),
                                 F.dense_rank().over(w).alias("dense"))
            got = {(r["id"], r["rank"], r["dense"]) for r in ranked.collect()}
            assert got == {(r["id"], r["rank"], r["dense"]) for r in expected.collect()}


def test_best_lines_keep_ties(spark):
    lines = _lines(spark, [(1, "O1", "C1", 7.0, 0.0), (2, "O2", "C1", 7.0, 0.0),
                           (3, "O3", "C1", 2.0, 0.0), (4, "O4", "C2", None, 0.0)])
    assert sorted(r["order_id"] for r in subqueries.best_lines(lines).collect()) == ["O1", "O2"]


def test_above_average_rounding_difference(spark):
    lines = _lines(spark, [(1, "O1", "C1", 10.001, 0.0), (2, "O2", "C2", 10.004, 0.0)])
    names = spark.createDataFrame([("C1", "A"), ("C2", "B")], "customer_id string, customer_name string")
    assert subqueries.above_average_spenders(lines).count() == 1
    assert subqueries.above_average_customers(lines, names).count() == 0


def test_empty_tables_give_zero_and_nulls(spark):
    orders = spark.createDataFrame([], "order_id bigint, status string, total_amount double")
    assert aggregates.order_count(orders).first()[0] == 0
    assert aggregates.revenue_for_status(orders).first()[0] is None
    split = aggregates.delivery_split(orders).first()
    assert (split["Delivered"], split["Not_Delivered"]) == (None, None)


def test_mdy_dates(spark):
    df = spark.createDataFrame([("1/5/2024",), ("01/05/2024",), ("2/30/2024",), ("x",)], "d string")
    got = [r[0] for r in df.select(parse_mdy("d")).collect()]
    assert got == [dt.date(2024, 1, 5), dt.date(2024, 1, 5), None, None]


def test_append_rows_checks_rules_and_keeps_table_on_failure(spark):
    d = dt.date(2024, 1, 1)
    customers = spark.createDataFrame([(1, "A", "B", "a@x", "C", "S", d, None)], SHOP_CUSTOMERS)
    rules = constraints.SHOP_RULES["shop_customers"]
    # Made-up rows: the first reuses an email, the second is fine.
    clash = spark.createDataFrame([(2, "C", "D", "a@x", "C", "S", d)],
                                  "customer_id bigint, first_name string, last_name string, "
                                  "email string, city string, state string, join_date date")
    kept, found = changes.append_rows(customers, clash, rules)
    assert kept.count() == 1 and {r["rule"] for r in found.collect()} == {"unique"}
    fine = clash.withColumn("email", F.lit("b@x"))
    grown, found = changes.append_rows(customers, fine, rules)
    assert grown.count() == 2 and found.isEmpty()
    assert grown.where("customer_id = 2").first()["is_premium"] is False


def test_place_orders_rejects_when_stock_runs_out(spark):
    d = dt.date(2025, 1, 2)
    ts = dt.datetime(2025, 1, 2)
    products = spark.createDataFrame([(1, "P", "c", "b", 5.0, 3)], SHOP_PRODUCTS)
    customers = spark.createDataFrame([(1, "A", "B", "a@x", "C", "S", d, None)], SHOP_CUSTOMERS)
    orders = spark.createDataFrame([], "order_id bigint, customer_id bigint, order_date date, "
                                       "status string, total_amount double")
    items = spark.createDataFrame([], "item_id bigint, order_id bigint, product_id bigint, "
                                      "quantity bigint, unit_price double, discount_pct double")
    new_orders = spark.createDataFrame([(10, 1, 1, d, 20.0, ts)],
                                       "order_id bigint, batch_id bigint, customer_id bigint, "
                                       "order_date date, total_amount double, received_at timestamp")
    new_items = spark.createDataFrame([(100, 1, 10, 1, 2, 5.0, ts), (101, 1, 10, 1, 2, 5.0, ts)],
                                      "item_id bigint, batch_id bigint, order_id bigint, "
                                      "product_id bigint, quantity bigint, unit_price double, "
                                      "received_at timestamp")
    tables = {"shop_orders": orders, "shop_order_items": items, "shop_products": products,
              "shop_customers": customers}
    changed, outcome, violations = changes.place_orders(tables, new_orders, new_items)
    assert outcome.first()["accepted"] is False
    assert {r["rule"] for r in violations.collect()} == {"stock"}
    assert changed["shop_products"].first()["stock_qty"] == 3
    assert changed["shop_orders"].count() == 0


def test_csv_round_trip_keeps_text(spark, scratch_dir):
    schema = StructType.fromJson({"type": "struct", "fields": [
        {"name": "id", "type": "long", "nullable": True, "metadata": {}},
        {"name": "text", "type": "string", "nullable": True, "metadata": {}},
    ]})
    rows = [(1, 'say "hi", then\nleave'), (2, ""), (3, None), (4, "  padded  "), (5, "NA")]
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(scratch_dir, "out")
    csv_io.write_csv(df, path)
    back = csv_io.read_written_csv(spark, path, schema)
    assert sorted(back.collect(), key=lambda r: r["id"]) == sorted(
        [tuple(r) for r in rows], key=lambda r: r[0])
    # The general reader treats NA-style tokens as missing.
    read = csv_io.read_csv(spark, path, multi_line=True)
    assert read.where("id = '5'").first()["text"] is None


def test_windows_1252_text_is_decoded(spark, scratch_dir):
    path = os.path.join(scratch_dir, "sales.csv")
    with open(path, "wb") as f:
        f.write("Customer Name,Sub-Category\n".encode("cp1252"))
        f.write("Café “Best”,Chairs €\n".encode("cp1252"))
    df = normalize.snake_case_columns(csv_io.read_csv_encoded(spark, path))
    row = df.first()
    assert df.columns == ["customer_name", "sub_category"]
    assert row["customer_name"] == "Café “Best”"
    assert row["sub_category"] == "Chairs €"


def test_region_share_sums_to_one(spark, small_dir):
    raw = spark.read.parquet(os.path.join(small_dir, "store_lines.parquet"))
    shares = insights.region_category_sales(insights.distinct_rows(raw.where("sales IS NOT NULL")))
    for r in shares.groupBy("region").agg(F.sum("region_share").alias("s")).collect():
        assert abs(r["s"] - 1.0) < 1e-9


def test_csv_ordinal_follows_file_order(spark, scratch_dir):
    path = os.path.join(scratch_dir, "rows.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("name,n\n" + "".join(f"r{i},{i}\n" for i in range(50)))
    df = csv_io.read_csv(spark, path, ordinal=True)
    first = profiling.head_rows(df, [csv_io.ORDINAL_COLUMN], 3).collect()
    assert [r["name"] for r in first] == ["r0", "r1", "r2"]
    last = profiling.tail_rows(df, [csv_io.ORDINAL_COLUMN], 2).collect()
    assert [r["name"] for r in last] == ["r48", "r49"]


def test_single_rule_checks_agree_with_the_merged_pass(spark, odd_dir):
    products = spark.read.parquet(os.path.join(odd_dir, "shop_products.parquet"))
    items = spark.read.parquet(os.path.join(odd_dir, "shop_order_items.parquet"))
    for df, name in ((products, "shop_products"), (items, "shop_order_items")):
        rules = constraints.SHOP_RULES[name]
        merged = constraints.check_key_and_row_rules(df, rules)
        separate = (
            constraints.check_primary_key(df, rules.key)
            .unionByName(constraints.check_not_null(df, list(rules.required), rules.key))
            .unionByName(constraints.check_rules(df, dict(rules.checks), rules.key))
        )
        assert sorted(merged.collect(), key=repr) == sorted(separate.collect(), key=repr)


def test_sort_and_top_k(spark):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b"), (2, "a")], "n int, s string")
    assert [tuple(r) for r in ranking.sort_rows(df, ["n", "s"]).collect()] == [
        (1, "a"), (2, "a"), (2, "b"), (3, "c")]
    assert [tuple(r) for r in ranking.top_k(df, [F.col("n").desc(), "s"], 2).collect()] == [
        (3, "c"), (2, "a")]


def test_customer_names_join_uses_distinct_pairs(spark):
    from tillroll.operators import joins

    totals = spark.createDataFrame([("C1", 10.0)], "customer_id string, total double")
    # Two locations of one customer, one of them with a second spelling of the name.
    customers = spark.createDataFrame(
        [("C1", "Ann"), ("C1", "Ann"), ("C1", "ANN")], "customer_id string, customer_name string")
    got = sorted(r["customer_name"] for r in joins.with_customer_names(totals, customers).collect())
    assert got == ["ANN", "Ann"]


def test_create_and_load_tables(spark, scratch_dir):
    from tillroll.sources import tables

    path = os.path.join(scratch_dir, "seed")
    seeded = tables.create_table(spark, path, "id bigint, name string", [(1, "a"), (2, "b")])
    assert seeded.count() == 2
    again = tables.create_table(spark, path, "id bigint, name string", [(3, "c")])
    assert [r["id"] for r in again.collect()] == [3]
    rows = spark.createDataFrame([(1, "a"), (1, "a")], "id bigint, name string")
    counted = tables.load_table(rows, os.path.join(scratch_dir, "copy"))
    assert counted.first()["row_count"] == 2
    once = os.path.join(scratch_dir, "once")
    tables.create_table_as(spark.range(2).toDF("id"), once)
    kept = tables.create_table_as(spark.range(5).toDF("id"), once)
    assert sorted(r["id"] for r in kept.collect()) == [0, 1]
    assert [r["id"] for r in tables.read_current(spark, path).collect()] == [3]


def test_quantity_is_fixed_by_its_key(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1)], "k string, n int")
    by_k = clean.add_quantity(df, key=["k"]).collect()
    assert by_k[0]["quantity"] == by_k[1]["quantity"]
    assert all(1 <= r["quantity"] <= 5 for r in by_k)
    whole_row = clean.add_quantity(df.repartition(3)).collect()
    again = clean.add_quantity(df.coalesce(1)).collect()
    assert sorted(map(tuple, whole_row)) == sorted(map(tuple, again))


def test_fan_out_switch_on_every_joined_report(spark):
    lines = _lines(spark, [(1, "O1", "C1", 10.0, 1.0), (2, "O2", "C1", 20.0, 2.0),
                           (3, "O3", "C2", 5.0, 0.5)])
    cols = ", ".join(f"{c} string" for c in normalize.CUSTOMER_COLUMNS)
    # Made-up customers: C1 recorded at two cities of one region, C2 at one.
    customers = spark.createDataFrame(
        [("C1", "Ann", "Home", "X", "S", "East"), ("C1", "Ann", "Home", "Y", "S", "East"),
         ("C2", "Bo", "Corp", "Z", "T", "West")], cols)
    best = subqueries.best_line_per_customer(lines, customers, k=10).collect()
    assert sorted((r["customer_id"], r["max_order_sales"]) for r in best) == [
        ("C1", 20.0), ("C1", 20.0), ("C2", 5.0)]
    best_once = subqueries.best_line_per_customer(lines, customers, k=10, fan_out=False).collect()
    assert sorted((r["customer_id"], r["max_order_sales"]) for r in best_once) == [
        ("C1", 20.0), ("C2", 5.0)]
    ranked = windows.customer_ranking(lines, customers).collect()
    assert sorted((r["customer_name"], r["rank"]) for r in ranked) == [
        ("Ann", 1), ("Ann", 1), ("Bo", 3)]
    ranked_once = windows.customer_ranking(lines, customers, fan_out=False).collect()
    assert sorted((r["customer_name"], r["rank"]) for r in ranked_once) == [("Ann", 1), ("Bo", 2)]
    low = windows.bottom_customers(lines, customers, k=5).collect()
    assert [(r["customer_name"], r["total_sales"], r["low_rank"]) for r in low] == [
        ("Bo", 5.0, 1), ("Ann", 60.0, 2)]
    low_once = windows.bottom_customers(lines, customers, k=5, fan_out=False).collect()
    assert [(r["customer_name"], r["total_sales"]) for r in low_once] == [
        ("Bo", 5.0), ("Ann", 30.0)]
    summary_once = aggregates.customer_summary(lines, customers, fan_out=False).collect()
    assert {(r["customer_id"], r["total_sales"]) for r in summary_once} == {
        ("C1", 30.0), ("C2", 5.0)}
