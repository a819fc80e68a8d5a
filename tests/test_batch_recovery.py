"""Order batches that depend on each other, come late or were stopped half way."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tillroll.operators import changes
from tillroll.operators.aggregates import join_month_cohorts
from tillroll.plans import order_batches
from tillroll.sources import tables
from tillroll.streaming.sources import row_key

DAY = dt.date(2025, 1, 5)
NOW = dt.datetime(2025, 1, 5, 12)
SCHEMAS = {
    "shop_customers": "customer_id bigint, first_name string, last_name string, email string, "
                      "city string, state string, join_date date, is_premium boolean",
    "shop_products": "product_id bigint, product_name string, category string, brand string, "
                     "unit_price double, stock_qty bigint",
    "shop_orders": "order_id bigint, customer_id bigint, order_date date, status string, "
                   "total_amount double",
    "shop_order_items": "item_id bigint, order_id bigint, product_id bigint, quantity bigint, "
                        "unit_price double, discount_pct double",
    "new_orders": "order_id bigint, batch_id bigint, customer_id bigint, order_date date, "
                  "total_amount double, received_at timestamp",
    "new_order_items": "item_id bigint, batch_id bigint, order_id bigint, product_id bigint, "
                       "quantity bigint, unit_price double, received_at timestamp",
}


def write_shop(spark, folder, batches):
    """A made-up shop with 5 units of products 1 to 3 and many of product 4.

    ``batches`` gives, for each batch, its (product, quantity) items and, if it
    isn't its own, the batch whose order they belong to.
    """
    rows = {
        "shop_customers": [(1, "A", "B", "a@example.com", "X", "Y", DAY, None)],
        "shop_products": [(i, f"p{i}", "c", "b", 1.0, 5) for i in (1, 2, 3)]
                         + [(4, "p4", "c", "b", 1.0, 1000)],
        "shop_orders": [(900, 1, dt.date(2024, 12, 1), "Delivered", 1.0),
                        (901, 1, dt.date(2024, 12, 1), " cancelled", 1.0),
                        (902, 1, dt.date(2024, 10, 7), None, 1.0)],
        "shop_order_items": [(900 + i, 900 + i, 1, 2 + i, 1.0, 0.0) for i in range(3)],
        "new_orders": [(b, b, 1, DAY, 1.0, NOW) for b in batches],
        "new_order_items": [
            (10 * b + i, b, of or b, product, quantity, 1.0, NOW)
            for b, (items, of) in batches.items() for i, (product, quantity) in enumerate(items)],
    }
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows[name], schema).write.parquet(tables.table_path(folder, name))
    return folder


CHAIN = {1: ([(1, 5)], None), 2: ([(1, 3), (2, 3)], None), 3: ([(4, 1)], 2),
         4: ([(2, 3), (3, 3)], None), 5: ([(3, 3)], None), 6: ([(4, 1)], 2)}


def accepted(ledger):
    return {r.batch_id for r in ledger.collect() if r.accepted}


def stock(shop):
    return {r.product_id: r.stock_qty for r in shop["shop_products"].collect()}


def test_batches_that_free_and_take_stock_never_oversell(spark, tmp_path):
    source, out = write_shop(spark, str(tmp_path / "in"), CHAIN), str(tmp_path / "out")
    assert accepted(order_batches.apply_order_batches(spark, source, out)) == {1, 4}
    assert stock(order_batches.current_tables(spark, source, out)) == {1: 0, 2: 2, 3: 2, 4: 1000}
    after = order_batches.current_tables(spark, source, out, after_batch=1)
    assert stock(after) == {1: 0, 2: 5, 3: 5, 4: 1000}
    with pytest.raises(ValueError, match="applied"):
        order_batches.current_tables(spark, source, out, after_batch=77)
    found = {r.product_id: (r.stock_qty, r.units_sold_90d) for r in order_batches.reorder_list(
        order_batches.current_tables(spark, source, out), 50).collect()}
    assert found == {1: (0, 7), 2: (2, 3), 3: (2, 3)}


def test_late_batches_are_applied_and_unfinished_runs_are_not_trusted(spark, tmp_path):
    out = str(tmp_path / "out")
    first = write_shop(spark, str(tmp_path / "a"), {b: CHAIN[b] for b in (1, 5)})
    full = write_shop(spark, str(tmp_path / "b"), {
        1: ([(1, 5), (4, 1)], None), 3: ([(4, 2)], None), 5: CHAIN[5]})
    assert accepted(order_batches.apply_order_batches(spark, first, out)) == {1, 5}
    # A ledger part without its marker, as a stopped write leaves it.
    part = f"{out}/ledger/run=2/attempt=a0"
    spark.createDataFrame([(3, True, 1, 1, 2)], "batch_id bigint, accepted boolean, "
                          "orders_added bigint, items_added bigint, units_removed bigint"
                          ).write.parquet(part)
    os.remove(f"{part}/_SUCCESS")
    ledger = order_batches.apply_order_batches(spark, full, out)
    assert sorted(r.batch_id for r in ledger.collect()) == [1, 3, 5]
    assert stock(order_batches.current_tables(spark, full, out)) == {1: 0, 2: 5, 3: 2, 4: 998}
    late = order_batches.late_rows(spark, full, out)
    assert [r.item_id for r in late["new_order_items"].collect()] == [11]
    assert late["new_orders"].count() == 0


def test_settled_batches_of_a_long_chain_leave_the_loop(spark, monkeypatch):
    last = 16  # batches 1 to 16 each want two products of which their neighbours want one
    rows = {
        "demand": ([(b, p, 3, 5) for b in range(1, last + 1) for p in (b, b + 1)],
                   "batch_id long, product_id long, _q long, stock_qty long"),
        "key": ([("order", 7, 1), ("order", 7, 15)], "_kind string, _key long, batch_id long"),
        "ref": ([(13, 50), (11, 60)], "batch_id long, order_id long"),
        "provider": ([(50, 1), (60, 2)], "order_id long, batch_id long"),
    }
    judged, judge = [], changes._blocked

    def count_judged(parts, *args):
        judged.append(parts.select("batch_id").distinct().count())
        return judge(parts, *args)

    monkeypatch.setattr(changes, "_blocked", count_judged)
    tables.ensure_checkpoint_dir(spark)
    outcomes, reasons = changes._settle_contested(changes._tagged(
        [(name, spark.createDataFrame(*part)) for name, part in rows.items()]).checkpoint())
    # 11 lacks an order of batch 2, so 12 gets its products, 13 doesn't, and 15 lacks its key.
    assert sorted(r.batch_id for r in outcomes.collect()) == [1, 3, 5, 7, 9, 12, 14, 16]
    why = {(r.batch_id, r.rule) for r in reasons.collect()}
    assert {b for b, _ in why} == {2, 4, 6, 8, 10, 11, 13, 15}
    assert {(11, "foreign_key"), (15, "primary_key"), (13, "stock")} <= why
    assert judged[1] == last
    assert judged[-1] <= last // 2 + 1  # those still open, and the one that stands for the rest


def test_attempt_that_finishes_late_replaces_nothing(spark, tmp_path, monkeypatch):
    out = str(tmp_path / "out")
    stalled, second, third = (write_shop(spark, str(tmp_path / str(batches)), {
        b: (CHAIN[b][0], None) for b in batches}) for batches in ((1, 4), (5,), (2,)))
    commit = order_batches.claim

    def commit_after_two_others(*args):
        monkeypatch.setattr(order_batches, "claim", commit)
        assert accepted(order_batches.apply_order_batches(spark, second, out)) == {5}
        assert accepted(order_batches.apply_order_batches(spark, third, out)) == {2, 5}
        return commit(*args)

    monkeypatch.setattr(order_batches, "claim", commit_after_two_others)
    ledger = order_batches.apply_order_batches(spark, stalled, out)
    assert {r.batch_id: r.accepted for r in ledger.collect()} == {1: False, 2: True, 4: False, 5: True}
    assert stock(order_batches.current_tables(spark, stalled, out)) == {1: 2, 2: 2, 3: 2, 4: 1000}


def test_only_the_first_claim_counts(spark, tmp_path):
    path = str(tmp_path / "run" / "1")
    assert tables.claimed_by(spark, path) is None
    assert [tables.claim(spark, path, name) for name in ("one", "two", "one")] == ["one"] * 3
    names = tables.run_concurrently([
        lambda n=n: tables.claim(spark, path + "0", str(n)) for n in range(8)])
    assert len(set(names)) == 1 and tables.claimed_by(spark, path + "0") == names[0]


@pytest.mark.parametrize("status", ["Cancelled\t", "\n CANCELLED", "cancelled\u00a0"])
def test_cancelled_orders_are_known_by_any_white_space(spark, status):
    shop = {
        "shop_orders": spark.createDataFrame([(1, DAY, status), (2, DAY, "Not cancelled")],
                                             "order_id long, order_date date, status string"),
        "shop_order_items": spark.createDataFrame([(1, 7, 3), (2, 7, 4)],
                                                  "order_id long, product_id long, quantity long"),
        "shop_products": spark.createDataFrame([(7, "p", 1)],
                                               "product_id long, product_name string, stock_qty long")}
    assert order_batches.reorder_list(shop, 50).first().units_sold_90d == 4


def test_second_placement_starts_from_the_stock_the_first_left(spark, tmp_path):
    source, out = write_shop(spark, str(tmp_path / "in"), CHAIN), str(tmp_path / "out")
    assert order_batches.place_orders(spark, source, 4, out).first().accepted
    assert not order_batches.place_orders(spark, source, 5, out).first().accepted
    assert order_batches.place_orders(spark, source, 4, out).first().accepted  # placed once
    assert stock(order_batches.current_tables(spark, source, out)) == {1: 5, 2: 2, 3: 2, 4: 1000}


def test_every_row_that_repeats_a_key_is_counted(spark, tmp_path):
    source = write_shop(spark, str(tmp_path / "in"), {1: ([(4, 1)], None)})
    items = tables.read_table(spark, source, "new_order_items")
    items.write.mode("append").parquet(tables.table_path(source, "new_order_items"))
    rows = order_batches.order_batch_rejections(spark, source).collect()
    assert [(r.rule, r.column_name, r.offending_rows) for r in rows] == [("primary_key", "item_id", 2)]


def test_unfinished_table_is_written_anew(spark, tmp_path):
    folder = str(tmp_path / "table")
    spark.range(9).write.parquet(f"{folder}/v=0")
    os.remove(f"{folder}/v=0/_SUCCESS")
    assert tables.create_table_as(spark.range(3), folder).count() == 3
    assert tables.create_table_as(spark.range(5), folder).count() == 3


def test_activity_before_joining_has_no_cohort_cell(spark):
    customers = spark.createDataFrame([(1, dt.date(2024, 3, 9))], "customer_id int, join_date date")
    orders = spark.createDataFrame(
        [(1, dt.date(2024, m, 2)) for m in (1, 2, 3, 5)], "customer_id int, order_date date")
    rows = join_month_cohorts(customers, orders).collect()
    assert sorted(tuple(r)[2:] for r in rows) == [(0, 1, 2), (2, 1, 2)]


def test_zeros_of_either_sign_have_one_key(spark):
    rows = spark.createDataFrame([(0.0,), (-0.0,), (1.0,)], "profit double")
    keys = [r[0] for r in rows.select(row_key(rows)).collect()]
    assert keys[0] == keys[1] != keys[2] and len(keys[0]) == 32
