"""Order batches against a one-batch-at-a-time replay written in plain Python."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tillroll.operators import changes
from tillroll.plans import order_batches
from tillroll.sources.schemas import (
    NEW_ORDER_ITEMS,
    NEW_ORDERS,
    SHOP_CUSTOMERS,
    SHOP_ORDER_ITEMS,
    SHOP_ORDERS,
    SHOP_PRODUCTS,
)
from tillroll.sources.tables import read_table


def replay(orders, items, products, customers, new_orders, new_items, batches=None):
    """Apply batches one by one in batch order, exactly as the rules read."""
    order_ids = {r["order_id"] for r in orders if r["order_id"] is not None}
    item_ids = {r["item_id"] for r in items if r["item_id"] is not None}
    customer_ids = {r["customer_id"] for r in customers if r["customer_id"] is not None}
    stock = {r["product_id"]: r["stock_qty"] for r in products}
    all_batches = sorted({r["batch_id"] for r in new_orders} | {r["batch_id"] for r in new_items})
    out = {}
    for b in (batches if batches is not None else all_batches):
        bo = [r for r in new_orders if r["batch_id"] == b]
        bi = [r for r in new_items if r["batch_id"] == b]
        own_orders = [r["order_id"] for r in bo]
        own_items = [r["item_id"] for r in bi]
        ok = True
        if any(o is None or o in order_ids for o in own_orders):
            ok = False
        if any(i is None or i in item_ids for i in own_items):
            ok = False
        if len(set(own_orders)) != len(own_orders) or len(set(own_items)) != len(own_items):
            ok = False
        for r in bo:
            if None in (r["customer_id"], r["order_date"], r["total_amount"]):
                ok = False
            elif r["total_amount"] < 0 or r["customer_id"] not in customer_ids:
                ok = False
        want = {}
        for r in bi:
            if None in (r["order_id"], r["product_id"], r["quantity"], r["unit_price"]):
                ok = False
                continue
            if r["quantity"] <= 0 or r["unit_price"] <= 0:
                ok = False
            if r["product_id"] not in stock:
                ok = False
            if r["order_id"] not in order_ids and r["order_id"] not in own_orders:
                ok = False
            want[r["product_id"]] = want.get(r["product_id"], 0) + r["quantity"]
        for p, q in want.items():
            if p in stock and stock[p] is not None and stock[p] - q < 0:
                ok = False
        if ok:
            order_ids.update(own_orders)
            item_ids.update(own_items)
            for p, q in want.items():
                if stock.get(p) is not None:
                    stock[p] -= q
            out[b] = (True, len(bo), len(bi), sum(r["quantity"] for r in bi))
        else:
            out[b] = (False, 0, 0, 0)
    return out, stock


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_apply_order_batches_matches_replay(spark, small_dir, odd_dir, scratch_dir, which):
    source = small_dir if which == "small" else odd_dir
    t = {n: _rows(read_table(spark, source, n)) for n in (
        "shop_orders", "shop_order_items", "shop_products", "shop_customers",
        "new_orders", "new_order_items")}
    expected, stock = replay(t["shop_orders"], t["shop_order_items"], t["shop_products"],
                             t["shop_customers"], t["new_orders"], t["new_order_items"])
    out = os.path.join(scratch_dir, "batches")
    got = {r["batch_id"]: (r["accepted"], r["orders_added"], r["items_added"], r["units_removed"])
           for r in order_batches.apply_order_batches(spark, source, out_dir=out).collect()}
    assert got == expected
    final = order_batches.current_tables(spark, source, out_dir=out)
    assert {r["product_id"]: r["stock_qty"] for r in final["shop_products"].collect()} == stock
    # Running again applies nothing twice.
    again = {r["batch_id"]: (r["accepted"], r["orders_added"], r["items_added"],
                             r["units_removed"])
             for r in order_batches.apply_order_batches(spark, source, out_dir=out).collect()}
    assert again == expected
    added = sum(v[1] for v in expected.values())
    assert order_batches.current_tables(spark, source, out_dir=out)["shop_orders"].count() == \
        len(t["shop_orders"]) + added


def _frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_contested_batches_settle_in_batch_order(spark):
    # Made-up shop: product 1 has stock 5, wanted by three batches; batch 4 reuses
    # an order key of batch 2; batch 6 refers to an order that batch 5 adds.
    d = dt.date(2025, 1, 2)
    ts = dt.datetime(2025, 1, 2, 10, 0)
    customers = _frame(spark, [(1, "A", "B", "a@x", "C", "S", d, None)], SHOP_CUSTOMERS)
    products = _frame(spark, [(1, "P1", "cat", "br", 10.0, 5), (2, "P2", "cat", "br", 5.0, 100),
                              (3, "P3", "cat", "br", 5.0, None)], SHOP_PRODUCTS)
    orders = _frame(spark, [(100, 1, d, "Delivered", 10.0)], SHOP_ORDERS)
    items = _frame(spark, [(1000, 100, 1, 1, 10.0, 0.0)], SHOP_ORDER_ITEMS)
    new_orders = _frame(spark, [
        (201, 1, 1, d, 30.0, ts), (202, 2, 1, d, 30.0, ts), (203, 3, 1, d, 30.0, ts),
        (202, 4, 1, d, 30.0, ts), (205, 5, 1, d, 30.0, ts), (206, 6, 1, d, 30.0, ts),
        (207, 7, 1, d, 1.0, ts),
    ], NEW_ORDERS)
    new_items = _frame(spark, [
        (2001, 1, 201, 1, 3, 10.0, ts),   # takes 3 of 5
        (2002, 2, 202, 1, 3, 10.0, ts),   # would leave -1: rejected
        (2003, 3, 203, 1, 2, 10.0, ts),   # fits the 2 left
        (2004, 4, 202, 2, 1, 10.0, ts),   # order 202 was never added, so key is free
        (2005, 5, 205, 3, 7, 10.0, ts),   # unknown stock never blocks
        (2006, 6, 205, 2, 1, 10.0, ts),   # order 205 comes from batch 5
        (2007, 7, 207, 1, 1, 10.0, ts),   # no stock left for product 1
    ], NEW_ORDER_ITEMS)
    outcomes, _ = changes.judge_batches(orders, items, products, customers, new_orders, new_items)
    got = {r["batch_id"]: r["accepted"] for r in outcomes.collect()}
    expected, _ = replay(_rows(orders), _rows(items), _rows(products), _rows(customers),
                         _rows(new_orders), _rows(new_items))
    assert got == {b: v[0] for b, v in expected.items()}
    assert got == {1: True, 2: False, 3: True, 4: True, 5: True, 6: True, 7: False}


def test_place_orders_rejects_and_leaves_tables(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "place")
    outcome = order_batches.place_orders(spark, small_dir, out_dir=out).collect()
    assert len(outcome) == 1
    row = outcome[0]
    t = {n: _rows(read_table(spark, small_dir, n)) for n in (
        "shop_orders", "shop_order_items", "shop_products", "shop_customers",
        "new_orders", "new_order_items")}
    first = min(r["batch_id"] for r in t["new_orders"])
    expected, _ = replay(t["shop_orders"], t["shop_order_items"], t["shop_products"],
                         t["shop_customers"], t["new_orders"], t["new_order_items"], [first])
    assert (row["accepted"], row["orders_added"], row["items_added"], row["units_removed"]) == \
        expected[first]
    after = order_batches.current_tables(spark, small_dir, out_dir=out)
    assert after["shop_orders"].count() - len(t["shop_orders"]) == row["orders_added"]
    assert after["shop_order_items"].count() - len(t["shop_order_items"]) == row["items_added"]


def test_adjust_stock_keeps_nulls_and_unknown_products(spark):
    products = spark.createDataFrame(
        [(1, "a", "c", "b", 1.0, 10), (2, "b", "c", "b", 1.0, None), (3, "c", "c", "b", 1.0, 4)],
        SHOP_PRODUCTS)
    deltas = spark.createDataFrame([(1, 3), (1, 2), (2, 5), (9, 1)],
                                   "product_id bigint, quantity bigint")
    got = {r["product_id"]: r["stock_qty"] for r in changes.adjust_stock(products, deltas).collect()}
    assert got == {1: 5, 2: None, 3: 4}
    assert changes.adjust_stock(products, deltas).columns == products.columns


def replay_reasons(orders, items, products, customers, new_orders, new_items):
    """Rules that rejected each batch, one by one in batch order.

    Rules a batch breaks on its own (against the shop tables) are reported
    first; only a batch with none of those is judged against the batches
    accepted before it.
    """
    base_orders = {r["order_id"] for r in orders if r["order_id"] is not None}
    base_items = {r["item_id"] for r in items if r["item_id"] is not None}
    customer_ids = {r["customer_id"] for r in customers if r["customer_id"] is not None}
    stock0 = {r["product_id"]: r["stock_qty"] for r in products}
    any_batch_orders = {r["order_id"] for r in new_orders if r["order_id"] is not None}
    added_orders, added_items, stock = set(), set(), dict(stock0)
    batches = sorted({r["batch_id"] for r in new_orders} | {r["batch_id"] for r in new_items})
    reasons = set()
    for b in batches:
        bo = [r for r in new_orders if r["batch_id"] == b]
        bi = [r for r in new_items if r["batch_id"] == b]
        own = {r["order_id"] for r in bo if r["order_id"] is not None}
        local = set()
        for r in bo:
            for c in ("order_id", "customer_id", "order_date", "total_amount"):
                if r[c] is None:
                    local.add(("new_orders", "not_null", c))
            if r["order_id"] in base_orders:
                local.add(("new_orders", "primary_key", "order_id"))
            if r["total_amount"] is not None and r["total_amount"] < 0:
                local.add(("new_orders", "check", "total_amount"))
            if r["customer_id"] is not None and r["customer_id"] not in customer_ids:
                local.add(("new_orders", "foreign_key", "customer_id"))
        ids = [r["order_id"] for r in bo if r["order_id"] is not None]
        if len(ids) != len(set(ids)):
            local.add(("new_orders", "primary_key", "order_id"))
        want = {}
        for r in bi:
            for c in ("item_id", "order_id", "product_id", "quantity", "unit_price"):
                if r[c] is None:
                    local.add(("new_order_items", "not_null", c))
            if r["item_id"] in base_items:
                local.add(("new_order_items", "primary_key", "item_id"))
            if r["quantity"] is not None and r["quantity"] <= 0:
                local.add(("new_order_items", "check", "quantity"))
            if r["unit_price"] is not None and r["unit_price"] <= 0:
                local.add(("new_order_items", "check", "unit_price"))
            if r["product_id"] is not None and r["product_id"] not in stock0:
                local.add(("new_order_items", "foreign_key", "product_id"))
            o = r["order_id"]
            if o is not None and o not in base_orders and o not in own \
                    and o not in any_batch_orders:
                local.add(("new_order_items", "foreign_key", "order_id"))
            if r["product_id"] is not None and r["quantity"] is not None and r["quantity"] > 0:
                want[r["product_id"]] = want.get(r["product_id"], 0) + r["quantity"]
        ids = [r["item_id"] for r in bi if r["item_id"] is not None]
        if len(ids) != len(set(ids)):
            local.add(("new_order_items", "primary_key", "item_id"))
        for p, q in want.items():
            if stock0.get(p) is not None and stock0[p] - q < 0:
                local.add(("shop_products", "stock", "stock_qty"))
        if local:
            reasons |= {(b, *x) for x in local}
            continue
        blocked = set()
        if own & added_orders:
            blocked.add(("new_orders", "primary_key", "order_id"))
        if {r["item_id"] for r in bi} & added_items:
            blocked.add(("new_order_items", "primary_key", "item_id"))
        for r in bi:
            o = r["order_id"]
            if o not in base_orders and o not in own and o not in added_orders:
                blocked.add(("new_order_items", "foreign_key", "order_id"))
        for p, q in want.items():
            if stock.get(p) is not None and stock[p] - q < 0:
                blocked.add(("shop_products", "stock", "stock_qty"))
        if blocked:
            reasons |= {(b, *x) for x in blocked}
            continue
        added_orders |= own
        added_items |= {r["item_id"] for r in bi}
        for p, q in want.items():
            if stock.get(p) is not None:
                stock[p] -= q
    return reasons


@pytest.mark.parametrize("which", ["small", "odd"])
def test_rejection_reasons_match_replay(spark, small_dir, odd_dir, which):
    source = small_dir if which == "small" else odd_dir
    t = {n: _rows(read_table(spark, source, n)) for n in (
        "shop_orders", "shop_order_items", "shop_products", "shop_customers",
        "new_orders", "new_order_items")}
    expected = replay_reasons(t["shop_orders"], t["shop_order_items"], t["shop_products"],
                              t["shop_customers"], t["new_orders"], t["new_order_items"])
    got = {(r["batch_id"], r["table_name"], r["rule"], r["column_name"])
           for r in order_batches.order_batch_rejections(spark, source).collect()}
    assert got == expected
    outcomes, _ = replay(t["shop_orders"], t["shop_order_items"], t["shop_products"],
                         t["shop_customers"], t["new_orders"], t["new_order_items"])
    assert {b for b, *_ in got} == {b for b, v in outcomes.items() if not v[0]}


def test_contested_rejections_name_what_blocked_them(spark):
    d = dt.date(2025, 1, 2)
    ts = dt.datetime(2025, 1, 2, 10, 0)
    customers = _frame(spark, [(1, "A", "B", "a@x", "C", "S", d, None)], SHOP_CUSTOMERS)
    products = _frame(spark, [(1, "P1", "cat", "br", 10.0, 5)], SHOP_PRODUCTS)
    orders = _frame(spark, [], SHOP_ORDERS)
    items = _frame(spark, [], SHOP_ORDER_ITEMS)
    new_orders = _frame(spark, [(201, 1, 1, d, 30.0, ts), (202, 2, 1, d, 30.0, ts),
                                (201, 3, 1, d, 30.0, ts)], NEW_ORDERS)
    new_items = _frame(spark, [(2001, 1, 201, 1, 4, 10.0, ts), (2002, 2, 202, 1, 4, 10.0, ts),
                               (2003, 3, 201, 1, 1, 10.0, ts)], NEW_ORDER_ITEMS)
    outcomes, violations = changes.judge_batches(orders, items, products, customers,
                                                 new_orders, new_items)
    assert {r["batch_id"]: r["accepted"] for r in outcomes.collect()} == \
        {1: True, 2: False, 3: False}
    got = {(r["batch_id"], r["rule"], r["column_name"]) for r in violations.collect()}
    assert got == {(2, "stock", "stock_qty"), (3, "primary_key", "order_id")}


def test_unfinished_attempt_is_ignored(spark, odd_dir, scratch_dir):
    out = os.path.join(scratch_dir, "batches")
    orders = read_table(spark, odd_dir, "shop_orders")
    # Made-up leftovers of an attempt that stopped before writing its ledger part.
    orders.limit(3).select(*changes.ORDER_COLUMNS).write.parquet(
        os.path.join(out, "added_orders", "run=1", "attempt=aunfinished"))
    t = {n: _rows(read_table(spark, odd_dir, n)) for n in (
        "shop_orders", "shop_order_items", "shop_products", "shop_customers",
        "new_orders", "new_order_items")}
    expected, _ = replay(t["shop_orders"], t["shop_order_items"], t["shop_products"],
                         t["shop_customers"], t["new_orders"], t["new_order_items"])
    got = {r["batch_id"]: (r["accepted"], r["orders_added"], r["items_added"], r["units_removed"])
           for r in order_batches.apply_order_batches(spark, odd_dir, out_dir=out).collect()}
    assert got == expected
    added = sum(v[1] for v in expected.values())
    final = order_batches.current_tables(spark, odd_dir, out_dir=out)["shop_orders"]
    assert final.count() == len(t["shop_orders"]) + added


def test_accepted_placement_writes_the_batch_rows(spark, scratch_dir):
    d = dt.date(2025, 1, 2)
    ts = dt.datetime(2025, 1, 2, 10, 0)
    src = os.path.join(scratch_dir, "shop")
    # A made-up shop with one customer and one product, and one valid batch.
    _frame(spark, [(1, "A", "B", "a@x", "C", "S", d, None)], SHOP_CUSTOMERS) \
        .write.parquet(os.path.join(src, "shop_customers.parquet"))
    _frame(spark, [(1, "P1", "cat", "br", 10.0, 5)], SHOP_PRODUCTS) \
        .write.parquet(os.path.join(src, "shop_products.parquet"))
    _frame(spark, [(100, 1, d, "Delivered", 10.0)], SHOP_ORDERS) \
        .write.parquet(os.path.join(src, "shop_orders.parquet"))
    _frame(spark, [(1000, 100, 1, 1, 10.0, 0.0)], SHOP_ORDER_ITEMS) \
        .write.parquet(os.path.join(src, "shop_order_items.parquet"))
    _frame(spark, [(201, 7, 1, d, 30.0, ts)], NEW_ORDERS) \
        .write.parquet(os.path.join(src, "new_orders.parquet"))
    _frame(spark, [(2001, 7, 201, 1, 2, 10.0, ts)], NEW_ORDER_ITEMS) \
        .write.parquet(os.path.join(src, "new_order_items.parquet"))
    out = os.path.join(scratch_dir, "placed")
    row = order_batches.place_orders(spark, src, out_dir=out).first()
    assert (row["batch_id"], row["accepted"], row["orders_added"], row["items_added"],
            row["units_removed"]) == (7, True, 1, 1, 2)
    after = order_batches.current_tables(spark, src, out_dir=out)
    orders = after["shop_orders"].where("order_id != 100").collect()
    assert [(r["order_id"], r["status"]) for r in orders] == [(201, "Pending")]
    items = after["shop_order_items"].where("item_id != 1000").collect()
    assert [(r["item_id"], r["discount_pct"]) for r in items] == [(2001, 0.0)]
    assert after["shop_products"].first()["stock_qty"] == 3
