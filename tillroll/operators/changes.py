"""Data changes as batch jobs: defaults, appends, stock updates and order batches.

An order batch is all or nothing: its orders and items are added and stock is
lowered only if no row breaks a rule.  Many batches are judged together, with
the same outcome as applying them one by one in ``batch_id`` order:

1. *Local* rules (nulls, values, keys already in the shop tables, repeats
   inside the batch, unknown customers and products, a batch wanting more of
   a product than its starting stock) do not depend on other batches; they
   are checked for all batches at once.
2. A batch that passes them is *contested* only if it shares something with
   other passing batches: a product whose total demand exceeds its stock, an
   order or item key, or a reference to another batch's order.  Batches that
   are not contested are accepted outright.
3. Contested batches are settled by a fixed-point iteration over that small
   set: each round judges batches against those accepted in the previous
   round that come before them.  All batches up to the first whose verdict
   changed are final.  Once they are half of the set they leave it, so the
   rounds that follow judge only what is still open.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.operators.constraints import TableRules, check_row_rules
from tillroll.operators.ranking import order_cuts, running_sum
from tillroll.sources.tables import ensure_checkpoint_dir

ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "status", "total_amount"]
ITEM_COLUMNS = ["item_id", "order_id", "product_id", "quantity", "unit_price", "discount_pct"]
VIOLATION_COLUMNS = ["batch_id", "table_name", "rule", "column_name", "row_key"]

# Values taken by columns an incoming row omits.
ORDER_DEFAULTS = {"status": "Pending"}
ITEM_DEFAULTS = {"discount_pct": 0.0}


def apply_defaults(df: DataFrame, spec: Mapping[str, object],
                   schema: StructType | None = None) -> DataFrame:
    """Add each column of ``spec`` that ``df`` lacks, holding its default.

    A column that is present keeps its values, explicit NULLs included.
    """
    types = {f.name: f.dataType for f in schema.fields} if schema is not None else {}
    out = df
    for name, value in spec.items():
        if name not in df.columns:
            lit = F.lit(value)
            out = out.withColumn(name, lit.cast(types[name]) if name in types else lit)
    return out


def adjust_stock(products: DataFrame, deltas: DataFrame, key: str = "product_id",
                 quantity: str = "quantity") -> DataFrame:
    """Lower ``stock_qty`` by the summed ``quantity`` of ``deltas`` per product.

    Deltas are summed per key first (a popular product collapses map-side),
    so the join pairs one row per product on each side.  Products without
    deltas keep their stock, NULL stock stays NULL, unknown keys are ignored.
    """
    summed = deltas.groupBy(key).agg(F.sum(quantity).alias("_delta"))
    joined = products.join(summed, key, "left")
    stock = (F.col("stock_qty") - F.coalesce(F.col("_delta"), F.lit(0))).cast("bigint")
    return joined.select(
        *[stock.alias(c) if c == "stock_qty" else F.col(c) for c in products.columns]
    )


def append_rows(
    table: DataFrame,
    new: DataFrame,
    rules: TableRules,
    parents: Mapping[str, DataFrame] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Insert ``new`` into ``table`` only if the new rows break no declared rule.

    Omitted columns take their defaults.  Findings cover the new rows: keys
    already in the table, repeated among the new rows or missing; required
    values; value rules; unique columns; and references into ``parents``
    (keyed by table name; a missing one is an error).  Returns ``(table, findings)``: the combined table
    when there are no findings, else the input table unchanged.  One
    distributed ``isEmpty`` decides.
    """
    rows = apply_defaults(new, rules.defaults, table.schema).select(*table.columns)
    key = rules.key
    found = [
        _finding(rows.join(_found_in(table, key, rows, key), key, "left_semi"),
                 "primary_key", key, key),
        _finding(rows.where(F.col(key).isNull()), "primary_key", key, key),
        _finding(rows.where(F.col(key).isNotNull()).groupBy(key)
                 .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1),
                 "primary_key", key, key),
        check_row_rules(rows, rules).select("rule", "column_name", "row_key"),
    ]
    for col in rules.unique:
        taken = _found_in(table, col, rows, col).unionByName(
            rows.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1).select(col))
        found.append(_finding(rows.join(taken, col, "left_semi"), "unique", col, key))
    for col, (parent_name, parent_key) in rules.references.items():
        if parents is None or parent_name not in parents:
            raise ValueError(f"{col} refers to {parent_name}, which isn't among the parents")
        known = _found_in(parents[parent_name], parent_key, rows, col)
        found.append(_finding(rows.where(F.col(col).isNotNull()).join(known, col, "left_anti"),
                              "foreign_key", col, key))
    findings = found[0]
    for f in found[1:]:
        findings = findings.unionByName(f)
    if findings.isEmpty():
        return table.unionByName(rows), findings
    return table, findings


def _finding(df: DataFrame, rule: str, column: str, key: str) -> DataFrame:
    return df.select(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
                     F.col(key).cast("bigint").alias("row_key"))


def _violation(df: DataFrame, table: str, rule: str, column: str, key: str) -> DataFrame:
    return df.select(
        "batch_id",
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        F.lit(column).alias("column_name"),
        F.col(key).cast("bigint").alias("row_key"),
    )


def _keys(df: DataFrame, col: str, alias: str | None = None) -> DataFrame:
    return df.where(F.col(col).isNotNull()).select(F.col(col).alias(alias or col)).distinct()


def _found_in(base: DataFrame, base_col: str, probe: DataFrame, col: str) -> DataFrame:
    """Distinct values of ``probe.col`` that occur in ``base.base_col``.

    The base table is only scanned and joined to the distinct probe keys, never
    aggregated itself; when the incoming keys are few, adaptive execution
    broadcasts them and the base table is read without a shuffle.
    """
    wanted = probe.where(F.col(col).isNotNull()).select(col).distinct()
    return (
        base.select(F.col(base_col).alias(col))
        .join(wanted, col)
        .distinct()
    )


def local_violations(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    new_orders: DataFrame,
    new_items: DataFrame,
    defer_cross_batch_orders: bool = True,
) -> DataFrame:
    """Rule breaks of every batch that do not depend on any other batch.

    With ``defer_cross_batch_orders`` an item whose order exists only in
    another batch is left for the contested stage; otherwise it is a break.
    """
    found: list[DataFrame] = []
    # One lookup of the shop's orders serves both new order keys and item references.
    wanted_orders = new_orders.select("order_id").unionByName(new_items.select("order_id"))
    known_orders = _found_in(orders, "order_id", wanted_orders, "order_id")
    taken_orders = known_orders
    taken_items = _found_in(items, "item_id", new_items, "item_id")

    # Keys that already exist, or repeat inside the batch (exact repeats included).
    found.append(_violation(new_orders.join(taken_orders, "order_id", "left_semi"),
                            "new_orders", "primary_key", "order_id", "order_id"))
    found.append(_violation(new_items.join(taken_items, "item_id", "left_semi"),
                            "new_order_items", "primary_key", "item_id", "item_id"))
    for df, table, key in ((new_orders, "new_orders", "order_id"),
                           (new_items, "new_order_items", "item_id")):
        twice = (df.where(F.col(key).isNotNull()).groupBy("batch_id", key)
                 .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1))
        taken = taken_orders if key == "order_id" else taken_items  # reported above
        rows = df.join(twice, ["batch_id", key], "left_semi").join(taken, key, "left_anti")
        found.append(_violation(rows, table, "primary_key", key, key))

    # Required values and value rules, one scan per table.
    order_tests = [("not_null", c, F.col(c).isNull())
                   for c in ("order_id", "customer_id", "order_date", "total_amount")]
    order_tests.append(("check", "total_amount", F.col("total_amount") < 0))
    item_tests = [("not_null", c, F.col(c).isNull())
                  for c in ("item_id", "order_id", "product_id", "quantity", "unit_price")]
    item_tests += [("check", "quantity", F.col("quantity") <= 0),
                   ("check", "unit_price", F.col("unit_price") <= 0)]
    for df, table, key, tests in ((new_orders, "new_orders", "order_id", order_tests),
                                  (new_items, "new_order_items", "item_id", item_tests)):
        tags = F.array(*[
            F.when(test, F.struct(F.lit(r).alias("rule"), F.lit(c).alias("column_name")))
            for r, c, test in tests
        ])
        exploded = df.select(
            "batch_id", F.col(key).cast("bigint").alias("row_key"),
            F.explode(F.filter(tags, lambda t: t.isNotNull())).alias("_t"),
        )
        found.append(exploded.select(
            "batch_id", F.lit(table).alias("table_name"), F.col("_t.rule").alias("rule"),
            F.col("_t.column_name").alias("column_name"), "row_key",
        ))

    # References to customers and products, which batches never add.
    found.append(_violation(
        new_orders.where(F.col("customer_id").isNotNull()).join(
            _found_in(customers, "customer_id", new_orders, "customer_id"),
            "customer_id", "left_anti"),
        "new_orders", "foreign_key", "customer_id", "order_id"))
    found.append(_violation(
        new_items.where(F.col("product_id").isNotNull()).join(
            _found_in(products, "product_id", new_items, "product_id"),
            "product_id", "left_anti"),
        "new_order_items", "foreign_key", "product_id", "item_id"))

    # References to orders: the shop's orders or the batch's own count locally.
    unresolved = _unresolved_order_refs(known_orders, new_orders, new_items)
    if defer_cross_batch_orders:
        elsewhere = _keys(new_orders, "order_id")
        unresolved = unresolved.join(elsewhere, "order_id", "left_anti")
    found.append(_violation(unresolved, "new_order_items", "foreign_key", "order_id", "item_id"))

    # A batch wanting more of a product than its starting stock can never pass.
    demand = _demand(new_items.where(F.col("quantity") > 0))
    short = demand.join(products.select("product_id", "stock_qty"), "product_id").where(
        F.col("stock_qty") - F.col("_q") < 0
    )
    found.append(_violation(short, "shop_products", "stock", "stock_qty", "product_id"))

    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out


def _unresolved_order_refs(order_keys: DataFrame, new_orders: DataFrame,
                           new_items: DataFrame) -> DataFrame:
    """Items whose order is neither in the shop's orders nor in their own batch."""
    own = new_orders.where(F.col("order_id").isNotNull()).select("batch_id", "order_id").distinct()
    return (
        new_items.where(F.col("order_id").isNotNull())
        .join(order_keys, "order_id", "left_anti")
        .join(own, ["batch_id", "order_id"], "left_anti")
    )


def _demand(new_items: DataFrame) -> DataFrame:
    """Units wanted per (batch, product)."""
    return new_items.groupBy("batch_id", "product_id").agg(F.sum("quantity").alias("_q"))


def batch_ids(new_orders: DataFrame, new_items: DataFrame) -> DataFrame:
    """Every batch that has an order or an item."""
    return new_orders.select("batch_id").unionByName(new_items.select("batch_id")).distinct()


_PART_COLUMNS = {
    "batch_id": "bigint", "product_id": "bigint", "_q": "bigint", "stock_qty": "bigint",
    "_kind": "string", "_key": "bigint", "order_id": "bigint",
}


def _tagged(parts: list[tuple[str, DataFrame]]) -> DataFrame:
    """Stack differently shaped frames into one, each row tagged with its part."""
    frames = [
        df.select(F.lit(tag).alias("_part"), *[
            (F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c)
            for c, t in _PART_COLUMNS.items()
        ])
        for tag, df in parts
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _untag(stacked: DataFrame, tag: str, columns: list[str]) -> DataFrame:
    return stacked.where(F.col("_part") == tag).select(*columns)


def _blocked(parts: DataFrame, accepted: DataFrame, cuts: list) -> DataFrame:
    """What the ``accepted`` batches before each contested batch block it with.

    Units already taken from a product, and whether a key is already taken,
    are running sums over earlier batches; they are bucketed by batch so a
    product or key wanted by many batches never forms one window task.
    """
    flag = accepted.select("batch_id", F.lit(1).alias("_acc"))
    demand = _untag(parts, "demand", ["batch_id", "product_id", "_q", "stock_qty"]).join(
        flag, "batch_id", "left").withColumn(
        "_took", F.col("_q") * F.coalesce(F.col("_acc"), F.lit(0)))
    stock_fail = _violation(
        running_sum(demand, ["product_id"], "batch_id", "_took", "_used", cuts)
        .where(F.col("stock_qty") - F.col("_used") - F.col("_q") < 0),
        "shop_products", "stock", "stock_qty", "product_id")
    claims = _untag(parts, "key", ["_kind", "_key", "batch_id"]).join(
        flag, "batch_id", "left").withColumn("_claim", F.coalesce(F.col("_acc"), F.lit(0)))
    taken = running_sum(claims, ["_kind", "_key"], "batch_id", "_claim", "_taken", cuts) \
        .where(F.col("_taken") > 0)
    key_fail = taken.select(
        "batch_id",
        F.when(F.col("_kind") == "order", "new_orders").otherwise("new_order_items")
        .alias("table_name"),
        F.lit("primary_key").alias("rule"),
        F.when(F.col("_kind") == "order", "order_id").otherwise("item_id")
        .alias("column_name"),
        F.col("_key").alias("row_key"),
    )
    refs = _untag(parts, "ref", ["batch_id", "order_id"])
    live = _untag(parts, "provider", ["order_id", "batch_id"]).join(flag, "batch_id").select(
        "order_id", F.col("batch_id").alias("_provider"))
    ref_fail = _violation(
        refs.join(live, (refs["order_id"] == live["order_id"])
                  & (live["_provider"] < refs["batch_id"]), "left_anti"),
        "new_order_items", "foreign_key", "order_id", "order_id")
    return stock_fail.unionByName(key_fail).unionByName(ref_fail)


def _merge_settled(parts: DataFrame, accepted: DataFrame, last: int) -> DataFrame:
    """Let batch ``last`` stand for all ``accepted`` batches up to it; rejected ones leave."""
    settled = parts.where((F.col("batch_id") <= last) & (F.col("_part") != "ref")).join(
        accepted, "batch_id", "left_semi")
    columns = [c for c in parts.columns if c not in ("batch_id", "_q")]
    merged = settled.groupBy(*columns).agg(F.sum("_q").alias("_q"), F.lit(last).alias("batch_id"))
    return parts.where(F.col("batch_id") > last).unionByName(merged)


def _settle_contested(parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fixed point of "accepted if nothing accepted before it blocks it".

    Returns the accepted batches and the reasons the others were rejected.
    """
    spark = parts.sparkSession
    open_batches = parts.select("batch_id").distinct()
    accepted, size = open_batches, open_batches.count()
    outcomes, reasons = open_batches.limit(0), _blocked(parts.limit(0), accepted, [])
    if not size:
        return outcomes, reasons
    cuts = order_cuts(
        open_batches, "batch_id", max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), 2))
    standing = open_batches.limit(0)  # the batch that stands for those that left, if any did
    while True:
        blocked = _blocked(parts, accepted.union(standing), cuts)
        verdicts = (
            open_batches.join(accepted.withColumn("_before", F.lit(True)), "batch_id", "left")
            .join(blocked.select("batch_id", F.lit(True).alias("_bad")).distinct(), "batch_id", "left")
            .select("batch_id", F.col("_before").isNotNull().alias("before"),
                    F.col("_bad").isNull().alias("now"))
            .checkpoint(eager=True))
        changed = verdicts.where("before != now").agg(F.min("batch_id")).first()[0]
        accepted = verdicts.where("now").select("batch_id")
        left = 0 if changed is None else verdicts.where(F.col("batch_id") > changed).count()
        blocked = blocked.join(verdicts, "batch_id", "left_semi")
        if not left:
            return outcomes.union(accepted), reasons.unionByName(blocked)
        if 2 * left <= size:
            settled = F.col("batch_id") <= changed
            reasons = reasons.unionByName(blocked.where(settled).checkpoint(eager=True))
            outcomes = outcomes.union(accepted.where(settled))
            parts = _merge_settled(parts, accepted.union(standing), changed).checkpoint(eager=True)
            standing = spark.range(changed, changed + 1).toDF("batch_id")
            open_batches = verdicts.where(~settled).select("batch_id")
            accepted, size = accepted.where(~settled), left


def judge_batches(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    new_orders: DataFrame,
    new_items: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Decide every batch as if applied one by one in ``batch_id`` order.

    Returns ``(outcomes, violations)``: one row per batch with ``batch_id``,
    ``accepted``, ``orders_added``, ``items_added`` and ``units_removed``, and
    the rule breaks that rejected batches.  A batch breaking a rule on its own
    is reported with those breaks; one that was blocked only by batches before
    it is reported with what blocked it: stock they took (``stock``), a key
    they added (``primary_key``) or an order none of them added
    (``foreign_key`` on ``order_id``, keyed by the order).
    """
    ensure_checkpoint_dir(orders.sparkSession)
    violations = local_violations(orders, items, products, customers, new_orders, new_items
                                  ).checkpoint(eager=True)
    universe = batch_ids(new_orders, new_items)
    passing = universe.join(violations.select("batch_id").distinct(), "batch_id", "left_anti")
    passing = passing.checkpoint(eager=True)

    p_orders = new_orders.join(passing, "batch_id", "left_semi")
    p_items = new_items.join(passing, "batch_id", "left_semi")

    # Products whose demand over all passing batches exceeds their stock.
    demand = _demand(p_items)
    stock = products.select("product_id", "stock_qty")
    tight = (
        demand.groupBy("product_id").agg(F.sum("_q").alias("_total"))
        .join(stock, "product_id")
        .where(F.col("stock_qty").isNotNull() & (F.col("_total") > F.col("stock_qty")))
        .select("product_id")
    )
    c_demand = demand.join(tight, "product_id", "left_semi").join(stock, "product_id")

    # Order and item keys claimed by more than one passing batch.
    key_rows = (
        p_orders.select(F.lit("order").alias("_kind"), F.col("order_id").alias("_key"), "batch_id")
        .unionByName(p_items.select(F.lit("item").alias("_kind"),
                                    F.col("item_id").alias("_key"), "batch_id"))
        .distinct()
    )
    shared = (key_rows.groupBy("_kind", "_key").agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") > 1).select("_kind", "_key"))
    c_keys = key_rows.join(shared, ["_kind", "_key"], "left_semi")

    # Items whose order lives in another batch, and the batches providing it.
    c_refs = _unresolved_order_refs(
        _found_in(orders, "order_id", p_items, "order_id"), p_orders, p_items).select(
        "batch_id", "order_id").distinct()
    providers = (p_orders.join(c_refs.select("order_id").distinct(), "order_id", "left_semi")
                 .select("order_id", "batch_id").distinct())

    # The four parts are re-read every round: they are stored once, as one tagged table.
    parts = _tagged([("demand", c_demand), ("key", c_keys), ("ref", c_refs),
                     ("provider", providers)]).checkpoint(eager=True)
    contested = parts.select("batch_id").distinct()
    settled, blocked = _settle_contested(parts)
    violations = violations.unionByName(blocked.checkpoint(eager=True))
    accepted = passing.join(contested, "batch_id", "left_anti").unionByName(settled)

    order_counts = new_orders.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_o"))
    item_counts = new_items.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("_i"), F.sum("quantity").alias("_u"))
    flag = accepted.select("batch_id", F.lit(True).alias("_ok"))
    outcomes = (
        universe.join(flag, "batch_id", "left")
        .join(order_counts, "batch_id", "left")
        .join(item_counts, "batch_id", "left")
        .select(
            F.col("batch_id").cast("bigint"),
            F.coalesce(F.col("_ok"), F.lit(False)).alias("accepted"),
            *[
                F.when(F.col("_ok"), F.coalesce(F.col(c), F.lit(0))).otherwise(F.lit(0))
                .cast("bigint").alias(name)
                for c, name in (("_o", "orders_added"), ("_i", "items_added"),
                                ("_u", "units_removed"))
            ],
        )
    )
    return outcomes, violations


def apply_accepted(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    new_orders: DataFrame,
    new_items: DataFrame,
    outcomes: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """New orders, items and products tables with the accepted batches applied."""
    ok = outcomes.where("accepted").select("batch_id")
    add_orders = apply_defaults(new_orders.join(ok, "batch_id", "left_semi"), ORDER_DEFAULTS,
                                orders.schema).select(*ORDER_COLUMNS)
    add_items = apply_defaults(new_items.join(ok, "batch_id", "left_semi"), ITEM_DEFAULTS,
                               items.schema).select(*ITEM_COLUMNS)
    return (
        orders.select(*ORDER_COLUMNS).unionByName(add_orders),
        items.select(*ITEM_COLUMNS).unionByName(add_items),
        adjust_stock(products, add_items),
    )


def place_orders(
    tables: Mapping[str, DataFrame],
    new_orders: DataFrame,
    new_items: DataFrame,
) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """Judge and apply one batch on its own, all or nothing.

    ``tables`` holds ``shop_orders``, ``shop_order_items``, ``shop_products``
    and ``shop_customers``.  Returns ``(tables, outcome, violations)``; when
    any rule breaks, the returned tables are the input tables unchanged.
    The caller decides on the single ``violations.isEmpty()`` action.
    """
    orders, items = tables["shop_orders"], tables["shop_order_items"]
    products, customers = tables["shop_products"], tables["shop_customers"]
    # Materialized once: the outcome, the decision and the report all read it.
    ensure_checkpoint_dir(orders.sparkSession)
    violations = local_violations(orders, items, products, customers, new_orders, new_items,
                                  defer_cross_batch_orders=False).checkpoint(eager=True)
    bad = violations.select("batch_id").distinct()
    universe = batch_ids(new_orders, new_items)
    order_counts = new_orders.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_o"))
    item_counts = new_items.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("_i"), F.sum("quantity").alias("_u"))
    ok = F.col("_bad").isNull()
    outcome = (
        universe.join(bad.select("batch_id", F.lit(True).alias("_bad")), "batch_id", "left")
        .join(order_counts, "batch_id", "left").join(item_counts, "batch_id", "left")
        .select(
            F.col("batch_id").cast("bigint"), ok.alias("accepted"),
            *[F.when(ok, F.coalesce(F.col(c), F.lit(0))).otherwise(F.lit(0)).cast("bigint")
              .alias(name) for c, name in (("_o", "orders_added"), ("_i", "items_added"),
                                           ("_u", "units_removed"))],
        )
    )
    new_o, new_i, new_p = apply_accepted(orders, items, products, new_orders, new_items, outcome)
    changed = dict(tables)
    changed.update({"shop_orders": new_o, "shop_order_items": new_i, "shop_products": new_p})
    return changed, outcome, violations
