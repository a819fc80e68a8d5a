"""Placing incoming order batches on the shop tables, all or nothing.

``place_orders`` judges and applies one batch on its own.
``apply_order_batches`` applies every batch in ``batch_id`` order, each on the
state left by the accepted batches before it, and keeps a ledger so that a
restart resumes after the last committed run and never applies a batch twice.

Storage layout of ``apply_order_batches`` under its output folder, where ``N``
numbers the run and ``A`` names one attempt at it::

    added_orders/run=N/attempt=A/   orders added by the run
    added_items/run=N/attempt=A/    items added by the run
    products/run=N/attempt=A/       products table after the run
    violations/run=N/attempt=A/     why batches of the run were rejected
    ledger/run=N/attempt=A/         one row per batch judged
    committed/N                     names the attempt that counts

An attempt commits its run when all its parts are written, by creating the file that
names it.  Only one can, so an attempt that finishes late changes nothing: it judges
the batches that are still pending again, as a later run.  One that stopped half way
leaves folders nobody reads.  Nothing written is ever replaced or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import changes
from tillroll.sources.tables import (
    claim,
    claimed_names,
    ensure_checkpoint_dir,
    job_root,
    read_table,
    run_concurrently,
)

OUTCOME_COLUMNS = ["batch_id", "accepted", "orders_added", "items_added", "units_removed"]


def _shop(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    names = ["shop_orders", "shop_order_items", "shop_products", "shop_customers"]
    return {n: read_table(spark, source_dir, n) for n in names}


def place_orders(spark: SparkSession, source_dir: str, batch: int | None = None,
                 out_dir: str | None = None) -> DataFrame:
    """Place one batch (default: the smallest ``batch_id``); report the outcome.

    The batch is judged against the shop as earlier placements in the same folder
    left it.  Its orders, items and lowered stock count together once its
    run is committed, so a placement that stops half way changes nothing.  A batch
    that was placed before isn't placed again; its outcome is reported.
    """
    root = out_dir or job_root(spark, "place_orders", source_dir)
    new_orders = read_table(spark, source_dir, "new_orders")
    chosen = batch if batch is not None else new_orders.agg(F.min("batch_id")).first()[0]
    wanted = F.col("batch_id") == F.lit(chosen)
    ledger = _apply(spark, source_dir, root, new_orders.where(wanted),
                    read_table(spark, source_dir, "new_order_items").where(wanted))
    return ledger.where(wanted)


def _committed_runs(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """(run, attempt) of every committed run, in run order."""
    return list(enumerate(claimed_names(spark, f"{root}/committed"), 1))


def _read_parts(spark: SparkSession, root: str, name: str, runs: list[tuple[int, str]]
                ) -> DataFrame:
    return spark.read.option("basePath", f"{root}/{name}").parquet(
        *(_part(root, name, *run) for run in runs))


def _added(spark: SparkSession, root: str, name: str, runs: list[tuple[int, str]],
           like: DataFrame) -> DataFrame:
    return _read_parts(spark, root, name, runs).select(*like.columns) if runs else like.limit(0)


def _part(root: str, name: str, run: int, attempt: str) -> str:
    return f"{root}/{name}/run={run}/attempt={attempt}"


def apply_order_batches(spark: SparkSession, source_dir: str, out_dir: str | None = None
                        ) -> DataFrame:
    """Apply every pending batch in order, all or nothing each; return the ledger.

    A batch is pending until the ledger has it, whatever its ``batch_id``; one that
    arrives late is judged against all that was committed before.  Rows that arrive
    for a batch after it was applied aren't applied, since a batch is never applied
    twice; they are :func:`late_rows`.
    """
    root = out_dir or job_root(spark, "apply_order_batches", source_dir)
    return _apply(spark, source_dir, root, read_table(spark, source_dir, "new_orders"),
                  read_table(spark, source_dir, "new_order_items"))


def _apply(spark: SparkSession, source_dir: str, root: str, new_orders: DataFrame,
           new_items: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(spark)
    runs = _committed_runs(spark, root)
    if runs:
        applied = _ledger(spark, root, runs).select("batch_id")
        new_orders = new_orders.join(applied, "batch_id", "left_anti")
        new_items = new_items.join(applied, "batch_id", "left_anti")
    if changes.batch_ids(new_orders, new_items).isEmpty():
        return _ledger(spark, root, runs)

    shop = _state(spark, source_dir, root, runs)
    orders, items, products = (
        shop[name] for name in ("shop_orders", "shop_order_items", "shop_products"))
    run, attempt = len(runs) + 1, uuid.uuid4().hex
    outcomes, violations = changes.judge_batches(
        orders, items, products, read_table(spark, source_dir, "shop_customers"),
        new_orders, new_items)
    outcomes = outcomes.checkpoint(eager=True)
    ok = outcomes.where("accepted").select("batch_id")
    add_orders = changes.apply_defaults(
        new_orders.join(ok, "batch_id", "left_semi"), changes.ORDER_DEFAULTS, orders.schema)
    add_items = changes.apply_defaults(
        new_items.join(ok, "batch_id", "left_semi"), changes.ITEM_DEFAULTS, items.schema)
    parts = [(add_orders.select("batch_id", *changes.ORDER_COLUMNS), "added_orders"),
             (add_items.select("batch_id", *changes.ITEM_COLUMNS), "added_items"),
             (changes.adjust_stock(products, add_items), "products"), (violations, "violations"),
             (outcomes, "ledger")]
    run_concurrently([
        (lambda df=df, name=name: df.write.parquet(_part(root, name, run, attempt)))
        for df, name in parts
    ])
    if claim(spark, f"{root}/committed/{run}", attempt) != attempt:
        return _apply(spark, source_dir, root, new_orders, new_items)
    return _ledger(spark, root, [*runs, (run, attempt)])


def late_rows(spark: SparkSession, source_dir: str, out_dir: str | None = None
              ) -> dict[str, DataFrame]:
    """Incoming rows of accepted batches that came after their batch was applied."""
    root = out_dir or job_root(spark, "apply_order_batches", source_dir)
    runs = _committed_runs(spark, root)
    accepted = _ledger(spark, root, runs).where("accepted").select("batch_id")
    return {
        name: read_table(spark, source_dir, name).join(accepted, "batch_id", "left_semi").join(
            _read_parts(spark, root, added, runs).select("batch_id", key), ["batch_id", key],
            "left_anti")
        for name, added, key in (("new_orders", "added_orders", "order_id"),
                                 ("new_order_items", "added_items", "item_id")) if runs
    }


def _ledger(spark: SparkSession, root: str, runs: list[tuple[int, str]]) -> DataFrame:
    if not runs:
        empty = "batch_id bigint, accepted boolean, orders_added bigint, items_added bigint, " \
                "units_removed bigint"
        return spark.createDataFrame([], empty)
    return (_read_parts(spark, root, "ledger", runs)
            .select(*OUTCOME_COLUMNS).orderBy("batch_id"))


def current_tables(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                   after_batch: int | None = None) -> dict[str, DataFrame]:
    """Orders, items and products as left by all committed runs, or by one batch.

    ``after_batch`` names an applied batch: what runs before its own added counts, and
    of its run the batches up to it.
    """
    root = out_dir or job_root(spark, "apply_order_batches", source_dir)
    return _state(spark, source_dir, root, _committed_runs(spark, root), after_batch)


def _state(spark: SparkSession, source_dir: str, root: str, runs: list[tuple[int, str]],
           after_batch: int | None = None) -> dict[str, DataFrame]:
    base = _shop(spark, source_dir)
    orders = base["shop_orders"].select(*changes.ORDER_COLUMNS)
    items = base["shop_order_items"].select(*changes.ITEM_COLUMNS)
    products = base["shop_products"]
    if after_batch is None:
        if runs:
            products = _read_parts(spark, root, "products", runs[-1:]).select(*products.columns)
        return {
            "shop_orders": orders.unionByName(_added(spark, root, "added_orders", runs, orders)),
            "shop_order_items": items.unionByName(
                _added(spark, root, "added_items", runs, items)),
            "shop_products": products,
        }
    found = _read_parts(spark, root, "ledger", runs).where(
        F.col("batch_id") == after_batch).first() if runs else None
    if found is None:
        raise ValueError(f"batch {after_batch} hasn't been applied")
    earlier = (F.col("run") < found["run"]) | (
        (F.col("run") == found["run"]) & (F.col("batch_id") <= after_batch))
    added_orders, added_items = (
        _read_parts(spark, root, name, runs).where(earlier)
        for name in ("added_orders", "added_items"))
    return {
        "shop_orders": orders.unionByName(added_orders.select(*orders.columns)),
        "shop_order_items": items.unionByName(added_items.select(*items.columns)),
        "shop_products": changes.adjust_stock(products, added_items),
    }


def stock_reorder_list(spark: SparkSession, source_dir: str, level: int = 50,
                       out_dir: str | None = None) -> DataFrame:
    """Products whose stock is below ``level`` after the accepted incoming batches.

    ``units_sold_90d`` sums the items of orders that weren't cancelled, over the 90
    days that end with the latest order.
    """
    apply_order_batches(spark, source_dir, out_dir)
    return reorder_list(current_tables(spark, source_dir, out_dir), level)


def reorder_list(shop: dict[str, DataFrame], level: int) -> DataFrame:
    """The reorder list of given orders, items and products."""
    last = shop["shop_orders"].agg(F.max("order_date")).scalar()
    cancelled = F.coalesce(F.lower("status").rlike(r"(?U)^\s*cancelled\s*$"), F.lit(False))
    recent = (shop["shop_orders"].where(~cancelled & (F.col("order_date") > F.date_sub(last, 90)))
              .select("order_id").distinct())
    sold = (shop["shop_order_items"].distinct().join(recent, "order_id")
            .groupBy("product_id").agg(F.sum("quantity").alias("units")))
    low = shop["shop_products"].where(F.col("stock_qty") < level)
    return low.join(sold, "product_id", "left").select(
        "product_id", "product_name", "stock_qty",
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units_sold_90d"))


def order_batch_rejections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why each rejected incoming batch was rejected, judged in batch order.

    One row per (batch, table, rule, column) with the number of offending rows.
    Rule breaks within a batch are reported as they are; a batch stopped only
    by batches before it is reported with what stopped it (stock they took, a
    key they added, an order none of them added).
    """
    ensure_checkpoint_dir(spark)
    base = _shop(spark, source_dir)
    _, violations = changes.judge_batches(
        base["shop_orders"], base["shop_order_items"], base["shop_products"],
        base["shop_customers"], read_table(spark, source_dir, "new_orders"),
        read_table(spark, source_dir, "new_order_items"))
    return violations.groupBy("batch_id", "table_name", "rule", "column_name").agg(
        F.count(F.lit(1)).alias("offending_rows"))
