"""Physical-plan checks: no Python UDFs, pushed filters, bounded single-task windows."""

from __future__ import annotations

import inspect
import os

import pytest

from tillroll.plans import listings_jobs, order_batches, shop_checks, shop_reports, store_reports

READ_ONLY_MODULES = [store_reports, shop_reports, listings_jobs, shop_checks, order_batches]
# Row-at-a-time Python and pairing every row with every row have no place in these plans.
FORBIDDEN_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                   "MapInPandas", "CartesianProduct", "BroadcastNestedLoopJoin")


def _jobs():
    for module in READ_ONLY_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source_dir"] and "out_dir" not in params:
                yield f"{module.__name__.rsplit('.', 1)[-1]}.{name}", fn


JOBS = dict(_jobs())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_or_cross_join_in_plan(spark, small_dir, name):
    df = JOBS[name](spark, small_dir)
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    assert not any(node in plan for node in FORBIDDEN_NODES), plan


def test_year_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(shop_reports.customers_joined_in_year(spark, small_dir))
    assert "PushedFilters: [IsNotNull(join_date), GreaterThanOrEqual(join_date" in plan
    assert "LessThan(join_date" in plan


def test_projection_is_pruned_at_the_scan(spark, small_dir):
    plan = _plan(shop_reports.customer_contact_columns(spark, small_dir))
    assert "ReadSchema: struct<first_name:string,last_name:string,city:string>" in plan


def test_flagship_ranks_only_the_cut(spark, small_dir):
    df = store_reports.top_customers(spark, small_dir)
    jplan = df._jdf.queryExecution().executedPlan()
    text = jplan.toString()
    window_at = text.index("Window")
    assert "TakeOrderedAndProject" in text[window_at:]


def test_dated_layout_prunes_years(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "dated")
    plan = _plan(shop_checks.date_partitioned_orders(spark, small_dir, out_dir=out))
    assert "PartitionFilters: [isnotnull(_year" in plan


def test_customer_totals_combine_before_the_customer_shuffle(spark, small_dir):
    from tillroll.operators import aggregates, normalize

    raw = spark.read.parquet(os.path.join(small_dir, "store_lines.parquet"))
    plan = aggregates.customer_totals(normalize.extract_order_lines(raw))._jdf \
        .queryExecution().executedPlan().toString()
    # The count of distinct orders shuffles on (customer, order), and the final
    # shuffle on customer alone carries partial sums, never raw lines.
    assert "hashpartitioning(customer_id#" in plan
    final_exchange = plan.index("Exchange hashpartitioning(customer_id#")
    assert "partial_count(distinct" in plan[final_exchange:]


def test_full_customer_order_match_has_no_full_outer_join(spark, small_dir):
    plan = _plan(shop_reports.customers_orders_full(spark, small_dir))
    assert "FullOuter" not in plan
    plan = _plan(shop_reports.customers_with_orders(spark, small_dir))
    assert "LeftOuter" not in plan


def test_global_ranking_has_no_window_over_all_rows(spark, small_dir):
    plan = _plan(store_reports.customer_ranking(spark, small_dir))
    windows = [line.strip() for line in plan.splitlines() if "Window [" in line]
    assert windows
    for line in windows:
        groups = line.split("], [")
        if len(groups) == 2:
            # An unpartitioned window may only run over the per-bucket rows.
            assert groups[1].startswith("_b#"), line


@pytest.mark.parametrize("name, scans", [
    ("above_average_lines", 1), ("above_average_by_category", 1),
    ("above_average_customers", 1),  # the names; the totals are stored
    ("customer_scorecard", 0),
])
def test_mean_and_result_share_their_input(spark, small_dir, name, scans):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the plan then lists each step once
    try:
        plan = _plan(getattr(store_reports, name)(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert plan.count("FileScan parquet") == scans, plan
