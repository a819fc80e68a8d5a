"""Declared keys and rules of the shop schema, checked as set-based jobs.

Each check returns finding rows ``(rule, column_name, row_key, offending_rows)``
so checks of one table combine with ``unionByName``; :func:`validate_tables`
adds ``table_name``.  Nothing is changed: a check only reads.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TableRules:
    """Rules declared for one table."""

    key: str
    required: Sequence[str] = ()
    unique: Sequence[str] = ()
    checks: Mapping[str, str] = field(default_factory=dict)  # column -> SQL predicate
    references: Mapping[str, tuple[str, str]] = field(default_factory=dict)  # col -> (table, key)
    defaults: Mapping[str, object] = field(default_factory=dict)


# The shop schema: keys, required columns, value rules, references and defaults.
SHOP_RULES: dict[str, TableRules] = {
    "shop_customers": TableRules(
        key="customer_id",
        required=("first_name", "last_name", "email", "city", "state", "join_date"),
        unique=("email",),
        defaults={"is_premium": False},
    ),
    "shop_products": TableRules(
        key="product_id",
        required=("product_name", "category", "brand", "unit_price", "stock_qty"),
        checks={"unit_price": "unit_price > 0", "stock_qty": "stock_qty >= 0"},
        defaults={"stock_qty": 0},
    ),
    "shop_orders": TableRules(
        key="order_id",
        required=("customer_id", "order_date", "status", "total_amount"),
        checks={"total_amount": "total_amount >= 0"},
        references={"customer_id": ("shop_customers", "customer_id")},
        defaults={"status": "Pending"},
    ),
    "shop_order_items": TableRules(
        key="item_id",
        required=("order_id", "product_id", "quantity", "unit_price"),
        checks={
            "quantity": "quantity > 0",
            "unit_price": "unit_price > 0",
            "discount_pct": "discount_pct BETWEEN 0 AND 100",
        },
        references={
            "order_id": ("shop_orders", "order_id"),
            "product_id": ("shop_products", "product_id"),
        },
        defaults={"discount_pct": 0.0},
    ),
}

FINDING_COLUMNS = ["rule", "column_name", "row_key", "offending_rows"]


def _count_findings(rows: DataFrame) -> DataFrame:
    """Turn one-row-per-offence rows into counted findings."""
    return rows.groupBy("rule", "column_name", "row_key").agg(
        F.count(F.lit(1)).alias("offending_rows")
    )


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Key values on more than one row (``row_key`` is the value) and NULL keys."""
    groups = df.groupBy(key).agg(F.count(F.lit(1)).alias("offending_rows"))
    return groups.where((F.col("offending_rows") > 1) | F.col(key).isNull()).select(
        F.lit("primary_key").alias("rule"),
        F.lit(key).alias("column_name"),
        F.col(key).cast("bigint").alias("row_key"),
        "offending_rows",
    )


def check_unique(df: DataFrame, col: str, key: str) -> DataFrame:
    """Rows whose non-null ``col`` value (compared exactly) is on more than one row."""
    shared = (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(col)
    )
    rows = df.join(shared, col, "left_semi").select(
        F.lit("unique").alias("rule"), F.lit(col).alias("column_name"),
        F.col(key).cast("bigint").alias("row_key"),
    )
    return _count_findings(rows)


def _failed_rules(df: DataFrame, key: str, failures: Sequence[tuple[str, str, Column]]
                  ) -> DataFrame:
    """One scan: each row yields one finding per failed (rule, column) test."""
    if not failures:
        return df.sparkSession.createDataFrame([], "rule string, column_name string, "
                                                   "row_key bigint, offending_rows bigint")
    tags = F.array(*[
        F.when(test, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name")))
        for rule, col, test in failures
    ])
    rows = df.select(
        F.col(key).cast("bigint").alias("row_key"),
        F.explode(F.filter(tags, lambda t: t.isNotNull())).alias("_t"),
    ).select(F.col("_t.rule").alias("rule"), F.col("_t.column_name").alias("column_name"),
             "row_key")
    return _count_findings(rows)


def check_not_null(df: DataFrame, cols: Sequence[str], key: str) -> DataFrame:
    """Rows missing a required value, one finding per missing column."""
    return _failed_rules(df, key, [("not_null", c, F.col(c).isNull()) for c in cols])


def check_rules(df: DataFrame, rules: Mapping[str, str], key: str) -> DataFrame:
    """Rows where a value rule is false; a NULL value passes."""
    return _failed_rules(
        df, key, [("check", c, ~F.coalesce(F.expr(pred), F.lit(True))) for c, pred in rules.items()]
    )


def check_row_rules(df: DataFrame, rules: TableRules) -> DataFrame:
    """Required-column and value rules of a table in one scan."""
    failures = [("not_null", c, F.col(c).isNull()) for c in rules.required]
    failures += [("check", c, ~F.coalesce(F.expr(p), F.lit(True))) for c, p in rules.checks.items()]
    return _failed_rules(df, rules.key, failures)


def check_key_and_row_rules(df: DataFrame, rules: TableRules) -> DataFrame:
    """Primary key, required-column and value rules of a table in one scan and one shuffle.

    Every row yields a key tag plus one tag per failed rule; a single grouped
    count then gives the key multiplicities and the rule findings together,
    and key groups are kept only when repeated or NULL.
    """
    key = rules.key
    failures = [("primary_key", key, F.lit(True))]
    failures += [("not_null", c, F.col(c).isNull()) for c in rules.required]
    failures += [("check", c, ~F.coalesce(F.expr(p), F.lit(True))) for c, p in rules.checks.items()]
    counted = _failed_rules(df, key, failures)
    is_key = F.col("rule") == "primary_key"
    return counted.where(
        ~is_key | (F.col("offending_rows") > 1) | F.col("row_key").isNull()
    )


def check_foreign_key(child: DataFrame, parent: DataFrame, col: str, parent_key: str,
                      key: str) -> DataFrame:
    """Non-null references in ``child.col`` with no matching ``parent.parent_key``."""
    # An anti join needs no distinct parent keys: repeats on the kept-out side change nothing.
    parents = parent.where(F.col(parent_key).isNotNull()).select(F.col(parent_key).alias(col))
    rows = child.where(F.col(col).isNotNull()).join(parents, col, "left_anti").select(
        F.lit("foreign_key").alias("rule"), F.lit(col).alias("column_name"),
        F.col(key).cast("bigint").alias("row_key"),
    )
    return _count_findings(rows)


def validate_tables(tables: Mapping[str, DataFrame],
                    rules: Mapping[str, TableRules] = SHOP_RULES) -> DataFrame:
    """Every violation of the declared rules across the given tables."""
    parts = []
    for name, r in rules.items():
        df = tables[name]
        found = [check_key_and_row_rules(df, r)]
        found += [check_unique(df, c, r.key) for c in r.unique]
        for col, (parent, parent_key) in r.references.items():
            found.append(check_foreign_key(df, tables[parent], col, parent_key, r.key))
        for f in found:
            parts.append(f.select(F.lit(name).alias("table_name"), *FINDING_COLUMNS))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "rule", "column_name", "row_key",
                      F.col("offending_rows").cast("bigint"))
