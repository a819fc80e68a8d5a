"""Fills empty tables from raw rows under their declared rules, and sets the rest aside."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.constraints import TableRules

BROKEN = "broken_rules"


def judge_rows(df: DataFrame, rules: TableRules, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Add to each distinct row of ``df`` the rules it breaks; a sound row has an empty list.

    Different rows that share a key all break ``primary_key``.  ``parents`` holds the filled
    tables that references lead to.  Of otherwise sound rows with an equal unique value, the
    one with the smallest key is sound.
    """
    key, rows = rules.key, df.distinct()
    repeated = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(
        key, F.lit(True).alias("_repeated"))
    rows = rows.join(repeated, key, "left")
    tests = {f"not_null:{c}": F.col(c).isNull() for c in (key, *rules.required)}
    tests |= {f"check:{c}": ~F.expr(rule) for c, rule in rules.checks.items()}
    tests[f"primary_key:{key}"] = F.col("_repeated")
    for column, (parent, parent_key) in rules.references.items():
        known = parents[parent].select(F.col(parent_key).alias(column),
                                       F.lit(True).alias(f"_{column}"))
        rows = rows.join(known, column, "left")
        tests[f"foreign_key:{column}"] = F.col(column).isNotNull() & F.col(f"_{column}").isNull()
    broken = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in tests.items()]))
    judged = rows.select(*df.columns, broken.alias(BROKEN))
    for column in rules.unique:
        sound = F.size(BROKEN) == 0
        first = judged.where(sound).groupBy(column).agg(F.min(key).alias("_first"))
        taken = sound & (F.col(key) > F.col("_first"))
        judged = judged.join(first, column, "left").select(*df.columns, F.when(
            taken, F.array(F.lit(f"unique:{column}"))).otherwise(F.col(BROKEN)).alias(BROKEN))
    return judged
