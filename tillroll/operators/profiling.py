"""Profiling: previews, shape, schema and missing-value summaries, duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _asc(keys: Sequence[str]) -> list[Column]:
    return [F.col(k).asc_nulls_first() for k in keys]


def _desc(keys: Sequence[str]) -> list[Column]:
    return [F.col(k).desc_nulls_last() for k in keys]


def head_rows(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """First ``n`` rows in ascending key order, nulls first.

    Runs as a distributed top-k: each task keeps its best ``n`` rows and only
    those reach the final merge.
    """
    return df.orderBy(*_asc(order_by)).limit(n)


def tail_rows(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Last ``n`` rows of the ascending key order, returned in ascending order."""
    return df.orderBy(*_desc(order_by)).limit(n).orderBy(*_asc(order_by))


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``row_count`` (repeats counted) and ``column_count``."""
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.lit(len(df.columns)).cast("bigint").alias("column_count"),
    )


def _per_column(df: DataFrame, measure, value_name: str, with_schema: bool) -> DataFrame:
    """Compute one aggregate per column in a single scan, then turn it into rows."""
    fields = df.schema.fields
    aggs = [measure(F.col(f"`{f.name}`")).alias(f"_m{i}") for i, f in enumerate(fields)]
    structs = []
    for i, f in enumerate(fields):
        parts = []
        if with_schema:
            parts += [
                F.lit(i + 1).cast("int").alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
            ]
        else:
            parts.append(F.lit(f.name).alias("column_name"))
        parts.append(F.col(f"_m{i}").cast("bigint").alias(value_name))
        structs.append(F.struct(*parts))
    return df.agg(*aggs).select(F.inline(F.array(*structs)))


def schema_summary(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name, SQL type and non-null count."""
    return _per_column(df, F.count, "non_null", with_schema=True)


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column with the number of NULL values; empty text is a value."""
    return _per_column(df, lambda c: F.count_if(c.isNull()), "null_count", with_schema=False)


def duplicate_count(df: DataFrame) -> DataFrame:
    """Rows repeating an earlier row in every column: a group of ``n`` counts ``n - 1``.

    Grouping treats NULL as equal to NULL.  Partial aggregation collapses
    repeats inside each task before the shuffle.
    """
    groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return groups.agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicates")
    )
