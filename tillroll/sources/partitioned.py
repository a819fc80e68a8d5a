"""Date-organised table layout so that range reads skip files."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import new_version

YEAR_COLUMN = "_year"


def write_by_year(df: DataFrame, path: str, date_col: str,
                  tiebreak: Sequence[str] = ()) -> None:
    """Store ``df`` partitioned by the year of ``date_col``, sorted by date in each file.

    Year folders let a range read prune whole years; sorting inside the files
    gives tight Parquet min/max statistics so row groups outside the range are
    skipped as well.  Rows are range-partitioned by (year, date) before writing
    so each task writes few files; ``tiebreak`` columns (a row key) let the
    range partitioner split a single date holding many rows across tasks.
    """
    (
        df.withColumn(YEAR_COLUMN, F.year(date_col))
        .repartitionByRange(YEAR_COLUMN, date_col, *tiebreak)
        .sortWithinPartitions(YEAR_COLUMN, date_col)
        .write.partitionBy(YEAR_COLUMN)
        .parquet(path)
    )


def read_date_range(
    spark: SparkSession,
    path: str,
    date_col: str,
    start: dt.date,
    end: dt.date,
    columns: list[str] | None = None,
) -> DataFrame:
    """Rows of a year-partitioned table with ``start <= date_col <= end``.

    Both a year predicate (partition pruning) and the date range (pushed to
    the Parquet reader) are applied.
    """
    df = spark.read.parquet(path)
    out = df.where(
        F.col(YEAR_COLUMN).between(start.year, end.year)
        & F.col(date_col).between(F.lit(start), F.lit(end))
    )
    cols = columns or [c for c in df.columns if c != YEAR_COLUMN]
    return out.select(*cols)


def date_partitioned_scan(
    df: DataFrame, folder: str, date_col: str, start: dt.date | str, end: dt.date | str,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Lay ``df`` out by year of ``date_col`` as a new version under ``folder``; read a range."""
    path = new_version(folder)
    write_by_year(df, path, date_col, tiebreak)
    as_date = [d if isinstance(d, dt.date) else dt.date.fromisoformat(d) for d in (start, end)]
    return read_date_range(df.sparkSession, path, date_col, *as_date, columns=list(df.columns))
