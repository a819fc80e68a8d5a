"""Date expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/year text as the store export writes it; leading zeros optional.
MDY_PATTERN = "M/d/yyyy"


def parse_mdy(c: Column | str) -> Column:
    """Read ``M/D/YYYY`` text as a date; text that is not a valid date is NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_to_date(col, MDY_PATTERN)


def year_bounds(year: int) -> tuple[dt.date, dt.date]:
    """First day of ``year`` and first day of the next year.

    Filters written as ``d >= start and d < end`` reach the Parquet scan as
    pushed predicates, while ``year(d) = y`` only pushes ``IsNotNull``.
    """
    return dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
