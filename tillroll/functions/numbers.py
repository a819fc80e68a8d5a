"""Number parsing and money rounding as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text written into gaps by the listings clean-up.
MISSING_MARKER = "Not Available"

# A plain decimal number: optional sign, digits, optional fraction, optional
# exponent.  Anything else (NaN, "4.2 out of 5", "1d", hex) is not a number.
PLAIN_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# White space at either end of a value.
_EDGE_SPACE = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_number(c: Column | str, default: float | None = None) -> Column:
    """Parse text as a double when, once trimmed, it is a plain decimal number.

    Values that are missing or not plain numbers become ``default`` (``NULL``
    when no default is given).  The pattern test runs before the cast, so
    spellings that Spark's cast would accept but a user would not call a
    number (``1d``, ``NaN``, ``Infinity``) never parse.
    """
    text = F.regexp_replace(_col(c).cast("string"), _EDGE_SPACE, "")
    parsed = F.when(text.rlike(PLAIN_NUMBER_PATTERN), text.try_cast("double"))
    if default is None:
        return parsed
    return F.coalesce(parsed, F.lit(float(default)))


def strip_chars(c: Column | str, chars: str) -> Column:
    """Delete every occurrence of each character in ``chars``, as literals."""
    return F.translate(_col(c).cast("string"), chars, "")


def money(c: Column | str, places: int = 2) -> Column:
    """Round half up to ``places`` decimals (Spark's ``round``, not ``bround``)."""
    return F.round(_col(c), places)
