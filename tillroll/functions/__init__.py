"""Column expressions shared by the operators."""

from tillroll.functions.dates import parse_mdy, year_bounds
from tillroll.functions.hashing import pseudo_random_int
from tillroll.functions.numbers import (
    MISSING_MARKER,
    money,
    plain_number,
    strip_chars,
)

__all__ = [
    "MISSING_MARKER",
    "money",
    "parse_mdy",
    "plain_number",
    "pseudo_random_int",
    "strip_chars",
    "year_bounds",
]
