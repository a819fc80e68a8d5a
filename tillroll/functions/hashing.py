"""Reproducible pseudo-random values derived from row content."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pseudo_random_int(key: Column, low: int, high: int, seed: int = 42) -> Column:
    """An integer from ``low`` to ``high`` inclusive, fixed by ``key`` and ``seed``.

    The first eight hex digits of ``md5("<seed>:<key>")`` are read as an
    integer and reduced modulo the range.  Unlike ``rand(seed)`` the value does
    not depend on partitioning or task order, so reruns and retried tasks give
    the same numbers, and any engine with ``md5`` can reproduce them.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    as_int = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (F.pmod(as_int, F.lit(high - low + 1)) + F.lit(low)).cast("bigint")
