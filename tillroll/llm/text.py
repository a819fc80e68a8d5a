"""Words and word fingerprints of many texts at once, with numpy.

Texts arrive as Arrow string columns, whose bytes lie in one buffer.  The
helpers cut that buffer into slices of whole texts with bounded size and find
and hash all words of a slice with a few array operations, so no Python code
runs per word.

A word is a run of bytes other than the six ASCII white-space characters, or, for
models, a run of letters and digits, with every byte beyond ASCII taken as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
"""Texts are hashed in slices of about this many bytes; a longer text is one slice."""

_SPACES = b" \t\n\r\x0b\x0c"
_ODD_FACTOR = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """The words of a slice of texts."""

    first: int
    """Row of the slice's first text."""
    raw: np.ndarray
    """All bytes of the slice."""
    starts: np.ndarray
    """Where each word starts in ``raw``."""
    ends: np.ndarray
    """Where each word ends in ``raw``."""
    offsets: np.ndarray
    """Bytes of text ``i`` of the slice are ``offsets[i]`` to ``offsets[i + 1]``."""
    bounds: np.ndarray
    """Words of text ``i`` of the slice are ``bounds[i]`` to ``bounds[i + 1]``."""


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset of each row, without copying the bytes.

    Null rows are empty.
    """
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if column.null_count:
        column = column.fill_null("" if "string" in str(column.type) else b"")
    _, offsets, data = column.buffers()
    kind = np.int64 if wide else np.int32
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    where = np.frombuffer(offsets, kind, len(column) + 1 + column.offset)[column.offset:]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw, where.astype(np.int64)


def slices(
    column: pa.Array, size: int = SLICE_BYTES, alphanumeric: bool = False
) -> Iterator[Words]:
    """Find the words of a string column, a bounded slice of whole texts at a time."""
    raw, where = column_bytes(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(where, where[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield find_words(raw[where[first]:where[last]], where[first:last + 1] - where[first],
                         first, alphanumeric)
        first = last


def find_words(
    raw: np.ndarray, offsets: np.ndarray, first: int = 0, alphanumeric: bool = False
) -> Words:
    """Find the words of texts that lie one after the other in ``raw``."""
    inside = _word_bytes(alphanumeric)[raw]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    cuts = offsets[1:-1]
    cuts = cuts[cuts < len(raw)]
    before[cuts] = False  # a text's first word starts with the text
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    after[cuts[cuts > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(first, raw, starts, ends, offsets, np.searchsorted(starts, offsets))


def word_hashes(words: Words, seed: int = 0, fold_case: bool = False) -> np.ndarray:
    """A 64-bit fingerprint of each word; ``fold_case`` ignores the case of ASCII letters."""
    powers, inverses = _powers(_room(len(words.raw)))
    sums = np.zeros(len(words.raw) + 1, np.uint64)
    np.cumsum(_byte_codes(seed, fold_case)[words.raw] * powers[:len(words.raw)], out=sums[1:])
    return mix((sums[words.ends] - sums[words.starts]) * inverses[words.starts])


def window_hashes(names: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit fingerprint of each run of ``length`` consecutive names."""
    count = len(names) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    powers, inverses = _powers(_room(len(names)))
    sums = np.zeros(len(names) + 1, np.uint64)
    np.cumsum(names * powers[:len(names)], out=sums[1:])
    return mix((sums[length:] - sums[:count]) * inverses[:count])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, one to one."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def _room(count: int) -> int:
    """The next power of two, so that few sizes of power tables are made."""
    return 1 << max(16, int(count).bit_length())


@lru_cache(maxsize=2)
def _word_bytes(alphanumeric: bool) -> np.ndarray:
    if alphanumeric:
        return np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
    return np.array([b not in _SPACES for b in range(256)])


@lru_cache(maxsize=8)
def _byte_codes(seed: int, fold_case: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD_FACTOR) + np.uint64(seed))
    if fold_case:
        codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return codes


@lru_cache(maxsize=2)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor and of its inverse, modulo 2**64."""
    tables = []
    for factor in (_ODD_FACTOR, pow(_ODD_FACTOR, -1, 1 << 64)):
        table = np.full(count, factor, np.uint64)
        table[0] = 1
        tables.append(np.cumprod(table, dtype=np.uint64))
    return tables[0], tables[1]
