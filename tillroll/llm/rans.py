"""A static range asymmetric numeral system over interleaved lanes, with numpy.

One frequency table serves all blocks.  A block deals its symbols out to lanes:
symbol ``i`` belongs to lane ``i % lanes``, and one array operation moves all
lanes on by a symbol.  Lanes share one stream of 32-bit words.  Every
``section`` steps the coder notes a checkpoint, the lanes' states and the place
in the stream, from which decoding can start without what came before.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np

SCALE_BITS = 20
"""Frequencies of a table add up to this power of two."""

_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SCALE = np.uint64(SCALE_BITS)


class Block(NamedTuple):
    """An encoded run of symbols."""

    count: int
    lanes: int
    words: bytes
    """The stream, little-endian unsigned 32-bit words."""
    states: bytes
    """For each section, the state of every lane as unsigned 64-bit integers."""
    places: list[int]
    """For each section, its first word in the stream."""
    checksum: int
    """CRC-32 of the words and the states."""


def frequency_table(counts: np.ndarray) -> np.ndarray:
    """Scale symbol counts to frequencies of at least 1 that add up to ``2**SCALE_BITS``.

    Every symbol gets a frequency, so a table can encode symbols it never saw.
    """
    total = 1 << SCALE_BITS
    if len(counts) > total // 2:
        raise ValueError(f"at most {total // 2} symbols fit a table")
    room = total - len(counts)
    share = np.asarray(counts, np.float64)
    scaled = np.floor(share * (room / max(share.sum(), 1))).astype(np.int64) + 1
    scaled[int(np.argmax(scaled))] += total - int(scaled.sum())
    return scaled.astype(np.uint32)


class Coder:
    """Encodes and decodes blocks under one frequency table."""

    def __init__(self, frequencies: np.ndarray, section: int = 256):
        self.frequencies = frequencies.astype(np.uint64)
        self.starts = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(self.frequencies)[:-1].astype(np.uint64)])
        self.section = section
        self._symbols: np.ndarray | None = None

    def encode(self, symbols: np.ndarray, lanes: int = 1024) -> Block:
        """Encode symbols; few symbols use fewer lanes."""
        lanes = max(1, min(lanes, len(symbols) // 64))
        steps = -(-len(symbols) // lanes)
        filler = np.full(steps * lanes - len(symbols), int(np.argmax(self.frequencies)))
        dealt = np.concatenate([symbols.astype(np.int64), filler]).reshape(steps, lanes)
        state = np.full(lanes, _LOW, np.uint64)
        chunks: list[np.ndarray] = []
        states: list[np.ndarray] = []
        written: list[int] = []
        words = 0
        for step in range(steps - 1, -1, -1):
            frequency = self.frequencies[dealt[step]]
            full = state >= frequency << np.uint64(63 - SCALE_BITS)
            if full.any():
                chunk = state[full].astype(np.uint32)  # the low 32 bits
                chunks.append(chunk)
                words += len(chunk)
                state[full] >>= _WORD
            whole = state // frequency
            state = (whole << _SCALE) + (state - whole * frequency) + self.starts[dealt[step]]
            if step % self.section == 0:
                states.append(state.copy())
                written.append(words)
        stream = np.concatenate(chunks[::-1]) if chunks else np.zeros(0, np.uint32)
        data = stream.astype("<u4").tobytes()
        kept = b"".join(s.astype("<u8").tobytes() for s in states[::-1])
        places = [words - w for w in written[::-1]]
        return Block(len(symbols), lanes, data, kept, places, zlib.crc32(kept, zlib.crc32(data)))

    def decode(self, block: Block, first: int = 0, last: int | None = None) -> np.ndarray:
        """Decode the sections from ``first`` up to ``last``, all by default.

        Raises ``ValueError`` if the block doesn't match its checksum.
        """
        if zlib.crc32(block.states, zlib.crc32(block.words)) != block.checksum:
            raise ValueError("an encoded block is damaged")
        if self._symbols is None:
            self._symbols = np.repeat(
                np.arange(len(self.frequencies), dtype=np.uint32), self.frequencies.astype(np.int64))
        last = len(block.places) if last is None else last
        steps = -(-block.count // block.lanes)
        begin, end = first * self.section, min(last * self.section, steps)
        if begin >= end:
            return np.zeros(0, np.uint32)
        stream = np.frombuffer(block.words, "<u4")
        state = np.frombuffer(block.states, "<u8").reshape(-1, block.lanes)[first].copy()
        place, low = block.places[first], np.uint64((1 << SCALE_BITS) - 1)
        out = np.empty((end - begin, block.lanes), np.uint32)
        for row in out:
            slot = state & low
            symbol = self._symbols[slot]
            row[:] = symbol
            state = self.frequencies[symbol] * (state >> _SCALE) + slot - self.starts[symbol]
            empty = state < _LOW
            need = int(np.count_nonzero(empty))
            if need:
                state[empty] = (state[empty] << _WORD) | stream[place:place + need]
                place += need
        return out.reshape(-1)[:block.count - begin * block.lanes]
