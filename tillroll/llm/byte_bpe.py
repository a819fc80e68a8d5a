"""Byte-level byte-pair encoding by tree reduction, and decoding.

A text is split into matches of the vocabulary's split pattern.  A long match
is encoded in halves that are joined.  A join encodes anew a window around the
border and doubles it until the tokens at its edges would stay apart from their
neighbours; no merge can then reach the tokens outside.  This holds because a
token sequence is the encoding of its bytes exactly when every two neighbours
alone encode to themselves.  Joining is associative, so the halves may be cut
anywhere.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.tokens import PieceEncoder

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
"""The published split pattern of the vocabularies."""

LEAF_BYTES = 48
"""Runs of up to this many bytes are merged pair by pair."""

ENCODING_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


class BytePairEncoder:
    """Encodes and decodes with a vocabulary that maps byte strings to merge ranks."""

    def __init__(self, ranks: dict[bytes, int], split_pattern: str = SPLIT_PATTERN):
        import regex

        self.ranks = ranks
        self.split = regex.compile(split_pattern).findall
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._apart: dict[tuple[int, int], bool] = {}

    def encode(self, text: str) -> list[int]:
        """The ids of a text, each match of the split pattern by itself."""
        ids: list[int] = []
        for match in self.split(text):
            ids += self.encode_bytes(match.encode("utf-8", "replace"))
        return ids

    def encode_bytes(self, data: bytes) -> list[int]:
        """The ids of one match."""
        if data in self.ranks:
            return [self.ranks[data]]
        if len(data) <= LEAF_BYTES:
            return self.merge(data)
        middle = len(data) // 2
        return self.join(self.encode_bytes(data[:middle]), self.encode_bytes(data[middle:]))

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of the bytes of two encodings put together."""
        reach = 1
        while True:
            outer_left, outer_right = left[:-reach], right[reach:]
            window = self.merge(self.decode(left[-reach:] + right[:reach]))
            if (not outer_left or self.stay_apart(outer_left[-1], window[0])) and (
                    not outer_right or self.stay_apart(window[-1], outer_right[0])):
                return outer_left + window + outer_right
            reach *= 2

    def stay_apart(self, first: int, second: int) -> bool:
        """Whether two neighbouring tokens encode to themselves."""
        pair = (first, second)
        if pair not in self._apart:
            if len(self._apart) >= 1 << 18:
                self._apart.clear()
            self._apart[pair] = self.merge(self.tokens[first] + self.tokens[second]) == [*pair]
        return self._apart[pair]

    def merge(self, data: bytes) -> list[int]:
        """Merge the neighbours of lowest rank, the leftmost first, until none are left."""
        ranks, none = self.ranks, 1 << 62
        parts = [data[i:i + 1] for i in range(len(data))]
        pairs = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:], strict=False)]
        while pairs:
            lowest = min(pairs)
            if lowest == none:
                break
            i = pairs.index(lowest)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i < len(pairs):
                pairs[i] = ranks.get(parts[i] + parts[i + 1], none)
            if i:
                pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
        return [ranks[part] for part in parts]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of ids: the bytes of both halves, one after the other."""
        if len(ids) > 1 << 16:
            middle = len(ids) // 2
            return self.decode(ids[:middle]) + self.decode(ids[middle:])
        return b"".join(map(self.tokens.__getitem__, ids))


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    """Read a rank file: a base64 token and its rank on each line."""
    with open(ranks_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _encoder(ranks_file: str) -> tuple[BytePairEncoder, PieceEncoder]:
    encoder = BytePairEncoder(read_ranks(ranks_file))
    return encoder, PieceEncoder(encoder.encode)


def encode_and_decode(documents: DataFrame, ranks_file: str) -> DataFrame:
    """Encode every whole text, decode the ids again and return a digest of both.

    Needs the columns ``doc_id`` and ``text``; others are ignored.  A null text is
    empty.  One row for each row of ``documents``:

    - ``n_tokens``: how many ids the text has
    - ``ids_sha256``: SHA-256 of the ids as little-endian unsigned 32-bit integers
    - ``decoded_sha256``: SHA-256 of the decoded bytes
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pieces = _encoder(ranks_file)
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                packed = pieces.text_ids(text.as_py() or "")
                ids = np.frombuffer(packed, "<u4").tolist()
                rows.append((len(ids), hashlib.sha256(packed).hexdigest(),
                             hashlib.sha256(encoder.decode(ids)).hexdigest()))
            counts, encoded, decoded = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(counts, pa.int64()),
                 pa.array(encoded, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", "text").mapInArrow(encode, ENCODING_SCHEMA)
