"""Token ids of whole texts, with each distinct piece of text encoded once per worker.

Byte-pair encoders first cut a text where white space begins and never merge
across such a cut.  Cutting there first and remembering the ids of every piece
therefore gives the same ids as encoding the whole text, and words repeat.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.tables import ensure_checkpoint_dir

CACHED_PIECES = 1_000_000
"""Pieces a worker remembers; the memory starts afresh when it is full."""

CACHED_LENGTH = 48
"""Longer pieces are encoded each time, so a piece's memory is bounded."""

# Encoders don't take the four control characters from 1C to 1F as white space, as Python does.
_PIECES = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")
_SPACE_BEFORE_SPACE = re.compile(r" (?:\s|\Z)")
_LINE_BEFORE_SPACE = re.compile(r"\n(?:\s|\Z)")
_WORD_AND_MARKS = re.compile(r"( ?[^\W\d_İ]++)([!-&(-/:-@\[-^`{-~]++)")
_PLAIN_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")

TOKEN_SCHEMA = "doc_id long, n_tokens long, ids binary, part int, before long"


def pieces(text: str) -> list[str]:
    """Cut a text before each white space that follows other text."""
    if "\0" in text or _SPACE_BEFORE_SPACE.search(text) or _LINE_BEFORE_SPACE.search(text):
        return _PIECES.findall(text)
    # The same cuts, or fewer, without a regex.
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")


class PieceEncoder(dict):
    """Maps a piece of text to its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__()
        self._encode = encode

    def __missing__(self, piece: str) -> bytes:
        if parts := _WORD_AND_MARKS.fullmatch(piece):
            # Encoders part a word from the marks after it, but for an apostrophe; a small İ has
            # a mark of its own.
            ids = self[parts[1]] + self[parts[2]]
        elif piece[:1] == "\n" and piece[1:2].strip():
            ids = self["\n"] + self[piece[1:]]
        else:
            found = self._encode(piece)
            ids = struct.pack(f"<{len(found)}I", *found)
        if len(piece) <= CACHED_LENGTH:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def text_ids(self, text: str) -> bytes:
        """The ids of a whole text."""
        return b"".join(map(self.__getitem__, pieces(text)))


@lru_cache(maxsize=2)
def library_encoder(tokenizer_file: str) -> PieceEncoder:
    """Encode with a ``tokenizers`` file; strings of special tokens are ordinary text."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    normalizer, splitter, model = tokenizer.normalizer, tokenizer.pre_tokenizer, tokenizer.model

    def split(piece: str) -> list[str]:
        if normalizer is not None:
            piece = normalizer.normalize_str(piece)
        return [part for part, _ in splitter.pre_tokenize_str(piece)]

    # Splitting takes most of the time, and what it makes of a plain word follows letter by letter.
    letters = {ord(c): split(c)[0] for c in map(chr, range(256)) if _PLAIN_WORD.fullmatch(c)}
    blank = "".join(split(" a")).removesuffix(letters[ord("a")])
    folds_case = letters[ord("A")] == letters[ord("a")]

    def encode(piece: str) -> list[int]:
        if not _PLAIN_WORD.fullmatch(piece):
            parts = split(piece)
        elif piece.isascii():
            parts = [(piece.lower() if folds_case else piece).replace(" ", blank)]
        else:
            parts = [piece.replace(" ", blank).translate(letters)]
        return [token.id for part in parts for token in model.tokenize(part)]

    return PieceEncoder(encode)


def pack_ids(ids: np.ndarray) -> bytes:
    """Ids in compressed form: a width byte, the length, and the compressed integers."""
    width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    raw = ids.astype(f"<u{width}").tobytes()
    return bytes([width]) + len(raw).to_bytes(8, "little") + pa.compress(
        raw, codec="zstd", asbytes=True)


def unpack_ids(packed: bytes) -> np.ndarray:
    """The ids :func:`pack_ids` was given."""
    raw = pa.decompress(packed[9:], int.from_bytes(packed[1:9], "little"), "zstd", asbytes=True)
    return np.frombuffer(raw, f"<u{packed[0]}")


def encode_documents(documents: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Encode every whole text once and keep the ids in the shared checkpoint folder.

    ``end_id`` follows each document; a null text is empty.  Returns ``doc_id``,
    ``n_tokens`` (with the end id), ``ids`` (see :func:`unpack_ids`), the number
    ``part`` of the task that made the row and the tokens ``before`` it there.
    """
    ensure_checkpoint_dir(documents.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = library_encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            counts, packed, befores = [], [], []
            for text in batch.column("text"):
                ids = np.frombuffer(encoder.text_ids(text.as_py() or "") + end, "<u4")
                counts.append(len(ids))
                packed.append(pack_ids(ids))
                befores.append(before)
                before += len(ids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(counts, pa.int64()),
                 pa.array(packed, pa.binary()), pa.array([part] * len(counts), pa.int32()),
                 pa.array(befores, pa.int64())],
                ["doc_id", "n_tokens", "ids", "part", "before"])

    return documents.select("doc_id", "text").mapInArrow(encode, TOKEN_SCHEMA).checkpoint()


def with_part_offsets(rows: DataFrame, part: str, size: str, out: str) -> DataFrame:
    """Add the summed ``size`` of all rows in earlier parts.

    Only one total for each part leaves its task, so the prefix sum runs over
    as many rows as there are partitions, which also bounds the broadcast.
    """
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(part).agg(F.sum(size).alias("_total")).select(
        part, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias(out))
    return rows.join(F.broadcast(totals), part)
