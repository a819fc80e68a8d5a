"""Aligns the tokens of two tokenizers and counts which tokens stand for each other.

Both encodings of a text spell the same bytes.  Where tokens of both end at the same
byte, the text is cut into groups, and within a group all tokens of one side are linked
with all of the other.  A pair of linked ids counts once for each document that has it.

Counting works like an external sort.  Each task gathers documents into runs: records of
pair and document, sorted by pair and compressed.  A run sends only its pairs, with the
number of its documents that have each, so a pair that every document has is one record
a run.  They are dealt out by the lowest digit of the first id.  A heap merges the runs
of a digit in order of pairs, which adds up each pair and, as all pairs of a first id
come together, shows which of them is the most frequent.  The counts stream back to the
runs in the order of their pairs, and there to the documents.
"""

from __future__ import annotations

import hashlib
import heapq
import math
import re
import struct
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, groupby, product, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tokens import library_encoder, pieces
from tillroll.sources.tables import ensure_checkpoint_dir

RUN_RECORDS = 1 << 20
"""A run closes with the document that brings it to this many records of document and word."""

KNOWN_PIECES = 200_000
"""Aligned words that a worker remembers; it starts afresh after a run that exceeds this."""

MERGED_PAIRS = 1 << 18
"""Pairs of all runs that one task merges, about."""

FEW_LINKS = 64
"""Links of a larger group are counted by different ids, as it may repeat a few very often."""

BLOCK_CHARS = 1 << 20
"""Longer texts are cut into blocks of about this length between two words."""

_ODD_SPACE = re.compile(r"[^\S \n]")
_WORD_ENDS = re.compile(r"(?<=\S)(?=[ \n])")
_COLUMNS = ["n_a", "n_b", "n_groups", "n_links"]
_LISTS = ", ".join(f"{name} array<long>" for name in ["doc_id", *_COLUMNS])


def blocks(text: str, size: int = BLOCK_CHARS) -> Iterator[list[str]]:
    """The pieces of a text that both tokenizers encode independently, a block at a time."""
    start = 0
    while start < len(text):
        cut = _WORD_ENDS.search(text, start + size)
        end = cut.start() if cut else len(text)
        block = text[start:end]
        found = _WORD_ENDS.split(block) if _ODD_SPACE.search(block) else pieces(block)
        yield list(filter(None, found))
        start = end


def pack(values: np.ndarray) -> bytes:
    """Compress integers from 0, in the narrowest type that holds them."""
    kind = np.min_scalar_type(values.max(initial=0))
    raw = values.astype(kind).tobytes()
    return struct.pack("<cQ", kind.char.encode(), len(raw)) + pa.compress(raw, codec="zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    """The integers that :func:`pack` was given."""
    kind, size = struct.unpack_from("<cQ", packed)
    return np.frombuffer(pa.decompress(packed[9:], size, "zstd", asbytes=True), kind.decode()).astype(np.int64)


@lru_cache(maxsize=1)
def byte_level_tokens(tokenizer_file: str) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary, which writes every byte as a letter."""
    from tokenizers import Tokenizer

    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    letters = dict(zip(map(chr, [*plain, *range(256, 256 + len(others))]), plain + others, strict=True))
    tokenizer = Tokenizer.from_file(tokenizer_file)
    names = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return [bytes(letters[c] for c in name) if name and letters.keys() >= set(name) else (name or "").encode()
            for name in names]


class Aligner(dict):
    """Maps a piece of text to its number and keeps what both encodings make of it."""

    def __init__(self, byte_level_file: str, piece_file: str):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self._first = library_encoder(byte_level_file)
        self._first_tokens = byte_level_tokens(byte_level_file)
        self._second = SentencePieceProcessor(model_file=piece_file)
        self._second_tokens = [
            bytes([int(name[3:5], 16)]) if self._second.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(map(self._second.id_to_piece, range(self._second.vocab_size())))]
        self._space = self._second.piece_to_id("▁")
        self.second_size = len(self._second_tokens)
        self.forget()

    def forget(self) -> None:
        """Start afresh."""
        self.clear()
        self.groups: list[str] = []
        """The ids of each piece's groups, as text."""
        self.broken: set[int] = set()
        """Pieces that one of the encodings doesn't spell."""
        self.sizes = array("q")
        """Tokens of either side, groups and links of each piece."""
        self.bounds = array("q", [0])
        """Where the pairs of each piece end among all ``pairs``, which occur ``times``."""
        self.pairs, self.times = array("q"), array("q")

    def _second_ids(self, piece: str) -> list[int]:
        if piece == " ":
            return [self._space]
        if piece[0] == " ":
            return self._second.encode(piece[1:])  # which adds the space
        return self._second.encode(piece)[1:]  # a line break never joins the added space

    def __missing__(self, piece: str) -> int:
        number = self[piece] = len(self.groups)
        a = np.frombuffer(self._first.text_ids(piece), "<u4").tolist()
        b = self._second_ids(piece)
        a_tokens, b_tokens = [self._first_tokens[i] for i in a], [self._second_tokens[i] for i in b]
        found: list[tuple[list[int], list[int]]] = []
        if not b"".join(a_tokens) == b"".join(b_tokens) == piece.encode():
            self.broken.add(number)
        elif len(a) == 1 or len(b) == 1:
            found = [(a, b)]
        else:
            a_ends = {end: i for i, end in enumerate(accumulate(map(len, a_tokens)), 1)}
            i = j = 0
            for k, end in enumerate(accumulate(map(len, b_tokens)), 1):
                if end in a_ends:
                    found.append((a[i:a_ends[end]], b[j:k]))
                    i, j = a_ends[end], k
        links = 0
        for own, other in found:
            size = len(own) * len(other)
            links += size
            if size <= FEW_LINKS:
                self.pairs.extend([x * self.second_size + y for x in own for y in other])
                self.times.extend([1] * size)
            else:
                for (x, m), (y, n) in product(Counter(own).items(), Counter(other).items()):
                    self.pairs.append(x * self.second_size + y)
                    self.times.append(m * n)
        self.groups.append(";".join(
            [f"{','.join(map(str, own))}|{','.join(map(str, other))}" for own, other in found]))
        self.sizes.extend((len(a), len(b), len(found), links))
        self.bounds.append(len(self.pairs))
        return number


class Run:
    """Documents whose pairs are counted together before they leave the task."""

    def __init__(self, aligner: Aligner):
        self.aligner = aligner
        self.doc_ids: list[int | None] = []
        self.digests: list[str] = []
        self.records = 0
        self._documents, self._pieces, self._times = [], [], []

    def add(self, doc_id: int | None, text: str | None) -> None:
        """Align a document.  One that an encoding doesn't spell has no tokens."""
        digest, found = hashlib.sha256(), []
        for i, block in enumerate(blocks(" " + text) if text else ()):
            numbers = list(map(self.aligner.__getitem__, block))
            if not self.aligner.broken.isdisjoint(numbers):
                found = []
                break
            digest.update(b";" * (i > 0) + ";".join(map(self.aligner.groups.__getitem__, numbers)).encode())
            found.append(np.unique(numbers, return_counts=True))
        for numbers, times in found:
            self._documents.append(np.full(len(numbers), len(self.doc_ids)))
            self._pieces.append(numbers)
            self._times.append(times)
            self.records += len(numbers)
        self.doc_ids.append(doc_id)
        self.digests.append(digest.hexdigest() if found else "")

    def row(self, number: int) -> dict:
        """The run as a row: its pairs in order, and for each pair its documents."""
        none = [np.zeros(0, np.int64)]
        documents, numbers, times = (
            np.concatenate(x or none) for x in (self._documents, self._pieces, self._times))
        sizes = np.frombuffer(self.aligner.sizes, np.int64).reshape(-1, 4)
        totals = np.zeros((len(self.doc_ids), 4), np.int64)
        np.add.at(totals, documents, sizes[numbers] * times[:, None])

        bounds = np.frombuffer(self.aligner.bounds, np.int64)
        counts = bounds[numbers + 1] - bounds[numbers]
        places = np.arange(counts.sum()) + np.repeat(bounds[numbers] - np.cumsum(counts) + counts, counts)
        records = np.array(self.aligner.pairs)[places] * len(self.doc_ids) + np.repeat(documents, counts)
        times = np.array(self.aligner.times)[places] * np.repeat(times, counts)
        order = np.argsort(records)
        records = records[order]
        first = np.flatnonzero(np.diff(records, prepend=-1))
        times = np.add.reduceat(times[order], first) if len(first) else times
        pairs, documents = np.divmod(records[first], max(1, len(self.doc_ids)))
        starts = np.flatnonzero(np.diff(pairs, prepend=-1))
        return {
            "run": number, "doc_id": self.doc_ids, **dict(zip(_COLUMNS, totals.T.tolist(), strict=True)),
            "groups_sha256": self.digests, "n_pairs": len(starts),
            "pairs": pack(np.diff(pairs[starts], prepend=0)),
            "holders": pack(np.diff(starts, append=len(pairs))),
            "documents": pack(documents), "times": pack(times)}


def make_runs(documents: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Align all documents and gather them into runs, one row each."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level_file, piece_file)
        number = TaskContext.get().partitionId() << 32
        run = Run(aligner)
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                run.add(doc_id.as_py(), text.as_py())
                if run.records + len(run.doc_ids) >= RUN_RECORDS or len(aligner) > 2 * KNOWN_PIECES:
                    yield pa.RecordBatch.from_pylist([run.row(number)], schema)
                    if len(aligner) > KNOWN_PIECES:
                        aligner.forget()
                    run, number = Run(aligner), number + 1
        if run.doc_ids:
            yield pa.RecordBatch.from_pylist([run.row(number)], schema)

    schema = pa.schema([
        ("run", pa.int64()), *((name, pa.list_(pa.int64())) for name in ["doc_id", *_COLUMNS]),
        ("groups_sha256", pa.list_(pa.string())), ("n_pairs", pa.int64()),
        *((name, pa.binary()) for name in ("pairs", "holders", "documents", "times"))])
    return documents.select("doc_id", "text").mapInArrow(
        align, f"run long, {_LISTS}, groups_sha256 array<string>, n_pairs long, "
               "pairs binary, holders binary, documents binary, times binary")


def by_digit(pairs: np.ndarray, second_size: int, digits: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that deals pairs out by the lowest digit of the first id, and where each digit starts."""
    digit = pairs // second_size % digits
    order = np.argsort(digit, kind="stable")
    return order, np.searchsorted(digit[order], np.arange(digits + 1))


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray]], second_size: int) -> list[array]:
    """Add up the holders of each pair over all runs, which have their pairs in order.

    Gives each run, for each of its pairs, twice the sum, and one more if no other pair
    with the same first id has a larger one.
    """
    def stream(number: int, pairs: np.ndarray, holders: np.ndarray) -> Iterator[tuple[int, int, int]]:
        for start in range(0, len(pairs), 1024):
            some = slice(start, start + 1024)
            yield from zip(pairs[some].tolist(), repeat(number), holders[some].tolist())

    counts = [array("q") for _ in runs]
    merged = heapq.merge(*(stream(i, *run) for i, run in enumerate(runs)))
    for _, links in groupby(merged, lambda record: record[0] // second_size):
        totals: list[tuple[int, list[int]]] = []
        for _, records in groupby(links, lambda record: record[0]):
            _, numbers, holders = zip(*records, strict=True)
            totals.append((sum(holders), numbers))
        most = max(total for total, _ in totals)
        for total, numbers in totals:
            for number in numbers:
                counts[number].append(2 * total + (total == most))
    return counts


def count_pairs(runs: DataFrame, second_size: int) -> DataFrame:
    """For each ``run`` and ``digit``, the ``counts`` of its pairs over all runs."""
    digits = max(1, math.ceil((runs.agg(F.sum("n_pairs")).first()[0] or 0) / MERGED_PAIRS))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run, packed, holders in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                pairs, holders = np.cumsum(unpack(packed)), unpack(holders)
                order, starts = by_digit(pairs, second_size, digits)
                parts = [(digit, order[a:b]) for digit, (a, b) in enumerate(zip(starts, starts[1:], strict=False))
                         if a < b]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([digit for digit, _ in parts], pa.int64()),
                     pa.array([run] * len(parts), pa.int64()),
                     pa.array([pack(np.diff(pairs[own], prepend=0)) for _, own in parts], pa.binary()),
                     pa.array([pack(holders[own]) for _, own in parts], pa.binary())],
                    ["digit", "run", "pairs", "holders"])

    def merge(table: pa.Table) -> pa.Table:
        found = [(np.cumsum(unpack(pairs.as_py())), unpack(holders.as_py()))
                 for pairs, holders in zip(table["pairs"], table["holders"], strict=True)]
        counts = merge_runs(found, second_size)
        return pa.table({"run": table["run"], "digit": table["digit"],
                         "counts": pa.array([pack(np.array(c)) for c in counts], pa.binary())})

    return runs.select("run", "pairs", "holders").mapInArrow(
        deal, "digit long, run long, pairs binary, holders binary").groupBy("digit").applyInArrow(
        merge, "run long, digit long, counts binary").groupBy("run").agg(
        F.sort_array(F.collect_list(F.struct("digit", "counts"))).alias("counts"), F.lit(digits).alias("digits"))


def align_tokens(documents: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Align a byte-level encoding (A) of all documents with a sentencepiece one (B).

    Needs ``doc_id`` and ``text``; others are ignored.  Both encode the text with a space
    before it.  Returns for each row, repeated or not,

    - ``doc_id``, ``n_a``, ``n_b``: the document and its tokens
    - ``n_groups``, ``n_links``: its groups and pairs of tokens in the same group
    - ``n_best``: links whose pair no other pair with the same A id exceeds in documents
    - ``count_sum``: the documents that have the pair, summed over all links
    - ``groups_sha256``: SHA-256 of all groups, written like ``a1,a2|b1;a3|b2,b3``

    A text that is null, empty or not spelt by both encodings, as one with the character
    U+2581, has no tokens: its numbers are 0 and the digest is empty.
    """
    from sentencepiece import SentencePieceProcessor

    ensure_checkpoint_dir(documents.sparkSession)
    second_size = SentencePieceProcessor(model_file=piece_file).vocab_size()
    runs = make_runs(documents, byte_level_file, piece_file).checkpoint()

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                lists = {name: row[name].values for name in ["doc_id", *_COLUMNS, "groups_sha256"]}
                best, sums = np.zeros((2, len(lists["doc_id"])), np.int64)
                if row["counts"].is_valid:
                    pairs = np.cumsum(unpack(row["pairs"].as_py()))
                    order, _ = by_digit(pairs, second_size, row["digits"].as_py())
                    counts = np.empty(len(pairs), np.int64)
                    counts[order] = np.concatenate([unpack(c["counts"]) for c in row["counts"].as_py()])
                    counts = np.repeat(counts, unpack(row["holders"].as_py()))
                    held, times = unpack(row["documents"].as_py()), unpack(row["times"].as_py())
                    np.add.at(best, held, times * (counts & 1))
                    np.add.at(sums, held, times * (counts >> 1))
                yield pa.RecordBatch.from_arrays(
                    [*(lists[name] for name in ["doc_id", *_COLUMNS]), pa.array(best), pa.array(sums),
                     lists["groups_sha256"]], names)

    names = ["doc_id", *_COLUMNS, "n_best", "count_sum", "groups_sha256"]
    return runs.join(count_pairs(runs, second_size), "run", "left").drop("n_pairs").mapInArrow(
        settle, ", ".join(f"{name} long" for name in names[:-1]) + ", groups_sha256 string")
