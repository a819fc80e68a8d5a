"""Removes passages that occurred before, in the same or another document.

Recompression finds them.  Words have a fingerprint as their name.  In each round,
a run of equal symbols becomes one symbol, and then neighbours whose names have
the bits 0 and 1 become one, with names made from the old ones.  Every task thus
gives the same names without asking another, and equal passages are cut into the
same symbols but for their edges.  Only short symbols are merged, so what happens
at a border depends on no more than six words on each side.

Each window of twenty words takes as its mark the border in its middle that
outlasts the most rounds, told from others as strong by the words around it.
Equal windows have the same mark, and neighbouring windows mostly share one.  Such a
stretch of windows becomes one symbol, named by all of them, if its mark occurs in
several documents.  A stretch that an earlier document has too is a repeat as a whole.
Single windows are compared only between different stretches with the same mark, as
where a passage begins or ends, and there only in the first document with each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text import Words, mix, slices, window_hashes, word_hashes
from tillroll.sources.tables import new_version, shared_root

WINDOW_WORDS = 20
ROUNDS = (1, 2)
"""The longest symbols, in words, that each round merges."""

REACH = 6
"""Words on each side that decide whether a border outlasts these rounds."""


def border_strengths(names: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many rounds the border before each word outlasts; texts start at ``bounds``."""
    strength = np.zeros(len(names), np.uint64)
    starts, symbols = np.arange(len(names)), names
    fixed = np.zeros(len(names) + 1, bool)
    fixed[bounds] = True
    for number, longest in enumerate(ROUNDS):
        spans = np.diff(starts, append=len(names))
        short = spans <= longest
        merged = np.zeros(len(starts), bool)
        merged[1:] = (symbols[1:] == symbols[:-1]) & short[1:] & short[:-1]
        heads = np.flatnonzero(~merged | fixed[starts])
        count = np.diff(heads, append=len(starts)).astype(np.uint64)
        symbols = np.where(count > 1, mix(symbols[heads] + count), symbols[heads])
        starts = starts[heads]

        short = np.diff(starts, append=len(names)) <= longest
        second = mix(symbols + np.uint64(number)) >> np.uint64(63) == 1
        merged = np.zeros(len(starts), bool)
        merged[1:] = second[1:] & ~second[:-1] & short[1:] & short[:-1]
        merged &= ~fixed[starts]
        joined = symbols.copy()
        left = np.flatnonzero(merged) - 1
        joined[left] = mix(symbols[left] * np.uint64(31) + symbols[left + 1])
        symbols, starts = joined[~merged], starts[~merged]
        strength[starts] += np.uint64(1)
    return strength


def window_marks(names: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The mark of the window that starts at each word, as far as windows fit."""
    count = len(names) - WINDOW_WORDS + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    around = window_hashes(names, 2 * REACH)
    ranks = border_strengths(names, bounds)[REACH:REACH + len(around)] << np.uint64(62)
    ranks |= around >> np.uint64(2)
    marks = ranks[:count].copy()
    for shift in range(1, WINDOW_WORDS - 2 * REACH + 1):
        np.maximum(marks, ranks[shift:shift + count], out=marks)
    return marks


def _windows(words: Words) -> Iterator[tuple[int, slice]]:
    """The row and the window starts of each text that has a window."""
    for i, (start, end) in enumerate(zip(words.bounds, words.bounds[1:], strict=False)):
        if end - start >= WINDOW_WORDS:
            yield words.first + i, slice(start, end - WINDOW_WORDS + 1)


def _first_places(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_index=True)[1]


def document_marks(documents: DataFrame) -> DataFrame:
    """The different ``mark`` values of the windows of each ``doc_id``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column("doc_id").cast(pa.int64())
            for words in slices(batch.column("text")):
                marks = window_marks(word_hashes(words), words.bounds)
                rows, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
                for row, own in _windows(words):
                    found.append(np.unique(marks[own]))
                    rows.append(np.full(len(found[-1]), row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found).view(np.int64)),
                     doc_ids.take(pa.array(np.concatenate(rows)))], ["mark", "doc_id"])

    return documents.select("doc_id", "text").mapInArrow(find, "mark long, doc_id long")


def marked_stretches(documents: DataFrame) -> DataFrame:
    """The stretches of windows whose mark is among the ``marks`` of their document.

    Returns ``mark``, a ``name`` that stands for all different windows of the stretch,
    ``doc_id``, ``start``, the first window, and ``size``, the number of windows.
    Documents whose ``marks`` are null have none.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("marks").is_valid())
            doc_ids, wanted = batch.column("doc_id").cast(pa.int64()), batch.column("marks")
            for words in slices(batch.column("text")):
                names = word_hashes(words)
                marks, windows = window_marks(names, words.bounds), window_hashes(names, WINDOW_WORDS)
                columns: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(5)]
                for row, own in _windows(words):
                    of = marks[own]
                    heads = np.flatnonzero(np.concatenate([[True], of[1:] != of[:-1]]))
                    shared = np.isin(of[heads], wanted[row].values.to_numpy().view(np.uint64))
                    found = (of[heads].view(np.int64), np.add.reduceat(mix(windows[own]), heads).view(np.int64),
                             np.full(len(heads), row), heads, np.diff(heads, append=len(of)))
                    for column, values in zip(columns, found, strict=True):
                        column.append(values[shared])
                mark, name, rows, start, size = map(np.concatenate, columns)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(mark), pa.array(name), doc_ids.take(pa.array(rows)),
                     pa.array(start, pa.int32()), pa.array(size, pa.int32())],
                    ["mark", "name", "doc_id", "start", "size"])

    return documents.select("doc_id", "text", "marks").mapInArrow(
        find, "mark long, name long, doc_id long, start int, size int")


def stretch_windows(documents: DataFrame) -> DataFrame:
    """The windows in the ``ranges`` of each document, each named by a fingerprint of 128 bits."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("ranges").is_valid())
            doc_ids, ranges = batch.column("doc_id").cast(pa.int64()), batch.column("ranges")
            for words in slices(batch.column("text")):
                one = window_hashes(word_hashes(words), WINDOW_WORDS)
                two = window_hashes(word_hashes(words, seed=1), WINDOW_WORDS)
                rows, starts, places = ([np.zeros(0, np.int64)] for _ in range(3))
                for row, own in _windows(words):
                    starts.append(np.flatnonzero(_covered(ranges[row], own.stop - own.start)))
                    places.append(starts[-1] + own.start)
                    rows.append(np.full(len(starts[-1]), row))
                place = np.concatenate(places)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(one[place].view(np.int64)), pa.array(two[place].view(np.int64)),
                     doc_ids.take(pa.array(np.concatenate(rows))),
                     pa.array(np.concatenate(starts), pa.int32())],
                    ["one", "two", "doc_id", "start"])

    return documents.select("doc_id", "text", "ranges").mapInArrow(
        find, "one long, two long, doc_id long, start int")


def _covered(ranges: pa.ListScalar, count: int) -> np.ndarray:
    """Which of ``count`` places lie in ranges of ``start`` and ``size``."""
    start, size = (ranges.values.field(i).to_numpy().astype(np.int64) for i in (0, 1))
    change = np.zeros(count + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + size, -1)
    return np.cumsum(change[:-1]) > 0


def find_repeats(documents: DataFrame) -> DataFrame:
    """For each ``doc_id``, the ``ranges`` of windows that a document with a smaller id has."""
    texts = documents.select("doc_id", "text")
    marks = document_marks(documents)
    common = marks.groupBy("mark").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    wanted = marks.join(common.select("mark"), "mark").groupBy("doc_id").agg(
        F.collect_set("mark").alias("marks"))
    # Left joins deal the texts out just as the callers' own joins do, so Spark does it once.
    # Stored, as a table takes less room than a checkpoint, and earlier shuffles can go.
    spark = documents.sparkSession
    folder = new_version(shared_root(spark, "repeated_passages"))
    marked_stretches(texts.join(wanted, "doc_id", "left")).write.parquet(folder)
    stretches = spark.read.parquet(folder)
    firsts = stretches.groupBy("mark", "name").agg(F.min("doc_id").alias("first"))
    differing = firsts.groupBy("mark").agg((F.count("*") > 1).alias("differing"))
    placed = stretches.join(firsts, ["mark", "name"]).where("doc_id > first").select(
        "doc_id", "start", "size")
    edges = stretches.join(firsts.join(differing.where("differing"), "mark"), ["mark", "name"]).where(
        "doc_id = first").groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("ranges"))
    windows = stretch_windows(texts.join(edges, "doc_id", "left"))
    owners = windows.groupBy("one", "two").agg(
        F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")).where("owner < last")
    single = windows.join(owners, ["one", "two"]).where("doc_id > owner").select(
        "doc_id", "start", F.lit(1).alias("size"))
    return placed.union(single).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "size")).alias("ranges"))


def kept_words(texts: pa.Array, ranges: pa.Array) -> Iterator[tuple[Words, int, np.ndarray | None]]:
    """For each text, its slice, its place there and which words stay (None: all).

    ``ranges`` has the windows that repeat another document; those that repeat the
    text itself are found here.
    """
    for words in slices(texts):
        windows = window_hashes(word_hashes(words), WINDOW_WORDS)
        rows = dict(_windows(words))
        for i in range(len(words.bounds) - 1):
            stays = None
            if own := rows.get(words.first + i):
                repeated = np.ones(own.stop - own.start, bool)
                repeated[_first_places(windows[own])] = False
                if ranges[words.first + i].is_valid:
                    repeated |= _covered(ranges[words.first + i], len(repeated))
                if repeated.any():
                    change = np.zeros(words.bounds[i + 1] - words.bounds[i] + 1, np.int64)
                    change[:len(repeated)] += repeated
                    change[WINDOW_WORDS:] -= repeated
                    stays = np.cumsum(change[:-1]) == 0
            yield words, i, stays


def digest_kept_words(documents: DataFrame) -> DataFrame:
    """Remove every word that lies in a window of twenty words which also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or before in the same
    one.  All windows are judged on the texts as given.  Words are runs of
    characters other than ASCII white space.  Needs ``doc_id`` and ``text``; others
    are ignored.  A null text has no words, and of a document without id only its own
    repeats are removed.

    - ``doc_id``, ``n_words``, ``n_removed``
    - ``kept_sha256``: SHA-256 of the kept words, joined by single spaces
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, digests = [], [], []
            for words, i, stays in kept_words(batch.column("text"), batch.column("ranges")):
                own = words.raw[words.offsets[i]:words.offsets[i + 1]].tobytes().split()
                kept = own if stays is None else list(compress(own, stays))
                counts.append(len(own))
                removed.append(len(own) - len(kept))
                digests.append(hashlib.sha256(b" ".join(kept)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(counts, pa.int64()),
                 pa.array(removed, pa.int64()), pa.array(digests, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_sha256"])

    return documents.select("doc_id", "text").join(
        find_repeats(documents), "doc_id", "left").select("doc_id", "text", "ranges").mapInArrow(
        digest, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def cut_repeats(documents: DataFrame) -> DataFrame:
    """Cut the same words out of ``text`` and leave the other columns as they are.

    What stays keeps its white space, and a space closes each gap.  Texts without
    repeats don't change; one that is all repeats becomes empty.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for words, i, stays in kept_words(batch.column("text"), batch.column(ranges)):
                if stays is not None:
                    edges = np.flatnonzero(np.diff(stays, prepend=False, append=False))
                    edges += words.bounds[i]
                    texts[words.first + i] = b" ".join(
                        words.raw[words.starts[a]:words.ends[b - 1]].tobytes()
                        for a, b in zip(edges[::2], edges[1::2], strict=True)).decode()
            columns = [pa.array(texts, batch.schema.field("text").type) if name == "text"
                       else batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = documents.columns
    ranges = "_".join(["ranges", *names])  # a name that no column has
    repeats = find_repeats(documents).withColumnRenamed("ranges", ranges)
    return documents.join(repeats, "doc_id", "left").select(*names, ranges).mapInArrow(
        cut, documents.schema)
