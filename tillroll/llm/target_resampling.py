"""Draws the documents that resemble a target collection most, with chances by importance.

Words fall into hashed buckets.  A bucket's gain says how much more often its words
occur in the target than in the documents, and a document's weight is the sum of the
gains of all its words, looked up in one array.  Random noise on each weight makes
taking the highest scores a draw without replacement by weight.

Exact ranks come from sorting by regular sampling.  Each partition is sorted into a run.
Rows at regular places of all runs give splitters, every run is cut at these, and the
pieces between two splitters are merged by one task.  The sizes of the segments before
its own turn a row's place there into its rank among all rows.
"""

from __future__ import annotations

import hashlib
import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.folded_words import folded_words
from tillroll.sources.tables import ensure_checkpoint_dir

BUCKETS = 10_000
LEAST_WORDS = 20
"""Shorter documents are scored but never drawn."""

SEGMENT_ROWS = 1 << 18
"""Rows that one task merges, about."""

SAMPLES = 1 << 17
"""Rows that give the splitters, at most, besides one for each run."""

_PLACES = (1 << 33) - 1  # the lower bits of an id that Spark numbers rows with
_RUN_COLUMNS = ["doc_id", "n_features", "weight", "score", "place"]


def word_buckets(text: bytes | None, buckets: int) -> Iterator[np.ndarray]:
    """The bucket of each word of a text, a block of words at a time."""
    for words in folded_words(text):
        yield np.fromiter(map(crc32, words), np.int64, len(words)) % buckets


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many words of the column ``text`` fall into each bucket.

    Every task sends one sum for each bucket.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                for found in word_buckets(text.as_py(), buckets):
                    counts += np.bincount(found, minlength=buckets)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy(
            "bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier each bucket is in the target."""
    all_source, all_target = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array([
        math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target)))
        for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def draw_noise(seed: int, doc_id: int) -> int:
    """A thousand times a Gumbel variate that depends on nothing but the seed and the document."""
    drawn = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def score_documents(documents: DataFrame, gains: np.ndarray, seed: int) -> DataFrame:
    """For each row ``doc_id``, ``n_features``, ``weight`` and ``score`` (null without an id)."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column("doc_id").cast(pa.int64())
            counts, weights, scores = [], [], []
            for doc_id, text in zip(doc_ids.to_pylist(), batch.column("text").cast(pa.binary()),
                                    strict=True):
                count = weight = 0
                for found in word_buckets(text.as_py(), len(gains)):
                    count += len(found)
                    weight += int(gains[found].sum())
                counts.append(count)
                weights.append(weight)
                scores.append(None if doc_id is None else weight + draw_noise(seed, doc_id))
            yield pa.RecordBatch.from_arrays(
                [doc_ids, *(pa.array(c, pa.int64()) for c in (counts, weights, scores))],
                _RUN_COLUMNS[:4])

    return documents.select("doc_id", "text").mapInArrow(
        score, "doc_id long, n_features long, weight long, score long")


def rank_highest(scored: DataFrame, eligible: str, percent: int) -> DataFrame:
    """Add ``rank`` (1, 2, ...) to the ``percent`` of the ``eligible`` rows that score highest.

    Ties go to the smaller ``doc_id``.  Other rows have no rank.
    """
    ensure_checkpoint_dir(scored.sparkSession)
    runs = (scored.withColumn("ranked", F.expr(f"{eligible} and score is not null"))
            .sortWithinPartitions(F.desc("ranked"), F.desc("score"), "doc_id")
            .withColumn("place", F.monotonically_increasing_id()).checkpoint())
    ranked = runs.where("ranked").select(_RUN_COLUMNS)
    total = ranked.count()
    step = max(1, total // SAMPLES)
    samples = sorted((-row.score, row.doc_id, row.place) for row in ranked.where(
        F.col("place").bitwiseAND(_PLACES) % step == 0).collect())
    segments = max(1, math.ceil(total / SEGMENT_ROWS))
    splitters = [samples[i * len(samples) // segments] for i in range(1, segments)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = list(zip((-batch.column("score").to_numpy()).tolist(),
                            batch.column("doc_id").to_pylist(), batch.column("place").to_pylist(),
                            strict=True))
            first, last = bisect_left(splitters, keys[0]), bisect_left(splitters, keys[-1])
            edges = [0, *(bisect_left(keys, s) for s in splitters[first:last]), len(keys)]
            offsets = pa.array(edges, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(first, last + 1), pa.int64()),
                 *(pa.ListArray.from_arrays(offsets, column) for column in batch.columns)],
                ["segment", *_RUN_COLUMNS])

    pieces = ranked.mapInArrow(
        cut, "segment long, " + ", ".join(f"{name} array<long>" for name in _RUN_COLUMNS))
    sizes = np.zeros(segments + 1, np.int64)
    for segment, size in pieces.groupBy("segment").agg(F.sum(F.size("doc_id"))).collect():
        sizes[segment + 1] = size
    before, drawn = np.cumsum(sizes), percent * total // 100

    def merge(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        runs = [zip((-lists["score"].values.to_numpy()).tolist(),
                    *(lists[c].values.to_pylist() for c in ("doc_id", "place", "n_features", "weight")),
                    strict=True)
                for lists in (dict(zip(_RUN_COLUMNS, row, strict=True)) for row in zip(
                    *(table.column(c) for c in _RUN_COLUMNS), strict=True))]
        rows = np.array(list(heapq.merge(*runs)), np.int64).reshape(-1, 5)
        ranks = np.arange(1, len(rows) + 1) + before[key[0].as_py()]
        return pa.table({
            "doc_id": rows[:, 1], "n_features": rows[:, 3], "weight": rows[:, 4],
            "score": -rows[:, 0], "rank": pa.array(ranks, mask=ranks > drawn)})

    merged = pieces.groupBy("segment").applyInArrow(
        merge, "doc_id long, n_features long, weight long, score long, rank long")
    return merged.unionByName(runs.where("not ranked").select(
        *_RUN_COLUMNS[:4], F.lit(None).cast("long").alias("rank")))


def resample_documents(
    documents: DataFrame, target: DataFrame, percent: int = 10, seed: int = 2024,
    buckets: int = BUCKETS, least_words: int = LEAST_WORDS,
) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` or more by likeness to ``target``.

    Needs ``doc_id`` and ``text`` in ``documents`` and ``text`` in ``target``; others are
    ignored.  All rows of both count.  Returns for each document

    - ``doc_id``, ``n_features``: the number of its words, repeats included
    - ``weight``: the sum of its words' gains, 0 for a text that is null or has no word
    - ``score``: the weight with its noise, null for a document without id
    - ``rank``: 1 for the highest score, null if the document wasn't drawn

    Repeated rows are drawn each for itself.  Texts of any length are read block by block.
    """
    gains = bucket_gains(bucket_counts(documents, buckets), bucket_counts(target, buckets))
    return rank_highest(
        score_documents(documents, gains, seed), f"n_features >= {least_words}", percent)
