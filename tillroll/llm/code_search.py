"""Exact nearest neighbours of binary codes by multi-index hashing.

A code of 64 bits has four segments.  If two codes differ in fewer than
``4 * (r + 1)`` bits, one of their segments differs in at most ``r`` bits.  The search
looks up all segment values within ``r`` bits of the query's, computes the whole
distance of what it finds, and raises ``r`` until the kth best distance lies within
what has been covered.  The answer is then exact.

The codes are dealt into shards of bounded size.  Blocks of queries are searched
in every shard, and the best answers of the shards are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.tables import ensure_checkpoint_dir

SEGMENTS = 4
SEGMENT_BITS = 16
SHARD_CODES = 1 << 17
QUERY_BLOCK = 1 << 12
_SEED = 7
_PROBES_AT_ONCE = 1 << 21


def binary_codes(vectors: DataFrame) -> DataFrame:
    """Turn each ``embedding`` into a 64-bit ``code``: on which side of 64 fixed planes it lies.

    Returns ``vec_id`` and ``code``, without vectors that are null, zero or hold a null
    or a value that isn't finite.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            rows, codes = [], []
            for row, value in enumerate(batch.column("embedding")):
                vector = np.array(value.as_py() or [], np.float64)
                if not len(vector) or not np.isfinite(vector).all() or not vector.any():
                    continue
                if len(vector) not in planes:
                    planes[len(vector)] = np.random.default_rng(_SEED).standard_normal(
                        (64, len(vector)))
                rows.append(row)
                codes.append(np.packbits(planes[len(vector)] @ vector > 0).view(np.int64)[0])
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").cast(pa.int64()).take(pa.array(rows, pa.int64())),
                 pa.array(codes, pa.int64())], ["vec_id", "code"])

    return vectors.select("vec_id", "embedding").mapInArrow(encode, "vec_id long, code long")


class CodeIndex:
    """An index of codes for each of their segments."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray, k: int):
        order = np.lexsort((ids, codes))
        ids, codes = ids[order], codes[order]
        first = np.maximum.accumulate(
            np.where(np.diff(codes, prepend=~codes[:1]) != 0, np.arange(len(codes)), 0))
        # Of equal codes only the k + 1 smallest ids can be among the k best of another.
        near = np.arange(len(codes)) - first <= k
        self.ids, self.codes, self.k = ids[near], codes[near].view(np.uint64), k
        segments = self.codes.view(np.uint16).reshape(-1, SEGMENTS)
        self.rows = [np.argsort(segments[:, s], kind="stable") for s in range(SEGMENTS)]
        values = np.arange((1 << SEGMENT_BITS) + 1)
        self.bounds = [np.searchsorted(segments[rows, s], values)
                       for s, rows in enumerate(self.rows)]

    def search(self, ids: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        """For each query its ``k`` nearest other ids, ties by id: query row, id and distance."""
        codes, active = codes.view(np.uint64), np.arange(len(codes))
        found = [np.zeros((3, 0), np.int64)]
        done = []
        for radius in range(SEGMENT_BITS + 1):
            flips = np.array([sum(1 << bit for bit in bits) for bits in combinations(
                range(SEGMENT_BITS), radius)], np.int64)
            step = max(1, _PROBES_AT_ONCE // len(flips))
            for start in range(0, len(active), step):
                for segment in range(SEGMENTS):
                    found.append(self._probe(
                        ids, codes, active[start:start + step], segment, radius, flips))
            best = self._best(np.concatenate(found, axis=1))
            covered = SEGMENTS * (radius + 1) - 1
            sure = np.bincount(best[0, best[2] <= covered], minlength=len(codes)) >= self.k
            if radius == SEGMENT_BITS:
                sure[:] = True
            done.append(best[:, sure[best[0]]])
            found = [best[:, ~sure[best[0]]]]
            active = active[~sure[active]]
            if not len(active):
                break
        return tuple(np.concatenate(done, axis=1))

    def _probe(self, ids, codes, queries, segment, radius, flips) -> np.ndarray:
        """Codes first found here: that segment is off by ``radius`` bits, those before by more."""
        value = codes[queries].view(np.uint16).reshape(-1, SEGMENTS)[:, segment].astype(np.int64)
        probes = (value[:, None] ^ flips).reshape(-1)
        low = self.bounds[segment][probes]
        count = self.bounds[segment][probes + 1] - low
        query = np.repeat(np.repeat(queries, len(flips)), count)
        place = np.arange(len(query)) - np.repeat(np.cumsum(count) - count, count)
        row = self.rows[segment][np.repeat(low, count) + place]
        apart = codes[query] ^ self.codes[row]
        each = np.bitwise_count(apart.view(np.uint16).reshape(-1, SEGMENTS))
        new = (each[:, :segment] > radius).all(1) & (each[:, segment:] >= radius).all(1)
        new &= self.ids[row] != ids[query]
        return np.stack([query[new], self.ids[row[new]], each[new].sum(1, dtype=np.int64)])

    def _best(self, found: np.ndarray) -> np.ndarray:
        """The k nearest for each query."""
        found = found[:, np.lexsort((found[1], found[2], found[0]))]
        new = np.diff(found[0], prepend=-1) != 0
        place = np.arange(found.shape[1])
        return found[:, place - np.maximum.accumulate(np.where(new, place, 0)) < self.k]


def nearest_codes(codes: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """Find the ``k`` codes nearest to each query by Hamming distance, exactly.

    ``codes`` has ``vec_id`` and ``code``; rows with a null are ignored.  Queries are the
    rows for which ``is_query`` holds; a row isn't its own neighbour, and ties go to the
    smaller id.  Returns ``vec_id``, ``rank`` from 1, ``neighbour_id`` and ``distance``; fewer
    than ``k`` rows for a query if there are fewer codes.
    """
    ensure_checkpoint_dir(codes.sparkSession)
    known = codes.select("vec_id", "code").where("vec_id is not null and code is not null")
    known = known.checkpoint()
    queries = known.where(is_query)
    n_shards = -(-known.count() // SHARD_CODES) or 1
    n_blocks = -(-queries.count() // QUERY_BLOCK) or 1

    def deal(rows: DataFrame, parts: int, part: str, out: str) -> DataFrame:
        return rows.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias(part)).agg(
            F.collect_list(F.struct("vec_id", "code")).alias(out))

    blocks = deal(queries, n_blocks, "block", "queries").withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)).cast("array<long>")))
    pairs = deal(known, n_shards, "shard", "codes").join(blocks, "shard")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                (codes_ids, shard), (ids, asked) = (
                    (side.field("vec_id").to_numpy(), side.field("code").to_numpy())
                    for side in (batch.column(name)[i].values for name in ("codes", "queries")))
                query, neighbour, distance = CodeIndex(codes_ids, shard, k).search(ids, asked)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[query]), pa.array(neighbour), pa.array(distance)],
                    ["vec_id", "neighbour_id", "distance"])

    found = pairs.select("codes", "queries").mapInArrow(
        search, "vec_id long, neighbour_id long, distance long")
    nearest = Window.partitionBy("vec_id").orderBy("distance", "neighbour_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select(
        "vec_id", "rank", "neighbour_id", "distance")
