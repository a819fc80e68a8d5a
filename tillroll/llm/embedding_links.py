"""Links and groups embeddings by cosine, exactly, with products of whole tiles.

Equal vectors are one vector with a number of copies.  The different ones are stored
once, packed into tiles.  Each task reads the tiles of two parts of that store, so
comparing all with all moves no vector through a shuffle.  Tiles are multiplied in
single precision, and only pairs whose product is within its error of the threshold are
computed again in double precision.

A task reports how many links each vector has and the smallest id that it reaches there.
The number of parts is bounded, so these rows grow with the number of vectors, also if
each has links everywhere.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from tillroll.llm.components import connected_components
from tillroll.sources.tables import ensure_checkpoint_dir

TILE = 8192
PARTS = 16
"""The most parts that are compared with one another, each pair of parts by one task."""

_BLOCK = 1 << 21  # products held at once


def unit_vectors(values: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, in double precision."""
    values = values.astype(np.float64)
    values /= np.abs(values).max(1, keepdims=True)  # so that squares neither vanish nor overflow
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def linked_pairs(
    one: np.ndarray, two: np.ndarray, least: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The rows of two sets of unit vectors whose product is at least ``least``, block by block."""
    a, b = one.astype(np.float32), two.astype(np.float32).T
    slack = (one.shape[1] + 4) * 2.0 ** -23
    step = max(1, _BLOCK // len(two))
    for start in range(0, len(one), step):
        close = a[start:start + step] @ b
        left, right = np.divmod(np.flatnonzero(close >= np.float32(least - slack)), len(two))
        sure = close[left, right] > least + slack
        left += start
        unsure = np.flatnonzero(~sure)
        for some in np.array_split(unsure, len(unsure) * one.shape[1] // _BLOCK + 1):
            sure[some] = np.einsum("ij,ij->i", one[left[some]], two[right[some]]) >= least
        yield left[sure], right[sure]


def _connecting(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """The smallest node that each of ``size`` nodes reaches over the given links."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


class _Links:
    """The links found so far among the vectors of some tiles."""

    def __init__(self) -> None:
        self.first: dict[int, int] = {}
        self.ids = self.copies = self.links = self.label = np.zeros(0, np.int64)

    def place(self, tile: int, ids: np.ndarray, copies: np.ndarray) -> int:
        """The number of a tile's first vector; a new tile's vectors are added."""
        if tile not in self.first:
            self.first[tile] = len(self.ids)
            self.label = np.concatenate([self.label, np.arange(len(ids)) + len(self.ids)])
            self.ids = np.concatenate([self.ids, ids])
            self.copies = np.concatenate([self.copies, copies])
            self.links = np.concatenate([self.links, np.zeros(len(ids), np.int64)])
        return self.first[tile]

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Count links between numbered vectors and join the groups that they connect."""
        for one, two in ((left, right), (right, left)):
            if len(one):
                low = one.min()
                count = np.bincount(one - low, self.copies[two]).astype(np.int64)
                self.links[low:low + len(count)] += count
        ends = self.label[left], self.label[right]
        new = ends[0] != ends[1]
        if new.any():
            nodes, place = np.unique(np.concatenate([end[new] for end in ends]), return_inverse=True)
            joined = np.arange(len(self.label))
            joined[nodes] = nodes[_connecting(*np.split(place, 2), len(nodes))]
            self.label = joined[self.label]

    def report(self) -> pa.RecordBatch:
        """The linked vectors with the number of their links and the smallest id each reaches."""
        lowest = self.ids.copy()
        np.minimum.at(lowest, self.label, self.ids)
        some = self.links > 0
        return pa.RecordBatch.from_arrays(
            [pa.array(x[some]) for x in (self.ids, self.links, lowest[self.label])],
            ["id", "links", "reaches"])


def group_embeddings(
    vectors: DataFrame, least_cosine: float = 0.9, tile: int = TILE
) -> DataFrame:
    """Link vectors with a cosine of at least ``least_cosine`` and group what is connected.

    Needs ``vec_id`` and ``embedding``; others are ignored.  A vector that is null,
    zero or holds a null or a value that isn't finite links with none, nor do vectors
    of different length.  For each row:

    - ``vec_id``
    - ``n_links``: the other vectors it is linked with directly
    - ``component_id``: the smallest ``vec_id`` that it reaches, itself included
    - ``kept``: whether it is that vector
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    vectors = vectors.select("vec_id", "embedding")
    single = isinstance(vectors.schema[1].dataType.elementType, FloatType)
    kind = np.dtype(np.float32 if single else np.float64)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1)
            numbers = column.values.to_numpy(zero_copy_only=False)  # a null becomes NaN
            ends, digests, values = column.offsets.to_numpy(), [], []
            for known, start, end in zip(column.is_valid().to_pylist(), ends, ends[1:], strict=False):
                vector = numbers[start:end].astype(np.float64)
                largest = np.abs(vector).max() if known and end > start else 0.0
                usable = np.isfinite(largest) and largest > 0
                digests.append(hashlib.sha256(vector + 0.0).digest()[:16] if usable else None)
                values.append(vector.astype(kind).tobytes() if usable else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(values, pa.binary())], ["vec_id", "digest", "value"])

    named = vectors.mapInArrow(name, "vec_id long, digest binary, value binary")
    rows = named.select("vec_id", "digest").checkpoint()
    lowest = [F.min("vec_id").alias("id"), F.count("*").alias("copies")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, copies = (batch.column(name).to_numpy() for name in ("id", "copies"))
            value = batch.column("value")
            width = pc.binary_length(value).to_numpy()
            for size in np.unique(width):
                at = np.flatnonzero(width == size)
                for some in np.array_split(at, -(-len(at) // tile)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(size)]), pa.array([ids[some].tobytes()]),
                         pa.array([copies[some].tobytes()]),
                         pa.array([b"".join(value.take(pa.array(some)).to_pylist())])],
                        ["width", "ids", "copies", "vectors"])

    packed = (named.where("digest is not null").groupBy("digest")
              .agg(*lowest, F.first("value").alias("value")).drop("digest")
              .coalesce(min(PARTS, rows.count() // tile + 1))
              .mapInArrow(pack, "width long, ids binary, copies binary, vectors binary")
              .withColumn("tile", F.monotonically_increasing_id()).checkpoint())
    one, two = (packed.select(*[F.col(c).alias(f"{c}_{side}") for c in packed.columns])
                for side in (1, 2))
    pairs = one.hint("shuffle_replicate_nl").join(
        two, (F.col("width_1") == F.col("width_2")) & (F.col("tile_1") <= F.col("tile_2")))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = _Links()
        for batch in batches:
            for i in range(batch.num_rows):
                places, units = [], []
                for side in (1, 2):
                    number, ids, copies, values = (
                        batch.column(f"{c}_{side}")[i] for c in ("tile", "ids", "copies", "vectors"))
                    ids, copies = (np.frombuffer(x.as_buffer(), np.int64) for x in (ids, copies))
                    places.append(links.place(number.as_py(), ids, copies))
                    units.append(unit_vectors(
                        np.frombuffer(values.as_buffer(), kind).reshape(len(ids), -1)))
                for left, right in linked_pairs(*units, least_cosine):
                    once = left < right if places[0] == places[1] else slice(None)
                    links.add(left[once] + places[0], right[once] + places[1])
        yield links.report()

    # One row for each vector, with the few ids it reaches, is all that is stored.
    found = pairs.mapInArrow(link, "id long, links long, reaches long").groupBy("id").agg(
        F.sum("links").alias("links"), F.collect_set("reaches").alias("reaches")).checkpoint()
    groups = connected_components(found.select("id", F.explode("reaches").alias("reaches")))
    grouped = (rows.where("digest is not null").groupBy("digest").agg(*lowest)
               .join(found.select("id", "links"), "id", "left")
               .join(groups.withColumnRenamed("node", "id"), "id", "left")
               .select("digest", F.coalesce("component", "id").alias("component"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return (rows.join(grouped, "digest", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
