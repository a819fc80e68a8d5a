"""Groups near copies of texts by Order MinHash and banded alignment.

A text is a sequence of five-word shingles, each labelled with how often it
occurred before in the text.  A sketch takes the eight labelled shingles with the
smallest hashes and names them in text order, so two texts share a sketch the
more likely the fewer edits part them.  Texts that share one of its 48 sketches
are compared: an alignment finds the shingles they have in common in the same
order, within the band that a similar pair can't leave.  The similarity is the
number of aligned shingles divided by that of all different ones.

A short text has too few shingles for that: one edit can change all its sketches.
Its rarest shingles take their place, as many as a similar text can't all lack, so
no similar pair with a short text is missed.

Texts with the same words in the same order are one text here from the start.
A bucket holds the texts that share a sketch.  All texts of a bucket are compared
with its most central one, which has the most neighbours over all buckets, as the
original of many copies has.  In buckets that this leaves in several groups, all
texts of different groups are compared: pair by pair in small buckets, and block
by block in large ones, where a matrix product counts the common shingles of all
pairs of two blocks and only pairs with enough of them are aligned.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import TASK_LINKS, connected_components
from tillroll.llm.text import mix, slices, window_hashes, word_hashes
from tillroll.sources.tables import ensure_checkpoint_dir

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
SKETCHES = 48
SKETCH_SIZE = 8
SHORT_TEXT = 40
"""Texts of up to this many shingles are found by their rarest shingles, not by sketches."""
SMALL_BUCKET = 12
"""Buckets of up to this many texts are compared pair by pair, larger ones in blocks."""
BLOCK_TEXTS = 256
BLOCK_BYTES = 1 << 23
"""Blocks hold about this many texts and bytes at most; a longer text is one block."""

_BLOCK = 1 << 16
_COLUMNS = 1 << 14
_LEAST_SHARE = LEAST_SIMILARITY / (1 + LEAST_SIMILARITY)
_FACTORS = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64)) | np.uint64(1)


def labelled_shingles(names: np.ndarray) -> np.ndarray:
    """The shingles of a text's words, different for each repetition."""
    shingles = window_hashes(names, SHINGLE_WORDS)
    order = np.argsort(shingles, kind="stable")
    ranked = shingles[order]
    new = np.ones(len(ranked), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    if new.all():
        return shingles
    place = np.arange(len(ranked))
    repeat = np.empty(len(ranked), np.uint64)
    repeat[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return np.where(repeat > 0, mix(shingles + repeat), shingles)


def order_sketches(shingles: np.ndarray) -> np.ndarray:
    """The sketches of a text: its smallest labelled shingles, in text order, as one name each."""
    size = min(SKETCH_SIZE, len(shingles))
    if not size:
        return np.zeros(0, np.uint64)
    chosen = np.zeros((SKETCHES, 0), np.int64)
    for start in range(0, len(shingles), _BLOCK):  # a long text takes bounded memory
        places = np.arange(start, min(start + _BLOCK, len(shingles)))
        places = np.concatenate([chosen, np.tile(places, (SKETCHES, 1))], axis=1)
        ranks = shingles[places] * _FACTORS[:, None]
        ranks ^= ranks >> np.uint64(32)
        ranks *= _FACTORS[:, None]
        best = np.argpartition(ranks, size - 1, axis=1)[:, :size]
        chosen = np.take_along_axis(places, best, axis=1)
    chosen.sort(axis=1)
    names = mix(np.arange(SKETCHES, dtype=np.uint64))
    for column in chosen.T:
        names = mix(names * np.uint64(31) + shingles[column])
    return names


def similarity(first: np.ndarray, second: np.ndarray) -> float:
    """The share of labelled shingles that align in order, for pairs that can be similar enough."""
    total = len(first) + len(second)
    least = math.ceil(_LEAST_SHARE * total - 1e-6)
    if min(len(first), len(second)) < least:
        return 0.0
    _, left, right = np.intersect1d(first, second, assume_unique=True, return_indices=True)
    near = np.abs(left - right) <= total - 2 * least  # more shifts than that leave too few
    left, right = left[near], right[near]
    if len(left) < least:
        return 0.0
    right = right[np.argsort(left)]
    aligned = len(right)
    if (np.diff(right) < 0).any():
        ends: list[int] = []  # the longest increasing run of places
        for place in right.tolist():
            at = bisect_left(ends, place)
            ends[at:at + 1] = [place]
        aligned = len(ends)
    return aligned / (total - aligned)


def common_shingles(first: list[np.ndarray], second: list[np.ndarray]) -> np.ndarray:
    """How many labelled shingles each text of ``first`` has in common with each of ``second``."""
    counts = np.zeros((len(first), len(second)), np.int64)
    sides = [(np.concatenate(side), np.repeat(np.arange(len(side)), [len(x) for x in side]))
             for side in (first, second)]
    if first is second:
        names, often = np.unique(sides[0][0], return_counts=True)
        names = names[often > 1]
    else:
        names = np.intersect1d(sides[0][0], sides[1][0])
    for start in range(0, len(names), _COLUMNS):
        some = names[start:start + _COLUMNS]
        tables = []
        for shingles, rows in sides[:1] if first is second else sides:
            columns = np.minimum(np.searchsorted(some, shingles), len(some) - 1)
            held = some[columns] == shingles
            table = np.zeros((rows[-1] + 1, len(some)), np.float32)
            table[rows[held], columns[held]] = 1
            tables.append(table)
        counts += (tables[0] @ tables[-1].T).astype(np.int64)
    return counts


def block_links(
    first: list[np.ndarray], second: list[np.ndarray], groups: list[int]
) -> list[tuple[int, int]]:
    """Similar pairs of ``first`` and ``second`` that join all groups that such pairs join.

    ``groups`` has the group of each text of ``first``, then of ``second`` unless both are the
    same list.  Pairs are places in ``first`` and ``second``.
    """
    own = np.array(groups[:len(first)])
    other = own if first is second else np.array(groups[len(first):])
    total = np.add.outer([len(x) for x in first], [len(x) for x in second])
    near = common_shingles(first, second) >= np.ceil(_LEAST_SHARE * total - 1e-6)
    near &= own[:, None] != other
    if first is second:
        near = np.triu(near)
    above: dict[int, int] = {}

    def top(group: int) -> int:
        while group in above:
            above[group] = above.get(above[group], above[group])
            group = above[group]
        return group

    links = []
    for i, j in np.argwhere(near).tolist():
        one, two = top(int(own[i])), top(int(other[j]))
        if one != two and similarity(first[i], second[j]) >= LEAST_SIMILARITY:
            above[one] = two
            links.append((i, j))
    return links


def sketch_documents(documents: DataFrame) -> DataFrame:
    """For each row, ``doc_id``, a ``digest`` of its words (null if it has none) and ``sketches``.

    Short texts, and those that can be similar to one, have their ``shingles`` too.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests: list[bytes | None] = []
            sketches: list[np.ndarray] = []
            short: list[np.ndarray | None] = []
            for words in slices(batch.column("text")):
                names = word_hashes(words)
                for start, end in zip(words.bounds, words.bounds[1:], strict=False):
                    own = names[start:end]
                    digests.append(hashlib.sha256(own).digest()[:16] if len(own) else None)
                    shingles = labelled_shingles(own)
                    sketches.append(order_sketches(
                        shingles if len(shingles) > SHORT_TEXT else shingles[:0]).view(np.int64))
                    short.append(shingles.view(np.int64)
                                 if len(shingles) * LEAST_SIMILARITY <= SHORT_TEXT else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(sketches, pa.list_(pa.int64())), pa.array(short, pa.list_(pa.int64()))],
                ["doc_id", "digest", "sketches", "shingles"])

    return documents.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, digest binary, sketches array<long>, shingles array<long>")


def rarest_shingles(texts: DataFrame) -> DataFrame:
    """For each text with ``shingles``, its rarest ones, of which similar texts share one.

    A similar text lacks at most a fifth of the shingles, so one more than that is enough, as
    all texts choose by the same order.
    """
    shingles = texts.select("text_id", F.explode("shingles").alias("sketch"))
    often = shingles.groupBy("sketch").agg(F.count("*").alias("often"))
    ranked = shingles.join(often, "sketch").groupBy("text_id").agg(
        F.sort_array(F.collect_list(F.struct("often", "sketch"))).alias("ranked"))
    enough = F.floor(F.size("ranked") * (1 - LEAST_SIMILARITY) + 1e-6).cast("int") + 1
    return ranked.select("text_id", F.explode(F.slice("ranked", F.lit(1), enough)).alias("one")).select(
        "text_id", "one.sketch")


def verify_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Keep the pairs ``a``, ``b`` of document ids whose texts are similar enough."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_id, known = None, np.zeros(0, np.uint64)
        for batch in batches:
            a, b = batch.column("a").to_pylist(), batch.column("b").to_pylist()
            found = []
            others = (labelled_shingles(names[start:end])
                      for words in slices(batch.column("b_text")) for names in [word_hashes(words)]
                      for start, end in zip(words.bounds, words.bounds[1:], strict=False))
            for i, other in enumerate(others):
                if a[i] != known_id:
                    words = next(slices(batch.column("a_text").slice(i, 1)))
                    known_id, known = a[i], labelled_shingles(word_hashes(words))
                if similarity(known, other) >= LEAST_SIMILARITY:
                    found.append((a[i], b[i]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([p[k] for p in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    a_text = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("a_text"))
    b_text = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("b_text"))
    return pairs.join(b_text, "b").join(a_text, "a").select("a", "a_text", "b", "b_text").mapInArrow(
        verify, "a long, b long")


def group_near_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents whose texts are near copies, directly or through others.

    Needs ``doc_id`` and ``text``; others are ignored.  Returns for each row

    - ``doc_id``
    - ``same_words_id``: the smallest document with the same words in the same order
    - ``group_id``: the smallest document of its group of near copies
    - ``kept``: whether it is the one its group keeps, the document ``group_id``

    A text of fewer than five words groups with equal words only; one without words,
    or null, with none.  Of repeated rows of a kept document, all are kept.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    rows = sketch_documents(documents).checkpoint()
    texts = (rows.where("digest is not null").groupBy("digest")
             .agg(F.min("doc_id").alias("text_id"), F.min_by("sketches", "doc_id").alias("sketches"),
                  F.min_by("shingles", "doc_id").alias("shingles")))
    texts = texts.checkpoint()
    groups = connected_components(_links(texts, documents))
    names = (texts.join(groups.withColumnRenamed("node", "text_id"), "text_id", "left")
             .select("digest", "text_id", F.coalesce("component", "text_id").alias("component")))
    return (rows.select("doc_id", "digest").join(names, "digest", "left")
            .select("doc_id", F.coalesce("text_id", "doc_id").alias("same_words_id"),
                    F.coalesce("component", "doc_id").alias("group_id"))
            .withColumn("kept", F.col("doc_id") == F.col("group_id")))


def _links(texts: DataFrame, documents: DataFrame) -> DataFrame:
    """Links between similar texts, enough to connect what belongs together."""
    members = texts.select("text_id", F.explode("sketches").alias("sketch")).union(
        rarest_shingles(texts)).checkpoint()
    sizes = members.groupBy("sketch").agg(F.count("*").alias("size")).where("size > 1")
    shared = members.join(sizes, "sketch").checkpoint()
    central = shared.groupBy("text_id").agg(F.sum("size").alias("near"))
    sources = documents.select("doc_id", "text").join(
        central.select(F.col("text_id").alias("doc_id")), "doc_id", "left_semi").checkpoint()
    rank = F.struct("near", (-F.col("text_id")).alias("id"))
    placed = shared.join(central, "text_id").select("sketch", "size", "text_id", rank.alias("rank"))
    leaders = placed.groupBy("sketch").agg((-F.max("rank")["id"]).alias("a"))
    tested = placed.join(leaders, "sketch").where("text_id != a").select(
        "a", F.col("text_id").alias("b")).distinct().checkpoint()
    links = verify_pairs(tested, sources).checkpoint()

    groups = connected_components(links).withColumnRenamed("node", "text_id")
    placed = shared.join(groups, "text_id", "left").withColumn(
        "component", F.coalesce("component", "text_id"))
    unsettled = placed.groupBy("sketch").agg(
        F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    placed = placed.join(unsettled, "sketch", "left_semi").checkpoint()
    one, two = (placed.where(F.col("size") <= SMALL_BUCKET).alias(n) for n in ("one", "two"))
    pairs = one.join(two, "sketch").where(
        "one.text_id < two.text_id and one.component != two.component").select(
        F.col("one.text_id").alias("a"), F.col("two.text_id").alias("b")).distinct()
    either = tested.union(tested.select("b", "a"))
    pairs = pairs.join(either, ["a", "b"], "left_anti").checkpoint()
    return links.union(verify_pairs(pairs, sources)).union(
        _compare_blocks(placed.where(F.col("size") > SMALL_BUCKET), sources)).checkpoint()


def _compare_blocks(placed: DataFrame, sources: DataFrame) -> DataFrame:
    """Links between texts of different components that share a bucket.

    Each text is in one block: of its component, if that fills a block, or else of the largest
    bucket around it.  Two blocks are compared once, however many buckets they share.
    """
    tasks = placed.count() // TASK_LINKS + 1  # as many as the memberships need
    placed = placed.coalesce(tasks)
    largest = placed.groupBy("text_id").agg(
        F.max(F.struct("size", "sketch")).alias("bucket")).coalesce(tasks)
    around = placed.join(largest, "text_id").coalesce(tasks).groupBy("sketch").agg(
        F.max("bucket").alias("bucket")).coalesce(tasks)
    homes = placed.join(around, "sketch").coalesce(tasks).groupBy("text_id", "component").agg(
        F.max("bucket")["sketch"].alias("bucket")).coalesce(tasks)
    crowds = homes.groupBy("component").agg(F.count("*").alias("n")).where(
        F.col("n") >= BLOCK_TEXTS).coalesce(tasks)
    homes = homes.join(crowds, "component", "left").select(
        "text_id", "component", F.col("n").isNotNull().alias("whole"),
        F.when(F.col("n").isNotNull(), F.col("component")).otherwise(F.col("bucket")).alias("home"))
    lengths = sources.groupBy(F.col("doc_id").alias("text_id")).agg(
        F.min(F.octet_length("text")).alias("length"))
    homes = homes.join(lengths, "text_id").coalesce(tasks).checkpoint()
    parts = homes.groupBy("whole", "home").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_TEXTS, F.sum("length") / BLOCK_BYTES)).alias("parts"))
    blocks = homes.join(parts, ["whole", "home"]).select(
        "text_id", "component",
        F.struct("whole", "home", F.expr("pmod(xxhash64(text_id), parts)").alias("part")).alias("block"))
    blocks = blocks.coalesce(tasks).checkpoint()
    seen = placed.select("sketch", "text_id").join(blocks, "text_id").select("sketch", "block").coalesce(
        tasks).distinct().coalesce(tasks).checkpoint()
    cells = seen.withColumnRenamed("block", "a").join(seen.withColumnRenamed("block", "b"), "sketch").where(
        "a <= b and not (a.whole and b.whole and a.home = b.home)").select("a", "b").distinct()
    sides = cells.select("a", "b", F.col("a").alias("block"), F.lit(False).alias("second")).union(
        cells.where("a != b").select("a", "b", "b", F.lit(True)))
    texts = blocks.join(sources.withColumnRenamed("doc_id", "text_id"), "text_id")

    def compare(cell: pa.Table) -> pa.Table:
        ids, groups, shingles = ([], []), ([], []), ([], [])
        for batch in cell.to_batches():
            sides = batch.column("second").to_pylist()
            for side, text_id, group in zip(sides, batch.column("text_id").to_pylist(),
                                            batch.column("component").to_pylist(), strict=True):
                ids[side].append(text_id)
                groups[side].append(group)
            row = iter(sides)
            for words in slices(batch.column("text")):
                names = word_hashes(words)
                for start, end in zip(words.bounds, words.bounds[1:], strict=False):
                    shingles[next(row)].append(labelled_shingles(names[start:end]))
        other = 1 if ids[1] else 0
        found = block_links(shingles[0], shingles[other], groups[0] + groups[1])
        return pa.table({"a": pa.array([ids[0][i] for i, _ in found], pa.int64()),
                         "b": pa.array([ids[other][j] for _, j in found], pa.int64())})

    return sides.join(texts, "block").select(
        F.struct("a", "b").alias("cell"), "second", "text_id", "component", "text"
    ).groupBy("cell").applyInArrow(compare, "a long, b long")
