"""Document quality by ordinal regression on graded ratings.

One weight for each hashed feature of a text gives a single score.  Ordered
thresholds on that score separate the grades (a cumulative logit model): the
chance that a text has at least grade ``k`` is ``1 / (1 + exp(t[k] - score))``.
From these tail chances come the expected grade and the selection.

Features are a text's different words, their first four bytes, and how large the
shares of letters, capitals, digits, marks and different words are, in steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text import Words, mix, slices, word_hashes

FEATURE_BITS = 18
TRAINING_ROWS = 10_000
"""About so many rated rows are fitted at most, chosen by a hash of the document's id."""

LEAST_CHANCE = 0.5
"""Texts are kept that have the top grade with at least this chance."""

_PREFIX_BYTES = 4
_LEAST_TEXTS = 3  # a feature of fewer rated texts has no weight
_STEPS = 250
_RATE = 0.05
_PENALTY = 1e-4
_SHIFT = np.uint64(64 - FEATURE_BITS)

SCORE_SCHEMA = "expected_grade double, top_chance double, kept boolean"


class QualityModel(NamedTuple):
    """Weights of hashed features and the ordered thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray


def _byte_kinds() -> np.ndarray:
    """1 for small letters, 2 for capitals, 3 for digits, 4 for marks, 0 for all other bytes."""
    return np.array([
        0 if not 32 < b < 127 else 1 if chr(b).islower() else 2 if chr(b).isupper()
        else 3 if chr(b).isdigit() else 4 for b in range(256)])


_KINDS = _byte_kinds()


def features(column: pa.Array) -> Iterator[np.ndarray]:
    """The hashed features of each text; a null text is empty."""
    for words in slices(column, alphanumeric=True):
        whole = (word_hashes(words, fold_case=True) >> _SHIFT).astype(np.int64)
        short = words._replace(ends=np.minimum(words.ends, words.starts + _PREFIX_BYTES))
        begins = (word_hashes(short, seed=1, fold_case=True) >> _SHIFT).astype(np.int64)
        for i in range(len(words.bounds) - 1):
            own = slice(words.bounds[i], words.bounds[i + 1])
            different = np.unique(whole[own])
            yield np.concatenate(
                [different, np.unique(begins[own]), _style(words, i, len(different))])


def _style(words: Words, i: int, different: int) -> np.ndarray:
    raw = words.raw[words.offsets[i]:words.offsets[i + 1]]
    count = int(words.bounds[i + 1] - words.bounds[i])
    shares = np.bincount(_KINDS[raw], minlength=5)[1:] / max(len(raw), 1)
    steps = [*(np.sqrt(shares) * 40).astype(int), 20 * different // (count + 1),
             min(count.bit_length(), 8)]
    names = np.array([(1 << 40) + 64 * kind + step for kind, step in enumerate(steps)], np.uint64)
    return (mix(names) >> _SHIFT).astype(np.int64)


def train(documents: DataFrame, ratings: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Learn from the ``text`` of ``documents`` and the ``grade`` from 0 that ``ratings`` gives them.

    Both have a ``doc_id``; null texts and grades are ignored.  About ``rows``
    ratings are used at most, which bounds the broadcast and what reaches the
    driver.  Raises ``ValueError`` unless at least two grades occur.
    """
    known = ratings.select("doc_id", "grade").where("grade is not null")
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    used = known.where(share * known.count() <= rows)
    texts = documents.select("doc_id", "text").where("text is not null")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [f.astype("<u4").tobytes() for f in features(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.binary()), batch.column("grade").cast(pa.int32())],
                ["features", "grade"])

    sample = (texts.join(F.broadcast(used), "doc_id").select("text", "grade")
              .mapInArrow(extract, "features binary, grade int").toPandas())
    return fit([np.frombuffer(f, "<u4") for f in sample["features"]], sample["grade"].to_numpy())


def fit(texts: list[np.ndarray], grades: np.ndarray) -> QualityModel:
    """Fit weights and thresholds by gradient descent on the chance of the rated grades."""
    if len(np.unique(grades)) < 2:
        raise ValueError("ratings need at least two grades")
    lengths = np.array([len(t) for t in texts])
    index = np.concatenate(texts).astype(np.int64)
    row = np.repeat(np.arange(len(texts)), lengths)
    used = np.bincount(index, minlength=1 << FEATURE_BITS) >= min(_LEAST_TEXTS, len(texts))
    row, index = row[used[index]], (np.cumsum(used) - 1)[index[used[index]]]
    scale, every = _scale(lengths), np.arange(len(texts))
    levels = np.arange(int(grades.max()))
    values = [np.zeros(int(used.sum())), np.linspace(-1, 1, len(levels))]
    means = [np.zeros_like(v) for v in values]
    squares = [np.zeros_like(v) for v in values]
    for step in range(1, _STEPS + 1):
        score = np.bincount(row, values[0][index], len(texts)) * scale
        tail = np.pad(tail_chances(score, values[1]), ((0, 0), (1, 1)), constant_values=(1, 0))
        tail[:, 0], tail[:, -1] = 1, 0
        above, below = tail[every, grades], tail[every, grades + 1]
        slope = (above + below - 1) * scale
        inner = tail[:, 1:-1] * (1 - tail[:, 1:-1]) / np.maximum(above - below, 1e-12)[:, None]
        sides = (grades[:, None] == levels + 1) * 1.0 - (grades[:, None] == levels)
        slopes = [np.bincount(index, slope[row], len(values[0])) / len(texts)
                  + _PENALTY * values[0], (inner * sides).mean(0)]
        for value, slope, mean, square in zip(values, slopes, means, squares, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope * slope - square)
            value -= _RATE * mean / (1 - 0.9 ** step) / (
                np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    weights[used] = values[0]
    return QualityModel(weights, np.sort(values[1]))


def _scale(lengths: np.ndarray | int) -> np.ndarray:
    """Long texts have many features, so each counts less."""
    return 10 / np.sqrt(np.maximum(lengths, 1))


def tail_chances(score: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """For each score, the chance of at least grade 1, at least grade 2, and so on."""
    return 1 / (1 + np.exp(np.clip(thresholds - score[:, None], -40, 40)))


def grade_chances(texts: pa.Array, model: QualityModel) -> np.ndarray:
    """The tail chances of each text."""
    scores = [model.weights[f].sum(dtype=np.float64) * _scale(len(f)) for f in features(texts)]
    return tail_chances(np.array(scores, np.float64), model.thresholds)


def keep_good(
    documents: DataFrame, model: QualityModel, least_chance: float = LEAST_CHANCE
) -> DataFrame:
    """The documents whose text has the top grade with at least ``least_chance``, unchanged."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(
                grade_chances(batch.column("text"), model)[:, -1] >= least_chance))

    return documents.mapInArrow(select, documents.schema)


def rate(
    documents: DataFrame, model: QualityModel, keep: list[str | Column],
    least_chance: float = LEAST_CHANCE,
) -> DataFrame:
    """Rate every whole text; a null text is rated as an empty one.

    Returns the columns ``keep`` and

    - ``expected_grade``: the mean of the grades under their chances
    - ``top_chance``: the chance that the text has the top grade
    - ``kept``: whether that chance is at least ``least_chance``
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tail = grade_chances(batch.column("_text"), model)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(tail.sum(1)), pa.array(tail[:, -1]),
                 pa.array(tail[:, -1] >= least_chance)], names)

    kept = documents.select(*keep)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    names = [*kept.columns, "expected_grade", "top_chance", "kept"]
    return documents.select(F.col("text").alias("_text"), *keep).mapInArrow(
        score, f"{fields}, {SCORE_SCHEMA}")
