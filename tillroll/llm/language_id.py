"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts with up to three bytes.  A byte seen
after the longest known context is coded with its share of the counts there; any
other byte costs an escape and is coded by the next shorter context, among the
bytes not seen in the longer one.  The counts stay as learned, so the cost of a
byte depends on the three bytes before it alone.  It is computed once for each
context and read from a table for every byte of a text.  The language under
which a whole text has the shortest code wins.

Texts are put in lower case first.  Their bytes are then coded as they are, so that
languages also differ in the bytes that make up their accented or other letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text import column_bytes

ORDER = 3
TRAINING_TEXTS = 400
"""About so many different texts of each language are learned from, chosen by a hash."""

COUNTING_TASKS = 8

NOISE_BITS = 8.0
"""Bits for each byte that a text takes if no language says anything about it."""

UNDETERMINED = "und"
"""The language of texts without a letter."""

_COST_SCALE = 2048  # costs are stored in fractions of a bit
_BLOCK_BYTES = 1 << 20

PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"


class LanguageModel(NamedTuple):
    """Code lengths of all languages."""

    languages: list[str]
    symbols: np.ndarray
    """The symbol of each byte: 0 stands before a text, 1 for all bytes never learned."""
    rows: np.ndarray
    """The row of ``costs`` for each context of three symbols: that of the longest known end."""
    costs: np.ndarray
    """For each row and next symbol, the code length in every language, in 1/2048 bits."""


def train(documents: DataFrame, texts_per_language: int = TRAINING_TEXTS) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows where either is null are ignored.

    About ``texts_per_language`` whole texts of each language are read, and copies of a
    text count once, so the counts that reach the driver are bounded by the length of
    these texts.  Raises ``ValueError`` if there is nothing to learn from.
    """
    known = documents.select("text", "lang", F.xxhash64("text").alias("hash")).where(
        "text is not null and lang is not null")
    sizes = known.groupBy("lang").agg(F.approx_count_distinct("hash").alias("texts"))
    share = F.pmod("hash", F.lit(1 << 30)) / float(1 << 30)
    sample = known.join(F.broadcast(sizes), "lang").where(
        share * F.col("texts") <= texts_per_language).select(
        F.lower("text").alias("text"), "lang").distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, where = column_bytes(batch.column("text"))
            languages = np.array(batch.column("lang").to_pylist(), object)
            for language in sorted(set(languages)):
                grams = [_grams(raw[where[i]:where[i + 1]])
                         for i in np.flatnonzero(languages == language)]
                gram, n = np.unique(np.concatenate(grams), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(gram)), pa.array(gram), pa.array(n, pa.int64())],
                    ["lang", "gram", "n"])

    # The sample is small whatever the input; few tasks add up most of its counts before the shuffle.
    counts = (sample.coalesce(COUNTING_TASKS).mapInArrow(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    if not len(counts):
        raise ValueError("no text with a language to learn from")
    return build_model({
        language: (group["gram"].to_numpy(), group["n"].to_numpy())
        for language, group in counts.groupby("lang")})


def _grams(raw: np.ndarray) -> np.ndarray:
    """Each byte of a text with the three before it, nine bits each; 0 stands before the text."""
    padded = np.zeros(len(raw) + ORDER, np.int64)
    padded[ORDER:] = raw.astype(np.int64) + 1
    return ((padded[:-3] << 9 | padded[1:-2]) << 9 | padded[2:-1]) << 9 | padded[3:]


def build_model(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModel:
    """Turn each language's counts of four bytes in a row into a table of code lengths."""
    learned = np.unique(np.concatenate([gram & 511 for gram, _ in counts.values()]))
    learned = learned[learned > 0]
    size = len(learned) + 2
    symbol = np.zeros(512, np.int64)
    symbol[1:] = 1
    symbol[learned] = np.arange(2, size)
    grams = {}
    for language, (gram, n) in counts.items():
        one, two, three, four = (symbol[gram >> shift & 511] for shift in (27, 18, 9, 0))
        grams[language] = ((one * size + two) * size + three) * size + four, n

    # The contexts of no to three symbols that any language has, and their rows.
    longest = np.unique(np.concatenate([gram // size for gram, _ in grams.values()]))
    contexts = [np.unique(longest % size ** order) for order in range(ORDER + 1)]
    rows = np.zeros(size ** ORDER, np.int32)
    first = 0
    for order, known in enumerate(contexts):
        rows.reshape(-1, size ** order)[:, known] = np.arange(first, first + len(known))
        first += len(known)

    costs = np.empty((first * size, len(grams)), np.uint16)
    languages = sorted(grams)
    for at, language in enumerate(languages):
        gram, n = grams[language]
        chance, chances = np.full((1, size), 1 / size), []
        for order, known in enumerate(contexts):
            place = np.searchsorted(known, gram // size % size ** order)
            seen = np.bincount(place * size + gram % size, n, len(known) * size)
            if order:
                chance = chance[np.searchsorted(contexts[order - 1], known % size ** (order - 1))]
            chance = _next_order(seen.reshape(-1, size), chance)
            chances.append(chance)
        bits = -np.log2(np.concatenate(chances))
        costs[:, at] = np.minimum(bits * _COST_SCALE, 65535).reshape(-1)
    return LanguageModel(languages, symbol[1:257].astype(np.int32), rows, costs)


def _next_order(seen: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Chances of the next symbol by counts in a context and the chances one byte shorter.

    The escape takes as many counts as there are different symbols in the context.
    """
    total, kinds = seen.sum(1, keepdims=True), (seen > 0).sum(1, keepdims=True)
    left = np.where(seen > 0, 0, shorter)
    rest = left.sum(1, keepdims=True)
    escape = np.where(rest > 0, kinds, 0)
    known = seen / np.maximum(total + escape, 1)
    return np.where(total > 0, known + left * (escape / np.maximum(total + escape, 1))
                    / np.where(rest > 0, rest, 1), shorter)


def predict(documents: DataFrame, model: LanguageModel, keep: list[str | Column]) -> DataFrame:
    """Find the language of every whole text.

    Returns the columns ``keep`` (other than the ones added here) and

    - ``lang_pred``: the language with the shortest code, the first in order of name on a
      tie; ``und`` for a null text or one without a letter
    - ``score``: the chance of that language if all are as frequent, 0 for ``und``
    - ``bits_per_byte``: the length of its code, null for ``und``

    Long texts are read in blocks, so they need little more memory than their own size.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, where = column_bytes(batch.column(0))
            predicted: list[str] = []
            scores: list[float] = []
            lengths: list[float | None] = []
            for i, has_letter in enumerate(batch.column(1).to_pylist()):
                if not has_letter:
                    predicted.append(UNDETERMINED)
                    scores.append(0.0)
                    lengths.append(None)
                    continue
                costs = code_lengths(raw[where[i]:where[i + 1]], model)
                best = int(np.argmin(costs))
                predicted.append(model.languages[best])
                scores.append(float(1 / np.exp2(np.maximum(costs[best] - costs, -1000)).sum()))
                lengths.append(float(costs[best] / (where[i + 1] - where[i])))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[2:], pa.array(predicted, pa.string()),
                 pa.array(scores, pa.float64()), pa.array(lengths, pa.float64())], names)

    kept = documents.select(*keep)
    letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    names = [*kept.columns, "lang_pred", "score", "bits_per_byte"]
    return documents.select(
        F.lower("text"), letter, *keep
    ).mapInArrow(score, f"{fields}, {PREDICTION_SCHEMA}")


def keep_known(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose text has a letter and is shorter in some language's code than as noise.

    Only texts go to Python and only answers come back, so a batch takes little memory.
    """

    @F.arrow_udf("boolean")
    def known(texts: pa.Array) -> pa.Array:
        raw, where = column_bytes(texts)
        return pa.array([bool(code_lengths(raw[a:b], model).min() < NOISE_BITS * (b - a))
                         for a, b in zip(where, where[1:], strict=False)], pa.bool_())

    return documents.where(F.col("text").rlike(r"\p{L}")).where(known(F.lower("text")))


def code_lengths(raw: np.ndarray, model: LanguageModel) -> np.ndarray:
    """The bits that the bytes of a text in lower case take in each language."""
    total = np.zeros(len(model.languages))
    size = int(model.symbols.max()) + 1
    for start in range(0, len(raw), _BLOCK_BYTES):
        block = np.zeros(min(_BLOCK_BYTES, len(raw) - start) + ORDER, np.int32)
        before = min(start, ORDER)
        block[ORDER - before:] = model.symbols[raw[start - before:start + _BLOCK_BYTES]]
        context = (block[:-3] * size + block[1:-2]) * size + block[2:-1]
        entry = model.rows[context].astype(np.int64) * size + block[ORDER:]
        total += model.costs[entry].sum(0, dtype=np.int64)
    return total / _COST_SCALE
