"""Drawing documents by likeness, against a plain sort of plainly computed scores."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import pytest

from tillroll.llm import target_resampling
from tillroll.llm.folded_words import folded_words

WORDS = "river mill stone bread grain OLD water wheel Miller's naïve 水車".split()
SCHEMA = "doc_id long, text string, rank int, place string, segment string"


def texts() -> list[str | None]:
    """Made-up texts, some of them odd and some repeated."""
    pick = random.Random(5)
    prose = [" ".join(pick.choice(WORDS) + str(pick.randrange(9)) for _ in range(pick.randrange(15, 60)))
             for _ in range(150)]
    return [None, "", " \n", "a", "word " * 40_000, *prose, *prose[:20], *["same text " * 15] * 60]


def plain_scores(documents, target, seed, buckets):
    """The result computed without Spark, row by row."""
    def words(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        return [zlib.crc32(word.encode()) % buckets for word in found]

    source = [b for _, text in documents for b in words(text)]
    wanted = [b for text in target for b in words(text)]
    gains = [math.floor(1000 * math.log((wanted.count(b) + 1) * (len(source) + buckets)
                                        / ((source.count(b) + 1) * (len(wanted) + buckets))))
             for b in range(buckets)]
    rows = []
    for doc_id, text in documents:
        own = words(text)
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gains[b] for b in own)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(own), weight, weight + noise, None])
    return rows


@pytest.mark.parametrize("segment_rows", [10, 1 << 18])
def test_draws_the_highest_scores_in_order(spark, monkeypatch, segment_rows):
    monkeypatch.setattr(target_resampling, "SEGMENT_ROWS", segment_rows)
    documents = [(i * 7 % 1000, text) for i, text in enumerate(texts())]
    target = ["river mill7 stone2 " * 20, None, "bread1"]
    expected = plain_scores(documents, target, 11, 50)
    ranked = sorted((r for r in expected if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(ranked[:len(ranked) * 30 // 100], 1):
        row[4] = rank
    drawn = target_resampling.resample_documents(
        spark.createDataFrame([(*d, 1, "x", "y") for d in documents], SCHEMA).repartition(5),
        spark.createDataFrame([(t,) for t in target], "text string"), percent=30, seed=11, buckets=50)
    assert sorted(map(list, drawn.collect()), key=lambda r: r[0]) == sorted(expected)


def test_repeated_rows_and_rows_without_id(spark):
    rows = [(1, "a b " * 20)] * 50 + [(None, "a b " * 20), (2, "b")]
    documents = spark.createDataFrame([(*r, 1, "x", "y") for r in rows], SCHEMA)
    drawn = target_resampling.resample_documents(documents, documents.limit(0), percent=50).collect()
    assert sorted(r["rank"] for r in drawn if r["rank"]) == list(range(1, 26))
    assert [r.score for r in drawn if r.doc_id is None] == [None]
    assert target_resampling.resample_documents(documents.limit(0), documents).count() == 0


def test_long_texts_are_split_between_words():
    text = "One two,three \t four " * 50
    whole = [word for words in folded_words(text.encode()) for word in words]
    for size in (1, 7, 100):
        blocks = list(folded_words(text.encode(), size))
        assert [word for words in blocks for word in words] == whole
        assert len(blocks) > 5
