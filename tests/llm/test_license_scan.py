"""Licence notices in texts, against a comparison of every block with every notice."""

from __future__ import annotations

import random
import re

import pytest

from tillroll.llm import license_scan
from tillroll.llm.license_scan import NOTICES, PHRASES, Notice, best_blocks

SCHEMA = "doc_id long, text string, blocks int, label string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                      re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def scan(spark, texts, **options):
    rows = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    return sorted(license_scan.scan_licenses(rows, **options).collect())


def plain_blocks(text, notice, least_share):
    """Start and share of every block that matches, found without any filter."""
    own, wanted = words(text), set(words(notice))
    length = min(len(words(notice)), len(own))
    shares = {s: len(wanted & set(own[s:s + length])) / len(wanted) for s in range(len(own) - length + 1)}
    return {s: share for s, share in shares.items() if share >= least_share - 1e-9}


@pytest.mark.parametrize("least_share", [0.5, 0.8, 1.0])
def test_filters_lose_no_block(spark, least_share):
    pick = random.Random(2)
    notices = [("one", "the old mill by the river grinds all grain"), ("two", "bread of the old mill")]
    pool = sorted({w for _, text in notices for w in words(text)}) + ["and", "stone"]
    texts = [" ".join(pick.choice(pool) for _ in range(pick.randrange(0, 40))) for _ in range(200)]
    texts += ["mill " * 9000, notices[0][1].upper(), None]
    ranks = {w.encode(): i for i, w in enumerate(pool)}
    for _, notice in notices:
        known = Notice("any", [ranks[w.encode()] for w in words(notice)], least_share, len(ranks))
        for text in texts:
            expected = plain_blocks(text, notice, least_share)
            found = list(known.blocks(license_scan._ranks((text or "").encode(), ranks)))
            stretches = [s for s in expected if s - 1 not in expected]
            assert len(found) == len(stretches)
            for block, start in zip(found, stretches, strict=True):
                run = [start]
                while run[-1] + 1 in expected:
                    run.append(run[-1] + 1)
                assert block.share == max(expected[s] for s in run) == expected[block.start]
                assert block.start in run
    held = [bool(r.blocks) for r in scan(spark, texts, notices=notices, least_share=least_share)]
    assert held == [any(plain_blocks(t, n, least_share) for _, n in notices) for t in texts]


def test_phrases_are_found_at_every_place(spark):
    texts = [None, "", "CC BY cc-by; Apache\nLicense, MIT license", "gnu general public", "mit licenses",
             "x " * 300_000 + "The GNU General Public License"]
    for row, text in zip(scan(spark, texts), texts, strict=True):
        own = words(text)
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(own))
                  if own[i:i + len(phrase.split())] == phrase.split()]
        assert (row.n_words, row.n_base) == (len(own), len(places))
        assert row.first_word == min((i for i, _ in places), default=None)
        assert row.last_word == max((i for i, _ in places), default=None)
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert row.score == (1.0 if places else 0.0)


def test_each_notice_is_told_from_similar_ones(spark):
    notices = [text for _, text in NOTICES]
    around = [f"Some words before. {text} and some after it." for text in notices]
    for rows in (scan(spark, notices), scan(spark, around)):
        assert [[b.label for b in r.blocks] for r in rows] == [[label] for label, _ in NOTICES]
        assert {b.share for r in rows for b in r.blocks} == {1.0}
    changed = scan(spark, [
        "Redistribution and use in source or binary forms, with or without changes, are permitted "
        "provided that the following conditions are met", "He granted her a licence to sell bread."])
    assert [r.labels for r in changed] == ["bsd", ""]
    assert 0.8 <= changed[0].score < 1


def test_empty_table_and_overlapping_blocks(spark):
    assert license_scan.scan_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
    blocks = [license_scan.Block("a", 0, 10, 0.9), license_scan.Block("b", 2, 10, 1.0),
              license_scan.Block("c", 12, 5, 0.8)]
    assert [b.label for b in best_blocks(blocks)] == ["b", "c"]
