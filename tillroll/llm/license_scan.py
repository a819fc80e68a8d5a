"""Finds licence notices in texts, whole or with some words changed.

This is a set-similarity join of all blocks of text with a list of known notices.  A
block is a run of as many words as the notice has, wherever it starts, and matches if
it holds at least a given share of the notice's different words.  The words of the
notices are put in order of how often they occur in all documents, rarest first.
Three filters leave few blocks to compare, and none that matches is lost:

- prefix: a match holds one of the notice's rarest words, as it can't lack them all
- length: the block has at least as many of the notice's words as a match needs
- position: so many are left even when only words after its rarest one count

Several notices can match one place, since licences quote one another.  The one that
is matched best names it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.folded_words import folded_words

LEAST_SHARE = 0.8

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
"""Phrases that name a licence wherever they stand, with its label."""

NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("artistic-2.0", "Licensed under the Artistic License, Version 2.0"),
    ("mpl-2.0", "Licensed under the Mozilla Public License, Version 2.0"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("gpl-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("lgpl-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1"),
    ("lgpl-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms "
            "of the GNU General Public License as published by the Free Software Foundation"),
    ("lgpl", "This library is free software: you can redistribute it and/or modify it under the terms "
             "of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files, to deal in the Software without restriction"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"),
    ("cc-by-4.0", "Licensed under CC BY 4.0"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nd-4.0", "Licensed under CC BY-ND 4.0"),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0"),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
                     "International License"),
    ("cc-by-nd-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 "
                     "International License"),
    ("cc-by-sa-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 "
                     "International License"),
]
"""Labels and words of notices.  Ones that differ in a word or two are all here, to tell them apart."""

_WINDOWS = 1 << 12

SCAN_SCHEMA = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
    "labels string, score double, blocks array<struct<label:string,start:long,share:double>>")


class Block(NamedTuple):
    """A run of words that matches a notice."""

    label: str
    start: int
    length: int
    share: float


class Notice:
    """A notice whose different words are in the order of their ranks, rarest first."""

    def __init__(self, label: str, words: list[int], least_share: float, all_words: int):
        self.label, self.length = label, len(words)
        self.order = np.unique(words)
        self.need = max(1, math.ceil(least_share * len(self.order) - 1e-9))
        self.prefix = self.order[:len(self.order) - self.need + 1]
        self._places = np.full(all_words + 1, -1)  # the last one is for words of no notice
        self._places[self.order] = np.arange(len(self.order))

    def blocks(self, words: np.ndarray) -> Iterator[Block]:
        """The best block of each stretch of blocks that match; ``words`` are ranks or -1."""
        places = self._places[words]
        length = min(self.length, len(places))
        last = len(places) - length
        open_ = np.ones(last + 1, bool)  # blocks in which no rarer word was found yet
        matches, shares = [np.zeros(0, np.int64)], [np.zeros(0)]
        for place in range(len(self.prefix)):
            found = np.flatnonzero(places == place)
            if not len(found):
                continue
            change = np.zeros(last + 2, np.int64)
            np.add.at(change, np.clip(found - length + 1, 0, last + 1), 1)
            np.add.at(change, np.minimum(found, last) + 1, -1)
            around = (np.cumsum(change[:-1]) > 0) & open_
            open_ &= ~around
            later = np.concatenate([[0], np.cumsum(places > place)])
            starts = np.flatnonzero(around)
            starts = starts[later[starts + length] - later[starts] >= self.need - 1]
            for first in range(0, len(starts), _WINDOWS):
                some = starts[first:first + _WINDOWS]
                held = np.sort(places[some[:, None] + np.arange(length)], axis=1)
                common = (held[:, 0] >= 0) + ((np.diff(held, axis=1) > 0) & (held[:, 1:] >= 0)).sum(axis=1)
                enough = common >= self.need
                matches.append(some[enough])
                shares.append(common[enough] / len(self.order))
        starts, share = np.concatenate(matches), np.concatenate(shares)
        order = np.argsort(starts)
        starts, share = starts[order], share[order]
        edges = [0, *(np.flatnonzero(np.diff(starts) > 1) + 1).tolist(), len(starts)]
        for a, b in zip(edges, edges[1:], strict=False):
            if a < b:
                best = a + int(np.argmax(share[a:b]))
                yield Block(self.label, int(starts[best]), length, float(share[best]))


def best_blocks(blocks: list[Block]) -> list[Block]:
    """Leave out blocks whose middle lies in one that matches better, or as well and is longer."""
    kept: list[Block] = []
    for block in sorted(blocks, key=lambda b: (-b.share, -b.length, b.start, b.label)):
        middle = block.start + block.length // 2
        if not any(k.start <= middle < k.start + k.length for k in kept):
            kept.append(block)
    return sorted(kept, key=lambda b: b.start)


def phrase_places(words: np.ndarray, phrase: list[int]) -> np.ndarray:
    """Where the words of a phrase stand one after the other."""
    starts = np.flatnonzero(words[:max(0, len(words) - len(phrase) + 1)] == phrase[0])
    for i, word in enumerate(phrase[1:], 1):
        starts = starts[words[starts + i] == word]
    return starts


def _ranks(text: bytes | None, ranks: dict[bytes, int]) -> np.ndarray:
    """The rank of each word of a text, -1 for those without."""
    parts = [np.fromiter(map(ranks.get, words, repeat(-1)), np.int32, len(words))
             for words in folded_words(text)]
    return np.concatenate(parts) if parts else np.zeros(0, np.int32)


def rank_words(documents: DataFrame, words: list[bytes]) -> dict[bytes, int]:
    """Number ``words`` by how often the documents have them, from the rarest."""
    known = {word: i for i, word in enumerate(sorted(set(words)))}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(known) + 1, np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                counts += np.bincount(_ranks(text.as_py(), known) + 1, minlength=len(counts))
        held = np.flatnonzero(counts[1:])
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[1:][held])], ["word", "n"])

    often = dict(documents.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(
        F.sum("n")).collect())
    order = sorted(known, key=lambda word: (often.get(known[word], 0), word))
    return {word: i for i, word in enumerate(order)}


def scan_licenses(
    documents: DataFrame, phrases: dict[str, str] = PHRASES,
    notices: list[tuple[str, str]] = NOTICES, least_share: float = LEAST_SHARE,
) -> DataFrame:
    """Find the licences that documents name or whose notices they hold.

    Needs ``doc_id`` and ``text``; others are ignored.  Words are runs of letters, digits
    and characters beyond ASCII, whatever the case of A to Z.  A null or empty text has
    none.  Every row gives one row, repeated or not:

    - ``doc_id``, ``n_words``
    - ``n_base``, ``first_word``, ``last_word``: the number of places where one of
      ``phrases`` stands, and the first word of the first and last (from 0, or null)
    - ``base_labels``: the labels of these phrases, sorted and joined by commas
    - ``labels``: the same with those of the notices found
    - ``blocks``: the best match of each place that holds at least ``least_share`` of the
      different words of one of ``notices``: its label, first word and share
    - ``score``: 1 if a phrase was found, else the largest share, or 0
    """
    def split(text: str) -> list[bytes]:
        return [word for words in folded_words(text.encode()) for word in words]

    ranks = rank_words(documents, [w for text in [*phrases, *(t for _, t in notices)] for w in split(text)])
    known_phrases = [([ranks[w] for w in split(text)], label) for text, label in phrases.items()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [Notice(label, [ranks[w] for w in split(text)], least_share, len(ranks))
                 for label, text in notices]
        hints = np.zeros(len(ranks) + 1, bool)
        for notice in known:
            hints[notice.prefix] = True
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text").cast(pa.binary()),
                                    strict=True):
                words = _ranks(text.as_py(), ranks)
                starts, base, blocks = [], set(), []
                for phrase, label in known_phrases:
                    if len(found := phrase_places(words, phrase)):
                        starts += found.tolist()
                        base.add(label)
                rare = set(words[hints[words]].tolist())
                for notice in known:
                    if not rare.isdisjoint(notice.prefix.tolist()):
                        blocks += notice.blocks(words)
                blocks = best_blocks(blocks)
                rows.append({
                    "doc_id": doc_id.as_py(), "n_words": len(words), "n_base": len(starts),
                    "first_word": min(starts, default=None), "last_word": max(starts, default=None),
                    "base_labels": ",".join(sorted(base)),
                    "labels": ",".join(sorted(base | {b.label for b in blocks})),
                    "score": 1.0 if base else max((b.share for b in blocks), default=0.0),
                    "blocks": [{"label": b.label, "start": b.start, "share": b.share} for b in blocks]})
            yield pa.RecordBatch.from_pylist(rows, schema)

    block = pa.struct([("label", pa.string()), ("start", pa.int64()), ("share", pa.float64())])
    schema = pa.schema([
        *((name, pa.int64()) for name in ("doc_id", "n_words", "n_base", "first_word", "last_word")),
        ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
        ("blocks", pa.list_(block))])
    return documents.select("doc_id", "text").mapInArrow(scan, SCAN_SCHEMA)
