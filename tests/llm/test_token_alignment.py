"""Alignment of two encodings, against whole texts encoded by the libraries and counted plainly."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from tillroll.llm import token_alignment

SCHEMA = "doc_id long, text string, run int, counts string, n_a string"


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def texts() -> list[str | None]:
    """Made-up texts with odd white space, rare characters and strings of special tokens."""
    pick = random.Random(4)
    parts = ["mill", " ", "  ", "\n", "\r\n", "\t", " ", "　", "unbelievable", "naïve", "日本語", "😀",
             "<s>", "<|endoftext|>", "<0x41>", "it's", "1234567", "};", "\x1c", "\0", "İ", "ﬁ", "é", ";\r"]
    mixed = ["".join(pick.choice(parts) + pick.choice(["", " "]) for _ in range(40)) for _ in range(60)]
    return [None, "", " ", "\n", "a", " a ", "under▁score", "ha " * 3000, "\U0001f468‍\U0001f469" * 9,
            "x" * 500, *mixed, *mixed[:5]]


def plain_groups(text, files):
    """Groups of ids by the byte offsets where tokens of both libraries end, from the whole text."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    if not text:
        return []
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    a_bytes = [token_alignment.byte_level_tokens(files[0])[i] for i in a]
    b_bytes = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
               else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return []
    ends = [set(np.cumsum([len(x) for x in side]).tolist()) for side in (a_bytes, b_bytes)]
    groups = {end: ([], []) for end in sorted(ends[0] & ends[1])}
    for side, (ids, spelt) in enumerate(((a, a_bytes), (b, b_bytes))):
        place = 0
        for token, own in zip(ids, spelt, strict=True):
            place += len(own)
            groups[min(end for end in groups if end >= place)][side].append(token)
    return list(groups.values())


@pytest.mark.parametrize("small", [False, True])
def test_counts_like_a_plain_count_of_all_links(spark, files, monkeypatch, small):
    if small:  # many runs, digits and blocks
        monkeypatch.setattr(token_alignment, "MERGED_PAIRS", 50)
        for name, size in (("RUN_RECORDS", 100), ("KNOWN_PIECES", 60)):
            monkeypatch.setattr(token_alignment, name, size)
    groups = [plain_groups(text, files) for text in texts()]
    links = [Counter((x, y) for a, b in own for x in a for y in b) for own in groups]
    counts = Counter(pair for own in links for pair in own)
    most: dict[int, int] = {}
    for (a, _), n in counts.items():
        most[a] = max(n, most.get(a, 0))
    rows = spark.createDataFrame([(i, t, 1, "x", "y") for i, t in enumerate(texts())], SCHEMA)
    found = sorted(token_alignment.align_tokens(rows.repartition(3), *files).collect())
    assert len(found) == len(groups)
    for row, own, pairs, text in zip(found, groups, links, texts(), strict=True):
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in own)
        assert tuple(row)[1:] == (
            sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), pairs.total(),
            sum(n for pair, n in pairs.items() if counts[pair] == most[pair[0]]),
            sum(n * counts[pair] for pair, n in pairs.items()),
            hashlib.sha256(written.encode()).hexdigest() if own else ""), text


def test_blocks_give_the_same_groups(files):
    text = " " + " ".join(filter(None, texts()))
    aligner = token_alignment.Aligner(*files)
    whole = [aligner.groups[aligner[piece]] for block in token_alignment.blocks(text) for piece in block]
    for size in (1, 50):
        cut = list(token_alignment.blocks(text, size))
        assert "".join(piece for block in cut for piece in block) == text and len(cut) > 5
        assert ";".join(aligner.groups[aligner[p]] for block in cut for p in block) == ";".join(whole)


def test_empty_table(spark, files):
    assert token_alignment.align_tokens(spark.createDataFrame([], SCHEMA), *files).count() == 0
