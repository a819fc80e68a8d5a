"""Each operator against a plain version of itself, on small rows that include odd ones."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tillroll.llm import (
    byte_bpe,
    code_search,
    embedding_links,
    language_id,
    near_duplicates,
    packing,
    quality,
    repeated_passages,
    token_archive,
    web_archive,
)
from tillroll.llm.components import connected_components
from tillroll.llm.rans import Coder, frequency_table
from tillroll.llm.text import slices, word_hashes
from tillroll.llm.tokens import library_encoder

SCHEMA = "doc_id long, text string, part int, ids string, score string"
WORDS = "the river runs past an old mill where grain was ground for bread and beer".split()


def tokenizer(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/{name}"


def prose(seed: int, count: int) -> str:
    """Made-up text of different words."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(900)) for _ in range(count))


def odd_texts() -> list[str | None]:
    long = prose(1, 30_000)
    shared = prose(2, 60)
    return [None, "", " \n\t", "a", "a  b c\n\n d \x1c e", shared, shared, "x " + shared + " y",
            "ha " * 500, long, "café naïve 日本語 \U0001f600 it's we'll", "é İ <|endoftext|> \0 z",
            prose(3, 25) + " " + shared, long + " end"]


def as_documents(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame(
        [(i, t, 1, "x", "y") for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def documents(spark):
    return as_documents(spark, odd_texts())


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_pieces_encode_like_whole_texts():
    from tokenizers import Tokenizer

    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        path = tokenizer(name)
        whole = Tokenizer.from_file(path)
        whole.encode_special_tokens = True
        for text in filter(None, odd_texts()):
            ids = np.frombuffer(library_encoder(path).text_ids(text), "<u4").tolist()
            assert ids == whole.encode(text, add_special_tokens=False).ids


def test_packing_leaves_no_gap_and_loses_nothing(documents, nothing):
    path = tokenizer("byte_bpe_50k.json")
    pieces = packing.pack_documents(documents, path, 0, length=64, with_ids=True)
    rows = pieces.orderBy("sequence_id", "offset").collect()
    place = 0
    for row in rows:
        assert (row.sequence_id * 64 + row.offset, len(row.ids)) == (place, row.length)
        place += row.length
    for doc_id, text in enumerate(odd_texts()):
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        ids = np.frombuffer(library_encoder(path).text_ids(text or ""), "<u4").tolist() + [0]
        assert [i for r in own for i in r.ids] == ids
        assert {r.doc_tokens for r in own} == {len(ids)}
    packed = packing.assemble_sequences(pieces, 64, pad_id=9).collect()
    assert {len(r.ids) for r in packed} == {64}
    assert packing.pack_documents(nothing, path, 0).count() == 0


def test_archive_gives_back_all_ids_in_order(spark, documents, nothing, tmp_path):
    path = tokenizer("word_bpe_49k.json")
    token_archive.write_archive(documents, str(tmp_path / "all"), path, 2)
    start = 0
    rows = token_archive.read_archive(spark, str(tmp_path / "all"), with_ids=True).collect()
    for row, text in zip(sorted(rows), odd_texts(), strict=True):
        ids = [*np.frombuffer(library_encoder(path).text_ids(text or ""), "<u4").tolist(), 2]
        assert (row.ids, row.start, row.n_tokens) == (ids, start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4"))
        start += len(ids)
    token_archive.write_archive(nothing, str(tmp_path / "none"), path, 2)
    assert token_archive.read_archive(spark, str(tmp_path / "none")).count() == 0


def test_coder_decodes_from_any_checkpoint_and_notices_damage():
    symbols = np.random.default_rng(3).geometric(0.1, 300_000) % 1000
    coder = Coder(frequency_table(np.bincount(symbols, minlength=1000)), section=32)
    block = coder.encode(symbols)
    assert (coder.decode(block) == symbols).all()
    step = 32 * block.lanes
    assert (coder.decode(block, 3, 5) == symbols[3 * step:5 * step]).all()
    assert len(block.words) < len(symbols)  # under eight bits each
    with pytest.raises(ValueError, match="damaged"):
        coder.decode(block._replace(words=b"\0" + block.words[1:]))


def test_joined_halves_encode_like_the_tiktoken_library(documents, nothing):
    import tiktoken

    path = tokenizer("byte_bpe_multi_50k.tiktoken")
    ranks = byte_bpe.read_ranks(path)
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks,
                              special_tokens={})
    encoder, pick = byte_bpe.BytePairEncoder(ranks), random.Random(5)
    for _ in range(200):
        letters = pick.choice(["ab", "etaoinsh", "=-", "日本語の", "éa"])
        text = "".join(pick.choice(letters) for _ in range(pick.choice([7, 90, 900])))
        assert encoder.encode(text) == plain.encode_ordinary(text)
    rows = byte_bpe.encode_and_decode(documents, path).collect()
    for row, text in zip(sorted(rows), odd_texts(), strict=True):
        ids = np.array(plain.encode_ordinary(text or ""), "<u4")
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(ids).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert byte_bpe.encode_and_decode(nothing, path).count() == 0


def plain_repeats(texts):
    """Window by window, in order."""
    seen, result = set(), []
    for text in texts:
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for start in range(len(words) - 19):
            window = tuple(words[start:start + 20])
            if window in seen:
                gone[start:start + 20] = [True] * 20
            seen.add(window)
        kept = b" ".join(w for w, g in zip(words, gone, strict=True) if not g)
        result.append((len(words), sum(gone), hashlib.sha256(kept).hexdigest()))
    return result


def test_repeated_passages_are_those_of_a_window_by_window_search(spark, documents, nothing):
    pick = random.Random(8)
    passages = [prose(20 + i, 40).split() for i in range(6)] + [["ha"] * 60, ["a", "b"] * 30]
    texts = odd_texts()
    for _ in range(60):  # passages of many lengths between words of their own
        words = []
        for _ in range(4):
            passage, cut = pick.choice(passages), pick.randrange(0, 25)
            words += passage[cut:cut + pick.randrange(15, 40)]
            words += prose(pick.randrange(10**6), pick.randrange(0, 6)).split()
        texts.append(" ".join(words))
    found = repeated_passages.digest_kept_words(as_documents(spark, texts)).collect()
    assert [tuple(r)[1:] for r in sorted(found)] == plain_repeats(texts)
    cut = repeated_passages.cut_repeats(documents)
    assert cut.schema.names == documents.schema.names
    for row, (words, gone, digest) in zip(
            sorted(cut.collect(), key=lambda r: r.doc_id), plain_repeats(odd_texts()), strict=True):
        kept = (row.text or "").encode().split()
        assert (len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()) == (words - gone, digest)
        assert gone or row.text == odd_texts()[row.doc_id]
    assert repeated_passages.cut_repeats(nothing).count() == 0


def test_near_copies_share_a_group(spark, nothing):
    base = prose(4, 200).split()
    copies = []
    for i in range(30):  # each differs from the first in one place
        words = list(base)
        words[5 + 6 * i] = f"changed{i}"
        copies.append(" ".join(words))
    swapped = " ".join(base[100:] + base[:100])
    texts = [" ".join(base), *copies, prose(5, 200), None, "", "two words", "two  words", swapped[:300]]
    rows = near_duplicates.group_near_duplicates(as_documents(spark, texts)).collect()
    groups = {r.doc_id: r.group_id for r in rows}
    assert {groups[i] for i in range(31)} == {0}
    assert [groups[i] for i in range(31, 37)] == [31, 32, 33, 34, 34, 36]
    assert {r.doc_id for r in rows if r.kept} == {0, 31, 32, 33, 34, 36}
    assert near_duplicates.group_near_duplicates(nothing).count() == 0


def groups_by_all_pairs(texts: list[str]) -> dict[int, int]:
    """The smallest text that each text reaches over similar pairs."""
    shingles = [near_duplicates.labelled_shingles(word_hashes(words))
                for text in texts for words in slices(pa.array([text]))]
    groups = list(range(len(texts)))
    for i, one in enumerate(shingles):
        for j in range(i):
            if groups[i] != groups[j] and near_duplicates.similarity(
                    one, shingles[j]) >= near_duplicates.LEAST_SIMILARITY:
                low, high = sorted((groups[i], groups[j]))
                groups = [low if g == high else g for g in groups]
    return dict(enumerate(groups))


def test_copies_of_a_missing_original_group_like_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 40)  # several blocks
    pick = random.Random(6)
    base = prose(6, 300).split()
    texts = []
    for i in range(300):  # most pairs are just too different
        words = list(base)
        for place in pick.sample(range(300), 5):
            words[place] = f"changed{i}x{place}"
        texts.append(" ".join(words))
    expected = groups_by_all_pairs(texts)
    rows = near_duplicates.group_near_duplicates(as_documents(spark, texts)).collect()
    assert 200 < len(set(expected.values())) < 300
    assert {r.doc_id: r.group_id for r in rows} == expected


def test_short_texts_group_like_all_pairs(spark):
    texts = []
    for count in range(6, 21):
        words = [f"w{count}x{i}" for i in range(count)]
        texts += [" ".join(x) for x in (words, words[:-1], [*words, "more"], [*words[:-1], "other"])]
    rows = near_duplicates.group_near_duplicates(as_documents(spark, texts)).collect()
    assert {r.doc_id: r.group_id for r in rows} == groups_by_all_pairs(texts)


def test_components_reach_the_smallest_node(spark):
    path = [(i, i + 1) for i in range(40)] + [(50, 52), (52, 51), (60, 60)]
    found = {r.node: r.component for r in connected_components(
        spark.createDataFrame(path, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 51: 50, 52: 50}


def made_up_vectors() -> list[list[float | None] | None]:
    """Groups of near copies around random centres, and vectors that can't be compared."""
    make = np.random.default_rng(2)
    centres = make.standard_normal((12, 24))
    rows = [(c + make.standard_normal(24) * spread).tolist() for c in centres
            for spread in (0.0, 0.0, 0.1, 0.3, 0.45, 0.5)]
    return [*rows, None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24,
            [float("inf")] + [1.0] * 23, [1e-30] * 24, [1e30] * 24, [1.0] * 8]


def test_embeddings_link_like_all_pairs(spark):
    rows = made_up_vectors()
    vectors = spark.createDataFrame([*enumerate(rows)], "vec_id long, embedding array<double>")
    usable = {i: np.array(v) for i, v in enumerate(rows)
              if v and None not in v and np.isfinite(v).all() and any(v)}
    unit = {i: (v / abs(v).max()) / np.linalg.norm(v / abs(v).max()) for i, v in usable.items()}
    links = {i: {j for j in unit if i != j and len(unit[i]) == len(unit[j])
                 and unit[i] @ unit[j] >= 0.9} if i in unit else set() for i in range(len(rows))}
    low = {i: i for i in links}
    for _ in rows:
        low = {i: min([low[i], *(low[j] for j in links[i])]) for i in low}
    for tile in (7, 2048):
        found = embedding_links.group_embeddings(vectors, tile=tile).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {
            i: (len(links[i]), low[i]) for i in links}
    assert embedding_links.group_embeddings(vectors.limit(0)).count() == 0


def test_linked_embeddings_store_few_rows_each(spark, monkeypatch):
    make, stored = np.random.default_rng(3), []
    rows = [(i, [1.0] * 8 + (make.standard_normal(8) / 100).tolist()) for i in range(400)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")

    def count(links):
        stored.append(links.count())
        return connected_components(links)

    monkeypatch.setattr(embedding_links, "connected_components", count)
    found = embedding_links.group_embeddings(vectors, tile=5).collect()
    assert {tuple(r)[1:3] for r in found} == {(399, 0)}
    assert stored[0] <= 400 * 16  # not one for each of the 80 tiles


def test_nearest_codes_are_exact(spark, monkeypatch):
    make = np.random.default_rng(6)
    codes = make.integers(-2**63, 2**63 - 1, 400)
    codes[50:90] = codes[7]  # many equal codes
    codes[90:120] = codes[7] ^ (1 << make.integers(0, 62, 30))
    frame = spark.createDataFrame(
        [(i, int(c)) for i, c in enumerate(codes)] + [(None, 1), (900, None)],
        "vec_id long, code long")
    monkeypatch.setattr(code_search, "SHARD_CODES", 150)
    found: dict[int, list] = {}
    for r in code_search.nearest_codes(frame, frame.vec_id % 7 == 0, k=12).orderBy("rank").collect():
        found.setdefault(r.vec_id, []).append((r.distance, r.neighbour_id))
    assert set(found) == {*range(0, 400, 7)}
    for i, near in found.items():
        distance = np.bitwise_count((codes ^ codes[i]).view(np.uint64)).tolist()
        assert near == sorted((d, j) for j, d in enumerate(distance) if j != i)[:12]
    assert code_search.nearest_codes(frame.limit(0), frame.vec_id >= 0).count() == 0


def test_pages_come_back_from_their_archive(spark, tmp_path):
    from pyspark.sql import functions as F

    page = "<p>" + prose(9, 40) + "</p>\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"
    rows = [(5, "http://b.example/x", page), (3, "http://a.example/y?q=1", page), (4, None, None),
            (8, "http://a.example/y?q=1", "short"), (9, "HTTP://A.example/ z\n", "short"),
            (7, "not a url", page), (2, "http://a.example/é", "日本 " * 90)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    time = F.timestamp_seconds(F.lit(1_700_000_000) - F.col("page_id"))
    boundary = web_archive.write_records(pages, str(tmp_path / "warc"), time)
    index = web_archive.merge_captures(
        web_archive.read_captures(spark, str(tmp_path / "warc"), boundary)).collect()
    order = [(r.url_key, r.captured_at, r.page_id) for r in index]
    assert order == sorted(order)
    assert {r.page_id: tuple(r)[3:] for r in index} == {
        i: (len((html or "").encode()), hashlib.sha256((html or "").encode()).hexdigest(),
            "revisit" if i in (5, 7) else "response", 3 if i in (5, 7) else None)
        for i, _, html in rows}
    web_archive.write_records(pages.limit(0), str(tmp_path / "none"), time)
    none = web_archive.read_captures(spark, str(tmp_path / "none"), boundary)
    assert web_archive.merge_captures(none).count() == 0


def test_language_of_texts_never_learned_from(spark, nothing):
    # Made-up languages, each with syllables of its own.
    syllables = {"xa": ["ka", "lo", "mi"], "xb": ["sch", "un", "ter"], "xc": ["пр", "о", "та"]}
    pick = random.Random(1)

    def text(lang):
        return " ".join("".join(pick.choices(syllables[lang], k=3)) for _ in range(30))

    rows = [(i, text(lang), lang) for lang in syllables for i in range(40)]
    model = language_id.train(spark.createDataFrame(
        [*rows, (0, None, "xa"), (0, "ka", None)], "doc_id long, text string, lang string"))
    asked = [text(lang) for lang in syllables] + [None, "", "12 34 !"]
    rows = sorted(language_id.predict(as_documents(spark, asked), model, ["doc_id"]).collect())
    assert [r.lang_pred for r in rows] == ["xa", "xb", "xc", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in rows)
    assert {r.doc_id for r in language_id.keep_known(as_documents(spark, asked), model).collect()} \
        == {0, 1, 2}
    assert language_id.predict(nothing, model, ["doc_id"]).count() == 0
    chances = np.exp2(-model.costs.reshape(-1, model.symbols.max() + 1, 3).astype(float) / 2048)
    assert np.allclose(chances.sum(1), 1, atol=0.02)  # each context's codes are complete


def plain_chances(counts: dict, context: tuple, symbols: list) -> dict:
    """The chance of every symbol after a context, by prediction by partial matching."""
    shorter = plain_chances(counts, context[1:], symbols) if context else dict.fromkeys(
        symbols, 1 / len(symbols))
    seen = counts.get(context)
    if not seen:
        return shorter
    left = sum(shorter[s] for s in symbols if s not in seen)
    total = sum(seen.values()) + (len(seen) if left else 0)
    return {s: seen[s] / total if s in seen else len(seen) / total * shorter[s] / left
            for s in symbols}


def test_code_lengths_equal_a_plain_coder(spark, monkeypatch):
    learned = {"xa": ["Der Fluß", "der fluss, 1", "αβγ αβδ"], "xb": ["là-bas", "la base", "вода"]}
    rows = [(text, lang) for lang, texts in learned.items() for text in texts for _ in range(3)]
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"))
    known = sorted({*"".join(t for texts in learned.values() for t in texts).lower().encode()})
    monkeypatch.setattr(language_id, "_BLOCK_BYTES", 5)  # as a very long text is read
    for text in ("der fluß là", "αγβ вода", "zzz 漢字", "a"):
        raw = text.encode()
        got = language_id.code_lengths(np.frombuffer(raw, np.uint8), model)
        for at, lang in enumerate(model.languages):
            counts: dict = {}
            for own in learned[lang]:  # copies of a text count once
                padded = ["start"] * 3 + [*own.lower().encode()]
                for i in range(3, len(padded)):
                    for order in range(4):
                        context = tuple(padded[i - order:i])
                        counts.setdefault(context, Counter())[padded[i]] += 1
            padded = ["start"] * 3 + [byte if byte in known else "other" for byte in raw]
            bits = sum(-math.log2(plain_chances(
                counts, tuple(padded[i - 3:i]), ["start", "other", *known])[padded[i]])
                for i in range(3, len(padded)))
            assert got[at] == pytest.approx(bits, abs=len(raw) / 2048)


def test_language_ties_copies_and_clashing_columns(spark):
    rows = [("one two three", "xb"), ("one two three", "xa")] + [("vier fünf sechs", "xc")] * 2000
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"))
    asked = spark.createDataFrame(
        [("two", "kept", 1), ("FÜNF", "kept", 2), ("7", "gone", 3), (None, "gone", 4)],
        "text string, _letter string, _text int")
    got = language_id.predict(asked, model, ["_letter", "_text"]).orderBy("_text").collect()
    assert [r.lang_pred for r in got] == ["xa", "xc", "und", "und"]  # a tie: first by name
    kept = language_id.keep_known(asked, model)
    assert kept.columns == asked.columns
    assert sorted(kept.collect()) == [("FÜNF", "kept", 2), ("two", "kept", 1)]
    # Other columns stay out of Python, which can't even hold this one.
    spans = asked.selectExpr("text", "make_interval(_text) AS span")
    assert language_id.keep_known(spans, model).selectExpr("text", "string(span)").count() == 2


def test_quality_of_texts_never_learned_from(spark, nothing):
    # Made-up ratings: grade 0 has a rude word, grade 1 much noise.
    pick = random.Random(4)

    def text(grade):
        words = [pick.choice(WORDS) + pick.choice("aeiou") for _ in range(50)]
        if grade == 0:
            words[pick.randrange(50)] = "grumpf"
        return " ".join(w + "%%%" for w in words) if grade == 1 else " ".join(words)

    known = [text(i % 3) for i in range(300)]
    ratings = spark.createDataFrame(
        [(i, i % 3) for i in range(300)] + [(None, 1), (2, None), (999, 0)], "doc_id long, grade int")
    model = quality.train(as_documents(spark, known), ratings)
    assert (np.diff(model.thresholds) >= 0).all()
    asked = [text(i % 3) for i in range(60)] + [None, ""]
    rows = sorted(quality.rate(as_documents(spark, asked), model, ["doc_id"]).collect())
    right = [r.kept == (r.doc_id % 3 == 2) for r in rows[:60]]
    assert sum(right) >= 57
    kept = quality.keep_good(as_documents(spark, asked), model)
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in rows if r.kept}
    assert quality.rate(nothing, model, ["doc_id"]).count() == 0
    with pytest.raises(ValueError, match="two grades"):
        quality.train(as_documents(spark, known), ratings.where("grade = 1"))


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_ids_equal_those_of_the_whole_text(file):
    from tokenizers import Tokenizer

    library, encoder = Tokenizer.from_file(tokenizer(file)), library_encoder(tokenizer(file))
    library.encode_special_tokens = True
    characters = " \n\t\r\x1c\x85\xa0\0aBéÉİß漢ο1!'s.,_́"
    draw = random.Random(3)
    for _ in range(5000):
        text = "".join(draw.choices(characters, k=draw.randint(0, 12)))
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.text_ids(text), "<u4").tolist() == expected, repr(text)
