"""Byte-level BPE, ranked search and spelling variants against libraries and brute force."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import pytest
import tiktoken

from shardflow.llm import byte_pairs, ranking, spelling

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def library():
    tokens = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS))
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})


def odd_texts() -> list[str]:
    rng = random.Random(3)
    pieces = ["'", "s", "'ll", "re", " ", "  ", "\n", "\t", " ", "é", "ß", "1", "٣", "½", "!", "漢", "\x00", "\x1c", "the", "\U0001f600", "࢏"]
    return ["".join(rng.choices(pieces, k=rng.randint(0, 30))) for _ in range(3000)] + ["ab" * 30_000, " " * 5000, "<|endoftext|>"]


def test_tokens_equal_the_library(library):
    codec = byte_pairs.codec(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS))
    texts = odd_texts()
    ids = codec.encode(texts)
    assert ids.to_pylist() == [library.encode_ordinary(t) for t in texts]
    assert codec.decode(ids).to_pylist() == [t.encode() for t in texts]


def test_perfect_hash_gives_every_key_its_own_slot():
    import pyarrow as pa

    for size in (0, 1, 2, 1000):
        keys = pa.array([str(i).encode() for i in range(size)], pa.binary())
        found = byte_pairs.PerfectHash(keys)
        assert sorted(found.keys.tolist()) == list(range(size))
        if size:
            assert found.find(keys).tolist() == list(range(size))


def test_encoded_tables_keep_columns_and_decode(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (3, "It's here", None), (3, "It's here", None)], "doc_id long, text string, IDS string")
    rows = byte_pairs.encode_texts(docs)
    assert rows.columns == ["doc_id", "text", "ids"]
    back = {(r["doc_id"], bytes(r["data"])) for r in byte_pairs.decode_ids(rows).collect()}
    assert back == {(1, b""), (2, b""), (3, b"It's here")}
    assert byte_pairs.encode_texts(docs.limit(0)).count() == 0


def test_token_digests(spark, sf0001, library):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = byte_pairs.token_round_trip(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode_ordinary(texts[r["doc_id"]])
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()


def ranked(docs, items, k=10):
    """Score every document for every item."""
    counts = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    counts = [(i, c, c.total()) for i, c in counts if c]
    number, total = len(counts), sum(n for *_, n in counts)
    holding = Counter(t for _, c, _ in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c, n in counts:
            m = 100 - 75 + 75 * n * number // total
            score = 0
            for t in TERM.findall((text or "").translate(LOWER)):
                if t in c:
                    score += math.floor(1000 * math.log((2 * number + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("segment", [50, 2_000_000])
def test_search_equals_scoring_everything(spark, segment):
    rng = random.Random(5)
    words = ["the", "of", "Été", "b2", "zoo", *(f"w{i}" for i in range(60))]
    weights = [30, 20, 5, 5, 5, *([1] * 60)]
    docs = [(i, " ".join(rng.choices(words, weights, k=rng.choice([1, 5, 5, 40, 300])))) for i in range(400)]
    docs += [(1000 + i, "zoo b2, of THE") for i in range(30)] + [(2000, None), (2001, ""), (2002, "?!")]
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(15)] + [(20, "zoo zoo the"), (21, None), (22, "unheard")]
    found = ranking.search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items + items[:1], "item_id long, text string"), segment_postings=segment)
    assert sorted(tuple(r) for r in found.collect()) == ranked(docs, items)


def test_search_in_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert ranking.search(docs.limit(0), items).count() == ranking.search(docs, items.limit(0)).count() == 0
    assert [(r["item_id"], r["doc_id"]) for r in ranking.search(docs, items).collect()] == [("q", 1)]


def near(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def test_spelling_variants_equal_comparing_everything(spark):
    rng = random.Random(7)
    # made-up words with few letters, so that many are near or anagrams of each other
    counts = {"".join(rng.choices("abé", k=rng.randint(1, 7))): rng.randint(1, 40) for _ in range(400)}
    partners = {w: [v for v in counts if near(w, v)] for w in counts}
    form = {}
    for w, found in partners.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= 2 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    expected = sorted((w, form[w] or "", root(w), n, len(partners[w]), counts.get(form[w], 0)) for w, n in counts.items())
    rows = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert sorted((r["word"], r["form"] or "", r["root"], r["n"], r["n_near"], r["form_n"] or 0) for r in rows) == expected


def test_words_of_texts(spark):
    texts = spark.createDataFrame([("Straße, STRASSE ÉTÉ x1y",), (None,), ("",)], "text string")
    runs = texts.selectExpr("text").select(spelling.letter_runs(texts["text"]).alias("r")).collect()
    assert [r["r"] for r in runs] == [["straße", "strasse", "ÉtÉ", "x", "y"], None, []]
    words = spark.createDataFrame([("hello",)] * 3 + [("world",)] * 2 + [("four",)] * 9, "word string")
    assert [tuple(r) for r in spelling.word_counts(words).collect()] == [("hello", 3)]
    assert spelling.group_variants(spelling.word_counts(words.limit(0))).count() == 0
