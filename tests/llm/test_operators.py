"""Training-text operators against brute force, exact round trips and held-out rows.

All texts, credentials and labels here are made up for the tests.
"""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from shardflow.llm import decontamination, language_model, near_copies, neighbours, passages, pieces, quality, secrets, toxicity, urls

SCHEMA = "doc_id long, text string, score string, extra array<int>"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice("lorem ipsum dolor sit amet elit sed eiusmod tempor magna ut labore").strip() + str(rng.randrange(40)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Rows with nulls, empty and long texts, repeated rows, copies and a column whose name clashes."""
    base, shared = prose(1, 400), prose(2, 70)
    rows = [
        (1, base), (2, base), (3, base.replace("lorem3 ", "changed ", 2)), (4, prose(3, 300)), (5, prose(4, 90) + " " + shared + " " + prose(5, 90)),
        (6, prose(6, 80) + " " + shared + " " + prose(7, 60)), (7, ""), (8, None), (None, base), (9, prose(8, 20000)), (10, "short"), (10, "short"),
    ]
    return spark.createDataFrame([(i, t, "kept", [1]) for i, t in rows], SCHEMA)


def test_codec_equals_library():
    model = pieces.piece_model(None)
    own, library = pieces.PieceCodec(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(1)
    parts = ["a", " ", "  ", "\n", "\t", "▁", "the", "ing", "é", "漢字", "🙂", "\x00", "...", "<s>", "x" * 30, "http://", "0", "AB"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(15)))
        ids = library.encode(text)
        assert own.encode(text).tolist() == ids
        assert own.decode(ids) == library.decode(ids)


def test_encode_and_decode_tables(docs):
    encoded = pieces.encode_texts(docs, decoded="again")
    assert all((r.text or "") == r.again and r.score == "kept" for r in encoded.collect())
    assert all((r.text or "") == r.back for r in pieces.decode_ids(encoded, text="back").collect())


def test_near_copies(docs):
    found = {(r.doc_id, r.class_id) for r in near_copies.with_classes(docs).collect()}
    assert found == {(1, 1), (2, 1), (3, 1), (None, None), *((i, i) for i in range(4, 11))}
    assert near_copies.drop_near_copies(docs).columns == docs.columns


def test_rows_that_share_an_id(spark):
    """Repeated rows leave one; a different text under the same id is judged by itself."""
    one, two, other = prose(41, 80), prose(42, 80), prose(43, 80)
    rows = [(3, one), (3, one), (3, two), (4, one), (5, two), (5, other), (6, other), (7, ""), (7, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(tuple(r) for r in near_copies.drop_near_copies(table).collect())
    assert sorted(t for _, t in kept) == sorted([one, two, other, ""]) and set(kept) <= set(rows)


def test_large_groups_equal_brute_force(spark):
    """Variants of one text that are each near to only a few of the others."""
    rng, base = random.Random(3), [f"w{i}" for i in range(200)]
    texts = []
    for k in range(300):
        texts.append(base[:])
        for place in rng.sample(range(200), 3):
            texts[k][place] = f"x{k}y{place}"
    bags = [{tuple(t[i : i + 5]) for i in range(196)} for t in texts]
    near = [(i, j) for j in range(300) for i in range(j) if len(bags[i] & bags[j]) >= 0.8 * len(bags[i] | bags[j])]
    lowest = list(range(300))
    while any(lowest[i] != lowest[j] for i, j in near):
        for i, j in near:
            lowest[i] = lowest[j] = min(lowest[i], lowest[j])
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_copies.with_classes(table).collect()} == dict(enumerate(lowest))


def test_signatures_estimate_similarity():
    texts = [b"a b c d e " * k + " ".join(f"w{i}" for i in range(n)).encode() for k, n in ((1, 100), (9, 100), (5, 90))]
    owner, hashes, weight, _ = near_copies.bags(texts)
    signed = near_copies.signatures(owner, hashes, weight, len(texts), 4096)
    for i, j in ((0, 1), (0, 2), (1, 2)):
        assert abs((signed[i] == signed[j]).mean() - near_copies.similarities([texts[i]], [texts[j]])[0]) < 0.04


def test_repeated_passages_are_cut_once(docs):
    rows = {r.doc_id: r for r in passages.remove_repeats(docs.where("doc_id is not null")).collect()}
    before = {r.doc_id: r.text for r in docs.collect()}
    assert rows[1].text == before[1] and rows[2].text == "" and rows[2].repeats_of == [1]
    assert rows[5].text == before[5] and rows[6].repeats_of == [5] and len(rows[6].text.split()) < 160
    assert rows[4].text == before[4] and rows[8].text is None and rows[9].text == before[9] and rows[10].score == "kept"


def test_passages_whose_parts_were_seen_apart(spark):
    """Both halves of a passage stand in earlier documents, each too short to count there."""
    rows, whole = [], {}
    for k in range(40):
        one, two = prose(1000 + k, 30), prose(2000 + k, 30)
        for i, middle in enumerate((one, two, one + " " + two, one + " " + two)):
            rows.append((4 * k + i, f"{prose(3000 + 4 * k + i, 40)}\n{middle}\n{prose(5000 + 4 * k + i, 40)}"))
        whole[4 * k + 3] = 4 * k + 2
    found = {r.doc_id: r for r in passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: r.repeats_of for i, r in found.items() if r.removed_bytes} == {i: [source] for i, source in whole.items()}
    assert all(len(found[i].text.split()) == 80 for i in whole)


def test_contamination(spark, docs):
    items = spark.createDataFrame([(7, " ".join(prose(3, 300).upper().split()[20:60])), (8, "short"), (9, None), (None, "!?")], "item_id long, text string")
    rows = {r.doc_id: r for r in decontamination.contamination_report(docs, items).collect()}
    assert (rows[4].n_hit, rows[4]["items"], rows[4].contaminated) == (40, ["7"], True)
    assert rows[10].contaminated and not rows[1].contaminated and rows[8].n_words == 0
    blocks = decontamination.find_contamination(docs, items, 13, 100)
    assert {r.doc_id: len(r.spans) for r in blocks.collect()}[4] == 1
    assert 4 not in {r.doc_id for r in decontamination.remove_contaminated(docs, items).collect()}


def test_secrets_positions():
    text = "é token: 'abcdef123' AKIA" + "A1" * 8 + " " + "0f" * 12 + " password=x"
    assert [(k, text[a:b]) for k, a, b in secrets.find_secrets(text)] == [
        ("assign", "token: 'abcdef123"), ("access", "AKIA" + "A1" * 8), ("hex", "0f" * 12)
    ]
    assert not secrets.checksum_holds("a" * 30, "000000")


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in rng.normal(size=8)]) for i in range(300)]
    vectors += [(300, vectors[0][1]), (301, None), (302, [0.0] * 8), (303, [float("nan")] * 8), (304, vectors[0][1])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    good = {i: np.array(v, dtype=np.float32).astype(float) for i, v in vectors if v and np.isfinite(v).all() and any(v)}
    for query, rows in neighbours.nearest(table.where("vec_id % 100 = 0"), table, 5, 2).toPandas().groupby("query_id"):
        want = sorted((float(np.sqrt(((v - good[query]) ** 2).sum())), i) for i, v in good.items() if i != query)[:5]
        assert rows.sort_values("rank")["vec_id"].tolist() == [i for _, i in want]


def test_repeated_vectors_are_one_neighbour(spark):
    rows = [(0, [1.0, 0.0])] + [(i, [1.0, i / 10]) for i in range(1, 30) for _ in range(12)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    found = neighbours.nearest(table.where("vec_id = 0"), table).orderBy("rank").collect()
    assert [r.vec_id for r in found] == list(range(1, 11))


def test_classifiers_on_made_up_labels(spark):
    rows = [(i, prose(i, 60) if i % 3 else "### ".join(prose(i, 60).split())) for i in range(300)]
    rows = [(i, t + (" vile rotten vile" if i % 5 == 0 else "")) for i, t in rows]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), int(i % 5 == 0)) for i, _ in rows], "doc_id long, quality int, toxic int")
    good = quality.score_quality(table, quality.train_quality(table, labels)).collect()
    assert np.mean([r.predicted == (r.doc_id % 3 > 0) for r in good]) > 0.95
    toxic = toxicity.score_toxicity(table, toxicity.train_toxicity(table, labels)).collect()
    assert np.mean([r.predicted == (r.doc_id % 5 == 0) for r in toxic]) > 0.95
    assert quality.train_quality(table, labels.limit(0)) is None and toxicity.train_toxicity(table, labels.limit(0)) is None


def test_segments_are_maximal():
    assert toxicity.segments([0, 1, 50], [2.0, 2.0, 1.0]) == [(pytest.approx(4.0), 0, 1), (pytest.approx(1.0), 50, 50)]


def test_word_baseline(spark, docs):
    rows = [r for r in language_model.score_texts(docs).collect()]
    assert len(rows) == docs.count()
    counts = Counter(r.n_tokens for r in rows)
    assert counts[1] == 2 and all(r.n_known <= r.n_tokens and r.score < 0 and r.base_score < 0 for r in rows)


def test_url_rules(spark):
    rows = [(1, None), (2, "HTTP://A.Example.COM/en/x?q"), (3, "x://www.example.com/en/"), (4, "x://a.net/es/1"), (5, "x://com")]
    table = spark.createDataFrame([(*r, "<p>free spins</p>") for r in rows], "page_id long, url string, html string")
    found = {r.page_id: (r.host, r.rule, r.verdict) for r in urls.judge_urls(table).collect()}
    assert found[2] == ("a.example.com", "example.com/en/", "block") and found[3][2] == "allow" and found[4][1] == "net/es/"
    assert found[1] == ("", None, "allow") and found[5] == ("com", None, "allow")


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert near_copies.with_classes(none).count() == passages.remove_repeats(none).count() == 0
    assert pieces.encode_texts(none).count() == secrets.scan_secrets(none).count() == language_model.score_texts(none).count() == 0


def test_language_model_prefers_what_it_learnt(spark):
    strange = next(i for i in range(100, 200) if zlib.crc32(str(i).encode()) % 5 == 1)  # held out, so its words stay unknown
    table = spark.createDataFrame([(i, prose(i, 80)) for i in range(60)] + [(strange, "zq xv " * 40)], "doc_id long, text string")
    rows = {r.doc_id: r.score / r.n_tokens for r in language_model.score_texts(table).collect()}
    assert rows.pop(strange) < min(rows.values())


def test_language_model_learns_from_every_document(spark):
    vocabulary = language_model.piece_model(None)
    model = language_model.sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    words = {i: model.id_to_piece(i)[1:] for i in range(3000, 12000) if model.id_to_piece(i)[0] == "\u2581"}
    words = {i: w for i, w in words.items() if w.isascii() and w.islower()}
    words = dict(list(words.items())[:2500])  # made up: every text has a word of its own
    table = spark.createDataFrame([(i, f"{w} and") for i, w in words.items()], "doc_id long, text string")
    counts = language_model.word_counts(table)
    found = language_model.train_model(table, counts, len(words), 3 * len(words), vocabulary).weights[0]
    assert len(words) > 2000 and (found != language_model.first_weights(len(found))[0])[list(words)].any(1).all()


def test_many_separate_passages_are_found_in_linear_time():
    places = [30 * i for i in range(200_000)]
    found = toxicity.segments(places, [1.0] * len(places))
    assert [(a, b) for _, a, b in found] == [(p, p) for p in places]


def test_codec_with_a_small_memory_gives_the_same_ids(spark, docs):
    usual = {tuple(r) for r in pieces.encode_texts(docs).selectExpr("doc_id", "hash(ids)").collect()}
    assert {tuple(r) for r in pieces.encode_texts(docs, task_memo=10).selectExpr("doc_id", "hash(ids)").collect()} == usual
