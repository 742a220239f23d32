import pathlib
import random
import re
import uuid

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adlens.llm import quality, spotsigs, toxicity, vptree, words
from tests.llm.rows import documents, odd_documents, prose

LABELS = "doc_id long, quality int, toxic int"
# Mild insults that mark the made-up toxic texts of these tests, with invented endings.
INSULTS = ("blockhead", "dunderka", "dundermo", "dunderri", "nitwit")


def labelled(spark):
    """Made-up documents: a third shout, a fifth hold insults."""
    draw, texts, labels = random.Random(4), [], []
    for i in range(900):
        text, bad, toxic = prose(i, draw.randint(20, 120)), i % 3 == 0, i % 5 == 0
        if toxic:
            own = text.split()
            for _ in range(3):
                own.insert(draw.randrange(len(own)), draw.choice(INSULTS))
            text = " ".join(own)
        texts.append(text.upper().replace(" ", "!! ") if bad else text)
        labels.append((i, int(not bad), int(toxic)))
    return documents(spark, texts), spark.createDataFrame(labels + [(5, None, None), (10**6, 1, 1), (None, 0, 1)], LABELS)


@pytest.mark.parametrize("name", ["quality", "toxic"])
def test_held_out_accuracy(spark, name):
    docs, labels = labelled(spark)
    learn = F.col("doc_id") % 4 != 0
    if name == "quality":
        scores = quality.score(docs, quality.fit(docs, labels, "quality", learn))
    else:
        scores = toxicity.score(docs, toxicity.fit(docs, labels, learn=learn))
    held = scores.join(labels, "doc_id").where("doc_id % 4 = 0").collect()
    assert sum((r.score >= 0.5) == bool(r[name]) for r in held) > 0.97 * len(held)


def test_scores_of_odd_rows(spark):
    docs, labels = labelled(spark)
    odd = odd_documents(spark)
    for scores in (
        quality.score(odd, quality.fit(docs, labels, "quality", F.lit(True))),
        toxicity.score(odd, toxicity.fit(docs, labels)),
        quality.score(odd, quality.fit(odd, labels.limit(0), "quality", F.lit(True))),
        toxicity.score(odd, toxicity.fit(odd, labels.limit(0))),
    ):
        rows = scores.collect()
        assert len(rows) == odd.count() and all(0 <= r.score <= 1 for r in rows)
    assert toxicity.keep_clean(odd, toxicity.fit(docs, labels)).columns == odd.columns


def test_grammar_follows_the_clause():
    grammar = toxicity.Grammar({"nitwit": 2.0, "dunder-": 3.0})
    kinds = dict(zip(toxicity.KINDS, grammar.read("What a nitwit. You nitwit! He is not a nitwit. She said dunderri. I will hurt you")))
    assert all(kinds[k] > 0 for k in ("insult open", "insult targeted", "insult negated", "insult reported", "threat targeted"))
    assert not grammar.read("dunder is no word of the list, nor is nitwits").any()
    for text, kind in (("Nitwit, she said", "insult reported"), ("A nitwit is what you are", "insult targeted"), ("Nitwit is not the word", "insult negated"), ("Kill? Hurt them", "threat targeted")):
        found = {k for k, v in zip(toxicity.KINDS, grammar.read(text)) if v}
        assert found == {kind} | ({"threat open"} if "?" in text else set())


@pytest.mark.parametrize(
    ("text", "kind"),
    [
        ("You nitwit, never do that again", "insult targeted"),
        ("You are never a nitwit", "insult negated"),
        ("Not that it matters much to us all you nitwit", "insult targeted"),
        ("You nitwit said it was late", "insult targeted"),
        ("It was late, said you to the nitwit", "insult reported"),
        ('He said "go home" to you nitwit', "insult targeted"),
        ('You heard how he wrote "nitwit" there', "insult reported"),
        ("You nitwit, I never said that", "insult targeted"),
        ("They are killing you", "threat targeted"),
        ("Nobody strangled anyone", "threat open"),
        ("No killing", "threat negated"),
    ],
)
def test_order_of_words_decides_the_kind(text, kind):
    """Made-up sentences whose words would mean something else in another order."""
    found = toxicity.Grammar({"nitwit": 2.0}).read(text)
    assert {k for k, v in zip(toxicity.KINDS, found) if v} == {kind}


def test_long_clauses_take_linear_time():
    grammar = toxicity.Grammar({"nitwit": 2.0})
    assert grammar.read("he said you are a nitwit, " * 100_000)[toxicity.KINDS.index("insult reported")] > 0


def test_word_hashes_follow_the_rule():
    texts = ["A b c  a", None, "", "\x0b x\x1cy \n", "x" * 700_000 + " tail " + "y " * 300_000, "é É", "tail"]
    hashes, at = words.word_hashes(pa.array(texts))
    expected = [[w for w in (t or "").translate({c: " " for c in range(9, 14)}).split(" ") if w] for t in texts]
    assert np.diff(at).tolist() == [len(e) for e in expected]
    known = {}
    for h, w in zip(hashes.tolist(), [w for e in expected for w in e]):
        assert known.setdefault(w, h) == h
    assert len(set(known.values())) == len(known)
    lower, _ = words.word_hashes(pa.array(["AÉ"]), lower=True)
    assert lower[0] == words.word_hashes(pa.array(["aÉ"]))[0][0]
    runs = words.sequence_hashes(hashes[:3], 2)
    assert runs[0] == words.sequence_hashes(np.concatenate([hashes[5:9], hashes[:2]]), 2)[-1]


def plain_signatures(text):
    """Chains of an anchor and the next two content words, by the rule and without hashes."""
    words = re.findall("[^\\W\\d_]+", (text or "").lower())

    def chains(starts):
        content = ((i, [w for w in words[i + 1 :] if w not in spotsigs.ANCHORS][:2]) for i in starts)
        return [(words[i], *after) for i, after in content if len(after) == 2]

    found = chains([i for i, w in enumerate(words) if w in spotsigs.ANCHORS])
    if len(found) < 4 and words:
        found = found + chains(range(len(words))) or [tuple(words)]
    return set(found)


def test_fingerprints_equal_plain_signatures(spark):
    texts = [prose(i % 50, 7 * i % 300) for i in range(90)] + [None, "", "word", "The the of", "12 the", "Brown fox. The; quick (brown) fox?"]
    rows = [(i, t, t and t[: len(t) * 2 // 3] + " the end of it", texts[i - 1], "kept") for i, t in enumerate(texts)]
    # A column of the input may have the name of a new one.
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, cut string, other string, lang string, fingerprint int")
    found = {r.doc_id: r for r in spotsigs.compare(table, "text", ["cut", "other"]).collect()}
    assert len(found) == len(texts) and found[0].lang == "kept"
    for i, text, cut, other, _ in rows:
        own, row = plain_signatures(text), found[i]
        assert len(spotsigs.decoded(row.fingerprint)) == len(own)
        assert row.fingerprint == found[texts.index(text)].fingerprint
        for near, against in ((row.near_cut, plain_signatures(cut)), (row.near_other, plain_signatures(other))):
            assert near == pytest.approx(len(own & against) / len(own | against) if own | against else 1)


def test_size_bound_spares_comparisons(monkeypatch):
    sets = [np.arange(a, a + n, dtype="<u4") for a in (0, 3) for n in (1, 4, 5, 9, 10, 12, 40)]
    for a in sets:
        for b in sets:
            exact = spotsigs.jaccard(a, b)
            assert spotsigs.jaccard(a, b, 0.8) == (exact if exact >= 0.8 else 0)
            assert exact < 0.8 or abs(spotsigs.partition(a) - spotsigs.partition(b)) <= 1
    monkeypatch.setattr(np, "intersect1d", lambda *a, **k: pytest.fail("signatures were compared"))
    assert spotsigs.jaccard(np.arange(7), np.arange(10), 0.8) == 0


def test_fingerprints_of_odd_rows(spark):
    docs = odd_documents(spark)
    found = spotsigs.compare(docs, "text", ["lang"])
    assert found.count() == docs.count() and set(docs.columns) - {"text", "lang"} < set(found.columns)
    assert spotsigs.compare(docs.limit(0)).count() == 0


def test_exact_search_equals_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(700, 3)).round(1) * draw.integers(1, 4, size=(700, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, []), (1002, [0.0, 0.0, 0.0]), (1003, [1.0, None, 2.0]), (1004, [float("nan"), 1.0, 1.0]), (1005, [float("inf"), 1.0, 1.0]), (None, [1.0, 1.0, 1.0]), (5, rows[5][1]), (1006, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = vptree.nearest(table, F.col("vec_id") % 20 == 0, k=6, reach=1.0, shard_rows=150).collect()
    sound = [i for i, v in enumerate(vectors) if v.any()]
    for q in [i for i in sound if i % 20 == 0]:
        best = sorted((-(sum(a * b for a, b in zip(vectors[q], vectors[i]))), i) for i in sound if i != q)
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 7))
        assert np.allclose([r.score for r in own], [-s for s, _ in best[:6]])
    assert vptree.nearest(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_search_holds_few_queries_at_a_time(spark, monkeypatch, scratch_dir):
    plain = vptree.search

    def noted(tree, ids, vectors, queries, *rest):
        # One tree is built for each group of a shard and queries.
        tree.name = getattr(tree, "name", None) or uuid.uuid4().hex
        with open(f"{scratch_dir}/{tree.name}", "a") as file:
            file.write(f"{len(queries)}\n")
        return plain(tree, ids, vectors, queries, *rest)

    monkeypatch.setattr(vptree, "search", noted)
    monkeypatch.setattr(vptree, "QUERY_ROWS", 10)
    monkeypatch.setattr(vptree, "RUN_BLOCKS", 2, raising=False)
    vectors = np.random.default_rng(3).normal(size=(600, 3))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = vptree.nearest(table, F.col("vec_id") % 4 == 0, k=5, reach=1.0, shard_rows=200).collect()
    held = [[int(n) for n in path.read_text().split()] for path in pathlib.Path(scratch_dir).iterdir()]
    assert max(map(len, held)) <= 2 and sum(map(sum, held)) == 3 * 150
    scores = vectors[::4] @ vectors.T
    scores[np.arange(150), np.arange(0, 600, 4)] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :5]
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in found) == [(4 * q, k + 1, best[q, k]) for q in range(150) for k in range(5)]


def test_relaxed_search_finds_most(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(30, 16))
    vectors = centres[draw.integers(0, 30, 3000)] + 0.3 * draw.normal(size=(3000, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = vptree.nearest(table, F.col("vec_id") % 20 == 0).collect()
    scores = vectors[::20] @ vectors.T
    scores[np.arange(150), np.arange(0, 3000, 20)] = -np.inf
    true = np.argsort(-scores, axis=1)[:, :20]
    assert np.mean([r.vec_id in true[r.query_id // 20] for r in found]) >= 0.9 and len(found) == 3000
