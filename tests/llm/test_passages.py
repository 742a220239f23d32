import hashlib
import re

from adlens.llm.passages import COVER, PERIOD, cut_repeats, without_repeats
from tests.llm.rows import documents, odd_documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LAST = float("inf")


def plain_cut(rows):
    """Judge every window of 50 words against all documents with smaller ids."""
    first = {}
    for doc_id, text in rows:
        rank, words = LAST if doc_id is None else doc_id, WORD.findall(text or "")
        for i in range(len(words) - 49):
            key = tuple(words[i : i + 50])
            first[key] = min(first.get(key, LAST), rank)
    out = []
    for doc_id, text in rows:
        rank, words = LAST if doc_id is None else doc_id, WORD.findall(text or "")
        gone = {k for i in range(len(words) - 49) if first[tuple(words[i : i + 50])] < rank for k in range(i, i + 50)}
        out.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=str)


def cut(docs):
    return sorted(((r.document.doc_id, r.n_words, r.n_removed, r.kept_words) for r in cut_repeats(docs).collect()), key=str)


def test_cover_has_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_passages_at_any_place_are_cut(spark):
    shared, edge = prose(50, 80), prose(51, 50)
    texts = [prose(100 + i, i) + " " + (shared if i % 3 else edge) + " " + prose(200 + i, 7 * i % 40) for i in range(40)]
    texts += [edge.rsplit(" ", 1)[0], shared.upper(), shared.replace(" ", "\n"), " ".join(["same"] * 300), " ".join(["same"] * 60)]
    docs = documents(spark, texts)
    assert cut(docs) == plain_cut(list(enumerate(texts)))


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert cut(docs) == plain_cut([(r.doc_id, r.text) for r in docs.collect()])
    assert cut(docs.limit(0)) == []


def test_other_texts_and_columns_stay(spark):
    texts = [prose(1, 70), "some  spaced\ntext", prose(1, 70)]
    docs = documents(spark, texts).selectExpr("*", "'x' as n_removed", "1 as rank")
    kept = without_repeats(docs).orderBy("doc_id").collect()
    assert [r.text for r in kept] == [texts[0], texts[1], ""]
    assert {(r.n_removed, r["rank"]) for r in kept} == {("x", 1)}
    assert hashlib.sha256(kept[0].text.encode()).digest() == hashlib.sha256(texts[0].encode()).digest()
