import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adlens.llm import licenses, queries, resampling, spelling
from adlens.llm.pieces import words_of
from tests.llm.rows import documents, odd_documents, prose

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text):
    return WORDS.findall(lower(text))


def test_words_come_whole_in_any_piece_size():
    text = "Été, l'été 2x Ñu b 東京 " + "long" * 9 + "\x00end"
    for piece in (1, 7, 1 << 20):
        assert [w.decode() for part in words_of(text.encode(), piece) for w in part] == words(text)


# ------------------------------------------------------------ spelling


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(texts, least_count):
    counts = Counter(w for t in texts for w in map(lower, re.findall("[A-Za-zÀ-ÿ]+", t or "")) if len(w) >= 6)
    n = {w: k for w, k in counts.items() if k >= least_count}
    near = {w: [x for x in n if one_edit_apart(w, x)] for w in n}
    forms = {}
    for w in n:
        best = min(((-n[x], x) for x in near[w]), default=None)
        if best and -best[0] >= 5 * n[w]:
            forms[w] = best[1]
    out = set()
    for w in n:
        root = w
        while root in forms:
            root = forms[root]
        out.add((w, forms.get(w), root, n[w], len(near[w]), n.get(forms.get(w))))
    return out


def test_variants_equal_comparison_of_all_words(spark):
    # Made-up words: chains of forms, ties, accents, edits at both ends and in the middle, repeated letters.
    counts = {"garden": 150, "gardens": 30, "gardns": 6, "xgarden": 30, "gadren": 1, "aaaaaa": 40, "aaaaaaa": 8, "aaaaab": 8, "baaaaa": 1, "Ébauche": 12, "ébauche": 60, "ebauche": 2, "letter": 10, "better": 10, "lettter": 2, "short": 90}
    text = " ".join(f"{w}," for w, n in counts.items() for _ in range(n))
    texts = [text, None, "", "GARDEN 東garden", *[prose(i, 300) for i in range(25)], text]
    for least in (1, 5):
        got = {tuple(r) for r in spelling.variants(documents(spark, texts), least_count=least).collect()}
        assert got == plain_variants(texts, least)


def test_variants_of_nothing(spark):
    assert spelling.variants(documents(spark, ["x"]).limit(0)).isEmpty()
    assert spelling.variants(documents(spark, [None, "", "one two"])).isEmpty()


def test_pivots_are_the_cheapest_pair_apart():
    for costs in ([5, 1, 4], [1, 9, 2], [7, 7, 7]):
        for places in ([0, 1, 2], [0, 1, 4], [2, 4, 6], [1, 3, 4]):
            pairs = [(a + b, p, q) for p, a in zip(places, costs) for q, b in zip(places, costs) if q - p >= 2]
            p, q = spelling.pivots(places, costs)
            assert q - p >= 2 and costs[places.index(p)] + costs[places.index(q)] == min(pairs)[0]


# ------------------------------------------------------------ licenses


def scan(template, text):
    return licenses.Scanner({"it": template}).scan(text.encode())[1]


def test_optional_and_replaceable_regions():
    template = "use by [[the firm]] <<2>> is granted"
    assert scan(template, "Use, by the firm: is granted.") == [("it", 0, 5)]
    assert scan(template, "so use by a b is granted") == [("it", 1, 6)]
    assert scan(template, "use by the firm A B is granted") == [("it", 0, 7)]
    assert scan(template, "use by a b c is granted") == []
    assert scan(template, "use by the firm is not granted") == []
    # Two places that share words both count.
    assert scan("a b a", "a b a b a") == [("it", 0, 2), ("it", 2, 4)]
    # A trailing region belongs to the place.
    assert scan("cc by nc [[4.0]]", "CC BY-NC 4.0, CC BY-NC") == [("it", 0, 4), ("it", 5, 7)]


@pytest.mark.parametrize("template", ["", "[[all]]", "<<3>> end", "a [[b"])
def test_templates_need_mandatory_words_and_closed_regions(template):
    with pytest.raises(ValueError):
        licenses.compiled(template)


def test_every_template_accepts_its_own_wording():
    for label, template in {**licenses.MENTIONS, **licenses.NOTICES}.items():
        with_regions = re.sub(r"<<\d+>>", "someone", template).replace("[[", " ").replace("]]", " ")
        assert label in {found for found, _, _ in licenses.Scanner({label: template}).scan(with_regions.encode())[1]}


def test_license_places_equal_a_plain_search(spark):
    texts = ["CC BY, cc-by: CC BY-SA 4.0", "the MIT License. mit license", "mitlicense MIT  LICENSES", None, "", "Licensed under the Apache License, Version 2.0", prose(1, 5000) + " cc by"]
    docs = documents(spark, texts).unionByName(odd_documents(spark)).withColumns({"places": F.lit(1), "score": F.lit("x")})
    found = licenses.find_licenses(docs)
    rows = found.collect()
    assert len(rows) == docs.count()
    for r, doc in zip(rows, docs.collect()):
        line, expected = words(doc.text), []
        for label, phrase in licenses.MENTIONS.items():
            phrase = words(phrase)
            expected += [(i, label) for i in range(len(line)) if line[i : i + len(phrase)] == phrase]
        assert (r.doc_id, r.n_words) == (doc.doc_id, len(line))
        assert sorted((p.first, p.label) for p in r.places if p.kind == "mention") == sorted(expected)
        assert (r.score > 0) == bool(r.places) and 0 <= r.score < 1


def test_license_scan_columns(spark, scratch_dir):
    documents(spark, ["CC BY 4.0 MIT License", None]).write.parquet(f"{scratch_dir}/documents.parquet")
    one, two = queries.license_scans(spark, scratch_dir).orderBy("doc_id").collect()
    assert tuple(one)[:7] == (0, 6, 2, 0, 4, "cc-by,mit", "cc-by,cc-by-4.0,mit")
    assert tuple(two) == (1, 0, 0, None, None, "", "", 0.0)


# ------------------------------------------------------------ resampling


def plain_sample(rows, target, percent, least_words, buckets, longest):
    def features(text):
        line = words(text)
        return [" ".join(line[i : i + n]) for n in range(1, longest + 1) for i in range(len(line) - n + 1)]

    def bucket(feature):
        return zlib.crc32(feature.encode()) % buckets

    s, t = Counter(bucket(f) for _, text in rows for f in features(text)), Counter(bucket(f) for text in target for f in features(text))
    total, total_t = sum(s.values()), sum(t.values())
    gains = [math.floor(1000 * math.log((t[b] + 1) * (total + buckets) / ((s[b] + 1) * (total_t + buckets)))) for b in range(buckets)]
    scored = []
    for doc_id, text in rows:
        found = features(text)
        weight = sum(gains[bucket(f)] for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        scored.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), len(words(text))))
    able = sorted((r for r in scored if r[4] >= least_words), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    drawn = able[: len(able) * percent // 100]
    return [(*r[:4], i + 1) for i, r in enumerate(drawn)], Counter(r[:4] for r in scored)


@pytest.mark.parametrize("longest", [1, 3])
def test_sample_equals_a_full_sort(spark, longest):
    docs = documents(spark, [prose(i % 150, 10 + i % 40) for i in range(400)]).unionByName(odd_documents(spark)).withColumns({"rank": F.lit(0), "first": F.lit("x")})
    target = [prose(3, 200), None, "", prose(11, 50)]
    rows = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), 30, 20, 500, longest).collect()
    drawn, every = plain_sample([(r.doc_id, r.text) for r in docs.collect()], target, 30, 20, 500, longest)
    assert sorted((tuple(r) for r in rows if r.rank), key=lambda r: r[4]) == drawn
    assert Counter(tuple(r)[:4] for r in rows) == every


def test_sample_of_few_documents_and_none(spark):
    docs, target = documents(spark, [prose(1, 30), None, ""]), spark.createDataFrame([], "text string")
    assert [r.rank for r in resampling.resample(docs, target).collect()] == [None] * 3
    assert sorted(r.rank or 0 for r in resampling.resample(docs, target, percent=100).collect()) == [0, 0, 1]
    assert resampling.resample(docs.limit(0), target).isEmpty()


def test_selection_finds_every_place(spark, monkeypatch):
    monkeypatch.setattr(resampling, "RUN_KEYS", 7)
    keys = [((i * 37) % 11 - 5, (i * 53) % 29) for i in range(120)]
    table = spark.createDataFrame(keys, "first long, second long").repartition(5)
    for place in (1, 2, 59, 60, 119, 120):
        assert resampling.key_at(table, place) == sorted(keys)[place - 1]
    with pytest.raises(ValueError):
        resampling.key_at(table, 121)
