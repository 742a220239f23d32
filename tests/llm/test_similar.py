import random
import time

from adlens.llm.components import components
from adlens.llm.keys import rows_sharing_keys
from adlens.llm.similar import keep_one, similar_documents
from adlens.llm.tables import saved
from tests.llm.rows import documents, odd_documents, prose

LAST = (1 << 63) - 1


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def plain_components(rows, each, percent):
    """Compare all pairs of documents."""
    sets = []
    for doc_id, text in rows:
        words = [w for w in lowered(text or "").translate({c: " " for c in range(9, 14)}).split(" ") if w]
        sets.append({tuple(words[i : i + each]) for i in range(max(len(words) - each + 1, 1))} if words else set())
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= percent * len(sets[i] | sets[j]) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    ids = [LAST if doc_id is None else doc_id for doc_id, _ in rows]
    smallest = [min(x for x, own in zip(ids, label) if own == mine) for mine in label]
    return sorted(((doc_id, len(s), None if m == LAST else m) for (doc_id, _), s, m in zip(rows, sets, smallest)), key=str)


def found(docs, each, percent):
    return sorted(((r.doc_id, r.n_shingles, r.component_id) for r in similar_documents(docs, each, percent).collect()), key=str)


def near_copies(seed, base, count, most):
    """Copies of a text with a few words replaced."""
    draw, words = random.Random(seed), base.split()
    for _ in range(count):
        copy = list(words)
        for _ in range(draw.randint(0, most)):
            copy[draw.randrange(len(copy))] = "new" + str(draw.randrange(10**6))
        yield " ".join(copy)


def test_components_match_all_pairs(spark):
    line = " all of these words are in a great many of the documents here"
    texts = [prose(i, 5 + i) + line for i in range(40)]
    texts += near_copies(1, prose(500, 120), 40, 6)
    texts += near_copies(2, prose(501, 30), 15, 2)
    texts += [prose(502, 60)[: 300 - 3 * i] for i in range(15)]  # each alike to its neighbours alone
    texts += ["one two three", "One two THREE", "one two", "", None, "one two three four", "one two three four five"]
    random.Random(3).shuffle(texts)
    docs = documents(spark, texts)
    for each, percent in ((4, 85), (5, 80)):
        assert found(docs, each, percent) == plain_components(list(enumerate(texts)), each, percent)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert found(docs, 4, 85) == plain_components([(r.doc_id, r.text) for r in docs.collect()], 4, 85)
    assert found(docs.limit(0), 4, 85) == []


def test_keep_one_of_each_component(spark):
    docs = odd_documents(spark).selectExpr("*", "1 as component_id")
    kept = keep_one(docs).collect()
    assert kept[0].component_id == 1
    texts = [r.text for r in kept]
    assert sum(t is not None and t.startswith(docs.first().text[:40]) for t in texts) == 1
    assert sum(not (t or "").strip() for t in texts) == 4


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5)], "a long, b long")
    labels = {r.node: r.component for r in components(links).collect()}
    assert labels == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_key_filter_keeps_shared_keys_and_drops_most_others(spark):
    rows = spark.range(20000).selectExpr("cast(id as string) as k", "id as n").unionByName(
        spark.createDataFrame([(None, 1)], "k string, n long"))
    keys = rows.where("n % 100 = 0 or k is null")
    kept = {r["k"] for r in rows_sharing_keys(rows, keys, "k").collect()}
    assert {str(n) for n in range(0, 20000, 100)} <= kept and None not in kept and len(kept) < 250
    crowded = rows_sharing_keys(rows, keys, "k", slots=64).count()
    assert crowded >= 200


def test_shuffle_files_go_once_a_step_is_stored(spark):
    def shuffled():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in files.mkString("\n").split("\n") if "/shuffle_" in name}

    before = shuffled()
    stored = saved(spark.range(50_000).selectExpr("id % 20011 as k").groupBy("k").count(), "counts")
    until = time.time() + 10
    while shuffled() - before and time.time() < until:
        time.sleep(0.1)
    assert not shuffled() - before
    assert stored.count() == 20011
