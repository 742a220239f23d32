import hashlib
import re
import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from adlens.llm.mixing import mix_documents, mixed_texts
from adlens.llm.sharding import assign_shards
from adlens.llm.warc import read_archive, write_archive
from tests.llm.rows import documents, odd_documents, prose


def test_archive_round_trip(spark, scratch_dir):
    long = "<p>" + "é" * 800 + "</p>"
    rows = [(1, "http://a.example/x y\n", long), (2, "http://b.example/", long), (2, "http://b.example/", long), (9, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", ""), (None, "u", long), (None, None, None)]
    write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch_dir}/archive")
    records = read_archive(spark, f"{scratch_dir}/archive").collect()
    assert len(records) == len(rows)
    by_type = Counter((r.page_id, r.record_type, r.refers_to) for r in records)
    assert by_type == Counter({(1, "revisit", 9): 1, (2, "revisit", 9): 2, (None, "revisit", 9): 1, (9, "response", None): 1, **{(i, "response", None): 1 for i in (3, 4, 5, 6, None)}})
    for r in records:
        payload = {1: long, 2: long, 9: long, 3: "short", 4: "short"}.get(r.page_id, long if r.page_id is None and r.payload_bytes else "").encode()
        assert (r.payload, r.payload_bytes, r.payload_digest) == (payload, len(payload), hashlib.sha1(payload).hexdigest())
        # Read the record as any WARC reader would.
        head, rest = bytes(r.record).split(b"\r\n\r\n", 1)
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        block = rest[: int(fields["Content-Length"])]
        assert head.startswith(b"WARC/1.1\r\n") and rest[len(block) :] == b"\r\n\r\n"
        http, _, body = block.partition(b"\r\n\r\n")
        assert http.startswith(b"HTTP/1.1 200 OK") and body == (payload if r.record_type == "response" else b"")
    ids = {re.search(rb"WARC-Record-ID: <(.*?)>", bytes(r.record))[1] for r in records if r.record_type == "response"}
    assert {re.search(rb"WARC-Refers-To: <(.*?)>", bytes(r.record))[1] for r in records if r.record_type == "revisit"} <= ids


def test_sizes_and_digests_come_from_rebuilt_records(spark, scratch_dir):
    write_archive(spark.createDataFrame([(1, "u", "short")], "page_id long, url string, html string"), f"{scratch_dir}/archive")
    sums = read_archive(spark, f"{scratch_dir}/archive").select("payload_bytes", "payload_digest")
    assert tuple(sums.first()) == (5, hashlib.sha1(b"short").hexdigest())
    # What stands before the join in the plan works on its result.
    after_join = sums._jdf.queryExecution().optimizedPlan().toString().split("Join")[0]
    assert "sha1(" in after_join and "concat(cast(header" in after_join


def test_empty_archive(spark, scratch_dir):
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch_dir}/empty")
    assert read_archive(spark, f"{scratch_dir}/empty").count() == 0


def test_shards_are_even_and_gapless(spark):
    copies = [prose(7, 60)] * 400
    docs = documents(spark, [prose(i, 5 + i % 90) for i in range(1600)] + copies)
    rows = assign_shards(docs, shards=8).collect()
    assert len(rows) == 2000
    sizes, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in rows:
        raw = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32) == (len(raw) + 16, zlib.crc32(raw))
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        homes[texts[r.doc_id]].add(r.shard)
    assert set(sizes) == set(range(8))
    assert max(sizes.values()) < 1.05 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(homes[copies[0]]) <= 4


def test_copies_share_a_shard(spark):
    # Twelve texts whose copies fill about a third of a shard each, and one that exceeds a shard.
    copies = [prose(5000 + i, 50) for i in range(12) for _ in range(80)] + [prose(7, 60)] * 400
    docs = documents(spark, [prose(i, 5 + i % 90) for i in range(900)] + [prose(9000 + i // 3, 40) for i in range(300)] + copies)
    for per_shard in (2, 64):
        sizes, homes = Counter(), defaultdict(set)
        texts = {r.doc_id: r.text for r in docs.collect()}
        for r in assign_shards(docs, shards=8, per_shard=per_shard).collect():
            sizes[r.shard] += r.size
            homes[texts[r.doc_id]].add(r.shard)
        assert [len(h) for t, h in homes.items() if len(h) > 1 and t != copies[-1]] == []
        assert per_shard == 2 or max(sizes.values()) < 1.05 * min(sizes.values())


def test_shards_of_odd_rows(spark):
    docs = odd_documents(spark)
    rows = assign_shards(docs, shards=3).collect()
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in docs.collect())
    assert len({(r.shard, r.slot) for r in rows}) == len(rows)
    assert assign_shards(docs.limit(0)).count() == 0


def plain_targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Fill the sources by weight, again and again, until nothing is left over."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    target, left, open_ = dict.fromkeys(sizes, 0.0), share * sum(sizes.values()), set(sizes)
    while left > 1e-9 and open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if target[s] + unit * weight[s] >= most * sizes[s]}
        for s in full or open_:
            more = most * sizes[s] - target[s] if full else unit * weight[s]
            target[s] += more
            left -= more
        open_ -= full if full else open_
    return target


def test_mix_meets_its_targets(spark):
    sources = ("a", "b", None, "B", "é", "c", "")
    docs = documents(spark, [prose(i, 3 + 17 * i % 300) for i in range(300)] + [None, ""], sources)
    mix, spans = mix_documents(docs)
    rows = mix.collect()
    source = {r.doc_id: r.source for r in docs.collect()}
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        sizes[source[r.doc_id]] += r["size"]
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        assert r.taken <= 2 * r["size"]
    want = plain_targets(sizes)
    for s in sources:
        assert abs(target[s] - want[s]) < 1e-6 * want[s] + 1e-6
        assert abs(taken[s] - want[s]) <= 1
    again, _ = mix_documents(docs.repartition(5))
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, rows), key=str)
    assert spans.agg({"words": "sum"}).first()[0] == sum(taken.values())


def test_mixed_texts_hold_the_words_taken(spark):
    docs = documents(spark, [prose(i, 40 + 31 * i % 400) for i in range(60)]).selectExpr("*", "1 as words", "2 as first")
    texts = {r.doc_id: r.text for r in docs.collect()}
    taken = {r.doc_id: r.taken for r in mix_documents(docs)[0].collect()}
    found = Counter()
    for r in mixed_texts(docs).collect():
        found[r.doc_id] += len(r.text.split())
        assert (r.words, r.first) == (1, 2)
        assert set(r.text.split()) <= set(texts[r.doc_id].split())
    assert found == Counter({k: v for k, v in taken.items() if v})


def test_mix_of_odd_rows(spark):
    docs = odd_documents(spark)
    rows = mix_documents(docs)[0].collect()
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in docs.collect())
    assert all(r.taken <= 2 * r["size"] for r in rows)
    assert mixed_texts(docs).count() > 0
    assert mix_documents(docs.limit(0))[0].count() == 0


def test_mix_carries_columns_of_any_name(spark):
    docs = documents(spark, [prose(i, 40) for i in range(12)])
    names = ["copy", "row_key", "pass", "first", "_key", "_words", "document"]
    more = docs.select("*", *[F.col("doc_id").alias(n) for n in names])
    rows = mixed_texts(more).collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((r.doc_id, r.text) for r in mixed_texts(docs).collect())
    assert rows and all(r[n] == r.doc_id for r in rows for n in names)
