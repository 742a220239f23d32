"""Writers and jobs: partition round trips, backfill restart, ingest checks, keyed merge."""

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from adlens.operators import assembly as A
from adlens.plans import dedup, ingest
from adlens.plans import requests as RQ
from adlens.sources import LogTables, read_stage, write_days
from adlens.sources.tables import SchemaMismatch
from tests.reference import assert_same


def _days(df):
    return sorted(r["day"] for r in df.select("day").distinct().collect())


def test_rewriting_one_day_leaves_other_days(spark, scratch_dir):
    target = os.path.join(scratch_dir, "stage")
    d1, d2 = dt.date(2026, 3, 3), dt.date(2026, 3, 4)
    df = spark.createDataFrame([(d1, "a"), (d1, "b"), (d2, "c")], "day date, v string")
    write_days(df, target, [d1, d2])
    write_days(spark.createDataFrame([(d1, "z")], "day date, v string"), target, [d1])
    got = read_stage(spark, target, ["day", "v"]).collect()
    assert sorted((r["day"], r["v"]) for r in got) == [(d1, "z"), (d2, "c")]
    # A listed day without new rows ends up empty.
    write_days(spark.createDataFrame([], "day date, v string"), target, [d1])
    got = read_stage(spark, target, ["day", "v"]).collect()
    assert [(r["day"], r["v"]) for r in got] == [(d2, "c")]


def test_backfill_equals_daily_runs_and_resumes(spark, sf001, scratch_dir):
    t = LogTables(spark, sf001)
    start, mid, end = dt.date(2026, 3, 7), dt.date(2026, 3, 8), dt.date(2026, 3, 10)
    singles = None
    for n in range((end - start).days + 1):
        day = start + dt.timedelta(days=n)
        one = RQ.page_requests_job(t, day, os.path.join(scratch_dir, f"single-{n}"))
        singles = one if singles is None else singles.unionByName(one)
    target = os.path.join(scratch_dir, "backfill")
    # A first run that stopped after the first days...
    RQ.backfill_requests(t, start, mid, target, days_per_job=1)
    assert RQ.finished_days(t, target) == {start, mid}
    # ...is completed by a restart over the whole range.
    resumed = RQ.backfill_requests(t, start, end, target, resume=True, days_per_job=2)
    assert_same(resumed.collect(), singles.collect())
    keys = resumed.groupBy("day", "ad_request_id").count().where("count > 1").count()
    assert keys == 0
    # A full rerun replaces the range's days and nothing else.
    rerun = RQ.backfill_requests(t, mid, end, target, resume=False)
    assert_same(read_stage(spark, target, A.REQUEST_COLUMNS).collect(), singles.collect())
    assert _days(rerun) == [d for d in _days(singles) if d >= mid]


def test_ingest_rejects_missing_or_retyped_columns(spark, sf001, scratch_dir):
    raw = spark.read.parquet(f"{sf001}/bid_events.parquet")
    missing = os.path.join(scratch_dir, "missing")
    raw.drop("occurred_at").write.parquet(missing)
    with pytest.raises(SchemaMismatch):
        ingest.bid_event_ingest(spark, missing, os.path.join(scratch_dir, "out1"))
    retyped = os.path.join(scratch_dir, "retyped")
    raw.withColumn("occurred_at", F.col("auction_id")).write.parquet(retyped)
    with pytest.raises(SchemaMismatch):
        ingest.bid_event_ingest(spark, retyped, os.path.join(scratch_dir, "out2"))


def test_bid_ingest_normalizes_decimals_and_replaces_one_date(spark, sf001, scratch_dir):
    src = os.path.join(scratch_dir, "bids")
    raw = spark.read.parquet(f"{sf001}/bid_events.parquet")
    # Upper-case names and a scale-0 decimal store id, as a warehouse export writes them.
    raw.select(*[F.col(c).alias(c.upper()) for c in raw.columns]).withColumn(
        "STORE_ID", F.col("STORE_ID").cast("decimal(20,0)")).write.parquet(src)
    target = os.path.join(scratch_dir, "bids_out")
    out = ingest.bid_event_ingest(spark, src, target)
    assert dict(out.dtypes)["bid_price"] == "double" and dict(out.dtypes)["store_id"] == "bigint"
    assert out.count() == raw.count()
    one_day = dt.date(2026, 3, 9)
    small = raw.where(F.col("partition_date") == F.lit(one_day)).limit(3)
    small_src = os.path.join(scratch_dir, "bids_small")
    small.write.parquet(small_src)
    again = ingest.bid_event_ingest(spark, small_src, target)
    per_day = {r["partition_date"]: r["count"] for r in again.groupBy("partition_date").count().collect()}
    before = {r["partition_date"]: r["count"] for r in raw.groupBy("partition_date").count().collect()}
    assert per_day[one_day] == 3
    assert all(per_day[d] == n for d, n in before.items() if d != one_day)


def _brute_first_receipts(rows):
    best = {}
    for r in rows:
        k = r["impression_id"]
        if k is None:
            continue
        key = (r["received_at"], r["event_at"], r["store_id"], r["item_key"], r["card_position"], r["is_sponsored"])
        if k not in best:
            best[k] = [key, 0]
        best[k][1] += 1
        if (key[0],) < (best[k][0][0],):
            best[k][0] = key
    return best


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_keyed_merge_any_batch_order_and_idempotent(spark, data_root, scratch_dir, folder):
    views = spark.read.parquet(f"{data_root}/{folder}/card_views.parquet")
    rows = views.collect()
    brute = _brute_first_receipts(rows)
    # Batches of four receipt days each, merged forwards and backwards.
    group = F.floor(F.datediff(F.to_date("received_at"), F.lit("2026-03-01")) / 4)
    keys = sorted(r[0] for r in views.select(group).distinct().collect())
    batches = [views.where(group == k) for k in keys]
    for order, name in ((batches, "forward"), (list(reversed(batches)), "backward")):
        table = os.path.join(scratch_dir, name)
        for i, b in enumerate(order):
            dedup.merge_views(b, table, i)
        dedup.merge_views(order[0], table, 0)
        got = dedup.read_keyed_views(spark, table).collect()
        assert len(got) == len(brute)
        for r in got:
            key, copies = brute[r["impression_id"]]
            assert r["received_at"] == key[0] and r["copies"] == copies


VIEW_SCHEMA = (
    "impression_id string, received_at timestamp, event_at timestamp, store_id long, item_key string, "
    "card_position int, is_sponsored boolean"
)


def _view(name, day, hour=0):
    """A made-up card view of an impression."""
    return (name, dt.datetime(2026, 3, day, hour), dt.datetime(2026, 3, day), 1, "item", 1, False)


def test_keyed_merge_reads_only_what_a_batch_touches(spark, scratch_dir):
    table = os.path.join(scratch_dir, "indexed")
    first = spark.createDataFrame([_view(f"view {i}", 1 + i % 9) for i in range(900)], VIEW_SCHEMA)
    dedup.merge_views(first, table, 0)
    # A late copy of a view of day 3, and a new view.
    late = spark.createDataFrame([_view("view 2", 20), _view("new", 21)], VIEW_SCHEMA)
    touched = {r.part for r in dedup._index_entries(late).collect()}
    # Files made unreadable on purpose for this test: any read of them fails.
    kept = {}
    for file in Path(table).rglob("*.parquet"):
        folder = file.parent.name
        other_day = folder.startswith("first_day=") and folder != "first_day=2026-03-03" and "_staging" not in str(file)
        other_part = folder.startswith("part=") and int(folder[5:]) not in touched
        if other_day or other_part:
            for path in (file, file.with_name(f".{file.name}.crc")):
                if path.exists():
                    kept[path] = path.read_bytes()
                    path.write_bytes(b"unreadable")
    assert len(kept) > 60
    dedup.merge_views(late, table, 1)
    for path, body in kept.items():
        path.write_bytes(body)
    rows = {r.impression_id: r for r in dedup.read_keyed_views(spark, table).collect()}
    assert len(rows) == 901 and rows["view 2"].copies == 2 and rows["view 2"].received_at.day == 3


def test_keyed_table_without_an_index_gets_one(spark, scratch_dir):
    table = os.path.join(scratch_dir, "unindexed")
    old = dedup.first_receipts(spark.createDataFrame([_view("a", 2), _view("b", 5)], VIEW_SCHEMA))
    old.withColumn("first_day", F.to_date("received_at")).write.partitionBy("first_day").parquet(table)
    dedup.merge_views(spark.createDataFrame([_view("a", 9), _view("b", 1)], VIEW_SCHEMA), table, 0)
    dedup.merge_views(spark.createDataFrame([], VIEW_SCHEMA), table, 1)
    rows = sorted((r.impression_id, r.received_at.day, r.copies) for r in dedup.read_keyed_views(spark, table).collect())
    assert rows == [("a", 2, 2), ("b", 1, 2)]
