"""Streaming jobs: files arrive in two waves with a stop in between; the restarted
stream resumes from its checkpoint and ends equal to the batch computation."""

import os

import pytest
from pyspark.sql import functions as F

from adlens.operators import experiments as X
from adlens.plans import dedup
from adlens.sources import LogTables
from adlens.streaming import jobs as ST
from tests.reference import assert_same


def _arrive(df, folder, part_col, keys):
    """Write the rows of each key group as its own file into ``folder``."""
    for k in keys:
        df.where(F.col(part_col) == k).drop(part_col).coalesce(1).write.mode("append").parquet(folder)


def _waves(df, time_col):
    grouped = df.withColumn("_g", F.floor(F.datediff(F.to_date(time_col), F.lit("2026-03-01")) / 3))
    keys = sorted(r[0] for r in grouped.select("_g").distinct().collect() if r[0] is not None)
    half = len(keys) // 2
    return grouped, keys[:half], keys[half:]


@pytest.fixture(scope="module")
def logs(spark, data_root):
    return LogTables(spark, f"{data_root}/sf0.01")


def test_view_dedup_stream_restarts(spark, logs, scratch_dir):
    views = logs.views
    grouped, first, second = _waves(views, "received_at")
    src = os.path.join(scratch_dir, "views")
    table, cp = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "cp")
    _arrive(grouped, src, "_g", first)
    ST.view_dedup_stream(ST.arriving(spark, src, "card_views", max_files_per_trigger=1), table, cp)
    _arrive(grouped, src, "_g", second)
    ST.view_dedup_stream(ST.arriving(spark, src, "card_views", max_files_per_trigger=1), table, cp)
    got = dedup.read_keyed_views(spark, table)
    want = dedup.first_receipts(views).select(*dedup.KEYED_COLUMNS)
    assert_same(got.select("impression_id", "received_at", "copies").collect(),
                want.select("impression_id", "received_at", "copies").collect())


@pytest.mark.parametrize("late_first", [False, True])
def test_daily_impressions_stream_restarts(spark, logs, scratch_dir, late_first):
    views = logs.views
    grouped, first, second = _waves(views, "received_at")
    if late_first:
        # Older views arrive after newer ones and must still count in their day.
        first, second = second, first
    src = os.path.join(scratch_dir, "views")
    result, cp = os.path.join(scratch_dir, "result"), os.path.join(scratch_dir, "cp")
    _arrive(grouped, src, "_g", first)
    ST.daily_impressions_stream(ST.arriving(spark, src, "card_views", max_files_per_trigger=2),
                                logs.stores, logs.exposures, result, cp)
    _arrive(grouped, src, "_g", second)
    ST.daily_impressions_stream(ST.arriving(spark, src, "card_views", max_files_per_trigger=2),
                                logs.stores, logs.exposures, result, cp)
    want = X.daily_impressions(X.exposed_impressions(views, logs.stores, X.distinct_exposures(logs.exposures)))
    assert_same(ST.daily_impressions_result(spark, result).collect(), want.collect())


def test_link_count_streams_restart(spark, logs, scratch_dir):
    funnel, views = logs.funnel, logs.views
    gf, f1, f2 = _waves(funnel, "auction_at")
    gv, v1, v2 = _waves(views, "received_at")
    fsrc, vsrc = os.path.join(scratch_dir, "funnel"), os.path.join(scratch_dir, "views")
    state = os.path.join(scratch_dir, "state")
    _arrive(gf, fsrc, "_g", f1)
    _arrive(gv, vsrc, "_g", v1)
    ST.link_count_streams(ST.arriving(spark, fsrc, "ad_funnel"), ST.arriving(spark, vsrc, "card_views"), state)
    _arrive(gf, fsrc, "_g", f2)
    _arrive(gv, vsrc, "_g", v2)
    ST.link_count_streams(ST.arriving(spark, fsrc, "ad_funnel"), ST.arriving(spark, vsrc, "card_views"), state)
    got = ST.link_counts_result(spark, state).collect()
    seen = {r["impression_id"] for r in views.select("impression_id").collect()}
    want = {}
    for r in funnel.where(F.col("impression_id").isNotNull()).select(
            F.to_date("auction_at").alias("d"), "impression_id").collect():
        shown, linked = want.get(r["d"], (0, 0))
        want[r["d"]] = (shown + 1, linked + (r["impression_id"] in seen))
    expected = [(d, s, n, 100.0 * n / s) for d, (s, n) in want.items()]
    assert_same(got, expected)
