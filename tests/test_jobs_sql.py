"""Ingest, partition scan, keyed de-duplication, stream results and schema inventory
against DuckDB statements of the same results."""

import pytest

from adlens import reports
from adlens.operators import assembly as A
from adlens.operators import experiments as X
from adlens.operators import profiling as P
from adlens.plans import dedup, ingest
from adlens.streaming import jobs as ST
from tests.reference import assert_same, duck

CASES = {
    "bid_event_ingest": ingest.BID_EVENT_INGEST_SQL,
    "card_view_ingest": ingest.CARD_VIEW_INGEST_SQL,
    "funnel_ingest": ingest.FUNNEL_INGEST_SQL,
    "ranker_log_partition_scan": A.RANKER_LOG_PARTITION_SCAN_SQL,
    "card_view_dedup_merge": dedup.KEYED_CARD_VIEWS_SQL,
    "streaming_view_dedup": dedup.KEYED_CARD_VIEWS_SQL,
    "streaming_link_counts": ST.LINK_COUNTS_BY_DAY_SQL,
    "streaming_daily_impressions": X.DAILY_IMPRESSIONS_SQL,
    "column_inventory": P.COLUMN_INVENTORY_SQL,
}


OPEN_FIELDS = {"card_view_dedup_merge", "streaming_view_dedup"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, data_root, folder, name):
    base = f"{data_root}/{folder}"
    got = getattr(reports, name)(spark, base).collect()
    want = duck(base).execute(CASES[name]).fetchall()
    if name in OPEN_FIELDS:
        # Rows tied on the earliest receipt may differ in the carried fields;
        # which of them is kept is left open, so compare the key, receipt and count.
        got, want = [tuple(r)[:3] for r in got], [tuple(r)[:3] for r in want]
    assert_same(got, want)
