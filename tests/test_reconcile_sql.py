"""Reconciliation reports against DuckDB statements of the same results."""

import pytest

from adlens import reports
from adlens.operators import reconcile as R
from tests.reference import assert_same, duck

CASES = {
    "missing_auctions": R.MISSING_AUCTIONS_SQL,
    "bid_status_summary": R.BID_STATUS_SUMMARY_SQL,
    "priced_bid_summary": R.PRICED_BID_SUMMARY_SQL,
    "placement_summary": R.PLACEMENT_SUMMARY_SQL,
    "bid_fanout": R.BID_FANOUT_SQL,
    "bid_view_proximity": R.BID_VIEW_PROXIMITY_SQL,
    "impression_link_check": R.IMPRESSION_LINK_CHECK_SQL,
    "auction_trace": R.AUCTION_TRACE_SQL,
    "chain_latency": R.CHAIN_LATENCY_SQL,
    "timestamp_skew": R.TIMESTAMP_SKEW_SQL,
    "bid_ratio": R.BID_RATIO_SQL,
    "key_presence": R.KEY_PRESENCE_SQL,
    "link_counts": R.LINK_COUNTS_SQL,
    "link_rates": R.LINK_RATES_SQL,
    "distinct_auctions_by_source": R.DISTINCT_AUCTIONS_BY_SOURCE_SQL,
    "daily_reconciliation": R.DAILY_RECONCILIATION_SQL,
    "source_freshness": R.SOURCE_FRESHNESS_SQL,
    "auction_coverage": R.AUCTION_COVERAGE_SQL,
    "missing_auction_report": R.MISSING_AUCTION_REPORT_SQL,
    "store_link_rates": R.STORE_LINK_RATES_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, data_root, folder, name):
    base = f"{data_root}/{folder}"
    got = getattr(reports, name)(spark, base).collect()
    want = duck(base).execute(CASES[name]).fetchall()
    assert_same(got, want)
