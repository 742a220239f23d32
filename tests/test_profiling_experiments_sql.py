"""Profiling and experiment reports against DuckDB statements of the same results."""

import pytest

from adlens import reports
from adlens.operators import experiments as X
from adlens.operators import profiling as P
from tests.reference import assert_same, duck

CASES = {
    "scored_candidates": P.SCORED_CANDIDATES_SQL,
    "view_overview": P.VIEW_OVERVIEW_SQL,
    "day_row_counts": P.DAY_ROW_COUNTS_SQL,
    "bid_key_cardinality": P.BID_KEY_CARDINALITY_SQL,
    "funnel_key_cardinality": P.FUNNEL_KEY_CARDINALITY_SQL,
    "recent_volume": P.RECENT_VOLUME_SQL,
    "partition_coverage": P.PARTITION_COVERAGE_SQL,
    "latest_bids": P.LATEST_BIDS_SQL,
    "latest_funnel_rows": P.LATEST_FUNNEL_ROWS_SQL,
    "latest_ad_views": P.LATEST_AD_VIEWS_SQL,
    "paid_auctions": X.PAID_AUCTIONS_SQL,
    "distinct_exposures": X.DISTINCT_EXPOSURES_SQL,
    "arm_sizes": X.ARM_SIZES_SQL,
    "exposed_auctions": X.EXPOSED_AUCTIONS_SQL,
    "experiment_request_readout": X.EXPERIMENT_REQUEST_READOUT_SQL,
    "request_totals": X.REQUEST_TOTALS_SQL,
    "exposed_impressions": X.EXPOSED_IMPRESSIONS_SQL,
    "daily_impressions": X.DAILY_IMPRESSIONS_SQL,
    "impression_totals": X.IMPRESSION_TOTALS_SQL,
    "arm_roles": X.ARM_ROLES_SQL,
    "arm_pivot": X.ARM_PIVOT_SQL,
    "daily_lift": X.DAILY_LIFT_SQL,
    "mean_daily_lift": X.MEAN_DAILY_LIFT_SQL,
    "experiment_impression_readout": X.EXPERIMENT_IMPRESSION_READOUT_SQL,
    "store_kind_impressions": X.STORE_KIND_IMPRESSIONS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, data_root, folder, name):
    base = f"{data_root}/{folder}"
    got = getattr(reports, name)(spark, base).collect()
    want = duck(base).execute(CASES[name]).fetchall()
    assert_same(got, want)
