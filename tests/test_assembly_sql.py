"""Request assembly reports against DuckDB statements of the same results."""

import pytest

from adlens import reports
from adlens.operators import assembly as A
from tests.reference import assert_same, duck

CASES = {
    "ad_view_extract": A.AD_VIEW_EXTRACT_SQL,
    "organic_view_extract": A.ORGANIC_VIEW_EXTRACT_SQL,
    "ad_candidate_extract": A.AD_CANDIDATE_EXTRACT_SQL,
    "model_score_extract": A.MODEL_SCORE_EXTRACT_SQL,
    "ad_candidates_with_views": A.AD_CANDIDATES_WITH_VIEWS_SQL,
    "scored_organic_views": A.SCORED_ORGANIC_VIEWS_SQL,
    "ad_lists_daily": A.AD_LISTS_DAILY_SQL,
    "organic_lists_daily": A.ORGANIC_LISTS_DAILY_SQL,
    "page_requests_daily": A.PAGE_REQUESTS_DAILY_SQL,
    "page_requests_backfill": A.PAGE_REQUESTS_BACKFILL_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, data_root, folder, name):
    base = f"{data_root}/{folder}"
    got = getattr(reports, name)(spark, base).collect()
    want = duck(base).execute(CASES[name]).fetchall()
    assert_same(got, want)
