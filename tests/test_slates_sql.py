"""Slate reports against DuckDB statements of the same results."""

import pytest

from adlens import reports
from adlens.operators import blending as B
from adlens.operators import evaluation as V
from adlens.plans import slates as SP
from tests.reference import assert_same, duck

CASES = {
    "parse_request_lists_report": B.PARSED_REQUESTS_SQL,
    "fixed_slate_report": B.FIXED_SLATE_SQL,
    "cross_list_duplicates": V.CROSS_LIST_DUPLICATES_SQL,
    "served_page_metrics": SP.SERVED_PAGE_METRICS_SQL,
    "blended_slate_report": B.BLENDED_SLATE_SQL,
    "blended_slate_as_coded": B.BLENDED_SLATE_AS_CODED_SQL,
    "slate_metrics_report": V.SLATE_METRICS_SQL,
    "metric_summary_exact": V.METRIC_SUMMARY_EXACT_SQL,
    "slot_histogram_report": V.SLOT_HISTOGRAM_SQL,
    "daily_blend_metrics": V.DAILY_BLEND_METRICS_SQL,
    "blend_parameter_sweep": V.BLEND_PARAMETER_SWEEP_SQL,
    "blend_alpha_calibration": V.BLEND_ALPHA_CALIBRATION_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, data_root, folder, name):
    base = f"{data_root}/{folder}"
    got = getattr(reports, name)(spark, base).collect()
    want = duck(base).execute(CASES[name]).fetchall()
    assert_same(got, want)
