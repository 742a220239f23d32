"""Files that jobs write beside their result: CSV reports, stored metrics and histograms, summaries."""

import glob
import os

from adlens import reports
from adlens.config import BlendSettings
from adlens.operators import experiments as X
from adlens.operators import reconcile as R
from adlens.plans import experiments as XP
from adlens.plans import reconcile as RP
from adlens.plans import slates as SP
from adlens.sources import LogTables
from tests.reference import assert_same

START, END, DAY = "2026-03-02", "2026-03-15", "2026-03-09"


def _csv_lines(folder):
    parts = sorted(glob.glob(os.path.join(folder, "part-*.csv")))
    assert len(parts) == 1
    with open(parts[0]) as fh:
        return [line.rstrip("\n") for line in fh]


def test_request_readout_csv(spark, sf001, scratch_dir):
    t = LogTables(spark, sf001)
    path = os.path.join(scratch_dir, "requests_csv")
    daily = XP.experiment_request_readout(t, START, END, path).collect()
    lines = _csv_lines(path)
    assert lines[0] == "arm,day,requests"
    rows = [line.split(",") for line in lines[1:]]
    assert len(rows) == len(daily)
    assert [(r[1], r[0]) for r in rows] == sorted((r[1], r[0]) for r in rows)


def test_impression_readout_csv(spark, sf001, scratch_dir):
    t = LogTables(spark, sf001)
    path = os.path.join(scratch_dir, "impressions_csv")
    summary = XP.experiment_impression_readout(t, path).collect()
    assert {r["metric"] for r in summary} == {
        "impressions_pct_change", "sponsored_impressions_pct_change", "sponsored_share_point_change"}
    lines = _csv_lines(path)
    assert lines[0] == "arm,event_date,impressions,sponsored_impressions"
    daily = X.daily_impressions(XP.exposed_card_views(t)).count()
    assert len(lines) - 1 == daily


def test_blend_evaluation_outputs(spark, sf001, scratch_dir):
    t = LogTables(spark, sf001)
    out = os.path.join(scratch_dir, "blend")
    summary = SP.blend_evaluation(t.request_lists, out, BlendSettings()).collect()
    assert len(summary) == 6
    stored = spark.read.parquet(os.path.join(out, "slate_metrics"))
    assert stored.count() == t.request_lists.count()
    hist = spark.read.parquet(os.path.join(out, "slot_histogram")).collect()
    assert_same(hist, reports.slot_histogram_report(spark, sf001).collect())
    approx = {r["metric"]: r for r in summary}
    exact = {r["metric"]: r for r in reports.metric_summary_exact(spark, sf001).collect()}
    for name, row in exact.items():
        assert approx[name]["non_null"] == row["non_null"]


def test_missing_auction_report_side_outputs(spark, sf001, scratch_dir):
    t = LogTables(spark, sf001)
    out = os.path.join(scratch_dir, "missing")
    report = RP.missing_auction_report_job(t, DAY, out).collect()
    assert sum(r["bids"] for r in report) == R.missing_auctions(t.bids, t.funnel, DAY).count()
    assert_same(spark.read.parquet(os.path.join(out, "bid_status_summary")).collect(),
                R.bid_status_summary(t.bids, DAY).collect())
    assert_same(spark.read.parquet(os.path.join(out, "placement_summary")).collect(),
                R.placement_summary(t.funnel, DAY).collect())
