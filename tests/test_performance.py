"""Auction performance, session and experiment statistics, page audits, sketches and forecasts."""

import datetime as dt
import math
import statistics

import pytest
from pyspark.sql import functions as F

from adlens import reports
from adlens.functions.columns import rounded_mean
from adlens.operators import auctions, audit, forecasts, sessions, significance, sketches
from adlens.operators import experiments as X
from adlens.operators.quantiles import exact_quantiles
from adlens.plans import performance
from adlens.schemas import TABLES
from adlens.sources.sinks import write_days
from adlens.sources.tables import LogTables
from tests.reference import assert_same, duck

CASES = {
    "auction_kpis_daily": auctions.AUCTION_KPIS_DAILY_SQL,
    "auction_replay": auctions.AUCTION_REPLAY_SQL,
    "auction_history_features": auctions.AUCTION_HISTORY_FEATURES_SQL,
    "session_kpis": sessions.SESSION_KPIS_SQL,
    "experiment_significance": significance.EXPERIMENT_SIGNIFICANCE_SQL,
    "blend_rule_audit": audit.BLEND_RULE_AUDIT_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, data_root, folder, name):
    base = f"{data_root}/{folder}"
    assert_same(getattr(reports, name)(spark, base).collect(), duck(base).execute(CASES[name]).fetchall())


def frame(spark, table, rows):
    """Rows made up for a test, with NULL in all columns that they don't name."""
    schema = TABLES[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def at(day, hour=12, second=0):
    return dt.datetime(2026, 3, day, hour, 0, second, tzinfo=dt.timezone.utc)


def test_significance_equals_plain_statistics(spark):
    exposures = [dict(bucket_key=str(c), arm=f"blend_v2_{arm}", first_exposure_at=at(3)) for c, arm in
                 [(1, "control"), (2, "control"), (3, "control"), (4, "treatment"), (5, "treatment"), (6, "control"), (6, "treatment")]]
    exposures += [dict(exposures[0], first_exposure_at=at(5)), dict(bucket_key="7", arm="other", first_exposure_at=at(1))]
    auctions_of = {1: 4, 3: 1, 4: 7, 5: 2, 6: 50, 7: 9}
    funnel = [dict(auction_id=f"{c}-{i}", consumer_id=c, true_bid=1.0, auction_at=at(4)) for c, n in auctions_of.items() for i in range(n)]
    # At the first exposure, before it, and repeated: none of these adds an auction.
    funnel += [dict(funnel[0]), dict(funnel[0], auction_id="x", auction_at=at(3)), dict(funnel[0], auction_id="y", auction_at=at(2))]
    views = [dict(impression_id=f"v{i % 3}", consumer_id=4, store_id=1, is_sponsored=i % 3 == 0, event_at=at(3)) for i in range(6)]
    stores = [dict(store_id=1, store_kind="Retail"), dict(store_id=1, store_kind="Retail"), dict(store_id=1, store_kind="Pet")]
    tables = {"exposures": frame(spark, "arm_exposures", exposures), "views": frame(spark, "card_views", views), "stores": frame(spark, "store_tags", stores)}

    def result(exposed):
        consumers = significance.assigned_consumers(X.distinct_exposures(exposed))
        paid = X.paid_auctions(frame(spark, "ad_funnel", funnel), "2026-03-02", "2026-03-15")
        rows = significance.arm_differences(significance.consumer_metrics(consumers, paid, tables["views"], tables["stores"])).collect()
        return {r.metric: r for r in rows}

    got = result(tables["exposures"])
    control, treatment = [4, 0, 1], [7, 2]
    r = got["requests"]
    error = 1.96 * math.sqrt(statistics.variance(control) / 3 + statistics.variance(treatment) / 2)
    difference = statistics.mean(treatment) - statistics.mean(control)
    assert (r.control_consumers, r.treatment_consumers) == (3, 2)
    assert [r.difference, r.ci_low, r.ci_high] == pytest.approx([difference, difference - error, difference + error])
    assert (got["impressions"].treatment_mean, got["sponsored_impressions"].treatment_mean) == (1.5, 0.5)

    one = result(tables["exposures"].where("bucket_key <> '5'"))["requests"]
    assert one.treatment_mean == 7 and one.difference is not None and one.ci_low is None and one.ci_high is None
    none = result(tables["exposures"].where("arm <> 'blend_v2_treatment'"))["requests"]
    assert (none.treatment_consumers, none.treatment_mean, none.difference) == (0, None, None)


def test_later_rows_change_no_earlier_features(spark, data_root):
    funnel = LogTables(spark, f"{data_root}/sf0.001").funnel
    cut = dt.date(2026, 3, 8)
    past = ["item_shown_rate", "store_shown_rate", "store_auction_revenue"]
    # A new auction on the cut day, made up from the rows of an earlier one.
    more = funnel.where(F.to_date("auction_at") == dt.date(2026, 3, 5)).withColumns({"auction_at": F.lit(at(8)), "auction_id": F.concat(F.lit("new"), "auction_id")})
    before, after = (auctions.auction_history_features(f) for f in (funnel, funnel.unionByName(more)))
    earlier = F.col("day") < cut
    assert_same(before.where(earlier).collect(), after.where(earlier).collect())
    same_day = (F.col("day") == cut) & ~F.col("auction_id").startswith("new")
    columns = ["auction_id", "item_key", *past]
    assert_same(before.where(same_day).select(columns).collect(), after.where(same_day).select(columns).collect())


def test_history_features_are_stored_by_day(spark, data_root, scratch_dir):
    stored = performance.history_features_job(LogTables(spark, f"{data_root}/sf0.001"), f"{scratch_dir}/features")
    plan = stored.where(F.col("day") == dt.date(2026, 3, 8))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan


def test_an_auction_counts_in_each_of_its_placements(spark):
    funnel = frame(spark, "ad_funnel", [dict(auction_id="a", placement=p, auction_at=at(3), item_key=i) for p, i in [("x", "1"), ("x", "2"), ("y", "1"), ("y", "1")]])
    bids = frame(spark, "bid_events", [dict(auction_id="a", bid_status=s) for s in ("won", "LOST", None, "won")])
    got = {r.placement: r for r in auctions.auction_kpis_daily(bids, funnel).collect()}
    assert {p: (r.auctions, r.bids, r.candidates) for p, r in got.items()} == {"x": (1, 3, 2), "y": (1, 3, 1)}
    assert got["x"].win_rate == pytest.approx(1 / 3) and got["x"].revenue_per_auction == 0 and got["x"].shown_quality is None


def test_replay_never_earns_less(spark, data_root):
    for r in reports.auction_replay(spark, f"{data_root}/sf0.01").collect():
        assert r.replayed_revenue >= r.actual_revenue - 1e-9 and (r.agreement is None or 0 <= r.agreement <= 1)


def test_blends_keep_their_rules(spark, data_root):
    rows = {r.slate: r for r in reports.blend_rule_audit(spark, f"{data_root}/sf0.01").collect()}
    assert rows["blended"].long_ad_runs == rows["as_coded"].long_ad_runs == 0
    assert rows["blended"].repeated_items == rows["blended"].lost_organic == rows["served"].lost_organic == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rolling_keys_are_within_five_percent(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    got = {(r.source, r.day): (r.week_keys, r.keys_to_date) for r in reports.rolling_distinct_keys(spark, base).collect()}
    exact = {r[:2]: r[2:] for r in duck(base).execute(sketches.ROLLING_DISTINCT_KEYS_SQL).fetchall()}
    assert got.keys() == exact.keys()
    for key, counts in exact.items():
        assert got[key] == pytest.approx(counts, rel=0.05)


def test_rolling_ranges_count_calendar_days(spark):
    log = spark.createDataFrame([(dt.date(2026, 3, d), k) for d, k in [(1, "a"), (1, ""), (5, "a"), (8, "b"), (8, "b"), (20, "c")]], "day date, id string")
    rows = sketches.rolling_distinct_keys(sketches.daily_key_sketches(log, "log", F.col("day"), "id")).orderBy("day").collect()
    assert [(r.week_keys, r.keys_to_date) for r in rows] == [(2, 2), (2, 2), (2, 3), (1, 4)]


def test_win_forecasts_beat_the_baseline_and_ignore_held_out_results(spark, data_root):
    bids = LogTables(spark, f"{data_root}/sf0.01").bids
    forecast = forecasts.win_rate_model(bids)
    error = forecasts.squared_errors(forecast, {"won": ("won", "win_probability", "baseline")}).first()
    assert error.squared_error < error.baseline_error
    assert forecast.where("win_probability is null or win_probability not between 0 and 1").isEmpty()

    held_out = F.to_date("occurred_at") >= dt.date(2026, 3, 13)
    turned = bids.withColumn("bid_status", F.when(held_out, "WON").otherwise(F.col("bid_status"))).distinct()
    key = ["auction_id", "bid_price", "occurred_at"]
    both = forecast.select(*key, F.col("win_probability").alias("a")).distinct()
    both = both.join(forecasts.win_rate_model(turned).select(*key, F.col("win_probability").alias("b")).distinct(), key)
    assert both.where(F.abs(F.col("a") - F.col("b")) > 1e-6).isEmpty()


def test_win_forecasts_without_learning_days(spark):
    rows = forecasts.win_rate_model(frame(spark, "bid_events", [dict(auction_id="a", occurred_at=at(3), bid_status="won")])).collect()
    assert [(r.won, r.win_probability, r.baseline) for r in rows] == [(True, None, None)]


def test_kpi_forecasts_beat_the_baseline(spark, data_root, scratch_dir):
    requests = LogTables(spark, f"{data_root}/sf0.01").request_lists
    rows = performance.kpi_forecast_job(requests, scratch_dir)
    assert rows.agg(F.min("day")).first()[0] >= dt.date(2026, 3, 13)
    errors = spark.read.option("header", True).option("inferSchema", True).csv(f"{scratch_dir}/errors").collect()
    assert {r.target for r in errors} == {"revenue", "engagement"}
    assert all(r.squared_error < r.baseline_error for r in errors)


@pytest.mark.parametrize("cuts", [3, 100])
def test_exact_quantiles_by_bucket_counts(spark, cuts):
    values = [0.5] * 300 + [i * i / 7 for i in range(400)] + [-1e300, 1e300, 1e-300, float("nan")]
    got = exact_quantiles(spark.createDataFrame([("a", v) for v in values] + [("b", 2.0), ("c", None)], "g string, v double"), "g", "v", (0.0, 0.25, 0.5, 0.999), cuts=cuts).collect()
    ordered = sorted(values, key=lambda v: (math.isnan(v), v))
    expected = [ordered[max(math.ceil(p * len(ordered)), 1) - 1] for p in (0.0, 0.25, 0.5, 0.999)]
    assert repr([tuple(r) for r in got]) == repr([("a", *expected), ("b", 2.0, 2.0, 2.0, 2.0)])


def test_means_are_rounded_once(spark):
    def mean(prices):
        return spark.createDataFrame([(p,) for p in prices], "p string").select(F.col("p").cast("decimal(18,4)").alias("p")).agg(rounded_mean("p", 2)).first()[0]

    # 0.00499996 lies below the half, though not after rounding to 4 places.
    assert mean(["0.0050"] * 2499 + ["0.0049"]) == 0.0
    assert (mean(["0.0050"]), mean(["-0.0050"]), mean(["1.2250", None]), mean([None])) == (0.01, -0.01, 1.23, None)


def test_rewriting_days_touches_no_others(spark, scratch_dir):
    def write(rows, days):
        write_days(spark.createDataFrame(rows, "x int, day date"), f"{scratch_dir}/stage", days)
        return sorted((r.x, r.day.day) for r in spark.read.schema("x int, day date").parquet(f"{scratch_dir}/stage").collect())

    one, two, three = (dt.date(2026, 3, d) for d in (1, 2, 3))
    assert write([], [one]) == []
    assert write([(1, one), (2, two), (3, three)], [one, two, three]) == [(1, 1), (2, 2), (3, 3)]
    assert write([(4, one)], [one, two]) == [(3, 3), (4, 1)]
    assert write([], [three]) == [(4, 1)]
