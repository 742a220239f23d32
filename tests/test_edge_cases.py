"""Small hand-built rows for boundary cases, and physical-plan checks."""

import contextlib
import datetime as dt
import decimal
import io

from pyspark.sql import functions as F

from adlens import reports, schemas
from adlens.config import BlendSettings
from adlens.functions.columns import json_int
from adlens.operators import experiments as X
from adlens.operators import reconcile as R
from adlens.operators.assembly import ad_candidates_with_views, ad_lists, ad_view_extract, keep_unique_context
from adlens.operators.blending import blend_column, parse_request_lists
from adlens.sources.tables import LogTables

UTC = dt.timezone.utc
DAY = dt.date(2026, 3, 9)


def ts(h, m, s, us=0, day=DAY):
    return dt.datetime(day.year, day.month, day.day, h, m, s, us, tzinfo=UTC)


def frame(spark, table, rows):
    return spark.createDataFrame([dict(r) for r in rows], schemas.TABLES[table])


def view(**kw):
    base = dict(impression_id="i", consumer_id=1, session_id="s", store_id=7, l1_category_id="c1",
                l2_category_id=None, item_key="k", card_position=1, is_sponsored=True, feature="category",
                currency="USD", collection_type=None, properties=None, received_at=ts(10, 0, 0),
                event_at=ts(10, 0, 0), event_date=DAY)
    base.update(kw)
    return base


def test_null_sponsored_flag_in_no_extract(spark):
    df = frame(spark, "card_views", [view(is_sponsored=None), view(impression_id="j")])
    got = ad_view_extract(df, DAY).collect()
    assert [r["impression_id"] for r in got] == ["j"]
    assert got[0]["l2_category_id"] == "null" and got[0]["view_minute"] == "2026-03-09 10:00"


def test_candidate_with_its_view_and_unshown_ordering(spark):
    # One shown candidate (quality 0.011, true bid 81, seen 5 s after the auction in slot 3).
    views = frame(spark, "card_views", [view(impression_id="imp", card_position=3, received_at=ts(1, 46, 38))])
    cands = spark.createDataFrame(
        [("r", "imp", 0.011, 1.0, 81.0, "x", 1, DAY), ("r", None, 0.5, 9.0, 1.0, "y", None, DAY),
         ("r", None, 0.5, 2.0, 1.0, "z", None, DAY)],
        "ad_request_id string, impression_id string, quality_score double, expected_value double, "
        "true_bid double, item_key string, ad_rank int, auction_day date")
    joined = ad_candidates_with_views(cands, ad_view_extract(views, DAY))
    lists = ad_lists(joined).collect()
    assert len(lists) == 1
    ads = lists[0]["ads"]
    assert [(a["item_key"], a["position"]) for a in ads] == [("x", 3), ("y", 99999), ("z", 99999)]
    assert lists[0]["view_minute"] == "2026-03-09 01:46"


def test_unique_context_drops_repeats_and_real_nulls(spark):
    rows = [(DAY, "a", "s", "m", "1", "c", "d"), (DAY, "b", "s", "m", "1", "c", "d"),
            (DAY, "c", None, "m", "1", "c", "d"), (DAY, "e", "s2", "m", "1", "c", "null")]
    df = spark.createDataFrame(rows, "day date, id string, session_id string, view_minute string, "
                                     "store_id string, l1_category_id string, l2_category_id string")
    assert [r["id"] for r in keep_unique_context(df).collect()] == ["e"]


def test_exposure_boundaries(spark):
    # An auction and a card view exactly at the first exposure.
    at = ts(12, 0, 0)
    auctions = spark.createDataFrame([("a1", "12", at, DAY)],
                                     "auction_id string, consumer_id string, auction_at timestamp, auction_day date")
    exposures = frame(spark, "arm_exposures", [dict(bucket_key="12", arm="blend_v2_control", first_exposure_at=at)])
    assert X.exposed_auctions(auctions, exposures).count() == 0
    views = frame(spark, "card_views", [view(consumer_id=12, event_at=at)])
    stores = frame(spark, "store_tags", [dict(store_id=7, store_kind="Retail")])
    assert X.exposed_impressions(views, stores, X.distinct_exposures(exposures)).count() == 1


def test_bucket_keys_read_as_numbers(spark):
    at = ts(1, 0, 0)
    rows = [dict(bucket_key=k, arm="a", first_exposure_at=at) for k in ("12", "12", "x", " 12.0", "12.6")]
    got = sorted((r["consumer_id"] is None, r["consumer_id"]) for r in
                 X.distinct_exposures(frame(spark, "arm_exposures", rows)).collect())
    assert [c for _, c in got] == [12, 13, None]


def test_lift_with_zero_control_and_mean(spark):
    daily = spark.createDataFrame(
        [("blend_v2_control", DAY, 10), ("blend_v2_treatment", DAY, 20),
         ("blend_v2_control", DAY + dt.timedelta(1), 100), ("blend_v2_treatment", DAY + dt.timedelta(1), 100),
         ("blend_v2_treatment", DAY + dt.timedelta(2), 5)],
        "arm string, day date, requests bigint")
    no_impressions = spark.createDataFrame([], "arm string, event_date date, impressions bigint, "
                                               "sponsored_impressions bigint")
    lift = X.daily_lift(daily, no_impressions)
    ratios = {r["day"]: r["requests_ratio"] for r in lift.collect()}
    assert ratios == {DAY: 2.0, DAY + dt.timedelta(1): 1.0, DAY + dt.timedelta(2): None}
    assert X.mean_daily_lift(lift).first()["mean_requests_ratio"] == 1.5


def test_equal_totals_read_lower(spark):
    totals = spark.createDataFrame(
        [("blend_v2_control", 10, 5, 1, 50.0, 10.0, 5.0), ("blend_v2_treatment", 10, 5, 1, 50.0, 10.0, 5.0)],
        "arm string, impressions bigint, sponsored_impressions bigint, days bigint, sponsored_share_pct double, "
        "impressions_per_day double, sponsored_per_day double")
    rows = X.lift_summary(totals).collect()
    assert len(rows) == 3 and all(r["value"] == 0 and r["direction"] == "Lower in Treatment" for r in rows)
    assert X.lift_summary(totals.where("arm = 'blend_v2_control'")).count() == 0


def test_sponsored_product_counts(spark):
    exposed = spark.createDataFrame(
        [("a", DAY, True, None), ("a", DAY, True, "standard"), ("a", DAY, True, "sponsored_brand")],
        "arm string, event_date date, is_sponsored boolean, collection_type string")
    row = X.daily_impressions(exposed).first()
    assert (row["impressions"], row["sponsored_impressions"]) == (3, 2)


def test_band_join_edges_and_plan(spark):
    bids = frame(spark, "bid_events", [dict(auction_id="b", store_id=7, bid_price=None, bid_status="WON",
                                            elimination_reason=None, occurred_at=ts(10, 0, 0), partition_date=DAY)])
    views = frame(spark, "card_views", [view(impression_id=f"g{g}", received_at=ts(10, 0, 0) + dt.timedelta(seconds=g))
                                        for g in (-60, 60, 61)])
    out = R.bid_view_proximity(bids, views, DAY)
    assert sorted(r["gap_seconds"] for r in out.collect()) == [-60, 60]
    plan = _formatted_plan(out)
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_skew_rounds_to_whole_seconds(spark):
    bids = frame(spark, "bid_events", [dict(auction_id="a", store_id=1, bid_price=None, bid_status=None,
                                            elimination_reason=None, occurred_at=ts(0, 0, 0, 900000),
                                            partition_date=DAY)])
    funnel = frame(spark, "ad_funnel", [dict(auction_id="a", ad_request_id="r", impression_id=None, consumer_id=None,
                                             store_id=1, item_key="k", quality_score=None, expected_value=None,
                                             true_bid=1.0, pricing_metadata=None, placement="sp_search",
                                             auction_at=ts(0, 0, 1, 100000))])
    assert R.timestamp_skew(bids, funnel, DAY).first()["skew_seconds"] == 1


def test_pair_counts(spark):
    bids = frame(spark, "bid_events", [dict(auction_id="a", store_id=1, bid_price=None, bid_status=None,
                                            elimination_reason=None, occurred_at=ts(1, 0, 0), partition_date=DAY)] * 2)
    funnel = frame(spark, "ad_funnel", [dict(auction_id="a", ad_request_id="r", impression_id=None, consumer_id=None,
                                             store_id=1, item_key="k", quality_score=None, expected_value=None,
                                             true_bid=1.0, pricing_metadata=None, placement="sp_search",
                                             auction_at=ts(1, 0, 0))] * 3)
    views = frame(spark, "card_views", [view()])
    rates = {r["metric"]: (r["count"], r["percent"]) for r in R.link_rates(bids, funnel, views, DAY).collect()}
    assert rates["bid_funnel_pairs"] == (6, 300.0)


def test_json_lists_keep_keys_and_reject_bad_arrays(spark):
    # Made-up stored request rows: one with a key holding a blank, one with a cut-off array.
    rows = [("r1", DAY, "k", "s", "1", "c", "null", "[1]", "[0.5]", "[1.0]", '["a b"]', "[2]", "[0.1]", '["n"]'),
            ("r2", DAY, "k", "s", "1", "c", "null", "[1,", "[0.5]", "[1.0]", '["a"]', "[]", "[]", "[]")]
    df = spark.createDataFrame(rows, schemas.REQUEST_LISTS)
    got = {r["ad_request_id"]: r for r in parse_request_lists(df).collect()}
    assert got["r1"]["ads"][0]["item_key"] == "a b"
    assert got["r2"]["ads"] is None and got["r2"]["organic"] == []


def test_blend_plan_has_no_python(spark, sf001):
    t = LogTables(spark, sf001)
    df = parse_request_lists(t.request_lists).select(blend_column(settings=BlendSettings()).alias("s"))
    plan = _formatted_plan(df)
    assert "Python" not in plan and "ArrowEval" not in plan


def _formatted_plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_day_filters_reach_the_scan(spark, sf001):
    t = LogTables(spark, sf001)
    plan = _formatted_plan(R.missing_auctions(t.bids, t.funnel, DAY))
    assert "GreaterThanOrEqual(occurred_at" in plan and "LessThan(occurred_at" in plan


def test_funnel_columns_are_pruned(spark, sf001):
    t = LogTables(spark, sf001)
    plan = _formatted_plan(R.placement_summary(t.funnel, DAY))
    assert "ReadSchema: struct<auction_id:string,placement:string,auction_at:timestamp>" in plan


def test_approx_auction_count_close_to_exact(spark, sf001):
    got = reports.approx_auction_count(spark, sf001).first()["approx_auctions"]
    exact = reports.paid_auctions(spark, sf001).select("auction_id").where("auction_id IS NOT NULL").distinct().count()
    assert abs(got - exact) <= 0.05 * exact


def test_json_counts_only_as_one_whole_value(spark):
    # Deliberately damaged JSON texts, made up for this test.
    rows = [('{"adRank":3}', 3), ('{"adRank":3} xx', None), ('{"adRank":3}} xx', None), ('{"adRank":3},{}', None),
            ("{'adRank':3}", None), ('{"adRank":3', None), ('{"adRank":2.5}', None), ("{}", None), (None, None), ('{"adRank":"7"}', None), ('{"adRank":-7 }', -7)]
    df = spark.createDataFrame(rows, "text string, expected int")
    assert all(r["got"] == r["expected"] for r in df.withColumn("got", json_int("text", "adRank")).collect())


def test_list_columns_accept_only_arrays_of_their_type(spark):
    # Deliberately damaged JSON texts, made up for this test.
    def parsed(keys, positions, scores):
        row = dict(ad_request_id="r", day=DAY, ad_item_keys=keys, ad_positions=positions, ad_quality_scores=scores,
                   ad_expected_values=scores, organic_item_keys="[]", organic_positions="[]", organic_pctrs="[]")
        got = parse_request_lists(frame(spark, "request_lists", [row])).first()
        assert got["organic"] == []
        return got["ads"] and [tuple(a)[:3] for a in got["ads"]]

    assert parsed('["a", null]', "[1,\n2]", "[0.5, 1]") == [("a", 1, 0.5), (None, 2, 1.0)]
    assert parsed("[1]", "[1]", "[0.5]") is None
    assert parsed('["a"]', '["1"]', "[0.5]") is None
    assert parsed('["a"]', "[1]", '["NaN"]') is None
    assert parsed('["a"]', "[1] x", "[0.5]") is None
    assert parsed("['a']", "[1]", "[0.5]") is None


def test_mean_price_keeps_every_decimal(spark):
    prices = ["0.01", "0.01", "0.02"]
    bids = frame(spark, "bid_events", [dict(auction_id="a", bid_status="won", bid_price=decimal.Decimal(p), store_id=1,
                                            occurred_at=ts(1, 0, 0)) for p in prices])
    assert R.priced_bid_summary(bids, DAY).first()["avg_price"] == 0.04 / 3
    assert R.missing_auction_report(bids.withColumn("elimination_reason", F.lit("x"))).first()["avg_price"] == 0.04 / 3


def test_runtime_filter_spares_history(spark, data_root):
    """With the settings that the README names, views of other days are dropped before the shuffle."""
    funnel, views, bids = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("ad_funnel", "card_views", "bid_events"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "10GB",
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    }
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        for report in (R.impression_link_check(funnel, views, DAY), R.link_counts(bids, funnel, views, DAY)):
            assert "might_contain" in report._jdf.queryExecution().optimizedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
