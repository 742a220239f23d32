"""Ready-to-run reports over a folder of raw logs.

Every function takes ``(spark, base)``, where ``base`` holds one Parquet
dataset per log (``bid_events.parquet``, ``ad_funnel.parquet``, ...), and
returns a DataFrame.  Parameters take the defaults below: the report day,
the experiment date range and the as-of date.  Jobs that must store their
output write under a fresh folder inside the cluster's shared checkpoint
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

from adlens.config import BLEND_ARMS, TOP_K, BlendSettings
from adlens.operators import assembly as A
from adlens.operators import auctions as AU
from adlens.operators import evaluation as V
from adlens.operators import experiments as X
from adlens.operators import metrics as M
from adlens.operators import profiling as P
from adlens.operators import reconcile as R
from adlens.operators import sessions as SE
from adlens.operators import significance as SG
from adlens.operators.audit import blend_rule_audit as audit_blends
from adlens.operators.blending import blended_slate, fixed_slate, parse_request_lists
from adlens.plans import dedup, ingest
from adlens.plans import experiments as XP
from adlens.plans import performance as PF
from adlens.plans import reconcile as RP
from adlens.plans import requests as RQ
from adlens.plans import slates as SP
from adlens.sources.session import shared_dir
from adlens.sources.tables import LogTables, read_source, spread
from adlens.streaming import jobs as ST

# Default report parameters.
DAY = dt.date(2026, 3, 9)
START, END = dt.date(2026, 3, 2), dt.date(2026, 3, 15)
AS_OF = dt.date(2026, 3, 15)


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, inside the shared checkpoint folder."""
    return f"{shared_dir(spark)}/adlens-runs/{name}-{uuid.uuid4().hex[:12]}"


def _t(spark, base) -> LogTables:
    return LogTables(spark, base)


# ----------------------------------------------------------- request assembly

def ad_view_extract(spark, base):
    """Sponsored category USD card views of the report day with their text page context."""
    return A.ad_view_extract(_t(spark, base).views, DAY)


def organic_view_extract(spark, base):
    """Organic category USD card views of the report day with context, item key and ranking id."""
    return A.organic_view_extract(_t(spark, base).views, DAY)


def ad_candidate_extract(spark, base):
    """The report day's scored ad candidates on category placements, with the ad rank."""
    return A.ad_candidate_extract(_t(spark, base).funnel, DAY)


def model_score_extract(spark, base):
    """The report day's category-page scores of the two organic click models."""
    return A.model_score_extract(_t(spark, base).predictions, DAY).drop("score_date")


def ad_candidates_with_views(spark, base):
    """Every ad candidate of the report day with its same-day sponsored view, if any."""
    t = _t(spark, base)
    return A.ad_candidates_with_views(A.ad_candidate_extract(t.funnel, DAY), A.ad_view_extract(t.views, DAY))


def scored_organic_views(spark, base):
    """Organic views of the report day joined to their click-model scores."""
    t = _t(spark, base)
    return A.scored_organic_views(
        A.organic_view_extract(t.views, DAY), A.model_score_extract(t.predictions, DAY)).drop("view_date")


def ad_lists_daily(spark, base):
    """Build and store the report day's unique-context ad lists."""
    return RQ.ad_lists_job(_t(spark, base), DAY, run_dir(spark, "ad_lists"))


def organic_lists_daily(spark, base):
    """Build and store the report day's unique-context organic lists."""
    return RQ.organic_lists_job(_t(spark, base), DAY, run_dir(spark, "organic_lists"))


def page_requests_daily(spark, base):
    """Build and store the report day's matched page requests from raw logs."""
    return RQ.page_requests_job(_t(spark, base), DAY, run_dir(spark, "page_requests"))


# The default two-week range is small enough to build in one job.
BACKFILL_DAYS_PER_JOB = 14


def page_requests_backfill(spark, base):
    """Build and store matched page requests for every day of the default range."""
    return RQ.backfill_requests(_t(spark, base), START, END, run_dir(spark, "page_requests"),
                                days_per_job=BACKFILL_DAYS_PER_JOB)


def served_page_metrics(spark, base):
    """Ad load and discounted revenue and engagement of served pages over the range."""
    return SP.served_page_metrics(_t(spark, base), START, END, run_dir(spark, "page_requests"),
                                  days_per_job=BACKFILL_DAYS_PER_JOB)


# ----------------------------------------------------------- slates and blending

def _parsed(spark, base):
    return parse_request_lists(spread(_t(spark, base).request_lists, "ad_request_id"))


def parse_request_lists_report(spark, base):
    """Typed ad and organic lists of the stored requests."""
    return _parsed(spark, base)


def fixed_slate_report(spark, base):
    """Each stored request's page as served, ordered by card position."""
    return fixed_slate(_parsed(spark, base))


def blended_slate_report(spark, base):
    """Each stored request merged by utility under the documented rules."""
    return blended_slate(_parsed(spark, base), BlendSettings(mode="as_documented"))


def blended_slate_as_coded(spark, base):
    """Each stored request merged the way the legacy merge routine behaves."""
    return blended_slate(_parsed(spark, base), BlendSettings(mode="as_coded"))


def slate_metrics_report(spark, base):
    """Per request: ad load and discounted engagement and revenue of both slates."""
    return V.request_slate_metrics(_parsed(spark, base))


def metric_summary_exact(spark, base):
    """Six-row summary of the slate metrics with exact quartiles."""
    return M.metric_summary(V.request_slate_metrics(_parsed(spark, base)), exact=True)


def metric_summary_approx(spark, base):
    """Six-row summary of the slate metrics with approximate quartiles."""
    return M.metric_summary(V.request_slate_metrics(_parsed(spark, base)), exact=False)


def slot_histogram_report(spark, base):
    """Requests with an ad at each of the first k slots, served and blended."""
    slates = V.with_slates(_parsed(spark, base), BlendSettings())
    return M.slot_histogram(slates, {"fixed": "fixed_slate", "blended": "blended_slate"}, TOP_K)


def blend_evaluation(spark, base):
    """Whole blend evaluation job with stored metrics and slot histograms."""
    return SP.blend_evaluation(spread(_t(spark, base).request_lists, "ad_request_id"), run_dir(spark, "blend_evaluation"))


def blend_rule_audit(spark, base):
    """How often served pages and both blends break the page rules."""
    return audit_blends(_parsed(spark, base))


def cross_list_duplicates(spark, base):
    """Per stored request: items in both lists and repeated ad keys."""
    return V.cross_list_duplicates(_parsed(spark, base))


def daily_blend_metrics(spark, base):
    """Per request day: mean served and blended slate metrics."""
    return V.daily_blend_metrics(V.request_slate_metrics(_parsed(spark, base), keep=("ad_request_id", "day")))


def blend_parameter_sweep(spark, base):
    """Blended metrics for a grid of utility weights."""
    return V.blend_parameter_sweep(_parsed(spark, base))


def blend_alpha_calibration(spark, base):
    """Smallest ad weight whose blended ad load reaches the served ad load."""
    return V.blend_alpha_calibration(_parsed(spark, base))


# ----------------------------------------------------------- experiments

def paid_auctions(spark, base):
    """Paid ad candidates of the range with the consumer id as text."""
    return X.paid_auctions(_t(spark, base).funnel, START, END)


def distinct_exposures(spark, base):
    """Distinct exposure records with numeric consumer ids."""
    return X.distinct_exposures(_t(spark, base).exposures)


def arm_sizes(spark, base):
    """Distinct exposure records per arm."""
    return X.arm_sizes(X.distinct_exposures(_t(spark, base).exposures))


def exposed_auctions(spark, base):
    """Paid auctions after first exposure to a blending-experiment arm."""
    return XP.exposed_auction_pairs(_t(spark, base), START, END)


def experiment_request_readout(spark, base):
    """Distinct exposed auctions per arm and day, exported as CSV."""
    return XP.experiment_request_readout(_t(spark, base), START, END, run_dir(spark, "request_readout_csv"))


def request_totals(spark, base):
    """Per arm: exposed auctions over the range, days and auctions per day."""
    return X.request_totals(XP.exposed_auction_pairs(_t(spark, base), START, END))


def approx_auction_count(spark, base):
    """Approximate distinct paid auctions of the range."""
    return X.approx_auction_count(X.paid_auctions(_t(spark, base).funnel, START, END))


def exposed_impressions(spark, base):
    """Retail-store card views at or after the viewer's first exposure."""
    return XP.exposed_card_views(_t(spark, base))


def daily_impressions(spark, base):
    """Per arm and day: exposed views and sponsored-product views."""
    return X.daily_impressions(XP.exposed_card_views(_t(spark, base)))


def impression_totals(spark, base):
    """Per arm: impression totals, sponsored share and per-day means."""
    return X.impression_totals(X.daily_impressions(XP.exposed_card_views(_t(spark, base))))


def arm_roles(spark, base):
    """Control and treatment arms resolved from arm names."""
    return X.arm_roles(_t(spark, base).exposures.select("arm").distinct())


def arm_pivot(spark, base):
    """Daily exposed requests with one column per blending arm."""
    daily = X.daily_requests(XP.exposed_auction_pairs(_t(spark, base), START, END))
    return X.pivot_arms(daily, "requests", BLEND_ARMS)


def daily_lift(spark, base):
    """Per day: treatment over control ratios and percent changes."""
    t = _t(spark, base)
    return X.daily_lift(X.daily_requests(XP.exposed_auction_pairs(t, START, END)),
                        X.daily_impressions(XP.exposed_card_views(t)))


def mean_daily_lift(spark, base):
    """Mean of the daily treatment over control ratios."""
    return X.mean_daily_lift(daily_lift(spark, base))


def store_kind_impressions(spark, base):
    """Per arm and store kind: exposed card views and sponsored-product views."""
    t = _t(spark, base)
    return X.store_kind_impressions(t.views, t.stores, X.distinct_exposures(t.exposures))


def experiment_impression_readout(spark, base):
    """Treatment-versus-control change in impressions and sponsored share."""
    return XP.experiment_impression_readout(_t(spark, base), run_dir(spark, "impression_readout_csv"))


def experiment_significance(spark, base):
    """Difference between the arms per consumer, with a 95 % interval, for three metrics."""
    t = _t(spark, base)
    consumers = SG.assigned_consumers(X.distinct_exposures(t.exposures))
    metrics = SG.consumer_metrics(consumers, X.paid_auctions(t.funnel, START, END), t.views, t.stores)
    return SG.arm_differences(metrics)


# ----------------------------------------------------------- auction performance and forecasts

def auction_kpis_daily(spark, base):
    """Per day and placement: win rate, revenue per auction and ad quality."""
    t = _t(spark, base)
    return AU.auction_kpis_daily(t.bids, t.funnel)


def auction_replay(spark, base):
    """Per day and placement: revenue of the best ads by expected value against the ads shown."""
    return AU.auction_replay(_t(spark, base).funnel)


def auction_history_features(spark, base):
    """Every ad candidate with its competition and past performance, stored by day."""
    return PF.history_features_job(_t(spark, base), run_dir(spark, "auction_features"))


def session_kpis(spark, base):
    """Per session: what it saw, and the revenue and clicks expected from it."""
    t = _t(spark, base)
    return SE.session_kpis(t.views, t.funnel, t.predictions)


def rolling_distinct_keys(spark, base):
    """Approximate distinct keys per log over rolling weeks and to date."""
    return PF.rolling_keys_job(_t(spark, base), run_dir(spark, "key_summaries"))


def win_rate_model(spark, base):
    """The chance of winning of every bid of the last three days."""
    return PF.win_rate_job(_t(spark, base), run_dir(spark, "win_rate"))


def kpi_forecast_model(spark, base):
    """Revenue and engagement of the last three days' blended pages, forecast from their requests."""
    return PF.kpi_forecast_job(spread(_t(spark, base).request_lists, "ad_request_id"), run_dir(spark, "kpi_forecast"))


def bid_optimization_model(spark, base):
    """The bid multiplier that leaves each item's advertiser the most value, judged on the last three days."""
    return PF.bid_optimization_job(_t(spark, base), run_dir(spark, "bid_optimization"))


# ----------------------------------------------------------- ingest, dedup, streams

def bid_event_ingest(spark, base):
    """Ingest bid files under the declared schema, stored by load date."""
    return ingest.bid_event_ingest(spark, f"{base}/bid_events.parquet", run_dir(spark, "bid_events"))


def card_view_ingest(spark, base):
    """Ingest card-view files under the declared schema, stored by receipt date."""
    return ingest.card_view_ingest(spark, f"{base}/card_views.parquet", run_dir(spark, "card_views"))


def funnel_ingest(spark, base):
    """Ingest funnel files under the declared schema, stored by auction date."""
    return ingest.funnel_ingest(spark, f"{base}/ad_funnel.parquet", run_dir(spark, "ad_funnel"))


def ranker_log_partition_scan(spark, base):
    """One ranker-log partition with the feature map flattened."""
    return A.ranker_partition(_t(spark, base).predictions, DAY)


def card_view_dedup_merge(spark, base):
    """Merge all card views into a table with one first-receipt row per impression."""
    table = run_dir(spark, "keyed_card_views")
    dedup.merge_views(_t(spark, base).views, table, 0)
    return dedup.read_keyed_views(spark, table)


def _arriving(spark, base, table):
    """Stream of a log that is one file or a folder of part files (a pattern stands for either)."""
    return ST.arriving(spark, f"{base}/{table}.parque[t]", table)


def streaming_view_dedup(spark, base):
    """The same keyed table kept up to date by a stream of arriving views."""
    run = run_dir(spark, "view_dedup_stream")
    views = _arriving(spark, base, "card_views")
    ST.view_dedup_stream(views, f"{run}/table", f"{run}/checkpoint")
    return dedup.read_keyed_views(spark, f"{run}/table")


def streaming_link_counts(spark, base):
    """Shown candidates per day and how many link to a view, kept by two streams."""
    run = run_dir(spark, "link_count_streams")
    ST.link_count_streams(_arriving(spark, base, "ad_funnel"),
                          _arriving(spark, base, "card_views"), run)
    return ST.link_counts_result(spark, run)


def streaming_daily_impressions(spark, base):
    """Per-arm daily exposed impression counts kept by a stream of views."""
    run = run_dir(spark, "daily_impressions_stream")
    t = _t(spark, base)
    ST.daily_impressions_stream(_arriving(spark, base, "card_views"),
                                t.stores, t.exposures, f"{run}/result", f"{run}/checkpoint")
    return ST.daily_impressions_result(spark, f"{run}/result")


# ----------------------------------------------------------- profiling

def latest_funnel_rows(spark, base):
    """The report day's newest funnel rows."""
    return P.latest_funnel_rows(_t(spark, base).funnel, DAY)


def latest_bids(spark, base):
    """The report day's newest bids."""
    return P.latest_bids(_t(spark, base).bids, DAY)


def latest_ad_views(spark, base):
    """The report day's most recently received sponsored category views."""
    return P.latest_ad_views(_t(spark, base).views, DAY)


def scored_candidates(spark, base):
    """The report day's candidates with both scores, rounded."""
    return P.scored_candidates(_t(spark, base).funnel, DAY)


def view_overview(spark, base):
    """One-row profile of the report day's category USD card views."""
    return P.view_overview(_t(spark, base).views, DAY)


def day_row_counts(spark, base):
    """Row count of the report day in each log."""
    t = _t(spark, base)
    return P.day_row_counts(t.bids, t.funnel, t.views, t.predictions, DAY)


def bid_key_cardinality(spark, base):
    """Rows and distinct keys of the report day's bids."""
    return P.bid_key_cardinality(_t(spark, base).bids, DAY)


def funnel_key_cardinality(spark, base):
    """Rows and distinct keys of the report day's funnel rows."""
    return P.funnel_key_cardinality(_t(spark, base).funnel, DAY)


def recent_volume(spark, base):
    """Per log: volume from seven days before the as-of date onward."""
    t = _t(spark, base)
    return P.recent_volume(t.bids, t.funnel, t.views, AS_OF)


def partition_coverage(spark, base):
    """Latest, earliest and number of dates of the date-partitioned logs."""
    t = _t(spark, base)
    return P.partition_coverage({"bid_events": t.bids, "ranker_logs": t.predictions})


LOG_TABLES = ("bid_events", "ad_funnel", "card_views", "ranker_logs", "arm_exposures", "store_tags", "request_lists")


def column_inventory(spark, base):
    """Every column and type of the logs, with shared column names."""
    tables = {name: read_source(spark, f"{base}/{name}.parquet") for name in LOG_TABLES}
    return P.column_inventory(spark, tables)


# ----------------------------------------------------------- reconciliation

def missing_auctions(spark, base):
    """The report day's bids whose auction never reaches the funnel."""
    t = _t(spark, base)
    return R.missing_auctions(t.bids, t.funnel, DAY)


def bid_status_summary(spark, base):
    """Per bid status: rows, auctions and mean price."""
    return R.bid_status_summary(_t(spark, base).bids, DAY)


def priced_bid_summary(spark, base):
    """Per bid status, priced bids only: rows, mean price and stores."""
    return R.priced_bid_summary(_t(spark, base).bids, DAY)


def placement_summary(spark, base):
    """Per placement: candidate rows and auctions."""
    return R.placement_summary(_t(spark, base).funnel, DAY)


def bid_fanout(spark, base):
    """Funnel groups that join to more than one bid, with price spread."""
    t = _t(spark, base)
    return R.bid_fanout(t.funnel, t.bids, DAY)


def bid_view_proximity(spark, base):
    """Bid and sponsored view pairs of one store within a minute."""
    t = _t(spark, base)
    return R.bid_view_proximity(t.bids, t.views, DAY)


def impression_link_check(spark, base):
    """Whether each shown candidate's impression reaches the view log."""
    t = _t(spark, base)
    return R.impression_link_check(t.funnel, t.views, DAY)


def auction_trace(spark, base):
    """Bid to candidate to view trace of the report day."""
    t = _t(spark, base)
    return R.auction_trace(t.bids, t.funnel, t.views, DAY)


def chain_latency(spark, base):
    """Seconds from bid to view for same-day chains."""
    t = _t(spark, base)
    return R.chain_latency(t.bids, t.funnel, t.views, DAY)


def timestamp_skew(spark, base):
    """Seconds between bid and funnel rows of one auction."""
    t = _t(spark, base)
    return R.timestamp_skew(t.bids, t.funnel, DAY)


def bid_ratio(spark, base):
    """True bid over raw bid price for positive pairs."""
    t = _t(spark, base)
    return R.bid_ratio(t.bids, t.funnel, DAY)


def key_presence(spark, base):
    """Whether the first auction ids of the day's bids reach the funnel."""
    t = _t(spark, base)
    return R.key_presence(t.bids, t.funnel, DAY)


def link_counts(spark, base):
    """Bid-funnel pairs, shown candidates and candidate-view pairs."""
    t = _t(spark, base)
    return R.link_counts(t.bids, t.funnel, t.views, DAY)


def link_rates(spark, base):
    """Bid, bid-funnel and funnel-view pair counts with their rates."""
    t = _t(spark, base)
    return R.link_rates(t.bids, t.funnel, t.views, DAY)


def distinct_auctions_by_source(spark, base):
    """Distinct auctions of the report day in bids and in the funnel."""
    t = _t(spark, base)
    return R.distinct_auctions_by_source(t.bids, t.funnel, DAY)


def daily_reconciliation(spark, base):
    """Per source and day: rows, impressions and requests over the range."""
    t = _t(spark, base)
    return R.daily_reconciliation(t.bids, t.funnel, t.views, START, END)


def source_freshness(spark, base):
    """Rows on the as-of date per log and their latest date."""
    t = _t(spark, base)
    return R.source_freshness(t.bids, t.funnel, AS_OF)


def auction_coverage(spark, base):
    """Shared, bid-only and funnel-only auctions and coverage."""
    t = _t(spark, base)
    return R.auction_coverage(t.bids, t.funnel, DAY)


def missing_auction_report(spark, base):
    """Missing auctions explained by status and reason, with day summaries."""
    return RP.missing_auction_report_job(_t(spark, base), DAY, run_dir(spark, "missing_auction_report"))


def store_link_rates(spark, base):
    """Per store: bids, candidates, shown candidates and matched views."""
    t = _t(spark, base)
    return R.store_link_rates(t.bids, t.funnel, t.views, DAY)

