"""Auction performance: daily results by placement, a replay by value, and features of past performance.

Logs repeat rows, so each job first drops exact copies.  It deals the rows by
auction for that, which the grouping, windows and joins by auction then reuse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.columns import safe_ratio, utc_date


def unique_rows(log: DataFrame, key: str = "auction_id") -> DataFrame:
    """``log`` without exact copies of rows, dealt by ``key``."""
    return log.repartition(key).distinct()


def won(status: str = "bid_status") -> Column:
    """Whether a bid won, case ignored; a missing status counts as not won."""
    return F.coalesce(F.upper(status) == "WON", F.lit(False))


def _shown() -> Column:
    return F.col("impression_id").isNotNull()


def auction_kpis_daily(bids: DataFrame, funnel: DataFrame) -> DataFrame:
    """Per day and placement: auctions, bids and win rate, candidates, revenue and ad quality.

    An auction with candidates in several groups counts, with all its bids, in
    each.  Bids are counted per auction before they meet the candidates, so
    neither side multiplies the other.
    """
    value = lambda column, when: F.sum(F.when(when, F.col(column)))
    entries = unique_rows(funnel).groupBy("auction_id", utc_date("auction_at").alias("day"), "placement").agg(
        F.count("*").alias("candidates"),
        F.count_if(_shown()).alias("shown"),
        value("expected_value", _shown()).alias("revenue"),
        value("quality_score", _shown()).alias("shown_quality"),
        F.count(F.when(_shown(), F.col("quality_score"))).alias("shown_scored"),
        value("quality_score", ~_shown()).alias("unshown_quality"),
        F.count(F.when(~_shown(), F.col("quality_score"))).alias("unshown_scored"),
    )
    per_auction = unique_rows(bids).groupBy("auction_id").agg(F.count("*").alias("bids"), F.count_if(won()).alias("won"))
    total = lambda column: F.coalesce(F.sum(column), F.lit(0))
    return entries.join(per_auction, "auction_id", "left").groupBy("day", "placement").agg(
        F.count("*").alias("auctions"),
        total("bids").alias("bids"),
        safe_ratio(total("won"), total("bids")).alias("win_rate"),
        total("candidates").alias("candidates"),
        safe_ratio(total("shown"), total("candidates")).alias("shown_rate"),
        safe_ratio(total("revenue"), F.count("*")).alias("revenue_per_auction"),
        safe_ratio(F.sum("shown_quality"), total("shown_scored")).alias("shown_quality"),
        safe_ratio(F.sum("unshown_quality"), total("unshown_scored")).alias("unshown_quality"),
    )


def auction_replay(funnel: DataFrame) -> DataFrame:
    """Per day and placement: what the best candidates by expected value would have earned, against what was shown.

    The replay of a contest shows as many ads as the auction did.
    ``agreement`` is the share of (shown, unshown) pairs of a contest in which
    the shown ad is worth more.  It comes from the ranks of the shown ads, so no
    pairs are made.
    """
    contest = ["auction_id", "placement", "day"]
    rows = unique_rows(funnel).select("auction_id", "placement", utc_date("auction_at").alias("day"), _shown().alias("shown"), F.coalesce("expected_value", F.lit(0.0)).alias("value"))
    every, ascending = Window.partitionBy(contest), Window.partitionBy(contest).orderBy("value")
    ranked = rows.withColumns({
        "n": F.count_if("shown").over(every),
        "size": F.count("*").over(every),
        "at": F.row_number().over(ascending),
        # Equal values share the middle of their places.
        "place": F.rank().over(ascending) + (F.count("*").over(Window.partitionBy(*contest, "value")) - 1) / 2,
    })
    contests = ranked.groupBy(contest).agg(
        F.first("n").alias("n"),
        F.first("size").alias("size"),
        F.sum(F.when(F.col("shown"), F.col("value")).otherwise(0.0)).alias("actual"),
        F.sum(F.when(F.col("at") > F.col("size") - F.col("n"), F.col("value")).otherwise(0.0)).alias("replayed"),
        F.sum(F.when(F.col("shown"), F.col("place")).otherwise(0.0)).alias("places"),
    )
    n = F.col("n")
    return contests.groupBy("day", "placement").agg(
        F.count("*").alias("auctions"),
        F.sum("n").alias("shown"),
        F.sum("actual").alias("actual_revenue"),
        F.sum("replayed").alias("replayed_revenue"),
        safe_ratio(F.sum(F.col("places") - n * (n + 1) / 2), F.sum(n * (F.col("size") - n))).alias("agreement"),
    )


def _before(keys: list[str], daily: DataFrame, sums: list[str]) -> DataFrame:
    """Running sums of daily totals over all days before each day; NULL on the first."""
    earlier = Window.partitionBy(keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return daily.select(*keys, "day", *[F.sum(c).over(earlier).alias(c) for c in sums])


def auction_history_features(funnel: DataFrame) -> DataFrame:
    """Every ad candidate with its competition, and how its item and store did on earlier days.

    Past values come from daily totals of the days before the candidate's own,
    so nothing that happened on that day or later can leak into them.  An
    auction counts for a store on the day it first appears there.
    """
    rows = unique_rows(funnel).withColumns({"day": utc_date("auction_at"), "shown": _shown()})
    revenue = F.sum(F.when(F.col("shown"), F.coalesce("expected_value", F.lit(0.0))).otherwise(0.0))
    totals = [F.count("*").alias("seen"), F.count_if("shown").alias("shown_before")]
    items = _before(["item_key"], rows.groupBy("item_key", "day").agg(*totals), ["seen", "shown_before"])
    items = items.select("item_key", "day", safe_ratio(F.col("shown_before"), F.col("seen")).alias("item_shown_rate"))

    first_seen = rows.groupBy("store_id", "auction_id").agg(F.min("day").alias("day")).groupBy("store_id", "day").agg(F.count("*").alias("auctions"))
    stores = rows.groupBy("store_id", "day").agg(*totals, revenue.alias("revenue")).join(first_seen, ["store_id", "day"], "left")
    stores = _before(["store_id"], stores, ["seen", "shown_before", "revenue", "auctions"]).select(
        "store_id", "day",
        safe_ratio(F.col("shown_before"), F.col("seen")).alias("store_shown_rate"),
        safe_ratio(F.col("revenue"), F.col("auctions")).alias("store_auction_revenue"),
    )

    by_value = Window.partitionBy("auction_id").orderBy(F.desc_nulls_last("expected_value"))
    every = by_value.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    best, second = F.first("expected_value").over(every), F.nth_value("expected_value", 2).over(every)
    rivals = rows.withColumns({
        "rivals": F.count("*").over(Window.partitionBy("auction_id")) - 1,
        "best_rival_value": F.when(F.row_number().over(by_value) == 1, second).otherwise(best),
    })
    return rivals.join(items, ["item_key", "day"], "left").join(stores, ["store_id", "day"], "left").select(
        "auction_id", "ad_request_id", "item_key", "store_id", "placement", "day", F.hour("auction_at").alias("hour"),
        "true_bid", "quality_score", "expected_value", "rivals", "best_rival_value",
        "item_shown_rate", "store_shown_rate", "store_auction_revenue", "shown",
    )


# Reference statements (DuckDB SQL over the raw logs).

AUCTION_KPIS_DAILY_SQL = """
WITH f AS (SELECT DISTINCT *, (auction_at AT TIME ZONE 'UTC')::DATE AS day FROM ad_funnel),
b AS (SELECT DISTINCT * FROM bid_events),
met AS (
  SELECT day, placement, count(b.auction_id) AS bids, count(*) FILTER (WHERE upper(b.bid_status) = 'WON') AS won
  FROM (SELECT DISTINCT day, placement, auction_id FROM f) k LEFT JOIN b USING (auction_id) GROUP BY ALL)
SELECT day, placement, count(DISTINCT auction_id) AS auctions, any_value(bids) AS bids,
       CASE WHEN any_value(bids) > 0 THEN any_value(won) / any_value(bids) END AS win_rate,
       count(*) AS candidates, count(impression_id) / count(*) AS shown_rate,
       coalesce(sum(expected_value) FILTER (WHERE impression_id IS NOT NULL), 0) / count(DISTINCT auction_id),
       avg(quality_score) FILTER (WHERE impression_id IS NOT NULL) AS shown_quality,
       avg(quality_score) FILTER (WHERE impression_id IS NULL) AS unshown_quality
FROM f JOIN met USING (day, placement) GROUP BY day, placement
"""

AUCTION_REPLAY_SQL = """
WITH f AS (
  SELECT row_number() OVER () AS id, auction_id, placement, (auction_at AT TIME ZONE 'UTC')::DATE AS day,
         impression_id IS NOT NULL AS shown, coalesce(expected_value, 0) AS value
  FROM (SELECT DISTINCT * FROM ad_funnel)),
best AS (
  SELECT *, row_number() OVER (PARTITION BY auction_id, placement, day ORDER BY value DESC) AS place,
         count(*) FILTER (WHERE shown) OVER (PARTITION BY auction_id, placement, day) AS n
  FROM f),
pairs AS (
  SELECT s.day, s.placement, avg(CASE WHEN s.value > u.value THEN 1 WHEN s.value = u.value THEN 0.5 ELSE 0 END) AS agreement
  FROM f s JOIN f u USING (auction_id, placement, day) WHERE s.shown AND NOT u.shown GROUP BY ALL)
SELECT day, placement, count(DISTINCT auction_id), count(*) FILTER (WHERE shown),
       coalesce(sum(value) FILTER (WHERE shown), 0), coalesce(sum(value) FILTER (WHERE place <= n), 0),
       any_value(agreement)
FROM best LEFT JOIN pairs USING (day, placement) GROUP BY day, placement
"""

AUCTION_HISTORY_FEATURES_SQL = """
WITH f AS (
  SELECT row_number() OVER () AS id, *, (auction_at AT TIME ZONE 'UTC')::DATE AS day, impression_id IS NOT NULL AS shown
  FROM (SELECT DISTINCT * FROM ad_funnel)),
rivals AS (
  SELECT a.id, count(b.id) AS rivals, max(b.expected_value) AS best_rival_value
  FROM f a LEFT JOIN f b ON a.auction_id = b.auction_id AND a.id <> b.id GROUP BY a.id),
items AS (
  SELECT k.item_key, k.day, avg(f.shown::INT) AS item_shown_rate
  FROM (SELECT DISTINCT item_key, day FROM f) k JOIN f ON f.item_key = k.item_key AND f.day < k.day GROUP BY ALL),
stores AS (
  SELECT k.store_id, k.day, avg(f.shown::INT) AS store_shown_rate,
         coalesce(sum(f.expected_value) FILTER (WHERE f.shown), 0) / count(DISTINCT f.auction_id) AS store_auction_revenue
  FROM (SELECT DISTINCT store_id, day FROM f) k JOIN f ON f.store_id = k.store_id AND f.day < k.day GROUP BY ALL)
SELECT auction_id, ad_request_id, f.item_key, f.store_id, placement, f.day,
       extract(hour FROM auction_at AT TIME ZONE 'UTC')::INT AS hour, true_bid, quality_score, expected_value,
       rivals, best_rival_value, item_shown_rate, store_shown_rate, store_auction_revenue, shown
FROM f JOIN rivals USING (id)
LEFT JOIN items ON items.item_key = f.item_key AND items.day = f.day
LEFT JOIN stores ON stores.store_id = f.store_id AND stores.day = f.day
"""
