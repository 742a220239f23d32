"""What each session saw, and what its cards were expected to earn."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.config import CLICK_MODELS
from adlens.functions.columns import json_text


def session_kpis(views: DataFrame, funnel: DataFrame, predictions: DataFrame, models=CLICK_MODELS) -> DataFrame:
    """Per session: time range, stores, views, and revenue and clicks expected from ads and organic items.

    A view is an impression within a session, however often it was logged.  Ads
    take the best values of their impression in the funnel, other cards the best
    score of their item in their ranking.  Every log is cut down to one row per
    key before it meets the views, so repeated rows change nothing.
    """
    rows = views.where(F.col("session_id").isNotNull()).select(
        "session_id", "impression_id", "store_id", "item_key", "event_at", F.coalesce("is_sponsored", F.lit(False)).alias("sponsored"), "properties")
    sessions = rows.groupBy("session_id").agg(F.min("event_at").alias("started_at"), F.max("event_at").alias("ended_at"), F.count_distinct("store_id").alias("stores"))
    view = ["session_id", "impression_id"]
    seen = rows.groupBy(view).agg(F.max("sponsored").alias("sponsored"))

    worth = funnel.where(F.col("impression_id").isNotNull()).groupBy("impression_id").agg(F.max("expected_value").alias("revenue"), F.max("quality_score").alias("clicks"))
    ads = seen.where("sponsored").join(worth, "impression_id").groupBy("session_id").agg(F.sum("revenue").alias("ad_revenue"), F.sum("clicks").alias("ad_clicks"))

    of_models = [(F.col("predictor") == predictor) & (F.col("model_id") == model) for predictor, model in models]
    key = [F.try_element_at("features", F.lit("ranking_event_id")).alias("ranking_id"), F.try_element_at("features", F.lit("item_key")).alias("item_key")]
    scores = predictions.where(F.array_contains(F.array(*of_models), True)).groupBy(key).agg(F.max("prediction").alias("clicks"))
    ranked = rows.select(*view, "item_key", json_text("properties", "ranking_event_id").alias("ranking_id"))
    # Rows without a ranking stay out of the join, or they would all meet in one task.
    ranked = ranked.where(F.col("ranking_id").isNotNull()).join(scores, ["ranking_id", "item_key"]).groupBy(view).agg(F.max("clicks").alias("clicks"))
    organic = ranked.join(seen.where("not sponsored"), view).groupBy("session_id").agg(F.sum("clicks").alias("organic_clicks"))

    counts = seen.groupBy("session_id").agg(F.count("*").alias("views"), F.count_if("sponsored").alias("sponsored_views"))
    joined = sessions.join(counts, "session_id").join(ads, "session_id", "left").join(organic, "session_id", "left")
    sums = [F.coalesce(c, F.lit(0.0)).alias(c) for c in ("ad_revenue", "ad_clicks", "organic_clicks")]
    return joined.select("session_id", "started_at", "ended_at", "stores", "views", "sponsored_views", *sums)


# Reference statement (DuckDB SQL over the raw logs).
SESSION_KPIS_SQL = """
WITH r AS (
  SELECT DISTINCT session_id, impression_id, store_id, item_key, event_at, coalesce(is_sponsored, false) AS sponsored,
         CASE WHEN json_valid(properties) THEN json_extract_string(properties, '$.ranking_event_id') END AS ranking_id
  FROM card_views WHERE session_id IS NOT NULL),
p AS (
  SELECT features['ranking_event_id'] AS ranking_id, features['item_key'] AS item_key, max(prediction) AS clicks
  FROM ranker_logs
  WHERE (predictor, model_id) IN (('item_ranker_ctr_a', 'ranker_ctr_a_1771200000'), ('item_ranker_ctr_b', 'ranker_ctr_b_1772400000'))
  GROUP BY ALL),
a AS (SELECT impression_id, max(expected_value) AS revenue, max(quality_score) AS clicks FROM ad_funnel GROUP BY 1),
v AS (
  SELECT session_id, r.impression_id, bool_or(sponsored) AS sponsored, max(p.clicks) AS organic,
         max(a.revenue) AS revenue, max(a.clicks) AS clicks
  FROM r LEFT JOIN p ON p.ranking_id = r.ranking_id AND p.item_key = r.item_key
  LEFT JOIN a ON a.impression_id = r.impression_id GROUP BY 1, 2),
s AS (SELECT session_id, min(event_at) AS started_at, max(event_at) AS ended_at, count(DISTINCT store_id) AS stores FROM r GROUP BY 1)
SELECT session_id, any_value(started_at), any_value(ended_at), any_value(stores), count(*), count(*) FILTER (WHERE sponsored),
       coalesce(sum(revenue) FILTER (WHERE sponsored), 0), coalesce(sum(clicks) FILTER (WHERE sponsored), 0),
       coalesce(sum(organic) FILTER (WHERE NOT sponsored), 0)
FROM v JOIN s USING (session_id) GROUP BY session_id
"""
