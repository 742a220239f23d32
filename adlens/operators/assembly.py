"""Request assembly: from raw logs to matched page requests.

A page view runs one ad auction.  Its ads reach the card-view log through the
candidate funnel (impression id), its organic items through the click-model
log (ranking id and item key).  The two lists share no id, so they are matched
on a five-part page context: session, minute of the first view, store and
both category levels.

Every function works on a range of UTC days and carries the day in every
grouping and join key, so a multi-day plan gives exactly the union of
single-day plans (a view just after midnight never meets a candidate of the
day before).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.config import (
    CATEGORY_PAGE_SOURCE,
    CATEGORY_PLACEMENTS,
    CLICK_MODELS,
    CONTEXT_KEY,
    UNSHOWN_POSITION,
)
from adlens.functions.columns import (
    day_range_filter,
    json_int,
    json_text,
    minute_text,
    null_text,
    utc_date,
)

CONTEXT_TEXT = ("session_id", "store_id", "l1_category_id", "l2_category_id")


def _category_views(views: DataFrame, start, end, feature: str, currency: str, sponsored: bool) -> DataFrame:
    flag = F.col("is_sponsored") if sponsored else ~F.col("is_sponsored")
    return views.where(
        flag
        & (F.col("feature") == feature)
        & (F.col("currency") == currency)
        & day_range_filter("received_at", start, end)
    )


def ad_view_extract(views: DataFrame, start, end=None, feature: str = "category", currency: str = "USD") -> DataFrame:
    """Sponsored card views of the days, with the text context key.

    NULL sponsored flags are in neither this nor :func:`organic_view_extract`.
    """
    return _category_views(views, start, end, feature, currency, True).select(
        minute_text("received_at").alias("view_minute"),
        "card_position",
        *[null_text(c).alias(c) for c in CONTEXT_TEXT],
        "impression_id",
        utc_date("received_at").alias("view_date"),
    )


def organic_view_extract(views: DataFrame, start, end=None, feature: str = "category", currency: str = "USD") -> DataFrame:
    """Organic card views of the days with context, item key and ranking id from the JSON properties."""
    return _category_views(views, start, end, feature, currency, False).select(
        minute_text("received_at").alias("view_minute"),
        *[null_text(c).alias(c) for c in CONTEXT_TEXT],
        "card_position",
        "item_key",
        json_text("properties", "ranking_event_id").alias("ranking_id"),
        utc_date("received_at").alias("view_date"),
    )


def ad_candidate_extract(funnel: DataFrame, start, end=None, placements=CATEGORY_PLACEMENTS) -> DataFrame:
    """Scored ad candidates of the days on the given placements, with the ad rank from pricing metadata."""
    return funnel.where(
        day_range_filter("auction_at", start, end) & F.col("placement").isin(list(placements))
    ).select(
        "ad_request_id",
        "impression_id",
        "quality_score",
        "expected_value",
        "true_bid",
        "item_key",
        json_int("pricing_metadata", "adRank").alias("ad_rank"),
        utc_date("auction_at").alias("auction_day"),
    )


def _feature(key: str):
    return F.try_element_at(F.col("features"), F.lit(key))


def model_score_extract(
    predictions: DataFrame,
    start,
    end=None,
    models=CLICK_MODELS,
    page_source: str = CATEGORY_PAGE_SOURCE,
) -> DataFrame:
    """Click-model scores of the days for one page source, context and item read from the feature map.

    Keeps rows of the listed (predictor, model_id) pairs whose map holds both
    ``page_source`` and ``ranking_event_id``.  The result carries
    ``score_date`` (the log partition date) for day-keyed joins.
    """
    model_match = None
    for predictor, model_id in models:
        cond = (F.col("predictor") == predictor) & (F.col("model_id") == model_id)
        model_match = cond if model_match is None else model_match | cond
    end = start if end is None else end
    return predictions.where(
        F.col("partition_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
        & model_match
        & F.map_contains_key("features", F.lit("page_source"))
        & F.map_contains_key("features", F.lit("ranking_event_id"))
        & (_feature("page_source") == page_source)
    ).select(
        *[null_text(_feature(c)).alias(c) for c in CONTEXT_TEXT],
        _feature("item_key").alias("item_key"),
        _feature("ranking_event_id").alias("ranking_id"),
        F.col("prediction").alias("pctr"),
        "predictor",
        F.col("partition_date").alias("score_date"),
    )


FEATURE_COLUMNS = (
    ("page_source", "page_source"),
    ("ranking_id", "ranking_event_id"),
    ("item_key", "item_key"),
    ("session_id", "session_id"),
    ("store_id", "store_id"),
    ("l1_category_id", "l1_category_id"),
    ("l2_category_id", "l2_category_id"),
)


def ranker_partition(predictions: DataFrame, day) -> DataFrame:
    """One date partition of the ranker log, any model, with the feature map flattened into columns.

    A key missing from the map gives NULL.  The date filter prunes partitions
    of a date-partitioned log.
    """
    return predictions.where(F.col("partition_date") == F.lit(day).cast("date")).select(
        "predictor", "model_id", "prediction", *[_feature(key).alias(name) for name, key in FEATURE_COLUMNS]
    )


VIEW_CONTEXT = ("view_minute", "card_position", *CONTEXT_TEXT)


def ad_candidates_with_views(candidates: DataFrame, ad_views: DataFrame) -> DataFrame:
    """Left join of candidates to same-day sponsored views on impression id.

    Candidates never shown (NULL impression id) cannot match; they bypass the
    join instead of piling onto one shuffle partition under the NULL key.
    """
    views = ad_views.select(
        "impression_id", F.col("view_date").alias("auction_day"), *VIEW_CONTEXT
    )
    shown = candidates.where(F.col("impression_id").isNotNull()).join(
        views, ["impression_id", "auction_day"], "left"
    )
    unshown = candidates.where(F.col("impression_id").isNull())
    for c in VIEW_CONTEXT:
        unshown = unshown.withColumn(c, F.lit(None).cast(views.schema[c].dataType))
    cols = list(candidates.columns) + list(VIEW_CONTEXT)
    return shown.select(*cols).unionByName(unshown.select(*cols))


def scored_organic_views(organic_views: DataFrame, scores: DataFrame) -> DataFrame:
    """Inner join of organic views to same-day model scores on ranking id and item key.

    An item scored by both models appears twice; an unscored view drops.
    """
    s = scores.select(
        "ranking_id", "item_key", "pctr", "predictor", F.col("score_date").alias("view_date")
    )
    return organic_views.join(s, ["view_date", "ranking_id", "item_key"], "inner").select(
        "ranking_id",
        "item_key",
        "card_position",
        "pctr",
        "predictor",
        "view_minute",
        *CONTEXT_TEXT,
        "view_date",
    )


def _min_context():
    return [F.min(c).alias(c) for c in (*CONTEXT_TEXT, "view_minute")]


def _asc(c):
    """Sort-key pair giving ascending order with NULLs last inside ``sort_array``."""
    return [F.col(c).isNull(), F.col(c)]


def ad_lists(joined: DataFrame, day_col: str = "auction_day") -> DataFrame:
    """One ordered ad list per (day, ad request).

    Context columns are independent string minima over the request's rows.
    Shown ads come first by card position; unshown ads follow by expected
    value, highest first, with position 99999.  Remaining ties are broken by
    item key, engagement, revenue and true bid, so the order is total.
    """
    unshown = F.col("card_position").isNull()
    entry = F.struct(
        unshown.alias("k0"),
        F.col("card_position").alias("k1"),
        F.when(unshown, F.col("expected_value").isNull()).otherwise(F.lit(False)).alias("k2"),
        F.when(unshown, -F.col("expected_value")).alias("k3"),
        *[x.alias(f"t{n}") for n, x in enumerate(
            _asc("item_key") + _asc("quality_score") + _asc("expected_value") + _asc("true_bid"))],
        F.struct(
            F.col("item_key"),
            F.coalesce(F.col("card_position"), F.lit(UNSHOWN_POSITION)).alias("position"),
            F.col("quality_score").alias("engagement"),
            F.col("expected_value").alias("revenue"),
            F.col("true_bid"),
        ).alias("v"),
    )
    return joined.groupBy(F.col(day_col).alias("day"), "ad_request_id").agg(
        *_min_context(),
        F.transform(F.sort_array(F.collect_list(entry)), lambda e: e["v"]).alias("ads"),
    )


def organic_lists(joined: DataFrame, day_col: str = "view_date") -> DataFrame:
    """One ordered organic list per (day, ranking id), by card position with NULL positions last."""
    entry = F.struct(
        *[x.alias(f"t{n}") for n, x in enumerate(
            _asc("card_position") + _asc("item_key") + _asc("pctr"))],
        F.struct(
            F.col("item_key"),
            F.col("card_position").alias("position"),
            F.col("pctr").alias("engagement"),
        ).alias("v"),
    )
    return (
        joined.where(F.col("ranking_id").isNotNull())
        .groupBy(F.col(day_col).alias("day"), "ranking_id")
        .agg(
            *_min_context(),
            F.transform(F.sort_array(F.collect_list(entry)), lambda e: e["v"]).alias("organic"),
        )
    )


def keep_unique_context(lists: DataFrame, keys=CONTEXT_KEY, day_col: str = "day") -> DataFrame:
    """Keep lists whose context occurs exactly once in their day.

    Every list of a repeated context goes, and so does any list with a NULL
    context part (a request whose ads were never shown).  This is not a
    de-duplication: no representative survives.

    One aggregation per (day, context) keeps the row count and the first
    row; where the count is 1 that row is the list itself.  Map-side partial
    aggregation collapses a context shared by many lists to one row per task
    before the shuffle, so a hot context costs no skewed partition.  The
    result is partitioned by (day, context), the key the request match joins
    on, so the match reuses this shuffle.
    """
    part = [day_col, *keys]
    complete = None
    for k in keys:
        cond = F.col(k).isNotNull()
        complete = cond if complete is None else complete & cond
    payload = [c for c in lists.columns if c not in part]
    grouped = lists.where(complete).groupBy(*part).agg(
        F.count(F.lit(1)).alias("_n"), F.first(F.struct(*payload)).alias("_row")
    )
    return grouped.where(F.col("_n") == 1).select(*part, *[F.col(f"_row.{c}").alias(c) for c in payload]).select(
        *lists.columns)


def match_requests(ad_lists_df: DataFrame, organic_lists_df: DataFrame, keys=CONTEXT_KEY) -> DataFrame:
    """Inner join of unique ad and organic lists of the same day on the five-part context."""
    org = organic_lists_df.select("day", *keys, "ranking_id", "organic")
    return ad_lists_df.join(org, ["day", *keys], "inner").select(
        "day",
        "ad_request_id",
        "ranking_id",
        *CONTEXT_TEXT,
        "ads",
        "organic",
    )


AD_LIST_COLUMNS = ("day", "ad_request_id", *CONTEXT_TEXT, "view_minute", "ads")
ORGANIC_LIST_COLUMNS = ("day", "ranking_id", *CONTEXT_TEXT, "view_minute", "organic")
REQUEST_COLUMNS = ("day", "ad_request_id", "ranking_id", *CONTEXT_TEXT, "ads", "organic")


def build_ad_lists(funnel: DataFrame, views: DataFrame, start, end=None) -> DataFrame:
    """Unique-context ad lists of each day in ``[start, end]``."""
    cands = ad_candidate_extract(funnel, start, end)
    joined = ad_candidates_with_views(cands, ad_view_extract(views, start, end))
    return keep_unique_context(ad_lists(joined)).select(*AD_LIST_COLUMNS)


def build_organic_lists(views: DataFrame, predictions: DataFrame, start, end=None) -> DataFrame:
    """Unique-context organic lists of each day in ``[start, end]``."""
    joined = scored_organic_views(
        organic_view_extract(views, start, end), model_score_extract(predictions, start, end)
    )
    return keep_unique_context(organic_lists(joined)).select(*ORGANIC_LIST_COLUMNS)


def build_requests(funnel: DataFrame, views: DataFrame, predictions: DataFrame, start, end=None) -> DataFrame:
    """Matched page requests of each day in ``[start, end]``, each day computed on its own rows."""
    return match_requests(
        build_ad_lists(funnel, views, start, end),
        build_organic_lists(views, predictions, start, end),
    )


# Reference statements (DuckDB SQL over the raw logs).  The day-range forms
# compute every day on its own rows; the single-day statements keep one day
# of them, which equals computing that day alone.


def _views_sql(sponsored: bool, start: str, end: str) -> str:
    flag = "v.is_sponsored" if sponsored else "NOT v.is_sponsored"
    return f"""
SELECT strftime(v.received_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M') AS view_minute, v.card_position,
       coalesce(v.session_id, 'null') AS session_id, coalesce(CAST(v.store_id AS VARCHAR), 'null') AS store_id,
       coalesce(v.l1_category_id, 'null') AS l1_category_id, coalesce(v.l2_category_id, 'null') AS l2_category_id,
       v.impression_id, v.item_key,
       CASE WHEN json_valid(v.properties) THEN json_extract_string(v.properties, '$.ranking_event_id') END
         AS ranking_id,
       (v.received_at AT TIME ZONE 'UTC')::DATE AS view_date
FROM card_views v
WHERE {flag} AND v.feature = 'category' AND v.currency = 'USD'
  AND (v.received_at AT TIME ZONE 'UTC')::DATE BETWEEN DATE '{start}' AND DATE '{end}'
"""


def _candidates_sql(start: str, end: str) -> str:
    return f"""
SELECT ad_request_id, impression_id, quality_score, expected_value, true_bid, item_key,
       CASE WHEN json_valid(pricing_metadata)
             AND json_type(pricing_metadata, '$.adRank') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(pricing_metadata, '$.adRank') AS INTEGER) END AS ad_rank,
       (auction_at AT TIME ZONE 'UTC')::DATE AS auction_day
FROM ad_funnel
WHERE placement IN ('sp_category_l1', 'sp_category_l2')
  AND (auction_at AT TIME ZONE 'UTC')::DATE BETWEEN DATE '{start}' AND DATE '{end}'
"""


def _scores_sql(start: str, end: str) -> str:
    return f"""
SELECT coalesce(features['session_id'], 'null') AS session_id, coalesce(features['store_id'], 'null') AS store_id,
       coalesce(features['l1_category_id'], 'null') AS l1_category_id,
       coalesce(features['l2_category_id'], 'null') AS l2_category_id,
       features['item_key'] AS item_key, features['ranking_event_id'] AS ranking_id, prediction AS pctr,
       predictor, partition_date AS score_date
FROM ranker_logs
WHERE partition_date BETWEEN DATE '{start}' AND DATE '{end}'
  AND ((predictor = 'item_ranker_ctr_a' AND model_id = 'ranker_ctr_a_1771200000')
    OR (predictor = 'item_ranker_ctr_b' AND model_id = 'ranker_ctr_b_1772400000'))
  AND map_contains(features, 'page_source') AND map_contains(features, 'ranking_event_id')
  AND features['page_source'] = 'category_page'
"""


def _requests_sql(start: str, end: str) -> str:
    return f"""
WITH av AS ({_views_sql(True, start, end)}),
ov AS ({_views_sql(False, start, end)}),
ac AS ({_candidates_sql(start, end)}),
ms AS ({_scores_sql(start, end)}),
aj AS (
  SELECT ac.*, av.view_minute, av.card_position, av.session_id, av.store_id, av.l1_category_id, av.l2_category_id
  FROM ac LEFT JOIN av ON av.impression_id = ac.impression_id AND av.view_date = ac.auction_day),
al AS (
  SELECT auction_day AS day, ad_request_id, min(session_id) AS session_id, min(store_id) AS store_id,
         min(l1_category_id) AS l1_category_id, min(l2_category_id) AS l2_category_id,
         min(view_minute) AS view_minute,
         list({{'item_key': item_key, 'position': coalesce(card_position, 99999), 'engagement': quality_score,
                'revenue': expected_value, 'true_bid': true_bid}}
              ORDER BY card_position IS NULL, card_position,
                       CASE WHEN card_position IS NULL THEN expected_value END DESC NULLS LAST,
                       item_key NULLS LAST, quality_score NULLS LAST, expected_value NULLS LAST,
                       true_bid NULLS LAST) AS ads
  FROM aj GROUP BY auction_day, ad_request_id),
alu AS (
  SELECT * FROM al
  WHERE session_id IS NOT NULL AND view_minute IS NOT NULL AND store_id IS NOT NULL
    AND l1_category_id IS NOT NULL AND l2_category_id IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY day, session_id, view_minute, store_id, l1_category_id, l2_category_id) = 1),
oj AS (
  SELECT ov.ranking_id, ov.item_key, ov.card_position, ms.pctr, ms.predictor, ov.view_minute, ov.session_id,
         ov.store_id, ov.l1_category_id, ov.l2_category_id, ov.view_date
  FROM ov JOIN ms ON ms.ranking_id = ov.ranking_id AND ms.item_key = ov.item_key AND ms.score_date = ov.view_date),
ol AS (
  SELECT view_date AS day, ranking_id, min(session_id) AS session_id, min(store_id) AS store_id,
         min(l1_category_id) AS l1_category_id, min(l2_category_id) AS l2_category_id,
         min(view_minute) AS view_minute,
         list({{'item_key': item_key, 'position': card_position, 'engagement': pctr}}
              ORDER BY card_position NULLS LAST, item_key NULLS LAST, pctr NULLS LAST) AS organic
  FROM oj WHERE ranking_id IS NOT NULL GROUP BY view_date, ranking_id),
olu AS (
  SELECT * FROM ol
  WHERE session_id IS NOT NULL AND view_minute IS NOT NULL AND store_id IS NOT NULL
    AND l1_category_id IS NOT NULL AND l2_category_id IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY day, session_id, view_minute, store_id, l1_category_id, l2_category_id) = 1),
pr AS (
  SELECT alu.day, alu.ad_request_id, olu.ranking_id, alu.session_id, alu.store_id, alu.l1_category_id,
         alu.l2_category_id, alu.ads, olu.organic
  FROM alu JOIN olu ON olu.day = alu.day AND olu.session_id = alu.session_id
   AND olu.view_minute = alu.view_minute AND olu.store_id = alu.store_id
   AND olu.l1_category_id = alu.l1_category_id AND olu.l2_category_id = alu.l2_category_id)
"""


_DAY = "2026-03-09"
_START, _END = "2026-03-02", "2026-03-15"

AD_VIEW_EXTRACT_SQL = f"""
SELECT view_minute, card_position, session_id, store_id, l1_category_id, l2_category_id, impression_id, view_date
FROM ({_views_sql(True, _DAY, _DAY)})
"""

ORGANIC_VIEW_EXTRACT_SQL = f"""
SELECT view_minute, session_id, store_id, l1_category_id, l2_category_id, card_position, item_key, ranking_id,
       view_date
FROM ({_views_sql(False, _DAY, _DAY)})
"""

AD_CANDIDATE_EXTRACT_SQL = _candidates_sql(_DAY, _DAY)

MODEL_SCORE_EXTRACT_SQL = f"""
SELECT session_id, store_id, l1_category_id, l2_category_id, item_key, ranking_id, pctr, predictor
FROM ({_scores_sql(_DAY, _DAY)})
"""

AD_CANDIDATES_WITH_VIEWS_SQL = _requests_sql(_DAY, _DAY) + """
SELECT ad_request_id, impression_id, quality_score, expected_value, true_bid, item_key, ad_rank, auction_day,
       view_minute, card_position, session_id, store_id, l1_category_id, l2_category_id
FROM aj
"""

SCORED_ORGANIC_VIEWS_SQL = _requests_sql(_DAY, _DAY) + """
SELECT ranking_id, item_key, card_position, pctr, predictor, view_minute, session_id, store_id, l1_category_id,
       l2_category_id
FROM oj
"""

AD_LISTS_DAILY_SQL = _requests_sql(_DAY, _DAY) + """
SELECT day, ad_request_id, session_id, store_id, l1_category_id, l2_category_id, view_minute, ads FROM alu
"""

ORGANIC_LISTS_DAILY_SQL = _requests_sql(_DAY, _DAY) + """
SELECT day, ranking_id, session_id, store_id, l1_category_id, l2_category_id, view_minute, organic FROM olu
"""

PAGE_REQUESTS_DAILY_SQL = _requests_sql(_DAY, _DAY) + "SELECT * FROM pr\n"

PAGE_REQUESTS_BACKFILL_SQL = _requests_sql(_START, _END) + "SELECT * FROM pr\n"

RANKER_LOG_PARTITION_SCAN_SQL = """
SELECT predictor, model_id, prediction, features['page_source'] AS page_source,
       features['ranking_event_id'] AS ranking_id, features['item_key'] AS item_key,
       features['session_id'] AS session_id, features['store_id'] AS store_id,
       features['l1_category_id'] AS l1_category_id, features['l2_category_id'] AS l2_category_id
FROM ranker_logs WHERE partition_date = DATE '2026-03-09'
"""
