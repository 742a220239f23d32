"""Profiling of the raw logs: day counts, key cardinalities, volumes, coverage,
newest rows and schema inventories."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.columns import as_date, day_range_filter, utc_date


def scored_candidates(funnel: DataFrame, day) -> DataFrame:
    """The day's candidates with both scores present; quality to 4 places, expected value to 2."""
    return funnel.where(
        day_range_filter("auction_at", day)
        & F.col("quality_score").isNotNull()
        & F.col("expected_value").isNotNull()
    ).select(
        "auction_id", "ad_request_id", "impression_id", "placement",
        F.round("quality_score", 4).alias("quality_score"),
        F.round("expected_value", 2).alias("expected_value"),
    )


def view_overview(views: DataFrame, day, feature: str = "category", currency: str = "USD") -> DataFrame:
    """One row: views, distinct impressions, stores and sessions, sponsored and organic rows."""
    v = views.where(
        (F.col("feature") == feature) & (F.col("currency") == currency) & day_range_filter("received_at", day)
    )
    return v.agg(
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("impression_id").alias("impressions"),
        F.count_distinct("store_id").alias("stores"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_if(F.col("is_sponsored")).alias("sponsored"),
        F.count_if(~F.col("is_sponsored")).alias("organic"),
    )


def day_row_count(df: DataFrame, time_col: str, day, label: str | None = None) -> DataFrame:
    """Rows of one UTC day of ``time_col`` (a timestamp or a date column), one row even when 0."""
    col = df.schema[time_col].dataType.simpleString()
    cond = F.col(time_col) == F.lit(as_date(day)) if col == "date" else day_range_filter(time_col, day)
    out = df.where(cond).agg(F.count(F.lit(1)).alias("rows"))
    return out if label is None else out.select(F.lit(label).alias("source"), "rows")


def day_row_counts(bids: DataFrame, funnel: DataFrame, views: DataFrame, predictions: DataFrame, day) -> DataFrame:
    """Rows of one day in each log (0 when none)."""
    parts = [
        day_row_count(bids, "occurred_at", day, "bid_events"),
        day_row_count(funnel, "auction_at", day, "ad_funnel"),
        day_row_count(views, "received_at", day, "card_views"),
        day_row_count(predictions, "partition_date", day, "ranker_logs"),
    ]
    out = parts[0]
    for one in parts[1:]:
        out = out.unionByName(one)
    return out


def key_cardinality(df: DataFrame, columns, out_names=None) -> DataFrame:
    """Rows plus the number of distinct non-NULL values of each column, in one aggregation."""
    out_names = out_names or columns
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_distinct(c).alias(n) for c, n in zip(columns, out_names)],
    )


def bid_key_cardinality(bids: DataFrame, day) -> DataFrame:
    """Rows and distinct auctions, stores and statuses of the day's bids."""
    return key_cardinality(
        bids.where(day_range_filter("occurred_at", day)),
        ["auction_id", "store_id", "bid_status"], ["auctions", "stores", "statuses"],
    )


def funnel_key_cardinality(funnel: DataFrame, day) -> DataFrame:
    """Rows and distinct auctions, requests, impressions, items and placements of the day's funnel."""
    return key_cardinality(
        funnel.where(day_range_filter("auction_at", day)),
        ["auction_id", "ad_request_id", "impression_id", "item_key", "placement"],
        ["auctions", "requests", "impressions", "items", "placements"],
    )


def _volume(df: DataFrame, name: str, date_col, key: str) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(key).alias("distinct_keys"),
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
    ).select(F.lit(name).alias("source"), "rows", "distinct_keys", "first_date", "last_date")


def recent_volume(bids: DataFrame, funnel: DataFrame, views: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Per log, rows dated on or after ``as_of - days`` (no upper bound)."""
    since = as_date(as_of) - dt.timedelta(days=days)
    lo = dt.datetime(since.year, since.month, since.day, tzinfo=dt.timezone.utc)
    b = bids.where(F.col("partition_date") >= F.lit(since))
    f = funnel.where(F.col("auction_at") >= F.lit(lo))
    v = views.where(F.col("received_at") >= F.lit(lo))
    return _volume(b, "bid_events", F.col("partition_date"), "auction_id").unionByName(
        _volume(f, "ad_funnel", utc_date("auction_at"), "auction_id")).unionByName(
        _volume(v, "card_views", utc_date("received_at"), "impression_id"))


def partition_coverage(tables: dict, date_col: str = "partition_date") -> DataFrame:
    """Per table: latest date, number of distinct dates and earliest date."""
    out = None
    for name, df in tables.items():
        one = df.agg(
            F.max(date_col).alias("latest_date"),
            F.count_distinct(date_col).alias("dates"),
            F.min(date_col).alias("earliest_date"),
        ).select(F.lit(name).alias("source"), "latest_date", "dates", "earliest_date")
        out = one if out is None else out.unionByName(one)
    return out


def latest_rows(df: DataFrame, time_col: str, day, tie_break, n: int = 5, columns=None) -> DataFrame:
    """The day's n newest rows by ``time_col``, ties broken by ``tie_break`` ascending, NULLs last.

    Spark runs this as a per-partition top-n merged into one final top-n, so
    only n rows per partition move.
    """
    rows = df.where(day_range_filter(time_col, day)).orderBy(
        F.col(time_col).desc(), *[F.col(c).asc_nulls_last() for c in tie_break]
    ).limit(n)
    return rows.select(*(columns or df.columns))


def latest_bids(bids: DataFrame, day, n: int = 5) -> DataFrame:
    """The day's n newest bids."""
    return latest_rows(bids, "occurred_at", day,
                       ["auction_id", "store_id", "bid_status", "bid_price", "elimination_reason"], n)


def latest_funnel_rows(funnel: DataFrame, day, n: int = 5) -> DataFrame:
    """The day's n newest candidate rows."""
    return latest_rows(funnel, "auction_at", day,
                       ["auction_id", "ad_request_id", "item_key", "impression_id", "placement"], n,
                       ["auction_id", "ad_request_id", "impression_id", "item_key", "placement", "auction_at"])


def latest_ad_views(views: DataFrame, day, n: int = 5) -> DataFrame:
    """The day's n most recently received sponsored category USD views."""
    v = views.where(F.col("is_sponsored") & (F.col("feature") == "category") & (F.col("currency") == "USD"))
    return latest_rows(v, "received_at", day,
                       ["impression_id", "event_at", "store_id", "session_id", "card_position"], n,
                       ["impression_id", "store_id", "session_id", "card_position", "received_at", "event_at"])


def column_inventory(spark: SparkSession, tables: dict) -> DataFrame:
    """Every column and type of the given tables, with how many of them share the column name.

    Reads only table schemas (file footers), never data rows.
    """
    rows = []
    for table, df in tables.items():
        for pos, fld in enumerate(df.schema.fields, start=1):
            rows.append((table, fld.name.lower(), fld.dataType.simpleString(), pos))
    inv = spark.createDataFrame(rows, "table_name string, column_name string, data_type string, ordinal int")
    shared = inv.groupBy("column_name").agg(F.count_distinct("table_name").cast("int").alias("shared"))
    return inv.join(shared, "column_name").select("table_name", "column_name", "data_type", "ordinal", "shared")


# Reference statements (DuckDB SQL over the raw logs; day 2026-03-09, as-of 2026-03-15).

SCORED_CANDIDATES_SQL = """
SELECT auction_id, ad_request_id, impression_id, placement,
       round(quality_score, 4) AS quality_score, round(expected_value, 2) AS expected_value
FROM ad_funnel
WHERE (auction_at AT TIME ZONE 'UTC')::DATE = DATE '2026-03-09'
  AND quality_score IS NOT NULL AND expected_value IS NOT NULL
"""

VIEW_OVERVIEW_SQL = """
SELECT count(*) AS views, count(DISTINCT impression_id) AS impressions, count(DISTINCT store_id) AS stores,
       count(DISTINCT session_id) AS sessions, count(*) FILTER (WHERE is_sponsored) AS sponsored,
       count(*) FILTER (WHERE NOT is_sponsored) AS organic
FROM card_views
WHERE feature = 'category' AND currency = 'USD' AND (received_at AT TIME ZONE 'UTC')::DATE = DATE '2026-03-09'
"""

DAY_ROW_COUNTS_SQL = """
SELECT 'bid_events' AS source, count(*) AS rows FROM bid_events
WHERE (occurred_at AT TIME ZONE 'UTC')::DATE = DATE '2026-03-09'
UNION ALL SELECT 'ad_funnel', count(*) FROM ad_funnel WHERE (auction_at AT TIME ZONE 'UTC')::DATE = DATE '2026-03-09'
UNION ALL SELECT 'card_views', count(*) FROM card_views
WHERE (received_at AT TIME ZONE 'UTC')::DATE = DATE '2026-03-09'
UNION ALL SELECT 'ranker_logs', count(*) FROM ranker_logs WHERE partition_date = DATE '2026-03-09'
"""

BID_KEY_CARDINALITY_SQL = """
SELECT count(*) AS rows, count(DISTINCT auction_id) AS auctions, count(DISTINCT store_id) AS stores,
       count(DISTINCT bid_status) AS statuses
FROM bid_events WHERE (occurred_at AT TIME ZONE 'UTC')::DATE = DATE '2026-03-09'
"""

FUNNEL_KEY_CARDINALITY_SQL = """
SELECT count(*) AS rows, count(DISTINCT auction_id) AS auctions, count(DISTINCT ad_request_id) AS requests,
       count(DISTINCT impression_id) AS impressions, count(DISTINCT item_key) AS items,
       count(DISTINCT placement) AS placements
FROM ad_funnel WHERE (auction_at AT TIME ZONE 'UTC')::DATE = DATE '2026-03-09'
"""

RECENT_VOLUME_SQL = """
SELECT 'bid_events' AS source, count(*) AS rows, count(DISTINCT auction_id) AS distinct_keys,
       min(partition_date) AS first_date, max(partition_date) AS last_date
FROM bid_events WHERE partition_date >= DATE '2026-03-08'
UNION ALL
SELECT 'ad_funnel', count(*), count(DISTINCT auction_id), min((auction_at AT TIME ZONE 'UTC')::DATE),
       max((auction_at AT TIME ZONE 'UTC')::DATE)
FROM ad_funnel WHERE (auction_at AT TIME ZONE 'UTC')::DATE >= DATE '2026-03-08'
UNION ALL
SELECT 'card_views', count(*), count(DISTINCT impression_id), min((received_at AT TIME ZONE 'UTC')::DATE),
       max((received_at AT TIME ZONE 'UTC')::DATE)
FROM card_views WHERE (received_at AT TIME ZONE 'UTC')::DATE >= DATE '2026-03-08'
"""

PARTITION_COVERAGE_SQL = """
SELECT 'bid_events' AS source, max(partition_date) AS latest_date, count(DISTINCT partition_date) AS dates,
       min(partition_date) AS earliest_date FROM bid_events
UNION ALL
SELECT 'ranker_logs', max(partition_date), count(DISTINCT partition_date), min(partition_date) FROM ranker_logs
"""

LATEST_BIDS_SQL = """
SELECT * FROM bid_events
WHERE (occurred_at AT TIME ZONE 'UTC')::DATE = DATE '2026-03-09'
ORDER BY occurred_at DESC, auction_id NULLS LAST, store_id NULLS LAST, bid_status NULLS LAST,
         bid_price NULLS LAST, elimination_reason NULLS LAST
LIMIT 5
"""

LATEST_FUNNEL_ROWS_SQL = """
SELECT auction_id, ad_request_id, impression_id, item_key, placement, auction_at FROM ad_funnel
WHERE (auction_at AT TIME ZONE 'UTC')::DATE = DATE '2026-03-09'
ORDER BY auction_at DESC, auction_id NULLS LAST, ad_request_id NULLS LAST, item_key NULLS LAST,
         impression_id NULLS LAST, placement NULLS LAST
LIMIT 5
"""

LATEST_AD_VIEWS_SQL = """
SELECT impression_id, store_id, session_id, card_position, received_at, event_at FROM card_views
WHERE is_sponsored AND feature = 'category' AND currency = 'USD'
  AND (received_at AT TIME ZONE 'UTC')::DATE = DATE '2026-03-09'
ORDER BY received_at DESC, impression_id NULLS LAST, event_at NULLS LAST, store_id NULLS LAST,
         session_id NULLS LAST, card_position NULLS LAST
LIMIT 5
"""

COLUMN_INVENTORY_SQL = """
WITH c AS (
  SELECT table_name, lower(column_name) AS column_name, CAST(ordinal_position AS INTEGER) AS ordinal,
         CASE
           WHEN data_type = 'VARCHAR' THEN 'string'
           WHEN data_type = 'BIGINT' THEN 'bigint'
           WHEN data_type = 'INTEGER' THEN 'int'
           WHEN data_type = 'DOUBLE' THEN 'double'
           WHEN data_type = 'BOOLEAN' THEN 'boolean'
           WHEN data_type = 'DATE' THEN 'date'
           WHEN data_type IN ('TIMESTAMP WITH TIME ZONE', 'TIMESTAMP') THEN 'timestamp'
           WHEN data_type = 'MAP(VARCHAR, VARCHAR)' THEN 'map<string,string>'
           ELSE lower(replace(data_type, ' ', ''))
         END AS data_type
  FROM information_schema.columns
  WHERE table_name IN ('bid_events', 'ad_funnel', 'card_views', 'ranker_logs', 'arm_exposures', 'store_tags',
                       'request_lists'))
SELECT table_name, column_name, data_type, ordinal,
       CAST(count(*) OVER (PARTITION BY column_name) AS INTEGER) AS shared
FROM c
"""
