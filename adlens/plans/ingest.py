"""Ingest jobs: load raw log files under a declared schema and store them date-partitioned.

A required column that is missing, or present with an incompatible type,
fails the job before any data is read.  Writes use dynamic partition
overwrite, so re-loading a date replaces that date's partition only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens import schemas
from adlens.functions.columns import json_int, json_text, utc_date
from adlens.sources.session import use_utc
from adlens.sources.tables import conform, normalize_decimals, read_source


def _checked_raw(spark: SparkSession, path: str, table: str, fmt: str) -> DataFrame:
    """Declared columns of the raw files, validated but with their stored types."""
    use_utc(spark)
    raw = read_source(spark, path, fmt)
    conform(raw, schemas.TABLES[table], schemas.REQUIRED[table], table)
    present = {c.lower(): c for c in raw.columns}
    return raw.select(*[
        (F.col(f"`{present[f.name]}`") if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schemas.TABLES[table].fields
    ])


def _store(df: DataFrame, target: str, part: str, columns) -> DataFrame:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target).select(*columns)


def bid_event_ingest(spark: SparkSession, source: str, target: str, fmt: str = "parquet") -> DataFrame:
    """Bids with warehouse decimals normalized (scale 0 to bigint, others to double),
    plus ``bid_day`` (UTC date of the bid), stored by ``partition_date``."""
    raw = normalize_decimals(_checked_raw(spark, source, "bid_events", fmt))
    out = raw.withColumn("bid_day", utc_date("occurred_at"))
    return _store(out, target, "partition_date", out.columns)


def card_view_ingest(spark: SparkSession, source: str, target: str, fmt: str = "parquet") -> DataFrame:
    """Card views with ``view_date`` (UTC receipt date) and the ranking id from the
    JSON properties, stored by ``view_date`` so a late row lands on its receipt day."""
    raw = _checked_raw(spark, source, "card_views", fmt)
    out = raw.withColumns({
        "view_date": utc_date("received_at"),
        "ranking_id": json_text("properties", "ranking_event_id"),
    })
    return _store(out, target, "view_date", out.columns)


def funnel_ingest(spark: SparkSession, source: str, target: str, fmt: str = "parquet") -> DataFrame:
    """Funnel rows with ``auction_day`` and the integer ad rank from pricing metadata,
    stored by ``auction_day``."""
    raw = _checked_raw(spark, source, "ad_funnel", fmt)
    out = raw.withColumns({
        "auction_day": utc_date("auction_at"),
        "ad_rank": json_int("pricing_metadata", "adRank"),
    })
    return _store(out, target, "auction_day", out.columns)


# Reference statements (DuckDB SQL over the raw logs): the rows each ingest stores.

BID_EVENT_INGEST_SQL = """
SELECT auction_id, store_id, CAST(bid_price AS DOUBLE) AS bid_price, bid_status, elimination_reason, occurred_at,
       partition_date, (occurred_at AT TIME ZONE 'UTC')::DATE AS bid_day
FROM bid_events
"""

CARD_VIEW_INGEST_SQL = """
SELECT *, (received_at AT TIME ZONE 'UTC')::DATE AS view_date,
       CASE WHEN json_valid(properties) THEN json_extract_string(properties, '$.ranking_event_id') END AS ranking_id
FROM card_views
"""

FUNNEL_INGEST_SQL = """
SELECT *, (auction_at AT TIME ZONE 'UTC')::DATE AS auction_day,
       CASE WHEN json_valid(pricing_metadata)
             AND json_type(pricing_metadata, '$.adRank') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(pricing_metadata, '$.adRank') AS INTEGER) END AS ad_rank
FROM ad_funnel
"""
