"""Distinct keys of any range of days, from small stored summaries of each day.

A summary is a HyperLogLog sketch.  Sketches of several days merge into that of
their union, so a key seen on many days counts once, and a range is answered
without reading the logs again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# 2**15 registers: a standard error of about 0.6 %, at up to 16 kB a day and log.
SKETCH_BITS = 15


def daily_key_sketches(log: DataFrame, source: str, day: Column, key: str, bits: int = SKETCH_BITS) -> DataFrame:
    """``source``, ``day`` and ``keys``, the sketch of a log's distinct keys on each of its days."""
    # Sketches ignore empty text, so every key gets a first letter.
    marked = F.concat(F.lit("k"), F.col(key))
    return log.select(F.lit(source).alias("source"), day.alias("day"), marked.alias("key")).groupBy("source", "day").agg(F.hll_sketch_agg("key", F.lit(bits)).alias("keys"))


def rolling_distinct_keys(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Per source and day: approximate distinct keys of the last ``days`` days, and of all days so far.

    Days without rows have no summary; they count as part of the range all the same.
    """
    ordered = Window.partitionBy("source").orderBy(F.unix_date("day"))
    merged = lambda window: F.hll_sketch_estimate(F.hll_union_agg("keys").over(window)).cast("double")
    return sketches.select(
        "source",
        "day",
        merged(ordered.rangeBetween(1 - days, Window.currentRow)).alias("week_keys"),
        merged(ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias("keys_to_date"),
    )


# Reference statement (DuckDB SQL over the raw logs): the exact counts.
ROLLING_DISTINCT_KEYS_SQL = """
WITH k AS (
  SELECT DISTINCT 'bid_events' AS source, partition_date AS day, auction_id AS key FROM bid_events
  UNION SELECT 'ad_funnel', (auction_at AT TIME ZONE 'UTC')::DATE, auction_id FROM ad_funnel
  UNION SELECT 'card_views', (received_at AT TIME ZONE 'UTC')::DATE, impression_id FROM card_views)
SELECT d.source, d.day, count(DISTINCT k.key) FILTER (WHERE k.day > d.day - 7) AS week_keys, count(DISTINCT k.key) AS keys_to_date
FROM (SELECT DISTINCT source, day FROM k) d JOIN k ON k.source = d.source AND k.day <= d.day GROUP BY ALL
"""
