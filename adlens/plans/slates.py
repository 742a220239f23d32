"""Slate jobs: served-page metrics from raw logs and the blend evaluation over stored requests."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adlens.config import TOP_K, BlendSettings
from adlens.operators.blending import fixed_slate_column, parse_request_lists
from adlens.operators.evaluation import with_slates
from adlens.operators.metrics import (
    METRIC_NAMES,
    ad_load,
    discounted_sum,
    ad_slot_flags,
    metric_summary,
    slate_metrics_columns,
    slot_histogram_from_flags,
)
from adlens.plans.requests import backfill_requests
from adlens.sources.tables import LogTables

SERVED_METRICS = ("fixed_ad_load", "fixed_engagement", "fixed_revenue")


def served_metrics(requests: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per request: ad load and discounted engagement and revenue of the page as served."""
    slate = fixed_slate_column()
    return requests.select(
        "day",
        "ad_request_id",
        ad_load(slate, k).alias("fixed_ad_load"),
        discounted_sum(slate, "engagement", k).alias("fixed_engagement"),
        discounted_sum(slate, "revenue", k).alias("fixed_revenue"),
    )


def served_page_metrics(tables: LogTables, start, end, requests_target: str, k: int = TOP_K,
                        resume: bool = False, days_per_job: int = 7) -> DataFrame:
    """Build matched requests for ``[start, end]`` from raw logs, then summarize the served pages.

    Three rows (ad load, engagement, revenue): mean, exact median and
    non-NULL count.  Requests are written per day first, so the summary reads
    a stored table instead of re-running assembly.
    """
    requests = backfill_requests(tables, start, end, requests_target, resume=resume, days_per_job=days_per_job)
    metrics = served_metrics(requests, k)
    summary = metric_summary(metrics, SERVED_METRICS, exact=True, probs=(0.5,), labels=("median",))
    return summary.select("metric", "mean", "median", "non_null")


def blend_evaluation(request_lists: DataFrame, out_dir: str, settings: BlendSettings = BlendSettings(),
                     k: int = TOP_K) -> DataFrame:
    """Parse stored requests, build served and blended slates, score both and summarize.

    Writes the per-request metrics table (partitioned by day, with per-slot
    ad flags of both slates) to ``out_dir/slate_metrics`` and the slot
    histograms of both slates to ``out_dir/slot_histogram``.  Histograms and
    summary are computed from the written table, so the blend runs once.
    """
    spark = request_lists.sparkSession
    base = out_dir.rstrip("/")
    slates = with_slates(parse_request_lists(request_lists), settings, k)
    metrics = slates.select(
        "day", "ad_request_id", *slate_metrics_columns("fixed_slate", "blended_slate", k),
        ad_slot_flags("fixed_slate", k).alias("fixed_ad_slots"),
        ad_slot_flags("blended_slate", k).alias("blended_ad_slots"),
    )
    metrics.write.mode("overwrite").partitionBy("day").parquet(f"{base}/slate_metrics")
    stored = spark.read.schema(metrics.schema).parquet(f"{base}/slate_metrics")
    hist = slot_histogram_from_flags(stored, {"fixed": "fixed_ad_slots", "blended": "blended_ad_slots"}, k)
    hist.write.mode("overwrite").parquet(f"{base}/slot_histogram")
    return metric_summary(stored, METRIC_NAMES, exact=False)


__all__ = ["blend_evaluation", "served_metrics", "served_page_metrics"]


def _served_metrics_sql() -> str:
    from adlens.operators.assembly import PAGE_REQUESTS_BACKFILL_SQL
    from adlens.operators.blending import fixed_slate_sql

    slates = fixed_slate_sql(PAGE_REQUESTS_BACKFILL_SQL.replace("SELECT * FROM pr\n", "SELECT * FROM pr"),
                             keys="day, ad_request_id")
    return f"""
WITH fs AS ({slates}),
m AS (
  SELECT
    CASE WHEN slate IS NOT NULL THEN len(list_filter(slate[1:12], lambda x: x.revenue > 0)) END AS fixed_ad_load,
    CASE WHEN len(slate) >= 12 AND list_bool_and(list_transform(slate[1:12], lambda x: x.engagement IS NOT NULL))
         THEN list_sum(list_transform(range(12), lambda i: slate[i + 1].engagement / log2(i + 2))) END
      AS fixed_engagement,
    CASE WHEN len(slate) >= 12 AND list_bool_and(list_transform(slate[1:12], lambda x: x.revenue IS NOT NULL))
         THEN list_sum(list_transform(range(12), lambda i: slate[i + 1].revenue / log2(i + 2))) END AS fixed_revenue
  FROM fs),
u AS (
  SELECT 'fixed_ad_load' AS metric, CAST(fixed_ad_load AS DOUBLE) AS v FROM m
  UNION ALL SELECT 'fixed_engagement', fixed_engagement FROM m
  UNION ALL SELECT 'fixed_revenue', fixed_revenue FROM m)
SELECT metric, avg(v) AS mean,
       list_sort(list(v) FILTER (WHERE v IS NOT NULL))[CAST(ceil(0.5 * count(v)) AS BIGINT)] AS median,
       count(v) AS non_null
FROM u GROUP BY metric
"""


# Reference statement (DuckDB SQL over the raw logs, 2026-03-02..2026-03-15).
SERVED_PAGE_METRICS_SQL = _served_metrics_sql()
