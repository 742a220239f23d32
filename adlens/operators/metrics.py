"""Slate metrics: ad load, position-discounted utility, slot histograms and summaries.

Per-request metrics are array expressions (no shuffle).  Summaries aggregate
with map-side partial aggregation; exact quantiles use a distributed two-pass
selection (see :mod:`adlens.operators.quantiles`) instead of gathering a
metric's values into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.config import TOP_K
from adlens.operators.quantiles import ACCURACY, exact_quantiles

METRIC_NAMES = (
    "fixed_ad_load",
    "blended_ad_load",
    "fixed_engagement",
    "blended_engagement",
    "fixed_revenue",
    "blended_revenue",
)


def _c(x):
    return F.col(x) if isinstance(x, str) else x


def discounted_sum(slate: str | Column, field: str, k: int = TOP_K) -> Column:
    """Sum over slots i < k of ``field / log2(i + 2)``.

    NULL when the slate is NULL or shorter than k, or a summed field is NULL.
    """
    if k < 1:
        raise ValueError("k must be >= 1")
    s = _c(slate)
    terms = F.transform(F.slice(s, 1, k), lambda e, i: e[field] / F.log2(i + F.lit(2)))
    total = F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t)
    return F.when(F.size(s) >= k, total)


def ad_load(slate: str | Column, k: int = TOP_K) -> Column:
    """Entries with revenue > 0 among the first k slots; NULL for a NULL slate."""
    if k < 1:
        raise ValueError("k must be >= 1")
    s = _c(slate)
    return F.when(s.isNotNull(), F.size(F.filter(F.slice(s, 1, k), lambda e: e["revenue"] > 0))).cast("int")


def slate_scores(slate: Column, k: int = TOP_K, prefix: str = "") -> Column:
    """Struct of ad load, discounted engagement and discounted revenue of one slate.

    The slate expression is bound once (through a one-element ``transform``),
    so an expensive slate such as the blend fold is evaluated a single time.
    """
    return F.element_at(
        F.transform(
            F.array(slate),
            lambda s: F.struct(
                ad_load(s, k).alias(f"{prefix}ad_load"),
                discounted_sum(s, "engagement", k).alias(f"{prefix}engagement"),
                discounted_sum(s, "revenue", k).alias(f"{prefix}revenue"),
            ),
        ),
        1,
    )


def slate_metrics_columns(fixed: str | Column, blended: str | Column, k: int = TOP_K) -> list[Column]:
    """The six per-request metric columns of a served and a blended slate."""
    return [
        ad_load(fixed, k).alias("fixed_ad_load"),
        ad_load(blended, k).alias("blended_ad_load"),
        discounted_sum(fixed, "engagement", k).alias("fixed_engagement"),
        discounted_sum(blended, "engagement", k).alias("blended_engagement"),
        discounted_sum(fixed, "revenue", k).alias("fixed_revenue"),
        discounted_sum(blended, "revenue", k).alias("blended_revenue"),
    ]


def slate_metrics(slates: DataFrame, k: int = TOP_K, fixed: str = "fixed_slate",
                  blended: str = "blended_slate", keep=("ad_request_id",)) -> DataFrame:
    """One row per request with ad load, engagement and revenue of both slates."""
    return slates.select(*keep, *slate_metrics_columns(fixed, blended, k))


def ad_slot_flags(slate: str | Column, k: int = TOP_K) -> Column:
    """Array of k booleans: slot i holds an entry with revenue non-NULL and != 0."""
    s = _c(slate)
    return F.transform(
        F.sequence(F.lit(0), F.lit(k - 1)),
        lambda i: F.coalesce(F.try_element_at(s, i + 1)["revenue"] != 0, F.lit(False)),
    )


def slot_histogram_from_flags(df: DataFrame, flag_cols: dict, k: int = TOP_K) -> DataFrame:
    """Slot histogram from stored :func:`ad_slot_flags` columns (one per slate label)."""
    sums = [
        F.count_if(F.coalesce(F.get(F.col(col), slot), F.lit(False))).alias(f"{label}__{slot}")
        for label, col in flag_cols.items()
        for slot in range(k)
    ]
    totals = df.agg(*sums)
    rows = F.array(*[
        F.struct(F.lit(label).alias("slate"), F.lit(slot).alias("slot"),
                 F.coalesce(F.col(f"{label}__{slot}"), F.lit(0)).cast("bigint").alias("ads"))
        for label in flag_cols
        for slot in range(k)
    ])
    return totals.select(F.inline(rows))


def slot_histogram(slates: DataFrame, slate_cols: dict, k: int = TOP_K) -> DataFrame:
    """Requests with an ad (revenue non-NULL and != 0) at each slot 0..k-1, per slate.

    One global aggregation of ``len(slate_cols) * k`` conditional counts; no
    slate is exploded.  Exactly ``len(slate_cols) * k`` rows, 0 where no ad.
    """
    sums = []
    for label, col in slate_cols.items():
        for slot in range(k):
            entry = F.get(_c(col), slot)
            hit = entry.isNotNull() & entry["revenue"].isNotNull() & (entry["revenue"] != 0)
            sums.append(F.count_if(hit).alias(f"{label}__{slot}"))
    totals = slates.agg(*sums)
    rows = F.array(*[
        F.struct(
            F.lit(label).alias("slate"),
            F.lit(slot).alias("slot"),
            F.coalesce(F.col(f"{label}__{slot}"), F.lit(0)).cast("bigint").alias("ads"),
        )
        for label in slate_cols
        for slot in range(k)
    ])
    return totals.select(F.inline(rows))


def _long_metrics(metrics: DataFrame, names) -> DataFrame:
    return metrics.select(
        F.inline(F.array(*[
            F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names
        ]))
    )


def metric_summary(metrics: DataFrame, names=METRIC_NAMES, exact: bool = False,
                   probs=(0.25, 0.5, 0.75), labels=("q1", "median", "q3")) -> DataFrame:
    """One row per metric: mean, quartiles and the count of non-NULL values.

    ``exact=False`` is one aggregation with Spark's approximate percentile
    (rank error at most ``n / 10000``).  ``exact=True`` returns, for each p,
    the smallest value with at least a fraction p of the values at or below
    it; the long metric table is checkpointed once so the upstream work
    (slate folds) runs a single time for the counts and all quantile passes.
    """
    long = _long_metrics(metrics, names).where(F.col("value").isNotNull())
    if exact:
        long = long.checkpoint(eager=True)
        base = long.groupBy("metric").agg(F.avg("value").alias("mean"), F.count(F.lit(1)).alias("non_null"))
        q = exact_quantiles(long, "metric", "value", probs, stored=True)
        q = q.select("metric", *[F.col(f"p{i}").alias(lbl) for i, lbl in enumerate(labels)])
        stats = base.join(q, "metric", "left")
    else:
        stats = long.groupBy("metric").agg(
            F.avg("value").alias("mean"),
            F.count(F.lit(1)).alias("non_null"),
            F.percentile_approx("value", list(probs), ACCURACY).alias("_q"),
        ).select("metric", "mean", "non_null", *[F.col("_q")[i].alias(lbl) for i, lbl in enumerate(labels)])
    all_metrics = metrics.sparkSession.createDataFrame([(n,) for n in names], "metric string")
    out = all_metrics.join(F.broadcast(stats), "metric", "left")
    return out.select(
        "metric",
        "mean",
        *labels,
        F.coalesce(F.col("non_null"), F.lit(0)).cast("bigint").alias("non_null"),
    )
