"""Blend evaluation over stored requests: slates, metrics, day trends and weight searches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.config import TOP_K, BlendSettings
from adlens.operators.blending import (
    FIXED_SLATE_SQL,
    PARSED_REQUESTS_SQL,
    blend_column,
    blended_slate_sql,
    fixed_slate_column,
    slots_needed,
)
from adlens.operators.metrics import ad_load, slate_metrics_columns, slate_scores


def with_slates(parsed: DataFrame, settings: BlendSettings = BlendSettings(), k: int = TOP_K) -> DataFrame:
    """Add ``fixed_slate`` and ``blended_slate``, the latter complete for its first ``k`` slots at least."""
    return parsed.withColumn("slots", slots_needed(k)).withColumns({
        "fixed_slate": fixed_slate_column(),
        "blended_slate": blend_column(settings=settings, max_slots=F.col("slots")),
    }).drop("slots")


def request_slate_metrics(parsed: DataFrame, settings: BlendSettings = BlendSettings(), k: int = TOP_K,
                          keep=("ad_request_id",)) -> DataFrame:
    """Per request: ad load, engagement and revenue of the served and the blended slate."""
    return with_slates(parsed, settings, k).select(*keep, *slate_metrics_columns("fixed_slate", "blended_slate", k))


def cross_list_duplicates(parsed: DataFrame) -> DataFrame:
    """Per request: distinct item keys in both lists, and repeated keys within the ad list."""
    ad_keys = F.transform("ads", lambda e: e["item_key"])
    org_keys = F.transform("organic", lambda e: e["item_key"])
    ad_distinct = F.array_distinct(F.filter(ad_keys, lambda k: k.isNotNull()))
    org_distinct = F.array_distinct(F.filter(org_keys, lambda k: k.isNotNull()))
    return parsed.select(
        "ad_request_id",
        F.when(F.col("ads").isNotNull() & F.col("organic").isNotNull(),
               F.size(F.array_intersect(ad_distinct, org_distinct))).cast("int").alias("shared_items"),
        F.when(F.col("ads").isNotNull(), F.size("ads") - F.size(ad_distinct)).cast("int").alias("repeated_ads"),
    )


def daily_blend_metrics(metrics: DataFrame) -> DataFrame:
    """Per request day: number of requests and the mean of each slate metric."""
    names = ["fixed_ad_load", "blended_ad_load", "fixed_revenue", "blended_revenue",
             "fixed_engagement", "blended_engagement"]
    return metrics.groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"),
        *[F.avg(n).alias(n) for n in names],
    )


def _turning_points(alphas, beta: float) -> Column:
    """Grid places from which on the blend can differ from the place before, first place included.

    A blend depends on the weights only through which ads beat which organic
    items.  With ``beta`` fixed, ``revenue + alpha * engagement`` only rises or
    only falls along the grid (also in floating point), so each of these
    outcomes changes once at most, and bisection finds where.
    """
    grid, n = F.array(*[F.lit(float(a)) for a in alphas]), len(alphas)

    def turns(ad, item):
        wins = lambda at: (ad["revenue"] + F.get(grid, at) * ad["engagement"]) > F.lit(beta) * item["engagement"]

        def halve(found, _):
            middle = F.shiftright(found["low"] + found["high"], 1)
            turned = wins(middle) != wins(F.lit(0))
            # A missing score never turns anything.
            return F.when(found["low"] >= found["high"], found).when(turned, F.struct(found["low"].alias("low"), middle.alias("high"))).otherwise(
                F.struct((middle + 1).alias("low"), found["high"].alias("high")))

        steps = F.sequence(F.lit(1), F.lit(n.bit_length()))
        # Where the last place is like the first, so are all others.
        return F.when(wins(F.lit(n - 1)) != wins(F.lit(0)), F.aggregate(steps, F.struct(F.lit(0).alias("low"), F.lit(n).alias("high")), halve, lambda s: s["low"]))

    points = F.flatten(F.transform("ads", lambda a: F.transform("organic", lambda o: turns(a, o))))
    return F.array_sort(F.array_distinct(F.concat(F.array(F.lit(0)), F.filter(points, lambda p: p.isNotNull()))))


def _grid_loads(parsed: DataFrame, alphas, beta: float | None, settings: BlendSettings, k: int) -> DataFrame:
    """One row per (request, alpha) with the metrics of the served page and of the blend at that weight.

    With a fixed ``beta``, a request is blended once for each stretch of the
    grid on which its blend can't change; otherwise ``beta`` follows ``alpha``
    and each weight gets a blend.  It is all array work within a row, so nothing
    is shuffled before the aggregation by weight.
    """
    grid, n = F.array(*[F.lit(float(a)) for a in alphas]), len(alphas)
    if beta is not None and settings.mode == "as_coded" and beta == 0:
        beta = None  # this mode takes a beta of 0 for alpha
    starts = F.sequence(F.lit(0), F.lit(n - 1)) if beta is None else _turning_points(alphas, float(beta))
    # Requests without lists get no stretches, and thus no rows; a filter would parse all lists twice.
    starts = F.when(F.col("ads").isNotNull() & F.col("organic").isNotNull(), starts)
    pages = parsed.select("ads", "organic", slots_needed(k).alias("slots"), ad_load(fixed_slate_column(), k).alias("fixed_ad_load"), starts.alias("starts"))

    def metrics_from(start, i):
        alpha = F.get(grid, start)
        slate = blend_column(settings=settings, alpha=alpha, beta=alpha if beta is None else F.lit(float(beta)), max_slots=F.col("slots"))
        until = F.coalesce(F.get("starts", i + 1), F.lit(n)) - 1
        return F.struct(F.sequence(start, until).alias("places"), slate_scores(slate, k, prefix="blended_").alias("scores"))

    stretches = pages.select("fixed_ad_load", F.explode(F.transform("starts", metrics_from)).alias("m"))
    placed = stretches.select("fixed_ad_load", "m.scores.*", F.explode("m.places").alias("place"))
    return placed.select(F.get(grid, F.col("place")).alias("alpha"), "fixed_ad_load", "blended_ad_load", "blended_revenue", "blended_engagement")


SWEEP_ALPHAS = (5, 10, 20, 40, 80)


def blend_parameter_sweep(parsed: DataFrame, alphas=SWEEP_ALPHAS, settings: BlendSettings = BlendSettings(),
                          k: int = TOP_K) -> DataFrame:
    """Blended ad load, revenue and engagement (means over non-NULL values) for each alpha, beta = alpha."""
    loads = _grid_loads(parsed, alphas, None, settings, k)
    return loads.groupBy("alpha").agg(
        F.avg("blended_ad_load").alias("mean_ad_load"),
        F.avg("blended_revenue").alias("mean_revenue"),
        F.avg("blended_engagement").alias("mean_engagement"),
        F.count("blended_ad_load").alias("requests"),
    )


CALIBRATION_ALPHAS = tuple(x / 2 for x in range(0, 401))


def blend_alpha_calibration(parsed: DataFrame, alphas=CALIBRATION_ALPHAS, beta: float = 20.0,
                            settings: BlendSettings = BlendSettings(), k: int = TOP_K) -> DataFrame:
    """Smallest alpha on the grid whose mean blended ad load reaches the served mean.

    Every alpha group holds every request, so the served mean is computed in
    the same per-alpha aggregation.
    """
    per_alpha = _grid_loads(parsed, alphas, beta, settings, k).groupBy("alpha").agg(
        F.avg("blended_ad_load").alias("blended_mean"),
        F.avg("fixed_ad_load").alias("fixed_mean"),
    )
    ok = F.col("blended_mean") >= F.col("fixed_mean")
    return per_alpha.agg(
        F.min(F.when(ok, F.col("alpha"))).alias("alpha"),
        F.min_by("blended_mean", F.when(ok, F.col("alpha"))).alias("blended_mean"),
        F.max("fixed_mean").alias("fixed_mean"),
    )


# Reference statement (DuckDB SQL over ``request_lists``).

CROSS_LIST_DUPLICATES_SQL = """
WITH p AS (""" + PARSED_REQUESTS_SQL + """)
SELECT ad_request_id,
  CASE WHEN ads IS NOT NULL AND organic IS NOT NULL THEN
    CAST(len(list_intersect(list_distinct(list_transform(ads, lambda x: x.item_key)),
                            list_distinct(list_transform(organic, lambda x: x.item_key)))) AS INTEGER) END AS shared_items,
  CASE WHEN ads IS NOT NULL THEN
    CAST(len(ads) - len(list_distinct(list_transform(ads, lambda x: x.item_key))) AS INTEGER) END AS repeated_ads
FROM p
"""


def _slate_metrics_sql(slate: str, prefix: str, k: int = TOP_K) -> str:
    """DuckDB expressions of ad load and discounted engagement and revenue of one slate column."""
    def discounted(field):
        return (f"CASE WHEN len({slate}) >= {k} AND list_bool_and(list_transform({slate}[1:{k}], "
                f"lambda x: x.{field} IS NOT NULL)) THEN list_sum(list_transform(range({k}), "
                f"lambda i: {slate}[i + 1].{field} / log2(i + 2))) END")
    return (f"CAST(CASE WHEN {slate} IS NOT NULL THEN len(list_filter({slate}[1:{k}], lambda x: x.revenue > 0)) END "
            f"AS INTEGER) AS {prefix}ad_load, {discounted('engagement')} AS {prefix}engagement, "
            f"{discounted('revenue')} AS {prefix}revenue")


def _slates_sql() -> str:
    return f"""
WITH f AS ({FIXED_SLATE_SQL}),
b AS ({blended_slate_sql()}),
p AS ({PARSED_REQUESTS_SQL}),
s AS (SELECT f.ad_request_id, p.day, f.slate AS fixed_slate, b.slate AS blended_slate
      FROM f JOIN b USING (ad_request_id) JOIN p USING (ad_request_id))
"""


SLATE_METRICS_SQL = _slates_sql() + f"""
SELECT ad_request_id, fixed_ad_load, blended_ad_load, fixed_engagement, blended_engagement, fixed_revenue,
       blended_revenue
FROM (SELECT ad_request_id, {_slate_metrics_sql('fixed_slate', 'fixed_')},
             {_slate_metrics_sql('blended_slate', 'blended_')} FROM s)
"""

METRIC_SUMMARY_EXACT_SQL = f"""
WITH m AS ({SLATE_METRICS_SQL}),
u AS (
  SELECT 'fixed_ad_load' AS metric, CAST(fixed_ad_load AS DOUBLE) AS v FROM m
  UNION ALL SELECT 'blended_ad_load', CAST(blended_ad_load AS DOUBLE) FROM m
  UNION ALL SELECT 'fixed_engagement', fixed_engagement FROM m
  UNION ALL SELECT 'blended_engagement', blended_engagement FROM m
  UNION ALL SELECT 'fixed_revenue', fixed_revenue FROM m
  UNION ALL SELECT 'blended_revenue', blended_revenue FROM m)
SELECT metric, avg(v) AS mean,
       list_sort(list(v) FILTER (WHERE v IS NOT NULL))[CAST(ceil(0.25 * count(v)) AS BIGINT)] AS q1,
       list_sort(list(v) FILTER (WHERE v IS NOT NULL))[CAST(ceil(0.5 * count(v)) AS BIGINT)] AS median,
       list_sort(list(v) FILTER (WHERE v IS NOT NULL))[CAST(ceil(0.75 * count(v)) AS BIGINT)] AS q3,
       count(v) AS non_null
FROM u GROUP BY metric
"""

SLOT_HISTOGRAM_SQL = _slates_sql() + f"""
, g AS (SELECT 'fixed' AS slate UNION ALL SELECT 'blended'),
t AS (SELECT CAST(range AS INTEGER) AS slot FROM range({TOP_K}))
SELECT g.slate, t.slot,
       (SELECT count(*) FROM s
        WHERE (CASE WHEN g.slate = 'fixed' THEN s.fixed_slate ELSE s.blended_slate END)[t.slot + 1].revenue <> 0)
         AS ads
FROM g, t
"""

DAILY_BLEND_METRICS_SQL = _slates_sql() + f"""
SELECT day, count(*) AS requests, avg(fixed_ad_load) AS fixed_ad_load, avg(blended_ad_load) AS blended_ad_load,
       avg(fixed_revenue) AS fixed_revenue, avg(blended_revenue) AS blended_revenue,
       avg(fixed_engagement) AS fixed_engagement, avg(blended_engagement) AS blended_engagement
FROM (SELECT day, {_slate_metrics_sql('fixed_slate', 'fixed_')}, {_slate_metrics_sql('blended_slate', 'blended_')}
      FROM s)
GROUP BY day
"""

BLEND_PARAMETER_SWEEP_SQL = f"""
WITH b AS ({blended_slate_sql(alphas=SWEEP_ALPHAS, beta='alpha')})
SELECT alpha, avg(blended_ad_load) AS mean_ad_load, avg(blended_revenue) AS mean_revenue,
       avg(blended_engagement) AS mean_engagement, count(blended_ad_load) AS requests
FROM (SELECT alpha, {_slate_metrics_sql('slate', 'blended_')} FROM b)
GROUP BY alpha
"""

BLEND_ALPHA_CALIBRATION_SQL = f"""
WITH b AS ({blended_slate_sql(alphas=CALIBRATION_ALPHAS, beta='20.0')}),
f AS ({FIXED_SLATE_SQL}),
fixed AS (SELECT avg(fixed_ad_load) AS fixed_mean FROM (SELECT {_slate_metrics_sql('slate', 'fixed_')} FROM f)),
per AS (SELECT alpha, avg(blended_ad_load) AS blended_mean
        FROM (SELECT alpha, {_slate_metrics_sql('slate', 'blended_')} FROM b) GROUP BY alpha),
hit AS (SELECT min(alpha) AS alpha FROM per, fixed WHERE blended_mean >= fixed_mean)
SELECT hit.alpha, (SELECT blended_mean FROM per WHERE per.alpha = hit.alpha) AS blended_mean, fixed.fixed_mean
FROM hit, fixed
"""
