"""Experiment readout: exposed auctions and card views per arm and day, and lift.

Everything stays in Spark: daily counts, pivots and lift are aggregations and
conditional expressions over the (small) per-day tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.config import BLEND_ARMS
from adlens.functions.columns import day_range_filter, safe_ratio, utc_date


def paid_auctions(funnel: DataFrame, start, end) -> DataFrame:
    """Candidates with a positive true bid in ``[start, end]``; consumer id as text."""
    return funnel.where((F.col("true_bid") > 0) & day_range_filter("auction_at", start, end)).select(
        "auction_id",
        F.col("consumer_id").cast("string").alias("consumer_id"),
        "auction_at",
        utc_date("auction_at").alias("auction_day"),
    )


def bucket_key_number(c: str = "bucket_key"):
    """Bucket key read as a whole number: blanks ignored, fraction rounded half away from zero."""
    return F.trim(F.col(c)).try_cast("decimal(38,0)")


def distinct_exposures(exposures: DataFrame) -> DataFrame:
    """Distinct (numeric consumer id, arm, first exposure) over all arms; non-numeric keys give NULL."""
    return exposures.select(
        bucket_key_number().alias("consumer_id"), "arm", "first_exposure_at"
    ).distinct()


def arm_sizes(distinct_exp: DataFrame) -> DataFrame:
    """Distinct exposure records per arm."""
    return distinct_exp.groupBy("arm").agg(F.count(F.lit(1)).alias("exposures"))


def arm_exposures(exposures: DataFrame, arms=BLEND_ARMS) -> DataFrame:
    """Exposure rows of the listed arms, bucket key as text."""
    return exposures.where(F.col("arm").isin(list(arms))).select(
        F.col("bucket_key").cast("string").alias("bucket_key"), "arm", "first_exposure_at"
    )


def exposed_auctions(auctions: DataFrame, exposures: DataFrame, arms=BLEND_ARMS) -> DataFrame:
    """Paid auctions paired with exposures of the listed arms strictly before the auction.

    The bucket key must equal the consumer id as exact text.  Repeated
    exposure or funnel rows multiply pairs.
    """
    e = arm_exposures(exposures, arms).withColumnRenamed("bucket_key", "consumer_id")
    return auctions.join(e, "consumer_id").where(
        F.col("auction_at") > F.col("first_exposure_at")
    ).select("arm", "auction_day", "auction_id")


def daily_requests(exposed: DataFrame) -> DataFrame:
    """Distinct exposed auctions per arm and day."""
    return exposed.groupBy("arm", F.col("auction_day").alias("day")).agg(
        F.count_distinct("auction_id").alias("requests")
    )


def request_totals(exposed: DataFrame) -> DataFrame:
    """Per arm: distinct auctions over the range, days with data and auctions per day."""
    agg = exposed.groupBy("arm").agg(
        F.count_distinct("auction_id").alias("requests"),
        F.count_distinct("auction_day").alias("days"),
    )
    return agg.select("arm", "requests", "days", safe_ratio(F.col("requests"), F.col("days")).alias("requests_per_day"))


def approx_auction_count(auctions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct auctions (relative standard error ``rsd``)."""
    return auctions.agg(F.approx_count_distinct("auction_id", rsd).cast("double").alias("approx_auctions"))


def exposed_impressions(views: DataFrame, stores: DataFrame, distinct_exp: DataFrame,
                        store_kind: str = "Retail") -> DataFrame:
    """Card views in stores of one kind by consumers at or after first exposure.

    A store with two matching tag rows, or a consumer with several exposure
    rows, multiplies views.
    """
    kind = stores.where(F.col("store_kind") == store_kind).select("store_id")
    exp = distinct_exp.where(F.col("consumer_id").isNotNull()).select(
        F.col("consumer_id").alias("exposed_id"), "arm", "first_exposure_at"
    )
    v = views.where(F.col("consumer_id").isNotNull()).select(
        "impression_id", "consumer_id", "store_id", "is_sponsored", "collection_type", "event_at", "event_date"
    )
    joined = v.join(kind, "store_id").join(
        exp, F.col("consumer_id").cast("decimal(38,0)") == F.col("exposed_id")
    )
    return joined.where(F.col("event_at") >= F.col("first_exposure_at")).select(
        "arm", "event_date", "impression_id", "consumer_id", "store_id", "is_sponsored", "collection_type"
    )


def store_kind_impressions(views: DataFrame, stores: DataFrame, distinct_exp: DataFrame) -> DataFrame:
    """Per arm and store kind: exposed card views and sponsored-product views.

    A store counts once per distinct kind it is tagged with (repeated tag
    rows collapse); views of stores without a kind are left out.
    """
    kinds = stores.where(F.col("store_kind").isNotNull()).select("store_id", "store_kind").distinct()
    exp = distinct_exp.where(F.col("consumer_id").isNotNull()).select(
        F.col("consumer_id").alias("exposed_id"), "arm", "first_exposure_at"
    )
    v = views.where(F.col("consumer_id").isNotNull()).select(
        "consumer_id", "store_id", "is_sponsored", "collection_type", "event_at"
    )
    joined = v.join(kinds, "store_id").join(
        exp, F.col("consumer_id").cast("decimal(38,0)") == F.col("exposed_id")
    ).where(F.col("event_at") >= F.col("first_exposure_at"))
    return joined.groupBy("arm", "store_kind").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.count_if(F.coalesce(sponsored_product(), F.lit(False))).alias("sponsored_impressions"),
    )


def sponsored_product(is_sponsored="is_sponsored", collection_type="collection_type"):
    """Sponsored card that is not a sponsored-brand unit."""
    ct = F.col(collection_type)
    return F.col(is_sponsored) & (ct.isNull() | (ct != "sponsored_brand"))


def daily_impressions(exposed: DataFrame) -> DataFrame:
    """Per arm and day: exposed views and sponsored-product views."""
    return exposed.groupBy("arm", "event_date").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.count_if(F.coalesce(sponsored_product(), F.lit(False))).alias("sponsored_impressions"),
    )


def impression_totals(daily: DataFrame) -> DataFrame:
    """Per arm: sums over days, days with data, sponsored share and per-day means."""
    agg = daily.groupBy("arm").agg(
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("sponsored_impressions").cast("bigint").alias("sponsored_impressions"),
        F.count(F.lit(1)).alias("days"),
    )
    return agg.select(
        "arm",
        "impressions",
        "sponsored_impressions",
        "days",
        (F.lit(100.0) * safe_ratio(F.col("sponsored_impressions"), F.col("impressions"))).alias("sponsored_share_pct"),
        safe_ratio(F.col("impressions"), F.col("days")).alias("impressions_per_day"),
        safe_ratio(F.col("sponsored_impressions"), F.col("days")).alias("sponsored_per_day"),
    )


def _is_control(arm):
    return F.lower(arm).contains("control")


def _is_treatment(arm):
    return F.lower(arm).contains("treatment") & ~F.lower(arm).contains("control")


def arm_roles(arms_df: DataFrame, arm_col: str = "arm") -> DataFrame:
    """Control = greatest arm name containing 'control'; treatment = greatest containing
    'treatment' but not 'control' (case-insensitive).  A missing role gives no row."""
    a = F.col(arm_col)
    picked = arms_df.agg(
        F.max(F.when(_is_control(a), a)).alias("control"),
        F.max(F.when(_is_treatment(a), a)).alias("treatment"),
    )
    return picked.select(
        F.inline(F.array(
            F.struct(F.lit("control").alias("role"), F.col("control").alias("arm")),
            F.struct(F.lit("treatment").alias("role"), F.col("treatment").alias("arm")),
        ))
    ).where(F.col("arm").isNotNull())


def pivot_arms(daily: DataFrame, metric: str, arms, day_col: str = "day") -> DataFrame:
    """One row per day, one column per listed arm; missing values become 0."""
    p = daily.groupBy(day_col).pivot("arm", list(arms)).agg(F.sum(metric))
    return p.select(day_col, *[F.coalesce(F.col(a), F.lit(0)).cast("bigint").alias(a) for a in arms])


LIFT_METRICS = (("requests", "requests"), ("impressions", "impressions"), ("sponsored", "sponsored_impressions"))


def daily_lift(requests_daily: DataFrame, impressions_daily: DataFrame,
               control: str = BLEND_ARMS[0], treatment: str = BLEND_ARMS[1]) -> DataFrame:
    """Per day: treatment/control ratio and percent change of requests, impressions and
    sponsored impressions.  Absent values count as 0; a zero control gives NULL."""
    arms = [control, treatment]
    r = requests_daily.where(F.col("arm").isin(arms)).select(
        "arm", F.col("day"), F.col("requests").alias("v_requests"),
        F.lit(None).cast("bigint").alias("v_impressions"), F.lit(None).cast("bigint").alias("v_sponsored"))
    i = impressions_daily.where(F.col("arm").isin(arms)).select(
        "arm", F.col("event_date").alias("day"), F.lit(None).cast("bigint").alias("v_requests"),
        F.col("impressions").alias("v_impressions"), F.col("sponsored_impressions").alias("v_sponsored"))
    both = r.unionByName(i)
    aggs = []
    for short, _ in LIFT_METRICS:
        for role, arm in (("c", control), ("t", treatment)):
            aggs.append(F.coalesce(F.sum(F.when(F.col("arm") == arm, F.col(f"v_{short}"))), F.lit(0)).alias(f"{role}_{short}"))
    per_day = both.groupBy("day").agg(*aggs)
    cols = ["day"]
    for short, _ in LIFT_METRICS:
        c, t = F.col(f"c_{short}"), F.col(f"t_{short}")
        cols.append(safe_ratio(t, c).alias(f"{short}_ratio"))
        cols.append((F.lit(100.0) * safe_ratio(t - c, c)).alias(f"{short}_pct_change"))
    return per_day.select(*cols)


def mean_daily_lift(lift: DataFrame) -> DataFrame:
    """Unweighted mean of the non-NULL daily ratios of each metric."""
    return lift.agg(*[F.avg(f"{short}_ratio").alias(f"mean_{short}_ratio") for short, _ in LIFT_METRICS])


def lift_summary(totals: DataFrame, arms=BLEND_ARMS) -> DataFrame:
    """Percent change of impressions and sponsored impressions, and the point change of
    sponsored share, treatment against control.  No rows unless both roles resolve."""
    t = totals.where(F.col("arm").isin(list(arms)))
    a = F.col("arm")

    def pick(col, role_test):
        return F.max_by(F.col(col), F.when(role_test(a), a))

    one = t.agg(
        F.max(F.when(_is_control(a), a)).alias("c_arm"),
        F.max(F.when(_is_treatment(a), a)).alias("t_arm"),
        pick("impressions", _is_control).alias("c_imp"),
        pick("impressions", _is_treatment).alias("t_imp"),
        pick("sponsored_impressions", _is_control).alias("c_sp"),
        pick("sponsored_impressions", _is_treatment).alias("t_sp"),
        pick("sponsored_share_pct", _is_control).alias("c_share"),
        pick("sponsored_share_pct", _is_treatment).alias("t_share"),
    )

    def pct(tc, cc):
        return F.lit(100.0) * safe_ratio(F.col(tc) - F.col(cc), F.col(cc))

    rows = one.where(F.col("c_arm").isNotNull() & F.col("t_arm").isNotNull()).select(
        F.inline(F.array(
            F.struct(F.lit("impressions_pct_change").alias("metric"), pct("t_imp", "c_imp").alias("value")),
            F.struct(F.lit("sponsored_impressions_pct_change").alias("metric"), pct("t_sp", "c_sp").alias("value")),
            F.struct(F.lit("sponsored_share_point_change").alias("metric"),
                     (F.col("t_share") - F.col("c_share")).cast("double").alias("value")),
        ))
    )
    return rows.select(
        "metric",
        "value",
        F.when(F.col("value") > 0, "Higher in Treatment").when(F.col("value") <= 0, "Lower in Treatment").alias("direction"),
    )


# Reference statements (DuckDB SQL over the raw logs; range 2026-03-02..2026-03-15,
# blending arms).

PAID_AUCTIONS_SQL = """
SELECT auction_id, CAST(consumer_id AS VARCHAR) AS consumer_id, auction_at,
       (auction_at AT TIME ZONE 'UTC')::DATE AS auction_day
FROM ad_funnel
WHERE true_bid > 0 AND (auction_at AT TIME ZONE 'UTC')::DATE BETWEEN DATE '2026-03-02' AND DATE '2026-03-15'
"""

DISTINCT_EXPOSURES_SQL = """
SELECT DISTINCT TRY_CAST(trim(bucket_key) AS DECIMAL(38,0)) AS consumer_id, arm, first_exposure_at
FROM arm_exposures
"""

ARM_SIZES_SQL = """
SELECT arm, count(*) AS exposures FROM (""" + DISTINCT_EXPOSURES_SQL + """) GROUP BY arm
"""

EXPOSED_AUCTIONS_SQL = """
SELECT e.arm, p.auction_day, p.auction_id
FROM (""" + PAID_AUCTIONS_SQL + """) p
JOIN arm_exposures e ON e.bucket_key = p.consumer_id AND e.first_exposure_at < p.auction_at
WHERE e.arm IN ('blend_v2_control', 'blend_v2_treatment')
"""

EXPERIMENT_REQUEST_READOUT_SQL = """
SELECT arm, auction_day AS day, count(DISTINCT auction_id) AS requests
FROM (""" + EXPOSED_AUCTIONS_SQL + """) GROUP BY arm, auction_day
"""

REQUEST_TOTALS_SQL = """
SELECT arm, count(DISTINCT auction_id) AS requests, count(DISTINCT auction_day) AS days,
       count(DISTINCT auction_id) / count(DISTINCT auction_day) AS requests_per_day
FROM (""" + EXPOSED_AUCTIONS_SQL + """) GROUP BY arm
"""

EXPOSED_IMPRESSIONS_SQL = """
SELECT e.arm, v.event_date, v.impression_id, v.consumer_id, v.store_id, v.is_sponsored, v.collection_type
FROM card_views v
JOIN store_tags s ON s.store_id = v.store_id AND s.store_kind = 'Retail'
JOIN (""" + DISTINCT_EXPOSURES_SQL + """) e ON e.consumer_id = CAST(v.consumer_id AS DECIMAL(38,0))
WHERE v.event_at >= e.first_exposure_at
"""

DAILY_IMPRESSIONS_SQL = """
SELECT arm, event_date, count(*) AS impressions,
       count(*) FILTER (WHERE is_sponsored AND (collection_type IS NULL OR collection_type <> 'sponsored_brand'))
         AS sponsored_impressions
FROM (""" + EXPOSED_IMPRESSIONS_SQL + """) GROUP BY arm, event_date
"""

IMPRESSION_TOTALS_SQL = """
SELECT arm, CAST(sum(impressions) AS BIGINT) AS impressions,
       CAST(sum(sponsored_impressions) AS BIGINT) AS sponsored_impressions, count(*) AS days,
       100.0 * sum(sponsored_impressions) / NULLIF(sum(impressions), 0) AS sponsored_share_pct,
       sum(impressions) / count(*) AS impressions_per_day,
       sum(sponsored_impressions) / count(*) AS sponsored_per_day
FROM (""" + DAILY_IMPRESSIONS_SQL + """) GROUP BY arm
"""

ARM_ROLES_SQL = """
SELECT * FROM (
  SELECT 'control' AS role, max(arm) FILTER (WHERE lower(arm) LIKE '%control%') AS arm FROM arm_exposures
  UNION ALL
  SELECT 'treatment', max(arm) FILTER (WHERE lower(arm) LIKE '%treatment%' AND lower(arm) NOT LIKE '%control%')
  FROM arm_exposures
) WHERE arm IS NOT NULL
"""

ARM_PIVOT_SQL = """
SELECT day,
       CAST(coalesce(sum(requests) FILTER (WHERE arm = 'blend_v2_control'), 0) AS BIGINT) AS blend_v2_control,
       CAST(coalesce(sum(requests) FILTER (WHERE arm = 'blend_v2_treatment'), 0) AS BIGINT) AS blend_v2_treatment
FROM (""" + EXPERIMENT_REQUEST_READOUT_SQL + """) GROUP BY day
"""

DAILY_LIFT_SQL = """
WITH r AS (""" + EXPERIMENT_REQUEST_READOUT_SQL + """),
     i AS (""" + DAILY_IMPRESSIONS_SQL + """),
     days AS (SELECT day FROM r WHERE arm IN ('blend_v2_control', 'blend_v2_treatment')
              UNION SELECT event_date FROM i WHERE arm IN ('blend_v2_control', 'blend_v2_treatment')),
     v AS (
       SELECT d.day,
         coalesce((SELECT requests FROM r WHERE r.day = d.day AND arm = 'blend_v2_control'), 0) AS rc,
         coalesce((SELECT requests FROM r WHERE r.day = d.day AND arm = 'blend_v2_treatment'), 0) AS rt,
         coalesce((SELECT impressions FROM i WHERE i.event_date = d.day AND arm = 'blend_v2_control'), 0) AS ic,
         coalesce((SELECT impressions FROM i WHERE i.event_date = d.day AND arm = 'blend_v2_treatment'), 0) AS it,
         coalesce((SELECT sponsored_impressions FROM i WHERE i.event_date = d.day AND arm = 'blend_v2_control'), 0)
           AS sc,
         coalesce((SELECT sponsored_impressions FROM i WHERE i.event_date = d.day AND arm = 'blend_v2_treatment'), 0)
           AS st
       FROM days d)
SELECT day,
       rt / NULLIF(rc, 0) AS requests_ratio, 100.0 * (rt - rc) / NULLIF(rc, 0) AS requests_pct_change,
       it / NULLIF(ic, 0) AS impressions_ratio, 100.0 * (it - ic) / NULLIF(ic, 0) AS impressions_pct_change,
       st / NULLIF(sc, 0) AS sponsored_ratio, 100.0 * (st - sc) / NULLIF(sc, 0) AS sponsored_pct_change
FROM v
"""

MEAN_DAILY_LIFT_SQL = """
SELECT avg(requests_ratio) AS mean_requests_ratio, avg(impressions_ratio) AS mean_impressions_ratio,
       avg(sponsored_ratio) AS mean_sponsored_ratio
FROM (""" + DAILY_LIFT_SQL + """)
"""

EXPERIMENT_IMPRESSION_READOUT_SQL = """
WITH t AS (SELECT * FROM (""" + IMPRESSION_TOTALS_SQL + """)
           WHERE arm IN ('blend_v2_control', 'blend_v2_treatment')),
     c AS (SELECT * FROM t WHERE lower(arm) LIKE '%control%' ORDER BY arm DESC LIMIT 1),
     tr AS (SELECT * FROM t WHERE lower(arm) LIKE '%treatment%' AND lower(arm) NOT LIKE '%control%'
            ORDER BY arm DESC LIMIT 1),
     v AS (
       SELECT 'impressions_pct_change' AS metric,
              100.0 * (tr.impressions - c.impressions) / NULLIF(c.impressions, 0) AS value FROM c, tr
       UNION ALL
       SELECT 'sponsored_impressions_pct_change',
              100.0 * (tr.sponsored_impressions - c.sponsored_impressions) / NULLIF(c.sponsored_impressions, 0)
       FROM c, tr
       UNION ALL
       SELECT 'sponsored_share_point_change', tr.sponsored_share_pct - c.sponsored_share_pct FROM c, tr)
SELECT metric, value,
       CASE WHEN value > 0 THEN 'Higher in Treatment' WHEN value <= 0 THEN 'Lower in Treatment' END AS direction
FROM v
"""

STORE_KIND_IMPRESSIONS_SQL = """
SELECT e.arm, s.store_kind, count(*) AS impressions,
       count(*) FILTER (WHERE v.is_sponsored AND (v.collection_type IS NULL OR v.collection_type <> 'sponsored_brand'))
         AS sponsored_impressions
FROM card_views v
JOIN (SELECT DISTINCT store_id, store_kind FROM store_tags WHERE store_kind IS NOT NULL) s ON s.store_id = v.store_id
JOIN (""" + DISTINCT_EXPOSURES_SQL + """) e ON e.consumer_id = CAST(v.consumer_id AS DECIMAL(38,0))
WHERE v.event_at >= e.first_exposure_at
GROUP BY e.arm, s.store_kind
"""
