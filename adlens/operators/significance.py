"""Tell an experiment's effect from noise: differences between arms per consumer, with confidence intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.config import BLEND_ARMS
from adlens.operators.experiments import sponsored_product

METRICS = ("requests", "impressions", "sponsored_impressions")
NORMAL_95 = 1.96  # standard errors to each side of a 95 % interval


def assigned_consumers(distinct_exp: DataFrame, arms=BLEND_ARMS) -> DataFrame:
    """``consumer_id``, ``arm`` and ``start`` of consumers who saw exactly one of the arms."""
    seen = distinct_exp.where(F.col("arm").isin(list(arms)) & F.col("consumer_id").isNotNull())
    one = seen.groupBy("consumer_id").agg(F.min("arm").alias("arm"), F.max("arm").alias("other"), F.min("first_exposure_at").alias("start"))
    return one.where("arm = other").drop("other")


def consumer_metrics(consumers: DataFrame, auctions: DataFrame, views: DataFrame, stores: DataFrame, store_kind: str = "Retail") -> DataFrame:
    """Per assigned consumer: distinct paid auctions and card views since the first exposure, 0 if none."""
    number = F.col("consumer_id").cast("decimal(38,0)").alias("consumer_id")
    requests = auctions.select(number, "auction_id", "auction_at").join(consumers, "consumer_id").where("auction_at > start")
    requests = requests.select("consumer_id", "auction_id").distinct().groupBy("consumer_id").agg(F.count("auction_id").alias("requests"))
    kind = stores.where(F.col("store_kind") == store_kind).select("store_id")
    seen = views.select(number, "impression_id", "store_id", "event_at", F.coalesce(sponsored_product(), F.lit(False)).alias("sponsored"))
    seen = seen.join(kind, "store_id", "left_semi").join(consumers, "consumer_id").where("event_at >= start")
    # One row for each impression first: both counts then need no distinct.
    seen = seen.groupBy("consumer_id", "impression_id").agg(F.max("sponsored").alias("sponsored")).where("impression_id is not null")
    seen = seen.groupBy("consumer_id").agg(F.count("*").alias("impressions"), F.count_if("sponsored").alias("sponsored_impressions"))
    joined = consumers.join(requests, "consumer_id", "left").join(seen, "consumer_id", "left")
    return joined.select("consumer_id", "arm", *[F.coalesce(m, F.lit(0)).alias(m) for m in METRICS])


def arm_differences(per_consumer: DataFrame, control: str = BLEND_ARMS[0], treatment: str = BLEND_ARMS[1]) -> DataFrame:
    """One row per metric: the means of both arms, their difference and its 95 % interval.

    The interval comes from the sample variance of each arm.  A mean of an empty
    arm is NULL, and so are the bounds if an arm has fewer than two consumers.
    """
    sides = (("control", control), ("treatment", treatment))
    sums = []
    for side, arm in sides:
        sums.append(F.count_if(F.col("arm") == arm).alias(f"{side}_consumers"))
        for m in METRICS:
            x = F.when(F.col("arm") == arm, F.col(m))
            sums += [F.avg(x).alias(f"{side}_{m}"), F.var_samp(x).alias(f"{side}_{m}_var")]
    rows = per_consumer.agg(*sums)
    error = lambda m: F.sqrt(sum(F.try_divide(F.col(f"{side}_{m}_var"), F.col(f"{side}_consumers")) for side, _ in sides))
    rows = rows.select(F.inline(F.array(*[
        F.struct(
            F.lit(m).alias("metric"),
            "control_consumers",
            "treatment_consumers",
            F.col(f"control_{m}").alias("control_mean"),
            F.col(f"treatment_{m}").alias("treatment_mean"),
            (F.col(f"treatment_{m}") - F.col(f"control_{m}")).alias("difference"),
            (NORMAL_95 * error(m)).alias("margin"),
        )
        for m in METRICS
    ])))
    return rows.withColumns({"ci_low": F.col("difference") - F.col("margin"), "ci_high": F.col("difference") + F.col("margin")}).drop("margin")


# Reference statement (DuckDB SQL over the raw logs, 2026-03-02..2026-03-15).
EXPERIMENT_SIGNIFICANCE_SQL = """
WITH c AS (
  SELECT TRY_CAST(trim(bucket_key) AS DECIMAL(38, 0)) AS consumer_id, min(arm) AS arm, min(first_exposure_at) AS start
  FROM arm_exposures WHERE arm IN ('blend_v2_control', 'blend_v2_treatment')
  GROUP BY 1 HAVING count(DISTINCT arm) = 1 AND consumer_id IS NOT NULL),
r AS (
  SELECT c.consumer_id, count(DISTINCT auction_id) AS n
  FROM c JOIN ad_funnel f ON f.consumer_id::DECIMAL(38, 0) = c.consumer_id
  WHERE true_bid > 0 AND auction_at > start AND (auction_at AT TIME ZONE 'UTC')::DATE BETWEEN '2026-03-02' AND '2026-03-15'
  GROUP BY 1),
v AS (
  SELECT c.consumer_id, count(DISTINCT impression_id) AS n,
         count(DISTINCT impression_id) FILTER (WHERE is_sponsored AND (collection_type IS NULL OR collection_type <> 'sponsored_brand')) AS s
  FROM c JOIN card_views v ON v.consumer_id::DECIMAL(38, 0) = c.consumer_id
  WHERE event_at >= start AND store_id IN (SELECT store_id FROM store_tags WHERE store_kind = 'Retail')
  GROUP BY 1),
m AS (
  SELECT arm, unnest([{'metric': 'requests', 'x': coalesce(r.n, 0)}, {'metric': 'impressions', 'x': coalesce(v.n, 0)},
                      {'metric': 'sponsored_impressions', 'x': coalesce(v.s, 0)}], recursive := true)
  FROM c LEFT JOIN r USING (consumer_id) LEFT JOIN v USING (consumer_id)),
a AS (
  SELECT metric, count(*) FILTER (WHERE arm LIKE '%control') AS nc, count(*) FILTER (WHERE arm LIKE '%treatment') AS nt,
         avg(x) FILTER (WHERE arm LIKE '%control') AS mc, avg(x) FILTER (WHERE arm LIKE '%treatment') AS mt,
         1.96 * sqrt(var_samp(x) FILTER (WHERE arm LIKE '%control') / nc + var_samp(x) FILTER (WHERE arm LIKE '%treatment') / nt) AS e
  FROM m GROUP BY metric)
SELECT metric, nc, nt, mc, mt, mt - mc, mt - mc - e, mt - mc + e FROM a
"""
