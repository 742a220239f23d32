"""Grouped quantiles that never gather a group into one task.

``approx_quantiles`` is Spark's ``percentile_approx`` (a mergeable sketch).
``exact_quantiles`` finds, per group and probability p, the smallest value v
with at least ``ceil(p * n)`` values <= v, by repeated bucket counts.  A sketch
names some values that cut a group into buckets of similar size; each of these
values gets a bucket of its own.  Rows are counted by bucket, and only the bucket
with the wanted rank is looked at again, until it holds a single value.  Every
round leaves a small share of the rows, whatever their distribution, and no task
ever orders them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCURACY = 10000
CUTS = 100  # values that cut a group in each round


def approx_quantiles(df: DataFrame, group: str, value: str, probs, accuracy: int = ACCURACY) -> DataFrame:
    """``(group, p0, p1, ...)`` with ``percentile_approx`` per group."""
    q = df.groupBy(group).agg(F.percentile_approx(value, list(probs), accuracy).alias("_q"))
    return q.select(group, *[F.col("_q")[i].alias(f"p{i}") for i in range(len(probs))])


def _buckets(vals: DataFrame, bands: DataFrame, cuts: int) -> list:
    """Number, smallest and greatest value of each bucket within the bands, in order per group and probability."""
    above, under = F.col("low").isNull() | (F.col("v") > F.col("low")), F.col("high").isNull() | (F.col("v") < F.col("high"))
    inside = vals.join(F.broadcast(bands), "g").where(above & under).select("g", "pi", "v")
    edges = inside.groupBy("g", "pi").agg(F.array_distinct(F.percentile_approx("v", [i / cuts for i in range(1, cuts)], 10 * cuts)).alias("edges"))
    # The edges are taken once: a sketch merged anew may give others.
    edges = vals.sparkSession.createDataFrame(edges.collect(), edges.schema)
    below = F.size(F.filter("edges", lambda e: e < F.col("v")))
    bucket = 2 * below + F.array_contains("edges", F.col("v")).cast("int")
    counts = inside.join(F.broadcast(edges), ["g", "pi"]).groupBy("g", "pi", bucket.alias("bucket"))
    return counts.agg(F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high")).orderBy("g", "pi", "bucket").collect()


def exact_quantiles(df: DataFrame, group: str, value: str, probs, cuts: int = CUTS, stored: bool = False) -> DataFrame:
    """``(group, p0, p1, ...)``: exact lower quantiles, one column per probability.

    Meant for a modest number of groups: each round gathers ``2 * cuts`` counts
    per group and probability, however many values there are.  ``stored=True``
    says ``df`` is already materialized (for example checkpointed), so it
    is read as is.
    """
    probs = list(probs)
    spark = df.sparkSession
    vals = df.select(F.col(group).alias("g"), F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    # Several passes read the values: save them once to the shared checkpoint
    # folder so upstream work (such as slate folds) is not repeated.
    if not stored:
        vals = vals.checkpoint(eager=True)
    sizes = {r.g: r["count"] for r in vals.where(F.col("g").isNotNull()).groupBy("g").count().collect()}
    schema = vals.select("g").schema.add("pi", "integer").add("low", "double").add("high", "double")
    ranks = {(g, i): max(math.ceil(p * n), 1) for g, n in sizes.items() for i, p in enumerate(probs)}
    bands, answers = {key: (None, None) for key in ranks}, {}
    while bands:
        found: dict = {}
        for r in _buckets(vals, spark.createDataFrame([(*key, *band) for key, band in bands.items()], schema), cuts):
            found.setdefault((r.g, r.pi), []).append(r)
        for key, buckets in found.items():
            at = 0
            while ranks[key] > buckets[at].n:
                ranks[key] -= buckets[at].n
                at += 1
            hit = buckets[at]
            low, high = bands.pop(key)
            if hit.low == hit.high or math.isnan(hit.low):
                answers[key] = hit.low
            else:
                bands[key] = (buckets[at - 1].high if at else low, buckets[at + 1].low if at + 1 < len(buckets) else high)
    out = [(g, *[answers.get((g, i)) for i in range(len(probs))]) for g in sorted(sizes)]
    schema = vals.select(F.col("g").alias(group)).schema
    for i in range(len(probs)):
        schema = schema.add(f"p{i}", "double")
    return spark.createDataFrame(out, schema)
