"""Forecasts learnt from logged auctions and pages, each judged on days that it has not seen.

Features use only what is known when the forecast is due: outcomes of earlier
learning days, never those of the day itself.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.config import TOP_K, BlendSettings
from adlens.functions.columns import utc_date
from adlens.operators.auctions import unique_rows, won
from adlens.operators.blending import blend_column, slots_needed
from adlens.operators.metrics import slate_scores

HELD_OUT_DAYS = 3
LEARNING_ROWS = 5_000_000  # rows that a model learns from, at most about so many
PRIOR_BIDS = 50  # weight of the overall win rate in that of a store


def last_days(rows: DataFrame, count: int = HELD_OUT_DAYS) -> list[dt.date]:
    """The latest distinct days in ``rows``, newest first."""
    return [r.day for r in rows.where(F.col("day").isNotNull()).select("day").distinct().orderBy(F.desc("day")).limit(count).collect()]


def _sampled(rows: DataFrame, key: str, total: int, most: int) -> DataFrame:
    """About ``most`` of the rows, picked by a hash of ``key``."""
    return rows if total <= most else rows.where(F.pmod(F.xxhash64(key, F.lit("learn")), F.lit(1 << 20)) < int((1 << 20) * most / total))


def bid_features(rows: DataFrame, held_out: Column, baseline: float) -> DataFrame:
    """Add the price, competition, time and store features of every bid.

    ``rows`` holds distinct bids with ``day`` and ``won``.  A store's win rate
    comes from its learning days before the bid's own.
    """
    auction = Window.partitionBy("auction_id")
    by_price = auction.orderBy(F.col("bid_price").asc_nulls_first())
    price = F.log1p(F.greatest(F.coalesce(F.col("bid_price").cast("double"), F.lit(0.0)), F.lit(0.0)))
    hour = 2 * math.pi * F.hour("occurred_at") / 24
    rows = rows.withColumns({
        "price": price,
        "price_squared": price * price,
        "unpriced": F.col("bid_price").isNull().cast("double"),
        "rivals": F.log1p((F.count("*").over(auction) - 1).cast("double")),
        "outbid": F.percent_rank().over(by_price),
        "over_mean": price - F.avg(price).over(auction),
        "hour_sin": F.sin(hour),
        "hour_cos": F.cos(hour),
    })
    learnt = F.when(~held_out, F.col("won").cast("long"))
    daily = rows.groupBy("store_id", "day").agg(F.sum(learnt).alias("wins"), F.count(learnt).alias("bids"))
    before = Window.partitionBy("store_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    total = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    stores = daily.select("store_id", "day", ((total("wins") + PRIOR_BIDS * baseline) / (total("bids") + PRIOR_BIDS)).alias("store_rate"))
    return rows.join(stores, ["store_id", "day"], "left").withColumn("store_rate", F.coalesce("store_rate", F.lit(baseline)))


BID_FEATURES = ["price", "price_squared", "unpriced", "rivals", "outbid", "over_mean", "hour_sin", "hour_cos", "store_rate"]


def win_rate_model(bids: DataFrame, held_out_days: int = HELD_OUT_DAYS, most: int = LEARNING_ROWS) -> DataFrame:
    """The chance of winning of every bid of the last days, by logistic regression over all earlier days.

    Returns the held-out bids, without exact copies, with ``won``,
    ``win_probability`` and ``baseline``, the share of learning bids that won.
    The outcomes of held-out bids enter neither the model nor the features.
    Without learning rows both forecasts are NULL.
    """
    rows = unique_rows(bids).withColumns({"day": utc_date("occurred_at"), "won": won()})
    held_out = F.col("day").isin(last_days(bids.select(utc_date("occurred_at").alias("day")), held_out_days))
    found = rows.where(~held_out).agg(F.count("*").alias("n"), F.avg(F.col("won").cast("double")).alias("rate")).first()
    output = ["auction_id", "store_id", "bid_price", "occurred_at", "won"]
    if not found.n:
        none = F.lit(None).cast("double")
        return rows.where(held_out).select(*output, none.alias("win_probability"), none.alias("baseline"))
    ready = VectorAssembler(inputCols=BID_FEATURES, outputCol="features").transform(bid_features(rows, held_out, found.rate))
    learning = _sampled(ready.where(~held_out), "auction_id", found.n, most).select("features", F.col("won").cast("double").alias("label"))
    model = LogisticRegression(regParam=1e-4, maxIter=50).fit(learning)
    chance = vector_to_array("probability")[1].alias("win_probability")
    return model.transform(ready.where(held_out)).select(*output, chance, F.lit(found.rate).alias("baseline"))


PAGE_FEATURES = ["alpha", "ads", "organic", "worth", "best_worth", "ad_clicks", "organic_clicks", "shared", "worth_by_alpha", "clicks_by_alpha"]
ALPHAS = (5.0, 10.0, 20.0, 40.0, 80.0)


def page_examples(parsed: DataFrame, alphas=ALPHAS, k: int = TOP_K) -> DataFrame:
    """Each request's features and the revenue and engagement of its page, blended at one of several weights.

    A hash of the request id deals the weights, so that they are independent of
    everything else about a request.  A page with fewer than ``k`` slots has no KPIs.
    """
    total = lambda entries, field: F.aggregate(entries, F.lit(0.0), lambda a, e: a + F.coalesce(e[field].cast("double"), F.lit(0.0)))
    grid = F.array(*[F.lit(a) for a in alphas])
    dealt = parsed.withColumn("slots", slots_needed(k)).withColumn("alpha", F.element_at(grid, (F.pmod(F.xxhash64("ad_request_id", F.lit("alpha")), F.lit(len(alphas))) + 1).cast("int")))
    best = F.sort_array(F.transform("ads", lambda a: F.coalesce(a["revenue"], F.lit(0.0))), asc=False)
    rows = dealt.withColumns({
        "worth": total(F.col("ads"), "revenue"),
        "best_worth": F.aggregate(F.slice(best, 1, k), F.lit(0.0), lambda a, x: a + x),
        "ad_clicks": total(F.col("ads"), "engagement"),
        "organic_clicks": total(F.slice("organic", 1, k), "engagement"),
        "shared": F.size(F.array_intersect(F.transform("ads", lambda a: a["item_key"]), F.transform("organic", lambda o: o["item_key"]))).cast("double"),
        "page": slate_scores(blend_column(settings=BlendSettings(), alpha=F.col("alpha"), beta=F.lit(BlendSettings().beta), max_slots=F.col("slots")), k, prefix=""),
    })
    return rows.select(
        "ad_request_id", "day", "alpha",
        F.size("ads").cast("double").alias("ads"), F.size("organic").cast("double").alias("organic"),
        "worth", "best_worth", "ad_clicks", "organic_clicks", "shared",
        (F.col("best_worth") * F.log("alpha")).alias("worth_by_alpha"), (F.col("ad_clicks") * F.log("alpha")).alias("clicks_by_alpha"),
        F.col("page.revenue").alias("revenue"), F.col("page.engagement").alias("engagement"),
    )


def kpi_forecast_model(examples: DataFrame, held_out_days: int = HELD_OUT_DAYS, most: int = LEARNING_ROWS) -> DataFrame:
    """Revenue and engagement of the last days' pages, forecast from request features and the blend's ad weight.

    One row per held-out request of ``examples`` that has both KPIs (stored
    first, since every model reads them): the weight, and for each KPI its value, the forecast of a
    linear regression over all earlier days, and the mean of those days as
    baseline.  Without learning rows the forecasts are NULL.
    """
    # Filtered here, since a filter on computed KPIs would blend every page again.
    examples = examples.where("revenue is not null and engagement is not null")
    held_out = F.col("day").isin(last_days(examples, held_out_days))
    learning, judged = examples.where(~held_out), examples.where(held_out)
    means = learning.agg(F.count("*").alias("n"), F.avg("revenue").alias("revenue"), F.avg("engagement").alias("engagement")).first()
    ready = VectorAssembler(inputCols=PAGE_FEATURES, outputCol="features")
    judged, learning = ready.transform(judged), ready.transform(_sampled(learning, "ad_request_id", means.n, most))
    columns = ["ad_request_id", "day", "alpha"]
    for kpi in ("revenue", "engagement"):
        forecast = f"{kpi}_forecast"
        if means.n:
            model = LinearRegression(labelCol=kpi, predictionCol=forecast, regParam=1e-3, solver="normal").fit(learning)
            judged = model.transform(judged)
        else:
            judged = judged.withColumn(forecast, F.lit(None).cast("double"))
        judged = judged.withColumn(f"{kpi}_baseline", F.lit(means[kpi]).cast("double"))
        columns += [kpi, forecast, f"{kpi}_baseline"]
    return judged.select(columns)


def squared_errors(forecasts: DataFrame, targets: dict[str, tuple[str, str, str]]) -> DataFrame:
    """One row for each target, by name (value, forecast, baseline): rows and both mean squared errors."""
    error = lambda value, guess: F.avg(F.pow(F.col(value).cast("double") - F.col(guess), 2))
    sums = forecasts.agg(F.count("*").alias("n"), *[
        e for name, (value, forecast, baseline) in targets.items()
        for e in (error(value, forecast).alias(f"{name}_model"), error(value, baseline).alias(f"{name}_baseline"))
    ])
    return sums.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("target"), F.col("n").alias("rows"), F.col(f"{name}_model").alias("squared_error"), F.col(f"{name}_baseline").alias("baseline_error"))
        for name in targets
    ])))
