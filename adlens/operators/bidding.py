"""Bid adjustments that leave advertisers the most value, learnt by replaying logged auctions.

A shown ad costs its advertiser the expected value that it was ranked by.  A
lower bid pays less for every ad shown, but wins fewer places.  The replay scales
the bid of one candidate at a time and holds its rivals fixed.  The number of
ads that the blended page took from an auction stays as logged, so an ad is
shown if it would still be among that many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.columns import utc_date
from adlens.operators.auctions import unique_rows
from adlens.operators.forecasts import HELD_OUT_DAYS, last_days

STEPS = 20  # multipliers tried, evenly spaced up to an engagement's worth
PRIOR_CANDIDATES = 20  # weight of all candidates of a placement in the choice for one item


def needed_steps(funnel: DataFrame, worth: float = 1.0) -> DataFrame:
    """Every ad candidate with the lowest step at which its scaled bid is still shown.

    The step is NULL if no step up to ``STEPS`` is enough, or if the auction showed
    no ad.  A bid equal to its rival's counts as shown.  Missing and negative
    values count as 0, and such candidates have no step.
    """
    contest = ["auction_id", "placement", "day"]
    rows = unique_rows(funnel).select(
        "auction_id", "placement", "item_key", utc_date("auction_at").alias("day"),
        F.col("impression_id").isNotNull().alias("shown"),
        F.greatest(F.coalesce("expected_value", F.lit(0.0)), F.lit(0.0)).alias("value"),
    )
    every = Window.partitionBy(contest)
    placed = rows.withColumns({"n": F.count_if("shown").over(every), "at": F.row_number().over(every.orderBy(F.desc("value")))})
    value_at = lambda place: F.coalesce(F.max(F.when(F.col("at") == place, F.col("value"))).over(every), F.lit(0.0))
    # The rival to beat is the n-th best of the others.
    rival = F.when(F.col("at") <= F.col("n"), value_at(F.col("n") + 1)).otherwise(value_at(F.col("n")))
    step = F.greatest(F.ceil(STEPS * F.col("rival") / (worth * F.col("value"))), F.lit(1))
    return placed.withColumn("rival", rival).select(
        *contest, "item_key", "value",
        F.when((F.col("n") > 0) & (F.col("value") > 0) & (F.col("rival") <= worth * F.col("value")), F.least(step, F.lit(STEPS))).cast("int").alias("step"),
    )


def bid_curves(funnel: DataFrame, worth: float = 1.0, held_out_days: int = HELD_OUT_DAYS) -> DataFrame:
    """Per item and placement, what its advertiser gains at each step: on the learning days and on the last ones.

    A gain is the worth of the shown ads less their cost.  The sums are combined
    before the shuffle, so an item with many candidates is no burden.
    """
    rows = needed_steps(funnel, worth)
    held_out = F.coalesce(F.col("day").isin(last_days(funnel.select(utc_date("auction_at").alias("day")), held_out_days)), F.lit(False))

    def gains(when):
        return F.array(*[
            F.sum(F.when(when & (F.col("step") <= k), F.col("value")).otherwise(0.0)) * (worth * (STEPS - k) / STEPS)
            for k in range(1, STEPS + 1)
        ])

    return rows.groupBy("item_key", "placement").agg(
        F.count_if(~held_out).alias("candidates"), F.count_if(held_out).alias("held_out_candidates"),
        gains(~held_out).alias("gains"), gains(held_out).alias("held_out_gains"),
    )


def _best_step(gains):
    """The step with the largest gain; of equal ones the highest, which changes a bid least."""
    return F.array_max(F.transform(gains, lambda g, i: F.struct(g.alias("gain"), (i + 1).alias("step"))))["step"]


def bid_optimization_model(curves: DataFrame, worth: float = 1.0) -> DataFrame:
    """The bid multiplier for each item and placement, and what it gains on days that it wasn't learnt from.

    ``curves`` comes from ``bid_curves`` with the same ``worth``: the value of an
    engagement to its advertiser, as a multiple of the logged bid.  Items with
    few candidates lean on all candidates of their placement.  ``baseline_gain`` is
    what one multiplier for the whole placement gains.  Without learning rows
    the multiplier is ``worth``.
    """
    total = curves.groupBy(F.col("placement").alias("of")).agg(
        F.sum("candidates").alias("all"), F.array(*[F.sum(F.col("gains")[k]) for k in range(STEPS)]).alias("usual"))
    both = curves.join(total, F.col("placement").eqNullSafe(F.col("of")))
    weight = PRIOR_CANDIDATES / F.greatest("all", F.lit(1))
    chosen = both.withColumns({
        "step": _best_step(F.zip_with("gains", "usual", lambda own, usual: own + weight * usual)),
        "usual_step": _best_step(F.col("usual")),
    })
    return chosen.select(
        "item_key", "placement", "candidates", (F.col("step") * worth / STEPS).alias("multiplier"), "held_out_candidates",
        F.element_at("held_out_gains", F.col("step")).alias("gain"),
        F.element_at("held_out_gains", F.col("usual_step")).alias("baseline_gain"),
    )
