"""Jobs that store auction features, daily key summaries and forecasts with their errors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.columns import utc_date
from adlens.operators import bidding, forecasts
from adlens.operators.auctions import auction_history_features
from adlens.operators.blending import parse_request_lists
from adlens.operators.sketches import daily_key_sketches, rolling_distinct_keys
from adlens.sources.sinks import export_csv
from adlens.sources.tables import LogTables


def _stored(df: DataFrame, target: str, part: str | None = None) -> DataFrame:
    """Write ``df`` to ``target``, by ``part`` if given, and read it back in the same order of columns."""
    writer = df.write.mode("overwrite")
    (writer.partitionBy(part) if part else writer).parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target).select(df.columns)


def history_features_job(tables: LogTables, target: str) -> DataFrame:
    """Every ad candidate with its features of competition and past performance, one partition per day."""
    return _stored(auction_history_features(tables.funnel), target, "day")


def key_summaries_job(tables: LogTables, target: str) -> DataFrame:
    """Store one small summary of the distinct keys per log and day."""
    logs = (
        (tables.bids, "bid_events", F.col("partition_date"), "auction_id"),
        (tables.funnel, "ad_funnel", utc_date("auction_at"), "auction_id"),
        (tables.views, "card_views", utc_date("received_at"), "impression_id"),
    )
    summaries = None
    for log in logs:
        one = daily_key_sketches(*log)
        summaries = one if summaries is None else summaries.unionByName(one)
    return _stored(summaries, target)


def rolling_keys_job(tables: LogTables, target: str) -> DataFrame:
    """Distinct keys per log over rolling weeks and to date, from the summaries stored in ``target``."""
    return rolling_distinct_keys(key_summaries_job(tables, target))


def _judged(forecast: DataFrame, targets: dict, out_dir: str) -> DataFrame:
    stored = _stored(forecast, f"{out_dir.rstrip('/')}/forecasts")
    export_csv(forecasts.squared_errors(stored, targets), f"{out_dir.rstrip('/')}/errors")
    return stored


def win_rate_job(tables: LogTables, out_dir: str) -> DataFrame:
    """Forecast which bids of the last days win, and export the squared error beside the baseline's to ``out_dir/errors``."""
    return _judged(forecasts.win_rate_model(tables.bids), {"won": ("won", "win_probability", "baseline")}, out_dir)


def kpi_forecast_job(request_lists: DataFrame, out_dir: str) -> DataFrame:
    """Forecast the KPIs of the last days' blended pages, and export the errors to ``out_dir/errors``."""
    examples = _stored(forecasts.page_examples(parse_request_lists(request_lists)), f"{out_dir.rstrip('/')}/examples")
    targets = {kpi: (kpi, f"{kpi}_forecast", f"{kpi}_baseline") for kpi in ("revenue", "engagement")}
    return _judged(forecasts.kpi_forecast_model(examples), targets, out_dir)


def bid_optimization_job(tables: LogTables, out_dir: str) -> DataFrame:
    """Learn bid multipliers per item and placement from gains that are stored once in ``out_dir/curves``."""
    return bidding.bid_optimization_model(_stored(bidding.bid_curves(tables.funnel), f"{out_dir.rstrip('/')}/curves"))
