"""Experiment readout jobs with CSV report export."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adlens.config import BLEND_ARMS
from adlens.operators import experiments as X
from adlens.sources.sinks import export_csv
from adlens.sources.tables import LogTables


def exposed_auction_pairs(tables: LogTables, start, end, arms=BLEND_ARMS) -> DataFrame:
    """Paid auctions of ``[start, end]`` after first exposure to one of ``arms``."""
    return X.exposed_auctions(X.paid_auctions(tables.funnel, start, end), tables.exposures, arms)


def experiment_request_readout(tables: LogTables, start, end, csv_path: str, arms=BLEND_ARMS) -> DataFrame:
    """Distinct exposed paid auctions per arm and day, exported as CSV ordered by day and arm."""
    # The daily table is small; saving it lets the export and the result share it.
    daily = X.daily_requests(exposed_auction_pairs(tables, start, end, arms)).checkpoint(eager=True)
    export_csv(daily, csv_path, order_by=("day", "arm"))
    return daily


def exposed_card_views(tables: LogTables, store_kind: str = "Retail") -> DataFrame:
    """Card views in stores of ``store_kind`` at or after the viewer's first exposure."""
    return X.exposed_impressions(tables.views, tables.stores, X.distinct_exposures(tables.exposures), store_kind)


def experiment_impression_readout(tables: LogTables, csv_path: str, arms=BLEND_ARMS) -> DataFrame:
    """Exposed card views per arm summarized as treatment-versus-control change.

    Exports the daily per-arm impression table as CSV with a header.
    """
    # The daily table is small (arms x days); saving it once lets the export
    # and the summary share it instead of joining the views twice.
    daily = X.daily_impressions(exposed_card_views(tables)).checkpoint(eager=True)
    export_csv(daily, csv_path, order_by=("event_date", "arm"))
    return X.lift_summary(X.impression_totals(daily), arms)
