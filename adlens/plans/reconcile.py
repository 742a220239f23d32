"""Reconciliation job: missing auctions explained, with day summaries alongside."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adlens.operators import reconcile as R
from adlens.sources.tables import LogTables


def missing_auction_report_job(tables: LogTables, day, out_dir: str) -> DataFrame:
    """Explain the day's auctions missing from the funnel by status, reason and store.

    Writes the report, the day's bid status summary and its placement
    summary under ``out_dir`` and returns the report.
    """
    base = out_dir.rstrip("/")
    missing = R.missing_auctions(tables.bids, tables.funnel, day)
    report = R.missing_auction_report(missing)
    report.write.mode("overwrite").parquet(f"{base}/missing_auction_report")
    R.bid_status_summary(tables.bids, day).write.mode("overwrite").parquet(f"{base}/bid_status_summary")
    R.placement_summary(tables.funnel, day).write.mode("overwrite").parquet(f"{base}/placement_summary")
    return tables.spark.read.parquet(f"{base}/missing_auction_report")
