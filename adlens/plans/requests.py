"""Daily request-assembly jobs and the restartable backfill."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from adlens.functions.columns import as_date
from adlens.operators import assembly
from adlens.sources.sinks import read_stage, write_days
from adlens.sources.tables import LogTables


def _days(start, end):
    d, last = as_date(start), as_date(end)
    while d <= last:
        yield d
        d += dt.timedelta(days=1)


def ad_lists_job(tables: LogTables, day, target: str) -> DataFrame:
    """Build the day's unique-context ad lists and store them as that day's partition of ``target``."""
    df = assembly.build_ad_lists(tables.funnel, tables.views, day)
    write_days(df, target, [day])
    return read_stage(tables.spark, target, assembly.AD_LIST_COLUMNS, day)


def organic_lists_job(tables: LogTables, day, target: str) -> DataFrame:
    """Build the day's unique-context organic lists and store them as that day's partition of ``target``."""
    df = assembly.build_organic_lists(tables.views, tables.predictions, day)
    write_days(df, target, [day])
    return read_stage(tables.spark, target, assembly.ORGANIC_LIST_COLUMNS, day)


def page_requests_job(tables: LogTables, day, target: str) -> DataFrame:
    """Match the day's ad and organic lists and store the requests as that day's partition."""
    df = assembly.build_requests(tables.funnel, tables.views, tables.predictions, day)
    write_days(df, target, [day])
    return read_stage(tables.spark, target, assembly.REQUEST_COLUMNS, day)


PROGRESS = "_progress"


def finished_days(tables: LogTables, target: str) -> set:
    """Days recorded as complete in ``target``'s progress log (empty if none)."""
    path = f"{target.rstrip('/')}/{PROGRESS}"
    try:
        rows = tables.spark.read.parquet(path).select("day").distinct().collect()
    except Exception as err:  # the log does not exist before the first finished batch
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return set()
        raise
    return {r["day"] for r in rows}


def backfill_requests(tables: LogTables, start, end, target: str, resume: bool = True,
                      days_per_job: int = 7) -> DataFrame:
    """Matched page requests for every day of ``[start, end]``, one partition per day.

    Days are processed in batches of ``days_per_job``; each batch is one plan
    in which every grouping, uniqueness test and join is keyed by day, so it
    equals the union of single-day runs.  After a batch commits, its days are
    appended to a progress log under ``target``.  With ``resume=True`` a
    restart skips logged days and completes the rest; ``resume=False``
    recomputes and replaces every day of the range and no other day.
    """
    spark = tables.spark
    done = finished_days(tables, target) if resume else set()
    pending = [d for d in _days(start, end) if d not in done]
    for i in range(0, len(pending), max(days_per_job, 1)):
        batch = pending[i:i + max(days_per_job, 1)]
        df = assembly.build_requests(tables.funnel, tables.views, tables.predictions, batch[0], batch[-1])
        write_days(df, target, batch)
        stamp = dt.datetime.now(dt.timezone.utc)
        spark.createDataFrame([(d, stamp) for d in batch], "day date, finished_at timestamp").write.mode(
            "append").parquet(f"{target.rstrip('/')}/{PROGRESS}")
    return read_stage(spark, target, assembly.REQUEST_COLUMNS, start, end)


def requests_in_range(tables: LogTables, start, end) -> DataFrame:
    """Matched requests of ``[start, end]`` as a lazy plan, without writing."""
    return assembly.build_requests(tables.funnel, tables.views, tables.predictions, start, end).select(
        *assembly.REQUEST_COLUMNS)


__all__ = [
    "ad_lists_job",
    "backfill_requests",
    "finished_days",
    "organic_lists_job",
    "page_requests_job",
    "requests_in_range",
]
