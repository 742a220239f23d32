"""Writers for day-partitioned stage tables and CSV reports."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.columns import as_date


def partition_files(spark: SparkSession, target: str, part_col: str) -> dict[str, set[str]]:
    """The files under ``target`` for each value of ``part_col``, from the file listing only."""
    try:
        files = spark.read.schema(f"{part_col} string").parquet(target).inputFiles()  # a given schema opens no file
    except Exception as err:  # nothing written yet
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return {}
        raise
    pattern, found = re.compile(rf"/{re.escape(part_col)}=([^/]+)/"), {}
    for file in files:
        if value := pattern.search(file):
            found.setdefault(value.group(1), set()).add(file)
    return found


def existing_partitions(spark: SparkSession, target: str, part_col: str) -> set:
    """Values of ``part_col`` that have files under ``target``."""
    return set(partition_files(spark, target, part_col))


def write_days(df: DataFrame, target: str, days, day_col: str = "day") -> None:
    """Replace the listed day partitions of ``target`` with the rows of ``df``.

    Dynamic partition overwrite replaces the days that have rows when the job
    commits, so a run that fails leaves the stored days as they were.  A listed
    day that still has its old files afterwards got no rows and becomes empty.
    Days outside the list are never touched.
    """
    spark = df.sparkSession
    root = target.rstrip("/")
    before = partition_files(spark, root, day_col)
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day_col).parquet(root)
    after = partition_files(spark, root, day_col)
    listed = {as_date(d).isoformat() for d in days}
    stale = {d for d in listed & set(after) if after[d] == before.get(d)}
    if not after:
        # An empty stage still needs a file that holds its columns.
        stale = {min(listed, default="1970-01-01")}
    empty = spark.createDataFrame([], df.drop(day_col).schema)
    for day in stale:
        empty.write.mode("overwrite").parquet(f"{root}/{day_col}={day}")


def read_stage(spark: SparkSession, target: str, columns, start=None, end=None, day_col: str = "day") -> DataFrame:
    """Read a day-partitioned stage back, optionally pruned to ``[start, end]``, in ``columns`` order."""
    df = spark.read.parquet(target).withColumn(day_col, F.col(day_col).cast("date"))
    if start is not None:
        end = start if end is None else end
        df = df.where(F.col(day_col).between(F.lit(as_date(start)), F.lit(as_date(end))))
    return df.select(*columns)


def export_csv(df: DataFrame, path: str, order_by=()) -> None:
    """Write a small report as a single CSV file with a header row.

    Meant for aggregated reports (a few rows per day and arm), so gathering
    them into one output file is bounded.
    """
    out = df.orderBy(*order_by) if order_by else df
    out.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
