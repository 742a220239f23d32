"""Small helpers shared by the jobs of this package."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from adlens.sources.session import shared_dir

CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, base: str, table: str) -> DataFrame:
    """The Parquet table ``table`` in the folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{table}.parquet")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, inside the folder that all executors share."""
    return f"{shared_dir(spark)}/adlens-runs/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and go on from the stored rows.

    Later steps then reread a compact table instead of repeating the work, and
    the loss of an executor costs nothing that was finished.  What was shuffled
    for ``df`` is deleted as soon as it is stored, so a long job needs disk for
    one step's shuffles at a time.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    schema = df.schema
    before = spark.conf.get(CLEAN_UP, "false")
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.select("*").write.parquet(path)  # a frame follows the setting that held when it was made
    finally:
        spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(schema).parquet(path)
