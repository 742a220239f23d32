"""Streaming jobs: card-view de-duplication, funnel-to-view link counts and
per-arm daily impression counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adlens import schemas
from adlens.functions.columns import safe_ratio, utc_date
from adlens.operators.experiments import distinct_exposures, sponsored_product
from adlens.plans.dedup import merge_views, read_keyed_views
from adlens.sources.sinks import existing_partitions
from adlens.sources.session import use_utc


def arriving(spark: SparkSession, folder: str, table: str,
             max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the files arriving in ``folder``, or of one file, read under the table's declared schema."""
    use_utc(spark)
    reader = spark.readStream.schema(schemas.TABLES[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run(query: StreamingQuery, until_done: bool) -> StreamingQuery:
    if until_done:
        query.awaitTermination()
    return query


def view_dedup_stream(views: DataFrame, table: str, checkpoint: str, until_done: bool = True) -> StreamingQuery:
    """Keep ``table`` at one row per impression id with the first receipt, as views arrive.

    Every micro-batch is merged into the keyed table (see
    :func:`adlens.plans.dedup.merge_views`): a new id is inserted, a known id
    is updated when an earlier receipt shows up, and copies accumulate.
    """
    writer = views.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: merge_views(df, table, batch_id))
    writer = writer.trigger(availableNow=True) if until_done else writer
    return _run(writer.start(), until_done)


def _append_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder; a replay of the batch overwrites the same folder."""
    df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/batch_id={batch_id}")


def link_count_streams(funnel: DataFrame, views: DataFrame, state_dir: str, until_done: bool = True):
    """Record shown candidates and seen impression ids as both streams arrive.

    Shown candidates are reduced per (day, impression id) and seen views to
    distinct impression ids within each micro-batch; the two logs are
    append-only and exactly-once per batch.  :func:`link_counts_result`
    turns them into the per-day counts, so a view arriving days after its
    candidate still links.
    """
    base = state_dir.rstrip("/")
    shown = funnel.where(F.col("impression_id").isNotNull()).select(
        utc_date("auction_at").alias("day"), "impression_id")
    seen = views.where(F.col("impression_id").isNotNull()).select("impression_id")

    def shown_batch(df, batch_id):
        _append_batch(df.groupBy("day", "impression_id").agg(F.count(F.lit(1)).alias("rows")),
                      f"{base}/shown", batch_id)

    def seen_batch(df, batch_id):
        _append_batch(df.distinct(), f"{base}/seen", batch_id)

    queries = []
    for stream, fn, name in ((shown, shown_batch, "shown"), (seen, seen_batch, "seen")):
        w = stream.writeStream.option("checkpointLocation", f"{base}/_checkpoints/{name}").foreachBatch(fn)
        w = w.trigger(availableNow=True) if until_done else w
        queries.append(_run(w.start(), until_done))
    return queries


def link_counts_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per auction day: shown candidates, those whose impression id has a view, and the percent."""
    base = state_dir.rstrip("/")
    shown = spark.read.parquet(f"{base}/shown").groupBy("day", "impression_id").agg(F.sum("rows").alias("rows"))
    seen = spark.read.parquet(f"{base}/seen").select("impression_id").distinct()
    linked = shown.join(seen.withColumn("_seen", F.lit(True)), "impression_id", "left")
    per_day = linked.groupBy(F.col("day").cast("date").alias("day")).agg(
        F.sum("rows").cast("bigint").alias("shown"),
        F.coalesce(F.sum(F.when(F.col("_seen"), F.col("rows"))), F.lit(0)).cast("bigint").alias("linked"),
    )
    return per_day.select("day", "shown", "linked",
                          (F.lit(100.0) * safe_ratio(F.col("linked"), F.col("shown"))).alias("link_pct"))


def daily_impressions_stream(views: DataFrame, stores: DataFrame, exposures: DataFrame, result_dir: str,
                             checkpoint: str, store_kind: str = "Retail", until_done: bool = True) -> StreamingQuery:
    """Maintain per-arm daily exposed impression counts as card views arrive.

    The stream joins the static store tags
    and distinct exposures, then keeps running counts per (arm, event date)
    in the state store.  That state holds one row per arm and day, so it
    stays small without a watermark, and a view counts in its event date
    however late it arrives.  Each micro-batch's updated (arm, day) totals
    replace those rows in a small result table, written as a new version
    per batch.
    """
    kind = (stores.where(F.col("store_kind") == store_kind).select("store_id"))
    exp = distinct_exposures(exposures).where(F.col("consumer_id").isNotNull()).select(
        F.col("consumer_id").alias("exposed_id"), "arm", "first_exposure_at")
    v = views.where(F.col("consumer_id").isNotNull())
    joined = v.join(kind, "store_id").join(exp, F.col("consumer_id").cast("decimal(38,0)") == F.col("exposed_id"))
    counts = joined.where(F.col("event_at") >= F.col("first_exposure_at")).groupBy("arm", "event_date").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.count_if(F.coalesce(sponsored_product(), F.lit(False))).alias("sponsored_impressions"),
    ).select("arm", "event_date", "impressions", "sponsored_impressions")
    base = result_dir.rstrip("/")

    def upsert(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        current = latest_version(spark, base, before=batch_id)
        updates = df.groupBy("arm", "event_date").agg(
            F.sum("impressions").alias("impressions"), F.sum("sponsored_impressions").alias("sponsored_impressions"))
        if current is not None:
            kept = spark.read.parquet(current).join(updates.select("arm", "event_date"), ["arm", "event_date"],
                                                    "left_anti")
            updates = kept.unionByName(updates)
        updates.write.mode("overwrite").parquet(f"{base}/version={batch_id:012d}")

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(upsert)
    writer = writer.trigger(availableNow=True) if until_done else writer
    return _run(writer.start(), until_done)


def latest_version(spark: SparkSession, result_dir: str, before: int | None = None) -> str | None:
    """Folder of the newest version of a versioned result table, or None.

    With ``before``, later versions are passed over, so a batch that runs again
    starts from what it started from the first time.

    Found from the file listing; no data is read.
    """
    versions = {v for v in existing_partitions(spark, result_dir, "version") if before is None or int(v) < before}
    if not versions:
        return None
    return f"{result_dir.rstrip('/')}/version={max(versions)}"


def daily_impressions_result(spark: SparkSession, result_dir: str) -> DataFrame:
    """Current per-arm daily counts of :func:`daily_impressions_stream`."""
    path = latest_version(spark, result_dir)
    if path is None:
        return spark.createDataFrame([], "arm string, event_date date, impressions bigint, sponsored_impressions bigint")
    return spark.read.parquet(path).select(
        "arm", F.col("event_date").cast("date").alias("event_date"),
        F.col("impressions").cast("bigint").alias("impressions"),
        F.col("sponsored_impressions").cast("bigint").alias("sponsored_impressions"))


# Reference statement (DuckDB SQL over the raw logs): the link counts once both streams have arrived.
LINK_COUNTS_BY_DAY_SQL = """
SELECT (f.auction_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS shown,
       count(*) FILTER (WHERE f.impression_id IN (SELECT impression_id FROM card_views)) AS linked,
       100.0 * count(*) FILTER (WHERE f.impression_id IN (SELECT impression_id FROM card_views)) / count(*)
         AS link_pct
FROM ad_funnel f WHERE f.impression_id IS NOT NULL
GROUP BY 1
"""


__all__ = [
    "arriving",
    "daily_impressions_result",
    "daily_impressions_stream",
    "link_count_streams",
    "link_counts_result",
    "read_keyed_views",
    "view_dedup_stream",
]
