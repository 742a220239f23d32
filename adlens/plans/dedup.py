"""Keyed card-view table: one row per impression id, keeping the first receipt.

Batches of arriving views are merged copy-on-write.  The table is
partitioned by ``first_day``, the UTC date of an impression's earliest
receipt.  An index beside it maps a hash of each impression id to the days it
was received on, dealt over ``INDEX_PARTS`` folders by that hash.  A batch looks
its ids up there, then reads and rewrites just the days found and its own.
Copies usually arrive within a day or two, so a batch touches a handful of days,
while an id repeated weeks later is still found and kept unique.  The index may
name a day too many (a later copy, or another id with the same hash), never one
too few, so the merge itself decides by the ids.

A merge is idempotent and restartable:

1. the batch's new index entries are added;
2. the merged state of the affected partitions is written to a staging
   folder and the batch is logged as staged;
3. the staged partitions replace the table's (dynamic partition overwrite)
   and the batch is logged as applied.

A batch already applied is skipped; a batch that stopped after staging is
re-applied from its staged copy.  A table stored without an index gets one from
its rows at the next merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.columns import utc_date
from adlens.sources.sinks import existing_partitions

KEYED_COLUMNS = (
    "impression_id", "received_at", "copies", "event_at", "store_id", "item_key", "card_position", "is_sponsored",
)
_SCHEMA = (
    "impression_id string, received_at timestamp, copies long, event_at timestamp, store_id long, item_key string, "
    "card_position int, is_sponsored boolean"
)
_TABLE_SCHEMA = f"{_SCHEMA}, first_day date"
_INDEX_SCHEMA = "id_hash long, first_day date, part int"
INDEX_PARTS = 64  # fixed for the life of a table
_CARRIED = ("event_at", "store_id", "item_key", "card_position", "is_sponsored")


def first_receipts(views: DataFrame, copies_col: str | None = None) -> DataFrame:
    """Collapse rows to one per impression id: earliest receipt, its fields and the copy count.

    Among rows with the same earliest ``received_at`` the smallest remaining
    field values win, so the result does not depend on row order.
    """
    first = F.min(F.struct("received_at", *_CARRIED)).alias("first")
    copies = (F.sum(copies_col) if copies_col else F.count(F.lit(1))).cast("bigint").alias("copies")
    agg = views.where(F.col("impression_id").isNotNull()).groupBy("impression_id").agg(first, copies)
    return agg.select(
        "impression_id",
        F.col("first.received_at").alias("received_at"),
        "copies",
        *[F.col(f"first.{c}").alias(c) for c in _CARRIED],
    )


def _log_ids(spark, path: str, column: str = "batch_id") -> set:
    try:
        return {r[column] for r in spark.read.parquet(path).select(column).collect()}
    except Exception as err:  # no log yet
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return set()
        raise


def _index_entries(rows: DataFrame) -> DataFrame:
    """The hash of each impression id, the UTC day of its receipt, and the index part both belong to."""
    id_hash = F.xxhash64("impression_id")
    return rows.select(
        id_hash.alias("id_hash"),
        utc_date("received_at").alias("first_day"),
        F.pmod(id_hash, F.lit(INDEX_PARTS)).cast("int").alias("part"),
    )


def _write_index(entries: DataFrame, root: str, mode: str) -> None:
    entries.repartition("part").write.mode(mode).partitionBy("part").parquet(f"{root}/_index")


def _days_to_merge(incoming: DataFrame, root: str) -> list:
    """The days of a batch and those that may hold its ids already; adds the batch to the index."""
    spark = incoming.sparkSession
    entries = _index_entries(incoming)
    if not _log_ids(spark, f"{root}/_indexed", "parts"):
        stored = spark.read.schema(_TABLE_SCHEMA).parquet(root) if existing_partitions(spark, root, "first_day") else incoming.limit(0)
        _write_index(_index_entries(stored), root, "overwrite")
        spark.createDataFrame([(INDEX_PARTS,)], "parts int").write.mode("append").parquet(f"{root}/_indexed")
    own = entries.agg(F.collect_set("part").alias("parts"), F.collect_set("first_day").alias("days")).first()
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{root}/_index").where(F.col("part").isin(own.parts))
    found = index.join(entries, ["part", "id_hash"], "left_semi").persist()
    days = {r.first_day for r in found.select("first_day").distinct().collect()} - {None}
    _write_index(entries.join(found, ["part", "id_hash", "first_day"], "left_anti"), root, "append")
    found.unpersist()
    return sorted(days | set(own.days))


def merge_views(batch: DataFrame, table: str, batch_id: int) -> None:
    """Upsert one batch of card views into the keyed table at ``table``.

    New impression ids are inserted; an existing id takes the batch's row only
    if it was received earlier; copy counts accumulate.  Re-running a batch id
    leaves the table unchanged.
    """
    spark = batch.sparkSession
    root = table.rstrip("/")
    if batch_id in _log_ids(spark, f"{root}/_applied"):
        return
    staging = f"{root}/_staging/batch={batch_id}"
    staged = {}
    try:
        staged = {r["batch_id"]: r["days"] for r in spark.read.parquet(f"{root}/_staged").collect()}
    except Exception as err:  # no batch staged yet
        if not ("PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err)):
            raise
    if batch_id in staged:
        affected = list(staged[batch_id])
    else:
        incoming = first_receipts(batch).persist()
        affected = _days_to_merge(incoming, root)
        combined = incoming.select(*KEYED_COLUMNS)
        if existing_partitions(spark, root, "first_day"):
            stored = spark.read.schema(_TABLE_SCHEMA).parquet(root).where(F.col("first_day").isin(affected))
            combined = stored.select(*KEYED_COLUMNS).unionByName(combined)
        merged = first_receipts(combined, copies_col="copies").withColumn("first_day", utc_date("received_at"))
        merged.write.mode("overwrite").partitionBy("first_day").parquet(staging)
        incoming.unpersist()
        spark.createDataFrame([(batch_id, affected)], "batch_id long, days array<date>").write.mode(
            "append").parquet(f"{root}/_staged")
    body = spark.createDataFrame([], _SCHEMA)
    # Only a partition that holds rows now and gets none from this batch needs
    # an explicit reset; the dynamic overwrite below replaces all others.
    stale = existing_partitions(spark, root, "first_day") - existing_partitions(spark, staging, "first_day")
    for d in affected:
        if d.isoformat() not in stale:
            continue
        body.write.mode("overwrite").parquet(f"{root}/first_day={d.isoformat()}")
    (
        spark.read.schema(_TABLE_SCHEMA).parquet(staging).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("first_day").parquet(root)
    )
    spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("append").parquet(f"{root}/_applied")


def read_keyed_views(spark, table: str) -> DataFrame:
    """The keyed table's rows in their documented column order."""
    return spark.read.schema(_SCHEMA).parquet(table).select(*KEYED_COLUMNS)


# Reference statement (DuckDB SQL over the raw logs): the keyed table after all views are merged.
# Rows sharing the earliest receipt of an impression are exact copies in the logs, so the fields
# taken from "a first receipt" are well defined.
KEYED_CARD_VIEWS_SQL = """
SELECT impression_id, min(received_at) AS received_at, count(*) AS copies,
       arg_min(event_at, received_at) AS event_at, arg_min(store_id, received_at) AS store_id,
       arg_min(item_key, received_at) AS item_key, arg_min(card_position, received_at) AS card_position,
       arg_min(is_sponsored, received_at) AS is_sponsored
FROM card_views WHERE impression_id IS NOT NULL
GROUP BY impression_id
"""
