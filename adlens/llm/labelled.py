"""Bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``; null ids are in fold 0."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("long").cast("string").cast("binary")), F.lit(folds)), F.lit(0)).cast("int")


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, learn: Column, most: int) -> DataFrame:
    """Rows ``doc_id``, ``text``, ``label`` (0 or 1) of about ``most`` labelled documents at most.

    ``learn`` says of a label row whether it may be learnt from.  An id with
    several labels counts as 1 if any is 1.  The sample depends on the ids
    alone, and its bound makes the broadcast of its ids safe.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & learn).groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(label).cast("int").alias("label"))
    count = known.count()
    if count > most:
        known = known.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < int(1_000_000 * most / count))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(known), "doc_id")
