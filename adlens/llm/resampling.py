"""Draw the documents that look most like a target set, by importance resampling.

Every feature (a word, or a run of words) falls into a bucket.  An array holds
for each bucket how much more frequent it is in the target set than in the
documents, and a document's weight is the mean over its features.  The weight
plus a fixed random value gives the score; taking the highest scores then equals
drawing without replacement by weight.

The score that divides drawn documents from the others is found by selection:
every run of stored keys names its median, and the median of these, weighted by
the sizes of the runs, leaves at least a quarter of all keys on its wrong side.
They are discarded, until the exact key at the cutoff is left.  Only the drawn
documents are sorted.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.pieces import utf8, words_of
from adlens.llm.tables import saved
from adlens.llm.words import groups

BUCKETS = 10_000
RUN_KEYS = 1_000_000  # keys that a task holds at once
KNOWN_FEATURES = 1_000_000  # features whose bucket a task remembers
LAST_ID = (1 << 63) - 1


class _Buckets(dict):
    """The bucket of every feature met so far."""

    def __init__(self, buckets: int):
        self.buckets = buckets

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= KNOWN_FEATURES:
            self.clear()
        found = self[feature] = zlib.crc32(feature) % self.buckets
        return found


def _features(text: bytes | None, known: _Buckets, longest: int):
    """Number of words and buckets of all features, for one piece of a text after the other."""
    before: list[bytes] = []
    for words in words_of(text):
        line, new = before + words, len(before)
        found = list(map(known.__getitem__, words))
        for n in range(2, longest + 1):
            starts = range(max(0, new - n + 1), len(line) - n + 1)
            found += [known[b" ".join(line[i : i + n])] for i in starts]
        before = line[len(line) - longest + 1 :] if longest > 1 else []
        yield len(words), np.array(found, np.int64)


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = 1) -> np.ndarray:
    """How many features of all rows (``text``) fall into each bucket."""

    def count(batches):
        known, counts = _Buckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for a, b in groups(batch.column(0)):
                for text in utf8(batch.column(0).slice(a, b - a)):
                    for _, found in _features(text, known, longest):
                        counts += np.bincount(found, minlength=buckets)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target set to its share in the documents."""
    all_documents, all_target, n = int(documents.sum()), int(target.sum()), len(documents)
    ratios = ((t + 1) * (all_documents + n) / ((s + 1) * (all_target + n)) for s, t in zip(documents.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def weighed(docs: DataFrame, gains: np.ndarray, longest: int = 1) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the mean gain rounded down, of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches):
        known = _Buckets(len(shared.value))
        for batch in batches:
            for a, b in groups(batch.column(1)):
                rows = []
                for text in utf8(batch.column(1).slice(a, b - a)):
                    words = features = total = 0
                    for n, found in _features(text, known, longest):
                        words, features, total = words + n, features + len(found), total + int(shared.value[found].sum())
                    rows.append((words, features, total // features if features else 0))
                columns = zip(*rows)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), *(pa.array(c, pa.int64()) for c in columns)], ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def _medians(keys: DataFrame, low: tuple, high: tuple, pivot: tuple) -> list:
    """Size and median of each side of ``pivot`` in every run of the keys between ``low`` and ``high``.

    ``side`` is -1 for keys before the pivot, 0 for the pivot itself and 1 for those after it.
    """

    def before(first, second, key):
        return (first < key[0]) | ((first == key[0]) & (second < key[1]))

    def sides(first, second):
        early = before(first, second, pivot)
        same = (first == pivot[0]) & (second == pivot[1])
        for side, at in ((-1, early), (0, same), (1, ~early & ~same)):
            one, two = first[at], second[at]
            if len(one):
                place = np.lexsort((two, one))[(len(one) - 1) // 2]
                yield side, len(one), int(one[place]), int(two[place])

    def run(batches):
        held, size = [], 0

        def medians():
            rows = list(sides(*(np.concatenate(c) for c in zip(*held)))) if held else []
            return pa.RecordBatch.from_pylist([dict(zip(("side", "n", "first", "second"), r)) for r in rows], schema)

        schema = pa.schema([(c, pa.int64()) for c in ("side", "n", "first", "second")])
        for batch in batches:
            first, second = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(2))
            at = ~before(first, second, low) & ~((first == low[0]) & (second == low[1])) & before(first, second, high)
            held.append((first[at], second[at]))
            size += int(at.sum())
            if size >= RUN_KEYS:
                yield medians()
                held, size = [], 0
        yield medians()

    return keys.mapInArrow(run, "side long, n long, first long, second long").collect()


def key_at(keys: DataFrame, place: int) -> tuple[int, int]:
    """The key (two whole numbers) at a place from 1 on, in ascending order of all rows of ``keys``.

    Only one median for each run of keys reaches the driver.  Discarded keys are
    left out of the stored table once they are three quarters of it, so that all
    rounds together read little more than the first.
    """
    low, high, stored = (-(1 << 63), -(1 << 63)), (LAST_ID, LAST_ID), None
    pivot = low
    while True:
        found = _medians(keys, low, high, pivot)
        sizes = {side: sum(r.n for r in found if r.side == side) for side in (-1, 0, 1)}
        if sizes[-1] < place <= sizes[-1] + sizes[0]:
            return pivot
        if place > sum(sizes.values()):
            raise ValueError("there are fewer keys than the place asked for")
        if place <= sizes[-1]:
            side, high = -1, pivot
        else:
            side, low, place = 1, pivot, place - sizes[-1] - sizes[0]
        passed, medians = 0, sorted((r["first"], r.second, r.n) for r in found if r.side == side)
        for first, second, n in medians:
            passed += n
            if 2 * passed >= sizes[side]:
                pivot = (first, second)
                break
        stored = stored or sizes[side]
        if 4 * sizes[side] < stored:
            after = (F.col("first") > low[0]) | ((F.col("first") == low[0]) & (F.col("second") > low[1]))
            until = (F.col("first") < high[0]) | ((F.col("first") == high[0]) & (F.col("second") < high[1]))
            keys, stored = saved(keys.where(after & until), "remaining-keys"), sizes[side]


def _ranked(rows: DataFrame) -> DataFrame:
    """Add ``place``, from 1 without gaps, by ``first`` and ``second``; no task holds more than a range of the order."""
    ranges = rows.repartitionByRange("first", "second").sortWithinPartitions("first", "second")
    order = saved(ranges.withColumns({"range": F.spark_partition_id(), "at": F.monotonically_increasing_id()}), "drawn")
    sizes, before, starts = order.groupBy("range").agg(F.count("*").alias("n"), F.min("at").alias("first_at")).orderBy("range").collect(), 0, []
    for r in sizes:
        starts.append((r.range, before + 1 - r.first_at))
        before += r.n
    starts = rows.sparkSession.createDataFrame(starts, "range int, shift long")  # one row for each shuffle partition
    return order.join(F.broadcast(starts), "range").withColumn("place", F.col("at") + F.col("shift"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, buckets: int = BUCKETS, longest: int = 1, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, by likeness to ``target``.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for
    every row of ``docs``; ``rank`` counts the drawn ones from 1 and is null for
    the others.  Ties go to the smaller id; null ids come last.  Null texts have
    no words and a weight of 0.  Repeated rows each count, and any of several
    equal rows at the cutoff is drawn.  Both tables need a column ``text``; an
    empty target set makes rare features count most.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    scored = weighed(docs, gains, longest).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
    able = F.col("n_words") >= least_words
    scored = saved(scored.withColumns({"able": able, "first": -F.col("score"), "second": F.coalesce("doc_id", F.lit(LAST_ID))}), "scores")
    drawn = scored.where("able").count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    none = F.lit(None).cast("long").alias("rank")
    if not drawn:
        return scored.select(*columns, none)
    first, second = key_at(scored.where("able").select("first", "second"), drawn)
    wins = F.col("able") & ((F.col("first") < first) | ((F.col("first") == first) & (F.col("second") <= second)))
    rank = F.when(F.col("place") <= drawn, F.col("place")).alias("rank")
    return _ranked(scored.where(wins)).select(*columns, rank).unionByName(scored.where(~wins).select(*columns, none))
