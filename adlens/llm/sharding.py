"""Deal documents into shards of nearly equal size by sampled splitters.

Documents are ordered by a hash of their text.  A sample, drawn with a chance
that grows with a document's size, gives the boundaries of many small ranges of
that order.  The ranges are then weighed exactly.  From one that holds too much,
each text whose copies fill a range gets cells of its own, divided by document
id; the other texts stay whole.  The cells are dealt to the shards, the heaviest
texts first, and all cells of a text go to one shard.  Copies of a text are
parted only when no shard has room for all of them: because they exceed a
shard's share, or because other texts with many copies fill the shards.
"""

from __future__ import annotations

import heapq

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.tables import saved

SHARDS = 40
ROW_BYTES = 16  # counted for each document besides its text
SAMPLED_KEYS = 200_000
# Ranges for each shard: a shard's size is off by about half a range.
RANGES_PER_SHARD = 64


def _splitters(keyed: DataFrame, total: int, ranges: int, sampled: int) -> list[float]:
    """Quantile boundaries of the key, from a size-weighted sample of about ``sampled`` keys."""
    chance = F.col("size") * F.lit(sampled / max(total, 1))
    # Reproducible: the draw depends on the row alone.
    draw = F.pmod(F.xxhash64("key", "doc_id", F.lit("draw")), F.lit(1 << 30)) / F.lit(1 << 30)
    copies = F.floor(chance + draw).cast("int")
    drawn = keyed.select("key", copies.alias("n")).where("n > 0").select(F.explode(F.array_repeat("key", F.col("n"))).alias("key"))
    return sorted(set(drawn.approxQuantile("key", [i / ranges for i in range(1, ranges)], 0.1 / ranges)))


def _homes(cells: list[tuple[float | None, int]], shards: int) -> list[int]:
    """The shard of every cell ``(text, size)``; cells of one text stay together where a shard has room for them."""
    groups: dict = {}
    for i, (text, _) in enumerate(cells):
        groups.setdefault((i, None) if text is None else text, []).append(i)
    weights = {text: sum(cells[i][1] for i in own) for text, own in groups.items()}
    room = sum(weights.values()) / shards
    loads, homes = [(0, shard) for shard in range(shards)], [0] * len(cells)
    for text, own in sorted(groups.items(), key=lambda g: (-weights[g[0]], g[1])):
        load, shard = heapq.heappop(loads)
        whole = load + weights[text] <= room
        for i in own:
            if not whole and load + cells[i][1] / 2 > room:
                load, shard = heapq.heappushpop(loads, (load, shard))
            homes[i] = shard
            load += cells[i][1]
        heapq.heappush(loads, (load, shard))
    return homes


def assign_shards(docs: DataFrame, shards: int = SHARDS, sampled: int = SAMPLED_KEYS, per_shard: int = RANGES_PER_SHARD) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for every row of ``docs``.

    ``size`` is the UTF-8 length of the text (null: none) plus ``ROW_BYTES``.
    Shards count from 0, and so do the slots in each, without gaps.  Rows may
    repeat and ids may be null; each row gets a place of its own.  Some shards
    stay empty when there are fewer documents than shards.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    keyed = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).cast("double").alias("key"),
    )
    keyed = saved(keyed, "shard-keys")
    total = keyed.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    ranges = shards * per_shard
    edges = [float("-inf"), *(_splitters(keyed, total, ranges, sampled) or [0.0]), float("inf")]
    share = max(total / ranges, 1)

    placed = Bucketizer(splits=edges, inputCol="key", outputCol="range").transform(keyed).withColumn("range", F.col("range").cast("int"))
    # One row for each range: at most `ranges` of them, whatever the input.
    weighed = placed.groupBy("range").agg(F.sum("size").alias("range_size")).where(F.col("range_size") > 2 * share)
    texts = placed.join(F.broadcast(weighed), "range").groupBy("range", "key").agg(F.sum("size").alias("text_size"))
    # Fewer than `ranges` texts have copies that fill a range.
    large = texts.where(F.col("text_size") > share).select("range", F.col("key").alias("copied"), "text_size")
    others = weighed.join(large.groupBy("range").agg(F.sum("text_size").alias("copies_size")), "range", "left")
    others = others.select("range", (F.col("range_size") - F.coalesce("copies_size", F.lit(0))).alias("others_size"))
    parts = lambda size: F.greatest(F.lit(1), F.ceil(F.coalesce(size, F.lit(0)) / (2 * share)))
    placed = placed.join(F.broadcast(others), "range", "left").join(F.broadcast(large.withColumnRenamed("range", "in_range")), (F.col("range") == F.col("in_range")) & (F.col("key") == F.col("copied")), "left")
    part = F.when(F.col("copied").isNotNull(), F.pmod(F.xxhash64("doc_id", F.lit("part")), parts(F.col("text_size")))).otherwise(F.pmod(F.xxhash64("key", F.lit("part")), parts(F.col("others_size"))))
    # No key is infinite, so that infinity can stand for all texts without a cell of their own.
    placed = placed.select("doc_id", "size", "text_crc32", "key", "range", F.coalesce("copied", F.lit(float("inf"))).alias("copied"), part.cast("int").alias("part"))

    # The exact weight of every cell decides its shard; the number of cells is
    # bounded by the number of ranges and of shares in the total.
    cell = ["range", "copied", "part"]
    cells = placed.groupBy(cell).agg(F.sum("size").alias("cell_size"), F.count("*").alias("cell_rows")).orderBy(cell).collect()
    homes = _homes([(None if r.copied == float("inf") else r.copied, r.cell_size) for r in cells], shards)
    filled, rows = [0] * shards, []
    for r, shard in zip(cells, homes):
        rows.append((r.range, r.copied, r.part, shard, filled[shard]))
        filled[shard] += r.cell_rows
    cells = docs.sparkSession.createDataFrame(rows, "range int, copied double, part int, shard int, first_slot long")

    order = Window.partitionBy(cell).orderBy("key", "text_crc32", "doc_id")
    return (
        placed.withColumn("at", F.row_number().over(order) - 1)
        .join(F.broadcast(cells), cell)
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("at")).cast("long").alias("slot"))
    )
