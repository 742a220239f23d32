"""Nearest vectors by inner product, with a vantage-point tree for each shard.

Vectors are dealt into shards of a fixed size.  In each shard they get one more
coordinate that brings all to the same length; the largest inner product then
belongs to the smallest distance, and the triangle inequality holds.  A tree
splits a shard again and again by the distance from a vantage point.  A search
leaves out a branch that lies farther away than the worst of the best found so
far, with the reach shortened by a factor; factor one gives exact results.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.tables import saved

NEIGHBOURS = 20
SHARD_ROWS = 8192
QUERY_ROWS = 1024
RUN_BLOCKS = 16  # blocks of queries that meet a shard in one task
LEAF_ROWS = 256
REACH = 0.6  # share of the exact search radius that is searched


class Tree:
    """A vantage-point tree over the rows of ``points``."""

    def __init__(self, points: np.ndarray, leaf: int = LEAF_ROWS):
        self.points, self.leaf = points, leaf
        self.root = self.build(np.arange(len(points)))

    def build(self, rows: np.ndarray):
        if len(rows) <= self.leaf:
            return rows
        # The row farthest from the first lies at the edge, which makes a good vantage point.
        vantage = rows[np.argmax(((self.points[rows] - self.points[rows[0]]) ** 2).sum(1))]
        distance = np.sqrt(((self.points[rows] - self.points[vantage]) ** 2).sum(1))
        order = np.argsort(distance, kind="stable")
        half = len(rows) // 2
        if distance[order[0]] == distance[order[-1]]:
            return rows
        near, far = rows[order[:half]], rows[order[half:]]
        return vantage, distance[order[half - 1]], distance[order[half]], self.build(near), self.build(far)


def search(tree: Tree, ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, lifted: np.ndarray, k: int, reach: float):
    """The ``k`` best rows of a shard for each query: (ids, scores), sorted by score, then by id.

    All queries go down the tree together.  Places without a row have a score
    of minus infinity.
    """
    best = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    worst = np.full(len(queries), np.inf)
    lengths = (lifted**2).sum(1)
    radius = (tree.points[0] ** 2).sum() if len(tree.points) else 0.0

    def visit(node, active):
        if isinstance(node, np.ndarray):
            scores = queries[active] @ vectors[node].T
            scores[query_ids[active][:, None] == ids[node][None, :]] = -np.inf
            every = np.concatenate([best[active], scores], 1)
            names = np.concatenate([found[active], np.broadcast_to(ids[node], scores.shape)], 1)
            order = np.lexsort((names, -every), axis=1)[:, :k]
            best[active] = np.take_along_axis(every, order, 1)
            found[active] = np.take_along_axis(names, order, 1)
            # Distances follow from inner products, since all points have one length.
            worst[active] = np.sqrt(np.maximum(lengths[active] + radius - 2 * best[active, -1], 0))
            return
        vantage, inner, outer, near, far = node
        distance = np.sqrt(((lifted[active] - tree.points[vantage]) ** 2).sum(1))
        inside = distance <= (inner + outer) / 2
        for near_first in (True, False):
            own, at = active[inside == near_first], distance[inside == near_first]
            if not len(own):
                continue
            visit(near if near_first else far, own)
            gap = outer - at if near_first else at - inner
            # A hair more than the reach, so that rounding can't cut off ties.
            other = own[gap <= reach * worst[own] * (1 + 1e-9) + 1e-9]
            if len(other):
                visit(far if near_first else near, other)

    if len(ids) and len(queries):
        visit(tree.root, np.arange(len(queries)))
    return found, best


def _packed(rows: DataFrame, key, size: int, name: str) -> tuple[DataFrame, int]:
    """Groups of about ``size`` rows as one row each (``<name>``, its ``ids`` and ``vectors`` as bytes), and their number."""
    count = rows.count()
    groups = max(1, -(-count // size))
    numbered = rows.withColumn(name, F.pmod(F.xxhash64(key, F.lit(name)), F.lit(groups)).cast("int"))

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("vec_id")
        return pd.DataFrame({name: part[name].iloc[:1].to_numpy(), "ids": [part["vec_id"].to_numpy(np.int64).tobytes()], "vectors": [np.stack(part["vector"].to_numpy()).astype(np.float64).tobytes()]})

    return numbered.groupBy(name).applyInPandas(pack, f"{name} int, ids binary, vectors binary"), groups


def nearest(vectors: DataFrame, is_query, k: int = NEIGHBOURS, reach: float = REACH, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """For each query the ``k`` rows with the largest inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on
    ``vec_id``.  Rows with a null id, and vectors that are null, empty, zero or
    hold null or non-finite components, take no part, nor do those of another
    length than most.  Rows that repeat an id count once, with the smallest
    vector.  A query never finds its own id.  Ties go to the smaller id.
    """
    values = F.col("embedding").cast("array<double>")
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("vector")).where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).where(sound)
    rows = saved(rows.groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors")
    usual = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = usual.width if usual else 1
    rows = rows.where(F.size("vector") == width)

    shards, n_shards = _packed(rows, "vec_id", shard_rows, "shard")
    blocks, n_blocks = _packed(rows.where(is_query), "vec_id", QUERY_ROWS, "block")
    blocks = blocks.withColumnsRenamed({"ids": "query_ids", "vectors": "queries"})
    # Every run of blocks meets every shard in a group of its own, so that a task's
    # share of queries and results stays the same however many queries there are.
    n_runs = -(-n_blocks // RUN_BLOCKS)
    visits = blocks.withColumn("run", F.floor(F.col("block") / RUN_BLOCKS).cast("int")).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))))
    visited = shards.withColumn("run", F.explode(F.sequence(F.lit(0), F.lit(n_runs - 1))))

    def run(key, blocks: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(shard) and len(blocks):
            ids = np.frombuffer(shard["ids"].iloc[0], np.int64)
            own = np.frombuffer(shard["vectors"].iloc[0]).reshape(-1, width)
            lengths = (own**2).sum(1)
            tree = Tree(np.column_stack([own, np.sqrt(np.maximum(lengths.max() - lengths, 0))]))
            for query_ids, queries in zip(blocks["query_ids"], blocks["queries"]):
                query_ids, queries = np.frombuffer(query_ids, np.int64), np.frombuffer(queries).reshape(-1, width)
                lifted = np.column_stack([queries, np.zeros(len(queries))])
                found, best = search(tree, ids, own, queries, query_ids, lifted, k, reach)
                real = best > -np.inf
                out.append(pd.DataFrame({"query_id": np.repeat(query_ids, real.sum(1)), "vec_id": found[real], "score": best[real]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = visits.groupBy("shard", "run").cogroup(visited.groupBy("shard", "run")).applyInPandas(run, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
