"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (``a``, ``b``): columns ``node``, ``component``.

    Every round gives each node the smallest label around it and then follows
    that label to its own, so the number of rounds grows with the logarithm of
    the longest path.  Labels are stored after each round.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links")
    labels = both.select(F.col("a").alias("node")).distinct().withColumn("component", F.col("node"))
    while True:
        near = both.join(labels.select(F.col("node").alias("b"), "component"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "node").select("node", F.col("component").alias("before"), F.least("component", "near").alias("label"))
        lower = saved(lower, "labels")
        further = lower.select(F.col("node").alias("label"), F.col("label").alias("further"))
        labels = saved(lower.join(further, "label").select("node", "before", F.least("label", "further").alias("component")), "labels")
        if labels.where("component != before").isEmpty():
            return labels.select("node", "component")
        labels = labels.select("node", "component")
