"""Connected components of a graph given as links, by alternating stars.

Each round points the neighbours of every node at the smallest node among them, first
upwards, then downwards (Kiveris et al., "Connected Components in MapReduce and Beyond",
2014). The number of rounds grows with the logarithm of the longest path and no step
gathers a component: all of them are joins and aggregations on links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its smallest node."""

    def downward(pairs: DataFrame) -> DataFrame:
        return (pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .distinct())

    def mark(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    current = cut_lineage(downward(links))
    state = mark(current)
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("_least"))
        raised = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("_least").alias("b")).distinct()
        least = raised.groupBy("a").agg(F.min("b").alias("_least"))
        lowered = (raised.join(least, "a").select(F.col("b").alias("a"), F.col("_least").alias("b"))
                   .unionByName(least.select("a", F.col("_least").alias("b"))))
        current = cut_lineage(downward(lowered))
        before, state = state, mark(current)
        if state == before:
            roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
