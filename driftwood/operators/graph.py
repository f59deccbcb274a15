"""Stationary rank of a weighted directed graph by distributed power iteration.

The rank solves ``r(v) = (1 - d) / N + d * (sum over edges a -> v of r(a) * w(a, v) / W(a) + D / N)``,
where ``W(a)`` is the out-weight of ``a`` and ``D`` the total rank of nodes without
out-edges. Teleport and dangling terms are both uniform, so ``r`` is proportional to the
solution of ``x = (1 - d) / N + d * P'x``, which has no dangling term: the iteration needs
no per-step total, runs several steps per Spark job, and is normalised to sum 1 once at
the end. Each step contracts the error by ``d``.

Nodes are numbered, so that a step moves numbers instead of names.
Nodes and links are hash-partitioned once, by node and by source, into a number of
partitions sized by the node and edge counts. Each step joins links to ranks without an exchange,
shuffles only the per-target contributions (partitioned the same way) and joins them back
to the nodes without another exchange. Every block of steps ends in a checkpoint, which
keeps the lineage short and bounds what a lost executor recomputes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.session import cut_lineage

#: Nodes per partition the iteration aims at.
NODES_PER_PARTITION = 200_000
#: Edges per partition the iteration aims at.
EDGES_PER_PARTITION = 1_000_000


def partitions_for(nodes: int, edges: int) -> int:
    """Partitions that hold a bounded number of nodes and of edges each."""
    return max(1, -(-nodes // NODES_PER_PARTITION), -(-edges // EDGES_PER_PARTITION))


def stationary_rank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, rel_error: float = 1e-7,
                    max_steps: int = 1000, steps_per_job: int = 5) -> DataFrame:
    """``(node, rank)`` for ``nodes(node)`` and ``edges(src, dst, weight)``; ranks sum to 1.

    Iteration stops once a block of ``b`` steps changes no rank by more than about
    ``rel_error`` of its value. Changes shrink by ``d`` a step, so what further blocks would
    add up to is ``d^b / (1 - d^b)`` of the last change. Ranks that still move more after
    ``max_steps`` raise an error.
    """
    spark = nodes.sparkSession
    distinct_nodes = cut_lineage(nodes.select("node").distinct().withColumn("id", F.monotonically_increasing_id()))
    n = distinct_nodes.count()
    if n == 0:
        return distinct_nodes.select("node", F.lit(0.0).alias("rank"))
    edges = cut_lineage(edges)
    parts = partitions_for(n, edges.count())
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("W"))
    shares = edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("W")).alias("p"))
    for end in ("src", "dst"):
        numbers = distinct_nodes.select(F.col("node").alias(end), F.col("id").alias("_id"))
        shares = shares.join(numbers, end).drop(end).withColumnRenamed("_id", end)
    links = cut_lineage(shares.repartition(parts, "src"))
    graph_nodes = cut_lineage(distinct_nodes.select("id").repartition(parts, "id"))

    shrink = damping ** steps_per_job
    tol = rel_error * (1 - shrink) / shrink
    start = cut_lineage(graph_nodes.withColumn("x", F.lit(1.0 / n)))
    x = start
    for step in range(1, max_steps + 1):
        contrib = (links.join(x.select(F.col("id").alias("src"), "x"), "src")
                   .select("dst", (F.col("p") * F.col("x")).alias("c"))
                   .repartition(parts, "dst").groupBy("dst").agg(F.sum("c").alias("c")))
        x = (graph_nodes.join(contrib, F.col("id") == F.col("dst"), "left")
             .select("id", (F.lit((1 - damping) / n) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("x")))
        if step % steps_per_job == 0 or step == max_steps:
            x = cut_lineage(x)
            delta = (x.join(start.select("id", F.col("x").alias("x0")), "id")
                     .agg(F.max(F.abs(F.col("x") - F.col("x0")) / F.col("x"))).first()[0])
            start = x
            if delta is not None and delta < tol:
                break
    else:
        raise RuntimeError(f"ranks still change by {delta:.1e} of their value after {max_steps} steps")
    total = x.agg(F.sum("x")).first()[0]
    return x.join(distinct_nodes, "id").select("node", (F.col("x") / F.lit(total)).alias("rank"))
