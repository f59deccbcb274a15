"""Dense sequence numbers in a total order, without a single-partition window.

Rows are range-partitioned and sorted on the order (plus a tie-breaker that lets a run
of identical rows spread over several partitions), numbered inside each partition, and
shifted by the row count of all earlier partitions. The partitioned, sorted rows are
checkpointed first, so the counts and the numbering read the same materialised
partitions and rerunning gives the same numbers. The offsets table has one row per
partition, so broadcasting it is bounded by the partition count, not the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwood.session import cut_lineage


def assign_sequence(df: DataFrame, column: str, order_by: Sequence[str], start: int = 1,
                    partitions: int | None = None) -> DataFrame:
    """Add ``column`` = start, start+1, … in ascending ``order_by`` with nulls first."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c).asc_nulls_first() for c in order_by] + [F.col("_tie").asc()]
    keyed = df.withColumn("_tie", F.monotonically_increasing_id())
    ordered = keyed.repartitionByRange(n, *order).sortWithinPartitions(*order)
    placed = cut_lineage(ordered.withColumn("_part", F.spark_partition_id())
                         .withColumn("_pos", F.monotonically_increasing_id()))
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = placed.join(F.broadcast(offsets.select("_part", "_first", "_offset")), "_part")
    seq = (F.lit(start) + F.col("_offset") + F.col("_pos") - F.col("_first")).cast("bigint")
    return numbered.select(seq.alias(column), *df.columns)


def running_sums(df: DataFrame, order_by: Sequence[Column], values: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Add ``running_<value>``, the sum over this and all earlier rows, and ``total_<value>``, the sum over all rows.

    ``order_by`` must tell any two rows apart; ranges of it then have similar sizes. Sums run inside
    each range and start from the sum of all ranges before it.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = cut_lineage(df.repartitionByRange(n, *order_by).withColumn("_part", F.spark_partition_id()))
    ranges = Window.orderBy("_part")
    everything = Window.partitionBy(F.lit(0))  # one row per range
    offsets = placed.groupBy("_part").agg(*[F.sum(v).alias(v) for v in values]).select(
        "_part", *[(F.sum(v).over(ranges) - F.col(v)).alias(f"_before_{v}") for v in values],
        *[F.sum(v).over(everything).alias(f"total_{v}") for v in values])
    inside = Window.partitionBy("_part").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = placed.select("*", *[F.sum(v).over(inside).alias(f"_inside_{v}") for v in values])
    return summed.join(F.broadcast(offsets), "_part").select(
        *df.columns, *[(F.col(f"_before_{v}") + F.col(f"_inside_{v}")).alias(f"running_{v}") for v in values],
        *[f"total_{v}" for v in values])


def consecutive_pairs(df: DataFrame, key: Sequence[str], order: Sequence[str], value: str,
                      chunk: Column) -> DataFrame:
    """``(key..., prev, value)`` for every pair of consecutive rows of a key in ``order``.

    A window over a whole key would put every row of a hot key in one task. Rows are first
    windowed per ``(key, chunk)``, where ``chunk`` is a coarse, order-preserving bucket such
    as the hour of the row's time; then each chunk's first and last values are compared
    with its neighbours in a second window over chunks only (one row per chunk). ``value``
    must not be null.
    """
    ordered = F.struct(*order)
    staged = df.select(*key, *order, value, chunk.alias("_chunk"))
    inside = Window.partitionBy(*key, "_chunk").orderBy(*order)
    inner = (staged.select(*key, F.lag(value).over(inside).alias("prev"), F.col(value),
                           F.row_number().over(inside).alias("_i"))
             .where(F.col("_i") > 1).drop("_i"))
    ends = staged.groupBy(*key, "_chunk").agg(F.min_by(value, ordered).alias("_first"),
                                              F.max_by(value, ordered).alias("_last"))
    across = Window.partitionBy(*key).orderBy("_chunk")
    borders = (ends.select(*key, F.lag("_last").over(across).alias("prev"), F.col("_first").alias(value),
                           F.row_number().over(across).alias("_i"))
               .where(F.col("_i") > 1).drop("_i"))
    return inner.unionByName(borders)


def sessions(df: DataFrame, key: Sequence[str], time: str, gap: int, chunk: int, name: str = "session_start") -> DataFrame:
    """Add ``name``, the time at which the row's session began; a pause of more than ``gap`` starts a new one.

    ``time`` is a whole number and, like the key, never null. Rows are compared with the row before in
    windows of ``chunk`` time units; a second window, over one row per chunk, finds the sessions that
    were open when a chunk began. No task holds all rows of a hot key.
    """
    inside = Window.partitionBy(*key, "_chunk").orderBy(time)
    rows = df.withColumn("_chunk", F.floor(F.col(time) / chunk))
    rows = rows.withColumn("_start", F.when(F.col(time) - F.lag(time).over(inside) > gap, F.col(time)))
    rows = rows.withColumn("_running", F.max("_start").over(inside))
    chunks = rows.groupBy(*key, "_chunk").agg(F.min(time).alias("_first"), F.max(time).alias("_last"), F.max("_start").alias("_inner"))
    across = Window.partitionBy(*key).orderBy("_chunk")
    pause = F.col("_first") - F.lag("_last").over(across)
    chunks = chunks.withColumn("_fresh", F.when(pause.isNull() | (pause > gap), F.col("_first")))
    before = F.last(F.coalesce("_inner", "_fresh"), ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, -1))
    opened = chunks.select(*key, "_chunk", F.coalesce("_fresh", before).alias("_open"))
    return rows.join(opened, [*key, "_chunk"]).select(*df.columns, F.coalesce("_running", "_open").alias(name))
