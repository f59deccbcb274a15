"""Inventory of the raw input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.operators.relational import union_batches
from driftwood.session import read_table

#: The raw input tables of the six workloads.
RAW_TABLES = ("song_catalog", "listen_events", "access_log_lines", "posts", "post_title_tags", "ticket_lines",
              "payments", "ssb_lineorder", "ssb_customer", "ssb_supplier", "ssb_part", "ssb_date")


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """``(table_name, rows)`` of every raw input table, repeated and all-null rows included.

    Each count reads no columns, so Parquet answers it from file metadata.
    """
    return union_batches([read_table(spark, root, n).agg(F.count(F.lit(1)).alias("rows"))
                          .select(F.lit(n).alias("table_name"), "rows") for n in RAW_TABLES])


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(f"SELECT '{n}' AS table_name, COUNT(*) AS rows FROM {n}" for n in RAW_TABLES)
