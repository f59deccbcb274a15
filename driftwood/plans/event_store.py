"""The whole event log in one table, stored by the UTC day on which events happened.

Deliveries arrive late, overlap and are sent again. A delivery is compared only with the stored days
that it has lines for, and only lines that are missing there are appended. Other days are neither
read nor written, and a load that was cut short is completed by loading the delivery again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.functions.time import date_in_name, epoch_ms_to_timestamp
from driftwood.operators.tables import create_namespace, new_folder, qualified
from driftwood.plans.listening import LINE_KEY, distinct_lines

DAY = "event_date"


def store_events(delivery: DataFrame, name: str, database: str, table: str = "events") -> None:
    """Add the lines that the table lacks, marked with the delivery's ``name``.

    Lines are told apart by file and line number. The first delivery makes the table and its columns.
    """
    spark, target = delivery.sparkSession, qualified(database, table)
    create_namespace(spark, database)
    lines = distinct_lines(delivery, delivery.columns).withColumn(DAY, F.to_date(epoch_ms_to_timestamp("ts")))
    lines = lines.withColumn("delivery", F.lit(name))
    exists = spark.catalog.tableExists(f"{database}.{table}")
    if exists:
        days = [r[0] for r in lines.select(DAY).distinct().collect()]
        stored = spark.table(target).where(F.col(DAY).isin(days)).select(DAY, *LINE_KEY)
        lines = lines.join(stored, [DAY, *LINE_KEY], "left_anti").select(*spark.table(target).columns)
    # One file for a small day, several for a large one.
    writer = lines.hint("rebalance", DAY).write.mode("append").format("parquet").partitionBy(DAY)
    (writer if exists else writer.option("path", new_folder(spark, database, table))).saveAsTable(target)


def events_by_day(spark: SparkSession, database: str, table: str = "events") -> DataFrame:
    """Per stored day: lines, lines logged in a later day's file, files, and whether several deliveries brought lines."""
    late = date_in_name("log_file") > F.col(DAY)
    files = spark.table(qualified(database, table)).groupBy(DAY, "log_file", "delivery").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(late, 1)).alias("late"))
    return files.groupBy(DAY).agg(
        F.sum("n").alias("events"), F.sum("late").alias("late_events"), F.count_distinct("log_file").alias("source_files"),
        (F.min("delivery") < F.max("delivery")).alias("extended"))
