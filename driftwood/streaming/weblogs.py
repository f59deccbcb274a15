"""Access logs as a stream of arriving gzip files.

``structure_log_stream`` turns each new file's lines into typed rows with the same
expressions as the batch job and writes them with Spark's file sink, whose commit log
makes every file's rows appear exactly once however often the job stops and restarts.
``host_count_stream`` keeps running counts per host in checkpointed state and writes the
changed counts of each micro-batch to an idempotent batch log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from driftwood.plans.weblogs import flatten_fields, structure_lines
from driftwood.sources.files import relative_to
from driftwood.streaming.sinks import RunningValues, files_a_batch, read_latest, start_with_state_partitions

COLUMNS = ["log_file", "value", "host", "client_identd", "user_id", "date_time", "method", "endpoint", "protocol",
           "response_code", "content_size", "content_size_bytes"]


def log_line_stream(spark: SparkSession, root: str, pattern: str, files_per_batch: int | None = None) -> DataFrame:
    """Lines of newly arriving files matching ``root/pattern``, with their file relative to ``root``."""
    lines = (spark.readStream.format("text").option("lineSep", "\n").option("maxFilesPerTrigger", files_a_batch(spark, files_per_batch))
             .load(f"{root.rstrip('/')}/{pattern}"))
    return lines.select(relative_to(F.col("_metadata.file_path"), root).alias("log_file"), "value")


def structure_log_stream(spark: SparkSession, root: str, pattern: str, output: str, checkpoint: str,
                         files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the structuring job: typed rows of every line, unparsed lines kept with null fields."""
    rows = flatten_fields(structure_lines(log_line_stream(spark, root, pattern, files_per_batch))).select(*COLUMNS)
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(output)


def read_structured(spark: SparkSession, output: str) -> DataFrame:
    """The committed output of the structuring job."""
    return spark.read.parquet(output).select(*COLUMNS)


def host_count_stream(spark: SparkSession, root: str, pattern: str, output: str, checkpoint: str,
                      files_per_batch: int | None = None, available_now: bool = True,
                      state_partitions: int | None = None) -> StreamingQuery:
    """Start the running per-host count; unparsed lines count under a null host."""
    lines = log_line_stream(spark, root, pattern, files_per_batch)
    counts = flatten_fields(structure_lines(lines)).groupBy("host").agg(F.count(F.lit(1)).alias("count"))
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(RunningValues(output, ["host"])))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return start_with_state_partitions(writer, spark, state_partitions)


def read_host_counts(spark: SparkSession, output: str) -> DataFrame:
    """Current count per host: the value from the latest batch that changed it."""
    return read_latest(spark, output, ["host"], ["host", "count"])
