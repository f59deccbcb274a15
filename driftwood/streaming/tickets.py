"""Ticket part files validated and loaded as they land.

Each micro-batch is validated once; valid rows are appended to the ticket log and invalid
lines, with their violations, to the quarantine log. Both are idempotent batch logs, so
a restart that replays a batch replaces its rows, and the file source never hands a
file to two batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from driftwood.operators.validate import TableSpec, invalid_rows, typed_rows, validate_lines
from driftwood.sources.files import relative_to
from driftwood.streaming.sinks import files_a_batch, read_appended, write_batch


def _load_batch(spec: TableSpec, sep: str, tickets: str, quarantine: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        validated = validate_lines(batch, spec, sep).persist()
        try:
            write_batch(typed_rows(validated, spec), batch_id, tickets)
            write_batch(invalid_rows(validated, ["source_file", "line"]), batch_id, quarantine)
        finally:
            validated.unpersist()

    return run


def ticket_ingest_stream(spark: SparkSession, root: str, pattern: str, spec: TableSpec, sep: str, tickets: str,
                         quarantine: str, checkpoint: str, files_per_batch: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start validating and loading part files that arrive under ``root/pattern``."""
    lines = (spark.readStream.format("text").option("lineSep", "\n").option("maxFilesPerTrigger", files_a_batch(spark, files_per_batch))
             .load(f"{root.rstrip('/')}/{pattern}"))
    lines = lines.select(relative_to(F.col("_metadata.file_path"), root).alias("source_file"),
                         F.col("value").alias("line"))
    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        _load_batch(spec, sep, tickets, quarantine))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_tickets(spark: SparkSession, tickets: str, spec: TableSpec) -> DataFrame:
    return read_appended(spark, tickets, spec.names)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    return read_appended(spark, quarantine, ["source_file", "line", "violations"])
