"""Visits to the web site: each host's requests, cut where it was silent for half an hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.operators.sequence import sessions
from driftwood.plans.weblogs import LOG_COLUMNS_SQL, log_columns, with_event_time

SILENCE_SECONDS = 1800
CHUNK_SECONDS = 3600


def host_visits(requests: DataFrame, silence: int = SILENCE_SECONDS, chunk: int = CHUNK_SECONDS) -> DataFrame:
    """One row per visit of ``requests(host, endpoint, event_time)``, with its entry and exit pages.

    Equal requests within a second are counted once before anything is ordered. A host's requests are then
    compared hour by hour, so that a crawler's do not meet in one task.
    """
    at = F.unix_seconds("event_time")
    hits = requests.where(F.col("event_time").isNotNull() & F.col("host").isNotNull()).groupBy(
        "host", "endpoint", at.alias("at")).agg(F.count(F.lit(1)).alias("n"))
    pages = sessions(hits, ["host"], "at", silence, chunk).groupBy("host", "session_start", "endpoint").agg(
        F.sum("n").alias("n"), F.min("at").alias("first"), F.max("at").alias("last"))
    visits = pages.groupBy("host", "session_start").agg(
        F.max("last").alias("ended"), F.sum("n").alias("requests"), F.count("endpoint").alias("endpoints"),
        F.min(F.struct("first", "endpoint")).alias("entry"), F.min(F.struct(-F.col("last"), "endpoint")).alias("exit"))
    return visits.select(
        "host", F.timestamp_seconds("session_start").alias("started_at"), F.timestamp_seconds("ended").alias("ended_at"),
        "requests", "endpoints", F.col("entry.endpoint").alias("entry_endpoint"), F.col("exit.endpoint").alias("exit_endpoint"))


def access_log_visits(spark: SparkSession, root: str) -> DataFrame:
    """Every visit in the access log."""
    return host_visits(with_event_time(log_columns(spark, root)).select("host", "endpoint", "event_time"))


ACCESS_LOG_VISITS_SQL = f"""
WITH r AS (SELECT host, endpoint, event_time FROM ({LOG_COLUMNS_SQL}) WHERE event_time IS NOT NULL),
g AS (SELECT *, lag(event_time) OVER (PARTITION BY host ORDER BY event_time) AS before FROM r),
v AS (SELECT *, SUM(CASE WHEN before IS NULL OR date_diff('second', before, event_time) > {SILENCE_SECONDS} THEN 1 ELSE 0 END)
                OVER (PARTITION BY host ORDER BY event_time) AS visit FROM g)
SELECT host, MIN(event_time) AS started_at, MAX(event_time) AS ended_at, COUNT(*) AS requests, COUNT(DISTINCT endpoint) AS endpoints,
       arg_min(endpoint, (event_time, endpoint)) AS entry_endpoint, arg_min(endpoint, (-epoch(event_time), endpoint)) AS exit_endpoint
FROM v GROUP BY host, visit
"""
