"""Do listeners come back? Weekly cohorts of the listening service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood.functions.time import epoch_ms_to_timestamp
from driftwood.plans.listening import BLANK, EVENTS_TABLE, blank_to_null, filter_plays
from driftwood.session import read_table, use_utc


def weekly_retention(events: DataFrame) -> DataFrame:
    """Per week of first play and week since then: listeners of the cohort, those active, and their share.

    Weeks begin on Monday, UTC. Plays are first reduced to one row per listener and week, so repeated
    rows change nothing and a very active listener is as small as any other.
    """
    plays = filter_plays(events).select(blank_to_null("userId").alias("listener"), epoch_ms_to_timestamp("ts").alias("at"))
    weeks = plays.where(F.col("listener").isNotNull()).select("listener", F.to_date(F.date_trunc("week", "at")).alias("week")).distinct()
    cohorts = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("listener")))
    number = F.floor(F.datediff("week", "cohort_week") / 7).cast("int")
    active = cohorts.groupBy("cohort_week", number.alias("week_number")).agg(F.count(F.lit(1)).alias("active"))
    size = F.max(F.when(F.col("week_number") == 0, F.col("active"))).over(Window.partitionBy("cohort_week"))
    return active.withColumn("cohort_size", size).select(
        "cohort_week", "week_number", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("retention"))


def listener_weekly_retention(spark: SparkSession, root: str) -> DataFrame:
    """The share of each week's new listeners who play again in later weeks."""
    return weekly_retention(read_table(use_utc(spark), root, EVENTS_TABLE))


LISTENER_WEEKLY_RETENTION_SQL = f"""
WITH w AS (SELECT DISTINCT userId, CAST(date_trunc('week', epoch_ms(ts)) AS DATE) AS week FROM listen_events
           WHERE page = 'NextSong' AND NOT regexp_matches(userId, '{BLANK}')),
c AS (SELECT userId, MIN(week) AS cohort_week FROM w GROUP BY 1),
s AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_week, CAST(date_diff('day', cohort_week, week) // 7 AS INT) AS week_number, cohort_size, COUNT(*) AS active,
       COUNT(*) / cohort_size AS retention
FROM w JOIN c USING (userId) JOIN s USING (cohort_week) GROUP BY 1, 2, 3
"""
