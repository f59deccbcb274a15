"""How many songs play at once: the load that the streaming service must carry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.operators.sequence import running_sums
from driftwood.plans.listening import EVENTS_TABLE, distinct_lines, filter_plays
from driftwood.session import read_table, use_utc

#: Times are whole hundred-thousandths of a second, the precision of song lengths.
SECOND = 100_000
DAY = 86_400 * SECOND
#: Longer plays, if a log has any, count as this many seconds (some 30,000 years).
LONGEST = 1e12


def concurrent_peaks(events: DataFrame) -> DataFrame:
    """Per UTC day on which a play starts: the most plays running at one instant, and the first such instant.

    A play runs from its start until just before start plus length; plays without a positive, finite
    length are left out. Starts and ends are added up per instant, and the running sum of these
    changes is the number of plays. Each day also gets an instant at midnight, where plays from
    the day before are still running.
    """
    length = F.least("length", F.lit(LONGEST)).try_cast("decimal(20,5)") * SECOND
    plays = (distinct_lines(filter_plays(events), ["ts", "length"]).where(F.col("length") < float("inf"))
             .select((F.col("ts") * (SECOND // 1000)).alias("start"), length.cast("bigint").alias("length"))
             .where(F.col("length") > 0))
    midnight = F.col("start") - F.pmod("start", F.lit(DAY))
    changes = [F.struct(at.alias("at"), F.lit(change).alias("change"), F.lit(starts).alias("starts")) for at, change, starts in [
        (F.col("start"), 1, 1), (F.col("start") + F.col("length"), -1, 0), (midnight, 0, 0)]]
    instants = plays.select(F.inline(F.array(*changes))).groupBy("at").agg(F.sum("change").alias("plays"), F.sum("starts").alias("starts"))
    running = running_sums(instants, [F.asc("at")], ["plays"])
    days = running.groupBy(F.floor(F.col("at") / DAY).alias("day")).agg(
        F.max(F.struct("running_plays", (-F.col("at")).alias("before"))).alias("peak"), F.sum("starts").alias("starts"))
    return days.where(F.col("starts") > 0).select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("play_date"), F.col("peak.running_plays").alias("peak_plays"),
        F.timestamp_micros(-F.col("peak.before") * (1_000_000 // SECOND)).alias("peak_at"))


def peak_concurrent_plays(spark: SparkSession, root: str) -> DataFrame:
    """The greatest number of songs playing at the same moment of each day."""
    return concurrent_peaks(read_table(use_utc(spark), root, EVENTS_TABLE))


PEAK_CONCURRENT_PLAYS_SQL = """
WITH p AS (SELECT DISTINCT log_file, line_no, ts * 100 AS a, ts * 100 + CAST(CAST(length AS DECIMAL(20, 5)) * 100000 AS BIGINT) AS b
           FROM listen_events WHERE page = 'NextSong' AND isfinite(length) AND CAST(length AS DECIMAL(20, 5)) > 0),
t AS (SELECT a AS instant FROM p UNION SELECT a - a % 8640000000 FROM p),
n AS (SELECT instant, COUNT(a) AS plays FROM t LEFT JOIN p ON a <= instant AND instant < b GROUP BY 1)
SELECT CAST(make_timestamp(instant * 10) AS DATE) AS play_date, plays AS peak_plays, make_timestamp(instant * 10) AS peak_at
FROM n QUALIFY row_number() OVER (PARTITION BY instant // 8640000000 ORDER BY plays DESC, instant) = 1
"""
