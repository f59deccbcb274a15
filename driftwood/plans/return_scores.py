"""How likely is each listener to play again soon? A logistic regression over listening habits.

The model learns from earlier dates whose outcome was known before the cutoff: it looks at each listener's
plays before such a date and at whether they played within the horizon after it. Plays are first reduced to
one row per listener and day, so a very active listener is as small as any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.plans.listening import EVENTS_TABLE, distinct_lines, filter_plays, user_id_of
from driftwood.session import cut_lineage, read_table, use_utc

CUTOFF = dt.datetime(2019, 4, 17, tzinfo=dt.timezone.utc)
HORIZON_DAYS = 14
#: The model learns from this many dates, a week apart; the last one is a horizon before the cutoff.
LESSONS = 3
_DAY = 86_400_000


def listening_habits(events: DataFrame, cutoff: dt.datetime, horizon: int, shifts: list[int]) -> DataFrame:
    """One row per listener and date, which lies ``shift`` days before the cutoff, if they had played by then.

    Holds the habits before that date and ``returned``, 1.0 if a play followed within ``horizon`` days.
    Plays from the cutoff on are never read.
    """
    at = int(cutoff.timestamp() * 1000)
    plays = distinct_lines(filter_plays(events).where(F.col("ts") < at), ["ts", "userId"]).select(
        user_id_of().alias("user_id"), F.floor((F.col("ts") - at) / _DAY).alias("day"))
    days = plays.where(F.col("user_id").isNotNull()).groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("plays"))
    seen = days.select("user_id", "plays", "day", F.explode(F.array(*map(F.lit, shifts))).alias("shift"))
    seen = seen.withColumn("day", F.col("day") + F.col("shift")).where(F.col("day") < horizon)
    past = F.when(F.col("day") < 0, F.col("day"))

    def active(days: int) -> F.Column:
        return F.count(F.when(past >= -days, 1)) / days

    habits = seen.groupBy("user_id", "shift").agg(
        F.log1p(-F.max(past)).alias("pause"), F.log1p(-F.min(past)).alias("known_for"),
        active(7).alias("active_week"), active(21).alias("active_weeks"),
        F.log1p(F.coalesce(F.sum(F.when(past >= -21, F.col("plays"))), F.lit(0))).alias("plays"),
        F.max((F.col("day") >= 0).cast("double")).alias("returned"))
    return habits.where(F.col("pause").isNotNull())


def score_returns(events: DataFrame, cutoff: dt.datetime = CUTOFF, horizon: int = HORIZON_DAYS) -> DataFrame:
    """The probability that each listener who played before ``cutoff`` plays within ``horizon`` days after it.

    It is 0.5 for everyone if the log is too short to learn from.
    """
    lessons = [horizon + 7 * k for k in range(LESSONS)]
    habits = listening_habits(events, cutoff, horizon, [0, *lessons])
    names = [c for c in habits.columns if c not in ("user_id", "shift", "returned")]
    rows = cut_lineage(habits)
    known, asked = rows.where(F.col("shift") > 0), rows.where(F.col("shift") == 0)
    if known.isEmpty():
        return asked.select("user_id", F.lit(0.5).alias("return_probability"))
    vectors = VectorAssembler(inputCols=names, outputCol="habits").transform(known)
    model = LogisticRegression(featuresCol="habits", labelCol="returned", regParam=0.001).fit(vectors)
    # Scored by its numbers: a fitted model holds its session, which can't go to tasks once jobs are tagged or observed.
    margin = sum((F.col(c) * float(w) for c, w in zip(names, model.coefficients)), F.lit(model.intercept))
    return asked.select("user_id", (1 / (1 + F.exp(-margin))).alias("return_probability"))


def listener_return_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores that tell which listeners the service is about to lose."""
    return score_returns(read_table(use_utc(spark), root, EVENTS_TABLE))
