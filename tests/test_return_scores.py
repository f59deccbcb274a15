"""Return scores, judged by the plays that followed the cutoff."""

import datetime as dt

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from driftwood.plans import return_scores
from driftwood.plans.listening import EVENTS_TABLE, filter_plays, user_id_of
from driftwood.session import read_table

CUTOFF = int(return_scores.CUTOFF.timestamp() * 1000)


def test_scores_tell_who_returned(spark, data_dir):
    events = read_table(spark, f"{data_dir}/sf0.1", EVENTS_TABLE)
    soon = F.max((F.col("ts").between(CUTOFF, CUTOFF + 14 * 86_400_000 - 1)).cast("int"))
    outcome = filter_plays(events).groupBy(user_id_of().alias("user_id")).agg(soon.alias("back"), F.min("ts").alias("first"))
    known = {r.user_id: r.back for r in outcome.where(F.col("user_id").isNotNull() & (F.col("first") < CUTOFF)).collect()}
    scores = dict(return_scores.listener_return_scores(spark, f"{data_dir}/sf0.1").collect())
    assert scores.keys() == known.keys() and all(0 <= p <= 1 for p in scores.values())
    back, gone = ([p for u, p in scores.items() if known[u] == k] for k in (1, 0))
    share = len(back) / len(known)
    assert sum((b > g) + (b == g) / 2 for b in back for g in gone) / len(back) / len(gone) >= 0.65
    assert abs(sum(scores.values()) / len(scores) - share) < 0.05
    assert sum((p - known[u]) ** 2 for u, p in scores.items()) / len(scores) < share * (1 - share)


@pytest.mark.parametrize("days, want", [([-3], {1: 0.5}), ([-30, -20, -3, 2], {1: 1.0}), ([], {}), ([3], {})])
def test_short_logs_copies_and_later_plays(spark, days, want):
    cutoff = dt.datetime(2024, 1, 31, tzinfo=dt.timezone.utc)
    rows = [("f", k, int(cutoff.timestamp() * 1000) + d * 86_400_000, u, "NextSong") for k, (d, u) in enumerate([(d, u) for d in days for u in ("1", " ")])]
    events = spark.createDataFrame(rows, "log_file string, line_no long, ts long, userId string, page string")
    got = dict(return_scores.score_returns(events.union(events), cutoff).collect())
    assert got == pytest.approx(want, abs=1e-6)


def test_scores_in_a_session_with_tagged_and_observed_jobs(spark):
    session = spark.newSession()
    session.addTag("reports")
    seen = Observation("seen")
    session.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get == {"rows": 3}
    cutoff = dt.datetime(2024, 1, 31, tzinfo=dt.timezone.utc)
    days = [(1, -40), (1, -20), (1, -3), (2, -40), (2, -39), (3, -21), (3, -10)]
    rows = [("f", k, int(cutoff.timestamp() * 1000) + d * 86_400_000, str(u), "NextSong") for k, (u, d) in enumerate(days)]
    events = session.createDataFrame(rows, "log_file string, line_no long, ts long, userId string, page string")
    scores = dict(return_scores.score_returns(events, cutoff).collect())
    assert scores.keys() == {1, 2, 3} and all(0 < p < 1 for p in scores.values()) and scores[2] < scores[1]
