"""Suggestions, recovered matches and retention: SQL over whole tables, and rows made for the edges."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from driftwood.operators.relational import pairs_within
from driftwood.plans import recovery, retention, suggestions
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("query, sql", [
    (suggestions.song_suggestions, suggestions.SONG_SUGGESTIONS_SQL),
    (recovery.play_match_recovery, recovery.PLAY_MATCH_RECOVERY_SQL),
    (retention.listener_weekly_retention, retention.LISTENER_WEEKLY_RETENTION_SQL)])
def test_whole_tables_equal_sql(spark, data_dir, scale, query, sql):
    assert assert_same_rows(query(spark, f"{data_dir}/{scale}"), f"{data_dir}/{scale}", sql) > 0


def test_pairs_of_a_long_session_are_spread(spark):
    n, block = 400, 50
    members = spark.range(n).select(F.lit("long").alias("g"), F.col("id").alias("m")).union(spark.sql("SELECT 'short', 5L UNION ALL SELECT 'short', 3L"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pairs = pairs_within(members, "g", "m", block).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(pairs) == n * (n - 1) // 2 + 1
    assert {(r.a, r.b) for r in pairs if r.g == "long"} == {(a, b) for b in range(n) for a in range(b)}
    assert {(r.a, r.b) for r in pairs if r.g == "short"} == {(3, 5)}
    most = max(sum(r.task == t for r in pairs) for t in {r.task for r in pairs})
    assert most < len(pairs) / 3


def test_suggestions_count_sessions_not_plays(spark):
    fact = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (1, None), (2, "b"), (2, "a"), (2, "c"), (3, "d"), (None, "a")],
                                 "session_id long, song_id string")
    songs = spark.createDataFrame([(s, s.upper(), "x", 0, 1.0) for s in "abcd"], "song_id string, title string, artist_id string, year int, duration double")
    got = {tuple(r) for r in suggestions.suggest_songs(fact, songs, 1).collect()}
    assert got == {("a", 1, "b", "B", 2), ("b", 1, "a", "A", 2), ("c", 1, "a", "A", 1)}


def test_lengths_a_hundredth_apart_match(spark):
    songs = spark.createDataFrame([("s1", "Été", "a1", 2000, 200.0), ("s2", "Été", "a1", 2000, 200.02), ("s3", "Inf", "a1", 0, float("inf"))],
                                  "song_id string, title string, artist_id string, year int, duration double")
    artists = spark.createDataFrame([("a1", "Duo")], "artist_id string, name string")
    lengths = [200.0, 200.01, 199.99, 199.98999, 200.03, 200.03001, 200.004, float("nan"), None]
    plays = [("f", k, "ÉTÉ", "duo", x) for k, x in enumerate(lengths)] + [("f", 99, "Inf", "Duo", float("inf")), ("f", 100, "Été ", "duo", 200.0),
                                                                     ("f", 101, "Été", "Duo", 200.0)]
    events = spark.createDataFrame([(*p, "NextSong") for p in plays], "log_file string, line_no long, song string, artist string, length double, page string")
    got = {r.songplay_id: r.song_id for r in recovery.recover_matches(events.union(events), songs, artists).collect()}
    # 200.01 is as near to both; a length that is not a number matches nothing; exact matches are not listed.
    assert got == {0: "s1", 1: "s1", 2: "s1", 3: None, 4: "s2", 5: None, 6: "s1", 7: None, 8: None, 100: None}


def test_retention_ignores_order_copies_and_late_rows(spark):
    def ms(*day):
        return int(dt.datetime(*day, tzinfo=dt.timezone.utc).timestamp() * 1000)

    plays = [("u", ms(2024, 1, 7, 23, 59)), ("u", ms(2024, 1, 8)), ("v", ms(2024, 1, 1)), ("v", ms(2024, 1, 22)), (" ", ms(2024, 1, 1)), (None, 0)]
    events = spark.createDataFrame([(u, t, "NextSong") for u, t in plays] + [("w", ms(2024, 1, 1), "Home")], "userId string, ts long, page string")
    want = {(dt.date(2024, 1, 1), 0, 2, 2, 1.0), (dt.date(2024, 1, 1), 1, 2, 1, 0.5), (dt.date(2024, 1, 1), 3, 2, 1, 0.5)}
    assert {tuple(r) for r in retention.weekly_retention(events).collect()} == want
    assert {tuple(r) for r in retention.weekly_retention(events.union(events).orderBy(F.desc("ts"))).collect()} == want
