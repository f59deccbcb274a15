"""What to play next: songs that are heard in the same listening sessions.

Pairs of songs are counted once per session. Very long sessions, such as that of a radio stream, are
cut into parts whose pairs are made by many tasks; popular songs are ranked by every task before
their candidates meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood.operators.relational import dealt_out, pairs_within
from driftwood.plans.listening import CATALOG_TABLE, EVENTS_TABLE, FACT_SQL, artists_dim, songplays_fact, songs_dim
from driftwood.session import read_table, use_utc


def suggest_songs(fact: DataFrame, songs: DataFrame, k: int = 10) -> DataFrame:
    """For every song of ``fact``, the ``k`` songs that most sessions hold together with it; ties go to the smaller id."""
    heard = fact.where(F.col("song_id").isNotNull() & F.col("session_id").isNotNull()).select("session_id", "song_id").distinct()
    together = pairs_within(heard, "session_id", "song_id").groupBy("a", "b").agg(F.count(F.lit(1)).alias("sessions_together"))
    both = F.array(F.struct(F.col("a").alias("song_id"), F.col("b").alias("suggested_song_id")),
                   F.struct(F.col("b").alias("song_id"), F.col("a").alias("suggested_song_id")))
    ways = together.select(F.inline(both), "sessions_together")
    best = Window.partitionBy("song_id").orderBy(F.desc("sessions_together"), "suggested_song_id")
    top = ways.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    titles = dealt_out(songs.select(F.col("song_id").alias("suggested_song_id"), F.col("title").alias("suggested_title")))
    return top.join(titles, "suggested_song_id", "left").select(
        "song_id", "rank", "suggested_song_id", "suggested_title", "sessions_together")


def song_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Ten suggestions for every catalogue song that was played."""
    catalog, events = (read_table(use_utc(spark), root, t) for t in (CATALOG_TABLE, EVENTS_TABLE))
    songs = songs_dim(catalog)
    return suggest_songs(songplays_fact(events, songs, artists_dim(catalog)), songs)


SONG_SUGGESTIONS_SQL = f"""
WITH {FACT_SQL},
heard AS (SELECT DISTINCT session_id, song_id FROM fact WHERE song_id IS NOT NULL),
together AS (
  SELECT x.song_id, y.song_id AS suggested_song_id, COUNT(*) AS sessions_together
  FROM heard x JOIN heard y ON x.session_id = y.session_id AND x.song_id <> y.song_id GROUP BY 1, 2)
SELECT t.song_id, CAST(row_number() OVER (PARTITION BY t.song_id ORDER BY sessions_together DESC, suggested_song_id) AS INT) AS rank,
       suggested_song_id, s.title AS suggested_title, sessions_together
FROM together t JOIN songs s ON s.song_id = t.suggested_song_id
QUALIFY rank <= 10
"""
