"""Find the catalogue song of plays that the exact lookup missed.

Players log titles in other letter cases and lengths that differ by a few milliseconds. Titles
and names are compared in lower case. Lengths are cut into bins as wide as the largest difference
allowed; a song is offered in its own bin and the two beside it, so nearly equal lengths meet in a plain
equality join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.plans.listening import (CATALOG_TABLE, EVENTS_TABLE, FACT_SQL, LINE_KEY, artists_dim, distinct_lines, filter_plays,
                                       lookup_song, songs_dim)
from driftwood.session import read_table, use_utc

#: The largest difference between a song's length and a play's, in hundred-thousandths of a second.
TOLERANCE = 1000


def _length(seconds: str) -> Column:
    """Seconds in whole hundred-thousandths; null for NaN and infinite values."""
    return (F.col(seconds).try_cast("decimal(20,5)") * 100_000).try_cast("bigint")


def recover_matches(events: DataFrame, songs: DataFrame, artists: DataFrame, tolerance: int = TOLERANCE) -> DataFrame:
    """One row per play without an exact match, with the ids of the nearest song in length, or null.

    Among equally near songs the smallest ``(song_id, artist_id)`` is taken.
    """
    plays = lookup_song(distinct_lines(filter_plays(events), ["song", "artist", "length"]), songs, artists)
    missed = plays.where(F.col("song_id").isNull()).select(
        *LINE_KEY, "song", "artist", "length", F.lower("song").alias("_title"), F.lower("artist").alias("_name"), _length("length").alias("_play"))
    missed = missed.withColumn("_bin", F.floor(F.col("_play") / tolerance))
    known = songs.join(artists, "artist_id").select(
        F.lower("title").alias("_title"), F.lower("name").alias("_name"), "song_id", "artist_id", _length("duration").alias("_song"))
    own = F.floor(F.col("_song") / tolerance)
    offered = known.where(F.col("_song").isNotNull()).withColumn("_bin", F.explode(F.array(own - 1, own, own + 1)))
    apart = F.abs(F.col("_song") - F.col("_play"))
    near = missed.join(offered, ["_title", "_name", "_bin"], "left").groupBy(*LINE_KEY, "song", "artist", "length").agg(
        F.min(F.when(apart <= tolerance, F.struct(apart.alias("apart"), "song_id", "artist_id"))).alias("best"))
    return near.select(F.col("log_file").alias("source_file"), F.col("line_no").alias("songplay_id"), "song", "artist", "length",
                       "best.song_id", "best.artist_id")


def play_match_recovery(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue song of every play that the exact lookup missed, as far as there is one."""
    catalog, events = (read_table(use_utc(spark), root, t) for t in (CATALOG_TABLE, EVENTS_TABLE))
    return recover_matches(events, songs_dim(catalog), artists_dim(catalog))


PLAY_MATCH_RECOVERY_SQL = f"""
WITH {FACT_SQL},
missed AS (SELECT * FROM looked WHERE song_id IS NULL),
near AS (
  SELECT p.log_file, p.line_no, c.song_id, c.artist_id FROM missed p JOIN cand c
  ON lower(p.song) = lower(c.title) AND lower(p.artist) = lower(c.name) AND isfinite(p.length) AND isfinite(c.duration)
     AND abs(CAST(p.length AS DECIMAL(20, 5)) - CAST(c.duration AS DECIMAL(20, 5))) <= 0.01
  QUALIFY row_number() OVER (PARTITION BY p.log_file, p.line_no ORDER BY
    abs(CAST(p.length AS DECIMAL(20, 5)) - CAST(c.duration AS DECIMAL(20, 5))), c.song_id, c.artist_id) = 1)
SELECT m.log_file AS source_file, m.line_no AS songplay_id, m.song, m.artist, m.length, n.song_id, n.artist_id
FROM missed m LEFT JOIN near n USING (log_file, line_no)
"""
