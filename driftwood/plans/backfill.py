"""Give stored plays their songs when catalogue files arrive after the plays.

New records change which song a title, artist and length stand for. Only plays of such combinations
are looked up again, and only the days that hold them are rewritten. Plays are updated before the
songs and artists tables, which tell what is still to be done: a run that was cut short is completed by
running it again, and a repeated run changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.functions.time import epoch_ms_to_timestamp
from driftwood.operators.merge import merge_latest
from driftwood.operators.relational import latest_by_key
from driftwood.operators.tables import create_namespace, overwrite_partitions, qualified, snapshot
from driftwood.plans.listening import artists_dim, filter_plays, song_candidates, songplays_fact, songs_dim
from driftwood.session import cut_lineage

#: Per dimension: its key and the fields by whose order one record per key is chosen.
DIMENSIONS = {"songs": ("song_id", ["title", "artist_id", "year", "duration"]),
              "artists": ("artist_id", ["name", "location", "latitude", "longitude"])}
DAY = "play_date"
PLAY = ["source_file", "songplay_id"]


def store_listening(catalog: DataFrame, events: DataFrame, database: str) -> None:
    """Write the songs, artists and songplays tables that :func:`backfill_catalogue` keeps up to date."""
    create_namespace(catalog.sparkSession, database)
    songs, artists = (merge_latest(rows, database, table, [DIMENSIONS[table][0]], DIMENSIONS[table][1])
                      for table, rows in [("songs", songs_dim(catalog)), ("artists", artists_dim(catalog))])
    plays = songplays_fact(events, songs, artists).withColumn(DAY, F.to_date("start_time"))
    overwrite_partitions(cut_lineage(plays.hint("rebalance", DAY)), database, "songplays", DAY)


def changed_candidates(songs: DataFrame, artists: DataFrame, new_songs: DataFrame, new_artists: DataFrame) -> DataFrame:
    """Title, name and length of the songs that new records gave other ids, or none, with these ids."""
    key = ["_title", "_name", "_duration"]
    before = song_candidates(songs, artists).select(*key, F.struct("song_id", "artist_id").alias("before"))
    after = song_candidates(new_songs, new_artists).select(*key, F.struct("song_id", "artist_id").alias("after"))
    return before.join(after, key, "full").where(~F.col("before").eqNullSafe(F.col("after"))).select(*key, "after")


def backfill_catalogue(records: DataFrame, events: DataFrame, database: str) -> DataFrame:
    """Add catalogue ``records`` to the tables of ``database``; returns the plays whose song or artist changed.

    ``events`` is the log the stored plays came from; it holds their titles and lengths. No play is added or removed.
    """
    spark = records.sparkSession
    stored = {table: snapshot(spark, database, table) for table in DIMENSIONS}
    added = {"songs": songs_dim(records), "artists": artists_dim(records)}
    merged = {table: latest_by_key(stored[table].select(key, *fields).unionByName(added[table]), [key], fields, fields)
              for table, (key, fields) in DIMENSIONS.items()}
    changed = changed_candidates(stored["songs"], stored["artists"], merged["songs"], merged["artists"])
    same = (F.col("song") == F.col("_title")) & (F.col("artist") == F.col("_name")) & (F.col("length") == F.col("_duration"))
    found = cut_lineage(filter_plays(events).join(changed, same).select(
        F.col("log_file").alias("source_file"), F.col("line_no").alias("songplay_id"),
        F.to_date(epoch_ms_to_timestamp("ts")).alias(DAY), "after", F.lit(True).alias("found")).distinct())
    days = [r[0] for r in found.select(DAY).distinct().collect()]
    plays = spark.table(qualified(database, "songplays"))
    ids = ["song_id", "artist_id"]
    looked = plays.where(F.col(DAY).isin(days)).join(found, [DAY, *PLAY], "left").select(
        *plays.columns, *[F.when(F.col("found"), F.col(f"after.{c}")).otherwise(F.col(c)).alias(f"new_{c}") for c in ids])
    looked = cut_lineage(looked.hint("rebalance", DAY))
    if days:
        overwrite_partitions(looked.select(*[F.col(f"new_{c}").alias(c) if c in ids else c for c in plays.columns]),
                             database, "songplays", DAY)
    for table, (key, fields) in DIMENSIONS.items():
        merge_latest(added[table], database, table, [key], fields)
    differs = ~(F.col("song_id").eqNullSafe(F.col("new_song_id")) & F.col("artist_id").eqNullSafe(F.col("new_artist_id")))
    return looked.where(differs).select(*PLAY, *[F.col(c).alias(f"old_{c}") for c in ids], *[F.col(f"new_{c}").alias(c) for c in ids])
