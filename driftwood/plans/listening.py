"""Listening service: a star schema from a song catalogue and a daily JSON event log.

Dimensions ``songs``, ``artists``, ``users`` and ``time`` and the fact ``songplays``:

* a song play is an event on page ``NextSong``; rows repeated under the same
  ``(log_file, line_no)`` are copies of one line and count once;
* dimensions keep one row per key, chosen by a total order (the greatest record, or
  the latest play), so the result does not depend on how rows arrive;
* the play's song and artist ids come from one left join to the catalogue reduced to one
  candidate per ``(title, artist name, duration)``, so the join never changes the number
  of plays. Hot songs skew that join; adaptive execution splits skewed partitions;
* per-listener sequences (level changes) are computed per user-hour chunk and stitched
  per user, so no task has to hold all plays of one very active listener.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwood.functions.time import (calendar_parts, date_in_name, epoch_ms_to_timestamp, format_timestamp,
                                      week_and_weekday)
from driftwood.operators.graph import stationary_rank
from driftwood.operators.merge import merge_latest
from driftwood.operators.relational import dealt_out, latest_by_key, preview, ranked
from driftwood.operators.sequence import consecutive_pairs
from driftwood.operators.sketches import approx_distinct
from driftwood.operators.tables import append_table, create_namespace, qualified, write_plain
from driftwood.session import cut_lineage, read_table, remove_scratch, scratch_dir, use_utc
from driftwood.sources.files import number_lines, read_json_tree, read_text

EVENTS_TABLE = "listen_events"
CATALOG_TABLE = "song_catalog"
DATABASE = "listening"
PLAY_PAGE = "NextSong"
LINE_KEY = ["log_file", "line_no"]


#: Text made of white space only (space, tab, newline, vertical tab, form feed, return), or empty.
BLANK = r"^[ \t\n\x0B\f\r]*$"


def blank_to_null(c: str) -> F.Column:
    """Null for a null, empty or all-white-space text."""
    return F.when(~F.col(c).rlike(BLANK), F.col(c))


def user_id_of(c: str = "userId") -> F.Column:
    """A listener id read as a 64-bit integer; null when blank."""
    return blank_to_null(c).try_cast("bigint")


def filter_plays(events: DataFrame, page: str | None = PLAY_PAGE) -> DataFrame:
    """Events on ``page`` (exact, case-sensitive); ``page=None`` keeps every event."""
    return events if page is None else events.where(F.col("page") == F.lit(page))


def distinct_lines(events: DataFrame, columns: list[str]) -> DataFrame:
    """One row per log line, with ``columns`` (which must include the line key).

    Rows with the same ``(log_file, line_no)`` are copies of one line, so a plain
    ``distinct`` over the needed columns keeps one per line; it runs as a hash aggregate,
    where dropping duplicates by key alone would sort to pick a first row.
    """
    return events.select(*LINE_KEY, *[c for c in columns if c not in LINE_KEY]).distinct()


def songs_dim(catalog: DataFrame) -> DataFrame:
    """One row per song id: the greatest (title, artist_id, year, duration) record."""
    return latest_by_key(catalog, ["song_id"], ["title", "artist_id", "year", "duration"],
                         ["title", "artist_id", "year", "duration"])


def artists_dim(catalog: DataFrame) -> DataFrame:
    """One row per artist id: the greatest (name, location, latitude, longitude) record."""
    fields = ["artist_name", "artist_location", "artist_latitude", "artist_longitude"]
    best = latest_by_key(catalog, ["artist_id"], fields, fields)
    return best.select("artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
                       F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"))


def users_dim(events: DataFrame, keep_ts: bool = False) -> DataFrame:
    """One row per listener with the attributes of their latest play.

    Ties on ``ts`` go to the greatest (firstName, lastName, gender, level).
    """
    plays = filter_plays(events).select(user_id_of().alias("user_id"), "ts", "firstName", "lastName",
                                        "gender", "level").where(F.col("user_id").isNotNull())
    keep = ["ts", "firstName", "lastName", "gender", "level"]
    best = latest_by_key(plays, ["user_id"], ["ts"], keep)
    cols = [F.col("user_id"), F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
            "gender", "level"]
    return best.select(*cols, "ts") if keep_ts else best.select(*cols)


def time_dim(events: DataFrame) -> DataFrame:
    """One row per distinct play instant with its text key and UTC calendar parts."""
    instants = filter_plays(events).select("ts").distinct()
    return time_dim_of_instants(instants.select(epoch_ms_to_timestamp("ts").alias("start_time")))


def time_dim_of_instants(instants: DataFrame) -> DataFrame:
    """Time-dimension rows for distinct ``start_time`` values."""
    start = F.col("start_time")
    parts = calendar_parts(start)
    weeks = week_and_weekday(start)
    return instants.select(start.alias("start_time"), format_timestamp(start, "key").alias("time_key"),
                           parts["hour"].alias("hour"), parts["day"].alias("day"), weeks["week"].alias("week"),
                           parts["month"].alias("month"), parts["year"].alias("year"),
                           weeks["weekday"].alias("weekday"))


def song_candidates(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """One candidate per (title, artist name, duration): the smallest (song_id, artist_id)."""
    pairs = songs.join(artists, "artist_id").select("title", "name", "duration", "song_id", "artist_id")
    best = pairs.groupBy("title", "name", "duration").agg(F.min(F.struct("song_id", "artist_id")).alias("m"))
    return best.select(F.col("title").alias("_title"), F.col("name").alias("_name"),
                       F.col("duration").alias("_duration"), F.col("m.song_id").alias("song_id"),
                       F.col("m.artist_id").alias("artist_id"))


def lookup_song(plays: DataFrame, songs: DataFrame, artists: DataFrame, title: str = "song",
                artist: str = "artist", duration: str = "length") -> DataFrame:
    """Add ``song_id`` and ``artist_id`` by exact title, artist name and duration; null when none match.

    Equality is case- and space-sensitive and nulls never match.
    """
    return join_candidates(plays, song_candidates(songs, artists), title, artist, duration)


def join_candidates(plays: DataFrame, cand: DataFrame, title: str = "song", artist: str = "artist",
                    duration: str = "length") -> DataFrame:
    """:func:`lookup_song` among ready candidates; they have one row per key, so every play keeps exactly one row."""
    cond = ((F.col(title) == F.col("_title")) & (F.col(artist) == F.col("_name"))
            & (F.col(duration) == F.col("_duration")))
    return plays.join(cand, cond, "left").drop("_title", "_name", "_duration")


def songplays_fact(events: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """One row per song-play log line, keyed by (source_file, songplay_id)."""
    return songplays_of(events, song_candidates(songs, artists))


def songplays_of(events: DataFrame, candidates: DataFrame) -> DataFrame:
    """:func:`songplays_fact` with ready song candidates."""
    plays = distinct_lines(filter_plays(events), ["song", "artist", "length", "ts", "userId", "level", "sessionId",
                                                  "location", "userAgent"])
    return join_candidates(plays, candidates).select(
        F.col("log_file").alias("source_file"), F.col("line_no").alias("songplay_id"),
        epoch_ms_to_timestamp("ts").alias("start_time"), user_id_of().alias("user_id"), "level",
        "song_id", "artist_id", F.col("sessionId").alias("session_id"), "location",
        F.col("userAgent").alias("user_agent"))


def song_lookup(events: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Per play line: the probe fields and the ids found for them."""
    plays = distinct_lines(filter_plays(events), ["song", "artist", "length"])
    return lookup_song(plays, songs, artists).select(*LINE_KEY, "song", "artist", "length", "song_id", "artist_id")


def daily_active_listeners(events: DataFrame) -> DataFrame:
    plays = distinct_lines(filter_plays(events), ["ts", "userId"])
    return plays.groupBy(F.to_date(epoch_ms_to_timestamp("ts")).alias("play_date")).agg(
        F.countDistinct(blank_to_null("userId")).alias("listeners"), F.count(F.lit(1)).alias("plays"))


def approx_daily_listeners(events: DataFrame) -> DataFrame:
    plays = filter_plays(events).where(blank_to_null("userId").isNotNull())
    return plays.groupBy(F.to_date(epoch_ms_to_timestamp("ts")).alias("play_date")).agg(
        approx_distinct("userId").alias("listeners_estimate"))


def plays_by_level_hour(events: DataFrame) -> DataFrame:
    plays = distinct_lines(filter_plays(events), ["ts", "userId", "level"])
    return plays.groupBy("level", F.hour(epoch_ms_to_timestamp("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct(blank_to_null("userId")).alias("listeners"))


def top_songs(fact: DataFrame, songs: DataFrame, k: int = 10) -> DataFrame:
    counts = fact.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(F.count(F.lit(1)).alias("plays"))
    top = ranked(counts, [F.col("plays").desc(), F.col("song_id").asc()], k)
    # Matched ids come from the song dimension, so an inner join keeps all k rows; the top
    # side has at most k rows and is broadcast instead of moving the dimension.
    return songs.select("song_id", "title").join(F.broadcast(top), "song_id").select(
        "rank", "song_id", "title", "plays")


def top_artists(fact: DataFrame, artists: DataFrame, k: int = 10) -> DataFrame:
    counts = fact.where(F.col("artist_id").isNotNull()).groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("plays"))
    top = ranked(counts, [F.col("plays").desc(), F.col("artist_id").asc()], k)
    return artists.select("artist_id", "name").join(F.broadcast(top), "artist_id").select(
        "rank", "artist_id", "name", "plays")


def user_level_changes(events: DataFrame, chunk_ms: int = 3_600_000) -> DataFrame:
    """Per listener: plays, level changes between consecutive plays, first paid play, last level.

    Plays are ordered by (ts, log_file, line_no); plays without a level are skipped when
    comparing. One pass over per user-hour windows counts the changes inside each hour and
    keeps its first and last level; a second window compares neighbouring hours. No task
    holds all plays of one very active listener.
    """
    plays = distinct_lines(filter_plays(events), ["userId", "ts", "level"]).select(
        user_id_of().alias("user_id"), "ts", *LINE_KEY, "level").where(F.col("user_id").isNotNull())
    order = F.struct("ts", *LINE_KEY)
    hour = Window.partitionBy("user_id", "_chunk").orderBy("ts", *LINE_KEY).rowsBetween(Window.unboundedPreceding, -1)
    leveled = F.when(F.col("level").isNotNull(), order)
    chunks = (plays.withColumn("_chunk", F.floor(F.col("ts") / chunk_ms))
              .withColumn("_prev", F.last("level", ignorenulls=True).over(hour))
              .groupBy("user_id", "_chunk").agg(
                  F.count(F.lit(1)).alias("plays"), F.count_if(F.col("_prev") != F.col("level")).alias("inside"),
                  F.min(F.when(F.col("level") == "paid", F.col("ts"))).alias("paid"),
                  F.min_by("level", leveled).alias("first"), F.max_by("level", leveled).alias("last"),
                  F.max_by("level", order).alias("final")))
    earlier = Window.partitionBy("user_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    borders = chunks.withColumn("_before", F.last("last", ignorenulls=True).over(earlier))
    return borders.groupBy("user_id").agg(
        F.sum("plays").alias("plays"),
        (F.sum("inside") + F.count_if(F.col("_before") != F.col("first"))).alias("level_changes"),
        epoch_ms_to_timestamp(F.min("paid")).alias("first_paid_at"), F.max_by("final", "_chunk").alias("last_level"))


def user_level_history(events: DataFrame, chunk_ms: int = 3_600_000) -> DataFrame:
    """Per listener, one row per run of consecutive plays at one level: ``valid_from`` is the
    run's first play, ``valid_to`` the first play of the next run (null for the current one).

    Plays are ordered by (ts, log_file, line_no); plays without a level are skipped. A play
    starts a run when the play before it had another level. The previous play is found in
    per user-hour windows, and for the first play of a chunk from the last play of the
    chunk before; only run starts (one per level change) are then windowed per user.
    """
    plays = distinct_lines(filter_plays(events), ["userId", "ts", "level"]).select(
        user_id_of().alias("user_id"), "ts", *LINE_KEY, "level").where(
        F.col("user_id").isNotNull() & F.col("level").isNotNull())
    order = ["ts", *LINE_KEY]
    staged = plays.withColumn("_chunk", F.floor(F.col("ts") / chunk_ms))
    inside = Window.partitionBy("user_id", "_chunk").orderBy(*order)
    rows = staged.select("user_id", "_chunk", *order, "level", F.lag("level").over(inside).alias("_prev"),
                         F.row_number().over(inside).alias("_i"))
    ends = staged.groupBy("user_id", "_chunk").agg(F.max_by("level", F.struct(*order)).alias("_last"))
    across = Window.partitionBy("user_id").orderBy("_chunk")
    before = ends.select("user_id", "_chunk", F.lag("_last").over(across).alias("_before"))
    firsts = rows.where(F.col("_i") == 1).join(before, ["user_id", "_chunk"]).select(
        "user_id", *order, "level", F.col("_before").alias("_prev"))
    inner = rows.where(F.col("_i") > 1).select("user_id", *order, "level", "_prev")
    starts = inner.unionByName(firsts).where(F.col("_prev").isNull() | (F.col("_prev") != F.col("level")))
    runs = Window.partitionBy("user_id").orderBy(*order)
    return starts.select("user_id", "level", epoch_ms_to_timestamp("ts").alias("valid_from"),
                         epoch_ms_to_timestamp(F.lead("ts").over(runs)).alias("valid_to"))


def session_summary(events: DataFrame) -> DataFrame:
    plays = distinct_lines(filter_plays(events), ["sessionId", "userId", "ts", "song", "artist"])
    out = plays.groupBy(F.col("sessionId").alias("session_id")).agg(
        F.max(user_id_of()).alias("user_id"), F.count(F.lit(1)).alias("plays"),
        F.min("ts").alias("t0"), F.max("ts").alias("t1"), F.countDistinct("song", "artist").alias("distinct_songs"))
    return out.select("session_id", "user_id", "plays", epoch_ms_to_timestamp("t0").alias("started_at"),
                      epoch_ms_to_timestamp("t1").alias("ended_at"),
                      ((F.col("t1") - F.col("t0")) / 1000.0).alias("seconds"), "distinct_songs")


def artist_location_monthly_plays(fact: DataFrame, artists: DataFrame) -> DataFrame:
    """Plays and distinct listeners per artist location and UTC month, over plays of catalogue artists.

    The empty location is its own group; the artist dimension has one row per artist, so
    the join keeps one row per play. Counts are partial aggregates, so a location holding
    most plays costs one partial row per task; the plays of a very popular artist are split.
    """
    places = dealt_out(artists.select("artist_id", F.col("location").alias("artist_location")))
    located = fact.where(F.col("artist_id").isNotNull()).join(places, "artist_id")
    return located.groupBy("artist_location", F.date_trunc("month", "start_time").alias("month_start")).agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners"))


def catalogue_match_rate(fact: DataFrame) -> DataFrame:
    out = fact.groupBy(F.to_date("start_time").alias("play_date")).agg(
        F.count(F.lit(1)).alias("plays"), F.count("song_id").alias("matched"))
    return out.withColumn("match_rate", F.col("matched") / F.col("plays"))


def event_log_arrival_report(events: DataFrame) -> DataFrame:
    """Per event-log file: distinct lines, delivered copies, late lines and the greatest lateness."""
    lines = events.groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("n"), F.max("ts").alias("ts"))
    file_date = date_in_name("log_file")
    days_late = F.datediff(file_date, F.to_date(epoch_ms_to_timestamp("ts")))
    per_line = lines.select("log_file", "n", file_date.alias("file_date"), days_late.alias("late"))
    out = per_line.groupBy("log_file", "file_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("n").alias("rows"),
        F.count(F.when(F.col("late") > 0, 1)).alias("late_lines"),
        F.coalesce(F.max(F.when(F.col("late") > 0, F.col("late"))), F.lit(0)).alias("max_days_late"))
    return out.select("log_file", "file_date", "lines", F.floor(F.col("rows") / F.col("lines")).cast("bigint")
                      .alias("copies"), "late_lines", F.col("max_days_late").cast("int"))


def colisten_edges(fact: DataFrame, chunk_ms: int = 3_600_000) -> DataFrame:
    """Weighted edges a -> b: consecutive plays of different artists within a session.

    Pairs come from per session-hour windows stitched at the borders, so one very long
    session does not end up in a single task.
    """
    plays = fact.where(F.col("artist_id").isNotNull()).withColumn("_ms", F.unix_millis("start_time"))
    pairs = consecutive_pairs(plays, ["session_id"], ["start_time", "source_file", "songplay_id"], "artist_id",
                              F.floor(F.col("_ms") / chunk_ms))
    edges = pairs.where(F.col("prev") != F.col("artist_id"))
    return edges.groupBy(F.col("prev").alias("src"), F.col("artist_id").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("weight"))


def artist_colisten_rank(fact: DataFrame) -> DataFrame:
    """Artists by rank; the plays are looked up once and stored, since nodes and edges read them three times."""
    fact = cut_lineage(fact.where(F.col("artist_id").isNotNull()).select(
        "session_id", "start_time", "source_file", "songplay_id", "artist_id"))
    nodes = fact.select(F.col("artist_id").alias("node")).distinct()
    ranks = stationary_rank(nodes, colisten_edges(fact), damping=0.85)
    return ranks.select(F.col("node").alias("artist_id"), "rank")


# Queries over the Parquet tables under a root.

def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(use_utc(spark), root, EVENTS_TABLE)


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(use_utc(spark), root, CATALOG_TABLE)


def _fact(spark: SparkSession, root: str) -> DataFrame:
    cat = _catalog(spark, root)
    return songplays_fact(_events(spark, root), songs_dim(cat), artists_dim(cat))


def _written(df: DataFrame, root: str, table: str) -> DataFrame:
    """Write a table into the database of its input folder, so that runs on other inputs leave it alone."""
    spark = df.sparkSession
    db = create_namespace(spark, f"{DATABASE}_{hashlib.sha256(root.encode()).hexdigest()[:12]}")
    write_plain(df, db, table)
    return spark.table(qualified(db, table))


def plain_projections(events: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """One row per log line of any page, with that line's own user, time and songplay fields.

    Nothing is filtered, and repeated users or instants are not merged.
    """
    needed = ["song", "artist", "length", "ts", "userId", "firstName", "lastName", "gender", "level", "sessionId",
              "location", "userAgent"]
    lines = lookup_song(distinct_lines(events, needed), songs, artists)
    start = epoch_ms_to_timestamp("ts")
    parts, weeks = calendar_parts(start), week_and_weekday(start)
    return lines.select(
        F.col("log_file").alias("source_file"), F.col("line_no").alias("songplay_id"), start.alias("start_time"),
        format_timestamp(start, "key").alias("time_key"), parts["hour"].alias("hour"), parts["day"].alias("day"),
        weeks["week"].alias("week"), parts["month"].alias("month"), parts["year"].alias("year"),
        weeks["weekday"].alias("weekday"), user_id_of().alias("user_id"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", "level", "song_id", "artist_id",
        F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"))


#: Columns of the tables that hold the plain projections; each also has the line's key.
PLAIN_TABLES = {
    "plain_users": ["user_id", "first_name", "last_name", "gender", "level"],
    "plain_time": ["start_time", "time_key", "hour", "day", "week", "month", "year", "weekday"],
    "plain_songplays": ["start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"],
}


def q_listening_plain_projections(spark: SparkSession, root: str) -> DataFrame:
    """Users, time and songplay rows of every logged event, written as three tables and returned side by side."""
    cat = _catalog(spark, root)
    rows = cut_lineage(plain_projections(_events(spark, root), songs_dim(cat), artists_dim(cat)))
    for table, columns in PLAIN_TABLES.items():
        _written(rows.select("source_file", "songplay_id", *columns), root, table)
    return rows


def q_song_plays_only(spark: SparkSession, root: str) -> DataFrame:
    """Song-play events of the raw log, every column unchanged, repeats kept."""
    return filter_plays(_events(spark, root))


def q_songs_dim(spark: SparkSession, root: str) -> DataFrame:
    """Song dimension, written as table ``songs``."""
    return _written(songs_dim(_catalog(spark, root)), root, "songs")


def q_artists_dim(spark: SparkSession, root: str) -> DataFrame:
    """Artist dimension, written as table ``artists``."""
    return _written(artists_dim(_catalog(spark, root)), root, "artists")


def q_users_dim(spark: SparkSession, root: str) -> DataFrame:
    """User dimension, written as table ``users``."""
    return _written(users_dim(_events(spark, root)), root, "users")


def q_time_dim(spark: SparkSession, root: str) -> DataFrame:
    """Time dimension, written as table ``time``."""
    return _written(time_dim(_events(spark, root)), root, "time")


def q_songplays_fact(spark: SparkSession, root: str) -> DataFrame:
    """Songplay fact, written as table ``songplays``."""
    return _written(_fact(spark, root), root, "songplays")


def q_song_lookup(spark: SparkSession, root: str) -> DataFrame:
    cat = _catalog(spark, root)
    return song_lookup(_events(spark, root), songs_dim(cat), artists_dim(cat))


def q_daily_active_listeners(spark: SparkSession, root: str) -> DataFrame:
    return daily_active_listeners(_events(spark, root))


def q_approx_daily_listeners(spark: SparkSession, root: str) -> DataFrame:
    return approx_daily_listeners(_events(spark, root))


def q_plays_by_level_hour(spark: SparkSession, root: str) -> DataFrame:
    return plays_by_level_hour(_events(spark, root))


def q_top_songs_by_plays(spark: SparkSession, root: str) -> DataFrame:
    return top_songs(_fact(spark, root), songs_dim(_catalog(spark, root)))


def q_top_artists_by_plays(spark: SparkSession, root: str) -> DataFrame:
    return top_artists(_fact(spark, root), artists_dim(_catalog(spark, root)))


def q_user_level_changes(spark: SparkSession, root: str) -> DataFrame:
    return user_level_changes(_events(spark, root))


def q_user_level_history(spark: SparkSession, root: str) -> DataFrame:
    """Subscription-level periods of every listener."""
    return user_level_history(_events(spark, root))


def q_session_summary(spark: SparkSession, root: str) -> DataFrame:
    return session_summary(_events(spark, root))


def q_artist_location_monthly_plays(spark: SparkSession, root: str) -> DataFrame:
    """Where the played artists come from, month by month."""
    return artist_location_monthly_plays(_fact(spark, root), artists_dim(_catalog(spark, root)))


def q_catalogue_match_rate(spark: SparkSession, root: str) -> DataFrame:
    return catalogue_match_rate(_fact(spark, root))


def q_event_log_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return event_log_arrival_report(_events(spark, root))


def q_artist_colisten_rank(spark: SparkSession, root: str) -> DataFrame:
    lines = distinct_lines(filter_plays(_events(spark, root)), ["song", "artist", "length", "ts", "sessionId"])
    cat = _catalog(spark, root)
    return artist_colisten_rank(lookup_song(lines, songs_dim(cat), artists_dim(cat)).select(
        F.col("log_file").alias("source_file"), F.col("line_no").alias("songplay_id"),
        epoch_ms_to_timestamp("ts").alias("start_time"), F.col("sessionId").alias("session_id"), "artist_id"))


def q_sample_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """A handful of raw event-log rows, all columns unchanged."""
    return preview(_events(spark, root), n)


# DuckDB statements that state the same results over the raw tables.

_PLAYS = """plays AS (
  SELECT * FROM listen_events WHERE page = 'NextSong'
  QUALIFY row_number() OVER (PARTITION BY log_file, line_no ORDER BY ts) = 1)"""

SONGS_DIM_SQL = """
SELECT song_id, title, artist_id, year, duration FROM song_catalog
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY title DESC NULLS LAST, artist_id DESC NULLS LAST,
                           year DESC NULLS LAST, duration DESC NULLS LAST) = 1
"""

ARTISTS_DIM_SQL = """
SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
       artist_longitude AS longitude
FROM song_catalog
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY artist_name DESC NULLS LAST,
        artist_location DESC NULLS LAST, artist_latitude DESC NULLS LAST, artist_longitude DESC NULLS LAST) = 1
"""

USERS_DIM_SQL = f"""
SELECT TRY_CAST(userId AS BIGINT) AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM listen_events
WHERE page = 'NextSong' AND NOT regexp_matches(userId, '{BLANK}') AND TRY_CAST(userId AS BIGINT) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY TRY_CAST(userId AS BIGINT) ORDER BY ts DESC, firstName DESC NULLS LAST,
        lastName DESC NULLS LAST, gender DESC NULLS LAST, level DESC NULLS LAST) = 1
"""

TIME_DIM_SQL = """
SELECT epoch_ms(ts) AS start_time, strftime(epoch_ms(ts), '%Y%m%d%H%M%S') AS time_key,
       CAST(hour(epoch_ms(ts)) AS INT) AS hour, CAST(day(epoch_ms(ts)) AS INT) AS day,
       CAST(strftime(epoch_ms(ts), '%W') AS INT) AS week, CAST(month(epoch_ms(ts)) AS INT) AS month,
       CAST(year(epoch_ms(ts)) AS INT) AS year, CAST(strftime(epoch_ms(ts), '%w') AS INT) AS weekday
FROM (SELECT DISTINCT ts FROM listen_events WHERE page = 'NextSong')
"""

FACT_SQL = f"""{_PLAYS},
songs AS ({SONGS_DIM_SQL}),
artists AS ({ARTISTS_DIM_SQL}),
cand AS (
  SELECT s.title, a.name, s.duration, s.song_id, s.artist_id FROM songs s JOIN artists a USING (artist_id)
  QUALIFY row_number() OVER (PARTITION BY s.title, a.name, s.duration ORDER BY s.song_id, s.artist_id) = 1),
looked AS (
  SELECT p.*, c.song_id, c.artist_id FROM plays p
  LEFT JOIN cand c ON p.song = c.title AND p.artist = c.name AND p.length = c.duration),
fact AS (
  SELECT log_file AS source_file, line_no AS songplay_id, epoch_ms(ts) AS start_time,
         CASE WHEN NOT regexp_matches(userId, '{BLANK}') THEN TRY_CAST(userId AS BIGINT) END AS user_id, level, song_id,
         artist_id, sessionId AS session_id, location, userAgent AS user_agent
  FROM looked)"""

SONG_LOOKUP_SQL = f"""
WITH {FACT_SQL}
SELECT log_file, line_no, song, artist, length, song_id, artist_id FROM looked
"""

SONGPLAYS_FACT_SQL = f"""
WITH {FACT_SQL}
SELECT * FROM fact
"""

SONG_PLAYS_ONLY_SQL = "SELECT * FROM listen_events WHERE page = 'NextSong'"

DAILY_ACTIVE_LISTENERS_SQL = f"""
WITH {_PLAYS}
SELECT CAST(epoch_ms(ts) AS DATE) AS play_date,
       COUNT(DISTINCT CASE WHEN NOT regexp_matches(userId, '{BLANK}') THEN userId END) AS listeners, COUNT(*) AS plays
FROM plays GROUP BY 1
"""

PLAYS_BY_LEVEL_HOUR_SQL = f"""
WITH {_PLAYS}
SELECT level, CAST(hour(epoch_ms(ts)) AS INT) AS hour, COUNT(*) AS plays,
       COUNT(DISTINCT CASE WHEN NOT regexp_matches(userId, '{BLANK}') THEN userId END) AS listeners
FROM plays GROUP BY 1, 2
"""

TOP_SONGS_SQL = f"""
WITH {FACT_SQL},
c AS (SELECT song_id, COUNT(*) AS plays FROM fact WHERE song_id IS NOT NULL GROUP BY 1
      ORDER BY plays DESC, song_id LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, song_id) AS INT) AS rank, c.song_id, s.title, c.plays
FROM c LEFT JOIN songs s USING (song_id)
"""

TOP_ARTISTS_SQL = f"""
WITH {FACT_SQL},
c AS (SELECT artist_id, COUNT(*) AS plays FROM fact WHERE artist_id IS NOT NULL GROUP BY 1
      ORDER BY plays DESC, artist_id LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist_id) AS INT) AS rank, c.artist_id, a.name, c.plays
FROM c LEFT JOIN artists a USING (artist_id)
"""

USER_LEVEL_CHANGES_SQL = f"""
WITH {_PLAYS},
p AS (SELECT TRY_CAST(userId AS BIGINT) AS user_id, ts, log_file, line_no, level FROM plays
      WHERE NOT regexp_matches(userId, '{BLANK}') AND TRY_CAST(userId AS BIGINT) IS NOT NULL),
l AS (SELECT user_id, level, lag(level) OVER (PARTITION BY user_id ORDER BY ts, log_file, line_no) AS prev
      FROM p WHERE level IS NOT NULL),
ch AS (SELECT user_id, COUNT(*) FILTER (WHERE prev IS NOT NULL AND prev <> level) AS level_changes
       FROM l GROUP BY 1)
SELECT user_id, COUNT(*) AS plays, CAST(COALESCE(any_value(ch.level_changes), 0) AS BIGINT) AS level_changes,
       epoch_ms(MIN(ts) FILTER (WHERE level = 'paid')) AS first_paid_at,
       arg_max(level, (ts, log_file, line_no)) AS last_level
FROM p LEFT JOIN ch USING (user_id) GROUP BY user_id
"""

USER_LEVEL_HISTORY_SQL = f"""
WITH {_PLAYS},
p AS (SELECT TRY_CAST(userId AS BIGINT) AS user_id, ts, log_file, line_no, level FROM plays
      WHERE NOT regexp_matches(userId, '{BLANK}') AND TRY_CAST(userId AS BIGINT) IS NOT NULL AND level IS NOT NULL),
l AS (SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY ts, log_file, line_no) AS prev FROM p),
s AS (SELECT * FROM l WHERE prev IS NULL OR prev <> level)
SELECT user_id, level, epoch_ms(ts) AS valid_from,
       epoch_ms(lead(ts) OVER (PARTITION BY user_id ORDER BY ts, log_file, line_no)) AS valid_to
FROM s
"""

SESSION_SUMMARY_SQL = f"""
WITH {_PLAYS}
SELECT sessionId AS session_id, MAX(CASE WHEN NOT regexp_matches(userId, '{BLANK}') THEN TRY_CAST(userId AS BIGINT) END) AS user_id,
       COUNT(*) AS plays, epoch_ms(MIN(ts)) AS started_at, epoch_ms(MAX(ts)) AS ended_at,
       (MAX(ts) - MIN(ts)) / 1000.0 AS seconds,
       COUNT(DISTINCT (song, artist)) FILTER (WHERE song IS NOT NULL AND artist IS NOT NULL) AS distinct_songs
FROM plays GROUP BY 1
"""

ARTIST_LOCATION_MONTHLY_PLAYS_SQL = f"""
WITH {FACT_SQL}
SELECT a.location AS artist_location, date_trunc('month', f.start_time) AS month_start, COUNT(*) AS plays,
       COUNT(DISTINCT f.user_id) AS listeners
FROM fact f JOIN artists a USING (artist_id)
GROUP BY 1, 2
"""

CATALOGUE_MATCH_RATE_SQL = f"""
WITH {FACT_SQL}
SELECT CAST(start_time AS DATE) AS play_date, COUNT(*) AS plays, COUNT(song_id) AS matched,
       COUNT(song_id) / COUNT(*) AS match_rate
FROM fact GROUP BY 1
"""

EVENT_LOG_ARRIVAL_SQL = """
WITH l AS (SELECT log_file, line_no, COUNT(*) AS n, MAX(ts) AS ts FROM listen_events GROUP BY 1, 2),
d AS (SELECT log_file, n, CAST(regexp_extract(log_file, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS file_date,
             CAST(epoch_ms(ts) AS DATE) AS ts_date FROM l)
SELECT log_file, file_date, COUNT(*) AS lines, CAST(floor(SUM(n) / COUNT(*)) AS BIGINT) AS copies,
       COUNT(*) FILTER (WHERE ts_date < file_date) AS late_lines,
       CAST(COALESCE(MAX(date_diff('day', ts_date, file_date)) FILTER (WHERE ts_date < file_date), 0) AS INT)
         AS max_days_late
FROM d GROUP BY 1, 2
"""

SAMPLE_ROWS_SQL = None


# Reading the raw JSON files and the whole-star job.

#: Declared schema of one catalogue record.
CATALOG_SCHEMA = T.StructType([
    T.StructField("num_songs", T.IntegerType()), T.StructField("artist_id", T.StringType()),
    T.StructField("artist_latitude", T.DoubleType()), T.StructField("artist_longitude", T.DoubleType()),
    T.StructField("artist_location", T.StringType()), T.StructField("artist_name", T.StringType()),
    T.StructField("song_id", T.StringType()), T.StructField("title", T.StringType()),
    T.StructField("duration", T.DoubleType()), T.StructField("year", T.IntegerType()),
])

#: Declared schema of one event-log line.
EVENT_SCHEMA = T.StructType([
    T.StructField("artist", T.StringType()), T.StructField("auth", T.StringType()),
    T.StructField("firstName", T.StringType()), T.StructField("gender", T.StringType()),
    T.StructField("itemInSession", T.IntegerType()), T.StructField("lastName", T.StringType()),
    T.StructField("length", T.DoubleType()), T.StructField("level", T.StringType()),
    T.StructField("location", T.StringType()), T.StructField("method", T.StringType()),
    T.StructField("page", T.StringType()), T.StructField("registration", T.DoubleType()),
    T.StructField("sessionId", T.LongType()), T.StructField("song", T.StringType()),
    T.StructField("status", T.IntegerType()), T.StructField("ts", T.LongType()),
    T.StructField("userAgent", T.StringType()), T.StructField("userId", T.StringType()),
])

#: Fields of a song play that the star's tables are made from.
PLAY_FIELDS = ["page", "song", "artist", "length", "ts", "userId", "firstName", "lastName", "gender", "level", "sessionId",
               "location", "userAgent"]

STAR_TABLES = ("songs", "artists", "users", "time", "songplays")


def read_catalog_files(spark: SparkSession, root: str) -> DataFrame:
    """Every catalogue record of every ``.json`` file at any depth under ``root``."""
    return read_json_tree(spark, root, CATALOG_SCHEMA)


def read_event_files(spark: SparkSession, root: str) -> DataFrame:
    """Every event-log line under ``root`` with its file (relative path) and 0-based line number."""
    return parse_event_lines(number_lines(read_text(spark, root, "*.json"), root))


def parse_event_lines(numbered: DataFrame) -> DataFrame:
    """Event fields of numbered text lines ``(value, source_file, line_no)``; blank lines hold no event."""
    parsed = numbered.where(F.trim("value") != "").select("source_file", "line_no", F.from_json("value", EVENT_SCHEMA).alias("event"))
    return parsed.select("source_file", "line_no", "event.*")


def build_listening_star(spark: SparkSession, song_root: str, log_root: str, database: str) -> DataFrame:
    """Read catalogue and event-log files, write the five star tables, report ``(table_name, row_count)``.

    Songs and artists are written first and the lookup reads them back; the plays among the parsed
    events are stored once, with the fields that the users, time and songplays builds share. Every table
    is overwritten, so a rerun replaces rather than duplicates.
    """
    use_utc(spark)
    create_namespace(spark, database)
    catalog = read_catalog_files(spark, song_root)
    write_plain(songs_dim(catalog), database, "songs")
    write_plain(artists_dim(catalog), database, "artists")
    events = filter_plays(read_event_files(spark, log_root)).withColumnRenamed("source_file", "log_file").select(*LINE_KEY, *PLAY_FIELDS)
    folder = scratch_dir(spark, "star-plays")
    try:
        events.write.mode("overwrite").parquet(folder)
        plays = spark.read.schema(events.schema).parquet(folder)
        write_plain(users_dim(plays), database, "users")
        write_plain(time_dim(plays), database, "time")
        songs, artists = spark.table(qualified(database, "songs")), spark.table(qualified(database, "artists"))
        write_plain(songplays_fact(plays, songs, artists), database, "songplays")
    finally:
        remove_scratch(spark, folder)
    counts = [spark.table(qualified(database, t)).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(t).alias("table_name"), "row_count") for t in STAR_TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def merge_users(batch_events: DataFrame, database: str, table: str = "users") -> DataFrame:
    """Upsert a batch of events into a users table that keeps the ``ts`` of each chosen play."""
    batch = users_dim(batch_events, keep_ts=True)
    return merge_latest(batch, database, table, ["user_id"], ["ts", "first_name", "last_name", "gender", "level"],
                        ["user_id", "first_name", "last_name", "gender", "level", "ts"])


def append_songplays(batch: DataFrame, database: str, table: str = "songplays") -> DataFrame:
    """Append songplay rows as written; existing rows are never changed."""
    append_table(batch, database, table)
    return batch.sparkSession.table(qualified(database, table))
