import datetime as dt
import glob
import json

import pytest
from pyspark.sql import functions as F

from driftwood.plans import listening as L
from driftwood.session import checkpoint_root
from tests.oracle import assert_same_rows, duckdb_rows

ORACLES = [
    (L.q_songs_dim, L.SONGS_DIM_SQL),
    (L.q_artists_dim, L.ARTISTS_DIM_SQL),
    (L.q_users_dim, L.USERS_DIM_SQL),
    (L.q_time_dim, L.TIME_DIM_SQL),
    (L.q_song_lookup, L.SONG_LOOKUP_SQL),
    (L.q_songplays_fact, L.SONGPLAYS_FACT_SQL),
    (L.q_song_plays_only, L.SONG_PLAYS_ONLY_SQL),
    (L.q_daily_active_listeners, L.DAILY_ACTIVE_LISTENERS_SQL),
    (L.q_plays_by_level_hour, L.PLAYS_BY_LEVEL_HOUR_SQL),
    (L.q_top_songs_by_plays, L.TOP_SONGS_SQL),
    (L.q_top_artists_by_plays, L.TOP_ARTISTS_SQL),
    (L.q_user_level_changes, L.USER_LEVEL_CHANGES_SQL),
    (L.q_user_level_history, L.USER_LEVEL_HISTORY_SQL),
    (L.q_session_summary, L.SESSION_SUMMARY_SQL),
    (L.q_catalogue_match_rate, L.CATALOGUE_MATCH_RATE_SQL),
    (L.q_artist_location_monthly_plays, L.ARTIST_LOCATION_MONTHLY_PLAYS_SQL),
    (L.q_event_log_arrival_report, L.EVENT_LOG_ARRIVAL_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLES, ids=[q.__name__ for q, _ in ORACLES])
def test_listening_queries_match_sql(spark, sf001, query, sql):
    assert assert_same_rows(query(spark, sf001), sf001, sql) > 0


EVENT_COLS = ("log_file string, line_no long, page string, ts long, userId string, firstName string, "
              "lastName string, gender string, level string, song string, artist string, length double, "
              "sessionId long, location string, userAgent string")


def _events(spark, rows):
    return spark.createDataFrame(rows, EVENT_COLS)


# Events below are made up for the tests: one listener, invented names and songs.
def _ev(line, page="NextSong", ts=0, user="1", level="free", song=None, artist=None, length=None,
        file="log_data/2019/03/2019-03-01-events.s00.json"):
    return (file, line, page, ts, user, "Ann", "Lee", "F", level, song, artist, length, 7, "X", '"ua"')


def test_week_and_weekday_start_on_monday_and_sunday(spark):
    days = [dt.datetime(2018, 12, 31), dt.datetime(2019, 1, 1), dt.datetime(2019, 1, 7), dt.datetime(2021, 1, 3)]
    rows = [_ev(i, ts=int(d.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)) for i, d in enumerate(days)]
    got = sorted((r.start_time, r.week, r.weekday) for r in L.time_dim(_events(spark, rows)).collect())
    assert [(w, wd) for _, w, wd in got] == [(53, 1), (0, 2), (1, 1), (0, 0)]


def test_two_plays_within_a_second_share_a_time_key(spark):
    rows = [_ev(0, ts=1_551_400_000_100), _ev(1, ts=1_551_400_000_900)]
    keys = [r.time_key for r in L.time_dim(_events(spark, rows)).collect()]
    assert len(keys) == 2 and len(set(keys)) == 1


def test_users_keep_latest_level_and_skip_blank_ids(spark):
    rows = [_ev(0, ts=1, level="free"), _ev(1, ts=2, level="paid"), _ev(2, ts=3, user=" "),
            _ev(3, ts=9, page="Home", level="free")]
    got = [(r.user_id, r.level) for r in L.users_dim(_events(spark, rows)).collect()]
    assert got == [(1, "paid")]


def test_lookup_first_match_case_and_null_length(spark):
    # A made-up catalogue: one title under two song ids.
    catalog = spark.createDataFrame(
        [("SO2", "Song", "AR1", 0, 100.0, "Band", "", None, None),
         ("SO1", "Song", "AR1", 0, 100.0, "Band", "", None, None)],
        "song_id string, title string, artist_id string, year int, duration double, artist_name string, "
        "artist_location string, artist_latitude double, artist_longitude double")
    rows = [_ev(0, song="Song", artist="Band", length=100.0), _ev(1, song="song", artist="Band", length=100.0),
            _ev(2, song="Song", artist="Band", length=None), _ev(3, page="Home")]
    fact = L.songplays_fact(_events(spark, rows), L.songs_dim(catalog), L.artists_dim(catalog))
    got = sorted((r.songplay_id, r.song_id) for r in fact.collect())
    assert got == [(0, "SO1"), (1, None), (2, None)]


def test_fact_keeps_one_row_per_play_line(spark, sf001):
    plays = duckdb_rows(sf001, "SELECT COUNT(DISTINCT (log_file, line_no)) FROM listen_events "
                               "WHERE page = 'NextSong'")[1][0][0]
    assert L.q_songplays_fact(spark, sf001).count() == plays


def test_level_changes_across_hour_chunks(spark):
    hour = 3_600_000
    rows = [_ev(0, ts=0, level="free"), _ev(1, ts=hour - 1, level="paid"), _ev(2, ts=hour, level="paid"),
            _ev(3, ts=3 * hour, level="free"), _ev(4, ts=3 * hour + 5, level=None)]
    r = L.user_level_changes(_events(spark, rows)).first()
    assert (r.plays, r.level_changes, r.last_level) == (5, 2, None)
    assert r.first_paid_at == dt.datetime(1970, 1, 1, 0, 59, 59, 999000)


def test_colisten_rank_matches_power_iteration(spark, sf001):
    import numpy as np

    got = {r.artist_id: r.rank for r in L.q_artist_colisten_rank(spark, sf001).collect()}
    fact = L.q_songplays_fact(spark, sf001).where("artist_id IS NOT NULL").toPandas()
    fact = fact.sort_values(["session_id", "start_time", "source_file", "songplay_id"])
    nodes = sorted(fact.artist_id.unique())
    idx = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for _, g in fact.groupby("session_id"):
        seq = list(g.artist_id)
        for a, b in zip(seq, seq[1:]):
            if a != b:
                w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        d = r[out == 0].sum()
        contrib = (r[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(axis=0)
        r = 0.15 / n + 0.85 * (contrib + d / n)
    assert set(got) == set(nodes)
    assert max(abs(got[a] - r[idx[a]]) / r[idx[a]] for a in nodes) < 1e-6
    assert abs(sum(got.values()) - 1) < 1e-9


def test_level_history_runs_across_chunks(spark):
    hour = 3_600_000
    rows = [_ev(0, ts=0, level="free"), _ev(1, ts=hour - 1, level="paid"), _ev(2, ts=hour, level="paid"),
            _ev(3, ts=3 * hour, level="free"), _ev(4, ts=3 * hour + 5, level=None), _ev(5, ts=4 * hour, level="free")]
    got = [(r.level, r.valid_from, r.valid_to) for r in
           L.user_level_history(_events(spark, rows)).orderBy("valid_from").collect()]
    t = [dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=m) for m in (0, hour - 1, 3 * hour)]
    assert got == [("free", t[0], t[1]), ("paid", t[1], t[2]), ("free", t[2], None)]


def test_colisten_rank_reads_its_plays_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def noted(artist):
        seen.add(1)
        return artist

    rows = [(1, dt.datetime(2024, 1, 1, 0, k), "f", k, "ab"[k % 2]) for k in range(10)]
    plays = spark.createDataFrame(rows, "session_id long, start_time timestamp, source_file string, songplay_id long, artist_id string")
    ranks = dict(L.artist_colisten_rank(plays.withColumn("artist_id", noted.asNondeterministic()("artist_id"))).collect())
    assert ranks == pytest.approx({"a": 0.5, "b": 0.5}) and seen.value == len(rows)


def test_star_build_leaves_no_stored_events(spark, tmp_path):
    (tmp_path / "songs").mkdir()
    (tmp_path / "logs").mkdir()
    (tmp_path / "songs" / "a.json").write_text(json.dumps({"song_id": "s", "title": "t", "artist_id": "a", "artist_name": "n", "duration": 1.0}))
    lines = [{"page": p, "song": "t", "artist": "n", "length": 1.0, "userId": "1", "ts": 1000} for p in ("NextSong", "Home")]
    (tmp_path / "logs" / "l.json").write_text("\n".join(map(json.dumps, lines)))
    kept = f"{checkpoint_root(spark).replace('file:', '')}/**/rdd-*"
    before = set(glob.glob(kept, recursive=True))
    counts = dict(L.build_listening_star(spark, str(tmp_path / "songs"), str(tmp_path / "logs"), "small_star").collect())
    assert counts == dict.fromkeys(L.STAR_TABLES, 1)
    assert set(glob.glob(kept, recursive=True)) <= before
