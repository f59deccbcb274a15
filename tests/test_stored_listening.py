"""The event table by day, the catalogue backfill and star builds, over small made-up logs."""

import pytest
from pyspark.sql import functions as F

from driftwood.operators.tables import snapshot
from driftwood.plans import backfill, event_store, star_builds
from driftwood.plans.listening import CATALOG_TABLE, EVENTS_TABLE, artists_dim, songplays_fact, songs_dim
from driftwood.session import read_table
from tests.oracle import plan_text

DAY = 86_400_000


def same(a, b):
    return a.columns == b.columns and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture
def tables(spark, data_dir):
    return [read_table(spark, f"{data_dir}/sf0.001", t) for t in (CATALOG_TABLE, EVENTS_TABLE)]


def test_a_delivery_touches_only_its_days(spark):
    def log(*rows):
        return spark.createDataFrame([(*r, "Home") for r in rows], "log_file string, line_no long, ts long, page string")

    def files():
        return set(spark.table("event_store_test.events").inputFiles())

    first = log(("1970-01-01.json", 0, 5), ("1970-01-01.json", 0, 5), ("1970-01-02.json", 0, DAY), ("1970-01-02.json", 1, 7))
    second = log(("1970-01-03.json", 0, DAY + 1), ("1970-01-02.json", 1, 7), ("none.json", 0, 9 * DAY))
    event_store.store_events(first, "a", "event_store_test")
    before = files()
    event_store.store_events(second, "b", "event_store_test")
    after = files()
    assert before < after and not any("event_date=1970-01-01" in f for f in after - before)
    for delivery, name in [(second, "b"), (first, "a"), (first.limit(0), "c")]:
        event_store.store_events(delivery, name, "event_store_test")
    assert files() == after
    got = {(r.event_date.isoformat(), *tuple(r)[1:]) for r in event_store.events_by_day(spark, "event_store_test").collect()}
    assert got == {("1970-01-01", 2, 1, 2, False), ("1970-01-02", 2, 1, 2, True), ("1970-01-10", 1, 0, 1, False)}
    one_day = spark.table("event_store_test.events").where("event_date = DATE '1970-01-02'")
    assert "PartitionFilters: [isnotnull(event_date" in plan_text(one_day) and len(one_day.inputFiles()) == 2


def test_backfill_equals_a_full_build(spark, tables):
    catalog, events = tables
    late = F.substring("track_id", 5, 1).rlike("[0-9]")
    backfill.store_listening(catalog.where(~late), events, "backfill_test")
    before = snapshot(spark, "backfill_test", "songplays")
    changes = backfill.backfill_catalogue(catalog.where(late), events, "backfill_test")
    songs, artists = songs_dim(catalog), artists_dim(catalog)
    plays = songplays_fact(events, songs, artists)
    after = snapshot(spark, "backfill_test", "songplays")
    assert same(after, plays) and changes.count() == before.exceptAll(after).count() > 0
    for table, rows in [("songs", songs), ("artists", artists)]:
        assert same(snapshot(spark, "backfill_test", table).select(*rows.columns).drop("_bucket"), rows)
    assert backfill.backfill_catalogue(catalog.where(late), events, "backfill_test").isEmpty()
    assert same(snapshot(spark, "backfill_test", "songplays"), plays)


def test_backfill_changes_and_takes_back_matches(spark):
    schema = "song_id string, title string, artist_id string, year int, duration double, artist_name string, " \
             "artist_location string, artist_latitude double, artist_longitude double"
    old = spark.createDataFrame([("s5", "One", "a1", 1, 1.0, "Duo", None, None, None), ("s6", "Two", "a1", 1, 2.0, "Duo", None, None, None)], schema)
    # A smaller song id takes over "One"; a greater record renames "Two".
    new = spark.createDataFrame([("s1", "One", "a1", 1, 1.0, "Duo", None, None, None), ("s6", "Zwei", "a1", 1, 2.0, "Duo", None, None, None)], schema)
    plays = [("One", 1.0), ("Two", 2.0), ("Zwei", 2.0), ("Three", 3.0), (None, None)]
    events = spark.createDataFrame([("f", k, "NextSong", k * DAY, s, "Duo", x, "1", "free", 1, None, None) for k, (s, x) in enumerate(plays)],
                                   "log_file string, line_no long, page string, ts long, song string, artist string, length double, userId string, "
                                   "level string, sessionId long, location string, userAgent string")
    backfill.store_listening(old, events, "backfill_small")
    untouched = {f for f in spark.table("backfill_small.songplays").inputFiles() if "1970-01-04" in f}
    got = {tuple(r) for r in backfill.backfill_catalogue(new, events, "backfill_small").collect()}
    assert got == {("f", 0, "s5", "a1", "s1", "a1"), ("f", 1, "s6", "a1", None, None), ("f", 2, None, None, "s6", "a1")}
    assert untouched <= set(spark.table("backfill_small.songplays").inputFiles())


def test_builds_switch_together_and_stay_readable(spark, tables, monkeypatch):
    catalog, events = tables
    with pytest.raises(ValueError):
        star_builds.open_star(spark, "star_builds_test")
    first = star_builds.build_star(catalog, events.limit(50), "star_builds_test")
    opened = star_builds.open_star(spark, "star_builds_test")
    rows = {t: df.collect() for t, df in opened.items()}
    second = star_builds.build_star(catalog, events, "star_builds_test")
    assert all(df.collect() == rows[t] for t, df in opened.items())
    assert same(star_builds.open_star(spark, "star_builds_test")["songplays"], songplays_fact(events, songs_dim(catalog), artists_dim(catalog)))
    with monkeypatch.context() as broken:
        broken.setattr(star_builds, "songplays_fact", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            star_builds.build_star(catalog, events, "star_builds_test")
    assert star_builds.current_build(spark, "star_builds_test") == second
    report = star_builds.build_report(spark, "star_builds_test", [first, second]).collect()
    assert {(r.build, r.is_current) for r in report} == {(1, False), (2, True)} and len(report) == 10
    with pytest.raises(ValueError):
        star_builds.remove_build(spark, "star_builds_test", second)
    star_builds.remove_build(spark, "star_builds_test", first)
    assert {t.name for t in spark.catalog.listTables("star_builds_test")} == {"star_build", *[f"{t}_{second}" for t in rows]}
