"""Running sums and the reports built on them, double sales of seats: SQL over whole tables, and rows made for the edges."""

import itertools

import pytest
from pyspark.sql import functions as F

from driftwood.operators.sequence import running_sums
from driftwood.plans import capacity, sales_reports
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("query, sql", [
    (capacity.peak_concurrent_plays, capacity.PEAK_CONCURRENT_PLAYS_SQL),
    (sales_reports.part_revenue_concentration, sales_reports.PART_REVENUE_CONCENTRATION_SQL),
    ])
def test_whole_tables_equal_sql(spark, data_dir, scale, query, sql):
    assert_same_rows(query(spark, f"{data_dir}/{scale}"), f"{data_dir}/{scale}", sql)


@pytest.mark.parametrize("partitions", [1, 7])
def test_sums_run_across_ranges(spark, partitions):
    rows = spark.range(500).select("id", (F.col("id") % 11 - 5).alias("v"))
    got = running_sums(rows, [F.desc("id")], ["v"], partitions).orderBy(F.desc("id")).collect()
    values = [i % 11 - 5 for i in reversed(range(500))]
    assert [r.running_v for r in got] == list(itertools.accumulate(values))
    assert {r.total_v for r in got} == {sum(values)}
    assert running_sums(rows.limit(0), [F.desc("id")], ["v"]).count() == 0


def test_a_song_that_ends_as_another_starts_does_not_overlap_it(spark):
    day = 86_400_000
    plays = [(0, 10.0), (10_000, 5.0), (12_000, 1.0), (day - 1000, 3.0), (day - 500, 3.0), (day + 5000, 1.0), (3 * day, 1e300),
             (5 * day + 7, 0.00001), (20, None), (20, float("nan")), (20, float("inf")), (20, 0.000001), (20, -5.0)]
    events = spark.createDataFrame([("f", k, t, s, "NextSong") for k, (t, s) in enumerate(plays)] + [("f", 99, 1, 9.0, "Home")],
                                   "log_file string, line_no long, ts long, length double, page string")
    got = {(r.play_date.isoformat(), r.peak_plays, r.at) for r in capacity.concurrent_peaks(events.union(events)).select(
        "*", F.unix_millis("peak_at").alias("at")).collect()}
    assert got == {("1970-01-01", 2, 12_000), ("1970-01-02", 2, day), ("1970-01-04", 1, 3 * day), ("1970-01-06", 2, 5 * day + 7)}
