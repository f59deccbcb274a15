"""Visits, the post index and sales reports: SQL over whole tables, and rows made for the edges."""

import pytest
from pyspark.sql import functions as F

from driftwood.plans import post_search, sales_reports, visits
from driftwood.plans.sales import Star
from tests.oracle import assert_same_rows, plan_text


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("query, sql", [
    (visits.access_log_visits, visits.ACCESS_LOG_VISITS_SQL), (post_search.post_search_index, post_search.POST_SEARCH_INDEX_SQL),
    (sales_reports.sales_profit_rollup, sales_reports.SALES_PROFIT_ROLLUP_SQL),
    (sales_reports.sales_star_orphan_report, sales_reports.SALES_STAR_ORPHAN_REPORT_SQL)])
def test_whole_tables_equal_sql(spark, data_dir, scale, query, sql):
    assert assert_same_rows(query(spark, f"{data_dir}/{scale}"), f"{data_dir}/{scale}", sql) > 0


@pytest.mark.parametrize("chunk", [10, 1000, 3600, 10**6])
def test_half_an_hour_of_silence_ends_a_visit(spark, chunk):
    hits = [("h", 0, "/b"), ("h", 0, "/a"), ("h", 1800, "/c"), ("h", 3600, "/z"), ("h", 3600, "/y"), ("h", 5401, "/d"), ("h", 5401, "/d"),
            ("h", 90_000, "/e"), ("g", 1801, "/a")]
    requests = spark.createDataFrame(hits, "host string, at long, endpoint string").select("host", "endpoint", F.timestamp_seconds("at").alias("event_time"))
    got = visits.host_visits(requests, chunk=chunk).select(
        "host", F.unix_seconds("started_at"), F.unix_seconds("ended_at"), "requests", "endpoints", "entry_endpoint", "exit_endpoint")
    assert {tuple(r) for r in got.collect()} == {
        ("h", 0, 3600, 5, 5, "/a", "/y"), ("h", 5401, 5401, 2, 1, "/d", "/d"), ("h", 90_000, 90_000, 1, 1, "/e", "/e"), ("g", 1801, 1801, 1, 1, "/a", "/a")}


def test_a_search_reads_only_the_buckets_of_its_words(spark):
    texts = spark.createDataFrame([("1", "Red fox", "the fox"), ("2", "Fox", None), ("3", "", "red-FOX; Crème brûlée 42"), ("4", None, None)],
                                  "post_id string, title string, selftext string")
    name = post_search.write_index(post_search.index_terms(texts), "searches", "words", 8)
    index = spark.table(name)
    assert {tuple(r) for r in index.where("post_id = '3'").collect()} == {
        ("red", "3", 0, 1), ("fox", "3", 0, 1), ("crème", "3", 0, 1), ("brûlée", "3", 0, 1), ("42", "3", 0, 1)}
    found = post_search.search(index, ["fox"])
    assert [tuple(r) for r in found.collect()] == [("1", 11), ("2", 10), ("3", 1)]
    # The plan names the buckets only when it reads a task for each.
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    try:
        assert "SelectedBucketsCount: 1 out of 8" in plan_text(post_search.search(index, ["fox"]))
    finally:
        spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
    assert [r.post_id for r in post_search.search(index, ["FOX", "red"]).collect()] == ["1", "3"]


def test_a_line_without_two_dimensions_counts_under_both(spark):
    fact = spark.createDataFrame([(1, 1, 1, 1, 10, 4), (9, 1, 9, 1, 2_000_000_000, 5), (9, 1, 1, 1, 2_000_000_000, 5)],
                                 "lo_custkey long, lo_suppkey long, lo_partkey long, lo_orderdate int, lo_revenue int, lo_supplycost int")
    keys = {"customer": "c_custkey", "supplier": "s_suppkey", "part": "p_partkey", "dwdate": "d_datekey"}
    star = Star({"lineorder": fact} | {t: spark.range(1, 2).withColumnRenamed("id", k) for t, k in keys.items()})
    assert {tuple(r) for r in sales_reports.orphan_report(star).collect()} == {
        ("lo_custkey", 3, 2, 1, 4_000_000_000), ("lo_suppkey", 3, 0, 0, 0), ("lo_partkey", 3, 1, 1, 2_000_000_000), ("lo_orderdate", 3, 0, 0, 0)}
    empty = Star({"lineorder": fact.limit(0)} | {t: spark.range(0).withColumnRenamed("id", k) for t, k in keys.items()})
    assert {tuple(r)[1:] for r in sales_reports.orphan_report(empty).collect()} == {(0, 0, 0, 0)}


def test_each_level_of_the_rollup_adds_up_to_the_total(spark, sf001):
    rows = sales_reports.sales_profit_rollup(spark, sf001).collect()
    level = {k: [r for r in rows if [r.d_year, r.c_region, r.c_nation].count(None) == k] for k in range(4)}
    assert len(level[3]) == 1 and len(level[0]) > len(level[1]) > len(level[2]) > 1
    for some in level.values():
        assert [sum(r[c] for r in some) for c in (3, 4, 5)] == list(level[3][0][3:])


def test_terms_are_counted_inside_each_post(spark):
    rows = [("p", "B a b", "b A é b"), ("q", None, "b"), ("r", "", None), ("s", "x", "")]
    index = post_search.index_terms(spark.createDataFrame(rows, "post_id string, title string, selftext string"))
    assert {tuple(r) for r in index.collect()} == {("b", "p", 2, 2), ("a", "p", 1, 1), ("é", "p", 0, 1), ("b", "q", 0, 1), ("x", "s", 1, 0)}
    assert "Aggregate" not in plan_text(index)
