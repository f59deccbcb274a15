"""Results that were read from a table outlast later writes to it."""

import pytest
from driftwood.operators.tables import (append_table, create_namespace, qualified, snapshot, write_distributed, write_plain,
                                        write_replicated, write_sorted)
from driftwood.plans import layouts, listening


@pytest.mark.parametrize("write", [
    write_plain, write_replicated, lambda df, db, t: write_sorted(df, db, t, "id"),
    lambda df, db, t: write_distributed(df, db, t, "id", 4, sort_key="id")])
def test_a_result_outlasts_the_next_write(spark, write):
    create_namespace(spark, "rewrites")
    write(spark.range(5), "rewrites", "t")
    earlier = spark.table("rewrites.t")
    write(spark.range(100, 103), "rewrites", "t")
    assert sorted(r.id for r in earlier.collect()) == list(range(5))
    assert sorted(r.id for r in spark.table("rewrites.t").collect()) == [100, 101, 102]


def test_a_failed_write_leaves_the_table_alone(spark):
    create_namespace(spark, "rewrites")
    write_plain(spark.range(5), "rewrites", "kept")
    with pytest.raises(Exception):
        write_plain(spark.range(5).selectExpr("raise_error('made up for this test') AS id"), "rewrites", "kept")
    assert spark.table("rewrites.kept").count() == 5


def test_a_snapshot_does_not_see_later_rows(spark):
    create_namespace(spark, "rewrites")
    write_plain(spark.range(0), "rewrites", "log")
    nothing = snapshot(spark, "rewrites", "log")
    append_table(spark.range(3), "rewrites", "log")
    three = snapshot(spark, "rewrites", "log")
    append_table(spark.range(4), "rewrites", "log")
    assert (nothing.count(), three.count(), spark.table(qualified("rewrites", "log")).count()) == (0, 3, 7)


def test_queries_keep_their_results_when_run_again(spark, sf001, sf0001):
    for query in (listening.q_songs_dim, listening.q_users_dim, layouts.ssb_colocated_join):
        first = query(spark, sf0001)
        want = sorted(map(str, first.collect()))
        query(spark, sf0001), query(spark, sf001)
        assert sorted(map(str, first.collect())) == want
