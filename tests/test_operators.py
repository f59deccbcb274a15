from pyspark.sql import functions as F

from driftwood.operators.relational import latest_by_key
from driftwood.operators.sequence import assign_sequence, consecutive_pairs


def test_sequence_spreads_a_run_of_identical_rows(spark):
    rows = [("a", 1)] * 500 + [("b", i) for i in range(100)] + [(None, 7)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(5)
    out = assign_sequence(df, "id", ["k", "v"], partitions=4)
    got = sorted((r.id, r.k, r.v) for r in out.collect())
    assert [g[0] for g in got] == list(range(1, 602))
    assert got[0][1] is None and all(g[1] == "a" for g in got[1:501])
    sizes = out.groupBy("k").count().where("k = 'a'").first()["count"]
    assert sizes == 500


def test_consecutive_pairs_across_chunks_of_a_hot_key(spark):
    rows = [("hot", t, f"v{t % 3}") for t in range(300)] + [("cold", 5, "a"), ("cold", 6, "b")]
    df = spark.createDataFrame(rows, "k string, t long, v string")
    got = consecutive_pairs(df, ["k"], ["t"], "v", F.floor(F.col("t") / 7)).collect()
    want = [("hot", f"v{t % 3}", f"v{(t + 1) % 3}") for t in range(299)] + [("cold", "a", "b")]
    assert sorted((r.k, r.prev, r.v) for r in got) == sorted(want)


def test_latest_by_key_breaks_ties_on_kept_values_with_null_lowest(spark):
    rows = [(1, 5, None), (1, 5, "a"), (1, 4, "z"), (2, None, "b"), (2, None, None)]
    df = spark.createDataFrame(rows, "k int, ts int, v string")
    got = sorted(tuple(r) for r in latest_by_key(df, ["k"], ["ts"], ["ts", "v"]).collect())
    assert got == [(1, 5, "a"), (2, None, "b")]


def test_sorted_layout_files_cover_disjoint_sorted_ranges(spark):
    from driftwood.operators.tables import create_namespace, write_sorted

    df = spark.createDataFrame([((i * 7919) % 1000, i) for i in range(1000)], "k int, v int").repartition(5)
    create_namespace(spark, "layout_test")
    write_sorted(df, "layout_test", "sorted_t", "k", files=4)
    stored = spark.table("layout_test.sorted_t")
    per_file = (stored.groupBy(F.col("_metadata.file_path").alias("f"))
                .agg(F.min("k").alias("lo"), F.max("k").alias("hi"), F.count(F.lit(1)).alias("n"))
                .orderBy("lo").collect())
    assert sum(r.n for r in per_file) == 1000 and len(per_file) > 1
    assert all(a.hi < b.lo for a, b in zip(per_file, per_file[1:]))
    for r in per_file:
        keys = [x.k for x in spark.read.parquet(r.f).collect()]
        assert keys == sorted(keys)


def test_small_column_operators(spark):
    from driftwood.operators.relational import cast_columns, explode_items, map_to_columns

    df = spark.createDataFrame([({"a": "1", "b": "x"}, ["p", "q"]), ({"a": "2"}, [])], "m map<string,string>, xs array<string>")
    cols = map_to_columns(df, "m", ["a", "b", "c"]).collect()
    assert [tuple(r) for r in cols] == [("1", "x", None), ("2", None, None)]
    assert [r.xs for r in explode_items(df.select("xs"), "xs").collect()] == ["p", "q"]
    typed = cast_columns(map_to_columns(df, "m", ["a", "b"]), {"a": "int", "b": "int"}).collect()
    assert [tuple(r) for r in typed] == [(1, None), (2, None)]


def test_proper_nouns_from_annotations_and_log_text(spark):
    from driftwood.plans.posts import annotate, proper_nouns
    from driftwood.plans.weblogs import structure_as_text

    labels = spark.createDataFrame([("p", 0, "Anna", "NNP"), ("p", 1, "sings", "VBZ"), ("p", 2, "Alps", "NNPS")],
                                   "post_id string, position int, token string, tag string")
    titles = spark.createDataFrame([("p", "Anna sings Alps")], "post_id string, title string")
    got = sorted(tuple(r) for r in proper_nouns(annotate(labels, titles)).collect())
    assert got == [("Alps", "NNPS"), ("Anna", "NNP")]
    # A made-up log line and a line that does not parse.
    lines = spark.createDataFrame([('h - - [05/Mar/2020:23:30:00 -0400] "GET /a HTTP/1.0" 200 5',), ("junk",)], "value string")
    text = {r.value: r.parsed for r in structure_as_text(lines).collect()}
    assert '"host":"h"' in text[lines.first().value] and text["junk"] is None


def test_compare_timings_reports_improvement(spark):
    from driftwood.plans.layouts import compare_timings

    plain = spark.createDataFrame([("q1", 3, 2.0), ("q2", 1, 0.0)], "query_name string, rows bigint, seconds double")
    tuned = spark.createDataFrame([("q1", 3, 1.0)], "query_name string, rows bigint, seconds double")
    got = {r.query_name: r.improvement_pct for r in compare_timings(plain, tuned, "query_name").collect()}
    assert got == {"q1": 50.0, "q2": None}
