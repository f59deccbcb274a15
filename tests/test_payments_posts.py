from collections import Counter

import pytest
from pyspark.sql import functions as F
from driftwood.plans import posts as T
from tests.oracle import assert_same_rows

ORACLES = [
    (T.post_title_author, T.POST_TITLE_AUTHOR_SQL, False),
    (T.post_word_counts, T.POST_WORD_COUNTS_SQL, True),
    (T.post_latest_version, T.POST_LATEST_VERSION_SQL, False),
    (T.q_posts_per_author, T.POSTS_PER_AUTHOR_SQL, False),
    (T.labelled_proper_noun_counts, T.LABELLED_PROPER_NOUN_COUNTS_SQL, True),
    (T.annotation_projection, T.ANNOTATION_PROJECTION_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", ORACLES, ids=[q.__name__ for q, _, _ in ORACLES])
def test_queries_match_sql(spark, sf001, query, sql, ordered):
    assert assert_same_rows(query(spark, sf001), sf001, sql, ordered=ordered) > 0


def test_latest_version_merge_is_idempotent(spark, sf001):
    first = sorted(map(tuple, T.post_latest_version(spark, sf001).collect()))
    again = sorted(map(tuple, T.post_latest_version(spark, sf001).collect()))
    assert first == again


def test_word_counts_keep_empty_end_tokens(spark):
    df = spark.createDataFrame([(" a\tb ",), ("",), (None,), ("a",)], "title string")
    got = {r.word: r["count"] for r in T.word_counts(df).collect()}
    assert got == {"": 3, "a": 2, "b": 1}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_tagger_accuracy_on_held_out_titles(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    tagged = T.post_title_pos_tags(spark, root)
    held = T._labels(spark, root).where(~F.col("post_id").rlike("[0-9]$"))
    joined = held.alias("g").join(tagged.alias("t"), ["post_id", "position"], "left")
    stats = joined.agg(F.count(F.lit(1)).alias("n"),
                       F.count(F.when(F.col("g.tag") == F.col("t.tag"), 1)).alias("ok"),
                       F.count(F.when(F.col("g.token") != F.col("t.token"), 1)).alias("bad_tokens")).first()
    assert stats.bad_tokens == 0
    assert stats.ok / stats.n >= 0.85, stats


def test_capitalised_function_word_is_not_a_proper_noun(spark):
    labels = spark.createDataFrame([("p1", 0, "the", "DT"), ("p1", 1, "song", "NN")],
                                   "post_id string, position int, token string, tag string")
    titles = spark.createDataFrame([("q", "The Song"), ("r", None), ("s", "")], "post_id string, title string")
    from driftwood.plans.tagging import tag_titles
    got = sorted((r.post_id, r.position, r.tag) for r in tag_titles(titles, labels).collect())
    assert got == [("q", 0, "DT"), ("q", 1, "NNP")]


def test_proper_noun_counts_are_the_commonest_tagged_words(spark, sf001):
    tagged = T.post_title_pos_tags(spark, sf001).where("tag in ('NNP', 'NNPS')").collect()
    counts = Counter(r.token for r in tagged)
    want = sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:20]
    assert [(r.word, r["count"]) for r in T.q_proper_noun_counts(spark, sf001).collect()] == want


def test_a_later_listing_replaces_a_post(spark):
    fields = "listing_file string, data struct<id: string, title: string, author: string, subreddit: string, created_utc: bigint, score: int, num_comments: int>"
    first = spark.createDataFrame([("a", ("1", "old", "x", "s", 0, 5, 0)), ("a", ("2", "kept", "x", "s", 0, 5, 0))], fields)
    later = spark.createDataFrame([("b", ("1", "new", "x", "s", 0, 9, 0)), ("b", ("2", "lower", "x", "s", 0, 1, 0)), ("b", ("3", "third", "x", "s", 0, 1, 0))], fields)
    T.upsert_posts(first, "upserts", "posts")
    now = T.upsert_posts(later, "upserts", "posts")
    assert {r.post_id: (r.listing_file, r.title) for r in now.collect()} == {"1": ("b", "new"), "2": ("a", "kept"), "3": ("b", "third")}
