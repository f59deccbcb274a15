"""A word index over forum posts, stored so that a search reads only the part of its words."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.functions.numeric import computed_once
from driftwood.operators.relational import latest_by_key
from driftwood.operators.tables import create_namespace, replace_table, snapshot
from driftwood.plans.layouts import bucket_count
from driftwood.plans.posts import DATABASE, POSTS_TABLE
from driftwood.session import read_table, use_utc

INDEX_TABLE = "post_index"

#: A term is a run of letters, marks and numbers.
TERM = r"[\p{L}\p{M}\p{N}]+"


def _terms(text: str) -> Column:
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)), F.array())


def current_texts(posts: DataFrame) -> DataFrame:
    """``(post_id, title, selftext)`` of each post's latest version."""
    flat = posts.select(F.col("data.id").alias("post_id"), "listing_file", "data.score", "data.num_comments", "data.title", "data.selftext")
    return latest_by_key(flat.where(F.col("post_id").isNotNull()), ["post_id"], ["score", "listing_file", "num_comments"], ["title", "selftext"])


def _with_counts(texts: DataFrame, column: str) -> DataFrame:
    """Replace a text by a map from its terms to their numbers: the lengths of the runs in its sorted terms."""
    terms = texts.withColumn(column, computed_once(F.sort_array(_terms(column))))
    first = F.transform(column, lambda t, i: F.when((i == 0) | (F.get(column, i - 1) != t), i))
    runs = terms.withColumn("_first", computed_once(F.array_compact(first)))
    counts = F.transform("_first", lambda at, k: F.struct(
        F.get(column, at), F.coalesce(F.get("_first", k + 1), F.size(column)) - at))
    return runs.withColumn(column, F.map_from_entries(counts)).drop("_first")


def index_terms(texts: DataFrame) -> DataFrame:
    """One row per term and post, with how often the term occurs in the title and in the text.

    ``texts`` has one row per post. Terms are counted inside it, so a task holds those of one post at a time.
    """
    counted = _with_counts(_with_counts(texts, "title"), "selftext")
    both = F.map_zip_with("title", "selftext", lambda _, a, b: F.struct(
        F.coalesce(a, F.lit(0)).cast("bigint").alias("title_count"), F.coalesce(b, F.lit(0)).cast("bigint").alias("text_count")))
    return counted.select("post_id", F.explode(both).alias("term", "n")).select("term", "post_id", "n.title_count", "n.text_count")


def write_index(index: DataFrame, database: str, table: str, buckets: int) -> str:
    """Store an index in ``buckets`` by term, each sorted by it.

    The entries of a very common term are written by several tasks, as several files of its bucket.
    """
    create_namespace(index.sparkSession, database)
    dealt = index.hint("rebalance", "term")
    return replace_table(dealt.write.bucketBy(buckets, "term").sortBy("term"), index.sparkSession, database, table)


def search(index: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Posts that hold all of ``terms``, those with most occurrences first; a word in a title counts ten times.

    Only the buckets of the terms are read.
    """
    wanted = sorted({t.lower() for t in terms})
    hits = index.where(F.col("term").isin(wanted)).groupBy("post_id").agg(
        F.count(F.lit(1)).alias("found"), F.sum(10 * F.col("title_count") + F.col("text_count")).alias("score"))
    return hits.where(F.col("found") == len(wanted)).select("post_id", "score").orderBy(F.desc("score"), "post_id")


def post_search_index(spark: SparkSession, root: str) -> DataFrame:
    """The index over all current posts, written as a table of the database ``forum`` that is searched by term."""
    posts = read_table(use_utc(spark), root, POSTS_TABLE)
    table = f"{INDEX_TABLE}_{hashlib.sha256(root.encode()).hexdigest()[:12]}"
    write_index(index_terms(current_texts(posts)), DATABASE, table, bucket_count(posts))
    return snapshot(spark, DATABASE, table)


POST_SEARCH_INDEX_SQL = """
WITH p AS (
  SELECT data.id AS post_id, data.title AS title, data.selftext AS selftext FROM posts WHERE data.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY data.id ORDER BY data.score DESC NULLS LAST, listing_file DESC NULLS LAST,
    data.num_comments DESC NULLS LAST, data.title DESC NULLS LAST, data.selftext DESC NULLS LAST) = 1),
t AS (
  SELECT post_id, unnest(regexp_extract_all(lower(title), '[\\p{L}\\p{M}\\p{N}]+')) AS term, 1 AS a, 0 AS b FROM p
  UNION ALL
  SELECT post_id, unnest(regexp_extract_all(lower(selftext), '[\\p{L}\\p{M}\\p{N}]+')), 0, 1 FROM p)
SELECT term, post_id, CAST(SUM(a) AS BIGINT) AS title_count, CAST(SUM(b) AS BIGINT) AS text_count FROM t GROUP BY 1, 2
"""
