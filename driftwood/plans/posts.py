"""Forum posts: nested records, title word counts, part-of-speech tags and proper nouns.

Posts arrive as nested JSON listing records ``{kind, data{...}}``; a post fetched again
in a later listing reappears with a higher score. Word counts split titles at runs of
white space and count with a map-side partial aggregate, so very common tokens (or the
empty token) cost one partial row per task.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.operators.merge import merge_latest
from driftwood.operators.relational import count_top_k, latest_by_key
from driftwood.plans.tagging import WHITESPACE_RUN, split_whitespace, tag_titles
from driftwood.session import read_table, use_utc

POSTS_TABLE = "posts"
TAGS_TABLE = "post_title_tags"
PROPER_NOUN_TAGS = ("NNP", "NNPS")
DATABASE = "forum"


def select_nested(df: DataFrame, paths: dict[str, str]) -> DataFrame:
    """Lift nested fields to top-level columns, ``{"title": "data.title", ...}``."""
    return df.select(*[F.col(p).alias(name) for name, p in paths.items()])


def title_author(posts: DataFrame) -> DataFrame:
    return select_nested(posts, {"title": "data.title", "author": "data.author"})


def word_counts(texts: DataFrame, column: str = "title", k: int = 10) -> DataFrame:
    """The ``k`` commonest white-space tokens of ``column``; case, punctuation and empty tokens kept."""
    words = texts.where(F.col(column).isNotNull()).select(F.explode(split_whitespace(F.col(column))).alias("word"))
    return count_top_k(words, "word", k)


def latest_versions(posts: DataFrame) -> DataFrame:
    """One row per post id: the fetch with the greatest score, then listing file, then comment count."""
    flat = posts.select(F.col("data.id").alias("post_id"), "listing_file", "data.title", "data.author",
                        "data.subreddit", "data.created_utc", "data.score", "data.num_comments")
    keep = ["listing_file", "title", "author", "subreddit", "created_utc", "score", "num_comments"]
    return latest_by_key(flat, ["post_id"], ["score", "listing_file", "num_comments"], keep).select(
        "post_id", *keep)


def posts_per_author(latest: DataFrame) -> DataFrame:
    return latest.where(F.col("author").isNotNull()).groupBy("author").agg(
        F.countDistinct("post_id").alias("posts"), F.sum(F.col("score").cast("bigint")).alias("total_score"),
        F.countDistinct("subreddit").alias("subreddits"))


def distinct_titles(posts: DataFrame) -> DataFrame:
    """``(post_id, title)``, one row per post id."""
    return posts.groupBy(F.col("data.id").alias("post_id")).agg(F.max("data.title").alias("title"))


def proper_noun_counts(tagged: DataFrame, k: int = 20, tags=PROPER_NOUN_TAGS) -> DataFrame:
    """The ``k`` commonest proper nouns, singular and plural tags merged."""
    nouns = tagged.where(F.col("tag").isin(list(tags))).select(F.col("token").alias("word"))
    return count_top_k(nouns, "word", k)


def annotate(labels: DataFrame, titles: DataFrame) -> DataFrame:
    """One record per labelled post: ``text`` and ``pos``, an array of ``struct(result, metadata)``."""
    per_post = labels.groupBy("post_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "tag", "token"))).alias("items"))
    pos = F.transform("items", lambda x: F.struct(x["tag"].alias("result"),
                                                  F.create_map(F.lit("word"), x["token"]).alias("metadata")))
    return per_post.select("post_id", pos.alias("pos")).join(
        titles.select("post_id", F.col("title").alias("text")), "post_id", "left")


def proper_nouns(annotated: DataFrame, tags=PROPER_NOUN_TAGS) -> DataFrame:
    """``(word, tag)`` of every proper-noun annotation, read from the annotation's metadata map."""
    items = annotated.select(F.explode("pos").alias("a"))
    return items.where(F.col("a.result").isin(list(tags))).select(
        F.col("a.metadata")["word"].alias("word"), F.col("a.result").alias("tag"))


def annotation_fields(annotated: DataFrame) -> DataFrame:
    """Project through the array of structs: text, per-word metadata maps and tags."""
    return annotated.select("post_id", "text", F.col("pos.metadata").alias("metadata"),
                            F.col("pos.result").alias("result"))


def training_labels(labels: DataFrame) -> DataFrame:
    """Labels a tagger may learn from: posts whose id ends in a digit."""
    return labels.where(F.col("post_id").rlike("[0-9]$"))


def _posts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(use_utc(spark), root, POSTS_TABLE)


def _labels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(use_utc(spark), root, TAGS_TABLE)


def post_title_author(spark: SparkSession, root: str) -> DataFrame:
    return title_author(_posts(spark, root))


def post_word_counts(spark: SparkSession, root: str) -> DataFrame:
    return word_counts(title_author(_posts(spark, root)))


def upsert_posts(fetched: DataFrame, database: str, table: str) -> DataFrame:
    """Merge newly fetched posts into a table of current ones; a post keeps its version with the greatest score."""
    return merge_latest(latest_versions(fetched), database, table, ["post_id"], ["score", "listing_file", "num_comments"])


def post_latest_version(spark: SparkSession, root: str) -> DataFrame:
    """Current row per post id, upserted into the table of posts that ``forum`` keeps for this folder.

    The table outlives the run: a later run over newer listings updates it. Posts that have left the
    listings since are kept in the table, but are not in the result.
    """
    posts = _posts(spark, root)
    current = upsert_posts(posts, DATABASE, f"posts_{hashlib.sha256(root.encode()).hexdigest()[:12]}")
    listed = posts.select(F.col("data.id").alias("listed")).distinct()
    return current.join(listed, F.col("post_id").eqNullSafe(F.col("listed")), "left_semi")


def q_posts_per_author(spark: SparkSession, root: str) -> DataFrame:
    return posts_per_author(latest_versions(_posts(spark, root)))


def post_title_pos_tags(spark: SparkSession, root: str) -> DataFrame:
    return tag_titles(distinct_titles(_posts(spark, root)), training_labels(_labels(spark, root)))


def q_proper_noun_counts(spark: SparkSession, root: str) -> DataFrame:
    return proper_noun_counts(post_title_pos_tags(spark, root))


def labelled_proper_noun_counts(spark: SparkSession, root: str) -> DataFrame:
    return proper_noun_counts(_labels(spark, root))


def annotation_projection(spark: SparkSession, root: str) -> DataFrame:
    return annotation_fields(annotate(_labels(spark, root), distinct_titles(_posts(spark, root))))


POST_TITLE_AUTHOR_SQL = "SELECT data.title AS title, data.author AS author FROM posts"

POST_WORD_COUNTS_SQL = f"""
SELECT word, COUNT(*) AS count
FROM (SELECT unnest(string_split_regex(data.title, '{WHITESPACE_RUN}')) AS word FROM posts
      WHERE data.title IS NOT NULL)
GROUP BY word ORDER BY count DESC, word LIMIT 10
"""

POST_LATEST_VERSION_SQL = """
SELECT data.id AS post_id, listing_file, data.title AS title, data.author AS author, data.subreddit AS subreddit,
       data.created_utc AS created_utc, data.score AS score, data.num_comments AS num_comments
FROM posts
QUALIFY row_number() OVER (PARTITION BY data.id ORDER BY data.score DESC NULLS LAST,
                           listing_file DESC NULLS LAST, data.num_comments DESC NULLS LAST,
                           data.title DESC NULLS LAST, data.author DESC NULLS LAST,
                           data.subreddit DESC NULLS LAST, data.created_utc DESC NULLS LAST) = 1
"""

POSTS_PER_AUTHOR_SQL = f"""
SELECT author, COUNT(DISTINCT post_id) AS posts, CAST(SUM(score) AS BIGINT) AS total_score,
       COUNT(DISTINCT subreddit) AS subreddits
FROM ({POST_LATEST_VERSION_SQL}) WHERE author IS NOT NULL GROUP BY author
"""

LABELLED_PROPER_NOUN_COUNTS_SQL = """
SELECT token AS word, COUNT(*) AS count FROM post_title_tags WHERE tag IN ('NNP', 'NNPS')
GROUP BY token ORDER BY count DESC, word LIMIT 20
"""

ANNOTATION_PROJECTION_SQL = """
WITH t AS (SELECT data.id AS post_id, MAX(data.title) AS text FROM posts GROUP BY 1),
a AS (SELECT post_id, list(MAP {'word': token} ORDER BY position) AS metadata,
             list(tag ORDER BY position) AS result
      FROM post_title_tags GROUP BY 1)
SELECT a.post_id, t.text, a.metadata, a.result FROM a LEFT JOIN t USING (post_id)
"""
