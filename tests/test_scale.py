"""Hot keys, stored layouts and incremental tables: plans and files that must hold at any size. Rows are made up for the tests."""

import json
import os
import re

import pytest
from pyspark.sql import functions as F

from driftwood.operators.tables import create_namespace, register_distributed, write_distributed
from driftwood.plans import layouts, listening, sales
from driftwood.plans.tagging import tag_tokens
from tests.oracle import plan_text

SHUFFLED = {
    "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def shuffled(spark):
    """Joins are never broadcast, and small partitions already count as skewed."""
    for key, value in SHUFFLED.items():
        spark.conf.set(key, value)
    yield
    for key in SHUFFLED:
        spark.conf.unset(key)


def test_common_token_is_split(spark, shuffled):
    tokens = spark.range(0, 60000, 1, 12).select(
        F.concat(F.lit("p"), "id").alias("post_id"), F.lit(1).alias("position"),
        F.when(F.col("id") % 3 > 0, "Zurich").otherwise(F.concat(F.lit("w"), "id")).alias("token"))
    lexicon = spark.range(4000).select(F.concat(F.lit("w"), "id").alias("token"), F.lit("NN").alias("tag")).groupBy("token").agg(
        F.max("tag").alias("tag"))
    tagged = tag_tokens(tokens, lexicon)
    assert tagged.where("tag = 'NNP'").count() == 40000
    tagged.collect()
    assert "skew=true" in plan_text(tagged)


def test_plays_of_a_popular_artist_are_split(spark, shuffled):
    fact = spark.range(0, 60000, 1, 12).select(
        F.when(F.col("id") % 3 > 0, "star").otherwise(F.concat(F.lit("a"), F.col("id") % 900)).alias("artist_id"),
        F.timestamp_seconds("id").alias("start_time"), (F.col("id") % 50).alias("user_id"))
    artists = spark.range(900).select(F.concat(F.lit("a"), "id").alias("artist_id"), F.lit("Oslo").alias("location")).union(
        spark.createDataFrame([("star", "Rome")], "artist_id string, location string")).groupBy("artist_id").agg(
        F.max("location").alias("location"))
    plays = listening.artist_location_monthly_plays(fact, artists)
    assert {r.artist_location: (r.plays, r.listeners) for r in plays.collect()} == {"Rome": (40000, 50), "Oslo": (20000, 50)}
    assert "skew=true" in plan_text(plays)


def test_registered_tables_join_without_an_exchange(spark, shuffled):
    create_namespace(spark, "placed")
    create_namespace(spark, "placed_again")
    for table in ("orders", "items"):
        rows = spark.range(500).select(F.col("id").alias("k"), F.lit(table).alias(table))
        write_distributed(rows, "placed", table, "k", 4, sort_key="k")
        path = spark.sql(f"DESCRIBE EXTENDED placed.{table}").where("col_name = 'Location'").first().data_type
        register_distributed(spark, "placed_again", table, path, "k", 4, sort_key="k")
    joined = spark.table("placed_again.orders").join(spark.table("placed_again.items"), "k")
    assert joined.count() == 500 and "Exchange" not in plan_text(joined)


def test_star_queries_agree_on_both_layouts(spark, sf0001):
    source = sales.read_star(spark, sf0001)
    layouts.write_plain_layout(source, "agree_plain")
    layouts.write_tuned_layout(source, "agree_tuned")
    for name, query in sales.STAR_QUERIES.items():
        want = sorted(map(repr, query(source).collect()))
        for database in ("agree_plain", "agree_tuned"):
            assert sorted(map(repr, query(layouts.read_catalog_star(spark, database)).collect())) == want, (name, database)
