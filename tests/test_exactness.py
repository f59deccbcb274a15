"""Inputs at the edges of what text, load, stream and graph jobs accept. All rows are made up for the tests."""

import json
import os

import pytest
from pyspark.sql import functions as F

from driftwood.operators.graph import partitions_for, stationary_rank
from driftwood.plans import listening, weblogs
from driftwood.plans.tagging import title_tokens


def test_positions_skip_leading_white_space(spark):
    titles = spark.createDataFrame([("p", " The  Song")], "post_id string, title string")
    assert [tuple(r) for r in title_tokens(titles).collect()] == [("p", 0, "The"), ("p", 1, "Song")]


def test_blank_lines_count_in_line_numbers(spark, tmp_path):
    (tmp_path / "day.json").write_text(json.dumps({"song": "a"}) + "\n\n" + json.dumps({"song": "b"}) + "\n")
    rows = listening.read_event_files(spark, str(tmp_path)).select("line_no", "song").collect()
    assert sorted(map(tuple, rows)) == [(0, "a"), (2, "b")]


def test_unfinished_rank_raises_and_partitions_follow_the_graph(spark):
    nodes = spark.createDataFrame([(i,) for i in range(4)], "node long")
    edges = spark.createDataFrame([(0, 1, 1.0), (1, 2, 1.0), (2, 3, 1.0), (3, 1, 2.0)], "src long, dst long, weight double")
    with pytest.raises(RuntimeError):
        stationary_rank(nodes, edges, max_steps=2)
    assert abs(stationary_rank(nodes, edges).agg(F.sum("rank")).first()[0] - 1) < 1e-9
    assert partitions_for(10, 10) == 1 < partitions_for(10, 10 ** 8) < partitions_for(10 ** 10, 10 ** 8)


def test_results_of_one_input_survive_a_run_on_another(spark, sf001, sf0001):
    small = listening.q_songs_dim(spark, sf0001)
    listening.q_songs_dim(spark, sf001)
    assert small.count() > 0


def test_plain_projections_agree_with_the_fact(spark, sf0001):
    rows = listening.q_listening_plain_projections(spark, sf0001)
    fact = listening._fact(spark, sf0001)
    lines = spark.read.parquet(f"{sf0001}/listen_events.parquet").select("log_file", "line_no").distinct().count()
    assert rows.count() == lines
    assert fact.exceptAll(rows.select(*fact.columns)).count() == 0


def test_log_record_as_text_reads_back_as_the_map(spark, sf0001):
    text = weblogs.access_log_parsed_text(spark, sf0001)
    back = text.withColumn("again", F.from_json("parsed", "map<string,string>"))
    direct = weblogs.structure_lines(text.select("value")).select("value", F.to_json("parsed").alias("parsed"))
    assert back.where(F.col("parsed").isNotNull() & (F.size("again") != 9)).count() == 0
    assert text.exceptAll(direct).count() == 0
