"""Clusters over long chains, exact positions and exact small cardinalities."""

import os
import random

import pytest
from pyspark.sql import functions as F

import gapwatch.jobs as jobs
from gapwatch.operators.clusters import title_series_clusters
from gapwatch.operators.components import connected_components
from gapwatch.operators.ranking import with_position


def test_long_chain_is_one_cluster_in_few_rounds(spark, monkeypatch):
    names = [f"{i:03d}" for i in range(150)]
    random.Random(4).shuffle(names)
    # Made-up shows: each series id joins one title to the next.
    rows = [(n, str(i)) for i, n in enumerate(names)] + [(n, str(i + 1)) for i, n in enumerate(names[:-1])]
    rows += [("lone", None), (None, "7"), ("other", "x")]
    rounds, plain = [], type(spark.range(1)).isEmpty
    monkeypatch.setattr(type(spark.range(1)), "isEmpty", lambda df: rounds.append(1) or plain(df))
    out = {r.title: tuple(r)[1:] for r in title_series_clusters(spark.createDataFrame(rows, "c00 string, c12 string")).collect()}
    assert out.pop("lone") == ("lone", 1, 0) and out.pop("other") == ("other", 1, 1)
    assert set(out.values()) == {("000", 150, 150)} and len(out) == 150
    assert len(rounds) <= 12


def test_components_of_an_empty_graph(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


@pytest.mark.parametrize("sampled", [None, "2"])
def test_positions_of_a_million_rows(spark, sampled):
    key = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
    if sampled:
        spark.conf.set(key, sampled)
    try:
        rows = spark.range(1_000_003).select(F.xxhash64("id").alias("k"), F.concat(F.lit("x"), F.col("id")).alias("extra"))
        placed = with_position(rows, [F.col("k")]).agg(F.count_distinct("position"), F.min("position"), F.max("position")).first()
    finally:
        spark.conf.unset(key)
    assert tuple(placed) == (1_000_003, 1, 1_000_003)


def test_report_positions_have_no_gaps(spark, data_root):
    rows = jobs.order_by_title(spark, os.path.join(data_root, "sf0.1")).collect()
    assert sorted(r.position for r in rows) == list(range(1, len(rows) + 1))


def test_small_cardinalities_are_exact(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    held = jobs.held_episodes(spark, path).agg(F.count_distinct("title"), F.count_distinct("series_id")).first()
    assert tuple(jobs.approx_library_cardinalities(spark, path).first())[:2] == tuple(held)


def test_episode_rows_are_shuffled_once(spark, data_root):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = jobs.held_episodes(spark, os.path.join(data_root, "sf0.01"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Seasons, shows, their join's result and the episodes: one exchange each.
    assert plan.count("Exchange hashpartitioning") == 4
