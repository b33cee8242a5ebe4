"""Vertex state is routed to edges in batches, and checkpoints clean up their shuffle files."""

import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from knotwork.plans.adjacency import Adjacency
from knotwork.plans.checkpoints import checkpoint
from knotwork.plans.limits import HOT_KEY_ROWS
from tests.support.frames import settings, collect_sorted


def test_checkpoint_removes_shuffle_files(spark):
    manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir) for local_dir in manager.localDirsString()]

    def list_shuffle_files():
        return {
            file for local_dir in local_dirs for file in local_dir.glob("*/shuffle_*")
        }

    initial_files = list_shuffle_files()
    counts_df = spark.range(100).groupBy(F.expr("id % 2")).count()
    checkpointed_df = checkpoint(counts_df)
    deadline = time.monotonic() + 10
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - initial_files
    assert (
        collect_sorted(checkpointed_df)
        == collect_sorted(counts_df)
        == [(0, 50), (1, 50)]
    )


def test_batched_routing_matches_plain_join(spark, large_joins):
    # Vertex 0 is a hub, some neighbors are null, and the state has missing ids and null values.
    edges = spark.range(3_000).selectExpr(
        "if(id % 3 = 0, 0, id div 5) AS id",
        "nullif(id % 701, 7) AS neighbor",
        "id % 2 AS graph",
    )
    state = spark.range(1_000).selectExpr(
        "id div 2 AS id", "id % 2 AS graph", "nullif(id, 9) AS x"
    )

    def aggregate(df, keys):
        return df.groupBy("id", "graph", *keys).agg(
            F.count("*"), F.expr("sum(x * neighbor)")
        )

    with Adjacency(edges, 3_000, 1_000, ["graph"]) as adjacency:
        actual = collect_sorted(adjacency.reduce(state, aggregate))
    joined_df = edges.join(
        state.withColumnRenamed("id", "neighbor"), ["neighbor", "graph"]
    )
    assert actual == collect_sorted(aggregate(joined_df, []))


def test_only_state_and_message_batches_are_shuffled(spark, large_joins, capsys):
    edges = spark.range(50_000).selectExpr("id div 4 AS id", "id % 5000 AS neighbor")
    state = spark.range(5_000).selectExpr("id", "id % 7 AS x")

    def aggregate(df, keys):
        return df.groupBy("id", *keys, "x").count().groupBy("id", *keys).max("count")

    with settings(spark, {HOT_KEY_ROWS.key: "100"}), Adjacency(
        edges, 50_000, 5_000
    ) as adjacency:
        adjacency.reduce(state, aggregate).explain()
    assert "ENSURE_REQUIREMENTS" not in capsys.readouterr().out
