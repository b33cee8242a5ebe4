"""Tests for join correctness and partition balance under skew, and plan growth in loops."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from knotwork.operators.graph import canonical_edges
from knotwork.plans.adjacency import Adjacency
from knotwork.plans.checkpoints import checkpoint, get_shared_dir
from knotwork.plans.joins import Lookup, grid_join
from knotwork.plans.limits import BROADCAST_ROWS, HOT_KEY_ROWS, partitions_for
from knotwork.plans.ordering import top_k_per_group, with_previous, with_running_sum
from knotwork.sources.tables import read_table
from tests.support.frames import collect_as_dict, settings, collect_sorted

N_ROWS = 30_000
FORCE_SHUFFLE_SETTINGS = {
    BROADCAST_ROWS.key: "100",
    HOT_KEY_ROWS.key: "200",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where `neighbor` is 0 in a third of the rows and null in a few."""
    neighbor_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 > 1 THEN id % 1000 END AS neighbor"
    )
    return spark.range(N_ROWS).selectExpr("id", neighbor_expr)


def max_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(0, 900, 2).selectExpr("id AS neighbor", "-id AS value")
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        actual = collect_sorted(Lookup.of(lookup_df).join(skewed, "neighbor", how))
    assert actual == collect_sorted(skewed.join(lookup_df, "neighbor", how))


def test_hot_key_is_distributed_across_partitions(spark, skewed):
    lookup_df = spark.range(1000).selectExpr("id AS neighbor", "-id AS value")
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        assert max_partition_fraction(skewed.join(lookup_df, "neighbor")) > 1 / 3
        assert (
            max_partition_fraction(Lookup.of(lookup_df).join(skewed, "neighbor"))
            < 1 / 5
        )


@pytest.mark.parametrize("max_pairs", ["7", "200", "1000000"])
def test_grid_join_matches_plain_join(spark, max_pairs):
    # Key 0 is skewed on both sides, 1 on the left and 2 on the right. Both sides have duplicates.
    left = spark.range(400).selectExpr(
        "CASE WHEN id < 40 THEN 0 WHEN id < 350 THEN 1 WHEN id < 390 THEN id - 348 END AS key",
        "id div 2 AS a",
    )
    right = left.selectExpr("if(key IN (1, 2), 3 - key, key) AS key", "a AS b")
    with settings(spark, {**FORCE_SHUFFLE_SETTINGS, HOT_KEY_ROWS.key: max_pairs}):
        actual = collect_sorted(grid_join(Lookup.of(left), right, "key"))
    assert actual == collect_sorted(right.join(left, "key"))


def test_grid_join_distributes_key_that_is_hot_only_in_output(spark):
    left, right = (
        spark.range(3_000).selectExpr("id % 1 AS key", f"id AS {n}") for n in "ab"
    )
    with settings(spark, {HOT_KEY_ROWS.key: "10000"}):
        pairs = grid_join(Lookup.of(left), right, "key")
        assert pairs.count() == 3_000**2
        assert max_partition_fraction(pairs) < 0.6


def test_adjacency_distributes_hub_across_partitions(spark, skewed):
    state = spark.range(1000).selectExpr("id", "-id AS value")
    with settings(spark, FORCE_SHUFFLE_SETTINGS), Adjacency(
        skewed, N_ROWS, 1000
    ) as adjacency:
        gathered = adjacency.gather(state)
        uniform_fraction = 1 / partitions_for(spark, N_ROWS)
        assert (
            max_partition_fraction(gathered.where("value = 0"))
            < 1.4 * uniform_fraction
            < 1
        )
        assert gathered.where("value = -neighbor").count() == skewed.dropna().count()


@pytest.mark.parametrize(("state_size", "n_shuffles"), [(100, 0), (1000, 2)])
def test_gather_does_not_shuffle_adjacency(
    spark, skewed, plan_of, state_size, n_shuffles
):
    state = spark.range(state_size).selectExpr("id", "-id AS value")
    with settings(spark, FORCE_SHUFFLE_SETTINGS), Adjacency(
        skewed, N_ROWS, state_size
    ) as adjacency:
        adjacency.gather(state).count()
        plan = plan_of(adjacency.gather(state).groupBy("id").sum("value"))
    # At most the vertex state and the partial sums are shuffled.
    assert plan.count("ENSURE_REQUIREMENTS") == n_shuffles


def test_lookup_is_broadcast_only_within_row_limit(spark, skewed, plan_of):
    def get_join_strategy(n_rows):
        lookup = Lookup.of(spark.range(n_rows).selectExpr("id", "-id AS value"))
        return re.search(r"\w+Join", plan_of(lookup.join(skewed, "id")))[0]

    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        assert (get_join_strategy(100), get_join_strategy(101)) == (
            "BroadcastHashJoin",
            "SortMergeJoin",
        )


def test_top_k_applies_partial_limit_before_shuffle(skewed, plan_of):
    top_k_df = top_k_per_group(skewed, ["neighbor"], [F.desc("id")], 2)
    assert re.search(
        r"Exchange.*WindowGroupLimit.*Partial", plan_of(top_k_df), re.DOTALL
    )
    assert collect_sorted(top_k_df.where("neighbor = 0")) == [
        (N_ROWS - 6, 0, 2),
        (N_ROWS - 3, 0, 1),
    ]


def test_previous_value_crosses_partition_boundaries(spark):
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        actual = collect_as_dict(
            with_previous(spark.range(0, 3000, 3).repartition(5), "id"), "previous"
        )
    assert actual == {
        value: value - 3 if value else None for value in range(0, 3000, 3)
    }


def test_running_sum_crosses_partition_boundaries(spark, large_joins):
    df = spark.range(300).selectExpr("id", "if(id < 200, 0, id % 7) AS team")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = with_running_sum(
            Lookup.of(df), ["team"], [F.desc("id")], "id"
        ).collect()
    for row in actual:
        assert row.running == sum(
            r.id for r in actual if r.team == row.team and r.id >= row.id
        )


def test_checkpoint_bounds_size_estimate_in_iterative_self_join(spark):
    state = spark.range(3)
    for _ in range(12):
        state = checkpoint(state.join(state, "id"))
    assert state._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**1024
    assert collect_sorted(state) == [(0,), (1,), (2,)]


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_graph_scan_prunes_columns_and_pushes_down_filters(spark, odd_tables, plan_of):
    plan = plan_of(
        canonical_edges(read_table(spark, odd_tables.folder, "citations")), "formatted"
    )
    assert "ReadSchema: struct<src:bigint,dst:bigint>" in plan
    assert "PushedFilters: [IsNotNull(src), IsNotNull(dst)]" in plan
