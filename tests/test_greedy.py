"""Matching and colouring equal a sequential greedy pass, regardless of block partitioning."""

from unittest.mock import Mock

from pyspark.sql import functions as F

from knotwork import cli
from knotwork.jobs.coarsening import GRAPH, MATCHING, read_coarsening
from knotwork.operators import matching
from knotwork.operators.coloring import greedy_coloring, compute_peeling_layers
from knotwork.operators.stored_graph import StoredGraph
from knotwork.plans.joins import Lookup
from knotwork.plans.limits import TASK_EDGES
from tests.support import brute_force, checks, shapes
from tests.support.frames import (
    make_edges_df,
    collect_as_dict,
    settings,
    collect_sorted,
)

HUB_GRAPH = shapes.planted_partition(4, 12, inside=0.6, between=0.03) | shapes.star(
    99, range(48)
)


def test_matching_equals_reference_with_small_blocks_and_salted_joins(
    spark, large_joins
):
    edges = {(a, b): 1 + (a * b) % 3 for a, b in HUB_GRAPH}
    with settings(spark, {TASK_EDGES.key: "16"}):
        actual = matching.greedy_matching(
            Lookup.of(make_edges_df(spark, edges)), [F.desc("weight")]
        )
    assert collect_sorted(actual.table) == sorted(brute_force.greedy_matching(edges))


def test_matching_resolves_long_dependency_chain_in_few_iterations(spark, monkeypatch):
    monkeypatch.setattr(
        matching, "_judge_blocks", spy := Mock(wraps=matching._judge_blocks)
    )
    path = Lookup.of(spark.range(30_000).selectExpr("id AS src", "id + 1 AS dst"))
    with settings(spark, {TASK_EDGES.key: "2001"}):
        actual = matching.greedy_matching(path, [])
    assert collect_sorted(actual.table) == [(n, n + 1) for n in range(0, 30_000, 2)]
    assert spy.call_count == 5


def test_coarsening_preserves_total_weight(spark, tmp_path):
    edges = HUB_GRAPH | {(3, 3): 1}
    input_path = str(tmp_path / "rows")
    output_path = str(tmp_path / "out")
    make_edges_df(spark, edges).write.parquet(input_path)
    cli.main(["coarsen", input_path, output_path], spark)

    labels = collect_as_dict(read_coarsening(spark, output_path, MATCHING), "community")
    coarse_edges = {
        (a, b): weight
        for a, b, weight in read_coarsening(spark, output_path, GRAPH).collect()
    }
    assert coarse_edges == brute_force.contract(edges, labels)
    assert len(set(labels.values())) < 0.6 * len(labels)


def test_coloring_is_unchanged_with_small_blocks_and_salted_joins(spark, request):
    edges = HUB_GRAPH | shapes.clique(range(99, 111))
    rows = sorted(greedy_coloring(make_edges_df(spark, edges)).collect())
    checks.assert_greedy_coloring(edges, rows)
    request.getfixturevalue("large_joins")
    with settings(spark, {TASK_EDGES.key: "64"}):
        assert sorted(greedy_coloring(make_edges_df(spark, edges)).collect()) == rows


def test_adversarial_tree_uses_at_most_three_colors(spark):
    # A leaves-first greedy pass would use twelve colours on this binomial tree.
    edges = shapes.unit_weight_edges((n, n & (n - 1)) for n in range(1, 2**11))
    checks.assert_greedy_coloring(
        edges, greedy_coloring(make_edges_df(spark, edges)).collect()
    )


def test_long_path_has_single_peeling_layer(spark):
    layers = compute_peeling_layers(
        StoredGraph.of(make_edges_df(spark, shapes.path(range(5_000))))
    )
    assert set(collect_as_dict(layers.table, "layer").values()) == {0}
