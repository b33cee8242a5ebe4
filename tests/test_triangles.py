"""Tests for triangle operators on graphs with known counts, random graphs and graphs with hubs."""

import random
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from knotwork.operators import estimates, triangles
from knotwork.operators.baskets import basket_triangle_counts
from knotwork.operators.graph import canonical_edges
from knotwork.operators.stored_graph import StoredGraph
from knotwork.operators.triangle_changes import (
    changed_triangles,
    triangle_count_changes,
)
from knotwork.plans.joins import Lookup
from tests.support import brute_force, shapes
from tests.support.frames import (
    make_edges_df,
    make_df,
    collect_as_dict,
    make_raw_edges_df,
    collect_sorted,
)

STEP_EDGES_SCHEMA = "src bigint, dst bigint, step int"

fast_hypothesis_settings = settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)
pair_lists = st.lists(
    st.tuples(st.integers(-3, 5), st.integers(-3, 5)), min_size=15, max_size=50
)


@pytest.mark.parametrize(
    ("edges", "totals"),
    [
        (shapes.path([1, 2]), (0, 0, 0, None)),
        (shapes.clique(range(3)), (1, 0, 3, 1.0)),
        (shapes.DIAMOND, (2, 0, 8, 0.75)),
        (shapes.ring_of_cliques(6, 4), (24, 24, 108, 2 / 3)),
    ],
)
def test_totals_match_known_values(spark, edges, totals):
    counts_df = triangles.triangle_counts(make_edges_df(spark, edges))
    assert collect_sorted(triangles.triangle_totals(counts_df)) == [totals]


@fast_hypothesis_settings
@given(pair_lists)
def test_counts_ignore_duplicates_direction_and_self_loops(spark, pairs):
    counts_df = triangles.triangle_counts(
        canonical_edges(make_raw_edges_df(spark, pairs))
    )
    edges = shapes.unit_weight_edges((a, b) for a, b in pairs if a != b)
    assert collect_as_dict(counts_df, "triangles") == brute_force.triangle_counts(edges)


@fast_hypothesis_settings
@given(pair_lists, pair_lists)
def test_count_deltas_match_full_recomputation(spark, first, second):
    old_edges, new_edges = (
        shapes.unit_weight_edges((a, b) for a, b in pairs if a != b)
        for pairs in (first, second)
    )
    affected_edges = (old_edges.keys() ^ new_edges.keys()) | {(0, 1), (4, 5)}
    changes = [
        (*pair, (pair in new_edges) - (pair in old_edges)) for pair in affected_edges
    ]
    result_df = triangle_count_changes(
        make_edges_df(spark, old_edges), make_df(spark, changes, STEP_EDGES_SCHEMA)
    )
    old_counts = brute_force.triangle_counts(old_edges)
    new_counts = brute_force.triangle_counts(new_edges)
    deltas = {
        vertex: new_counts.get(vertex, 0) - old_counts.get(vertex, 0)
        for vertex in old_counts | new_counts
    }
    assert collect_as_dict(result_df, "triangles") == {
        vertex: delta for vertex, delta in deltas.items() if delta
    }


@pytest.mark.parametrize("seed", range(2))
def test_count_deltas_for_clustered_changes_match_full_recomputation(spark, seed):
    # Concentrate the changes on a few vertices so many triangles have two or three changed edges.
    old_edges = shapes.planted_partition(1, 40, inside=0.5, between=0, seed=seed)
    toggled_edges = random.Random(seed).sample(list(combinations(range(10), 2)), 25)
    old_counts, new_counts = map(
        brute_force.triangle_counts,
        (old_edges, shapes.unit_weight_edges(old_edges.keys() ^ set(toggled_edges))),
    )
    changes_df = make_df(
        spark,
        [(*pair, -1 if pair in old_edges else 1) for pair in toggled_edges],
        STEP_EDGES_SCHEMA,
    )
    actual = collect_as_dict(
        triangle_count_changes(make_edges_df(spark, old_edges), changes_df), "triangles"
    )
    assert actual == {
        v: new_counts[v] - old_counts[v]
        for v in old_counts
        if new_counts[v] != old_counts[v]
    }


def test_new_hub_edge_does_not_enumerate_existing_triangles(spark):
    hub_graph_edges = shapes.star(0, range(1, 5001)) | shapes.path(range(1, 5002))
    row_counts = []

    def record_row_count(df):
        row_counts.append(df.count())
        return df

    changes_lookup = Lookup.of(make_df(spark, [(0, 5001, 1)], STEP_EDGES_SCHEMA))
    result_df = changed_triangles(
        make_edges_df(spark, hub_graph_edges), changes_lookup, record_row_count
    )
    assert collect_sorted(result_df) == [(5001, 0, 5000, 1, 0, 0)]
    assert row_counts == [1, 1]


def test_hub_out_degree_is_bounded(spark):
    hub_graph_edges = shapes.star(0, range(1, 5001)) | shapes.path(range(1, 5001))
    graph = StoredGraph.of(make_edges_df(spark, hub_graph_edges))
    assert (
        triangles.build_out_lists(graph).table.selectExpr("max(size(out))").first()[0]
        <= 3
    )
    assert collect_as_dict(triangles.triangle_counts(graph), "triangles")[0] == 4999


@pytest.mark.parametrize("large_basket", [0, 4, 1000])
def test_large_baskets_count_like_listed_ones(spark, large_basket):
    rng = random.Random(3)
    baskets = [
        rng.choices(range(45), k=size) for size in [14, 11, 9, 6] + [2, 3, 4, 1] * 12
    ]
    baskets.append([99] * 8)
    rows = [
        (basket_id, item)
        for basket_id, items in enumerate(baskets)
        for item in [*items, None]
    ]
    edges = shapes.unit_weight_edges(
        pair for items in baskets for pair in combinations(set(items), 2)
    )
    line_items_df = make_df(spark, rows, "cart bigint, item bigint")
    actual = basket_triangle_counts(
        line_items_df, "cart", "item", large_basket
    ).collect()

    assert collect_as_dict(actual, "degree") == brute_force.degrees(edges)
    assert collect_as_dict(actual, "triangles") == brute_force.triangle_counts(edges)


def test_counts_triangles_in_randomly_overlapping_large_baskets(spark):
    rng = random.Random(0)
    rows = [(cart, item) for cart in range(12) for item in rng.sample(range(600), 300)]
    incidence = np.zeros((12, 600))
    incidence[tuple(zip(*rows))] = 1
    adjacency = (incidence.T @ incidence > 0) * (1 - np.eye(600))
    expected = {
        item: n
        for item, n in enumerate((adjacency @ adjacency * adjacency).sum(axis=1) / 2)
        if n
    }
    result_df = basket_triangle_counts(
        make_df(spark, rows, "cart bigint, item bigint"), "cart", "item"
    )
    assert collect_as_dict(result_df, "triangles") == expected


def test_very_large_basket_avoids_pair_enumeration(spark):
    n_items = 200_000
    line_items_df = spark.range(n_items).selectExpr("0L AS cart", "id AS item")
    result_df = (
        basket_triangle_counts(line_items_df, "cart", "item")
        .groupBy("degree", "triangles")
        .count()
    )
    assert collect_sorted(result_df) == [
        (n_items - 1, (n_items - 1) * (n_items - 2) // 2, n_items)
    ]


def test_sampled_estimates_are_within_tolerance_on_dense_graph(spark):
    edges = shapes.planted_partition(4, 250, inside=0.5, between=0.01)
    exact_counts = brute_force.triangle_counts(edges)
    graph = StoredGraph.of(make_edges_df(spark, edges))

    estimated_total = estimates.estimate_triangle_total(graph).first().estimate
    assert 0 < abs(3 * estimated_total / sum(exact_counts.values()) - 1) < 0.05
    estimated_counts = collect_as_dict(
        estimates.estimate_triangle_counts(graph), "estimate"
    )
    assert estimated_counts != exact_counts
    assert estimated_counts == pytest.approx(exact_counts, rel=0.25)


def test_total_estimate_avoids_oversampling_dense_graph(spark, monkeypatch):
    edges = shapes.planted_partition(1, 400, inside=0.3, between=0)
    sampled_counts = []
    original_count_fn = estimates._count_sampled_triangles

    def record_sampled_count(*args):
        sampled_counts.append(original_count_fn(*args))
        return sampled_counts[-1]

    monkeypatch.setattr(estimates, "_count_sampled_triangles", record_sampled_count)
    estimated_total = (
        estimates.estimate_triangle_total(make_edges_df(spark, edges)).first().estimate
    )
    assert estimated_total == pytest.approx(
        brute_force.count_triangles(edges), rel=0.05
    )
    assert (
        len(sampled_counts) == 2 and sum(sampled_counts) < 15_000 < estimated_total / 10
    )


def test_estimates_increase_sample_size_when_triangles_are_rare(spark):
    edges = shapes.planted_partition(1, 2500, inside=0.014, between=0)
    exact_counts = brute_force.triangle_counts(edges)
    graph = StoredGraph.of(make_edges_df(spark, edges))

    estimated_total = estimates.estimate_triangle_total(graph).first().estimate
    assert 3 * estimated_total == pytest.approx(sum(exact_counts.values()), rel=0.05)
    estimated_counts = collect_as_dict(
        estimates.estimate_triangle_counts(graph), "estimate"
    )
    assert sum(
        abs(estimated_counts[vertex] - n) for vertex, n in exact_counts.items()
    ) <= 0.25 * sum(exact_counts.values())


@pytest.mark.parametrize("is_large", [False, True])
def test_dense_core_is_counted_with_bitsets(spark, monkeypatch, request, is_large):
    rng = random.Random(0)
    periphery_edges = (
        (vertex, neighbor)
        for vertex in range(400, 900)
        for neighbor in rng.sample(range(vertex), 6)
    )
    edges = shapes.scatter_ids(
        shapes.planted_partition(1, 330, 0.7, 0)
        | shapes.unit_weight_edges(periphery_edges),
        keep_order=False,
    )
    core_counts_spy = Mock(wraps=triangles.core_triangle_counts)
    monkeypatch.setattr(triangles, "core_triangle_counts", core_counts_spy)
    if is_large:
        request.getfixturevalue("large_joins")

    actual = collect_as_dict(
        triangles.triangle_counts(make_edges_df(spark, edges)), "triangles"
    )
    assert actual == brute_force.triangle_counts(edges)
    assert 300 < core_counts_spy.call_args.args[1].size < 500
