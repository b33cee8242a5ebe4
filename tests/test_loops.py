"""Tests for iterative operators on worst-case graph topologies and with large-data plans."""

import random
from itertools import combinations
from unittest.mock import Mock

import pytest

from knotwork.operators import cycles, paths, trusses
from knotwork.operators.cliques import maximal_cliques
from knotwork.operators.components import connected_components
from knotwork.operators.label_propagation import label_propagation
from knotwork.operators.similarity import similar_vertices
from knotwork.operators.trusses import truss_edges, truss_numbers
from knotwork.plans.joins import Lookup
from knotwork.plans.limits import TASK_EDGES
from knotwork.plans.pointers import with_roots
from tests.support import brute_force, shapes
from tests.support.frames import (
    make_edges_df,
    make_df,
    collect_as_dict,
    make_raw_edges_df,
    settings,
    collect_sorted,
)

HUB_GRAPH = shapes.planted_partition(4, 12, inside=0.6, between=0.03) | shapes.star(
    99, range(48)
)


def shuffled(ids):
    return random.Random(0).sample(ids, len(ids))


def test_connected_components_on_long_path(spark, no_single_task):
    edges = (
        shapes.path(shuffled(range(3000)))
        | shapes.star(-1, range(5000, 5100))
        | {(-7, -7): 1}
    )
    actual = collect_as_dict(
        connected_components(make_edges_df(spark, edges)), "component"
    )
    assert actual == brute_force.components(edges)


def test_long_cycles_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(cycles, "partitions_for", lambda _, n_rows: 1 + n_rows // 400)
    ids = shuffled(range(500))
    rings = [ids[:400], ids[400:]]
    arcs = [arc for ring in rings for arc in zip(ring, [*ring[1:], ring[0]])] + [
        (ids[0], ids[-1])
    ]
    actual = collect_as_dict(
        cycles.strongly_connected_components(make_raw_edges_df(spark, arcs)),
        "cycle_group",
    )
    assert actual == {vertex: min(ring) for ring in rings for vertex in ring}


def test_blockwise_scc_when_frontier_is_too_large_to_broadcast(
    spark, monkeypatch, large_joins
):
    monkeypatch.setattr(cycles, "_PLAIN_STEPS", 1)
    ring = shuffled(range(40))
    actual = cycles.strongly_connected_components(
        make_raw_edges_df(spark, list(zip(ring, [*ring[1:], ring[0]])))
    )
    assert collect_sorted(actual) == [(vertex, 0, 40, 40) for vertex in range(40)]


def test_only_updated_marks_are_propagated(spark):
    frontier = Lookup.of(
        make_df(spark, [(2, -7, None)], "id bigint, ahead bigint, behind bigint")
    )
    arcs = make_raw_edges_df(spark, [(1, 2), (2, 3), (3, 1)])
    assert collect_sorted(cycles._send_marks_to_neighbors(arcs, frontier)) == [
        (1, -7, None)
    ]


def test_truss_peeling_cascades_through_long_tube(spark):
    # On a triangulated tube, only the boundary edges at either end belong to a single triangle.
    tube = shapes.unit_weight_edges(
        (a, a + step) for a in range(2000) for step in (1, 4, 5)
    )
    clique = shapes.clique(range(-5, 0))
    actual_edges = truss_edges(make_edges_df(spark, tube | clique))
    assert collect_sorted(actual_edges) == [(*edge, 3) for edge in clique]
    actual_numbers = truss_numbers(make_edges_df(spark, tube | clique)).where(
        "truss_number > 3"
    )
    assert collect_sorted(actual_numbers) == [(*edge, 5) for edge in clique]


@pytest.mark.parametrize("frontier_share", [0.0, 1.0])
def test_truss_numbers_match_with_and_without_frontier_updates(
    spark, monkeypatch, frontier_share
):
    monkeypatch.setattr(trusses, "_FEW_TOO_HIGH", frontier_share)
    monkeypatch.setattr(trusses, "_PLAIN_LOWERINGS", 2)
    monkeypatch.setattr(
        trusses, "_lower_frontier", spy := Mock(wraps=trusses._lower_frontier)
    )
    expected = dict.fromkeys(HUB_GRAPH, 2)
    for k in range(3, 15):
        expected |= dict.fromkeys(brute_force.k_truss(HUB_GRAPH, k), k)
    actual = truss_numbers(make_edges_df(spark, HUB_GRAPH))
    assert collect_sorted(actual) == sorted((*edge, k) for edge, k in expected.items())
    assert spy.called == bool(frontier_share)


def test_higher_truss_with_salted_joins(spark, large_joins):
    expected = sorted(
        (*edge, n) for edge, n in brute_force.k_truss(HUB_GRAPH, 6).items()
    )
    assert expected
    assert collect_sorted(truss_edges(make_edges_df(spark, HUB_GRAPH), k=6)) == expected


def test_label_propagation_with_salted_hubs(spark, large_joins):
    actual = collect_as_dict(
        label_propagation(make_edges_df(spark, HUB_GRAPH), n_steps=2), "community"
    )
    assert actual == brute_force.propagate_labels(HUB_GRAPH, n_steps=2)


@pytest.mark.parametrize(("min_jaccard", "min_common"), [(0.3, 1), (0.6, 3), (1.0, 1)])
def test_similarity_filters_have_no_false_negatives(spark, min_jaccard, min_common):
    edges = HUB_GRAPH | shapes.star(99, [100, 101])
    neighbors = brute_force.build_neighbor_sets(edges)
    expected = [
        (a, b, n, n / len(neighbors[a] | neighbors[b]))
        for a, b in combinations(sorted(neighbors), 2)
        if (n := len(neighbors[a] & neighbors[b])) >= min_common
        and n / len(neighbors[a] | neighbors[b]) >= min_jaccard
    ]
    assert expected
    actual = similar_vertices(make_edges_df(spark, edges), min_jaccard, min_common)
    assert collect_sorted(actual) == expected


def test_similarity_prunes_candidates_sharing_only_hubs(spark):
    # Pairing the 50,000 neighbours of the same five hubs would produce over a billion rows.
    skewed_edges = spark.range(50_000).selectExpr(
        "explode(array(-1, -2, -3, -4, -5, -10 - id, -11 - id, -100000 - id, -200000 - id, "
        "-300000 - id)) AS src",
        "id AS dst",
    )
    similar_pair_edges = make_edges_df(
        spark,
        shapes.unit_weight_edges((a, 10**6 + b) for a in (-6, -7) for b in range(5)),
    )
    actual = similar_vertices(skewed_edges.union(similar_pair_edges.drop("weight")))
    hub_pairs = [(*pair, 50_000, 1.0) for pair in combinations(range(-5, 0), 2)]
    assert collect_sorted(actual) == [(-7, -6, 5, 1.0), *hub_pairs]


def test_parent_pointers_resolve_to_roots(spark):
    chains = spark.range(3_000).selectExpr(
        "id", "if(id % 1000 = 0, NULL, id - 1) AS parent"
    )
    actual = collect_as_dict(
        with_roots(Lookup.of(chains), "id", "parent").table, "root"
    )
    assert actual == {vertex: vertex // 1000 * 1000 for vertex in range(3_000)}


def test_blockwise_shortest_paths_on_high_diameter_graph(spark, monkeypatch):
    ids = shuffled(range(100, 3_100))
    ladder = shapes.unit_weight_edges(
        (ids[n], ids[n + step]) for n in range(2_998) for step in (1, 2)
    )
    edges = HUB_GRAPH | ladder | shapes.path([ids[0], 7, ids[-1]])
    sources = [99, ids[900], -1]
    monkeypatch.setattr(paths, "_PLAIN_STEPS", 2)
    monkeypatch.setattr(paths, "_SOURCES_PER_TASK", 1)
    sources_df = make_df(spark, zip(sources), "id bigint")
    with settings(spark, {TASK_EDGES.key: "2000"}):
        actual = paths.shortest_paths(make_edges_df(spark, edges), sources_df)
    assert collect_sorted(actual) == brute_force.shortest_paths(edges, sources)


def test_finds_large_and_heavily_overlapping_maximal_cliques(spark, large_joins):
    # Choosing one vertex from each of eight independent sets of three gives a maximal clique.
    multipartite = shapes.unit_weight_edges(
        (a, b) for a, b in combinations(range(200, 224), 2) if a % 8 != b % 8
    )
    edges = (
        HUB_GRAPH
        | multipartite
        | shapes.clique(range(300, 420))
        | shapes.star(99, range(300, 419))
    )
    actual = [
        members
        for members, _ in collect_sorted(maximal_cliques(make_edges_df(spark, edges)))
    ]
    assert actual == brute_force.maximal_cliques(edges)
    assert len(actual) > 3**8
