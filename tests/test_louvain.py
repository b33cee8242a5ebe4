"""Tests for Louvain on graphs with known communities, and for its quality safeguards."""

import random

import pytest

from knotwork.jobs.hierarchy import build_hierarchy
from knotwork.louvain import (
    exact_communities,
    run_local_moving,
    louvain,
    detect_refined_communities,
    sweeps,
)
from knotwork.louvain.level import Level
from knotwork.louvain.mergers import merge_safely
from knotwork.louvain.method import StoppingCriteria, build_next_level
from knotwork.louvain.refinement import contract_connected, uncoarsen
from knotwork.plans.joins import Lookup
from tests.support import brute_force, checks, shapes
from tests.support.frames import (
    make_assignment_df,
    make_edges_df,
    make_df,
    collect_as_dict,
    collect_sorted,
)

# Planted communities plus a hub adjacent to every vertex.
HUB_GRAPH = shapes.planted_partition(18, 25, inside=0.3, between=0.004)
HUB_GRAPH |= dict.fromkeys(shapes.star(999, range(450)), 2)


def collect_labels(result):
    return collect_as_dict(result, "community")


def run_safe_merge(spark, edges):
    level = Level.bottom(make_edges_df(spark, edges))
    return collect_labels(level.assigned(merge_safely(level, level.graphs)).table)


def lookup(spark, labels):
    return Lookup.of(make_assignment_df(spark, labels))


@pytest.fixture(scope="module")
def hub_labels(spark):
    return collect_labels(louvain(make_edges_df(spark, HUB_GRAPH)))


@pytest.mark.parametrize(
    ("edges", "n_communities", "score"),
    [
        ({(1, 1): 1, (2, 2): 1}, 2, 0.5),
        (shapes.star(0, range(1, 6)), 1, 0),
        (shapes.BARBELL, 2, 5 / 14),
        (shapes.ring_of_cliques(6, 4), 6, 29 / 42),
    ],
)
def test_known_partitions(spark, edges, n_communities, score):
    rows = louvain(make_edges_df(spark, edges), target_communities=1).collect()
    assert len({row.community for row in rows}) == n_communities
    assert rows[0].modularity == pytest.approx(score)


def test_hub_does_not_collapse_planted_communities(hub_labels):
    checks.assert_louvain_quality(HUB_GRAPH, hub_labels, target=5)


def test_result_is_independent_of_row_order_and_join_strategy(
    spark, hub_labels, large_joins
):
    reordered = make_edges_df(spark, dict(reversed(HUB_GRAPH.items()))).repartition(3)
    assert collect_labels(louvain(reordered)) == hub_labels


def test_grouped_graphs_are_clustered_independently(spark, hub_labels):
    graphs = {
        "hub": HUB_GRAPH,
        "grid": shapes.grid(33),
        "pairs": shapes.path([1, 2, 3, 4]),
    }
    rows = [
        (name, *edge, weight)
        for name in graphs
        for edge, weight in graphs[name].items()
    ]
    edges = make_df(spark, rows, "name string, src bigint, dst bigint, weight bigint")
    actual = louvain(edges, by="name").collect()
    labels = {
        name: collect_labels(row for row in actual if row.name == name)
        for name in graphs
    }

    assert labels["hub"] == hub_labels
    assert labels["pairs"] == {1: 1, 2: 1, 3: 3, 4: 3}
    checks.assert_louvain_quality(graphs["grid"], labels["grid"], target=5)


def test_graph_filtering_matches_for_small_and_large_plans(spark, request):
    rows = [
        (size, *edge, 1) for size in (2, 3, 4) for edge in shapes.clique(range(size))
    ]
    edges = make_df(spark, rows, "size int, src bigint, dst bigint, weight bigint")

    def filter_graphs():
        level = Level.bottom(edges, by="size")
        selected = level.graphs.where("n_vertices > 2").within(
            level.graphs.where("volume < 12")
        )
        vertices = selected.among(level.vertices.table).select("graph", "id", "volume")
        return (
            collect_sorted(vertices),
            selected.total("volume"),
            bool(selected.where("volume > 6")),
        )

    small_plan_result = filter_graphs()
    request.getfixturevalue("large_joins")
    assert (
        small_plan_result
        == filter_graphs()
        == ([(3, 0, 6), (3, 1, 6), (3, 2, 6)], 6, False)
    )


def test_run_without_target_continues_until_no_merge_improves_modularity(spark):
    labels = collect_labels(
        louvain(make_edges_df(spark, HUB_GRAPH), target_communities=1)
    )
    checks.assert_louvain_quality(HUB_GRAPH, labels, target=1)


def test_modularity_is_within_tolerance_on_graphs_with_many_ties(spark):
    base_graphs = [*map(shapes.hypercube, range(6, 11)), shapes.grid(30)]
    graphs = base_graphs + [
        shapes.scatter_ids(graph, keep_order)
        for graph in base_graphs
        for keep_order in (True, False)
    ]
    rows = [
        (graph_id, *edge, 1) for graph_id, graph in enumerate(graphs) for edge in graph
    ]
    edges = make_df(spark, rows, "number int, src bigint, dst bigint, weight bigint")
    actual = louvain(edges, by="number").collect()
    for graph_id, graph in enumerate(graphs):
        labels = collect_labels(row for row in actual if row.number == graph_id)
        checks.assert_louvain_quality(graph, labels, target=5)


@pytest.mark.parametrize(
    "edges", [shapes.hypercube(9), shapes.grid(30)], ids=["cube", "grid"]
)
def test_hierarchy_modularity_is_within_tolerance_using_only_merges(
    spark, tmp_path, edges
):
    rows = build_hierarchy(make_edges_df(spark, edges), str(tmp_path)).collect()
    last_level = max(row.level_no for row in rows)
    checks.assert_louvain_quality(
        edges, collect_labels(r for r in rows if r.level_no == last_level), target=1
    )


def test_community_is_contracted_into_connected_components(spark):
    edges = shapes.scatter_ids(shapes.path(range(60)), keep_order=False)
    cut_vertex = sorted(edges)[0][0]
    base_level = Level.bottom(make_edges_df(spark, edges))
    labels = {
        vertex: int(vertex == cut_vertex) for vertex in brute_force.degrees(edges)
    }
    actual = collect_labels(
        contract_connected(
            base_level, base_level.assigned(lookup(spark, labels))
        ).members()
    )
    assert actual == brute_force.components(
        [(cut_vertex, cut_vertex), *(e for e in edges if cut_vertex not in e)]
    )


def test_uncoarsening_reassigns_entire_subcommunity(spark):
    # The third clique is strongly linked to the fourth but assigned to the community of the first
    # two. Moving any one of its vertices alone does not improve modularity.
    edges = shapes.ring_of_cliques(4, 4) | shapes.unit_weight_edges(
        (n, n + 4) for n in range(12) if n % 8 < 4
    )
    del edges[0, 15]
    levels = [Level.bottom(make_edges_df(spark, edges))]
    for moves in ({v: v // 4 * 4 for v in range(16)}, {4: 0}, {8: 0}):
        levels.append(levels[-1].merged(lookup(spark, moves)))
    actual = collect_labels(uncoarsen(levels, StoppingCriteria().polishing()).table)
    assert actual == {vertex: 0 if vertex < 8 else 12 for vertex in range(16)}


def test_refined_communities_on_grid_with_heavy_self_loops(spark):
    edges = shapes.grid(14) | {(vertex, vertex): 30 for vertex in range(0, 196, 23)}
    checks.assert_locally_optimal(
        edges, collect_labels(detect_refined_communities(make_edges_df(spark, edges)))
    )


def test_path_graph_modularity_is_within_tolerance(spark):
    edges = shapes.path(range(1000))
    checks.assert_louvain_quality(
        edges, collect_labels(louvain(make_edges_df(spark, edges))), 5, margin=0.01
    )


def test_stops_early_at_target_community_count(spark):
    edges = make_edges_df(spark, shapes.path(range(600)))
    early_stop_count, converged_count = (
        len(set(collect_labels(louvain(edges, n)).values())) for n in (200, 1)
    )
    assert converged_count < 50 < early_stop_count <= 200


def test_oscillating_sweeps_fall_back_to_safe_merges(spark, monkeypatch):
    # If all vertices move simultaneously, the endpoints of each edge just swap communities.
    move_all_expr = "if(is_tempted, rival.community, community) AS community"
    monkeypatch.setattr(sweeps, "_moved", lambda _: move_all_expr)
    edges = make_edges_df(spark, {(1, 2): 9, (2, 2): 1, (3, 4): 9, (4, 4): 1})
    next_level = build_next_level(
        Level.bottom(edges, number=1), StoppingCriteria(max_sweeps=1)
    )
    assert collect_labels(next_level.assignment()) == {1: 1, 2: 1, 3: 3, 4: 3}


def test_safe_merge_stops_before_modularity_decreases(spark):
    # Merging any one leaf into the centre improves modularity, but merging all would score 0.
    edges = dict.fromkeys(shapes.star(0, range(1, 21)), 4) | {
        (n, n): 1 for n in range(1, 21)
    }
    labels = run_safe_merge(spark, edges)

    assert 1 < len(set(labels.values())) < 21
    assert brute_force.modularity(edges, labels) == max(
        brute_force.modularity(edges, {v: v * (v > n) for v in range(21)})
        for n in range(21)
    )


def test_safe_merge_handles_thousands_of_leaves_in_one_pass(spark, large_joins):
    assert run_safe_merge(spark, shapes.star(0, range(1, 5001))) == dict.fromkeys(
        range(5001), 0
    )


def test_isolated_vertices_remain_singletons(spark):
    ids = make_df(spark, [(0,), (1,), (99,)], "id bigint")
    rows = louvain(make_edges_df(spark, shapes.BARBELL), 1, vertices=ids).collect()
    assert collect_labels(rows) == {0: 0, 1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 4, 99: 99}
    assert [row.modularity for row in rows] == pytest.approx([5 / 14] * 8)


def test_respects_max_levels_and_max_sweeps(spark):
    # Uneven weights prevent ties, so the first level starts from singleton communities.
    edges = make_edges_df(spark, {(n, n + 1): 10 + n % 7 for n in range(299)})
    first_level = collect_labels(build_next_level(Level.bottom(edges)).assignment())
    assert collect_labels(louvain(edges, max_levels=1)) == first_level
    # After one sweep from singletons, a community contains at most a vertex and its neighbours.
    first_sweep = collect_labels(louvain(edges, max_levels=1, max_sweeps=1))
    assert first_sweep != first_level and all(
        vertex - label <= 2 for vertex, label in first_sweep.items()
    )
    with pytest.raises(ValueError, match="at least 1"):
        louvain(edges, max_sweeps=0)


def test_local_moving_preserves_optimal_assignment(spark):
    initial_labels = {1: 70, 2: 70, 3: 70, 4: 80, 5: 80, 6: 80}
    actual = run_local_moving(
        make_edges_df(spark, shapes.BARBELL), make_assignment_df(spark, initial_labels)
    )
    assert collect_labels(actual) == initial_labels


def test_local_moving_breaks_tie_on_single_edge(spark):
    actual = run_local_moving(make_edges_df(spark, {(1, 2): 1}))
    assert len(set(collect_labels(actual).values())) == 1


@pytest.mark.parametrize(
    ("edges", "expected"), [(shapes.BARBELL, 5), (shapes.path([1, 2, 3]), 3)]
)
def test_communities_are_split_when_count_is_below_target(spark, edges, expected):
    labels = collect_labels(exact_communities(make_edges_df(spark, edges), 5))
    assert len(set(labels.values())) == expected
    checks.assert_labelled_by_min_id(labels)


def test_disconnected_components_are_packed_evenly(spark):
    disjoint_edges = shapes.unit_weight_edges((2 * n, 2 * n + 1) for n in range(900))
    rows = exact_communities(make_edges_df(spark, disjoint_edges), 5).collect()
    assert len({row.community for row in rows}) == 5
    assert rows[0].modularity == pytest.approx(0.8, abs=0.005)


def test_packing_keeps_linked_communities_together(spark):
    # 800 communities, in pairs that are linked too weakly for Louvain to merge them.
    pairs = [(2 * n, 2 * n + 1) for n in range(400)]
    edges = {(v, v): 1_000 for v in range(800)} | dict.fromkeys(pairs, 2)
    labels = collect_labels(exact_communities(make_edges_df(spark, edges), 5))
    assert len(set(labels.values())) == 5
    assert sum(labels[a] == labels[b] for a, b in pairs) > 0.9 * len(pairs)
    assert brute_force.modularity(edges, labels) > 0.799
