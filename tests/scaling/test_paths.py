"""Tests that multi-source BFS shares frontier rows and searches long chains on a pruned graph."""

from unittest.mock import Mock

from knotwork.operators import paths
from tests.support import brute_force, shapes
from tests.support.frames import make_edges_df, make_df, collect_sorted


def test_sources_share_frontier_rows(spark, monkeypatch):
    monkeypatch.setattr(paths, "_next_layer", spy := Mock(wraps=paths._next_layer))
    edges = shapes.star(-1, range(200)) | shapes.star(-2, range(200))
    sources = range(70)
    actual = paths.shortest_paths(
        make_edges_df(spark, edges), make_df(spark, zip(sources), "id bigint")
    )
    assert collect_sorted(actual) == brute_force.shortest_paths(edges, sources)
    assert max(call.args[1].count() for call in spy.call_args_list) == 2 * 200


def test_long_range_search_prunes_vertices_visited_by_all_sources(spark, monkeypatch):
    monkeypatch.setattr(paths, "_PLAIN_STEPS", 3)
    monkeypatch.setattr(paths, "_far_hops", spy := Mock(wraps=paths._far_hops))
    edges = shapes.clique(range(20)) | shapes.path(range(19, 30))
    sources = [0, 19]
    actual = paths.shortest_paths(
        make_edges_df(spark, edges), make_df(spark, zip(sources), "id bigint")
    )
    assert collect_sorted(actual) == brute_force.shortest_paths(edges, sources)
    assert spy.call_args.args[0].n_edges == 8


def test_handles_search_ending_at_bfs_step_limit(spark, monkeypatch):
    monkeypatch.setattr(paths, "_PLAIN_STEPS", 2)
    edges = shapes.path(range(3))
    actual = paths.shortest_paths(make_edges_df(spark, edges), spark.range(1))
    assert collect_sorted(actual) == brute_force.shortest_paths(edges, [0])
