"""Tests for the three edge-list interpretations, and modularity on graphs with known results."""

import pytest

from knotwork.operators import assignments, graph, member_sets
from tests.support.frames import (
    make_edges_df,
    collect_as_dict,
    make_raw_edges_df,
    collect_sorted,
)

# Includes duplicate edges, a reversed edge, self-loops and non-contiguous ids.
MULTIGRAPH_PAIRS = [(1, 2), (2, 1), (1, 2), (2, 3), (1, 3), (3, 3), (9, 9)]

TWO_COMMUNITY_LABELS = {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 4}


def test_dense_vertices_fills_id_gaps(spark):
    edges = graph.weighted_edges(make_raw_edges_df(spark, MULTIGRAPH_PAIRS))
    ids = graph.dense_vertices(edges)
    assert collect_sorted(graph.graph_summary(edges, ids)) == [(10, 5)]
    isolated = graph.degrees_with_isolated(edges, ids).where("NOT in_graph")
    assert collect_as_dict(isolated, "degree") == dict.fromkeys([0, 4, 5, 6, 7, 8], 0)


def test_dense_vertices_accepts_unordered_raw_edges(spark):
    assert (
        graph.dense_vertices(
            make_raw_edges_df(spark, [(9, 1), (2, 3), (None, 50)])
        ).count()
        == 10
    )


def test_dense_vertices_rejects_negative_ids(spark):
    with pytest.raises(ValueError, match="-1"):
        graph.dense_vertices(make_edges_df(spark, {(-1, 2): 1}))


def test_neighbors_counts_self_loops_twice(spark):
    result_df = graph.neighbors(make_edges_df(spark, {(1, 2): 3, (2, 2): 4}))
    assert collect_sorted(result_df) == [(1, 2, 3), (2, 1, 3), (2, 2, 8)]


def test_missing_edge_gets_the_default_weight(spark):
    pairs = make_raw_edges_df(spark, [(2, 1), (1, 3)])
    result_df = graph.edge_weights(make_edges_df(spark, {(1, 2): 3}), pairs, default=1)
    assert collect_sorted(result_df) == [(1, 3, False, 1), (2, 1, True, 3)]


def test_large_community_is_paginated_into_bounded_rows(spark, large_joins):
    assignment = spark.range(1003).selectExpr(
        "id", "if(id < 1000, 0L, 1L) AS community"
    )
    assert collect_sorted(member_sets.paginate_members(assignment, page_size=100)) == [
        *[
            (0, 1000, page, list(range(100 * page, 100 * page + 100)))
            for page in range(10)
        ],
        (1, 3, 0, [1000, 1001, 1002]),
    ]
    assert member_sets.build_member_bitmaps(assignment).count() == 17
