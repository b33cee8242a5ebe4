"""Tests that scoring vertices for local moving avoids shuffling one row per edge."""

from knotwork.louvain.method import run_local_moving
from tests.support import shapes
from tests.support.frames import make_assignment_df, make_edges_df, collect_as_dict


def test_corrects_misassigned_vertex_with_batched_messages(spark, parcels_only):
    edges = make_edges_df(spark, shapes.clique(range(4)) | shapes.clique(range(4, 8)))
    expected = {vertex: vertex // 4 for vertex in range(8)}
    actual = run_local_moving(edges, make_assignment_df(spark, expected | {0: 1}))
    assert collect_as_dict(actual, "community") == expected
