"""Tests that label propagation avoids shuffling one row per edge."""

from knotwork.operators.label_propagation import label_propagation
from tests.support import brute_force, shapes
from tests.support.frames import make_edges_df, collect_as_dict


def test_propagates_labels_with_batched_messages(spark, parcels_only):
    edges = shapes.ring_of_cliques(500, 5) | shapes.star(-1, range(0, 2_500, 2))
    actual = collect_as_dict(
        label_propagation(make_edges_df(spark, edges), n_steps=2), "community"
    )
    assert actual == brute_force.propagate_labels(edges, n_steps=2)
