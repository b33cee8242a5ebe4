"""A long out-neighbor list is shuffled once per block, not once per edge."""

from unittest.mock import Mock

from knotwork.operators import triangles
from knotwork.plans import limits
from tests.support import brute_force, shapes
from tests.support.frames import make_edges_df


def test_long_adjacency_lists_are_joined_per_block(spark, large_joins, monkeypatch):
    tails_per_block = triangles._tails_per_block
    monkeypatch.setattr(limits, "MAX_PARTITION_ROWS", 250)
    monkeypatch.setattr(
        triangles, "_tails_per_block", spy := Mock(wraps=tails_per_block)
    )
    edges = shapes.planted_partition(2, 50, inside=0.8, between=0.3)
    edges_df = make_edges_df(spark, edges).selectExpr(
        "src", "dst", "src * 1000 + dst AS name"
    )
    actual = triangles.triangles_with_values(edges_df, "name").collect()

    n_triangles = sum(brute_force.triangle_counts(edges).values()) // 3
    assert len(actual) == len({frozenset(row[:3]) for row in actual}) == n_triangles
    for a, b, c, *names in actual:
        assert names == [
            min(edge) * 1000 + max(edge) for edge in ((a, b), (a, c), (b, c))
        ]
    assert tails_per_block(*spy.call_args.args).count() < len(edges) / 5
