"""Louvain sweeps avoid shuffling one row per edge."""

from knotwork.louvain.level import Level
from knotwork.louvain.refinement import sweep_level
from knotwork.louvain.sweeps import SweepConfig
from tests.support import shapes
from tests.support.frames import make_edges_df, collect_sorted


def test_sweeps_with_batched_routing_match_default_plan(spark, request):
    edges = shapes.planted_partition(3, 10, inside=0.6, between=0.05) | shapes.star(
        99, range(30)
    )
    level = Level.bottom(make_edges_df(spark, edges))
    singletons = level.vertices.select("id", "degree", "id AS community")
    config = SweepConfig(min_gain=0, min_share=0, heat=1, max_sweeps=2)
    expected = collect_sorted(
        sweep_level(level, singletons, level.graphs, config).table
    )
    request.getfixturevalue("parcels_only")
    assert (
        collect_sorted(sweep_level(level, singletons, level.graphs, config).table)
        == expected
    )
    assert any(vertex != community for vertex, community, _ in expected)
