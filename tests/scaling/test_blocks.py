"""Tests that large Louvain levels with block-packed edges match the row-based results exactly."""

from knotwork.louvain.level import Level
from knotwork.louvain.method import StoppingCriteria, build_next_level
from knotwork.plans.adjacency import Adjacency
from knotwork.plans.joins import Lookup
from tests.support import shapes
from tests.support.frames import make_edges_df, collect_sorted

HUB_GRAPH = shapes.planted_partition(3, 10, inside=0.6, between=0.05) | shapes.star(
    99, range(30)
)

# Min and max int64 ids, a vertex with only a self-loop, a self-loop on the hub and a reversed edge.
EDGE_CASE_EDGES = {
    (-(2**63), 3): 4,
    (3, 2**63 - 1): 1,
    (-7, -7): 2,
    (99, 99): 3,
    (40, 12): 1,
}


def snapshot_level(level):
    edges = level.edges.table.select(
        "src", "dst", "weight", "src_degree", "dst_degree", "volume"
    )
    return collect_sorted(edges), collect_sorted(level.members()), level.graphs.facts


def test_builds_next_level_without_edge_joins(spark, request, monkeypatch):
    def snapshot_two_levels():
        bottom = Level.bottom(make_edges_df(spark, HUB_GRAPH | EDGE_CASE_EDGES))
        return snapshot_level(bottom), snapshot_level(build_next_level(bottom))

    expected = snapshot_two_levels()
    request.getfixturevalue("in_blocks")
    monkeypatch.delattr(Lookup, "join_ends")
    monkeypatch.delattr(Adjacency, "gather")
    assert snapshot_two_levels() == expected


def test_blocks_are_unpersisted_after_use(spark, in_blocks):
    def get_cached_rdd_ids():
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    cached_before = get_cached_rdd_ids()
    build_next_level(
        Level.bottom(make_edges_df(spark, shapes.star(0, range(1, 6)))),
        StoppingCriteria(max_sweeps=1),
    )
    assert get_cached_rdd_ids() <= cached_before
