"""Tests that relabelling and contracting a level in blocks exactly matches row-based results."""

import pytest

from knotwork.louvain import level as levels
from knotwork.louvain.level import Level
from knotwork.plans.joins import Lookup
from tests.scaling.test_blocks import EDGE_CASE_EDGES, HUB_GRAPH, snapshot_level
from tests.support.frames import make_edges_df, make_df, collect_sorted

# Label 1000 is not a vertex id; label 99 is a vertex with no move of its own.
SKEWED_LABELS = {v: 1000 if v < 10 else 99 if v < 20 else 25 for v in range(30)} | {
    2**63 - 1: -(2**63)
}


@pytest.mark.parametrize("moves", [SKEWED_LABELS, {4: 3}], ids=["most", "one"])
def test_communities_are_merged_without_shuffling_rows(
    spark, request, monkeypatch, moves
):
    rows = [(vertex, community, vertex % 3) for vertex, community in moves.items()]
    moves_df = make_df(spark, rows, "id bigint, community bigint, home bigint")

    def merge_and_snapshot():
        level = Level.bottom(make_edges_df(spark, HUB_GRAPH | EDGE_CASE_EDGES)).merged(
            Lookup.of(moves_df)
        )
        return (
            snapshot_level(level),
            collect_sorted(level.vertices.table),
            level.edges.size,
        )

    expected = merge_and_snapshot()
    request.getfixturevalue("in_blocks")
    monkeypatch.delattr(levels, "with_community_totals")
    monkeypatch.delattr(levels, "_contracted")
    assert merge_and_snapshot() == expected
