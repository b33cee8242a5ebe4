"""Tests that multiple large graphs are stored in separate blocks and converge independently."""

from knotwork.louvain.level import Level
from knotwork.louvain.mergers import merge_safely
from knotwork.louvain.method import build_next_level
from knotwork.plans.adjacency import Adjacency
from tests.scaling.test_blocks import HUB_GRAPH
from tests.support import shapes
from tests.support.frames import make_df, collect_sorted

# Vertex ids overlap across the graphs, and the last graph has no possible moves.
GRAPHS = {"hub": HUB_GRAPH, "star": shapes.star(3, range(4, 9)), "loop": {(3, 3): 1}}


def make_named_graphs_df(spark, names):
    rows = [
        (name, *edge, weight) for name in names for edge, weight in GRAPHS[name].items()
    ]
    return make_df(spark, rows, "name string, src bigint, dst bigint, weight bigint")


def test_merge_safely_reads_edges_from_blocks(spark, in_blocks):
    level = Level.bottom(make_named_graphs_df(spark, ["star", "loop"]), "name")
    with level.holding():
        moves = collect_sorted(merge_safely(level, level.graphs).table)
    assert moves == [("star", leaf, 3) for leaf in range(4, 9)]


def test_block_assignments_match_row_assignments(spark, request, monkeypatch):
    edges = make_named_graphs_df(spark, GRAPHS)
    expected = collect_sorted(
        build_next_level(Level.bottom(edges, "name")).assignment()
    )
    request.getfixturevalue("in_blocks")
    monkeypatch.delattr(Adjacency, "gather")
    assert (
        collect_sorted(build_next_level(Level.bottom(edges, "name")).assignment())
        == expected
    )
