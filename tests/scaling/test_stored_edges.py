"""Louvain does not checkpoint edges that a job has already materialized."""

from knotwork.louvain.level import Level
from knotwork.plans import joins
from knotwork.plans.joins import Lookup
from tests.scaling.test_blocks import HUB_GRAPH, snapshot_level
from tests.support.frames import make_edges_df


def test_bottom_level_reuses_materialized_edges(spark, monkeypatch):
    edge_lookup = Lookup.of(make_edges_df(spark, HUB_GRAPH))
    expected = snapshot_level(Level.bottom(edge_lookup.table))
    monkeypatch.delattr(joins, "checkpoint_counted")
    assert snapshot_level(Level.bottom(edge_lookup)) == expected
