"""Label propagation: a cheap baseline for community detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.operators.assignments import singleton_communities
from knotwork.operators.stored_graph import Graph, StoredGraph
from knotwork.plans.checkpoints import checkpoint


def label_propagation(edges: Graph, n_steps: int = 10) -> DataFrame:
    """Return ``(id, community)`` after ``n_steps`` synchronous iterations (Raghavan et al. 2007).

    Each vertex adopts the most frequent label among itself and its neighbours. Ties resolve to
    the largest label, which makes the result deterministic.
    """
    graph = StoredGraph.of(edges)
    labels = singleton_communities(graph.degrees.table)
    with graph.adjacency() as adjacency:
        for _ in range(n_steps):
            labels = checkpoint(adjacency.reduce(labels, _select_most_frequent_label))
    return labels


def _select_most_frequent_label(gathered: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        gathered.groupBy("id", *keys, "community")
        .agg(F.expr("count(1) AS votes"))
        .groupBy("id", *keys)
        .agg(F.expr("max(struct(votes, community)).community AS community"))
    )
