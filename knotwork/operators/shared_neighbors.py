"""Structural clustering (SCAN) by shared neighbours, leaving bridges and outliers unassigned."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.functions.arithmetic import safe_product
from knotwork.functions.pairs import explode_both_directions
from knotwork.operators.assignments import join_communities, label_by_smallest_member
from knotwork.operators.components import component_labels
from knotwork.operators.graph import neighbor_counts
from knotwork.operators.stored_graph import Graph, StoredGraph
from knotwork.operators.triangles import edge_support
from knotwork.plans.checkpoints import checkpoint
from knotwork.plans.joins import Lookup

_VERTEX_KIND_SQL = """
    CASE
        WHEN is_core THEN 'core'
        WHEN cluster IS NOT NULL THEN 'border'
        WHEN spans_clusters THEN 'bridge'
        ELSE 'outlier'
    END AS kind
"""


def shared_neighbor_clusters(
    edges: Graph, min_similarity: float = 0.5, min_close: int = 3
) -> DataFrame:
    """Return ``(id, kind, cluster)`` for every vertex of a canonical graph (Xu et al. 2007).

    Adjacent vertices are *similar* if the cosine similarity of their closed neighbourhoods is at
    least ``min_similarity``. A ``core`` has at least ``min_close`` similar neighbours. Each
    connected component of similar cores forms a cluster, labelled by its smallest core id. A
    ``border`` takes the smallest cluster label among its similar cores. Any other vertex is
    unassigned: a ``bridge`` if its neighbours span multiple clusters, otherwise an ``outlier``.
    """
    graph = StoredGraph.of(edges)
    similar_edges = checkpoint(
        _filter_similar_edges(graph, Fraction(min_similarity).limit_denominator(10_000))
    )
    cores = Lookup.of(
        neighbor_counts(similar_edges).where(f"degree >= {min_close}").select("id")
    )
    components = join_communities(
        cores.table, component_labels(cores.join_ends(similar_edges))
    )
    labels = Lookup.of(label_by_smallest_member(components).toDF("neighbor", "cluster"))

    candidates = similar_edges.select(explode_both_directions()).union(
        cores.table.select("id", "id")
    )
    members = Lookup.of(
        labels.join(candidates, "neighbor")
        .groupBy("id")
        .agg(F.expr("max(id = neighbor) AS is_core"), F.expr("min(cluster) AS cluster"))
    )
    bridge_flags = (
        members.select("id AS neighbor", "cluster")
        .join(graph.neighbor_rows(), "neighbor", "left")
        .groupBy("id")
        .agg(F.expr("min(cluster) < max(cluster) AS spans_clusters"))
    )
    return bridge_flags.join(members.table, "id", "left").selectExpr(
        "id", _VERTEX_KIND_SQL, "cluster"
    )


def _filter_similar_edges(graph: StoredGraph, threshold: Fraction) -> DataFrame:
    """Return edges with similarity of at least ``threshold``, compared as squared integers."""
    overlap = (F.col("triangles") + 2) * threshold.denominator
    sizes = [
        (F.col(f"{endpoint}_degree") + 1) * threshold.numerator
        for endpoint in ("src", "dst")
    ]
    edge_stats = graph.degrees.join_ends(checkpoint(edge_support(graph)))
    return edge_stats.where(
        safe_product(overlap, overlap) >= safe_product(*sizes)
    ).select("src", "dst")
