"""Connected components of the whole graph and within communities."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.functions.hashing import seeded_hash_sql
from knotwork.functions.pairs import explode_both_directions
from knotwork.operators.assignments import (
    Assignment,
    join_communities,
    join_endpoint_communities,
    compose_steps,
    with_community_totals,
)
from knotwork.operators.graph import canonical_edges
from knotwork.plans.checkpoints import checkpoint, checkpoint_counted
from knotwork.plans.joins import Lookup
from knotwork.plans.limits import TASK_EDGES
from knotwork.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(id, component, n_members)``, labelling each component with its smallest id."""
    components = with_community_totals(
        component_labels(edges), component="min(id)", n_members="count(1)"
    )
    return components.select("id", "component", "n_members")


def component_labels(edges: DataFrame) -> DataFrame:
    """Return ``(id, community)``, labelling each component with an arbitrary member's id.

    Uses randomised contraction (Bögeholz, Brand and Todor 2020). Each step rehashes the ids,
    labels every vertex with the minimum-hash id among itself and its neighbours, and merges
    vertices that share a label. The graph shrinks by a constant factor per step regardless of
    topology, so even a long chain converges quickly. Once the remaining edge count is within
    ``TASK_EDGES``, a single task finishes the labelling with union-find.
    """
    max_edges = TASK_EDGES.get(edges.sparkSession)
    steps, remaining, n_remaining = _contract(edges, _label_by_min_hash, max_edges)
    if n_remaining:
        labels = remaining.groupBy().applyInArrow(
            _label_with_union_find, "id bigint, community bigint"
        )
        steps.append(Lookup.of(labels))
    return compose_steps(steps)


def compute_locality_keys(edges: DataFrame) -> DataFrame:
    """Return ``(id, locality)``, a sort key that keeps connected vertices close together.

    The key is the array of a vertex's contraction labels, from the last step to the first, so
    any key range consists of only a few connected subgraphs.
    """
    steps, _, _ = _contract(edges, _label_connected_stars, 0)
    keys = steps.pop().select("id", "array(community) AS locality")
    for step in reversed(steps):
        joined = keys.select("id AS community", "locality").join(
            step.table, "community", "left"
        )
        locality_sql = (
            "concat(coalesce(locality, array()), array(community)) AS locality"
        )
        keys = Lookup(joined.selectExpr("id", locality_sql), step.size)
    return keys.table


def split_disconnected_communities(
    edges: DataFrame, assignment: Assignment
) -> DataFrame:
    """Split communities into connected components as ``(id, community, piece, n_pieces)``."""
    labels = Lookup.of(assignment)
    # Replace each inter-community edge with two self-loops so its endpoints stay in the graph.
    internal_edges = join_endpoint_communities(edges, labels).selectExpr("""
        inline(if(
            src_community = dst_community,
            array(struct(src, dst)),
            array(struct(src, src AS dst), struct(dst AS src, dst))
        ))
        """)
    components = connected_components(internal_edges.distinct()).selectExpr(
        "id", "component AS piece"
    )
    with_counts = with_community_totals(
        join_communities(components, labels.table), n_pieces="count_if(id = piece)"
    )
    return with_counts.select("id", "community", "piece", "n_pieces")


def _contract(
    edges: DataFrame,
    label_fn: Callable[[DataFrame, int], DataFrame],
    max_remaining: int,
) -> tuple[list[Lookup], DataFrame, int]:
    """Contract the graph until at most ``max_remaining`` edges remain.

    Returns the label mapping of each step, the remaining edges and their count.
    """
    remaining = checkpoint(edges.select("src", "dst"))
    steps: list[Lookup] = []
    while True:
        steps.append(Lookup.of(label_fn(remaining, len(steps))))
        labelled = steps[-1].join_ends(remaining)
        remaining, n_remaining = checkpoint_counted(
            canonical_edges(
                labelled.selectExpr("src_community AS src", "dst_community AS dst")
            )
        )
        if n_remaining <= max_remaining:
            return steps, remaining, n_remaining


def _label_by_min_hash(edges: DataFrame, seed: int) -> DataFrame:
    """Label each vertex with the minimum-hash id among itself and its neighbours."""
    label_sql = f"if({seeded_hash_sql(seed, 'id')} < {seeded_hash_sql(seed, 'neighbor')}, id, neighbor)"
    return (
        edges.select(explode_both_directions())
        .selectExpr("id", f"{label_sql} AS name")
        .groupBy("id")
        .agg(F.expr(f"min_by(name, {seeded_hash_sql(seed, 'name')}) AS community"))
    )


def _label_connected_stars(edges: DataFrame, seed: int) -> DataFrame:
    """Label vertices by minimum hash, ensuring that vertices with the same label are connected.

    A vertex whose id is chosen as another vertex's label is labelled with its own id.
    """
    return (
        _label_by_min_hash(edges, seed)
        .selectExpr("explode(array(id, community)) AS id", "community")
        .groupBy("id")
        .agg(F.expr("max_by(community, id = community) AS community"))
    )


def _label_with_union_find(edges: pa.Table) -> pa.Table:
    """Label connected components in memory using vectorised union-find with path compression."""
    ids, endpoints = np.unique(
        np.column_stack([edges["src"], edges["dst"]]), return_inverse=True
    )
    endpoints = endpoints.reshape(-1, 2)
    parent = np.arange(len(ids))
    while len(endpoints):
        np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    return pa.table({"id": ids, "community": ids[parent]})
