"""Compute per-vertex triangle count deltas from edge inserts and deletes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.functions.pairs import explode_both_directions, canonical_pair
from knotwork.operators.graph import edges_touching, vertices
from knotwork.operators.triangles import triangles_with_values
from knotwork.plans.joins import Lookup

MaterializeFn = Callable[[DataFrame], DataFrame]

_EDGE_KEY = ["src", "dst"]

# Once this fraction of edges changes, enumerating all triangles is cheaper and gives the same rows.
_MANY_CHANGES_FRACTION = 0.2


def triangle_count_changes(
    stored: DataFrame,
    changes: DataFrame | Lookup,
    materialize: MaterializeFn = lambda df: df,
) -> DataFrame:
    """Return ``(id, triangles)`` with the non-zero triangle count deltas caused by ``changes``.

    ``changes`` has one ``(src, dst, step)`` row per canonical pair, with step 1 for an insert and
    -1 for a delete. ``stored`` is the graph before the changes. If it has multiple rows per pair,
    ``materialize`` reduces them to edges; the incremental path applies it only to the relevant
    pairs. Each triangle is evaluated once, regardless of how many of its edges change.
    """
    changes = Lookup.of(changes).where("step <> 0")
    if changes.size >= _MANY_CHANGES_FRACTION * stored.count():
        triangles = triangles_with_values(
            _with_edge_deltas(materialize(stored), changes.table), "step"
        )
    else:
        triangles = changed_triangles(stored, changes, materialize)
    exists_after = "least(ab, ac, bc) >= 0"
    existed_before = "greatest(ab, ac, bc) <= 0"
    return (
        triangles.selectExpr(
            "explode(array(a, b, c)) AS id",
            f"int({exists_after}) - int({existed_before}) AS step",
        )
        .groupBy("id")
        .agg(F.sum("step").alias("triangles"))
        .where("triangles <> 0")
    )


def changed_triangles(
    stored: DataFrame, changes: Lookup, materialize: MaterializeFn
) -> DataFrame:
    """Return one ``(a, b, c, ab, ac, bc)`` row per triangle with a changed edge.

    ``ab``, ``ac`` and ``bc`` hold each edge's ``step``. For each changed edge, the neighbours of
    the endpoint with fewer rows, ``a``, are checked for an edge to ``b``. A change at a hub thus
    costs no more than any other, and the graph is scanned but not shuffled. Triangles are
    deduplicated by attributing each to its smallest changed edge.
    """
    oriented_changes = Lookup.of(_orient_by_degree(stored, changes))
    start_ids = Lookup.of(oriented_changes.table.selectExpr("a AS id").distinct())
    incident_edges = _with_edge_deltas(
        materialize(edges_touching(stored, start_ids)), changes.table
    )
    neighbors = incident_edges.select(explode_both_directions(), "step").toDF(
        "a", "c", "ac"
    )
    wedges = Lookup.of(
        oriented_changes.join(neighbors, "a", sample_by=["c"])
        .where("ac = 0 OR b < c")
        .select("*", *canonical_pair("b", "c"))
    )
    probe_keys = Lookup(wedges.table.select(_EDGE_KEY).distinct(), wedges.size)
    closing_edges = _with_edge_deltas(
        materialize(probe_keys.join(stored, _EDGE_KEY, "semi")), changes.table
    )
    return (
        Lookup(
            closing_edges.withColumnRenamed("step", "bc"), wedges.size + changes.size
        )
        .join(wedges.table, _EDGE_KEY)
        .where("bc = 0 OR a < c")
        .select("a", "b", "c", "ab", "ac", "bc")
    )


def _orient_by_degree(stored: DataFrame, changes: Lookup) -> DataFrame:
    """Orient each change as ``(a, b, ab)``, where ``a`` has no more incident rows than ``b``."""
    all_edges = stored.select(_EDGE_KEY).union(changes.table.select(_EDGE_KEY))
    row_counts = (
        Lookup(vertices(changes.table), 2 * changes.size)
        .join(all_edges.selectExpr("explode(array(src, dst)) AS id"), "id", "semi")
        .groupBy("id")
        .count()
    )
    return (
        Lookup.of(row_counts)
        .join_ends(changes.table)
        .selectExpr(
            "if(src_count <= dst_count, src, dst) AS a",
            "if(src_count <= dst_count, dst, src) AS b",
            "step AS ab",
        )
    )


def _with_edge_deltas(edges: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge edges and changes into one row per pair, with step 0 for unchanged edges."""
    combined = edges.selectExpr(*_EDGE_KEY, "0 AS step").unionByName(
        changes.select(*_EDGE_KEY, "step")
    )
    return combined.groupBy(*_EDGE_KEY).agg(F.sum("step").alias("step"))
