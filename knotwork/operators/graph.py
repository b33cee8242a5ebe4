"""Build undirected graphs from raw edge lists and run basic graph queries.

An edge list can be interpreted in three ways, which give different degrees and modularity:

==========  ==========================  =========
Graph type  Duplicate or reversed pair  Self-loop
==========  ==========================  =========
canonical   one edge of weight 1        dropped
simple      one edge of weight 1        kept
multigraph  weights are summed          kept
==========  ==========================  =========

A self-loop of weight ``w`` adds ``2 * w`` to its vertex's degree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.functions.pairs import (
    ENDPOINTS_NOT_NULL,
    explode_both_directions,
    canonical_pair,
)
from knotwork.plans.joins import Lookup
from knotwork.plans.ordering import with_previous


def simple_edges(raw: DataFrame) -> DataFrame:
    """Deduplicate rows into undirected edges of weight 1, keeping self-loops."""
    pairs = raw.where(ENDPOINTS_NOT_NULL).select(*canonical_pair()).distinct()
    return pairs.selectExpr("src", "dst", "1L AS weight")


def canonical_edges(raw: DataFrame) -> DataFrame:
    """Deduplicate rows into undirected edges of weight 1, dropping self-loops."""
    return simple_edges(raw.where("src <> dst"))


def weighted_edges(
    raw: DataFrame, weight: str | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Build multigraph edges by summing ``weight`` (1 per row by default) per unordered pair.

    If ``by`` is given, each group of those columns is treated as a separate graph.
    """
    total = F.count("*") if weight is None else F.sum(weight)
    return (
        raw.where(ENDPOINTS_NOT_NULL)
        .groupBy(*by, *canonical_pair())
        .agg(total.alias("weight"))
    )


def vertices(edges: DataFrame) -> DataFrame:
    """Return the distinct vertex ids, ignoring rows with a null endpoint. Accepts raw rows."""
    return (
        edges.where(ENDPOINTS_NOT_NULL)
        .selectExpr("explode(array(src, dst)) AS id")
        .distinct()
    )


def degrees(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(id, degree, n_neighbors, loop_degree)`` for each vertex.

    ``n_neighbors`` excludes the vertex itself. ``loop_degree`` is the contribution of its
    self-loop to ``degree``.
    """
    return (
        edges.select(*by, explode_both_directions(), "weight")
        .groupBy(*by, "id")
        .agg(
            F.expr("sum(weight) AS degree"),
            F.expr("count_if(id <> neighbor) AS n_neighbors"),
            F.expr("sum(if(id = neighbor, weight, 0)) AS loop_degree"),
        )
    )


def neighbor_counts(edges: DataFrame) -> DataFrame:
    """Return the unweighted ``(id, degree)``, which is the neighbour count in a canonical graph."""
    endpoints = edges.selectExpr("explode(array(src, dst)) AS id")
    return endpoints.groupBy("id").agg(F.count("*").alias("degree"))


def degrees_with_isolated(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """Return ``(id, degree, n_neighbors, in_graph)``, including isolated vertices from ``ids``.

    ``ids`` must be distinct.
    """
    return (
        degrees(edges)
        .join(ids.select("id"), "id", "full")
        .selectExpr(
            "id",
            "coalesce(degree, 0) AS degree",
            "coalesce(n_neighbors, 0) AS n_neighbors",
            "degree IS NOT NULL AS in_graph",
        )
    )


def neighbors(edges: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Return ``(id, neighbor, weight)`` for all vertices, or only for those in ``ids``.

    A self-loop appears with twice its weight, so a vertex's weights sum to its degree. Duplicate
    pairs in ``edges`` are summed after filtering, so only rows for the requested ids are shuffled.
    """
    adjacency = edges.select(explode_both_directions(), "weight")
    if ids is not None:
        adjacency = Lookup.of(ids.select("id").distinct()).join(adjacency, "id", "semi")
    return adjacency.groupBy("id", "neighbor").agg(F.sum("weight").alias("weight"))


def edge_weights(edges: DataFrame, pairs: DataFrame, default: float = 0) -> DataFrame:
    """Add ``has_edge`` and ``weight`` to every row of ``pairs``, regardless of endpoint order."""
    join_keys = pairs.where(ENDPOINTS_NOT_NULL).select(*canonical_pair()).distinct()
    matched_edges = edges.select("src", "dst", "weight").join(
        join_keys, ["src", "dst"], "semi"
    )
    return with_edge_weights(Lookup.of(matched_edges), pairs, default)


def with_edge_weights(
    matched_edges: Lookup, pairs: DataFrame, default: float = 0
) -> DataFrame:
    """Add the same columns as `edge_weights`, using edges already filtered to ``pairs``."""
    keyed_pairs = pairs.selectExpr(
        "*",
        f"if({ENDPOINTS_NOT_NULL}, least(src, dst), NULL) AS _low",
        "greatest(src, dst) AS _high",
    )
    return (
        matched_edges.select("src AS _low", "dst AS _high", "weight")
        .join(keyed_pairs, ["_low", "_high"], "left")
        .select(
            *pairs.columns,
            F.isnotnull("weight").alias("has_edge"),
            F.coalesce("weight", F.lit(default)).alias("weight"),
        )
    )


def edges_within(edges: DataFrame, groups: DataFrame, column: str) -> DataFrame:
    """Return edges whose endpoints share a non-null ``column`` in ``groups``, adding that value."""
    group_lookup = Lookup.of(groups.select("id", column).dropna())
    return (
        group_lookup.join_ends(edges)
        .where(f"src_{column} = dst_{column}")
        .selectExpr(f"src_{column} AS {column}", *edges.columns)
    )


def edges_touching(edges: DataFrame, ids: DataFrame | Lookup) -> DataFrame:
    """Return edges with at least one endpoint in ``ids``, which must be distinct."""
    flagged_edges = (
        Lookup.of(ids).select("id", "true AS touched").join_ends(edges, "left")
    )
    return flagged_edges.where("src_touched OR dst_touched").select(*edges.columns)


def total_weight(edges: DataFrame) -> DataFrame:
    """Return one row with the total edge weight, which is half the sum of all degrees."""
    return edges.agg(F.expr("coalesce(sum(weight), 0) AS total_weight"))


def graph_summary(edges: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Return one row ``(n_vertices, n_edges)``, including any isolated vertices in ``ids``."""
    endpoints = edges.selectExpr(
        "inline(array(struct(src AS id, 1 AS n), struct(dst AS id, 0 AS n)))"
    )
    if ids is not None:
        endpoints = endpoints.unionByName(ids.selectExpr("id", "0 AS n"))
    return (
        endpoints.groupBy("id")
        .agg(F.sum("n").alias("n"))
        .agg(F.expr("count(1) AS n_vertices"), F.expr("coalesce(sum(n), 0) AS n_edges"))
    )


def dense_vertices(edges: DataFrame) -> DataFrame:
    """Return every id from 0 to the maximum vertex id, ignoring rows with a null endpoint.

    Accepts raw rows. For sparse ids, prefer `dense_vertex_ranges`.
    """
    pairs = edges.where(ENDPOINTS_NOT_NULL).select(*canonical_pair())
    min_id, max_id = pairs.agg(F.min("src"), F.max("dst")).first()
    if min_id is not None and min_id < 0:
        raise ValueError(
            f"A dense vertex set starts at 0, but the graph has the id {min_id}."
        )
    return edges.sparkSession.range(0 if max_id is None else max_id + 1)


def dense_vertex_ranges(raw: DataFrame) -> DataFrame:
    """Return ``(first_id, last_id, degree)`` ranges covering 0 to the maximum vertex id.

    Each used id gets its own range with its multigraph degree. Consecutive unused ids collapse
    into one range of degree 0, so the output scales with the graph size rather than the maximum
    id. Rows with a negative endpoint are excluded.
    """
    vertex_degrees = neighbor_counts(raw.where("src >= 0 AND dst >= 0"))
    gap_sql = (
        "struct(coalesce(previous + 1, 0) AS first_id, id - 1 AS last_id, 0L AS degree)"
    )
    vertex_sql = "struct(id AS first_id, id AS last_id, degree)"
    return (
        with_previous(vertex_degrees, "id")
        .selectExpr(f"inline(array({gap_sql}, {vertex_sql}))")
        .where("first_id <= last_id")
    )
