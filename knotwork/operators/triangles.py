"""Exact triangle enumeration and counting on canonical edges.

Edges are oriented from the lower-degree to the higher-degree endpoint, which keeps every out-list
small enough to store as an array. Each triangle is found exactly once, by intersecting the
out-lists of its two lowest-ranked vertices. Open wedges are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.operators.dense_cores import (
    MIN_SAVED_ENTRIES,
    core_triangle_counts,
    find_dense_core,
)
from knotwork.operators.stored_graph import Graph, StoredGraph
from knotwork.plans.checkpoints import checkpoint_with_metrics
from knotwork.plans.joins import Lookup
from knotwork.plans.limits import ELEMENTS_PER_ROW, MAX_PARTITION_ROWS, partitions_for

# The vertices that close a triangle on a row of `_join_out_lists`.
_APEXES_SQL = "array_intersect(b_out, a_out)"

# If the average edge is in an out-list longer than this, many edges of a list share a block.
_LONG_LIST_THRESHOLD = 16


def build_out_lists(graph: StoredGraph, value: str | None = None) -> Lookup:
    """Return ``(id, out)``: each vertex's higher-ranked neighbours, in ascending rank order.

    Vertices with no such neighbours are omitted. If ``value`` is given, ``out_values`` holds that
    column for the same edges in the same order.
    """
    return _build_out_lists_with_cost(graph, value)[0]


def triangles(edges: Graph) -> DataFrame:
    """Return one row per triangle, with ``id_a < id_b < id_c``."""
    graph = StoredGraph.of(edges)
    return (
        _join_out_lists(graph, build_out_lists(graph))
        .selectExpr("a", "b", f"explode({_APEXES_SQL}) AS c")
        .selectExpr(
            "least(a, b, c) AS id_a",
            "greatest(least(a, b), least(greatest(a, b), c)) AS id_b",
            "greatest(a, b, c) AS id_c",
        )
    )


def apex_lists(edges: Graph) -> DataFrame:
    """Return ``(a, b, apexes)``, listing each triangle once under its two lowest-ranked vertices."""
    graph = StoredGraph.of(edges)
    return _join_out_lists(graph, build_out_lists(graph)).selectExpr(
        "a", "b", f"{_APEXES_SQL} AS apexes"
    )


def triangles_with_values(edges: Graph, value: str) -> DataFrame:
    """Return one row per triangle ``(a, b, c)``, with its edges' ``value`` as ``(ab, ac, bc)``.

    The values are stored in the out-lists to avoid joining the triangles back to the edges.
    """
    graph = StoredGraph.of(edges)
    return (
        _join_out_lists(graph, build_out_lists(graph, value))
        .selectExpr("*", f"explode({_APEXES_SQL}) AS c")
        .selectExpr(
            "a",
            "b",
            "c",
            "element_at(a_out_values, 1) AS ab",
            "element_at(a_out_values, int(array_position(a_out, c))) AS ac",
            "element_at(b_out_values, int(array_position(b_out, c))) AS bc",
        )
    )


def triangle_counts(edges: Graph) -> DataFrame:
    """Return ``(id, degree, triangles)`` for every vertex, including those in no triangle.

    If the graph has a dense core, the triangles inside it are counted using bitsets.
    """
    graph = StoredGraph.of(edges)
    out_lists, n_entries = _build_out_lists_with_cost(graph)
    core = (
        find_dense_core(graph, out_lists)
        if n_entries > MIN_SAVED_ENTRIES * graph.n_edges
        else None
    )
    # Both endpoints of an edge belong to every triangle found on it; each apex belongs to one.
    partial_counts = (
        _join_out_lists(graph, out_lists, skipped=core)
        .selectExpr("a", "b", f"{_APEXES_SQL} AS apexes")
        .selectExpr(
            "posexplode(concat(array(a, b), apexes)) AS (place, id)",
            "size(apexes) AS n",
        )
        .selectExpr("id", "if(place < 2, n, 1L) AS triangles")
    )
    if core is not None:
        partial_counts = partial_counts.union(core_triangle_counts(graph, core))
    return (
        partial_counts.unionByName(graph.degrees.table, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.expr("max(degree) AS degree"),
            F.expr("coalesce(sum(triangles), 0) AS triangles"),
        )
    )


def with_clustering(counts: DataFrame) -> DataFrame:
    """Add ``clustering``: the local clustering coefficient, or 0 if the degree is below 2."""
    coefficient_sql = (
        "if(degree > 1, 2D * triangles / (double(degree) * (degree - 1)), 0D)"
    )
    return counts.withColumn("clustering", F.expr(coefficient_sql))


def triangle_totals(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate vertex counts to ``(n_triangles, floor_total, n_wedges, transitivity)`` per graph.

    ``floor_total`` floor-divides each vertex's count by 3 before summing. It undercounts, and
    exists only to reconcile with legacy reports computed that way. A hub with billions of
    neighbours overflows a 64-bit wedge count; in that case only ``n_wedges`` is null.
    """
    totals = counts.groupBy(*by).agg(
        F.expr("coalesce(sum(triangles), 0) div 3 AS n_triangles"),
        F.expr("coalesce(sum(triangles div 3), 0) AS floor_total"),
        F.expr(
            "coalesce(sum(cast(degree AS decimal(19)) * (degree - 1)) / 2, 0) AS wedges"
        ),
    )
    return totals.selectExpr(
        *by,
        "n_triangles",
        "floor_total",
        "try_cast(wedges AS bigint) AS n_wedges",
        "try_divide(3D * n_triangles, wedges) AS transitivity",
    )


def edge_support(edges: Graph) -> DataFrame:
    """Return ``(src, dst, triangles)`` for every edge, including those in no triangle."""
    graph = StoredGraph.of(edges)
    return (
        triangles(graph)
        .selectExpr("stack(3, id_a, id_b, id_a, id_c, id_b, id_c) AS (src, dst)")
        .unionByName(graph.edges.select("src", "dst"))
        .groupBy("src", "dst")
        .agg(F.expr("count(1) - 1 AS triangles"))
    )


def edge_overlap(edges: Graph) -> DataFrame:
    """Return edge support with ``overlap``: the Jaccard index of the endpoints' other neighbours."""
    graph = StoredGraph.of(edges)
    return graph.degrees.join_ends(edge_support(graph)).selectExpr(
        "src",
        "dst",
        "triangles",
        "try_divide(triangles, src_degree + dst_degree - 2 - triangles) AS overlap",
    )


def _build_out_lists_with_cost(
    graph: StoredGraph, value: str | None = None
) -> tuple[Lookup, float]:
    """Return the out-lists and the estimated number of entries read by all intersections."""
    value_cols = [] if value is None else [value]
    entry = F.struct("high_degree", "high", *value_cols)
    checkpointed, metrics = checkpoint_with_metrics(
        graph.oriented("greatest(src_degree, dst_degree) AS high_degree", *value_cols)
        .repartition(graph.n_partitions, "low")
        .groupBy("low")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .selectExpr(
            "low AS id",
            "entries.high AS out",
            *[f"entries.{v} AS out_values" for v in value_cols],
        ),
        n_lists="count(1)",
        n_entries="coalesce(sum(pow(size(out), 2)), 0)",
    )
    size = (
        metrics["n_lists"] + graph.n_edges * (1 + len(value_cols)) // ELEMENTS_PER_ROW
    )
    return Lookup(checkpointed, size), metrics["n_entries"]


def _join_out_lists(
    graph: StoredGraph, out_lists: Lookup, skipped: Lookup | None = None
) -> DataFrame:
    """Return each oriented edge ``(a, b)`` with both out-lists as ``a_<list>`` and ``b_<list>``.

    Only a vertex ranked above ``b`` can close a triangle here, so the lists of ``a`` are sliced to
    start at ``b``, which halves the shuffle size. Ids in ``skipped`` never appear as ``a``.
    """
    names = out_lists.table.columns[1:]
    lows = (
        out_lists.table
        if skipped is None
        else skipped.join(out_lists.table, "id", "anti")
    )
    highs = out_lists.select("id AS b", *[f"{name} AS b_{name}" for name in names])
    if out_lists.is_small or not _should_use_blocks(graph, out_lists):
        return highs.join(_explode_out_lists(lows, names), "b")

    n_blocks = partitions_for(lows.sparkSession, out_lists.size)
    block_sql = f"int(pmod(xxhash64(b), {n_blocks}))"
    tails = _tails_per_block(lows, names, block_sql).repartitionById(n_blocks, "block")
    build_side = highs.table.withColumn("block", F.expr(block_sql)).repartitionById(
        n_blocks, "block"
    )
    edges = _explode_out_lists(tails, names, "block").where(f"block = {block_sql}")
    return edges.join(build_side.hint("shuffle_hash"), ["block", "b"]).drop("block")


def _explode_out_lists(lows: DataFrame, names: Sequence[str], *kept: str) -> DataFrame:
    tail_exprs = [f"slice({name}, place + 1, size(out)) AS a_{name}" for name in names]
    return lows.selectExpr(
        "id AS a",
        "posexplode(slice(out, 1, size(out) - 1)) AS (place, b)",
        *names,
        *kept,
    ).selectExpr("a", "b", *tail_exprs, *kept)


def _should_use_blocks(graph: StoredGraph, out_lists: Lookup) -> bool:
    """Return whether the out-lists are long and no vertex degree exceeds a block's row limit."""
    n_entries = out_lists.table.selectExpr("sum(pow(size(out), 2))").first()[0] or 0
    is_dense = n_entries > _LONG_LIST_THRESHOLD * graph.n_edges
    return (
        is_dense
        and graph.degrees.table.where(f"degree > {MAX_PARTITION_ROWS}").isEmpty()
    )


def _tails_per_block(lows: DataFrame, names: Sequence[str], block: str) -> DataFrame:
    """Emit each list once per ``block`` of its members ``b``, sliced from that block's first member.

    Shuffling a list once per edge instead would be quadratic in its length.
    """
    start_sql = "int(array_position(blocks, block))"
    return (
        lows.selectExpr(
            "*", f"transform(slice(out, 1, size(out) - 1), b -> {block}) AS blocks"
        )
        .selectExpr("*", "explode_outer(array_distinct(blocks)) AS block")
        .where("block IS NOT NULL")
        .selectExpr(
            "id",
            "block",
            *[f"slice({n}, {start_sql}, size(out)) AS {n}" for n in names],
        )
    )
