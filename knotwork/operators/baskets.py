"""Count triangles in a co-occurrence graph, where items are adjacent if they share a basket.

Item pairs in small baskets are enumerated as explicit edges. A large basket would produce a
quadratic number of pairs, so its edges stay implicit. Items that belong to exactly the same large
baskets form an equivalence class (the ``kind`` column), and two classes *overlap* if they share a
large basket. Triangles with an implicit edge are counted exactly from class-level aggregates. In
the worst case each item is its own class, and the cost matches that of counting triangles in the
explicit graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.functions.pairs import explode_both_directions
from knotwork.operators.assignments import label_by_smallest_member
from knotwork.operators.graph import weighted_edges
from knotwork.operators.similarity import common_neighbors
from knotwork.operators.stored_graph import StoredGraph
from knotwork.operators.triangles import triangle_counts, triangles
from knotwork.plans.checkpoints import checkpoint
from knotwork.plans.joins import Lookup


def basket_triangle_counts(
    df: DataFrame, basket: str, item: str, size_threshold: int = 256
) -> DataFrame:
    """Return ``(id, degree, triangles)`` for every item that shares a basket with another.

    Baskets with more than ``size_threshold`` rows are counted without enumerating their pairs. The
    threshold does not affect the result.
    """
    df = df.select(F.col(basket).alias("basket"), F.col(item).alias("id")).dropna()
    large_baskets = Lookup.of(
        df.groupBy("basket").count().where(f"count > {size_threshold}")
    )
    if large_baskets.size == 0:
        return triangle_counts(_enumerate_basket_edges(df))

    item_classes, overlaps = _kinds(
        checkpoint(large_baskets.join(df, "basket", "semi").distinct())
    )
    explicit_edges = item_classes.join_ends(
        _enumerate_basket_edges(large_baskets.join(df, "basket", "anti")), "left"
    )
    # Drop explicit edges that a large basket already implies, to avoid double counting.
    implicit_pairs = overlaps.select("kind AS src_kind", "other AS dst_kind")
    graph = StoredGraph.of(
        implicit_pairs.join(explicit_edges, ["src_kind", "dst_kind"], "anti")
    )
    return (
        triangle_counts(graph)
        .selectExpr("id", "degree", "2 * triangles AS corners")
        .unionByName(_count_implicit_triangles(graph.edges, item_classes, overlaps))
        .groupBy("id")
        .agg(F.expr("sum(degree) AS degree"), F.expr("sum(corners) div 2 AS triangles"))
        .where("degree > 0")
    )


def _enumerate_basket_edges(basket_items: DataFrame) -> DataFrame:
    """Return the distinct item pairs that share a basket. Basket sizes must be bounded."""
    return (
        basket_items.repartition("basket")
        .groupBy("basket")
        .agg(F.expr("sort_array(collect_set(id)) AS items"))
        .selectExpr("items", "posexplode(items) AS (position, src)")
        .selectExpr("src", "explode(slice(items, position + 2, size(items))) AS dst")
        .distinct()
    )


def _kinds(basket_items: DataFrame) -> tuple[Lookup, Lookup]:
    """Return item classes ``(id, kind)`` and class overlaps ``(kind, other, n_kind, n_other)``.

    ``n_kind`` and ``n_other`` are the class sizes. Every class overlaps itself, and all other
    overlaps appear in both directions.
    """
    fingerprint = "struct(bit_xor(xxhash64(1, basket)), bit_xor(xxhash64(2, basket)))"
    fingerprinted = basket_items.groupBy("id").agg(
        F.expr(f"{fingerprint} AS community")
    )
    item_classes = Lookup.of(
        label_by_smallest_member(fingerprinted).withColumnRenamed("community", "kind")
    )
    basket_classes = Lookup.of(
        item_classes.join(basket_items, "id").groupBy("basket", "kind").count()
    )
    overlaps = (
        basket_classes.select("basket", "kind AS other", "count AS n_other")
        .join(basket_classes.table, "basket")
        .selectExpr("kind", "other", "count AS n_kind", "n_other")
        .distinct()
    )
    return item_classes, Lookup.of(overlaps)


def _count_implicit_triangles(
    explicit_edges: DataFrame, item_classes: Lookup, overlaps: Lookup
) -> DataFrame:
    """Return the ``(id, degree, corners)`` contributions of implicit edges.

    ``degree`` counts implicit edges, and ``corners`` is twice the number of triangles that use one.
    """
    arcs = explicit_edges.select(explode_both_directions(["kind"]))
    class_sizes = overlaps.where("kind = other").select("kind AS id", "n_kind AS size")
    overlap_graph = StoredGraph.of(
        overlaps.where("kind < other").select("kind AS src", "other AS dst").table
    )
    # Count the explicit edges between each pair of classes, then find the classes overlapping both.
    class_edges = Lookup.of(
        weighted_edges(explicit_edges.selectExpr("src_kind AS src", "dst_kind AS dst"))
    )
    common_classes = class_edges.join(
        common_neighbors(overlap_graph, class_edges.table), ["src", "dst"]
    )

    # Both of the item's edges are implicit: count adjacent ordered pairs among all items in
    # overlapping classes, then subtract self-pairs and pairs that include the item itself.
    overlap_counts = overlaps.table.selectExpr(
        "kind",
        "n_other AS n_met",
        "n_other * (n_other + if(kind = other, 0, 2 * n_kind)) AS n_links",
    )
    class_counts = (
        overlap_counts.union(_count_kind_triangle_links(overlap_graph, class_sizes))
        .union(common_classes.selectExpr("neighbor", "0L", "2 * weight"))
        .groupBy("kind")
        .agg(F.sum("n_met").alias("n_met"), F.sum("n_links").alias("n_links"))
        .selectExpr("kind", "n_met - 1 AS degree", "n_links - 3 * n_met + 2 AS corners")
    )
    implicit_counts = (
        Lookup.of(class_counts).join(item_classes.table, "kind").drop("kind")
    )

    # One explicit edge, closed by any item that shares a large basket with each endpoint.
    closing_counts = (
        class_sizes.join_ends(common_classes, ends=["neighbor"])
        .groupBy("src", "dst")
        .agg(F.expr("2 * sum(neighbor_size) AS corners"))
        .selectExpr("stack(2, src, dst, dst, src) AS (kind, neighbor_kind)", "corners")
    )
    one_edge_counts = Lookup.of(closing_counts).join(arcs, ["kind", "neighbor_kind"])

    # A wedge of two explicit edges, closed by an implicit edge.
    neighbor_counts = checkpoint(
        arcs.groupBy("id", F.expr("neighbor_kind AS other")).count().dropna()
    )
    wedge_counts = (
        overlaps.join(neighbor_counts, "other")
        .groupBy("id", F.expr("kind AS neighbor_kind"))
        .agg(F.expr("sum(count) - 1 AS n"))
    )
    two_edge_counts = (
        Lookup.of(wedge_counts)
        .join(arcs, ["id", "neighbor_kind"])
        .selectExpr("stack(2, id, n, neighbor, 2 * n) AS (id, corners)")
    )
    explicit_counts = one_edge_counts.select("id", "corners").union(two_edge_counts)
    return implicit_counts.unionByName(explicit_counts.selectExpr("*", "0L AS degree"))


def _count_kind_triangle_links(
    overlap_graph: StoredGraph, class_sizes: Lookup
) -> DataFrame:
    """For each class in each triangle of classes, count ordered item pairs between the other two.

    Triangles are streamed from oriented adjacency lists into the caller's aggregation and are
    never materialized.
    """
    sized_triangles = class_sizes.join_ends(
        triangles(overlap_graph).toDF("a", "b", "c"), ends=["a", "b", "c"]
    )
    return sized_triangles.selectExpr(
        "stack(3, a, b_size * c_size, b, a_size * c_size, c, a_size * b_size) AS (kind, n_pairs)"
    ).selectExpr("kind", "0L AS n_met", "2 * n_pairs AS n_links")
