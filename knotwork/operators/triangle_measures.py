"""Triangle metrics based on edge direction, weight, age or change over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knotwork.functions.pairs import explode_both_directions, canonical_pair
from knotwork.operators.stored_graph import StoredGraph
from knotwork.operators.triangles import triangles_with_values


def directed_triangle_kinds(raw: DataFrame) -> DataFrame:
    """Return ``(id, n_mutual, n_cyclic, n_transitive)`` for every vertex in a triangle.

    A triangle is mutual if any of its edges occurs in both directions. Otherwise each edge has
    one source, and the triangle is cyclic if all three sources differ and transitive if not.
    """
    edges = (
        raw.where("src <> dst")
        .select(*canonical_pair(), F.col("src").alias("source"))
        .groupBy("src", "dst")
        .agg(F.expr("if(min(source) = max(source), min(source), NULL) AS only_source"))
    )
    return (
        triangles_with_values(edges, "only_source")
        .selectExpr(
            "explode(array(a, b, c)) AS id",
            "ab IS NULL OR ac IS NULL OR bc IS NULL AS mutual",
            "ab <> ac AND ab <> bc AND ac <> bc AS ring",
        )
        .groupBy("id")
        .agg(
            F.expr("count_if(mutual) AS n_mutual"),
            F.expr("count_if(NOT mutual AND ring) AS n_cyclic"),
            F.expr("count_if(NOT mutual AND NOT ring) AS n_transitive"),
        )
    )


def weighted_clustering(edges: DataFrame) -> DataFrame:
    """Compute each vertex's weighted clustering coefficient (Barrat et al. 2004).

    Returns ``(id, n_neighbors, strength, triangles, clustering)``. Each triangle contributes the
    weights of its two edges incident to the vertex. Self-loops are excluded.
    """
    graph = StoredGraph.of(edges.where("src <> dst").select("src", "dst", "weight"))
    triangle_weights = triangles_with_values(graph, "weight").selectExpr(
        "stack(3, a, ab + ac, b, ab + bc, c, ac + bc) AS (id, closed_weight)"
    )
    coefficient_sql = "closed_weight / strength / (n_neighbors - 1)"
    return (
        graph.edges.select(explode_both_directions(), "weight")
        .unionByName(triangle_weights, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.count("weight").alias("n_neighbors"),
            F.sum("weight").alias("strength"),
            F.count("closed_weight").alias("triangles"),
            F.sum("closed_weight").alias("closed_weight"),
        )
        .withColumn(
            "clustering", F.expr(f"if(triangles > 0, least({coefficient_sql}, 1D), 0D)")
        )
        .drop("closed_weight")
    )


def triangle_growth(raw: DataFrame, time_column: str) -> DataFrame:
    """Return new and cumulative edge and triangle counts for each month with a new edge.

    An edge is dated by its earliest non-null timestamp, and a triangle by its latest edge. The
    unpartitioned window processes only one row per calendar month.
    """
    graph = StoredGraph.of(
        raw.where(f"src <> dst AND {time_column} IS NOT NULL")
        .groupBy(*canonical_pair())
        .agg(F.expr(f"trunc(date(min({time_column})), 'month') AS born"))
    )
    triangles = triangles_with_values(graph, "born")
    creation_events = graph.edges.selectExpr(
        "born AS month_start", "true AS is_edge"
    ).unionByName(
        triangles.selectExpr("greatest(ab, ac, bc) AS month_start", "false AS is_edge")
    )
    cumulative_window = Window.orderBy("month_start")
    return (
        creation_events.groupBy("month_start")
        .agg(
            F.expr("count_if(is_edge) AS new_edges"),
            F.expr("count_if(NOT is_edge) AS new_triangles"),
        )
        .withColumn("total_edges", F.sum("new_edges").over(cumulative_window))
        .withColumn("total_triangles", F.sum("new_triangles").over(cumulative_window))
    )
