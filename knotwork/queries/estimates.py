"""Approximate queries for citation graphs that are too large or too dense for exact counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from knotwork.operators import estimates
from knotwork.queries.inputs import load_canonical_graph, load_editor_assignments


def approx_triangle_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact edge count and the total triangle count to within a few per cent."""
    return estimates.estimate_triangle_total(load_canonical_graph(spark, data_dir))


def approx_vertex_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the triangle count of each vertex."""
    return estimates.estimate_triangle_counts(load_canonical_graph(spark, data_dir))


def approx_clustering_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean clustering coefficient by degree."""
    return estimates.estimate_clustering_by_degree(
        load_canonical_graph(spark, data_dir)
    )


def approx_community_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of vertices within one and two hops of each community."""
    assignments = load_editor_assignments(spark, data_dir)
    return estimates.estimate_community_reach(
        load_canonical_graph(spark, data_dir), assignments
    )
