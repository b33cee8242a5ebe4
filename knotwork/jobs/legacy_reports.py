"""Legacy-format triangle and community reports, for reproducing and comparing earlier results.

The legacy format truncates each vertex's share of the triangle total, and treats every id from 0
to the maximum as a vertex. Unused ids are written as ranges, so report size scales with the graph
rather than with its maximum id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.louvain.method import DEFAULT_TARGET, louvain
from knotwork.operators.graph import dense_vertex_ranges, weighted_edges
from knotwork.operators.triangles import triangle_counts
from knotwork.plans.joins import Lookup
from knotwork.sources import reports

TRIANGLES = "triangles"
COMMUNITIES = "communities"


def run_legacy_reports(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    target_communities: int = DEFAULT_TARGET,
    max_levels: int | None = None,
    max_sweeps: int | None = None,
) -> tuple[str, str]:
    """Write both reports from Parquet ``(src, dst)`` rows, skipping null or negative endpoints.

    Duplicate rows add edge weight for community detection. Returns the directories of the
    triangle and community reports, which replace any previous ones under ``output_path``.
    """
    raw_edges = spark.read.schema("src bigint, dst bigint").parquet(input_path)
    edge_lookup = Lookup.of(weighted_edges(raw_edges.where("src >= 0 AND dst >= 0")))
    edges = edge_lookup.table
    counts = triangle_counts(edges.where("src <> dst"))
    communities = louvain(
        edge_lookup, target_communities, max_levels=max_levels, max_sweeps=max_sweeps
    )
    unused_ranges = dense_vertex_ranges(edges).where("degree = 0")
    summary = edges.agg(
        F.expr("coalesce(cast(max(dst) AS decimal(19)) + 1, 0) AS n_vertices"),
        F.expr("coalesce(sum(weight), 0) AS n_edges"),
    )
    return (
        reports.write_triangle_report(
            counts, f"{output_path}/{TRIANGLES}", floor_total=True
        ),
        reports.write_community_report(
            summary, communities, f"{output_path}/{COMMUNITIES}", isolated=unused_ranges
        ),
    )


def read_legacy_reports(spark: SparkSession, path: str) -> DataFrame:
    """Parse both reports into ``(first_id, last_id, triangles, community, floor_total, n_edges)``.

    Returns one row per used id, and one row with a null community per range of unused ids.
    """
    triangle_lines = reports.read_report(spark, f"{path}/{TRIANGLES}")
    community_lines = reports.read_report_paginated(spark, f"{path}/{COMMUNITIES}")
    counts = reports.parse_report_rows(
        triangle_lines, reports.TRIANGLE_VERTEX_LINE, "id", "triangles"
    )
    unused_ranges = reports.parse_report_rows(
        community_lines, reports.ISOLATED_RUN_LINE, "first_id", "last_id"
    )
    return (
        reports.read_community_report(spark, f"{path}/{COMMUNITIES}")
        .join(counts, "id", "left")
        .selectExpr("id AS first_id", "id AS last_id", "triangles", "community")
        .unionByName(unused_ranges, allowMissingColumns=True)
        .fillna({"triangles": 0})
        .withColumns(
            {
                "floor_total": reports.parse_header_number(
                    triangle_lines, reports.TRIANGLE_TOTAL_LINE
                ),
                "n_edges": reports.parse_header_number(
                    community_lines, reports.EDGE_COUNT_LINE
                ),
            }
        )
    )
