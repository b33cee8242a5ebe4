"""End-to-end jobs that build triangle and community text reports from edge-list files."""

from __future__ import annotations

import logging
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.jobs.loading import validate_edge_files
from knotwork.louvain.method import DEFAULT_TARGET, louvain
from knotwork.operators.graph import (
    canonical_edges,
    simple_edges,
    total_weight,
    weighted_edges,
)
from knotwork.operators.triangles import triangle_counts
from knotwork.plans.checkpoints import checkpoint_counted
from knotwork.plans.joins import Lookup
from knotwork.sources.edge_files import read_edge_list
from knotwork.sources.reports import write_community_report, write_triangle_report
from knotwork.sources.versions import Versions

logger = logging.getLogger(__name__)

GRAPH_BUILDERS = {"simple": simple_edges, "multigraph": weighted_edges}

REJECTED_FILES_DIR = "refused"


def run_triangle_report(
    spark: SparkSession, input_path: str, output_path: str, floor_total: bool = False
) -> str:
    """Count triangles in edge-list files, skipping malformed lines, and write the report.

    ``floor_total`` reports the legacy truncated total; see `write_triangle_report`.
    Returns the report directory, which replaces any previous one under ``output_path``.
    """
    raw_edges = read_edge_list(spark, input_path, on_malformed="drop")
    return write_triangle_report(
        triangle_counts(canonical_edges(raw_edges)), output_path, floor_total
    )


def run_community_report(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    target_communities: int = DEFAULT_TARGET,
    reading: Literal["simple", "multigraph"] = "simple",
) -> str:
    """Run Louvain community detection on edge-list files and write the report.

    Any file with a malformed line is rejected and listed under ``<output_path>/refused``. The
    edge count is the number of distinct pairs for ``"simple"``, or of edge lines otherwise.
    Returns the report directory, which replaces any previous one under ``output_path``.
    """
    if reading not in GRAPH_BUILDERS:
        raise ValueError(
            f"reading must be one of {sorted(GRAPH_BUILDERS)}, not {reading!r}."
        )
    raw_edges, file_stats = validate_edge_files(spark, input_path)
    _report_rejected_files(file_stats, f"{output_path}/{REJECTED_FILES_DIR}")

    edges = Lookup.of(GRAPH_BUILDERS[reading](raw_edges))
    assignment, n_vertices = checkpoint_counted(
        louvain(edges, target_communities).select("id", "community")
    )
    summary = total_weight(edges.table).selectExpr(
        f"{n_vertices}L AS n_vertices", "total_weight AS n_edges"
    )
    return write_community_report(summary, assignment, output_path)


def _report_rejected_files(file_stats: DataFrame, path: str) -> None:
    error_message = F.format_string(
        "%s: line %d is malformed", "file_name", "first_malformed"
    )
    rejected = file_stats.where("n_malformed > 0").select(error_message)
    with Versions(file_stats.sparkSession, path).publish() as version_dir:
        rejected.write.text(version_dir)
    if n_rejected := rejected.count():
        logger.warning(
            "Refused %d file(s), which are named in %s", n_rejected, version_dir
        )
