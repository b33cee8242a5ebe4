"""Coarsen a graph by matching vertices, prioritizing pairs with the highest modularity gain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from knotwork.louvain.level import Level
from knotwork.louvain.mergers import match_merge_pairs, get_merge_partners
from knotwork.operators.modularity import contract_graph
from knotwork.plans.checkpoints import checkpoint
from knotwork.sources.versions import Versions

MATCHING, GRAPH = "matching", "graph"


def coarsen_by_matching(edges: DataFrame, path: str) -> None:
    """Atomically publish the ``matching`` and ``graph`` tables, replacing any previous version.

    ``matching`` has ``(id, partner, rise, community)`` for every vertex; see
    `knotwork.louvain.mergers.get_merge_partners`. ``graph`` has each matched pair contracted into
    its smaller id, and the same total weight as ``edges``.
    """
    edges = checkpoint(edges.select("src", "dst", "weight"))
    level = Level.bottom(edges)
    matched_pairs = match_merge_pairs(level, level.graphs)
    contracted_edges = contract_graph(
        edges, matched_pairs.select("dst AS id", "src AS community")
    )
    with Versions(edges.sparkSession, path).publish() as version_dir:
        get_merge_partners(level, matched_pairs).write.parquet(
            f"{version_dir}/{MATCHING}"
        )
        contracted_edges.write.parquet(f"{version_dir}/{GRAPH}")


def read_coarsening(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the ``matching`` or ``graph`` table from the latest version under ``path``."""
    return spark.read.parquet(f"{Versions(spark, path).current_folder()}/{table_name}")
