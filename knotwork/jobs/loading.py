"""Validate raw input, load it into tables, and record what was rejected."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.functions.pairs import ENDPOINTS_NOT_NULL
from knotwork.operators.links import rejected_links, supplied_edges
from knotwork.plans.joins import Lookup
from knotwork.sources.edge_files import summarize_edge_files, read_edge_lines
from knotwork.sources.versions import Versions


class StrictLoadResult(NamedTuple):
    """The loaded raw edges and the load status of each file."""

    edges: DataFrame
    files: DataFrame


class LenientLoadResult(NamedTuple):
    """The loaded edges and the quarantined invalid records."""

    edges: DataFrame
    quarantine: DataFrame


def validate_edge_files(
    spark: SparkSession, input_path: str
) -> tuple[DataFrame, DataFrame]:
    """Return ``(file_name, src, dst)`` from fully valid files, and a validation summary per file."""
    lines = read_edge_lines(spark, input_path)
    file_stats = Lookup.of(summarize_edge_files(lines))
    valid_files = file_stats.where("n_malformed = 0").select("file_path")
    # With plain columns, predicate pushdown would make Spark parse each line again in the filter.
    parsed = lines.selectExpr(
        "file_path", "file_name", "inline(array(struct(src, dst)))"
    )
    valid_edges = valid_files.join(
        parsed.where(ENDPOINTS_NOT_NULL), "file_path", "semi"
    )
    return valid_edges.select("file_name", "src", "dst"), file_stats.table.drop(
        "file_path"
    )


def load_edge_files_strictly(
    spark: SparkSession, input_path: str, output_path: str
) -> StrictLoadResult:
    """Load edge-list files into the ``edges`` table, rejecting any file with a malformed line.

    The ``files`` table records the first malformed line of each rejected file, and each file's
    row count in the written table.
    """
    valid_edges, file_stats = validate_edge_files(spark, input_path)
    with Versions(spark, output_path).publish() as version_dir:
        edges = _write_table(valid_edges, f"{version_dir}/edges")
        loaded_counts = edges.groupBy("file_name").agg(F.count("*").alias("n_loaded"))
        load_status = file_stats.withColumn("loaded", F.expr("n_malformed = 0"))
        load_status = load_status.join(loaded_counts, "file_name", "left").fillna(
            {"n_loaded": 0}
        )
        return StrictLoadResult(
            edges, _write_table(load_status, f"{version_dir}/files")
        )


def load_edge_files_leniently(
    spark: SparkSession, input_path: str, output_path: str
) -> LenientLoadResult:
    """Load valid edge lines into the ``edges`` table, and malformed lines into ``quarantine``."""
    lines = read_edge_lines(spark, input_path)
    return _publish_with_quarantine(
        lines.where("kind = 'edge'").select("file_name", "src", "dst"),
        lines.where("kind = 'malformed'").select("file_name", "line_text"),
        output_path,
    )


def load_weighted_links(links: DataFrame, output_path: str) -> LenientLoadResult:
    """Aggregate valid links into ``edges``, and write the rest to ``quarantine`` with a reason."""
    return _publish_with_quarantine(
        supplied_edges(links), rejected_links(links), output_path
    )


def _publish_with_quarantine(
    edges: DataFrame, rejected: DataFrame, path: str
) -> LenientLoadResult:
    with Versions(edges.sparkSession, path).publish() as version_dir:
        return LenientLoadResult(
            _write_table(edges, f"{version_dir}/edges"),
            _write_table(rejected, f"{version_dir}/quarantine"),
        )


def _write_table(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
