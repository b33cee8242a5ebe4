"""Export a graph as edge-list files, partitioned by a column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.functions.edge_text import format_edge_line
from knotwork.sources.versions import Versions


def export_edge_lists(edges: DataFrame, partition_col: str, output_path: str) -> str:
    """Write edge-list text partitioned by a string column, as ``<partition_col>=<value>``.

    Values are URL-encoded, so any string is a safe directory name. Each task writes its own
    files, so a large partition does not bottleneck on one task. Returns the export directory.
    """
    lines = edges.select(
        F.url_encode(partition_col).alias(partition_col),
        format_edge_line().alias("line_text"),
    )
    with Versions(edges.sparkSession, output_path).publish() as version_dir:
        lines.write.partitionBy(partition_col).text(version_dir)
    return version_dir


def read_exported_lines(
    spark: SparkSession, output_path: str, partition_col: str
) -> DataFrame:
    """Read the current export as ``(<partition_col>, line_text)``."""
    version_dir = Versions(spark, output_path).current_folder()
    # Unlike the text reader, the CSV reader accepts this schema for an empty export.
    lines = spark.read.schema(f"line_text string, {partition_col} string").csv(
        version_dir
    )
    # Spark writes empty strings to the default partition, which is read back as null.
    return lines.selectExpr(
        f"url_decode(coalesce({partition_col}, '')) AS {partition_col}", "line_text"
    )
