"""Batch and streaming readers for edge-list text files."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from knotwork.functions.edge_text import COMMENT_PREFIX, parse_edge_endpoint


def read_edge_lines(
    spark: SparkSession, path: str, comment_prefix: str = COMMENT_PREFIX
) -> DataFrame:
    """Read every line under ``path`` as ``(file_name, line_text, kind, src, dst, ...)``.

    ``kind`` is ``comment``, ``edge`` or ``malformed``; only edges have both endpoints. Large files
    are split across tasks; ``file_path`` and ``block_start`` identify each line's input split.
    Spark ignores files whose names start with ``_`` or ``.``, and treats a byte-order mark at
    the start of a file as an encoding marker rather than part of the first line.
    """
    return _classify_lines(spark.read.text(path, lineSep="\n"), comment_prefix)


def stream_edge_lines(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a directory in the `read_edge_lines` schema. Files must arrive fully written."""
    reader = spark.readStream
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _classify_lines(reader.text(input_dir, lineSep="\n"), COMMENT_PREFIX)


def read_edge_list(
    spark: SparkSession,
    path: str,
    comment_prefix: str = COMMENT_PREFIX,
    on_malformed: Literal["fail", "drop"] = "fail",
) -> DataFrame:
    """Read raw ``(src, dst)`` rows. Malformed lines raise at execution time or are dropped."""
    if on_malformed not in ("fail", "drop"):
        raise ValueError(
            f"on_malformed must be 'fail' or 'drop', not {on_malformed!r}."
        )
    edge_filter = F.col("kind") == "edge"
    if on_malformed == "fail":
        error_msg = F.format_string(
            "Malformed line in %s: %.200s", "file_name", "line_text"
        )
        edge_filter = F.when(
            F.col("kind") == "malformed", F.raise_error(error_msg)
        ).otherwise(edge_filter)
    return (
        read_edge_lines(spark, path, comment_prefix)
        .where(edge_filter)
        .select("src", "dst")
    )


def summarize_edge_files(lines: DataFrame) -> DataFrame:
    """Summarize `read_edge_lines` output per file: counts by kind and first malformed line number.

    Each task reads its block in order, so an increasing row id gives the offset within the block.
    Converting offsets to line numbers shuffles only one row per block, regardless of file size.
    """
    block_stats = (
        lines.withColumn("row_id", F.monotonically_increasing_id())
        .groupBy("file_path", "file_name", "block_start")
        .agg(
            F.expr("count(1) AS n_lines"),
            F.expr("count_if(kind = 'comment') AS n_comments"),
            F.expr("count_if(kind = 'edge') AS n_edges"),
            F.expr(
                "min(if(kind = 'malformed', row_id, NULL)) - min(row_id) + 1 AS position"
            ),
        )
    )
    file_window = Window.partitionBy("file_path").orderBy("block_start")
    return (
        block_stats.withColumn(
            "n_before", F.sum("n_lines").over(file_window) - F.col("n_lines")
        )
        .groupBy("file_path", "file_name")
        .agg(
            F.expr("sum(n_comments) AS n_comments"),
            F.expr("sum(n_edges) AS n_edges"),
            F.expr("sum(n_lines - n_comments - n_edges) AS n_malformed"),
            F.expr("min(n_before + position) AS first_malformed"),
        )
    )


def _classify_lines(raw_lines: DataFrame, comment_prefix: str) -> DataFrame:
    kind = (
        F.when(F.col("line_text").startswith(comment_prefix), "comment")
        .when(F.isnotnull("src") & F.isnotnull("dst"), "edge")
        .otherwise("malformed")
    )
    return raw_lines.select(
        "_metadata.file_path",
        # Spark URI-encodes file names; escape literal plus signs so they don't decode to spaces.
        F.expr("url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"),
        F.expr("_metadata.file_block_start AS block_start"),
        F.expr("value AS line_text"),
        parse_edge_endpoint("value", 1).alias("src"),
        parse_edge_endpoint("value", 2).alias("dst"),
    ).withColumn("kind", kind)
