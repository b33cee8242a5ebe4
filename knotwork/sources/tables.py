"""Read the Parquet tables in a data directory with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "citations": "src bigint, dst bigint, cited_at timestamp_ntz, received_at timestamp_ntz",
    "edge_lines": "file_name string, line_no bigint, line_text string",
    "weighted_links": "src bigint, dst bigint, weight double",
    "papers": "id bigint, published_on date, subject string",
    "assignments": "id bigint, community bigint",
    "coarse_assignments": "id bigint, community bigint",
    "edge_changes": (
        "change_id bigint, src bigint, dst bigint, weight bigint, received_at timestamp_ntz"
    ),
    "pair_requests": "request_id bigint, src bigint, dst bigint",
    "link_reviews": "review_id bigint, src bigint, dst bigint, suggested_on date, accepted boolean",
    "watchlist": "id bigint",
    "lineitem": "l_orderkey bigint, l_partkey bigint",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, source_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``source_dir`` using the schema of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)
