"""Build a graph from links with user-supplied fractional weights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.functions.pairs import canonical_pair

_REJECTION_REASON_SQL = """
    CASE
        WHEN src IS NULL OR dst IS NULL THEN 'null_end'
        WHEN isnan(weight) THEN 'nan_weight'
        WHEN abs(weight) = double('infinity') THEN 'infinite_weight'
        WHEN weight <= 0 THEN 'weight_not_positive'
    END
"""


def rejected_links(links: DataFrame) -> DataFrame:
    """Return the rows that fail validation, each with a rejection ``reason``."""
    return links.withColumn("reason", F.expr(_REJECTION_REASON_SQL)).where(
        "reason IS NOT NULL"
    )


def supplied_edges(links: DataFrame) -> DataFrame:
    """Aggregate valid rows into ``(src, dst, weight, n_rows)``. Null weights default to 1."""
    return (
        links.where(f"{_REJECTION_REASON_SQL} IS NULL")
        .groupBy(*canonical_pair())
        .agg(F.expr("sum(coalesce(weight, 1)) AS weight"), F.count("*").alias("n_rows"))
    )
