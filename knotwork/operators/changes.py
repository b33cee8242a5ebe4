"""Apply a change log ``(change_id, src, dst, weight)`` to a graph.

For each unordered pair, the change with the highest ``change_id`` applies. A positive weight
upserts the edge; a zero, negative or null weight deletes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.functions.pairs import ENDPOINTS_NOT_NULL, canonical_pair


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest ``(src, dst, change_id, weight)`` per pair; a null weight marks a delete.

    The result is itself a valid change log. A null ``change_id`` has the lowest precedence.
    """
    return (
        changes.where(ENDPOINTS_NOT_NULL)
        .groupBy(*canonical_pair())
        .agg(
            F.expr(
                "max(struct(change_id, if(weight > 0, weight, NULL) AS weight)) AS latest"
            )
        )
        .select("src", "dst", "latest.*")
    )


def apply_changes(edges: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the edges with the latest upserts and deletes applied."""
    latest = latest_changes(changes).withColumnRenamed("weight", "new_weight")
    return (
        edges.join(latest, ["src", "dst"], "full")
        .selectExpr("src", "dst", "if(change_id IS NULL, weight, new_weight) AS weight")
        .where("weight IS NOT NULL")
    )
