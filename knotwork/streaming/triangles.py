"""Count triangles incrementally over an unordered citation stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from knotwork.operators.graph import canonical_edges, vertices
from knotwork.operators.triangle_changes import triangle_count_changes
from knotwork.plans.joins import Lookup
from knotwork.sources.stored_table import sum_by_keys
from knotwork.streaming.job import StreamJob


class TriangleCounts(StreamJob):
    """Maintains exact per-vertex triangle counts, searching only around each batch's new edges."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._counts = self._table(
            "counts", "id bigint, triangles bigint", sum_by_keys("id")
        )
        self._edges = self._table("edges", "src bigint, dst bigint")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch_edges = Lookup.of(canonical_edges(batch))
        stored = self._edges.read(before=batch_id)
        duplicates = Lookup(
            batch_edges.join(stored, ["src", "dst"], "semi"), batch_edges.size
        )
        new_edges = duplicates.join(batch_edges.table, ["src", "dst"], "anti")
        inserts = Lookup.of(new_edges.selectExpr("src", "dst", "1 AS step"))
        count_deltas = triangle_count_changes(stored, inserts)
        zero_counts = vertices(inserts.table).selectExpr("id", "0L AS triangles")
        self._counts.upsert(
            batch_id, sum_by_keys("id")(count_deltas.unionByName(zero_counts))
        )
        self._edges.upsert(batch_id, inserts.table)

    def result(self) -> DataFrame:
        """Return ``(id, triangles)`` for every vertex seen so far."""
        return self._counts.read()
