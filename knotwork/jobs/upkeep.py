"""Persistent tables that are maintained incrementally from a change log."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from knotwork.operators.changes import latest_changes
from knotwork.operators.triangle_changes import triangle_count_changes
from knotwork.operators.triangles import triangle_counts
from knotwork.plans.checkpoints import checkpoint
from knotwork.plans.joins import Lookup
from knotwork.sources.stored_table import StoredTable, sum_by_keys

_CHANGE_SCHEMA = "src bigint, dst bigint, change_id bigint, weight bigint"


class EdgeTable:
    """An edge table with integer weights that supports upserts and deletes.

    Each pair stores its latest change id, and deleted pairs are kept as tombstones, so merges
    are idempotent and order-independent. A merge writes only its own changes, and an interrupted
    merge leaves the table unchanged.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path, _CHANGE_SCHEMA, latest_changes)

    def create(self, edges: DataFrame) -> None:
        """Write the initial graph, unless the table already exists."""
        self._table.replace(0, edges.selectExpr("*", "bigint(NULL) AS change_id"))

    def merge(self, changes: DataFrame, version: int | None = None) -> None:
        """Upsert a change log as ``version``, which defaults to the next version."""
        if version is None:
            version = self._table.latest_version() + 1
        self._table.upsert(version, latest_changes(changes))

    def states(self) -> DataFrame:
        """Return ``(src, dst, change_id, removed, weight)`` for every pair, including tombstones."""
        df = self._table.read()
        return df.selectExpr(
            "src", "dst", "change_id", "weight IS NULL AS removed", "weight"
        )

    def history(self, before: int) -> DataFrame:
        """Return all rows written before a version. Use `latest_changes` to deduplicate by pair."""
        return self._table.unmerged(before)

    def edges(self) -> DataFrame:
        """Return the current edges as ``(src, dst, weight)``, excluding tombstones."""
        return self.states().where("NOT removed").select("src", "dst", "weight")


class TriangleCountTable:
    """Per-vertex triangle counts, stored alongside the canonical graph they are computed from."""

    def __init__(self, spark: SparkSession, path: str):
        self._graph = EdgeTable(spark, f"{path}/edges")
        self._log = StoredTable(spark, f"{path}/last_changes", _CHANGE_SCHEMA)
        self._counts = StoredTable(
            spark, f"{path}/counts", "id bigint, triangles bigint", sum_by_keys("id")
        )

    def create(self, edges: DataFrame) -> None:
        """Write a canonical graph and its triangle counts, unless they already exist."""
        self._graph.create(edges)
        if self._counts.latest_version() < 0:
            self._counts.replace(0, triangle_counts(self._graph.edges()))

    def counts(self) -> DataFrame:
        """Return ``(id, triangles)``. Missing ids have a count of zero."""
        return self._counts.read()

    def apply(self, changes: DataFrame) -> DataFrame:
        """Apply a change log; return ``(id, triangles_before, triangles_after)`` for changed counts.

        Changes go to a write-ahead log first. If a run fails after that, the next run replays
        the log before applying its own changes, so the graph and counts stay consistent.
        """
        if self._counts.latest_version() < 0:
            raise RuntimeError("Create the table before applying changes to it.")
        deltas = []
        if self._log.latest_version() > self._counts.latest_version():
            deltas.append(self._apply_logged())
        self._log.replace(
            self._counts.latest_version() + 1, changes.where("src <> dst")
        )
        deltas.append(self._apply_logged())

        net_deltas = sum_by_keys("id")(reduce(DataFrame.union, deltas))
        changed_vertices = Lookup.of(
            net_deltas.where("triangles <> 0").toDF("id", "step")
        )
        updated_counts = self._counts.read(
            restrict=partial(changed_vertices.join, on="id", how="semi")
        )
        return changed_vertices.join(updated_counts, "id").selectExpr(
            "id", "triangles - step AS triangles_before", "triangles AS triangles_after"
        )

    def _apply_logged(self) -> DataFrame:
        """Apply the write-ahead log to the graph and counts, and return the count deltas."""
        version = self._log.latest_version()
        changes = Lookup.of(latest_changes(self._log.read()))
        history = self._graph.history(before=version)
        prev_states = latest_changes(
            changes.join(history, ["src", "dst"], "semi")
        ).selectExpr("src", "dst", "change_id AS applied", "weight AS old_weight")
        edge_deltas = (
            changes.table.join(prev_states, ["src", "dst"], "left")
            .where("applied IS NULL OR change_id > applied")
            .selectExpr(
                "src", "dst", "int(old_weight IS NULL) - int(weight IS NULL) AS step"
            )
            .where("step <> 0")
        )
        count_deltas = checkpoint(
            triangle_count_changes(history, edge_deltas, _get_current_edges)
        )
        self._graph.merge(changes.table, version)
        self._counts.upsert(version, count_deltas)
        return count_deltas


def _get_current_edges(history: DataFrame) -> DataFrame:
    return latest_changes(history).where("weight IS NOT NULL")
