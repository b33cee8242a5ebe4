"""Persist a weighted graph as bucketed tables that serve edge, neighbour and degree lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from knotwork.functions.pairs import (
    ENDPOINTS_NOT_NULL,
    explode_both_directions,
    canonical_pair,
)
from knotwork.operators import graph
from knotwork.plans.joins import Lookup
from knotwork.plans.limits import HOT_KEY_ROWS, partitions_for
from knotwork.sources.keyed_table import KeyedTable
from knotwork.sources.versions import Versions

# Spark's default limit on the number of buckets per table.
_MAX_BUCKETS = 100_000


class GraphStore:
    """A snapshot of a stored graph. Rebuilding the store does not affect an open instance.

    Edges are keyed by ``(src, dst)``, degrees by ``id``, and neighbours by ``(id, shard)``. To
    avoid skew, a hub's neighbours are salted across shards in proportion to their count, so that
    no single file or task holds all of them.
    """

    def __init__(self, spark: SparkSession, version_dir: str, n_buckets: int):
        self._edges = KeyedTable(
            spark, f"{version_dir}/edges", ["src", "dst"], n_buckets
        )
        self._degrees = KeyedTable(spark, f"{version_dir}/degrees", ["id"], n_buckets)
        self._neighbors = KeyedTable(
            spark, f"{version_dir}/neighbors", ["id", "shard"], n_buckets
        )

    @classmethod
    def build(cls, edges: DataFrame, path: str, n_buckets: int | None = None) -> None:
        """Write ``(src, dst, weight)`` edges, atomically replacing any store under ``path``."""
        spark = edges.sparkSession
        edge_lookup = Lookup.of(edges.select("src", "dst", "weight"))
        n_buckets = n_buckets or min(
            partitions_for(spark, 2 * edge_lookup.size), _MAX_BUCKETS
        )
        n_shards_expr = f"n_neighbors div {HOT_KEY_ROWS.get(spark)} + 1 AS n_shards"
        vertices = Lookup.of(
            graph.degrees(edge_lookup.table).selectExpr(
                "id", "degree", "n_neighbors", n_shards_expr
            )
        )
        hubs = Lookup.of(vertices.table.where("n_shards > 1").select("id", "n_shards"))
        adjacency = edge_lookup.table.where("src <> dst").select(
            explode_both_directions(), "weight"
        )
        neighbors = hubs.join(
            adjacency.union(edge_lookup.table.where("src = dst")), "id", "left"
        )
        shard_expr = "pmod(xxhash64(neighbor), coalesce(n_shards, 1)) AS shard"

        with Versions(spark, path).publish() as version_dir:
            store = cls(spark, version_dir, n_buckets)
            store._edges.write(edge_lookup.table)
            store._degrees.write(vertices.table)
            store._neighbors.write(
                neighbors.selectExpr("id", shard_expr, "neighbor", "weight")
            )
            spark.sql(f"SELECT {n_buckets} AS n_buckets").write.json(
                f"{version_dir}/layout"
            )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> GraphStore:
        """Open the latest store under ``path``, regardless of which session built it."""
        version_dir = Versions(spark, path).current_folder()
        layout = (
            spark.read.schema("n_buckets int").json(f"{version_dir}/layout").first()
        )
        return cls(spark, version_dir, layout["n_buckets"])

    def degrees(self, ids: DataFrame) -> DataFrame:
        """Return ``(id, degree, n_neighbors)`` for each distinct ``id`` found in the graph."""
        return self._degrees.fetch(ids).drop("n_shards")

    def neighbors(self, ids: DataFrame) -> DataFrame:
        """Return ``(id, neighbor, weight)`` for each distinct ``id``. Self-loops count once."""
        shards = self._degrees.fetch(ids).selectExpr(
            "id", "explode(sequence(0L, n_shards - 1))"
        )
        return self._neighbors.fetch(shards.toDF("id", "shard")).drop("shard")

    def edge_weights(self, pairs: DataFrame, default: float = 0) -> DataFrame:
        """Add ``has_edge`` and ``weight`` to ``pairs``, whose endpoints may be in either order."""
        matched_edges = self._edges.fetch(
            pairs.where(ENDPOINTS_NOT_NULL).select(*canonical_pair())
        )
        return graph.with_edge_weights(Lookup.of(matched_edges), pairs, default)

    def with_degrees(self, pairs: DataFrame) -> DataFrame:
        """Add ``src_degree`` and ``dst_degree``, which are 0 for a null or unknown endpoint."""
        endpoints = pairs.selectExpr("explode(array(src, dst)) AS id")
        degree_lookup = Lookup.of(self.degrees(endpoints).select("id", "degree"))
        return degree_lookup.join_ends(pairs, "left").fillna(
            0, ["src_degree", "dst_degree"]
        )


def answer_lookups(path: str, requests: DataFrame, watched_ids: DataFrame) -> DataFrame:
    """Return ``(kind, request_id, src, dst, weight, src_degree, dst_degree)`` using only the store.

    Each ``(request_id, src, dst)`` row in ``requests`` yields one ``pair`` row. Each distinct
    ``id`` in ``watched_ids`` yields one ``neighbor`` row per adjacent vertex, with the id as ``src``.
    """
    store = GraphStore.open(requests.sparkSession, path)
    pairs = store.edge_weights(requests.select("request_id", "src", "dst"))
    neighbors = store.neighbors(watched_ids).selectExpr(
        "'neighbor'", "NULL", "id", "neighbor", "weight"
    )
    results = pairs.selectExpr(
        "'pair' AS kind", "request_id", "src", "dst", "weight"
    ).union(neighbors)
    return store.with_degrees(results).select(
        *results.columns, "src_degree", "dst_degree"
    )
