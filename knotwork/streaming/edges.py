"""Update edge tables from incoming files and from a change feed, and detect hubs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.functions.pairs import explode_both_directions
from knotwork.jobs.upkeep import EdgeTable
from knotwork.operators.graph import weighted_edges
from knotwork.plans.checkpoints import checkpoint_with_metrics
from knotwork.plans.joins import Lookup
from knotwork.plans.ordering import top_k_per_group
from knotwork.sources.stored_table import sum_by_keys
from knotwork.streaming.job import StreamJob


class EdgeFileIngest(StreamJob):
    """Ingests lines from `stream_edge_lines` into a multigraph and quarantines malformed ones."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._quarantine = self._table(
            "quarantine", "file_name string, line_text string"
        )
        self._edges = self._table(
            "edges", "src bigint, dst bigint, weight bigint", sum_by_keys("src", "dst")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._quarantine.upsert(batch_id, batch.where("kind = 'malformed'"))
        self._edges.upsert(batch_id, weighted_edges(batch.where("kind = 'edge'")))

    def result(self) -> DataFrame:
        """Return the ingested edges as ``(src, dst, weight)``."""
        return self._edges.read()

    def quarantine(self) -> DataFrame:
        """Return ``(file_name, line_text)`` for every malformed line."""
        return self._quarantine.read()


class EdgeChangeFeed(StreamJob):
    """Maintains the latest state of each edge from changes that may arrive out of order."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._edges = EdgeTable(spark, f"{path}/edges")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._edges.merge(batch, version=batch_id)

    def result(self) -> DataFrame:
        """Return ``(src, dst, change_id, removed, weight)`` for every edge seen in the feed."""
        return self._edges.states()


class HubAlerts(StreamJob):
    """Emits one alert for each vertex that reaches ``threshold`` distinct neighbours.

    Citations must arrive in ``received_at`` order. The job stores fewer than ``threshold``
    neighbours per vertex and stops adding more once the alert has been emitted.
    """

    def __init__(self, spark: SparkSession, path: str, threshold: int = 50):
        super().__init__(spark, path)
        self._threshold = threshold
        self._alerts = self._table("alerts", "id bigint, reached_at timestamp_ntz")
        self._contacts = self._table(
            "contacts",
            "id bigint, neighbor bigint, received_at timestamp_ntz",
            _get_first_arrivals,
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        arrivals = batch.where("src <> dst").select(
            explode_both_directions(), "received_at"
        )
        candidates, metrics = checkpoint_with_metrics(
            self._earliest(arrivals).join(
                self._alerts.read(before=batch_id), "id", "anti"
            ),
            n_ids="count_if(place = 1)",
        )
        ids = Lookup(candidates.where("place = 1"), metrics["n_ids"])
        stored = self._contacts.read(
            batch_id, restrict=partial(ids.join, on="id", how="semi")
        )
        ranked = self._earliest(stored.unionByName(candidates.drop("place")))
        new_hubs = ranked.where(f"place = {self._threshold}")
        self._alerts.upsert(
            batch_id, new_hubs.selectExpr("id", "received_at AS reached_at")
        )
        self._contacts.upsert(
            batch_id, candidates.join(self._alerts.read(), "id", "anti")
        )

    def result(self) -> DataFrame:
        """Return ``(id, reached_at)``: the arrival time of the edge that reached the threshold."""
        return self._alerts.read()

    def _earliest(self, contacts: DataFrame) -> DataFrame:
        order_by = ["received_at", "neighbor"]
        return top_k_per_group(
            _get_first_arrivals(contacts), ["id"], order_by, self._threshold
        )


def _get_first_arrivals(contacts: DataFrame) -> DataFrame:
    return contacts.groupBy("id", "neighbor").agg(
        F.min("received_at").alias("received_at")
    )
