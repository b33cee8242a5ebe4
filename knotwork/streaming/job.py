"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from knotwork.sources.stored_table import StoredTable, Transform, keep_all


class StreamJob(ABC):
    """A job whose state is a set of `StoredTable` instances under ``path``, versioned by batch.

    After a restart, Spark replays the uncommitted batch with the same id. `process` then reads
    every table as it was before that batch, and tables that already committed it skip the write.
    This gives exactly-once semantics regardless of where the job was interrupted.

    Storing state in tables rather than per-key streaming state allows a batch to be aggregated
    before the shuffle, and means that a hub's state does not have to fit in a single state value.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the state tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output table."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query, resuming from the last checkpoint. ``trigger`` is passed to Spark."""
        writer = stream.writeStream.foreachBatch(self.process)
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.option("checkpointLocation", f"{self._path}/progress").start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()

    def _table(
        self, name: str, schema: str, merge: Transform = keep_all
    ) -> StoredTable:
        return StoredTable(self._spark, f"{self._path}/{name}", schema, merge)
