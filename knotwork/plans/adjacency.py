"""Pre-partitioned adjacency rows for iterative algorithms that pass vertex state along edges."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.plans.joins import Lookup, KeySalter
from knotwork.plans.limits import BROADCAST_ROWS, TASK_EDGES, partitions_for
from knotwork.plans.routing import AggregateFn, LocalAggregateFn, RoutedRows


class Adjacency:
    """Cached rows ``(id, neighbor, ...)`` that each iteration joins without reshuffling them.

    If the vertex state (``state_size`` rows) can be broadcast, the rows are partitioned by
    ``id``, so neither the join nor the aggregation needs a shuffle. No vertex then has more
    neighbours than the broadcast limit. Otherwise there are two layouts, each built lazily.
    `reduce` suits iterations over most rows, and sends them the state through `RoutedRows`.
    `gather` suits iterations over few rows. Its rows are partitioned and sorted by ``neighbor``,
    with hot keys salted, and an iteration shuffles the state and at most one partial aggregate
    per gathered row.

    ``rows`` should come from materialized data, since lost cache blocks are recomputed from it.
    Use this class as a context manager, and checkpoint the results before exiting.
    """

    def __init__(
        self, rows: DataFrame, n_rows: int, state_size: int, by: Sequence[str] = ()
    ):
        self._source = rows
        self._n_rows = n_rows
        self._state_size = state_size
        self._by = by
        # Put the vertex id first in every key, since sorts compare the first column fastest.
        self._keys = ["neighbor", *by]
        self._caches = ExitStack()
        self.is_broadcast = state_size <= BROADCAST_ROWS.get(rows.sparkSession)
        self.has_many_rows = n_rows > TASK_EDGES.get(rows.sparkSession)

    def gather(self, state: DataFrame, vertex_ids: Lookup | None = None) -> DataFrame:
        """Join each adjacency row to its neighbour's ``state``, which is keyed by ``id``.

        If given, ``vertex_ids`` must hold distinct ids, and only rows with those ids are returned.
        """
        state = state.withColumnRenamed("id", "neighbor")
        rows = self._rows
        if vertex_ids is not None:
            # Rename the salt column temporarily, since the semi join may add its own.
            filtered = vertex_ids.select("id").join(
                rows.withColumnRenamed("_salt", "_kept"), "id", "semi"
            )
            rows = filtered.withColumnRenamed("_kept", "_salt")
        if self.is_broadcast:
            return rows.join(F.broadcast(state), self._keys)
        return self._salting.join(rows, state)

    def reduce(
        self,
        state: DataFrame,
        agg_fn: AggregateFn,
        local_agg_fn: LocalAggregateFn | None = None,
    ) -> DataFrame:
        """Apply ``agg_fn`` to the result of `gather`, for a state with at most one row per vertex.

        ``agg_fn`` must only combine rows with the same ``id``. The optional ``local_agg_fn`` is an
        equivalent aggregation, used wherever all rows of an id are in one partition.
        """
        if self.is_broadcast:
            return (
                local_agg_fn(self.gather(state))
                if local_agg_fn
                else agg_fn(self.gather(state), [])
            )
        return self._routed.reduce(state, agg_fn, local_agg_fn)

    @cached_property
    def _salting(self) -> KeySalter:
        return KeySalter.of(self._source, self._keys)

    @cached_property
    def _rows(self) -> DataFrame:
        rows = self._source
        partition_cols = ["id", *self._by]
        spark = self._source.sparkSession
        if not self.is_broadcast:
            rows = self._salting.scatter(rows)
            partition_cols = self._salting.join_keys
        elif partitions_for(spark, max(self._n_rows, self._state_size)) == 1:
            return rows.coalesce(1)
        n_partitions = partitions_for(spark, self._n_rows)
        rows = (
            rows.repartition(n_partitions, *partition_cols)
            .sortWithinPartitions(*partition_cols)
            .persist()
        )
        self._caches.callback(rows.unpersist)
        return rows

    @cached_property
    def _routed(self) -> RoutedRows:
        routed = RoutedRows(self._source, self._n_rows, self._state_size, self._by)
        self._caches.callback(routed.unpersist)
        return routed

    def __enter__(self) -> Adjacency:
        return self

    def __exit__(self, *_: object) -> None:
        self._caches.close()
