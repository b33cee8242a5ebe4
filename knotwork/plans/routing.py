"""Join vertex state that is too large to broadcast to cached rows, without reshuffling the rows.

Rows are partitioned by ``id`` into bounded-size *blocks*, and the state into bounded-size *shards*
(``_shelf``). The shard entries each block needs are computed once, as in the routing tables of
Gonzalez et al. (2014). Each step then shuffles one *message* per shard and block: arrays of values
that each row indexes by its slot. No keys are shuffled per edge, and a vertex's rows are aggregated
within their partition.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knotwork.functions.hashing import seeded_hash_sql
from knotwork.plans.joins import KeySalter
from knotwork.plans.limits import partitions_for

# Aggregates rows joined to their state, given extra key columns for every grouping or window.
AggregateFn = Callable[[DataFrame, Sequence[str]], DataFrame]

# Like AggregateFn, for input where all rows of an id are in the same partition.
LocalAggregateFn = Callable[[DataFrame], DataFrame]

# A block is smaller than a partition, since its task also holds the messages and the aggregates.
_BLOCKS_PER_PARTITION = 4

_ROWS_PER_SHARD = 8_192


class RoutedRows:
    """Cached ``(id, neighbor, ...)`` rows to join to state with one row per ``id`` and ``by``.

    ``df`` should come from materialized data. Checkpoint the results before calling `unpersist`.
    """

    def __init__(
        self, df: DataFrame, n_rows: int, state_size: int, by: Sequence[str] = ()
    ):
        spark = df.sparkSession
        self._columns = df.columns
        self._keys = ["neighbor", *by]
        self._n_blocks = partitions_for(spark, _BLOCKS_PER_PARTITION * n_rows)
        self._n_depots = partitions_for(spark, max(n_rows, state_size))
        shards_per_partition = max(
            1, math.ceil(state_size / (self._n_depots * _ROWS_PER_SHARD))
        )
        self._shelf = _build_hash_bucket_sql(
            "shelf", self._keys, shards_per_partition * self._n_depots
        )
        self._hub_rows = None
        if (hot_keys := KeySalter.of(df, ["id"]).hot) is not None:
            self._hub_rows = _cache_eagerly(
                self._in_depots(df.join(F.broadcast(hot_keys), "id", "semi"))
            )
            df = df.join(F.broadcast(hot_keys), "id", "anti")
        self._rows = _cache_eagerly(self._in_blocks(df))
        self._places = _cache_eagerly(self._on_shelves())
        self._routes = _cache_eagerly(self._routes_from_shelves())

    def reduce(
        self,
        state: DataFrame,
        agg_fn: AggregateFn,
        local_agg_fn: LocalAggregateFn | None = None,
    ) -> DataFrame:
        """Join each row to its neighbour's ``state`` columns and aggregate with ``agg_fn``.

        ``agg_fn`` must only combine rows with the same ``id``. A hub's rows would overflow a block,
        so they are co-partitioned with their neighbours' state, and only they need a shuffle to
        aggregate. All other rows use ``local_agg_fn`` if it is provided.
        """
        neighbor_state = self._in_depots(state.withColumnRenamed("id", "neighbor"))
        value_columns = [
            name
            for name in neighbor_state.columns
            if name not in ("_depot", *self._keys)
        ]
        messages = self._parcels(neighbor_state, value_columns)
        joined_df = (
            self._rows.join(messages.hint("shuffle_hash"), ["_block", "_shelf"])
            .where("_is_known[_slot]")
            .selectExpr(
                "_block", *self._columns, *[f"{v}[_slot] AS {v}" for v in value_columns]
            )
        )
        aggregated_df = (
            local_agg_fn(joined_df) if local_agg_fn else agg_fn(joined_df, ["_block"])
        ).drop("_block")
        if self._hub_rows is None:
            return aggregated_df
        joined_hubs_df = self._hub_rows.join(
            neighbor_state.hint("shuffle_hash"), ["_depot", *self._keys]
        )
        return aggregated_df.unionByName(agg_fn(joined_hubs_df.drop("_depot"), []))

    def unpersist(self) -> None:
        """Unpersist the cached tables."""
        for table in (self._routes, self._places, self._rows, self._hub_rows):
            if table is not None:
                table.unpersist()

    def _in_blocks(self, df: DataFrame) -> DataFrame:
        message_window = Window.partitionBy("_shelf", "_block").orderBy(*self._keys)
        return (
            df.withColumn(
                "_block",
                F.expr(_build_hash_bucket_sql("block", ["id"], self._n_blocks)),
            )
            .repartitionById(self._n_blocks, "_block")
            .withColumn("_shelf", F.expr(self._shelf))
            .withColumn("_slot", F.dense_rank().over(message_window) - 1)
            .sortWithinPartitions("id", *self._keys[1:])
        )

    def _in_depots(self, df: DataFrame) -> DataFrame:
        """Shuffle each row to the partition (``_depot``) that holds its key's shard."""
        partition_id = F.expr(self._shelf) % self._n_depots
        return df.withColumn("_depot", partition_id).repartitionById(
            self._n_depots, "_depot"
        )

    def _on_shelves(self) -> DataFrame:
        """Return each requested key, its shard position ``_place`` and the ``_blocks`` using it."""
        shard_window = Window.partitionBy("_shelf", "_depot").orderBy(*self._keys)
        return (
            self._in_depots(self._rows.select(*self._keys, "_block").distinct())
            .groupBy(*self._keys, "_depot")
            .agg(F.expr("collect_list(_block) AS _blocks"))
            .withColumn("_shelf", F.expr(self._shelf))
            .withColumn("_place", F.row_number().over(shard_window) - 1)
        )

    def _routes_from_shelves(self) -> DataFrame:
        return (
            self._places.selectExpr(
                "_shelf", "_depot", "_place", "explode(_blocks) AS _block"
            )
            .groupBy("_block", "_shelf", "_depot")
            .agg(F.expr("sort_array(collect_list(_place)) AS places"))
            .groupBy("_shelf", "_depot")
            .agg(F.expr("collect_list(struct(_block, places)) AS _routes"))
        )

    def _parcels(
        self, neighbor_state: DataFrame, value_columns: Sequence[str]
    ) -> DataFrame:
        columns = ["_is_known", *value_columns]
        flagged_state = neighbor_state.selectExpr("*", "true AS _is_known").hint(
            "shuffle_hash"
        )
        values_sql = ", ".join(
            f"transform(_route.places, _at -> {v}[_at]) AS {v}" for v in columns
        )
        messages_sql = (
            f"inline(transform(_routes, _route -> struct(_route._block, {values_sql})))"
        )
        return (
            self._places.join(flagged_state, ["_depot", *self._keys], "left")
            .groupBy("_shelf", "_depot")
            .agg(
                F.sort_array(F.collect_list(F.struct("_place", *columns))).alias(
                    "_entries"
                )
            )
            .selectExpr(
                "_shelf", "_depot", *[f"_entries.{name} AS {name}" for name in columns]
            )
            .join(self._routes.hint("shuffle_hash"), ["_depot", "_shelf"])
            .selectExpr("_shelf", messages_sql)
            .toDF("_shelf", "_block", *columns)
            .repartitionById(self._n_blocks, "_block")
        )


def _build_hash_bucket_sql(seed: str, columns: Sequence[str], n_buckets: int) -> str:
    return f"int(pmod({seeded_hash_sql(seed, *columns)}, {n_buckets}))"


def _cache_eagerly(df: DataFrame) -> DataFrame:
    """Cache and materialize ``df``, since the planner only uses its partitioning after that."""
    df.persist().count()
    return df
