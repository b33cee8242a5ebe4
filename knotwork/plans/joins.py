"""Join strategies that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, FractionalType

from knotwork.functions.hashing import uniform_hash
from knotwork.plans.checkpoints import checkpoint_counted, checkpoint_with_metrics
from knotwork.plans.limits import (
    BROADCAST_ROWS,
    HOT_KEY_ROWS,
    TASK_EDGES,
    partitions_for,
)

# Maximum number of keys to salt, hottest first. Any other key holds under 1/100,000 of the rows.
MAX_HOT_KEYS = 100_000

# Expected number of sampled rows for a key at the hot-key threshold.
_SAMPLES_PER_HOT_KEY = 100

# Generating and testing this many pairs inside a join costs about as much as shuffling one row.
_PAIRS_PER_ROW = 32


@dataclass(frozen=True)
class KeySalter:
    """Splits each hot key into salt buckets in proportion to its row count.

    ``hot`` lists those keys, or is None if there are none. It is checkpointed so that both sides
    of the join, and every retried task, see the same list.
    """

    keys: list[str]
    hot: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], sample_by: Sequence[str] = ()
    ) -> KeySalter:
        """Detect hot keys from a sample of ``df``.

        ``sample_by`` names columns that vary among a key's rows. Sampling by their hash is a
        filter that Spark pushes down to the source, which avoids computing ``df`` in full.
        """
        threshold = HOT_KEY_ROWS.get(df.sparkSession)
        fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
        if sample_by:
            sample = df.where(uniform_hash("hot keys", *sample_by) < fraction)
        else:
            sample = df.sample(fraction, seed=0)
        hot_keys, n_hot_keys = checkpoint_counted(
            sample.dropna(subset=list(keys))
            .groupBy(*keys)
            .agg(F.ceil(F.count("*") / (fraction * threshold)).alias("_n_salts"))
            .where("_n_salts > 1")
            .orderBy(F.desc("_n_salts"))
            .limit(MAX_HOT_KEYS)
        )
        return cls(list(keys), hot_keys if n_hot_keys else None)

    @property
    def join_keys(self) -> list[str]:
        """The join key columns, including the salt if there are hot keys."""
        return self.keys if self.hot is None else [*self.keys, "_salt"]

    def scatter(self, df: DataFrame) -> DataFrame:
        """Assign each row of the skewed side to one of its key's salt buckets."""
        if self.hot is None:
            return df
        salt = F.pmod(_stable_row_hash(df), "_n_salts")
        return self._with_salt_count(df).withColumn("_salt", salt).drop("_n_salts")

    def join(
        self, salted_df: DataFrame, table: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join salted rows to ``table``, whose rows are replicated once per salt of their key."""
        if self.hot is not None:
            salts = F.expr("explode(sequence(0L, _n_salts - 1))")
            table = (
                self._with_salt_count(table).withColumn("_salt", salts).drop("_n_salts")
            )
        return salted_df.join(table, self.join_keys, how).drop("_salt")

    def _with_salt_count(self, df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(self.hot), self.keys, "left").fillna({"_n_salts": 1})


def salted_join(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Inner join a materialized, skewed DataFrame to a table of similar size, salting hot keys."""
    salter = KeySalter.of(df, [key])
    return salter.join(salter.scatter(df), table)


@dataclass(frozen=True)
class Lookup:
    """A table with few rows per key and a guaranteed size bound, for joining to skewed data.

    Within the broadcast limit the table is broadcast, so the skewed side is not shuffled. Above
    it both sides are shuffled and the hot keys of the skewed side are salted.
    """

    table: DataFrame
    size: int

    @classmethod
    def of(cls, table: DataFrame | Lookup) -> Lookup:
        """Checkpoint and count ``table``, unless it is already a lookup."""
        return table if isinstance(table, Lookup) else cls(*checkpoint_counted(table))

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size <= BROADCAST_ROWS.get(self.table.sparkSession)

    def select(self, *expressions: str) -> Lookup:
        """Project the lookup using SQL expressions."""
        return Lookup(self.table.selectExpr(*expressions), self.size)

    def where(self, condition: str) -> Lookup:
        """Filter the lookup, keeping the same size bound."""
        return Lookup(self.table.where(condition), self.size)

    def compact(self) -> Lookup:
        """Coalesce the lookup to one partition if small enough, so grouping needs no shuffle.

        The size bound must also hold for the table's upstream inputs, back to the last shuffle.
        """
        if self.is_small and self.size <= TASK_EDGES.get(self.table.sparkSession):
            return Lookup(self.table.coalesce(1), self.size)
        return self

    def join(
        self,
        df: DataFrame,
        on: str | Sequence[str],
        how: str = "inner",
        sample_by: Sequence[str] = (),
    ) -> DataFrame:
        """Compute ``df.join(table, on, how)`` for an inner, left, semi or anti join.

        Pass ``sample_by`` (see `KeySalter.of`) unless ``df`` is materialized or cheap to compute.
        """
        return self._join(
            df, [on] if isinstance(on, str) else list(on), how, df, sample_by
        )

    def join_ends(
        self,
        df: DataFrame,
        how: str = "inner",
        by: Sequence[str] = (),
        ends: Sequence[str] = ("src", "dst"),
    ) -> DataFrame:
        """Join the lookup, keyed by ``by`` and ``id``, to each endpoint column of ``df``.

        Value columns are prefixed per endpoint: ``degree`` becomes ``src_degree`` and ``dst_degree``.
        """
        value_cols = [name for name in self.table.columns if name not in (*by, "id")]
        joined = df
        for end in ends:
            renamed = self.select(
                *by, f"id AS {end}", *[f"{v} AS {end}_{v}" for v in value_cols]
            )
            joined = renamed._join(joined, [end, *by], how, df, ends)
        return joined

    def _join(
        self,
        df: DataFrame,
        keys: list[str],
        how: str,
        sample_source: DataFrame,
        sample_by: Sequence[str],
    ) -> DataFrame:
        """Join ``df`` to the lookup, detecting hot keys from ``sample_source`` if not broadcasting."""
        if self.is_small:
            return df.join(F.broadcast(self.table), keys, how)
        salter = KeySalter.of(sample_source, keys, sample_by)
        return salter.join(salter.scatter(df), self.table, how)


def grid_join(left: Lookup, right: DataFrame, key: str) -> DataFrame:
    """Perform a skew-resistant many-to-many inner join. ``right`` is read twice.

    The cost of a key is the product of its two row counts, which can be huge even if neither side
    is hot. Such a key is split into a grid of cells with a bounded number of pairs. Each left row
    is replicated across one grid row and each right row across one grid column, so every pair is
    produced exactly once.
    """
    max_pairs = HOT_KEY_ROWS.get(right.sparkSession)
    cell_height_sql = (
        f"least(n_left, greatest({math.isqrt(max_pairs)}, {max_pairs} div n_right))"
    )
    hot_keys, metrics = checkpoint_with_metrics(
        left.table.selectExpr(key, "true AS is_left")
        .union(right.selectExpr(key, "false"))
        .dropna()
        .groupBy(key)
        .agg(
            # A hot key must be split even if it has no match on the other side.
            F.expr("greatest(count_if(is_left), 1) AS n_left"),
            F.expr("greatest(count_if(NOT is_left), 1) AS n_right"),
        )
        .where(f"double(n_left) * n_right > {max_pairs}")
        .selectExpr(
            key,
            f"ceil(n_left / {cell_height_sql}) AS _n_lines",
            f"ceil(n_right / ({max_pairs} div {cell_height_sql})) AS _n_columns",
        ),
        n_keys="count(1)",
        n_cells="sum(_n_lines * _n_columns)",
    )
    if not metrics["n_keys"]:
        return right.join(F.broadcast(left.table) if left.is_small else left.table, key)

    grids = Lookup(hot_keys, metrics["n_keys"])
    cell_keys = [key, "_line", "_column"]
    n_tasks = partitions_for(
        right.sparkSession, metrics["n_cells"] * max_pairs // _PAIRS_PER_ROW
    )

    def drop_hot_keys(df: DataFrame) -> DataFrame:
        return grids.join(df, key, "anti")

    def assign_cells(df: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        bucket = F.pmod(_stable_row_hash(df), f"_n{hash_axis}s").alias(hash_axis)
        replicas = F.expr(
            f"explode(sequence(0L, _n{replica_axis}s - 1)) AS {replica_axis}"
        )
        replicated = grids.join(df, key).select(*df.columns, bucket, replicas)
        # Set the partition count: cells are small in bytes, so Spark would coalesce them into few tasks.
        return replicated.repartition(n_tasks, *cell_keys).hint("merge")

    hot_pairs = assign_cells(right, "_column", "_line").join(
        assign_cells(left.table, "_line", "_column"), cell_keys
    )
    return (
        drop_hot_keys(right)
        .join(drop_hot_keys(left.table), key)
        .unionByName(hot_pairs.drop(*cell_keys[1:]))
    )


def _stable_row_hash(df: DataFrame) -> Column:
    """Hash only atomic, non-fractional columns, so the result is stable across task retries.

    Floating-point sums and collected arrays may differ when a task is retried.
    """
    stable_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, FractionalType)
    ]
    return F.xxhash64(*stable_cols)
