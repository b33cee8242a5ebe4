"""Size thresholds for choosing an execution strategy. Each is a session setting with a default."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession

MIN_PARTITION_ROWS = 20_000
MAX_PARTITION_ROWS = 2_000_000

# Number of array elements with the same broadcast size as one row of a vertex table.
ELEMENTS_PER_ROW = 8


@dataclass(frozen=True)
class RowLimit:
    """A row count threshold that can be overridden with ``spark.conf.set(limit.key, ...)``."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the value configured for this session, or the default."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum row count for broadcasting a table of known size. Larger tables are shuffled.
BROADCAST_ROWS = RowLimit("spark.knotwork.broadcastRows", 1_000_000)

# Maximum rows per key that a shuffle join sends to one task. Keys with more are salted.
HOT_KEY_ROWS = RowLimit("spark.knotwork.hotKeyRows", 500_000)

# Row count up to which a graph is not worth distributing across multiple tasks.
TASK_EDGES = RowLimit("spark.knotwork.taskEdges", 50_000)

# Maximum edge count for keeping a Louvain level as plain rows. Larger levels are packed into blocks.
UNPACKED_EDGES = RowLimit("spark.knotwork.unpackedEdges", 250_000)


def partitions_for(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that keeps cores busy without making tasks too small or too large."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / MIN_PARTITION_ROWS)
    )
    return max(1, parallelism, math.ceil(n_rows / MAX_PARTITION_ROWS))


def waves_for(spark: SparkSession, n_rows: int) -> int:
    """Round `partitions_for` up to a multiple of the core count, so the last task wave is full.

    Partition counts below the core count are returned unchanged.
    """
    n_partitions = partitions_for(spark, n_rows)
    n_cores = spark.sparkContext.defaultParallelism
    return (
        n_partitions
        if n_partitions < n_cores
        else math.ceil(n_partitions / n_cores) * n_cores
    )


def iter_block_sizes(spark: SparkSession) -> Iterator[int]:
    """Yield the rows per block for each iteration of a loop that traverses chains within blocks.

    Small blocks keep parallelism high while most rows are unresolved. The remaining rows belong
    to long chains, which cross fewer block boundaries as the block size grows.
    """
    block_size = max(1, TASK_EDGES.get(spark))
    while True:
        yield block_size
        block_size = min(2 * block_size, MAX_PARTITION_ROWS)
