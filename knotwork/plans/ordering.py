"""Ranking and ordering helpers that avoid sorting a large table or group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from knotwork.plans.checkpoints import checkpoint
from knotwork.plans.joins import Lookup


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``place``.

    Spark applies a row-number limit of up to 1,000 on both sides of the shuffle, so a skewed
    group sends only ``k`` rows from each input partition.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn("place", row_number).where(f"place <= {k}")


def with_running_sum(
    rows: Lookup,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    column: str,
) -> DataFrame:
    """Add ``running``: the cumulative sum of ``column`` per group, including the current row.

    ``order_cols`` must define a total order. Inputs above the broadcast limit are range
    partitioned, so a large group is summed by many tasks. Only the first group of a partition can
    start in an earlier one, so at most one offset row per partition is broadcast.
    """

    def cumulative_sum(*keys: str) -> Column:
        window = Window.partitionBy(*keys).orderBy(*order_cols)
        return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0))

    if rows.is_small:
        return rows.table.withColumn("running", cumulative_sum(*group_cols))
    partitioned = checkpoint(
        rows.table.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    preceding_sum = F.sum("_part").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    ) - F.col("_part")
    offsets = (
        partitioned.groupBy(*group_cols, "_range")
        .agg(F.sum(column).alias("_part"))
        .select(*group_cols, "_range", preceding_sum.alias("_carried"))
        .where("_carried <> 0")
    )
    return (
        partitioned.join(F.broadcast(offsets), [*group_cols, "_range"], "left")
        .withColumn(
            "running",
            cumulative_sum(*group_cols, "_range") + F.coalesce("_carried", F.lit(0)),
        )
        .drop("_range", "_carried")
    )


def with_previous(df: DataFrame, column: str) -> DataFrame:
    """Add ``previous``: the next smaller value in a column of distinct values, or null if none.

    The values are range partitioned. Only each partition's maximum passes through a global
    window and is broadcast for use by the next partition.
    """
    partitioned = checkpoint(
        df.repartitionByRange(column).withColumn("_range", F.spark_partition_id())
    )
    boundaries = (
        partitioned.groupBy("_range")
        .agg(F.max(column).alias("_last"))
        .select(
            "_range", F.lag("_last").over(Window.orderBy("_range")).alias("_carried")
        )
    )
    local_lag = F.lag(column).over(Window.partitionBy("_range").orderBy(column))
    return (
        partitioned.join(F.broadcast(boundaries), "_range")
        .withColumn("previous", F.coalesce(local_lag, "_carried"))
        .drop("_range", "_carried")
    )
