"""The Misra-Gries heavy hitters summary, implemented with DataFrame operations."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A task summarises this many rows per counter at a time, or merges this many summaries.
_FAN_IN = 64


def misra_gries(
    df: DataFrame, column: str, position_col: str, n_counters: int
) -> DataFrame:
    """Return ``(<column>, counter)`` for up to ``n_counters`` values, including all heavy hitters.

    For ``n`` rows, a counter underestimates the true count by at most ``n / (n_counters + 1)`` and
    never overestimates it. ``position_col`` must hold a unique number for each row. Blocks of
    consecutive rows are summarised first and then merged in a tree (Agarwal et al. 2012), so no
    stage partitions by value alone and hot keys cause no skew.
    """
    block_id = F.expr(f"{position_col} div {_FAN_IN * n_counters} AS block")
    unit_counts = df.select(
        block_id, F.col(column).alias("value"), F.lit(1).alias("counter")
    )
    summaries = _merge_counters(unit_counts, n_counters)
    n_blocks = unit_counts.select("block").distinct().count()
    while n_blocks > 1:
        n_blocks = math.ceil(n_blocks / _FAN_IN)
        regrouped = summaries.withColumn(
            "block", F.pmod(F.xxhash64("block"), F.lit(n_blocks))
        )
        summaries = _merge_counters(regrouped, n_counters)
    return summaries.select(F.col("value").alias(column), "counter")


def _merge_counters(counters: DataFrame, n_counters: int) -> DataFrame:
    """Sum each block's counters by value, then decrement until at most ``n_counters`` remain."""
    block_window = (
        Window.partitionBy("block")
        .orderBy(F.desc("counter"))
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    decrement = F.coalesce(
        F.nth_value("counter", n_counters + 1).over(block_window), F.lit(0)
    )
    return (
        counters.repartition("block")
        .groupBy("block", "value")
        .agg(F.sum("counter").alias("counter"))
        .withColumn("counter", F.col("counter") - decrement)
        .where("counter > 0")
    )
