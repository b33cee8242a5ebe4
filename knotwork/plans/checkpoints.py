"""Reliable checkpoints in a shared directory, so that results survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_MAX_ESTIMATE_BITS = 1024


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="knotwork-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory and return it with its lineage truncated.

    Spark deletes the shuffle files as soon as the checkpoint is written. If cleanup were left to
    the garbage collector, shuffle files from every iteration of a loop could accumulate on disk.
    """
    spark = df.sparkSession
    get_shared_dir(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        # A fresh query plan picks up the setting and keeps ``df`` safe to execute again.
        checkpointed = df.select("*").checkpoint()
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return _reset_runaway_estimate(checkpointed)


def checkpoint_with_metrics(
    df: DataFrame, **aggregates: Column | str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and evaluate the named aggregates over it in the same pass."""
    observation = Observation()
    metric_cols = [
        (F.expr(value) if isinstance(value, str) else value).alias(name)
        for name, value in aggregates.items()
    ]
    return checkpoint(df.observe(observation, *metric_cols)), observation.get


def checkpoint_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and count its rows in the same pass."""
    checkpointed, metrics = checkpoint_with_metrics(df, n_rows="count(1)")
    return checkpointed, metrics["n_rows"]


def checkpoint_as_parquet(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` as Parquet, for compression and column pruning on later reads."""
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _reset_runaway_estimate(checkpointed: DataFrame) -> DataFrame:
    """Reset the optimizer's size estimate if it needs more than ``_MAX_ESTIMATE_BITS`` bits.

    A checkpoint inherits the estimate of its source plan, and joins multiply estimates. In a
    loop that self-joins its state, the number of digits doubles with every iteration, until
    planning takes longer than execution.
    """
    dataset = checkpointed._jdf
    estimate = dataset.queryExecution().optimizedPlan().stats().sizeInBytes()
    if int(estimate).bit_length() <= _MAX_ESTIMATE_BITS:
        return checkpointed
    spark = checkpointed.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(dataset.rdd(), dataset.schema()), spark
    )
