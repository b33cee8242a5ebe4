"""Data-parallel training of a small neural network."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from knotwork.llm.kernels.adam import Adam, Weights
from knotwork.llm.tasks import limit_arrow_batch_size


def train_and_average(
    df: DataFrame,
    weights: Weights,
    learning_rate: float,
    train_fn: Callable[[Adam, pa.RecordBatch], int],
) -> Weights:
    """Run one step of iterative parameter mixing (McDonald, Hall and Mann 2010).

    Each partition trains a copy of ``weights`` by calling ``train_fn`` on its batches, which
    returns the number of examples processed. The copies are averaged, weighted by those counts,
    using tree aggregation so that only a few model-sized vectors reach the driver. If ``df`` is
    empty, ``weights`` is returned unchanged.
    """

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        optimizer = Adam(weights, learning_rate)
        n_examples = sum(
            train_fn(optimizer, batch) for batch in batches if batch.num_rows
        )
        if n_examples:
            vector = np.concatenate(
                [*(param.ravel() for param in optimizer.weights.values()), [1.0]]
            )
            yield pa.record_batch({"weighted": [(n_examples * vector).tobytes()]})

    limit_arrow_batch_size(df.sparkSession)
    offsets = np.cumsum([param.size for param in weights.values()])
    vectors = df.mapInArrow(train_partition, "weighted binary").rdd.map(
        lambda row: np.frombuffer(row[0])
    )
    *sums, (n_examples,) = np.split(
        vectors.treeAggregate(np.zeros(offsets[-1] + 1), add, add, 3), offsets
    )
    if not n_examples:
        return weights
    return {
        name: (total / n_examples).reshape(param.shape).astype(param.dtype)
        for (name, param), total in zip(weights.items(), sums)
    }
