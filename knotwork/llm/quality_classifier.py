"""Train a byte-level convolutional network to predict quality from labelled documents.

The network (`knotwork.llm.kernels.byte_cnn`) takes only the UTF-8 bytes of the whole text, so it
needs no tokenizer and is language-agnostic. Scoring is one pass without a shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.llm.columns import select_id_and_text, text_or_empty
from knotwork.llm.kernels.adam import Adam, Weights
from knotwork.llm.kernels.byte_cnn import gradients, init_weights, predict_proba
from knotwork.llm.samples import labelled_sample
from knotwork.llm.tasks import limit_arrow_batch_size
from knotwork.llm.training import train_and_average
from knotwork.plans.checkpoints import checkpoint, checkpoint_counted

# Learning rate for each training round. The per-shard replicas are averaged after every round.
_LEARNING_RATES = (0.03, 0.03, 0.02, 0.01)
_MIN_STEPS_PER_ROUND = 80
_BATCH_SIZE = 16
_EXAMPLES_PER_SHARD = 700

# Move labels this far towards 0.5 to account for label noise.
_LABEL_SMOOTHING = 0.005


@dataclass(frozen=True)
class QualityClassifier:
    """A trained network whose few thousand weights are serialised with each task."""

    weights: Weights

    def score(self, docs: DataFrame, output: str = "score") -> DataFrame:
        """Add the probability of label 1 as column ``output``, replacing it if it exists.

        A null text is scored as an empty string, which is a single chunk of padding. Rows are
        scored independently, including duplicates, and all other columns are preserved.
        """
        weights = self.weights

        @F.arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            return pa.array(predict_proba(weights, texts.to_pylist()))

        limit_arrow_batch_size(docs.sparkSession)
        return docs.withColumn(output, predict_quality(text_or_empty().cast("binary")))


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 4_000,
    seed: int = 0,
) -> QualityClassifier:
    """Train on the full texts of a hash-based sample of at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and a ``label`` column of 0 or 1. Null ids and null labels are
    ignored, and multiple labels for a document are averaged. With no examples, every score is 0.5.
    """
    avg_labels_df = (
        labels.select("doc_id", F.col(label).cast("double").alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    sample_df, n_examples = checkpoint_counted(
        labelled_sample(select_id_and_text(docs), avg_labels_df, max_examples)
    )
    weights = init_weights(seed)
    if n_examples:
        n_shards = math.ceil(n_examples / _EXAMPLES_PER_SHARD)
        repartitioned_df = sample_df.repartition(n_shards).sortWithinPartitions(
            "doc_id"
        )
        shards_df = checkpoint(
            repartitioned_df.select(F.col("text").cast("binary"), "label")
        )
        n_passes = max(
            1, round(_MIN_STEPS_PER_ROUND * _BATCH_SIZE * n_shards / n_examples)
        )
        for round_index, learning_rate in enumerate(_LEARNING_RATES):
            train_fn = partial(
                _train_on_shard, n_passes=n_passes, seed=(seed, round_index)
            )
            weights = train_and_average(shards_df, weights, learning_rate, train_fn)
    return QualityClassifier(weights)


def _train_on_shard(
    optimizer: Adam, batch: pa.RecordBatch, n_passes: int, seed: tuple[int, int]
) -> int:
    rng = np.random.default_rng(seed)
    texts = batch["text"].to_pylist()
    labels = _LABEL_SMOOTHING + (1 - 2 * _LABEL_SMOOTHING) * batch["label"].to_numpy()
    shuffled_indices = np.concatenate(
        [rng.permutation(len(texts)) for _ in range(n_passes)]
    )
    for minibatch in np.array_split(
        shuffled_indices, math.ceil(len(shuffled_indices) / _BATCH_SIZE)
    ):
        optimizer.step(
            gradients(
                optimizer.weights, [texts[i] for i in minibatch], labels[minibatch]
            )
        )
    return len(texts)
