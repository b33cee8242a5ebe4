"""Deterministic, size-bounded samples for training classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.functions.hashing import uniform_hash
from knotwork.plans.ordering import top_k_per_group


def bounded_sample(df: DataFrame, max_rows: int, *by: str) -> DataFrame:
    """Sample at most ``max_rows`` rows using a hash of the ``by`` columns.

    Rows are prefiltered so that only a few are sorted, regardless of the number of partitions.
    """
    sample_hash = uniform_hash("sample", *by)
    return (
        df.where(sample_hash * df.count() < 2 * max_rows + 20)
        .orderBy(sample_hash)
        .limit(max_rows)
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` documents, each joined to its one ``labels`` row on ``doc_id``.

    Documents that share an id are deduplicated by keeping the text that sorts first.
    """
    sampled_labels = F.broadcast(bounded_sample(labels, max_rows, "doc_id"))
    return top_k_per_group(
        docs.join(sampled_labels, "doc_id"), ["doc_id"], ["text"], 1
    ).drop("place")
