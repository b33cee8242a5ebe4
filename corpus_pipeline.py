"""Five-stage pipeline that turns raw documents into a tokenized training mixture.

Each stage takes the session, the previous stage's output, and the data directory. All stages but
the last return rows from their input with the schema unchanged. Texts are never truncated, and
empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from knotwork.llm.exact_dedup import drop_exact_duplicates
from knotwork.llm.mixing import fit_mixture
from knotwork.llm.quality_rules import drop_low_quality
from knotwork.llm.queries import with_bpe_digests
from knotwork.llm.simhash import drop_near_duplicates
from knotwork.llm.tables import (
    LANGUAGE_WEIGHTS,
    get_default_tokenizer_path,
    train_language_classifier,
    read_table,
)
from knotwork.llm.token_weights import convert_to_word_weights
from knotwork.plans.checkpoints import checkpoint_as_parquet
from knotwork.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the weighted quality rules.

    Null and empty texts are dropped. Duplicate rows get the same result.
    """
    return drop_low_quality(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest id.

    Null texts are treated as empty, null ids sort last, and identical rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, linked by SimHash Hamming distance <= 3.

    Null and empty texts form one cluster, null ids sort last, and identical rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample rows so each language has its target share of the output tokens.

    The total word count is preserved. Null and empty texts have zero weight, and rows with the
    same id and text are sampled identically. Tokens per word are measured over all rows, and the
    language classifier is trained on all labelled documents.
    """
    weights = convert_to_word_weights(
        LANGUAGE_WEIGHTS, docs, "lang", get_default_tokenizer_path()
    )
    return fit_mixture(docs, train_language_classifier(spark, sf_dir), weights).sample(
        docs
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ids and their digests to every row, including duplicates. Null texts have no ids."""
    return with_bpe_digests(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mixing", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, checkpointing each as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_as_parquet(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenized mix."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the result, as Parquet")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
