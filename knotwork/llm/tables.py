"""Schemas and readers for the corpus tables, and default settings for the built-in jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from knotwork.llm.domains import DomainClassifier, train_domain_classifier
from knotwork.plans.joins import Lookup
from knotwork.plans.ordering import top_k_per_group

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}

# Target share of training tokens for each language.
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.15, "es": 0.15}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def get_default_tokenizer_path() -> str:
    """Return the byte-level BPE tokenizer's path under the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            "Set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def train_language_classifier(spark: SparkSession, data_dir: str) -> DomainClassifier:
    """Train a language classifier on all documents in ``labels``, deduplicated by id.

    These documents were manually reviewed, so their ``lang`` is reliable. Every source contains
    every language and some documents are multilingual, so weights are set per language and met
    using soft assignments.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    labelled_ids = Lookup.of(
        read_table(spark, data_dir, "labels").select("doc_id").distinct()
    )
    examples = top_k_per_group(
        labelled_ids.join(docs, "doc_id", "semi"), ["doc_id"], ["text"], 1
    )
    return train_domain_classifier(examples, list(LANGUAGE_WEIGHTS), label="lang")
