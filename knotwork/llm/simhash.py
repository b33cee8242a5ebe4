"""Near-duplicate detection with SimHash, using Golay-code bucket keys that miss no matching pair.

A fingerprint covers every shingle of a text, with A-Z lowercased. A text with fewer words than
a shingle counts as one shingle. A null or empty text has fingerprint zero, which is matched like
any other. Two fingerprints match if their Hamming distance is at most ``max_distance``, and a
cluster is a connected component of the matches.

Fingerprints are deduplicated before the search, then bucketed by key. Oversized buckets are split
into blocks that are compared pairwise in separate tasks, and each task emits a spanning forest
instead of all its matches. As a result, no cluster of duplicates or near duplicates, however
large, is loaded into a single task or expanded into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.llm.columns import document_key, text_or_empty, unique_column_name
from knotwork.llm.kernels.fingerprints import compute_fingerprint, find_spanning_edges
from knotwork.llm.kernels.golay import MAX_DISTANCE, GolayKeyGenerator
from knotwork.llm.tasks import WorkerSingleton, limit_arrow_batch_size
from knotwork.operators.assignments import join_communities
from knotwork.operators.components import component_labels
from knotwork.plans.checkpoints import checkpoint
from knotwork.plans.joins import Lookup, salted_join
from knotwork.plans.limits import partitions_for

SHINGLE_WORDS = 3
BLOCK_SIZE = 256

_KEYS_PER_FINGERPRINT = 33


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row, ignoring other columns.

    ``component_id`` is the cluster's smallest ``doc_id``, and is null only if all its ids are null.
    Duplicate input rows each produce an output row. No text is shuffled.
    """
    doc_fingerprints = _compute_fingerprints(docs, shingle_words)
    members = _cluster_fingerprints(doc_fingerprints, max_distance)
    representatives = _select_representatives(members).selectExpr(
        "community", "key.doc_id AS component_id"
    )
    components = salted_join(members, representatives, "community").withColumnRenamed(
        "id", "fingerprint"
    )
    labelled = salted_join(doc_fingerprints, components, "fingerprint")
    return labelled.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per `find_near_duplicates` cluster, preserving all columns regardless of name.

    The row with the smallest ``doc_id`` is kept, with nulls ordered last. Ties are broken by a
    hash of the text, and duplicate rows are reduced to one.
    """
    key_col = unique_column_name(docs, "key")
    members = _cluster_fingerprints(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    keys_to_keep = _select_representatives(members).select(F.col("key").alias(key_col))
    keyed_docs = docs.withColumn(key_col, document_key())
    return (
        keyed_docs.dropDuplicates([key_col])
        .join(keys_to_keep, key_col, "semi")
        .drop(key_col)
    )


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash fingerprint of a non-null text as a long."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_fingerprint(value.as_py(), shingle_words) for value in texts],
            pa.int64(),
        )

    return fingerprints(text.cast("binary"))


def link_fingerprints(
    fingerprints: Lookup, max_distance: int = MAX_DISTANCE, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return ``(src, dst)`` edges between the distinct fingerprints in column ``id``.

    The edges have the same connected components as the full set of matching pairs.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"The Golay keys cover distances from 0 to {MAX_DISTANCE} bits."
        )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            src, dst = find_spanning_edges(
                batch["lefts"], batch["rights"], max_distance
            )
            yield pa.record_batch({"src": src, "dst": dst})

    blocks = _blocks(fingerprints, block_size)
    left_blocks = blocks.selectExpr(
        "bucket",
        "block AS low",
        "explode(sequence(block, n_blocks - 1)) AS high",
        "ids AS lefts",
    )
    right_blocks = blocks.selectExpr(
        "bucket",
        "explode(sequence(0L, block)) AS low",
        "block AS high",
        "ids AS rights",
    )
    block_pairs = left_blocks.join(right_blocks, ["bucket", "low", "high"]).select(
        "lefts", "rights"
    )
    return block_pairs.mapInArrow(
        verify_candidates, "src bigint, dst bigint"
    ).distinct()


def _blocks(fingerprints: Lookup, block_size: int) -> DataFrame:
    """Split buckets of 2+ fingerprints into bounded blocks: ``(bucket, n_blocks, block, ids)``."""
    spark = fingerprints.table.sparkSession
    key_generator = WorkerSingleton(spark, GolayKeyGenerator)

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, ids = key_generator.get().keys(batch["id"].to_numpy())
            yield pa.record_batch({"bucket": buckets, "id": ids})

    n_partitions = partitions_for(spark, _KEYS_PER_FINGERPRINT * fingerprints.size)
    ids = fingerprints.table.select("id").repartition(n_partitions)
    entries = ids.mapInArrow(assign_buckets, "bucket bigint, id bigint")
    candidate_buckets = (
        entries.groupBy("bucket")
        .count()
        .where("count > 1")
        .selectExpr("bucket", f"ceil(count / {block_size}) AS n_blocks")
    )
    return checkpoint(
        Lookup.of(candidate_buckets)
        .join(entries, "bucket")
        .groupBy("bucket", "n_blocks", F.expr("pmod(xxhash64(id), n_blocks) AS block"))
        .agg(F.collect_list("id").alias("ids"))
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    fingerprint = simhash(text_or_empty(), shingle_words)
    return checkpoint(
        docs.select(document_key().alias("key"), fingerprint.alias("fingerprint"))
    )


def _cluster_fingerprints(doc_fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``(id, first, community)``: each distinct fingerprint, its first document and cluster."""
    first_doc = F.expr("min(struct(key.doc_id IS NULL AS has_no_id, key)) AS first")
    unique_fingerprints = Lookup.of(
        doc_fingerprints.groupBy(F.col("fingerprint").alias("id")).agg(first_doc)
    )
    components = component_labels(link_fingerprints(unique_fingerprints, max_distance))
    return checkpoint(join_communities(unique_fingerprints.table, components))


def _select_representatives(members: DataFrame) -> DataFrame:
    """Return ``(community, key)`` for the first document in each cluster."""
    return members.groupBy("community").agg(F.min("first")["key"].alias("key"))
