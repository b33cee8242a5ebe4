"""Exact deduplication that avoids shuffling large groups of duplicates.

Texts are duplicates if they are identical after removing whitespace; null text counts as empty.
Each group keeps the row with the most code points, breaking ties by smallest ``doc_id``, nulls
last. If rows still tie, as fully duplicated rows do, exactly one is kept.

A Misra-Gries summary finds candidate hot digests, and an exact count verifies them. The row to
keep for each hot digest (at most ``n_counters`` in total) is broadcast, so its duplicates are
resolved map-side. Any other digest covers at most ``1 / n_counters`` of the rows and is shuffled
as usual. By default ``n_counters`` scales with the table, so these digests never cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from knotwork.llm.columns import WHITESPACE, text_or_empty, unique_column_name
from knotwork.llm.heavy_hitters import misra_gries
from knotwork.plans.checkpoints import checkpoint, checkpoint_counted
from knotwork.plans.joins import MAX_HOT_KEYS
from knotwork.plans.limits import HOT_KEY_ROWS

MIN_COUNTERS = 1_000


def get_counter_capacity(spark: SparkSession, n_rows: int) -> int:
    """Return the number of counters needed to detect every digest too large for a single task.

    `MAX_HOT_KEYS` caps the broadcast size. With default settings the cap is reached at 5e10 rows,
    and any hot digests missed as a result are shuffled as usual.
    """
    return min(max(MIN_COUNTERS, n_rows // HOT_KEY_ROWS.get(spark)), MAX_HOT_KEYS)


def find_exact_duplicates(docs: DataFrame, n_counters: int | None = None) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, digest)`` per row, ignoring other columns.

    ``digest`` is the binary SHA-256 of the text with whitespace removed. Text is never shuffled.
    """
    rows, hot_keys = _compute_digests_and_hot_keys(docs, n_counters)
    hot_rows = rows.join(F.broadcast(hot_keys), "digest")
    window = Window.partitionBy("digest")
    cold_rows = rows.join(F.broadcast(hot_keys), "digest", "anti").withColumns(
        {"winner": F.min("entry").over(window), "group_size": F.count("*").over(window)}
    )
    return hot_rows.unionByName(cold_rows).selectExpr(
        "entry.rank.doc_id",
        "winner.rank.doc_id AS keep_id",
        "group_size",
        "entry.row_no = winner.row_no AS kept",
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame, n_counters: int | None = None) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, preserving all columns of any name."""
    digest_col, best_rank_col, row_number_col = (
        unique_column_name(docs, name) for name in ("digest", "best", "place")
    )
    _, hot_keys = _compute_digests_and_hot_keys(docs, n_counters)
    best_ranks = hot_keys.selectExpr(
        f"digest AS {digest_col}", f"winner.rank AS {best_rank_col}"
    )
    return (
        docs.withColumn(digest_col, _text_digest())
        .join(F.broadcast(best_ranks), digest_col, "left")
        .where(F.col(best_rank_col).isNull() | (F.col(best_rank_col) == _rank()))
        .withColumn(
            row_number_col,
            F.row_number().over(Window.partitionBy(digest_col).orderBy(_rank())),
        )
        .where(F.col(row_number_col) == 1)
        .drop(digest_col, best_rank_col, row_number_col)
    )


def _compute_digests_and_hot_keys(
    docs: DataFrame, n_counters: int | None
) -> tuple[DataFrame, DataFrame]:
    """Checkpoint ``(digest, entry)`` per row and ``(digest, winner, group_size)`` per hot key."""
    entry = F.struct(
        _rank().alias("rank"), F.monotonically_increasing_id().alias("row_no")
    )
    rows, n_rows = checkpoint_counted(
        docs.select(_text_digest().alias("digest"), entry.alias("entry"))
    )
    n_counters = n_counters or get_counter_capacity(docs.sparkSession, n_rows)
    candidates = misra_gries(rows, "digest", "entry.row_no", n_counters)
    hot_keys = (
        rows.join(F.broadcast(candidates), "digest", "semi")
        .groupBy("digest")
        .agg(F.min("entry").alias("winner"), F.count("*").alias("group_size"))
        .where(F.col("group_size") > max(1, n_rows // (n_counters + 1)))
    )
    return rows, checkpoint(hot_keys)


def _text_digest() -> Column:
    text = text_or_empty()
    for char in WHITESPACE:
        text = F.replace(text, F.lit(char), F.lit(""))
    return F.unhex(F.sha2(text, 256))


def _rank() -> Column:
    """Return the sort key for duplicates, under which the row to keep sorts first."""
    return F.struct(
        (-F.length(text_or_empty())).alias("shortness"),
        F.isnull("doc_id").alias("has_no_id"),
        F.col("doc_id").cast("long").alias("doc_id"),
    )
