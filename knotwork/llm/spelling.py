"""Map the spelling variants in a corpus to their canonical forms.

Two words are *neighbors* if their edit distance is one: a single insertion, deletion or
substitution. Their lengths differ by at most one, so a *block* holds the words of one length and
those one character longer. Within a block, `knotwork.llm.kernels.near_words` finds all neighbor
pairs from products of letter counts.

That cost is quadratic in the block size, so oversized blocks are split without losing any pair.
Each block covers the edits in a *window* of positions, initially the whole word. If the edit lies
in one half of the window, the words are identical outside that half. Each half therefore gets its
own blocks, keyed by the characters outside it, and these are split again until they are small.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.llm.columns import select_id_and_text
from knotwork.llm.kernels.near_words import PackedWords
from knotwork.plans.checkpoints import checkpoint_as_parquet, checkpoint_with_metrics
from knotwork.plans.joins import Lookup
from knotwork.plans.pointers import with_roots

LETTERS = "A-Za-zÀ-ÿ"

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Whole blocks are hashed into groups of about this many words. A task processes one group at a time.
_WORDS_PER_GROUP = 50_000

_BLOCK_COLUMNS = ("block", "length", "start", "width")
_NEAR_WORDS_SCHEMA = "word string, n_near bigint, best string, best_n bigint"


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``(doc_id, word)`` for each maximal run of at least ``min_length`` `LETTERS`.

    A-Z is lowercased. Texts are never truncated, and null or empty texts produce no rows.
    Duplicate rows are each processed, null ids are preserved, and other columns are ignored.
    """
    matches = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{min_length},}}"), 0)
    lowercased = F.when(
        F.octet_length("run") == F.length("run"), F.lower("run")
    ).otherwise(F.translate("run", _UPPER_CASE, _UPPER_CASE.lower()))
    raw_words = select_id_and_text(docs).select(
        "doc_id", F.explode(matches).alias("run")
    )
    return raw_words.select("doc_id", lowercased.alias("word"))


def find_spelling_variants(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    dominance: float = 5,
    block_words: int = 1_024,
) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` given one row per ``word`` occurrence.

    Only words with at least ``min_length`` code points and ``n >= min_count`` occurrences are
    included. Null values, empty values and other columns are ignored. ``n_near`` is a word's
    number of neighbors. Its most frequent neighbor, with ties going to the smallest by code point,
    is its ``form`` if that neighbor occurs ``form_n >= dominance * n`` times. Otherwise ``form``
    and ``form_n`` are null. ``root`` is the word reached by following ``form`` transitively. The
    result is empty if no word qualifies. ``block_words`` affects only the execution plan.
    """
    if min_length < 1 or dominance <= 1:
        raise ValueError("min_length must be at least 1, and dominance more than 1.")
    vocabulary = Lookup.of(
        occurrences.groupBy("word")
        .agg(F.count_if(F.length("word") >= min_length).alias("n"))
        .where(F.col("n") >= max(1, min_count))
    )
    has_form = F.col("best_n") >= dominance * F.col("n")
    word_forms = find_nearest_words(vocabulary, block_words).select(
        "word",
        "n",
        "n_near",
        F.when(has_form, F.col("best")).alias("form"),
        F.when(has_form, F.col("best_n")).alias("form_n"),
    )
    word_forms = checkpoint_as_parquet(word_forms)
    return (
        _resolve_form_roots(word_forms)
        .join(word_forms, "form", "left")
        .selectExpr(
            "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
        )
    )


def find_nearest_words(vocabulary: Lookup, block_words: int) -> DataFrame:
    """Add neighbor statistics to a materialized ``(word, n)`` vocabulary.

    ``n_near`` is the number of neighbors, ``best`` the most frequent one and ``best_n`` its count.
    """
    entries, n_entries = _assign_blocks(vocabulary, block_words)
    group_key = F.pmod("block", F.lit(max(1, math.ceil(n_entries / _WORDS_PER_GROUP))))
    return (
        entries.groupBy(group_key)
        .applyInArrow(_find_nearest_in_blocks, _NEAR_WORDS_SCHEMA)
        .unionByName(vocabulary.table, allowMissingColumns=True)
        .groupBy("word")
        .agg(
            F.expr("max(n) AS n"),
            F.expr("coalesce(sum(n_near), 0) AS n_near"),
            F.expr("min(if(best IS NULL, NULL, struct(-best_n, best))).best AS best"),
            F.expr("max(best_n) AS best_n"),
        )
    )


def _resolve_form_roots(word_forms: DataFrame) -> Lookup:
    """Return ``(form, root)`` for each word that is another word's form.

    Long words count as multiple rows in the lookup's size estimate.
    """
    forms, metrics = checkpoint_with_metrics(
        word_forms.select("word", "form").join(
            word_forms.selectExpr("form AS word").distinct(), "word", "semi"
        ),
        size="coalesce(sum(1 + octet_length(word) div 8), 0)",
    )
    roots = with_roots(Lookup(forms, metrics["size"]), "word", "form")
    return roots.select("word AS form", "root")


def _assign_blocks(vocabulary: Lookup, block_words: int) -> tuple[DataFrame, int]:
    """Return one row per word and block it belongs to, plus an upper bound on the row count.

    ``length`` is the length of a block's shorter words, and its window spans ``width`` of their
    positions from ``start``. Single-position windows are not split, as the alphabet size bounds
    their blocks.
    """
    outside_window_expr = "left(word, start), right(word, length - start - width)"
    split_window_expr = """inline(array(
        struct(start, int(width div 2) AS width),
        struct(int(start + width div 2) AS start, int(width - width div 2) AS width)
    ))"""
    lengths_expr = "explode(array(length(word), length(word) - 1)) AS length"
    entries = Lookup(
        vocabulary.table.selectExpr("*", lengths_expr).selectExpr(
            "*", "0 AS start", "length AS width"
        ),
        2 * vocabulary.size,
    )
    final_blocks, n_entries = [], 0
    while True:
        keyed = entries.table.selectExpr(
            "*", f"xxhash64(length, start, width, {outside_window_expr}) AS block"
        )
        block_sizes = keyed.where("width > 1").groupBy("block").count()
        oversized = Lookup.of(
            block_sizes.where(f"count > {block_words}").select("block")
        )
        final_blocks.append(oversized.join(keyed, "block", "anti"))
        n_entries += entries.size
        if not oversized.size:
            return reduce(DataFrame.unionByName, final_blocks), n_entries
        split_entries = oversized.join(keyed, "block", "semi").selectExpr(
            "word", "n", "length", split_window_expr
        )
        entries = Lookup.of(split_entries)


def _find_nearest_in_blocks(entries: pa.Table) -> pa.Table:
    """Return each word's neighbor count and most frequent neighbor within complete blocks.

    To avoid double counting, a pair is counted only in the block whose window contains its first
    differing position.
    """
    entries = entries.append_column("size", pc.utf8_length(entries["word"]))
    entries = entries.sort_by(
        [(name, "ascending") for name in (*_BLOCK_COLUMNS, "size")]
    )
    keys = np.stack([entries[name].to_numpy() for name in _BLOCK_COLUMNS])
    block_ids = np.cumsum(np.diff(keys, prepend=keys[:, :1]).any(axis=0))
    _, length, start, width = keys
    words = PackedWords(entries["word"].to_pylist())
    block_ends = np.where(
        words.lengths == length, np.searchsorted(block_ids, block_ids, "right"), 0
    )

    frequency_order = pc.sort_indices(
        entries, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    ranks = np.argsort(frequency_order)
    n_near = np.zeros(len(entries), np.int64)
    best_rank = np.full(len(entries), len(entries))
    for left, right, edit_pos in words.near_pairs(block_ends):
        window_offset = np.minimum(edit_pos, length[left] - 1) - start[left]
        in_window = (0 <= window_offset) & (window_offset < width[left])
        for word_idx, neighbor_idx in ((left, right), (right, left)):
            np.add.at(n_near, word_idx[in_window], 1)
            np.minimum.at(
                best_rank, word_idx[in_window], ranks[neighbor_idx[in_window]]
            )

    matched_idx = np.flatnonzero(n_near)
    best = entries.take(frequency_order[best_rank[matched_idx]])
    columns = [
        entries["word"].take(matched_idx),
        n_near[matched_idx],
        best["word"],
        best["n"],
    ]
    return pa.table(columns, names=["word", "n_near", "best", "best_n"])
