"""Tests that word pairs match exactly once for any blocking and resolve to their forms and roots."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

from knotwork.llm import spelling
from knotwork.llm.kernels import near_words
from knotwork.llm.spelling import extract_words, find_spelling_variants
from knotwork.llm.tables import read_table
from knotwork.plans.joins import Lookup
from tests.llm.corpus import EDGE_CASE_ROWS, make_docs_df, add_conflicting_columns
from tests.support.frames import make_df


def reference_letter_runs(text):
    return [
        run.encode().lower().decode() for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def is_one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def reference_variants(occurrences, min_length=6, min_count=5):
    all_counts = Counter(word for word in occurrences if len(word or "") >= min_length)
    counts = {word: count for word, count in all_counts.items() if count >= min_count}
    neighbors = defaultdict(set)
    deletion_index = defaultdict(set)
    for word in counts:
        for position in range(len(word)):
            deletion_key = word[:position] + word[position + 1 :]
            for neighbor in deletion_index[position, deletion_key] | (
                {deletion_key} if deletion_key in counts else set()
            ):
                neighbors[word].add(neighbor)
                neighbors[neighbor].add(word)
            deletion_index[position, deletion_key].add(word)
    top_neighbor = {
        word: min(neighbors[word], key=lambda w: (-counts[w], w), default=None)
        for word in counts
    }
    preferred_form = {
        word: (
            top_neighbor[word]
            if counts.get(top_neighbor[word], 0) >= 5 * counts[word]
            else None
        )
        for word in counts
    }

    def find_root(word):
        return find_root(preferred_form[word]) if preferred_form[word] else word

    return sorted(
        (
            w,
            preferred_form[w],
            find_root(w),
            counts[w],
            len(neighbors[w]),
            counts.get(preferred_form[w]),
        )
        for w in counts
    )


def make_similar_words(n_words, alphabet="abáA"):
    """Generate words from a small alphabet so many are similar, anagrams or share letter counts."""
    rng = random.Random(0)
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 7))) for _ in range(n_words)]


def test_letter_count_filter_keeps_all_pairs_one_edit_apart(monkeypatch):
    monkeypatch.setattr(near_words, "_TILE_COLUMNS", 50)
    monkeypatch.setattr(near_words, "_PAIRS_AT_A_TIME", 500)
    monkeypatch.setattr(near_words, "_LETTERS_AT_A_TIME", 900)
    words = sorted(
        {word for word in make_similar_words(1_500) if len(word) in (4, 5)}, key=len
    )
    batches = near_words.PackedWords(words).near_pairs(np.full(len(words), len(words)))
    actual = sorted(
        pair
        for left_indices, right_indices, _ in batches
        for pair in zip(left_indices, right_indices)
    )
    index_pairs = combinations(range(len(words)), 2)
    assert actual == [
        (a, b) for a, b in index_pairs if is_one_edit_apart(words[a], words[b])
    ]


def test_variants_of_a_corpus(spark, corpus):
    expected = reference_variants(
        [word for text in corpus.texts.values() for word in reference_letter_runs(text)]
    )
    result_df = find_spelling_variants(
        extract_words(read_table(spark, corpus.folder, "documents"))
    )
    assert sorted(result_df.collect()) == expected


def test_split_blocks_count_each_pair_once(spark, large_joins):
    words = make_similar_words(6_000)
    occurrences_df = make_df(spark, zip(words), "word string")
    result_df = find_spelling_variants(
        occurrences_df, min_length=1, min_count=1, block_words=8
    )
    assert sorted(result_df.collect()) == reference_variants(
        words, min_length=1, min_count=1
    )


def test_block_size_is_bounded_for_words_with_long_common_prefix(spark):
    words_df = spark.range(10_000, 14_000).selectExpr(
        "concat('unbelievable', id) AS word", "1L AS n"
    )
    assignments_df, _ = spelling._assign_blocks(Lookup.of(words_df), block_words=100)
    assert (
        assignments_df.groupBy("block").count().agg({"count": "max"}).first()[0] <= 100
    )


def test_handles_ties_chains_and_very_long_words(spark):
    long_word = "ab" * 100_000
    counts = {
        "colour": 5,
        "colours": 25,
        "colourá": 25,
        "xcolours": 125,
        None: 9,
        "": 9,
    }
    counts |= {long_word: 25, long_word[1:]: 5, f"{long_word[:-2]}ba": 5}
    counts_df = make_df(spark, counts.items(), "word string, n bigint")
    result_df = find_spelling_variants(
        counts_df.selectExpr("word", "explode(sequence(1, n)) AS form")
    )
    assert {row.word: row[1:] for row in result_df.collect()} == {
        "colour": ("colours", "xcolours", 5, 2, 25),
        "colours": ("xcolours", "xcolours", 25, 3, 125),
        "colourá": (None, "colourá", 25, 2, None),
        "xcolours": (None, "xcolours", 125, 1, None),
        long_word: (None, long_word, 25, 1, None),
        long_word[1:]: (long_word, long_word, 5, 1, 25),
        f"{long_word[:-2]}ba": (None, f"{long_word[:-2]}ba", 5, 0, None),
    }


def test_extracts_words_from_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (8, "ÉCOLE×x Straße_İb")]
    actual = extract_words(add_conflicting_columns(make_docs_df(spark, rows))).collect()
    assert actual == [
        (doc_id, word) for doc_id, text in rows for word in reference_letter_runs(text)
    ]
