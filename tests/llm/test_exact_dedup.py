"""Tests that exact deduplication keeps the same rows on the broadcast and shuffle paths."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from knotwork.llm import queries
from knotwork.llm.exact_dedup import (
    get_counter_capacity,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from knotwork.llm.heavy_hitters import misra_gries
from knotwork.plans.joins import MAX_HOT_KEYS
from knotwork.plans.limits import HOT_KEY_ROWS
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_docs_df,
    add_conflicting_columns,
    split_words,
)
from tests.support.checks import assert_matches_sql
from tests.support.frames import make_df


def test_duplicate_groups_match_reference_sql(spark, corpus):
    result = queries.exact_duplicate_groups(spark, corpus.folder)
    assert_matches_sql(result, corpus, queries.EXACT_DUPLICATE_GROUPS_SQL)


def test_misra_gries_error_bound_holds_across_merges(spark):
    rng = random.Random(0)
    values = [rng.choices([-1, -2, n], [35, 22, 43])[0] for n in range(20_000)]
    df = make_df(spark, enumerate(values), "place bigint, item bigint")
    estimates = dict(misra_gries(df, "item", "place", 4).collect())
    counts = Counter(values)

    assert len(estimates) <= 4 and {-1, -2} <= estimates.keys()
    assert all(
        0 <= n - estimates.get(item, 0) <= len(values) / 5 for item, n in counts.items()
    )


@pytest.mark.parametrize("n_counters", [1, 3, 1_000])
def test_kept_rows_are_independent_of_counter_capacity(spark, n_counters):
    texts = [
        "hot" + " " * (n % 7) if n % 3 == 0 else f"cold {n % 50}" for n in range(300)
    ]
    docs = make_docs_df(spark, list(enumerate(texts)))
    expected = sorted({6, *(texts.index(f"cold {n}") for n in range(50))})

    rows = find_exact_duplicates(docs, n_counters).collect()
    assert sorted(row.doc_id for row in rows if row.kept) == expected
    assert {(row.keep_id, row.group_size) for row in rows if row.doc_id % 3 == 0} == {
        (6, 100)
    }
    deduplicated = drop_exact_duplicates(docs, n_counters).collect()
    assert sorted(row.doc_id for row in deduplicated) == expected


def test_counter_capacity_scales_with_row_count_up_to_limit(spark):
    for n_rows in (0, 10**6, 10**9, 5 * 10**10):
        assert n_rows / (get_counter_capacity(spark, n_rows) + 1) <= HOT_KEY_ROWS.get(
            spark
        )
    assert get_counter_capacity(spark, 10**15) == MAX_HOT_KEYS


def test_keeps_one_row_per_group_for_edge_cases(spark):
    rows = find_exact_duplicates(
        add_conflicting_columns(make_docs_df(spark, EDGE_CASE_ROWS))
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    kept_counts = Counter((row.doc_id, row.group_size) for row in rows if row.kept)
    assert kept_counts == Counter([(1, 2), (1, 1), (None, 1), (5, 2), (6, 2), (7, 1)])


def test_groups_equal_those_of_a_plain_dictionary(spark, corpus):
    groups = defaultdict(list)
    for doc_id, text in corpus.texts.items():
        groups["".join(split_words(text))].append((-len(text), doc_id))
    expected = [
        (
            doc_id,
            keep_id,
            len(group),
            doc_id == keep_id,
            hashlib.sha256(key.encode()).hexdigest(),
        )
        for key, group in groups.items()
        for _, keep_id in [min(group)]
        for _, doc_id in group
    ]
    actual = queries.exact_duplicate_groups(spark, corpus.folder).collect()
    assert sorted(actual) == sorted(expected)
