"""Tests that the join-based filter audit matches applying the filters in every order."""

import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from knotwork.llm import queries
from knotwork.llm.filter_audit import (
    DuplicateFilter,
    audit_filter_orders,
    compute_filter_failures,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_docs_df,
    add_conflicting_columns,
    split_words,
)
from tests.support.frames import make_df


def reference_audit(rows, filter_names, label_names):
    """Apply every filter permutation to rows of ``(partition, failed filter names, labels)``."""
    partitions = defaultdict(list)
    steps = []
    shapley = Counter()
    for partition, *row in rows:
        partitions[partition].append(row)
    for partition, partition_rows in partitions.items():
        for order in permutations(filter_names):
            remaining = partition_rows
            for step, name in enumerate(order, 1):
                removed = [labels for failures, labels in remaining if name in failures]
                remaining = [row for row in remaining if name not in row[0]]
                redundant = sum(
                    name in failures for failures, _ in partition_rows
                ) - len(removed)
                unique = sum(failures == {name} for failures, _ in partition_rows)
                removed_by_label = [
                    sum(label in labels for labels in removed) for label in label_names
                ]
                counts = (
                    len(remaining),
                    len(removed),
                    redundant,
                    unique,
                    *removed_by_label,
                )
                steps.append((partition, "".join(order), step, *counts, name))
                shapley[partition, name] += len(removed)
    return sorted((*row[:-1], shapley[row[0], row[-1]], row[-1]) for row in steps)


def get_failed_filters(text, seen):
    words = split_words(text)
    failure_flags = [
        len(words) < 200,
        100 * len(set(words)) < 50 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        re.search("[#$%&*|]", text),
        text in seen,
    ]
    seen.add(text)
    return {name for name, failed in zip("ABCDE", failure_flags) if failed}


def test_five_filters_in_all_orders(spark, corpus):
    seen = set()
    rows = [
        (
            source or "",
            get_failed_filters(text or "", seen),
            {("good", quality), ("toxic", toxic)},
        )
        for source, text, quality, toxic in corpus.rows(
            "SELECT source, text, quality, toxic FROM documents LEFT JOIN labels USING (doc_id) "
            "ORDER BY doc_id"
        )
    ]
    result = queries.filter_interactions(spark, corpus.folder)
    assert [dtype for _, dtype in result.dtypes[:-1]] == ["string", "string", "int"] + [
        "bigint"
    ] * 7
    assert sorted(result.collect()) == reference_audit(
        rows, "ABCDE", [("good", 1), ("toxic", 1)]
    )


def test_edge_case_rows_and_large_duplicate_group(spark, large_joins):
    rows = [*EDGE_CASE_ROWS, *((doc_id, "copy") for doc_id in range(100, 160))]
    docs = add_conflicting_columns(make_docs_df(spark, rows)).selectExpr(
        "*", "doc_id % 2 AS part"
    )
    filters = {
        "s": F.length("text") < 5,
        "r": DuplicateFilter(F.col("text")),
        "i": F.col("doc_id") > 6,
    }
    failures = compute_filter_failures(docs, filters, part="part")
    marked_df = make_df(spark, [(7,), (7,), (101,), (None,), (404,)], "doc_id bigint")

    def get_failures(doc_id, text):
        failure_flags = [
            text is not None and len(text) < 5,
            (doc_id or 0) > 100,
            (doc_id or 0) > 6,
        ]
        return {name for name, failed in zip(filters, failure_flags) if failed}

    ref_rows = [
        ("" if n is None else str(n % 2), get_failures(n, text), {n in (7, 101)})
        for n, text in rows
    ]
    actual = audit_filter_orders(failures, {"marked": marked_df})
    assert sorted(actual.collect()) == reference_audit(ref_rows, filters, [True])
    assert failures.survivors("s", "i").count() == sum(
        not row[1] & {"s", "i"} for row in ref_rows
    )


def test_rejects_too_many_filters(spark):
    with pytest.raises(ValueError, match="from 1 to 7"):
        compute_filter_failures(
            make_docs_df(spark, []), dict.fromkeys("abcdefgh", F.lit(True))
        )
