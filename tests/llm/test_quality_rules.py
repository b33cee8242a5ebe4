"""Tests for exact quality counts, unsupervised accuracy estimation and clean text retention."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from knotwork.llm import queries
from knotwork.llm.label_model import BAD, MAX_COLLECTED_PATTERNS, fit_label_model
from knotwork.llm.quality_rules import RULES, Rule, assess_quality
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_docs_df,
    junk,
    prose,
    add_conflicting_columns,
)
from tests.support.checks import assert_matches_sql
from tests.support.frames import collect_as_dict, settings


def test_base_counts_match_their_sql(spark, corpus):
    result_df = queries.quality_verdicts(spark, corpus.folder)
    counts_df = result_df.drop("kept", "quality_probability")
    assert_matches_sql(counts_df, corpus, queries.BASE_QUALITY_COUNTS_SQL)
    assert result_df.where("kept IS NULL OR kept AND base_failed").isEmpty()


def test_verdicts_match_held_out_labels(spark, labelled_corpus):
    verdicts_df = queries.quality_verdicts(spark, labelled_corpus.folder).where(
        "NOT base_failed"
    )
    kept_by_id = collect_as_dict(verdicts_df, "kept", "doc_id")
    labels = labelled_corpus.rows("SELECT doc_id, quality FROM labels")
    confusion_matrix = Counter(
        (quality, kept_by_id[doc_id])
        for doc_id, quality in labels
        if doc_id in kept_by_id
    )
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_label_model_recovers_known_accuracies(spark):
    rng = np.random.default_rng(0)
    accuracy_on_good = [0.95, 0.9, 0.8, 0.7, 0.55]
    accuracy_on_bad = [0.7, 0.9, 0.85, 0.6, 0.5]
    true_labels = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    is_correct = rng.random((20_000, 5)) < np.where(
        true_labels > 0, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct, true_labels, -true_labels) * (
        rng.random((20_000, 5)) < 0.8
    )
    votes_df = spark.createDataFrame(zip(votes.tolist()), "votes array<int>")
    model = fit_label_model(votes_df, 5)

    assert model.good_share == pytest.approx(0.7, abs=0.03)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)
    sample_rows = votes_df.select("votes", model.probability(F.col("votes"))).take(20)
    for pattern, probability in sample_rows:
        assert model.beliefs({tuple(pattern): 1}) == pytest.approx([probability])


def test_distributed_fit_matches_driver_fit_with_many_rules(spark):
    rng = np.random.default_rng(1)
    true_labels = np.where(rng.random((1_000, 1)) < 0.6, 1, -1)
    votes = true_labels * rng.choice([1, 0, -1], (1_000, 30), p=[0.7, 0.2, 0.1])
    votes_df = spark.createDataFrame(zip(votes.tolist()), "votes array<int>")
    driver_model = fit_label_model(votes_df, 30)
    with settings(spark, {MAX_COLLECTED_PATTERNS.key: "0"}):
        assert fit_label_model(votes_df, 30).parameters == pytest.approx(
            driver_model.parameters
        )
    assert driver_model.good_share == pytest.approx(np.mean(true_labels > 0), abs=0.005)
    with pytest.warns(UserWarning, match="not settled"):
        fit_label_model(votes_df, 30, max_steps=1)


def test_supports_custom_rules(spark):
    rules = [
        *RULES,
        Rule("line_length", "n_words > 5 * n_lines", "n_words < 2 * n_lines"),
    ]
    docs_df = make_docs_df(
        spark, list(enumerate([*map(prose, range(40)), *map(junk, range(10))]))
    )
    verdicts_df, model = assess_quality(docs_df, rules)
    assert len(model.accuracy_on_good) == len(rules)
    assert collect_as_dict(verdicts_df, "kept", "doc_id") == {
        doc_id: doc_id < 40 for doc_id in range(50)
    }


@pytest.mark.parametrize("n_junk", [0, 30, 300])
def test_single_negative_vote_does_not_reject_clean_text(spark, n_junk):
    repetitive_texts = [prose(n, 200) + "\nLa la." * 15 for n in range(10)]
    texts = [*repetitive_texts, *map(prose, range(10, 100)), *map(junk, range(n_junk))]
    rows = assess_quality(
        make_docs_df(spark, list(enumerate(texts)))
    ).verdicts.collect()
    assert all(BAD in row.votes for row in rows if row.doc_id < 10)
    assert sorted(row.doc_id for row in rows if row.kept) == list(range(100))


def test_assigns_verdict_to_every_edge_case_row(spark):
    docs_df = add_conflicting_columns(make_docs_df(spark, EDGE_CASE_ROWS))
    actual = assess_quality(docs_df).verdicts.select("doc_id", "kept").collect()
    assert Counter(actual) == Counter(
        (doc_id, bool(text)) for doc_id, text in EDGE_CASE_ROWS
    )


def test_verdicts_match_reference_expectation_maximisation(spark):
    texts = [
        *map(prose, range(60)),
        *map(junk, range(20)),
        prose(1, 25),
        prose(2) + " # *" * 20,
    ]
    rows = assess_quality(
        make_docs_df(spark, list(enumerate(texts)))
    ).verdicts.collect()
    votes = np.array([row.votes for row in rows])
    is_positive, is_negative = votes > 0, votes < 0

    p_good = p_bad = np.zeros(len(rows))
    for _ in range(1_000):
        accuracy_on_good = (p_good @ is_positive + 4 * 0.98) / (
            p_good @ (is_positive | is_negative) + 4
        )
        accuracy_on_bad = np.maximum(
            (p_bad @ is_negative + 4 * 0.35)
            / (p_bad @ (is_positive | is_negative) + 4),
            1 - accuracy_on_good,
        )
        joint_good = (p_good.sum() + 1) * np.prod(
            accuracy_on_good**is_positive * (1 - accuracy_on_good) ** is_negative,
            axis=1,
        )
        joint_bad = (p_bad.sum() + 1) * np.prod(
            accuracy_on_bad**is_negative * (1 - accuracy_on_bad) ** is_positive, axis=1
        )
        p_good, p_bad = joint_good / (joint_good + joint_bad), joint_bad / (
            joint_good + joint_bad
        )
    assert [row.quality_probability for row in rows] == pytest.approx(p_good, abs=1e-5)
    assert all(
        row.kept == (p >= 0.5 and not row.base_failed) for row, p in zip(rows, p_good)
    )
