"""Tests for domain classification and fitting sampling rates to target token shares."""

from collections import Counter

import numpy as np
import pytest

from knotwork.llm import queries
from knotwork.llm.domains import train_domain_classifier
from knotwork.llm.mixing import fit_mixture
from knotwork.llm.tables import LANGUAGE_WEIGHTS
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_docs_df,
    prose,
    add_conflicting_columns,
    split_words,
)
from tests.support.frames import make_df, collect_as_dict

DOMAINS = ["en", "de", "fr"]


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [(prose(n, 400, lang), lang) for n in range(10) for lang in DOMAINS]
    rows += [(None, "en"), (prose(1), None), (prose(1, lang="es"), "es")]
    return train_domain_classifier(
        make_df(spark, rows, "text string, domain string"), DOMAINS
    )


@pytest.fixture(scope="module")
def blended(spark):
    """Build a corpus of 70% English, 20% German and 10% evenly mixed documents."""
    lang_pairs = [("en", "en")] * 7 + [("de", "de")] * 2 + [("en", "de")]
    texts = [
        " ".join(prose(n, 30, lang) for lang in lang_pairs[n % 10])
        for n in range(1_000)
    ]
    return make_docs_df(spark, list(enumerate(texts)))


def expected_tokens(rows):
    return sum(row.rate * row.n_tokens * np.array(row.posteriors) for row in rows)


def test_sampling_rates_achieve_language_weights(spark, labelled_corpus):
    rows = queries.mixing_rates(spark, labelled_corpus.folder).collect()
    posteriors = np.array(
        [[row[f"posterior_{lang}"] for lang in LANGUAGE_WEIGHTS] for row in rows]
    )
    tokens, rates = np.array([(row.n_tokens, row.rate) for row in rows]).T
    shares = (rates * tokens) @ posteriors / tokens.sum()
    assert rates.min() >= 0
    assert shares == pytest.approx(list(LANGUAGE_WEIGHTS.values()), rel=1e-3)

    held_out = labelled_corpus.rows(
        "SELECT doc_id, lang FROM documents ANTI JOIN labels USING (doc_id)"
    )
    predicted = {
        row.doc_id: list(LANGUAGE_WEIGHTS)[i]
        for row, i in zip(rows, posteriors.argmax(1))
    }
    assert np.mean([predicted[doc_id] == lang for doc_id, lang in held_out]) > 0.9


def test_every_document_gets_a_rate(spark, corpus):
    rows = queries.mixing_rates(spark, corpus.folder).collect()
    assert collect_as_dict(rows, "n_tokens", "doc_id") == {
        doc_id: len(split_words(text)) for doc_id, text in corpus.texts.items()
    }
    assert all(row.rate >= 0 and abs(row.n_copies - row.rate) < 1 for row in rows)


def test_weights_mixed_docs_by_posterior_and_ignores_absent_domain(classifier, blended):
    mixture = fit_mixture(
        blended, classifier, {"en": 1, "de": 1, "fr": 5}, token_budget=50_000
    )
    rows = sorted(mixture.rates().collect())
    assert expected_tokens(rows)[:2] == pytest.approx([25_000, 25_000], rel=1e-3)
    assert 0.05 < rows[9].posteriors[0] < 0.95
    assert rows[0].rate < rows[9].rate < rows[8].rate

    sample_counts = Counter(row.doc_id for row in mixture.sample(blended).collect())
    assert sample_counts == Counter(collect_as_dict(rows, "n_copies", "doc_id"))
    assert 60 * sample_counts.total() == pytest.approx(50_000, rel=0.06)


def test_rates_are_clipped_for_infeasible_targets(classifier, blended, caplog):
    mixture = fit_mixture(blended, classifier, {"de": 1}, max_rate=2, tolerance=0.05)
    rows = sorted(mixture.rates().collect())
    assert {row.rate for row in rows[::10]} == {0}
    assert {row.rate for row in rows[8::10]} == {2}
    assert list(mixture.expected.values()) == pytest.approx(expected_tokens(rows)[:2])
    assert "but reached" in caplog.text


def test_mixture_includes_all_edge_case_rows(spark, classifier):
    docs = add_conflicting_columns(make_docs_df(spark, EDGE_CASE_ROWS))
    mixture = fit_mixture(docs, classifier, {"en": 150, "de": 1}, tolerance=0.01)
    rows = mixture.rates().collect()
    assert Counter((row.doc_id, row.n_tokens) for row in rows) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text in EDGE_CASE_ROWS
    )
    assert expected_tokens(rows)[:2] == pytest.approx(
        list(mixture.wanted.values()), rel=0.01
    )
    assert mixture.sample(docs).count() == sum(row.n_copies for row in rows)


def test_posteriors_match_reference_naive_bayes(spark):
    counts = {
        "en": Counter("a a a b c".split()),
        "de": Counter("b c c d d d d".split()),
    }
    rows = [(" ".join(words.elements()), domain) for domain, words in counts.items()]
    model = train_domain_classifier(
        make_df(spark, rows, "text string, domain string"), [*counts]
    )
    actual = (
        model.posteriors(make_docs_df(spark, [(1, "a c c unknown")])).first().posteriors
    )

    word_totals = sum(counts.values(), Counter())
    priors = np.array([6, 8]) / 14
    shares = [
        [words[word] / word_totals[word] for words in counts.values()] for word in "acc"
    ]
    unnormalized = priors * np.prod(0.1 + 0.9 * np.array(shares) / priors, axis=0)
    assert actual == pytest.approx(unnormalized / unnormalized.sum())


def test_rates_match_least_squares_solution_nearest_to_one(classifier, blended):
    mixture = fit_mixture(blended, classifier, {"en": 3, "de": 2}, tolerance=1e-4)
    rows = mixture.rates().collect()
    posteriors = np.array([row.posteriors[:2] for row in rows])
    tokens = posteriors.T * [row.n_tokens for row in rows]
    residuals = list(mixture.wanted.values()) - tokens.sum(axis=1)
    expected = 1 + posteriors @ np.linalg.solve(tokens @ posteriors, residuals)
    assert [row.rate for row in rows] == pytest.approx(expected, rel=1e-3)
