"""Tests for the GRU equations, exact token counts and gains over the unigram baseline."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from knotwork.llm import queries
from knotwork.llm.kernels import gru
from knotwork.llm.kernels.lexicon import N_SHAPES, Lexicon, get_token_shapes
from knotwork.llm.language_model import train_language_model
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_docs_df,
    prose,
    add_conflicting_columns,
    split_words,
)
from tests.support.frames import collect_sorted

N_SYMBOLS = 32**2


@pytest.fixture(scope="module")
def weights():
    rng = np.random.default_rng(0)
    initial = gru.init_weights(np.ones(N_SYMBOLS), n_units=4, seed=0)
    return {
        name: param + rng.normal(0, 0.5, param.shape) for name, param in initial.items()
    }


def reference_log_likelihood(weights, symbols):
    state = np.zeros(weights["input"].shape[-1])
    total = 0
    for previous, symbol in zip([gru.END_SYMBOL, *symbols], symbols):
        input_proj = weights["input"][previous]
        hidden_proj = state @ weights["recurrent"]
        update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, member_id = divmod(symbol, len(weights["classes"]))
        for layer, target in (
            (weights["classes"], class_id),
            (weights["members"][class_id], member_id),
        ):
            logits = layer @ [*state, 1]
            total += logits[target] - np.log(np.exp(logits).sum())
    return total


def reference_tokenize(text):
    return [*split_words((text or "").encode().lower().decode()), None]


def reference_counts(text, counts):
    tokens = reference_tokenize(text)
    total = counts.total() + 0.5 * (len(counts) + 1)
    base_score = sum(math.log10((counts[token] + 0.5) / total) for token in tokens)
    return (
        len(tokens),
        sum(token in counts for token in tokens),
        pytest.approx(base_score, rel=1e-9),
    )


def test_state_is_carried_across_windows_but_not_across_texts(weights, monkeypatch):
    monkeypatch.setattr(gru, "_SCORING_WINDOW_SYMBOLS", 16)
    rng = np.random.default_rng(1)
    texts = [
        [*rng.integers(1, N_SYMBOLS, n), gru.END_SYMBOL]
        for n in (0, 60, 3, 41, 0, 55, 9, 30)
    ]
    offsets = np.cumsum([0, *map(len, texts)])
    actual = gru.log_likelihoods(
        weights, np.concatenate(texts).astype(np.int16), offsets
    )
    assert actual == pytest.approx(
        [reference_log_likelihood(weights, text) for text in texts]
    )


@pytest.mark.parametrize("name", ["input", "recurrent", "classes", "members"])
@pytest.mark.parametrize("product_rows", [2, 1_000])
def test_gradients_match_finite_differences(weights, monkeypatch, name, product_rows):
    monkeypatch.setattr(gru, "_PRODUCT_ROWS", product_rows)
    texts = [[5, 900, 5, gru.END_SYMBOL], [77, 5, gru.END_SYMBOL]]
    targets = np.concatenate(texts).astype(np.int16)[:, None]
    grads, _ = gru.gradients(weights, np.roll(targets, 1), targets, np.zeros((4, 1)))
    delta = np.random.default_rng(2).normal(0, 1e-6, weights[name].shape)
    ll_plus, ll_minus = (
        sum(
            reference_log_likelihood({**weights, name: weights[name] + step}, text)
            for text in texts
        )
        for step in (delta, -delta)
    )
    assert (grads[name] * delta).sum() == pytest.approx(
        (ll_minus - ll_plus) / 2 / len(targets), rel=1e-4
    )


def test_smoothed_token_counts_sum_to_symbol_mass():
    counts = {"": 3, **dict(Counter(prose(0, 20_000).split()).most_common())}
    tokens = pa.array(list(counts))
    n = np.array(list(counts.values()))
    masses = np.bincount(get_token_shapes(tokens), n + 0.5, N_SHAPES)
    lexicon = Lexicon(tokens[:900], n[:900], masses, N_SYMBOLS)
    residual_mass = lexicon.masses - np.bincount(
        lexicon.symbols(tokens), n + 0.5, N_SYMBOLS
    )
    assert Counter(residual_mass) == {0: N_SYMBOLS - N_SHAPES, 0.5: N_SHAPES}


def test_counts_are_exact_and_context_helps(spark, corpus):
    held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 1 for doc_id in corpus.texts}
    train_texts = (
        text for doc_id, text in corpus.texts.items() if not held_out[doc_id]
    )
    counts = Counter(
        token for text in train_texts for token in reference_tokenize(text)
    )
    rows = sorted(queries.language_model_scores(spark, corpus.folder).collect())

    assert [(row.doc_id, row.held_out) for row in rows] == list(held_out.items())
    for row, text in zip(rows, corpus.texts.values()):
        assert (row.n_tokens, row.n_known, row.base_score) == reference_counts(
            text, counts
        )
        assert row.train_tokens == counts.total() and -math.inf < row.score < 0
    if len(rows) > 100:
        assert (
            np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.9
        )


def test_word_order_is_learned(spark):
    words = [f"w{n}" for n in range(20)] * 10
    model = train_language_model(
        make_docs_df(spark, list(enumerate([" ".join(words)] * 200)))
    )
    eval_rows = [
        (0, " ".join(words)),
        (1, " ".join(random.Random(0).sample(words, len(words)))),
    ]
    ordered, shuffled = sorted(model.score(make_docs_df(spark, eval_rows)).collect())
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < ordered.base_score < 4 * ordered.score


def test_joined_counts_match_reference_for_edge_case_rows(spark):
    docs = add_conflicting_columns(make_docs_df(spark, EDGE_CASE_ROWS))
    counts = Counter(
        token for _, text in EDGE_CASE_ROWS for token in reference_tokenize(text)
    )
    rows = train_language_model(docs, max_common_tokens=5).score(docs).collect()
    actual = [(row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in rows]
    assert len(actual) == len(EDGE_CASE_ROWS)
    assert all(
        (doc_id, *reference_counts(text, counts)) in actual
        for doc_id, text in EDGE_CASE_ROWS
    )


def test_held_out_rows_are_excluded_from_training_and_scored_as_unseen(spark):
    rows = [(1, prose(1)), (2, "unheard " * 30), (3, None), (None, prose(2))]
    docs = make_docs_df(spark, rows).selectExpr(
        "*", "'clash' AS held_out", "'clash' AS symbols"
    )
    model = train_language_model(docs, max_common_tokens=5, held_out=docs.doc_id > 1)
    scores = model.score_corpus()

    assert model.n_tokens == len(reference_tokenize(prose(1))) + len(
        reference_tokenize(prose(2))
    )
    assert scores.where("doc_id = 2").first().n_known == 1
    assert collect_sorted(scores) == [
        pytest.approx(row) for row in collect_sorted(model.score(docs))
    ]


def test_score_combines_symbol_likelihood_with_token_frequencies(spark):
    train_texts = [prose(1, 900), prose(2, 900, "de")]
    eval_texts = [prose(3), "unheard words", None]
    counts = Counter(
        token or "" for text in train_texts for token in reference_tokenize(text)
    )
    docs = make_docs_df(spark, list(enumerate(train_texts)))
    model = train_language_model(docs, max_common_tokens=100, n_classes=17)
    lexicon = model.lexicon.get()

    def reference_score(text):
        tokens = [token or "" for token in reference_tokenize(text)]
        symbols = lexicon.symbols(pa.array(tokens))
        token_probs = (
            np.array([counts[token] + 0.5 for token in tokens])
            / lexicon.masses[symbols]
        )
        return (
            reference_log_likelihood(model.weights, symbols) / math.log(10)
            + np.log10(token_probs).sum()
        )

    rows = sorted(
        model.score(make_docs_df(spark, list(enumerate(eval_texts)))).collect()
    )
    assert [row.score for row in rows] == pytest.approx(
        list(map(reference_score, eval_texts)), rel=1e-5
    )
