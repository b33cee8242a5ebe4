"""Tests for the byte-level CNN quality classifier: input coverage, gradients and generalisation."""

import zlib

import numpy as np
import pytest

from knotwork.llm import queries
from knotwork.llm.kernels import byte_cnn
from knotwork.llm.quality_classifier import train_quality_classifier
from knotwork.llm.samples import labelled_sample
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_docs_df,
    junk,
    prose,
    add_conflicting_columns,
)
from tests.support import brute_force
from tests.support.frames import make_df


def test_classifies_held_out_documents_accurately(spark, labelled_corpus):
    labels = dict(labelled_corpus.rows("SELECT doc_id, quality FROM labels"))
    rows = queries.quality_scores(spark, labelled_corpus.folder).collect()
    held_out = [row for row in rows if row.held_out and row.doc_id in labels]
    positives, negatives = (
        [row.score for row in held_out if labels[row.doc_id] == n] for n in (1, 0)
    )
    assert brute_force.area_under_curve(positives, negatives) > 0.98
    assert np.mean([row.predicted == labels[row.doc_id] for row in held_out]) > 0.94


def test_every_document_gets_a_probability(spark, corpus):
    rows = sorted(queries.quality_scores(spark, corpus.folder).collect())
    assert [row.doc_id for row in rows] == list(corpus.texts)
    for row in rows:
        assert row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)


def test_detects_pattern_at_any_offset():
    weights = {
        name: np.zeros_like(param) for name, param in byte_cnn.init_weights(0).items()
    }
    weights["embedding"][ord("#"), 0] = weights["filters"][0] = 1
    weights["thresholds"][0] = byte_cnn.FILTER_WIDTH - 1
    weights["output"][byte_cnn.N_FILTERS] = 9
    texts = [
        b"." * i + b"#" * byte_cnn.FILTER_WIDTH + b"." * (400 - i) for i in range(401)
    ]
    assert byte_cnn.predict_proba(weights, texts).min() > 0.99
    assert byte_cnn.predict_proba(weights, [b"", b"####." * 80]).tolist() == [0.5, 0.5]


@pytest.mark.parametrize("name", ["embedding", "filters", "thresholds", "output"])
def test_gradients_match_finite_differences(name):
    rng = np.random.default_rng(0)
    initial = byte_cnn.init_weights(0)
    weights = {
        key: param + rng.normal(0, 0.1, param.shape) for key, param in initial.items()
    }
    texts = [b"", prose(0).encode(), junk(0).encode()]
    labels = np.array([0, 1, 0])

    def loss(perturbation):
        probs = byte_cnn.predict_proba(
            {**weights, name: weights[name] + perturbation}, texts
        )
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    delta = rng.normal(0, 1e-7, weights[name].shape)
    gradient = byte_cnn.gradients(weights, texts, labels)[name]
    assert (gradient * delta).sum() == pytest.approx(
        (loss(delta) - loss(-delta)) / 2, rel=1e-3
    )


def test_handles_edge_case_rows_and_labels(spark):
    docs = add_conflicting_columns(make_docs_df(spark, EDGE_CASE_ROWS))
    rows = [
        (1, 1),
        (1, 1),
        (5, 1),
        (5, 0),
        (5, 1),
        (6, 0),
        (7, None),
        (None, 0),
        (404, 1),
    ]
    labels = add_conflicting_columns(make_df(spark, rows, "doc_id bigint, quality int"))
    scored = train_quality_classifier(docs, labels).score(docs)
    assert scored.columns == docs.columns
    assert [row.score > 0.3 for row in scored.collect()] == [
        bool(text) for _, text in EDGE_CASE_ROWS
    ]


def test_labelled_sample_respects_size_limit(spark):
    docs = spark.range(2_000).selectExpr("id div 2 AS doc_id", "string(id) AS text")
    sample = labelled_sample(docs, spark.range(1_000).toDF("doc_id"), 50).collect()
    assert len(sample) == len({row.doc_id for row in sample}) == 50


@pytest.mark.parametrize("n_bytes", [0, 5, 128, 129, 253, 3_000])
def test_predictions_match_reference_forward_pass(n_bytes):
    rng = np.random.default_rng(0)
    size = byte_cnn.CHUNK_BYTES
    width = byte_cnn.FILTER_WIDTH
    weights = byte_cnn.init_weights(0)
    weights["output"] += rng.normal(0, 0.3, weights["output"].shape)
    text = rng.bytes(n_bytes)

    padded = list(text.ljust(size, b"\xff"))
    activations = []
    for start in range(0, len(padded) - width + 1, size - width + 1):
        chunk = padded[: start + size][-size:]
        windows = [
            weights["embedding"][chunk[n : n + width]].ravel()
            for n in range(size - width + 1)
        ]
        pooled = np.max([weights["filters"] @ window for window in windows], axis=0)
        activations.append(np.maximum(pooled - weights["thresholds"], 0))
    log_odds = weights["output"] @ [
        *np.mean(activations, axis=0),
        *np.max(activations, axis=0),
        1,
    ]
    expected = 1 / (1 + np.exp(-log_odds))
    assert byte_cnn.predict_proba(weights, [b"other", text])[1] == pytest.approx(
        expected, rel=1e-4
    )
