"""Per-stage and end-to-end tests for the pipeline that turns documents into a tokenized mixture."""

from collections import Counter

import pytest

import corpus_pipeline
from knotwork.llm.tables import LANGUAGE_WEIGHTS, read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    CONFLICTING_COLUMN_NAMES,
    Corpus,
    make_docs_df,
    add_conflicting_columns,
)
from tests.llm.test_simhash import plain_fingerprint, reference_duplicate_groups

STAGES = dict(corpus_pipeline.STAGES)
ENGLISH_ROWS = EDGE_CASE_ROWS[:2] + EDGE_CASE_ROWS[3:]
DISTINCT_ROWS = [ENGLISH_ROWS[n] for n in (0, 2, 4, 6, 7)]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality_rules", [row for row in ENGLISH_ROWS if row[1]]),
        ("exact_dedup", DISTINCT_ROWS),
        ("simhash_near_dedup", DISTINCT_ROWS),
        ("mixing", ENGLISH_ROWS),
    ],
)
def test_stage_preserves_schema_and_values_for_edge_case_rows(
    spark, labelled_corpus, name, expected
):
    docs = add_conflicting_columns(make_docs_df(spark, ENGLISH_ROWS))
    docs = docs.selectExpr("*", "string(NULL) AS lang")
    result = STAGES[name](spark, docs, labelled_corpus.folder)
    assert result.dtypes == docs.dtypes
    assert Counter(result.collect()) == Counter(
        (*row, *CONFLICTING_COLUMN_NAMES, None) for row in expected
    )


def test_bpe_stage_encodes_all_edge_case_rows(spark, tokenizer):
    docs = add_conflicting_columns(make_docs_df(spark, EDGE_CASE_ROWS))
    actual = (
        STAGES["bpe_encoding"](spark, docs, "").select("doc_id", "token_ids").collect()
    )
    assert actual == [
        (doc_id, tokenizer.encode(text or "").ids) for doc_id, text in EDGE_CASE_ROWS
    ]


def test_output_is_filtered_deduplicated_and_encoded(spark, corpus, tokenizer):
    rows = corpus_pipeline.run(spark, corpus.folder).collect()
    texts = {row.doc_id: corpus.texts[row.doc_id] for row in rows}
    groups = reference_duplicate_groups(
        {doc_id: plain_fingerprint(text) for doc_id, text in texts.items()}
    )
    low_quality_ids = {
        doc_id
        for (doc_id,) in corpus.rows("SELECT doc_id FROM labels WHERE quality = 0")
    }

    assert len(texts) >= 0.3 * len(corpus.texts)
    assert not low_quality_ids & texts.keys()
    assert len(set(groups.values())) == len(texts)
    assert all(row.token_ids == tokenizer.encode(texts[row.doc_id]).ids for row in rows)


def test_bpe_token_shares_match_language_weights(spark):
    folder = Corpus.given("sf0.1").folder
    high_quality_labels = read_table(spark, folder, "labels").where("quality = 1")
    docs = read_table(spark, folder, "documents").join(
        high_quality_labels, "doc_id", "semi"
    )
    encoded = STAGES["bpe_encoding"](
        spark, STAGES["mixing"](spark, docs, folder), folder
    )
    token_counts = dict(
        encoded.join(docs, "doc_id").groupBy("lang").sum("n_tokens").collect()
    )
    shares = {
        language: n / sum(token_counts.values()) for language, n in token_counts.items()
    }
    assert shares == pytest.approx(LANGUAGE_WEIGHTS, abs=0.02)
