"""Tests that operators and stages process a text larger than an Arrow batch without truncation."""

import random

import pytest

import corpus_pipeline
from knotwork.llm import queries
from knotwork.llm.tasks import BATCH_BYTES
from tests.llm import (
    test_bpe,
    test_exact_dedup,
    test_filter_audit,
    test_language_model,
    test_line_dedup,
    test_mixing,
    test_quality_classifier,
    test_quality_rules,
    test_simhash,
    test_spelling,
    test_token_files,
    test_warc,
)
from tests.llm.corpus import Corpus, make_docs_df, prose, split_words


@pytest.fixture(scope="module")
def huge_text():
    """Generate oversized text, using long words to keep the brute-force references fast."""
    words = ["-".join(split_words(prose(seed, 40))) for seed in range(500)]
    rng = random.Random(0)
    text = "\n".join(" ".join(rng.choices(words, k=10)) for _ in range(4_200))
    assert len(text) > BATCH_BYTES
    return text


@pytest.fixture(scope="module")
def huge_prose():
    text = prose(0, 1_700_000)
    assert len(text) > BATCH_BYTES
    return text


@pytest.fixture(scope="module")
def huge_corpus(tmp_path_factory, huge_text):
    texts = [prose(1), huge_text, prose(2), None]
    rows_by_table = {
        "documents": [(n, text, "en", "web", None) for n, text in enumerate(texts)],
        "labels": [(0, 1, 0), (2, 0, 0)],
        "pages": [(1, "http://a.example/", f"<article><p>{huge_text}</p></article>")],
    }
    return Corpus.written(tmp_path_factory.mktemp("huge"), rows_by_table)


@pytest.mark.parametrize(
    "check",
    [
        test_exact_dedup.test_groups_equal_those_of_a_plain_dictionary,
        test_filter_audit.test_five_filters_in_all_orders,
        test_language_model.test_counts_are_exact_and_context_helps,
        test_line_dedup.test_pages_lose_what_brute_force_drops,
        test_mixing.test_every_document_gets_a_rate,
        test_quality_classifier.test_every_document_gets_a_probability,
        test_quality_rules.test_base_counts_match_their_sql,
        test_simhash.test_components_are_those_of_all_pairs,
        test_spelling.test_variants_of_a_corpus,
        test_warc.test_query_matches_its_sql,
    ],
)
def test_operator_handles_oversized_text(spark, huge_corpus, check):
    check(spark, huge_corpus)


@pytest.mark.parametrize(
    "check",
    [
        test_bpe.test_digests_are_those_of_the_library,
        test_token_files.test_index_matches_the_library,
    ],
)
def test_encoder_handles_oversized_text(spark, huge_corpus, tokenizer, check):
    check(spark, huge_corpus, tokenizer)


def test_main_text_is_not_truncated(spark, huge_corpus, huge_text):
    (page,) = queries.page_main_texts(spark, huge_corpus.folder).collect()
    assert page.n_chars == len(huge_text)
    assert page.text.split(" ") == split_words(huge_text)


@pytest.mark.parametrize(
    "name", ["quality_rules", "exact_dedup", "simhash_near_dedup", "mixing"]
)
def test_stage_does_not_truncate_text(spark, huge_corpus, huge_prose, name):
    docs = make_docs_df(spark, [(0, prose(1)), (1, huge_prose)]).selectExpr(
        "*", "'en' AS lang"
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, huge_corpus.folder)
    assert result.where("doc_id = 1").selectExpr("length(text)").collect() == [
        (len(huge_prose),)
    ]
