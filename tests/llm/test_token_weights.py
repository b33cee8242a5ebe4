"""Tests that tokens-per-word ratios and the language classifier use all documents, not a sample."""

import pytest

from knotwork.llm import tables
from knotwork.llm.token_counts import count_tokens_by
from knotwork.llm.token_weights import convert_to_word_weights
from tests.llm.corpus import Corpus, prose
from tests.support.frames import make_df

# Synthetic texts that cover every branch of the tokenizer's split pattern.
TEXTS = [
    prose(0, 500),
    "It's  we'll\tthey'VE \n\n 1234567 x2 (61) (62) ) ( $0 \\ ...!?  ",
    "Straße größer déjà ¿niño? 漢字かな \U0001f600  x \x00\x1c\x85 ²½",
    "<|endoftext|> a<|endoftext|><|endoftext|>b <|endoftext",
    "a" * 1_001 + " " + "-" * 700 + " " * 50,
    " ",
]


def test_token_counts_match_tokenizer_without_python_udfs(spark, tokenizer, capsys):
    docs = make_df(
        spark, [*enumerate(TEXTS), (0, TEXTS[0]), (0, None)], "n bigint, text string"
    )
    totals = count_tokens_by(docs, "n", tables.get_default_tokenizer_path())
    expected = {n: len(tokenizer.encode(text)) for n, text in enumerate(TEXTS)}
    assert dict(totals.collect()) == expected | {0: 2 * expected[0]}
    totals.explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))


def test_bpe_merges_are_not_inlined_in_plan_or_copied_into_rows(spark, capsys):
    docs = make_df(spark, [(0, "a few words")], "n bigint, text string")
    count_tokens_by(docs, "n", tables.get_default_tokenizer_path()).explain()
    plan = capsys.readouterr().out
    assert len(plan) < 50_000
    assert "_maps" not in plan


def test_tokens_per_word_ratio_includes_every_word(spark, tokenizer):
    texts = {"en": prose(1, 100_000), "de": "Donaudampfschifffahrt"}
    rows = [(n, lang, text) for n, (lang, text) in enumerate(texts.items())]
    docs = make_df(spark, rows, "doc_id bigint, lang string, text string")
    actual = convert_to_word_weights(
        {"en": 1, "de": 1}, docs, "lang", tables.get_default_tokenizer_path()
    )
    expected = {
        lang: len(t.split()) / len(tokenizer.encode(t)) for lang, t in texts.items()
    }
    assert actual == pytest.approx(expected, rel=1e-12)


def test_language_classifier_trains_on_all_labelled_documents(
    spark, tmp_path, monkeypatch
):
    ids = range(12_000)
    rows = {
        "documents": [(n, "word", "en", None, None) for n in ids],
        "labels": [(n, 1, 0) for n in ids],
    }
    monkeypatch.setattr(
        tables, "train_domain_classifier", lambda examples, *_, **__: examples
    )
    examples = tables.train_language_classifier(
        spark, Corpus.written(tmp_path, rows).folder
    )
    assert examples.count() == len(ids)
