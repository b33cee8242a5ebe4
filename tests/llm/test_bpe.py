"""Tests that the backtracking BPE encoder and the decoder match the tokenizers library."""

import os
import random
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import BPE

from knotwork.llm import bpe, queries
from knotwork.llm.kernels.backtracking import BacktrackingEncoder
from knotwork.llm.kernels.pieces import PieceEncoder
from knotwork.llm.tables import get_default_tokenizer_path
from knotwork.llm.tokenizer_file import read_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_docs_df,
    prose,
    add_conflicting_columns,
)

FRAGMENTS = [*" \n\t\r\x0b\x1c\x85\xa0\N{EM SPACE}\N{IDEOGRAPHIC SPACE}.,'!aZé×ÿ7中😀"]
FRAGMENTS += ["'s", "'ll", " the", "ing", "<|endoftext|>", "<|", "  "]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=14).map(
    "".join
)


@pytest.fixture(scope="module")
def encoder():
    return bpe.text_encoder(read_tokenizer(get_default_tokenizer_path()))


def encode_all(encoder, texts):
    offsets, ids = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@given(texts=st.lists(TEXTS, max_size=4))
@settings(max_examples=400, deadline=None, derandomize=True)
def test_encode_matches_tokenizers_library(encoder, tokenizer, texts):
    assert encode_all(encoder, texts) == [tokenizer.encode(text).ids for text in texts]


@pytest.mark.parametrize("unit", ["a", "ab", "=", " ", "\n", "01", "thereinto"])
def test_very_long_words(encoder, tokenizer, unit):
    assert encode_all(encoder, [unit * 20_001]) == [tokenizer.encode(unit * 20_001).ids]


@pytest.mark.parametrize("seed", range(20))
def test_random_merges_with_unreachable_tokens(seed):
    rng = random.Random(seed)
    vocabulary, merges = {"a": 0, "b": 1}, []
    while len(merges) < 25:
        left, right = rng.choices(list(vocabulary), k=2)
        if len(left + right) < 7 and left + right not in vocabulary:
            vocabulary[left + right] = len(vocabulary)
            merges.append((left, right))
    backtracking = BacktrackingEncoder(vocabulary, merges)
    reference = BPE(vocabulary, merges)
    for _ in range(200):
        word = "".join(rng.choices("ab", k=rng.randint(1, 30)))
        assert backtracking.encode(word) == [
            token.id for token in reference.tokenize(word)
        ]


def test_full_cache_does_not_affect_encoding(tokenizer):
    piece_encoder = PieceEncoder(lambda piece: tokenizer.encode(piece).ids, capacity=50)
    for text in map(prose, range(5)):
        assert encode_all(piece_encoder, [text]) == [tokenizer.encode(text).ids]


def test_digests_are_those_of_the_library(spark, corpus, tokenizer):
    expected = []
    for doc_id, text in corpus.texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        parts = (
            ",".join(map(str, ids)),
            tokenizer.decode(ids, skip_special_tokens=False),
        )
        expected.append(
            (doc_id, len(ids), *(sha256(part.encode()).hexdigest() for part in parts))
        )
    assert sorted(queries.bpe_digests(spark, corpus.folder).collect()) == expected


def test_edge_case_rows_round_trip(spark):
    docs = add_conflicting_columns(make_docs_df(spark, EDGE_CASE_ROWS))
    result = bpe.decode(
        bpe.encode(docs, get_default_tokenizer_path()), get_default_tokenizer_path()
    )
    assert result.columns == docs.columns
    actual = result.select("doc_id", "decoded", "key").collect()
    assert actual == [(doc_id, text or "", "key") for doc_id, text in EDGE_CASE_ROWS]


def test_decode_matches_tokenizers_library(spark, tokenizer):
    id_lists = [list(range(50_257)), [127], [172, 253, 246], [50_256, 60_000, 64], []]
    rows = [(ids,) for ids in [*id_lists, None, [None, -1, 64]]]
    decoded = bpe.decode(
        spark.createDataFrame(rows, "token_ids array<int>"),
        get_default_tokenizer_path(),
    )
    expected = [tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert [row.decoded for row in decoded.coalesce(1).collect()] == [
        *expected,
        "",
        "a",
    ]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="no normalizer"):
        read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
