"""Shared corpus and tokenizer fixtures for the LLM tests."""

import pytest
from tokenizers import Tokenizer

from knotwork.llm.tables import get_default_tokenizer_path
from tests.llm.corpus import Corpus, make_edge_case_rows


@pytest.fixture(scope="session", params=["sf0.001", "odd", "empty"])
def corpus(request, tmp_path_factory):
    if request.param.startswith("sf"):
        return Corpus.given(request.param)
    rows = make_edge_case_rows() if request.param == "odd" else {}
    return Corpus.written(tmp_path_factory.mktemp(request.param), rows)


@pytest.fixture(scope="session")
def labelled_corpus():
    return Corpus.given("sf0.01")


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(get_default_tokenizer_path())
