"""Tests that token files store every token ID in order and support zero-copy sequence reads."""

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from knotwork.llm import queries
from knotwork.llm.kernels import sequence_file
from knotwork.llm.kernels.sequence_file import (
    DocumentBatch,
    SequenceFile,
    write_sequences,
)
from knotwork.llm.tables import get_default_tokenizer_path
from knotwork.llm.token_files import (
    estimate_num_files,
    read_manifest,
    read_token_files,
    write_token_files,
)
from knotwork.sources.versions import Versions
from tests.llm.corpus import EDGE_CASE_ROWS, make_docs_df, add_conflicting_columns


def test_index_matches_the_library(spark, corpus, tokenizer):
    expected, offset = [], 0
    for doc_id, text in corpus.texts.items():
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    result_df = queries.token_file_index(spark, corpus.folder)
    assert {dtype for _, dtype in result_df.dtypes} == {"bigint"}
    assert sorted(result_df.collect()) == expected


def test_estimates_file_count_from_text_bytes(spark):
    docs_df = make_docs_df(spark, [(1, "é" * 500), (2, None), (3, "x")])
    assert estimate_num_files(docs_df, text_bytes=100) == 11
    assert estimate_num_files(docs_df) == estimate_num_files(docs_df.limit(0)) == 1


def test_writes_all_edge_case_rows_in_order(spark, tmp_path, tokenizer):
    path = str(tmp_path / "with space")
    eos_token_id = 70_000
    docs_df = add_conflicting_columns(make_docs_df(spark, EDGE_CASE_ROWS))
    write_token_files(
        docs_df,
        path,
        get_default_tokenizer_path(),
        eos_token_id,
        sequence_length=7,
        n_files=3,
    )
    rows = sorted(read_token_files(spark, path).collect(), key=lambda row: row.start)

    assert [row.doc_id for row in rows] == [1, 1, 1, 5, 6, 7, None, None, None]
    assert Counter((row.doc_id, *row.token_ids) for row in rows) == Counter(
        (doc_id, *tokenizer.encode(text or "").ids, eos_token_id)
        for doc_id, text in EDGE_CASE_ROWS
    )
    for entry in read_manifest(spark, path).collect():
        with SequenceFile(entry.file) as sequences:
            assert len(sequences) == entry.n_sequences


def test_reads_only_files_in_latest_manifest(spark, tmp_path):
    for doc_id in (1, 2):
        write_token_files(
            make_docs_df(spark, [(doc_id, "a")]),
            str(tmp_path),
            get_default_tokenizer_path(),
            2,
        )
    # Simulate a partially written file left by a failed task.
    Path(
        Versions(spark, str(tmp_path)).current_folder(), "tokens-torn.arrow"
    ).write_bytes(b"ARR")
    assert read_token_files(spark, str(tmp_path)).collect() == [(2, 0, [64, 2])]


@pytest.mark.parametrize("ends", [[1], [4], [8, 16], [3, 4, 30, 31, 33]])
def test_sequences_are_fixed_length_and_zero_copy(tmp_path, monkeypatch, ends):
    monkeypatch.setattr(sequence_file, "_TOKENS_PER_BATCH", 8)
    uri = (tmp_path / "file.arrow").as_uri()
    tokens = np.arange(1, ends[-1] + 1)
    write_sequences(
        uri, [DocumentBatch(pa.array(ends), np.array(ends), tokens)], 4, np.uint16
    )
    padded_tokens = np.pad(tokens, (0, -len(tokens) % 4)).reshape(-1, 4)

    with SequenceFile(uri) as sequences:
        baseline_bytes = pa.total_allocated_bytes()
        actual = [sequences[index] for index in reversed(range(len(sequences)))][::-1]
        assert pa.total_allocated_bytes() <= baseline_bytes
        assert not any(
            token_ids.flags.owndata or token_ids.flags.writeable
            for token_ids, _ in actual
        )
        assert [token_ids.tolist() for token_ids, _ in actual] == padded_tokens.tolist()
        assert [mask.to_pylist() for _, mask in actual] == (padded_tokens > 0).tolist()
        batches = list(sequences.documents())
    assert (
        np.concatenate([batch.tokens for batch in batches]).tolist() == tokens.tolist()
    )
    assert [
        last_token for batch in batches for last_token in batch.tokens[batch.ends - 1]
    ] == ends
