"""Byte-level BPE: encode texts by backtracking search, and decode ids through an offset table.

Encoding and decoding both match the output of the tokenizers library, and neither shuffles. Only
the library's pre-tokenizer is used, because word splitting depends on its own Unicode tables.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from knotwork.llm.columns import text_or_empty, unique_column_name
from knotwork.llm.kernels.backtracking import BacktrackingEncoder
from knotwork.llm.kernels.buffers import (
    to_binary_array,
    to_offsets_and_bytes,
    lengths_to_offsets,
    split_array,
)
from knotwork.llm.kernels.pieces import BYTE_ALPHABET, PieceEncoder, match_latin_word
from knotwork.llm.tasks import WorkerSingleton, limit_arrow_batch_size
from knotwork.llm.tokenizer_file import read_tokenizer

_IDS_PER_BATCH = 2**19


def encode(
    docs: DataFrame, tokenizer_path: str, output_col: str = "token_ids"
) -> DataFrame:
    """Add the token ids of the full ``text`` as an array column, replacing any of the same name.

    Special tokens are not added, but any that appear literally in the text map to their ids. Null
    or empty text yields an empty array. Rows are encoded independently, including duplicates, and
    all other columns are preserved.
    """
    limit_arrow_batch_size(docs.sparkSession)
    encoder = WorkerSingleton(
        docs.sparkSession, text_encoder, read_tokenizer(tokenizer_path)
    )

    @F.arrow_udf("array<int>")
    def bpe_ids(texts: pa.Array) -> pa.Array:
        return _encode(encoder.get(), texts)

    # Mark the UDF nondeterministic, or the optimizer repeats it in every expression using the ids.
    return docs.withColumn(output_col, bpe_ids.asNondeterministic()(text_or_empty()))


def decode(
    encoded: DataFrame,
    tokenizer_path: str,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Decode each array of token ids into a text column, replacing any of the same name.

    Special tokens are included in the output. Null and unknown ids are skipped, a null array
    decodes to an empty string, and invalid UTF-8 bytes become replacement characters.
    """
    limit_arrow_batch_size(encoded.sparkSession)
    table = WorkerSingleton(
        encoded.sparkSession, _build_decode_table, read_tokenizer(tokenizer_path)
    )

    @F.arrow_udf("string")
    def bpe_text(id_lists: pa.Array) -> pa.Array:
        return _decode(table.get(), id_lists)

    return encoded.withColumn(output_col, bpe_text(ids_col))


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``token_ids`` and their ``decoded`` text in a single UDF call.

    Equivalent to `encode` followed by `decode`, but avoids a second Python worker in each task.
    """
    spark = docs.sparkSession
    tokenizer_json = read_tokenizer(tokenizer_path)
    limit_arrow_batch_size(spark)
    encoder = WorkerSingleton(spark, text_encoder, tokenizer_json)
    table = WorkerSingleton(spark, _build_decode_table, tokenizer_json)

    @F.arrow_udf("token_ids array<int>, decoded string")
    def bpe_round_trip(texts: pa.Array) -> pa.Array:
        ids = _encode(encoder.get(), texts)
        decoded = _decode(table.get(), ids)
        return pa.StructArray.from_arrays([ids, decoded], ["token_ids", "decoded"])

    temp_col = unique_column_name(docs, "both")
    fields = {name: F.col(temp_col)[name] for name in ("token_ids", "decoded")}
    return (
        docs.withColumn(temp_col, bpe_round_trip(text_or_empty()))
        .withColumns(fields)
        .drop(temp_col)
    )


def text_encoder(tokenizer_json: str) -> PieceEncoder:
    """Build a backtracking encoder for batches of full texts."""
    spec = json.loads(tokenizer_json)
    model = spec["model"]
    merges = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]
    encode_word = BacktrackingEncoder(model["vocab"], merges).encode
    split_words = ByteLevel(add_prefix_space=False).pre_tokenize_str
    added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    added_pattern = (
        "|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True))) or "(?!)"
    )
    split_on_added_tokens = re.compile(f"({added_pattern})").split

    def encode_piece(piece: str) -> list[int]:
        if word := match_latin_word(piece):
            return encode_word(word)
        ids = []
        for part in split_on_added_tokens(piece):
            if part in added_tokens:
                ids.append(added_tokens[part])
            else:
                for word, _ in split_words(part):
                    ids += encode_word(word)
        return ids

    return PieceEncoder(encode_piece)


def _build_decode_table(tokenizer_json: str) -> pa.LargeBinaryArray:
    """Pack all token bytes into one buffer, indexed by id and ending in an empty sentinel entry."""
    spec = json.loads(tokenizer_json)
    to_latin = {ord(char): byte for byte, char in enumerate(BYTE_ALPHABET)}
    bytes_by_id = {
        token_id: text.translate(to_latin).encode("latin-1", "replace")
        for text, token_id in spec["model"]["vocab"].items()
    }
    bytes_by_id.update(
        {token["id"]: token["content"].encode() for token in spec["added_tokens"]}
    )
    entries = [
        bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 2)
    ]
    offsets = lengths_to_offsets(np.array([len(entry) for entry in entries]))
    return to_binary_array(offsets, np.frombuffer(b"".join(entries), np.uint8))


def _encode(encoder: PieceEncoder, texts: pa.Array) -> pa.ListArray:
    offsets, ids = encoder.encode(texts)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)


def _decode(table: pa.LargeBinaryArray, id_lists: pa.ListArray) -> pa.StringArray:
    def decode_chunk(chunk: pa.ListArray) -> pa.StringArray:
        ids = chunk.flatten().fill_null(-1).to_numpy()
        sentinel_id = len(table) - 1
        token_bytes = table.take(
            np.where(ids < 0, sentinel_id, ids.clip(max=sentinel_id))
        )
        offsets, data = to_offsets_and_bytes(token_bytes)
        starts = offsets[_list_offsets(chunk)]
        texts = [
            str(data[start:end], "utf-8", "replace")
            for start, end in zip(starts, starts[1:])
        ]
        return pa.array(texts, pa.string())

    chunks = split_array(id_lists, _list_offsets(id_lists), _IDS_PER_BATCH)
    return pa.concat_arrays(list(map(decode_chunk, chunks)))


def _list_offsets(lists: pa.ListArray) -> np.ndarray:
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())
