"""Write a corpus as Arrow files of fixed-length token sequences, and read it back.

See `knotwork.llm.kernels.sequence_file` for the file format. Each task writes one uniquely named
file, and only files listed in the manifest are read, so orphaned output from failed or retried
tasks is ignored. Executors access the directory through PyArrow filesystems.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from knotwork.llm.columns import select_id_and_text
from knotwork.llm.kernels.buffers import to_binary_array
from knotwork.llm.kernels.pieces import PieceEncoder, match_latin_word
from knotwork.llm.kernels.sequence_file import (
    DocumentBatch,
    SequenceFile,
    write_sequences,
)
from knotwork.llm.tasks import BATCH_BYTES, WorkerSingleton, limit_arrow_batch_size
from knotwork.llm.tokenizer_file import read_tokenizer
from knotwork.plans.checkpoints import checkpoint
from knotwork.sources.versions import Versions

# Target and minimum bytes of text that one task sorts and encodes into a file.
FILE_TEXT_BYTES = 256 * 2**20
_MIN_FILE_TEXT_BYTES = 2**20

_WRITTEN_SCHEMA = "part bigint, file string, n_tokens bigint"
_MANIFEST_SCHEMA = f"{_WRITTEN_SCHEMA}, n_sequences bigint, start bigint"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    n_files: int | None = None,
) -> None:
    """Encode full texts with the tokenizers library and publish them as a new version of ``path``.

    Documents are written in ascending ``doc_id`` order, each followed by ``end_id``, so a null or
    empty text produces only that id. Null ids sort last, ties are ordered by a hash of the text,
    and duplicate rows are preserved. Other columns are ignored. Empty input produces an empty
    manifest. At most ``n_files`` files are written, which defaults to `estimate_num_files`.
    """
    if sequence_length < 1 or end_id < 0:
        raise ValueError(
            "sequence_length must be positive and end_id must not be negative."
        )
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    tokenizer_json = read_tokenizer(tokenizer_path)
    encoder = WorkerSingleton(spark, _build_library_encoder, tokenizer_json)
    id_dtype = (
        np.uint16
        if max(end_id, _get_max_token_id(tokenizer_json)) < 2**16
        else np.uint32
    )

    def encode_batch(batch: pa.RecordBatch) -> DocumentBatch:
        offsets, ids = encoder.get().encode(batch["text"])
        ends = offsets[1:] + np.arange(1, len(offsets))
        return DocumentBatch(batch["doc_id"], ends, np.insert(ids, offsets[1:], end_id))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is not None:
            partition_id = TaskContext.get().partitionId()
            file_name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex[:12]}.arrow"
            documents = map(encode_batch, chain([first_batch], batches))
            n_tokens = write_sequences(
                f"{uri}/{file_name}", documents, sequence_length, id_dtype
            )
            yield pa.record_batch(
                {"part": [partition_id], "file": [file_name], "n_tokens": [n_tokens]}
            )

    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    partitioned = select_id_and_text(docs).repartitionByRange(
        n_files or estimate_num_files(docs), *sort_keys
    )
    with Versions(spark, path).publish() as version_dir:
        uri = _resolve_arrow_uri(spark, version_dir, create=True)
        written_files = partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
            write_partition, _WRITTEN_SCHEMA
        )
        # An unpartitioned window is safe here because there is only one row per file.
        start = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
        n_sequences = F.expr(f"(n_tokens - 1) div {sequence_length} + 1")
        manifest = checkpoint(written_files).withColumns(
            {"n_sequences": n_sequences, "start": start}
        )
        manifest.write.parquet(f"{version_dir}/manifest")


def estimate_num_files(docs: DataFrame, text_bytes: int = FILE_TEXT_BYTES) -> int:
    """Return a file count of one per ``text_bytes`` of text, or more to use otherwise idle cores."""
    n_bytes = (
        select_id_and_text(docs).agg(F.sum(F.octet_length("text"))).first()[0] or 0
    )
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        min(n_cores, n_bytes // _MIN_FILE_TEXT_BYTES),
        math.ceil(n_bytes / text_bytes),
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(part, file, n_tokens, n_sequences, start)`` for each token file.

    ``file`` can be opened with `SequenceFile`. ``part`` defines the file order, and ``start`` is
    the total number of tokens in all preceding files.
    """
    version_dir = Versions(spark, path).current_folder()
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{version_dir}/manifest")
    return manifest.withColumn(
        "file", F.concat(F.lit(f"{_resolve_arrow_uri(spark, version_dir)}/"), "file")
    )


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Return ``(doc_id, start, token_ids)`` for every stored document, including its end id.

    ``start`` is the total number of tokens in all preceding documents. ``token_ids`` is an array,
    or a binary value of little-endian unsigned 32-bit integers if ``packed`` is true.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            start = entry["start"]
            with SequenceFile(entry["file"]) as sequence_file:
                for documents in sequence_file.documents():
                    yield _build_document_batch(documents, start, packed)
                    start += len(documents.tokens)

    files = read_manifest(spark, path).select("file", "start")
    n_partitions = max(1, min(files.count(), 4 * spark.sparkContext.defaultParallelism))
    schema = (
        f"doc_id bigint, start bigint, token_ids {'binary' if packed else 'array<int>'}"
    )
    return files.repartition(n_partitions).mapInArrow(read_partition, schema)


def _build_document_batch(
    documents: DocumentBatch, start: int, packed: bool
) -> pa.RecordBatch:
    offsets = np.concatenate([[0], documents.ends])
    ids = documents.tokens.astype("<i4")
    if packed:
        token_ids = to_binary_array(4 * offsets, ids).cast(pa.binary())
    else:
        token_ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)
    return pa.record_batch(
        {
            "doc_id": documents.doc_ids,
            "start": start + offsets[:-1],
            "token_ids": token_ids,
        }
    )


def _build_library_encoder(tokenizer_json: str) -> PieceEncoder:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenize_word = tokenizer.model.tokenize

    def encode_piece(piece: str) -> list[int]:
        if word := match_latin_word(piece):
            return [token.id for token in tokenize_word(word)]
        return tokenizer.encode(piece, add_special_tokens=False).ids

    return PieceEncoder(encode_piece, step_bytes=BATCH_BYTES)


def _get_max_token_id(tokenizer_json: str) -> int:
    spec = json.loads(tokenizer_json)
    return max(
        [
            *spec["model"]["vocab"].values(),
            *(token["id"] for token in spec["added_tokens"]),
        ]
    )


def _resolve_arrow_uri(
    spark: SparkSession, directory: str, create: bool = False
) -> str:
    """Resolve a Hadoop directory path to a fully qualified URI with a PyArrow-compatible scheme."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(directory)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if create:
        fs.mkdirs(hadoop_path)
    return (
        fs.makeQualified(hadoop_path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )
