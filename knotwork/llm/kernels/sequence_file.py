"""Read and write Arrow files of fixed-length token sequences.

A file is an Arrow IPC stream of record batches, followed by a footer that lists the offset of each
batch. It is uncompressed, so readers can memory-map it for zero-copy access. Each row is one
sequence:

``input_ids``       fixed-size list of unsigned 16-bit ids, or 32-bit for a larger vocabulary
``attention_mask``  fixed-size list of booleans, false on the padding of the last sequence
``doc_ids``         ids of the documents that end in this sequence
``doc_ends``        exclusive end position of each of those documents within the sequence

Documents are packed contiguously and may span sequence boundaries.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

_TOKENS_PER_BATCH = 2**20


class DocumentBatch(NamedTuple):
    """A batch of consecutive documents: their ids, end offsets and concatenated tokens."""

    doc_ids: pa.Array
    ends: np.ndarray
    tokens: np.ndarray

    def followed_by(self, other: DocumentBatch) -> DocumentBatch:
        """Return the concatenation of this batch and ``other``."""
        return DocumentBatch(
            pa.concat_arrays([self.doc_ids, other.doc_ids]),
            np.concatenate([self.ends, other.ends + len(self.tokens)]),
            np.concatenate([self.tokens, other.tokens.astype(self.tokens.dtype)]),
        )

    def split(self, n_tokens: int) -> tuple[DocumentBatch, DocumentBatch]:
        """Split after ``n_tokens`` tokens. Each document is listed in the batch where it ends."""
        n_ended = np.searchsorted(self.ends, n_tokens, side="right")
        return (
            DocumentBatch(
                self.doc_ids[:n_ended], self.ends[:n_ended], self.tokens[:n_tokens]
            ),
            DocumentBatch(
                self.doc_ids[n_ended:],
                self.ends[n_ended:] - n_tokens,
                self.tokens[n_tokens:],
            ),
        )


def write_sequences(
    uri: str, batches: Iterable[DocumentBatch], seq_len: int, token_dtype: np.dtype
) -> int:
    """Pack documents into sequences of ``seq_len`` tokens, write them and return the token count."""
    batch_tokens = seq_len * max(1, _TOKENS_PER_BATCH // seq_len)
    pending = DocumentBatch(
        pa.array([], pa.int64()), np.zeros(0, np.int64), np.zeros(0, token_dtype)
    )
    schema = _to_record_batch(pending, seq_len).schema
    n_tokens = 0
    fs, path = FileSystem.from_uri(uri)
    with fs.open_output_stream(path) as sink, pa.ipc.new_file(sink, schema) as writer:
        for batch in batches:
            pending = pending.followed_by(batch)
            n_tokens += len(batch.tokens)
            while len(pending.tokens) >= batch_tokens:
                full_batch, pending = pending.split(batch_tokens)
                writer.write_batch(_to_record_batch(full_batch, seq_len))
        if len(pending.tokens):
            writer.write_batch(_to_record_batch(pending, seq_len))
    return n_tokens


def _to_record_batch(documents: DocumentBatch, seq_len: int) -> pa.RecordBatch:
    padding = (0, -len(documents.tokens) % seq_len)
    ids = np.pad(documents.tokens, padding)
    mask = np.pad(np.ones(len(documents.tokens), bool), padding)
    n_ended = np.searchsorted(
        documents.ends, np.arange(0, len(ids) + 1, seq_len), side="right"
    )
    offsets = pa.array(n_ended, pa.int32())
    ends = pa.array((documents.ends - 1) % seq_len + 1, pa.int32())
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(ids, seq_len),
            "attention_mask": pa.FixedSizeListArray.from_arrays(mask, seq_len),
            "doc_ids": pa.ListArray.from_arrays(offsets, documents.doc_ids),
            "doc_ends": pa.ListArray.from_arrays(offsets, ends),
        }
    )


class SequenceFile:
    """Random-access reader for the sequences in one file, for use by data loaders.

    Local files are memory-mapped, and the returned arrays are views into the mapping. For remote
    files, only the record batch containing the requested sequence is fetched.
    """

    def __init__(self, uri: str):
        fs, path = FileSystem.from_uri(uri)
        is_local = isinstance(fs, LocalFileSystem)
        self._source = pa.memory_map(path) if is_local else fs.open_input_file(path)
        self._reader = pa.ipc.open_file(self._source)
        self._batch_rows = self._reader.get_batch(0).num_rows
        last_index = self._reader.num_record_batches - 1
        self._n_sequences = (
            last_index * self._batch_rows + self._reader.get_batch(last_index).num_rows
        )

    def __len__(self) -> int:
        return self._n_sequences

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return zero-copy views of a sequence's token ids and attention mask."""
        batch_index, row = divmod(range(len(self))[index], self._batch_rows)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def documents(self) -> Iterator[DocumentBatch]:
        """Yield complete documents in file order, roughly one record batch at a time."""
        pending: list[np.ndarray] = []
        for batch_index in range(self._reader.num_record_batches):
            batch = self._reader.get_batch(batch_index)
            n_pending_tokens = sum(map(len, pending))
            pending.append(batch["input_ids"].flatten().to_numpy())
            row_indices = batch["doc_ends"].value_parent_indices().to_numpy()
            if len(row_indices):
                row_starts = (
                    n_pending_tokens + row_indices * batch["input_ids"].type.list_size
                )
                ends = row_starts + batch["doc_ends"].flatten().to_numpy()
                tokens = np.concatenate(pending)
                yield DocumentBatch(
                    batch["doc_ids"].flatten(), ends, tokens[: ends[-1]]
                )
                pending = [tokens[ends[-1] :]]

    def __enter__(self) -> SequenceFile:
        return self

    def __exit__(self, *_: object) -> None:
        self._source.close()
