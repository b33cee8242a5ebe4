"""Shuffle integer columns as compressed arrays, for iterative jobs that would shuffle many rows.

A *message* is one row holding a few arrays of a given ``kind`` for one bounded-size shard, whose id
is in ``home``. Each step groups messages by shard, and each shard emits new messages. Several
datasets can share the same steps: each has its own ``n_homes`` shards, numbered from
``first_home``. These two and any extra columns are its *labels*, which every step propagates.
"""

from __future__ import annotations

import math
import struct
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from knotwork.functions.arrays import stable_argsort
from knotwork.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Header of each packed array: length, bytes per value, compressed size, and whether the array is
# sorted ascending and therefore delta-encoded.
_HEADER_FORMAT = "<IBI?"

# Approximate number of rows that a task packs at a time.
_ROWS_PER_CHUNK = 500_000

# Maximum number of rows per output batch.
_BATCH_ROWS = 65_536

_MESSAGE_SCHEMA = pa.schema(
    {
        "home": pa.int32(),
        "sender": pa.int32(),
        "kind": pa.string(),
        "data": pa.binary(),
        "sums": pa.list_(pa.decimal128(38, 0)),
    }
)
_MESSAGE_COLUMNS = [*_MESSAGE_SCHEMA.names, "first_home", "n_homes"]


class Message(NamedTuple):
    """Arrays for the zero-based shard ``home``, and exact ``sums`` Spark can aggregate directly."""

    home: int
    kind: str
    arrays: Sequence[np.ndarray] | bytes
    sums: Sequence[int] | None = None


class Inbox:
    """The messages received by one shard, plus any retained there (``kept``)."""

    def __init__(self, received: pa.Table, *kept: pa.Table):
        (self.labels,) = received.drop_columns(_MESSAGE_SCHEMA.names)[:1].to_pylist()
        self.home = received["home"][0].as_py() - self.labels["first_home"]
        self.n_homes = self.labels["n_homes"]
        self._packed = defaultdict(list)
        for table in (received, *kept):
            senders = table["sender"].to_pylist()
            kinds = table["kind"].to_pylist()
            for row in np.argsort(senders).tolist():
                self._packed[kinds[row]].append((senders[row], table["data"][row]))

    def opened(self, kind: str) -> Iterator[tuple[int, list[np.ndarray]]]:
        """Yield the sender and unpacked arrays of each ``kind`` message, ordered by sender."""
        return ((sender, unpack_arrays(data)) for sender, data in self._packed[kind])

    def joined(self, kind: str) -> list[np.ndarray]:
        """Concatenate the arrays across ``kind`` messages, or return ``[]`` if there are none."""
        return list(
            map(np.concatenate, zip(*(arrays for _, arrays in self.opened(kind))))
        )

    def kept(self, kind: str) -> list[Message]:
        """Return the ``kind`` messages, still packed, addressed to this shard for the next step."""
        return [
            Message(self.home, kind, data.as_py()) for _, data in self._packed[kind]
        ]


def rows_to_messages(
    df: DataFrame, columns: Sequence[str], scatter_fn: Callable[..., Iterable[Message]]
) -> DataFrame:
    """Convert non-null columns to messages by calling ``scatter_fn(labels, *arrays)`` per chunk."""

    def pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _chunk_batches(batches):
            arrays = [table[name].to_numpy() for name in columns]
            for _, indices in _group_indices(table["first_home"].to_numpy()):
                labels = table.drop_columns(columns).slice(indices[0], 1)
                messages = scatter_fn(
                    *labels.to_pylist(), *(array[indices] for array in arrays)
                )
                yield from _messages_to_table(messages, 0, labels).to_batches()

    fields = [*from_arrow_schema(_MESSAGE_SCHEMA), *df.drop(*columns).schema]
    return df.mapInArrow(pack_rows, StructType(fields).toNullable())


def messages_to_rows(
    messages: DataFrame, kind: str, columns: Sequence[str]
) -> DataFrame:
    """Unpack the ``kind`` messages into rows, including their extra label columns."""

    def unpack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data in enumerate(batch["data"]):
                yield from _rows(
                    unpack_arrays(data), columns, pa.table(batch[row:])
                ).to_batches()

    return messages.where(f"kind = '{kind}'").mapInArrow(
        unpack_rows, _build_row_schema(messages, columns)
    )


def shuffle_messages(messages: DataFrame, n_partitions: int) -> DataFrame:
    """Shuffle messages to their shards, which are assigned to partitions round-robin."""
    return messages.repartitionById(n_partitions, "home")


def process_messages(
    messages: DataFrame,
    work: Callable[[Inbox], Iterable[Message]],
    kept: DataFrame | None = None,
) -> DataFrame:
    """Return the messages ``work`` emits for each shard with input from `shuffle_messages`.

    ``kept`` holds additional messages. If co-partitioned and cached, they are not shuffled again.
    """

    def process_shard(received: pa.Table, *retained: pa.Table) -> pa.Table:
        if not len(received):
            return received
        inbox = Inbox(received, *retained)
        outgoing = _messages_to_table(
            work(inbox), inbox.home, received.drop_columns(_MESSAGE_SCHEMA.names)
        )
        return outgoing.select(received.column_names)

    return _apply_per_shard(messages, kept, process_shard, messages.schema.toNullable())


def process_messages_to_rows(
    messages: DataFrame,
    work: Callable[[Inbox], Sequence[np.ndarray]],
    columns: Sequence[str],
    kept: DataFrame | None = None,
) -> DataFrame:
    """Like `process_messages`, but ``work`` returns output columns; extra labels are appended."""

    def process_shard(received: pa.Table, *retained: pa.Table) -> pa.Table:
        empty = np.empty((len(columns), 0), np.int64)
        return _rows(
            work(Inbox(received, *retained)) if len(received) else empty,
            columns,
            received,
        )

    result_df = _apply_per_shard(
        messages, kept, process_shard, _build_row_schema(messages, columns)
    )
    # Alias the columns so that Spark can disambiguate them in a self-join.
    return result_df.toDF(*result_df.columns)


def hash_to_shard(ids: np.ndarray, n_shards: int) -> np.ndarray:
    """Hash ids evenly across the shards."""
    hashes = ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    return hashes.astype(np.int64) * n_shards >> 32


def scatter_to_shards(
    kind: str, shard_ids: np.ndarray, *columns: np.ndarray
) -> Iterator[Message]:
    """Yield one message per destination shard with its rows of ``columns``, in input order."""
    for shard_id, indices in _group_indices(shard_ids):
        yield Message(shard_id, kind, [column[indices] for column in columns])


def restore_request_order(shard_ids: np.ndarray, responses: np.ndarray) -> np.ndarray:
    """Reorder concatenated responses to match the rows passed to `scatter_to_shards`."""
    ordered = np.empty_like(responses)
    ordered[stable_argsort(shard_ids)] = responses
    return ordered


def iter_run_slices(sizes: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield the index and slice of each non-empty run, given the sizes of consecutive runs."""
    for index, (size, end) in enumerate(zip(sizes.tolist(), sizes.cumsum().tolist())):
        if size:
            yield index, slice(end - size, end)


def pack_arrays(*arrays: Sequence[int] | np.ndarray) -> bytes:
    """Compress integer arrays, splitting them into byte planes and dropping unused high bytes."""
    parts = []
    for array in arrays:
        values = np.ascontiguousarray(array, "<i8")
        if is_sorted := bool((values[1:] >= values[:-1]).all()):
            values = np.diff(values, prepend=0)
        width = math.ceil(int(values.view("<u8").max(initial=1)).bit_length() / 8)
        planes = values.view(np.uint8).reshape(-1, 8)[:, :width].T
        data = pa.compress(planes.copy().tobytes(), "zstd", asbytes=True)
        parts += [
            struct.pack(_HEADER_FORMAT, len(values), width, len(data), is_sorted),
            data,
        ]
    return b"".join(parts)


def unpack_arrays(payload: pa.BinaryScalar) -> list[np.ndarray]:
    """Decode the output of `pack_arrays` into int64 arrays."""
    arrays = []
    buffer = memoryview(payload.as_buffer())
    header_size = struct.calcsize(_HEADER_FORMAT)
    while len(buffer):
        length, width, size, is_sorted = struct.unpack_from(_HEADER_FORMAT, buffer)
        data = pa.decompress(
            buffer[header_size : header_size + size], length * width, "zstd"
        )
        *lower_planes, top_plane = np.frombuffer(data, np.uint8).reshape(width, length)
        values = top_plane.astype(np.int64)
        for plane in reversed(lower_planes):
            values <<= 8
            values |= plane
        arrays.append(values.cumsum() if is_sorted else values)
        buffer = buffer[header_size + size :]
    return arrays


def _apply_per_shard(
    messages: DataFrame,
    kept: DataFrame | None,
    shard_fn: Callable[..., pa.Table],
    schema: StructType,
) -> DataFrame:
    grouped = messages.groupBy("home")
    if kept is None:
        return grouped.applyInArrow(lambda received: shard_fn(received), schema)
    cogrouped = grouped.cogroup(kept.groupBy("home"))
    return cogrouped.applyInArrow(
        lambda received, retained: shard_fn(received, retained), schema
    )


def _build_row_schema(messages: DataFrame, columns: Sequence[str]) -> StructType:
    labels = [field for field in messages.schema if field.name not in _MESSAGE_COLUMNS]
    return StructType(
        [*(StructField(name, LongType()) for name in columns), *labels]
    ).toNullable()


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= _ROWS_PER_CHUNK:
            yield pa.Table.from_batches(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield pa.Table.from_batches(buffer)


def _group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = stable_argsort(keys)
    return ((key, order[run]) for key, run in iter_run_slices(np.bincount(keys)))


def _messages_to_table(
    messages: Iterable[Message], sender: int, labels: pa.Table
) -> pa.Table:
    offset, rows = labels["first_home"][0].as_py(), []
    for shard_id, kind, arrays, sums in messages:
        data = arrays if isinstance(arrays, bytes) else pack_arrays(*arrays)
        rows.append(
            dict(
                zip(
                    _MESSAGE_SCHEMA.names, (offset + shard_id, sender, kind, data, sums)
                )
            )
        )
    return _append_label_columns(pa.Table.from_pylist(rows, _MESSAGE_SCHEMA), labels)


def _rows(
    arrays: Sequence[np.ndarray], columns: Sequence[str], messages: pa.Table
) -> pa.Table:
    rows = _append_label_columns(
        pa.table(list(arrays), list(columns)), messages.drop_columns(_MESSAGE_COLUMNS)
    )
    return pa.Table.from_batches(rows.to_batches(_BATCH_ROWS), rows.schema)


def _append_label_columns(table: pa.Table, labels: pa.Table) -> pa.Table:
    """Append the first row of ``labels`` to ``table`` as constant columns."""
    for name, label in zip(labels.column_names, labels.columns):
        column = (
            pa.repeat(label[0], len(table)) if len(table) else pa.array([], label.type)
        )
        table = table.append_column(name, column)
    return table
