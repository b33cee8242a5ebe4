"""Iteratively compute one small integer per member, without shuffling rows or ids in each step.

A row links a few *members*: the endpoints of an edge, or the edges of a triangle. Rows are stored
in bounded-size *blocks* and members in bounded-size *shards* (``shelf``), and neither is shuffled
again. In each step, shards send their values to the blocks that need them, every row casts a *vote*
for each of its members, and the shards compute new values from the votes. A block pre-aggregates
equal votes for a member before sending them, so a hub's rows are never collected in one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from knotwork.plans.checkpoints import checkpoint, checkpoint_with_metrics
from knotwork.plans.joins import Lookup
from knotwork.plans.limits import TASK_EDGES, partitions_for
from knotwork.plans.parcels import (
    hash_to_shard,
    pack_arrays,
    iter_run_slices,
    unpack_arrays,
)
from knotwork.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Maps member ids and their row counts to initial values.
InitFn = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Maps values of shape (member columns, rows) to votes. Votes of 0 are dropped.
VoteFn = Callable[[np.ndarray], np.ndarray]

# Maps current member values and (member index, vote, count) entries to new values.
TallyFn = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]

# Default iteration limit. Changes beyond this point are propagating along long chains.
_PLAIN_STEPS = 64

# Sentinel sender id that marks a block's or shard's own state.
_SHARD_STATE_SENDER = -1

_MESSAGE_SCHEMA = "home int, sender int, data binary"
_OFFER_SCHEMA = f"{_MESSAGE_SCHEMA}, n_risen bigint, n_fallen bigint"


class VotingResult(NamedTuple):
    """Non-zero ``(id, value)`` rows, and how many values the last step increased or decreased."""

    values: DataFrame
    n_risen: int
    n_fallen: int


def should_use_voting(rows: Lookup) -> bool:
    """Return whether there are enough rows to make joining them to their members expensive."""
    return not rows.is_small and rows.size > TASK_EDGES.get(rows.table.sparkSession)


class VotingEngine:
    """Caches materialized rows for iterative voting. ``members`` names non-null integer id columns.

    Use it as a context manager, and checkpoint the results before exiting.
    """

    def __init__(self, rows: Lookup, members: Sequence[str]):
        self._n_homes = n_shards = partitions_for(
            rows.table.sparkSession, len(members) * rows.size
        )
        source = rows.table.selectExpr(
            *[f"bigint({name})" for name in members]
        ).coalesce(n_shards)
        n_rows = math.ceil(rows.size / n_shards)
        stride = source.rdd.getNumPartitions()
        indexed = checkpoint(
            source.mapInArrow(
                lambda batches: _index_blocks(batches, n_rows, stride, n_shards),
                _MESSAGE_SCHEMA,
            )
        )
        self._blocks = self._delivered(indexed.where(f"sender = {_SHARD_STATE_SENDER}"))
        self._shelves = self._delivered(
            self._delivered(indexed.where(f"sender <> {_SHARD_STATE_SENDER}"))
            .groupBy("home")
            .applyInArrow(_index_shard, "home int, routes binary, members binary")
        )
        # Spark's planner only uses a cached table's partitioning once the cache is materialized.
        self._blocks.persist().count()
        self._shelves.persist().count()

    def settle(
        self, start: InitFn, vote: VoteFn, tally: TallyFn, n_steps: int | None = None
    ) -> VotingResult:
        """Iterate until the values converge, for at most ``n_steps`` (default `_PLAIN_STEPS`).

        If the limit is reached first, as happens with long chains, the result has non-zero change
        counts and the caller must finish with another algorithm.
        """
        shards = self._shelves.groupBy("home")
        state = checkpoint(
            shards.applyInArrow(
                lambda shelf: _init_shard_values(start, shelf), _OFFER_SCHEMA
            )
        )
        for _ in range(n_steps or _PLAIN_STEPS):
            state, changes = checkpoint_with_metrics(
                self._step(state, vote, tally),
                n_risen="coalesce(sum(n_risen), 0)",
                n_fallen="coalesce(sum(n_fallen), 0)",
            )
            if not any(changes.values()):
                break
        shard_state = self._delivered(
            state.where(f"sender = {_SHARD_STATE_SENDER}")
        ).groupBy("home")
        values = shards.cogroup(shard_state).applyInArrow(
            _list_values, "id bigint, value bigint"
        )
        return VotingResult(values, **changes)

    def _step(self, state: DataFrame, vote: VoteFn, tally: TallyFn) -> DataFrame:
        messages = state.select("home", "sender", "data")
        value_messages = self._delivered(
            messages.where(f"sender <> {_SHARD_STATE_SENDER}")
        )
        votes = (
            self._blocks.groupBy("home")
            .cogroup(value_messages.groupBy("home"))
            .applyInArrow(
                lambda block, received: _cast_votes(vote, block, received),
                _MESSAGE_SCHEMA,
            )
        )
        votes_and_state = self._delivered(
            votes.union(messages.where(f"sender = {_SHARD_STATE_SENDER}"))
        )
        return (
            self._shelves.drop("members")
            .groupBy("home")
            .cogroup(votes_and_state.groupBy("home"))
            .applyInArrow(
                lambda shelf, received: _count_votes(tally, shelf, received),
                _OFFER_SCHEMA,
            )
        )

    def _delivered(self, messages: DataFrame) -> DataFrame:
        return messages.repartitionById(self._n_homes, "home")

    def __enter__(self) -> VotingEngine:
        return self

    def __exit__(self, *_: object) -> None:
        self._shelves.unpersist()
        self._blocks.unpersist()


def _index_blocks(
    batches: Iterator[pa.RecordBatch], n_rows: int, stride: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each block's ids as slots, and send each shard the ids needed from it."""
    for chunk_index, rows in enumerate(_chunk_batches(batches, n_rows)):
        block_id = TaskContext.get().partitionId() + chunk_index * stride
        ids, inverse, counts = np.unique(
            rows.ravel(), return_inverse=True, return_counts=True
        )
        shard_ids = hash_to_shard(ids, n_shards)
        order, sizes = np.argsort(shard_ids, kind="stable"), np.bincount(shard_ids)
        slots = np.argsort(order)[inverse].reshape(rows.shape)
        requests = [
            (
                shard_id,
                block_id,
                pack_arrays(np.diff(ids[order[run]], prepend=0), counts[order[run]]),
            )
            for shard_id, run in iter_run_slices(sizes)
        ]
        yield from _parcels(
            [(block_id, _SHARD_STATE_SENDER, pack_arrays(sizes, *slots)), *requests]
        ).to_batches()


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[np.ndarray]:
    """Yield arrays of shape (columns, rows), each holding at most ``n_rows`` input rows."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(np.stack(batch.columns))
        n_buffered += batch.num_rows
        while n_buffered >= n_rows:
            rows = np.hstack(buffer)
            yield rows[:, :n_rows]
            buffer = [rows[:, n_rows:]]
            n_buffered = n_buffered - n_rows
    if n_buffered:
        yield np.hstack(buffer)


def _index_shard(requests: pa.Table) -> pa.Table:
    """Build a shard's index: its member ids, their row counts, and the members each block needs."""
    by_sender = _unpack_by_sender(requests)
    requested_ids = [deltas.cumsum() for deltas, _ in by_sender.values()]
    ids, positions = np.unique(np.concatenate(requested_ids), return_inverse=True)
    n_rows = np.bincount(
        positions, np.concatenate([counts for _, counts in by_sender.values()])
    )
    routes = pack_arrays(
        list(by_sender),
        list(map(len, requested_ids)),
        np.diff(positions, prepend=0) % len(ids),
    )
    members = pack_arrays(np.diff(ids, prepend=0), n_rows)
    return pa.table(
        {"home": requests["home"][:1], "routes": [routes], "members": [members]}
    )


def _routes(shelf: pa.Table, n_members: int) -> dict[int, np.ndarray]:
    """Map each block id to the positions in this shard of the members it needs."""
    block_ids, sizes, deltas = unpack_arrays(shelf["routes"][0])
    positions = deltas.cumsum() % n_members
    return {
        int(block_ids[index]): positions[run] for index, run in iter_run_slices(sizes)
    }


def _init_shard_values(start: InitFn, shelf: pa.Table) -> pa.Table:
    deltas, n_rows = unpack_arrays(shelf["members"][0])
    values = start(deltas.cumsum(), n_rows)
    return _offers(shelf, _routes(shelf, len(values)), values, values)


def _cast_votes(vote: VoteFn, block: pa.Table, messages: pa.Table) -> pa.Table:
    sizes, *columns = unpack_arrays(block["data"][0])
    slots, ends = np.stack(columns), sizes.cumsum()
    values = np.concatenate(
        [received for (received,) in _unpack_by_sender(messages).values()]
    )
    votes = np.broadcast_to(vote(values[slots]), slots.shape)
    n_bits = int(votes.max()).bit_length()
    keys, counts = np.unique((slots << n_bits | votes)[votes > 0], return_counts=True)
    slots, votes = keys >> n_bits, keys & (1 << n_bits) - 1
    sender = block["home"][0].as_py()
    starts = ends - sizes
    return _parcels(
        (
            shard_id,
            sender,
            pack_arrays(
                np.diff(slots[run], prepend=starts[shard_id]), votes[run], counts[run]
            ),
        )
        for shard_id, run in iter_run_slices(
            np.diff(slots.searchsorted(ends), prepend=0)
        )
    )


def _count_votes(tally: TallyFn, shelf: pa.Table, messages: pa.Table) -> pa.Table:
    by_sender = _unpack_by_sender(messages)
    (before,) = by_sender.pop(_SHARD_STATE_SENDER)
    routes = _routes(shelf, len(before))
    entries = [np.empty((3, 0), np.int64)]
    for block_id, (deltas, votes, counts) in by_sender.items():
        entries.append((routes[block_id][deltas.cumsum()], votes, counts))
    return _offers(
        shelf, routes, before, tally(before, *map(np.concatenate, zip(*entries)))
    )


def _offers(
    shelf: pa.Table,
    routes: dict[int, np.ndarray],
    before: np.ndarray,
    after: np.ndarray,
) -> pa.Table:
    """Build the shard's state message, with its change counts, and one value message per block."""
    shard_id = shelf["home"][0].as_py()
    zeros = [0] * len(routes)
    value_messages = [
        (block_id, shard_id, pack_arrays(after[positions]))
        for block_id, positions in routes.items()
    ]
    return (
        _parcels([(shard_id, _SHARD_STATE_SENDER, pack_arrays(after)), *value_messages])
        .append_column("n_risen", pa.array([int((after > before).sum()), *zeros]))
        .append_column("n_fallen", pa.array([int((after < before).sum()), *zeros]))
    )


def _list_values(shelf: pa.Table, kept: pa.Table) -> pa.Table:
    (deltas, _), (values,) = unpack_arrays(shelf["members"][0]), unpack_arrays(
        kept["data"][0]
    )
    return pa.table({"id": deltas.cumsum(), "value": values}).filter(values != 0)


def _parcels(rows: Iterable[tuple[int, int, bytes]]) -> pa.Table:
    schema = pa.schema({"home": pa.int32(), "sender": pa.int32(), "data": pa.binary()})
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def _unpack_by_sender(messages: pa.Table) -> dict[int, list[np.ndarray]]:
    """Map each sender to its unpacked arrays, in ascending sender order."""
    senders = messages["sender"].to_pylist()
    data = messages["data"]
    return {
        senders[row]: unpack_arrays(data[row]) for row in np.argsort(senders).tolist()
    }
