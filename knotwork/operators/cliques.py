"""Enumerate maximal cliques: sets of pairwise adjacent vertices that cannot be extended."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from knotwork.operators.stored_graph import Graph, StoredGraph
from knotwork.operators.triangles import apex_lists
from knotwork.plans.checkpoints import checkpoint
from knotwork.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_CLIQUES_PER_BATCH = 4_096


def maximal_cliques(edges: Graph) -> DataFrame:
    """Return ``(members, n_members)`` for each maximal clique of size 3 or more, ids ascending.

    Each vertex enumerates the cliques in which it ranks lowest by degree, so it only needs the
    edges among its higher-ranked neighbours (Eppstein, Löffler and Strash 2010). These correspond
    to its triangles and are few even for a hub. Some candidates can still be extended by a
    lower-ranked vertex. The highest-ranked such vertex finds the same clique plus itself, so a
    single anti-join removes them, and no task ever loads a hub's lower-ranked neighbours.
    """
    graph = StoredGraph.of(edges)
    candidates = checkpoint(
        apex_lists(graph)
        .where("size(apexes) > 0")
        .repartition(graph.n_partitions, "a")
        .sortWithinPartitions("a")
        .mapInArrow(_enumerate_clique_batches, "lowest bigint, above array<bigint>")
    )
    non_maximal = (
        candidates.where("size(above) > 2").selectExpr("above AS members").distinct()
    )
    return (
        candidates.selectExpr("sort_array(array_append(above, lowest)) AS members")
        .join(non_maximal, "members", "anti")
        .selectExpr("members", "bigint(size(members)) AS n_members")
    )


def _enumerate_clique_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Stream cliques in bounded batches, since a single vertex can produce very many."""
    rows = chain.from_iterable(
        zip(
            *(
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("a", "b", "apexes")
            )
        )
        for batch in batches
    )
    cliques = (
        (vertex, higher_members)
        for vertex, vertex_rows in groupby(rows, itemgetter(0))
        for higher_members in _run_bron_kerbosch(
            *_build_neighborhood_bitsets(list(vertex_rows))
        )
    )
    while chunk := list(islice(cliques, _CLIQUES_PER_BATCH)):
        yield pa.record_batch(dict(zip(("lowest", "above"), zip(*chunk))))


def _build_neighborhood_bitsets(rows: list[tuple]) -> tuple[list[int], list[int]]:
    """Return the sorted neighbour ids in one vertex's rows and an adjacency bitset for each."""
    _, neighbors, apexes = zip(*rows)
    endpoints = np.stack(
        [np.repeat(neighbors, list(map(len, apexes))), np.concatenate(apexes)]
    )
    ids, indices = np.unique(endpoints, return_inverse=True)
    src_idx = indices.ravel()
    dst_idx = indices.reshape(2, -1)[::-1].ravel()
    adjacency = np.zeros((len(ids), len(ids) // 8 + 1), np.uint8)
    np.add.at(adjacency, (src_idx, dst_idx >> 3), (1 << (dst_idx & 7)).astype(np.uint8))
    return ids.tolist(), [int.from_bytes(row.tobytes(), "little") for row in adjacency]


def _run_bron_kerbosch(ids: list[int], adjacency: list[int]) -> Iterator[list[int]]:
    """Run Bron-Kerbosch (1973) with pivoting, using an explicit stack to avoid recursion limits."""
    stack = [(0, (1 << len(ids)) - 1, 0)]
    while stack:
        clique, candidates, excluded = stack.pop()
        if not candidates | excluded:
            yield [ids[idx] for idx in _places(clique)]
            continue
        # For any pivot, every maximal clique has a member that is not adjacent to it.
        branches = candidates
        for pivot in chain(_places(excluded), _places(candidates)):
            branches = min(branches, candidates & ~adjacency[pivot], key=int.bit_count)
            if branches.bit_count() <= 1:
                break
        for idx in _places(branches):
            stack.append(
                (
                    clique | 1 << idx,
                    candidates & adjacency[idx],
                    excluded & adjacency[idx],
                )
            )
            candidates ^= 1 << idx
            excluded |= 1 << idx


def _places(bits: int) -> Iterator[int]:
    while bits:
        yield (bits & -bits).bit_length() - 1
        bits &= bits - 1
