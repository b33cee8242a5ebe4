"""Strongly connected components (SCCs) of a directed graph.

Each vertex gets two marks: the minimum hash among the vertices it can reach (``ahead``) and among
those that can reach it (``behind``). If the two are equal, it belongs to the SCC of the vertex with
that hash. Members of any other SCC also share both marks, so an edge whose endpoints have different
marks cannot be on a cycle. Dropping those edges splits the graph, and the search repeats on all
subgraphs in parallel with a new hash seed (based on Yan et al. 2014).

Large graphs are first searched from only a few high-degree *pivots* (Slota, Rajamanickam and
Madduri 2014). Pivot marks fit in one byte, and this phase finds the giant components.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.functions.hashing import seeded_hash_sql
from knotwork.operators.assignments import join_communities, label_by_smallest_member
from knotwork.operators.components import compute_locality_keys
from knotwork.operators.graph import vertices
from knotwork.plans.checkpoints import checkpoint, checkpoint_with_metrics
from knotwork.plans.joins import Lookup
from knotwork.plans.limits import partitions_for
from knotwork.plans.polls import VotingEngine, should_use_voting
from knotwork.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Keep trimming while each pass removes at least this fraction of the edges.
_MIN_TRIM_FRACTION = 0.05

# Keep selecting new pivots while each round eliminates at least this fraction of the edges.
_MIN_PIVOT_FRACTION = 0.25

# Marks that have not converged after this many single-hop steps indicate long paths, so
# later steps propagate them within partitions.
_PLAIN_STEPS = 6

# Sentinel used within a task for a vertex with no update. As the maximum int64, it never
# lowers another mark.
_NO_MARK = 2**63 - 1

# Pivot marks start at 2 and the highest takes precedence. Mark 1 means no pivot.
_N_PIVOTS = 126


def strongly_connected_components(raw: DataFrame) -> DataFrame:
    """Return ``(id, cycle_group, n_members, n_edges)``, labelling each SCC with its smallest id.

    Self-loops are dropped and directed edges are deduplicated. A vertex that is not on a cycle
    forms a singleton component. ``n_edges`` counts the edges within a component.
    """
    remaining = arcs = Lookup.of(
        raw.where("src <> dst").select("src", "dst").distinct()
    )
    labels = arcs.table.limit(0).toDF("id", "community")
    while should_use_voting(remaining):
        n_edges_before = remaining.size
        pivot_labels, remaining = _find_pivot_components(remaining)
        labels = labels.union(pivot_labels)
        if remaining.size > (1 - _MIN_PIVOT_FRACTION) * n_edges_before:
            break
    for seed in itertools.count():
        remaining = _trim_sources_and_sinks(remaining)
        if not remaining.size:
            break
        marks = _first_reached(remaining, seed)
        resolved = marks.where("ahead = behind").select("id", "ahead AS community")
        labels = labels.union(label_by_smallest_member(resolved))
        unresolved = "src_ahead = dst_ahead AND src_behind = dst_behind AND src_ahead <> src_behind"
        remaining = Lookup.of(
            marks.join_ends(remaining.table).where(unresolved)["src", "dst"]
        )

    components = Lookup.of(labels)
    internal_edges = components.join_ends(arcs.table).where(
        "src_community = dst_community"
    )
    component_sizes = (
        components.table.selectExpr("community", "true AS is_member")
        .union(internal_edges.selectExpr("src_community", "false"))
        .groupBy("community")
        .agg(
            F.expr("count_if(is_member) AS n_members"),
            F.expr("count_if(!is_member) AS n_edges"),
        )
    )
    members = Lookup.of(join_communities(vertices(arcs.table), components.table))
    return (
        Lookup(component_sizes, components.size)
        .join(members.table, "community", "left")
        .fillna({"n_members": 1, "n_edges": 0})
        .selectExpr("id", "community AS cycle_group", "n_members", "n_edges")
    )


def _find_pivot_components(arcs: Lookup) -> tuple[DataFrame, Lookup]:
    """Return ``(id, community)`` for resolved pivot SCCs, and the edges that may be in other SCCs.

    Each step both propagates marks and trims the graph. If long paths prevent convergence,
    members of one SCC may have different marks, so only the trimming result is used.
    """
    with VotingEngine(arcs, ["src", "dst"]) as engine:
        pivots = _select_pivots(engine)
        result = engine.settle(
            lambda ids, _: _init_marks(ids, pivots), _emit_mark_votes, _merge_mark_votes
        )
        marks = checkpoint(
            result.values.selectExpr(
                "id", "value div 256 AS ahead", "value % 256 AS behind"
            )
        )
    if result.n_risen:
        marks = marks.selectExpr("id", "1L AS ahead", "1L AS behind")
    is_resolved = F.expr("ahead = behind AND ahead > 1")
    labels = label_by_smallest_member(
        marks.where(is_resolved).selectExpr("id", "ahead AS community")
    )
    unresolved_edges = Lookup.of(marks.where(~is_resolved)).join_ends(arcs.table)
    candidate_edges = unresolved_edges.where(
        "src_ahead = dst_ahead AND src_behind = dst_behind"
    )
    return labels, Lookup.of(candidate_edges["src", "dst"])


def _select_pivots(engine: VotingEngine) -> list[int]:
    """Return the top vertices by ``min(in-degree, out-degree)``, with the highest last."""

    def min_degree(
        values: np.ndarray, ends: np.ndarray, sides: np.ndarray, counts: np.ndarray
    ):
        degrees = [
            np.bincount(ends, counts * (sides == side), len(values)) for side in (1, 2)
        ]
        return np.minimum(*degrees).astype(np.int64)

    scores = engine.settle(
        lambda ids, _: 0 * ids, lambda _: np.array([[1], [2]]), min_degree, n_steps=1
    )
    top_rows = scores.values.orderBy(F.desc("value"), "id").limit(_N_PIVOTS).collect()
    return [row.id for row in reversed(top_rows)]


def _init_marks(ids: np.ndarray, pivots: list[int]) -> np.ndarray:
    """Pack the initial marks as ``256 * ahead + behind``; 0 is reserved for trimmed vertices."""
    marks = np.ones_like(ids)
    for index in np.flatnonzero(np.isin(ids, pivots)):
        marks[index] = 2 + pivots.index(ids[index])
    return marks << 8 | marks


def _emit_mark_votes(values: np.ndarray) -> np.ndarray:
    """Send ``ahead`` marks to ``src`` as even votes and ``behind`` marks to ``dst`` as odd ones."""
    src, dst = values
    return np.stack([2 * (dst >> 8), 2 * (src & 255) + 1]) * values.all(axis=0)


def _merge_mark_votes(
    values: np.ndarray, ends: np.ndarray, votes: np.ndarray, _: object
) -> np.ndarray:
    """Keep the highest mark per direction and trim vertices without votes from both directions."""
    received = np.zeros(2 * len(values), np.int64)
    np.maximum.at(received, 2 * ends + (votes & 1), votes >> 1)
    ahead, behind = received[::2], received[1::2]
    marks = np.maximum(ahead, values >> 8) << 8 | np.maximum(behind, values & 255)
    return np.where((ahead > 0) & (behind > 0), marks, 0)


def _trim_sources_and_sinks(arcs: Lookup) -> Lookup:
    """Repeatedly drop the edges of source and sink vertices until a pass removes too few."""
    while arcs.size:
        interior = (
            arcs.table.selectExpr("stack(2, src, true, dst, false) AS (id, cites)")
            .groupBy("id")
            .agg(F.expr("min(cites) <> max(cites) AS is_passable"))
            .where("is_passable")
        )
        remaining = Lookup.of(
            Lookup(interior, arcs.size).join_ends(arcs.table)["src", "dst"]
        )
        if remaining.size > (1 - _MIN_TRIM_FRACTION) * arcs.size:
            return remaining
        arcs = remaining
    return arcs


def _first_reached(arcs: Lookup, seed: int) -> Lookup:
    """Return ``(id, ahead, behind)``, the minimum hashes reachable forward and backward.

    Each step propagates only the marks that decreased in the previous step. Once these updates
    are small enough to broadcast, the edges are no longer shuffled.
    """
    id_hash = seeded_hash_sql(seed, "id")
    marks = Lookup.of(
        vertices(arcs.table).selectExpr(
            "id", f"{id_hash} AS ahead", f"{id_hash} AS behind"
        )
    )
    updates = marks
    n_partitions = partitions_for(arcs.table.sparkSession, arcs.size)
    for step in itertools.count():
        if step < _PLAIN_STEPS:
            messages = _send_marks_to_neighbors(arcs.table, updates)
        else:
            if step == _PLAIN_STEPS:
                partitioned = checkpoint(
                    _repartition_by_locality(
                        _with_locality(arcs.table, n_partitions), n_partitions
                    )
                )
            rows = updates.join_ends(partitioned, "left")
            rows = (
                rows
                if updates.is_small
                else _repartition_by_locality(rows, n_partitions)
            )
            messages = rows.drop("src_locality").mapInArrow(
                _propagate_in_partition, marks.table.schema
            )
        merged, metrics = checkpoint_with_metrics(
            marks.table.withColumn("old", F.struct("ahead", "behind"))
            .unionByName(messages, allowMissingColumns=True)
            .groupBy("id")
            .agg(
                F.expr("min(ahead) AS ahead"),
                F.expr("min(behind) AS behind"),
                F.expr(
                    "if(min(ahead) < min(old.ahead), min(ahead), NULL) AS new_ahead"
                ),
                F.expr(
                    "if(min(behind) < min(old.behind), min(behind), NULL) AS new_behind"
                ),
            ),
            n_lowered="count(coalesce(new_ahead, new_behind))",
        )
        marks = Lookup(merged.select(marks.table.columns), marks.size)
        if not metrics["n_lowered"]:
            return marks
        changes = merged.selectExpr("id", "new_ahead AS ahead", "new_behind AS behind")
        updates = Lookup(
            changes.dropna("all", subset=["ahead", "behind"]), metrics["n_lowered"]
        )


def _send_marks_to_neighbors(arcs: DataFrame, updates: Lookup) -> DataFrame:
    """Propagate updated marks by one hop, returning ``(id, ahead, behind)`` messages."""
    return (
        updates.join_ends(arcs, "left")
        .selectExpr(
            "stack(2, src, dst_ahead, NULL, dst, NULL, src_behind) AS (id, ahead, behind)"
        )
        .dropna("all", subset=["ahead", "behind"])
    )


def _with_locality(arcs: DataFrame, n_partitions: int) -> DataFrame:
    """Add ``src_locality``, a sort key that co-locates the edges of a path."""
    if n_partitions == 1:
        return arcs.withColumn("src_locality", F.lit(0))
    return Lookup.of(compute_locality_keys(arcs)).join_ends(arcs, ends=["src"])


def _repartition_by_locality(arcs: DataFrame, n_partitions: int) -> DataFrame:
    return arcs.repartitionByRange(n_partitions, "src_locality", "src", "dst")


def _propagate_in_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Propagate updated marks to convergence within one size-bounded partition."""
    batches = list(batches)
    if batches:
        table = pa.Table.from_batches(batches)

        def concat_endpoints(suffix: str) -> np.ndarray:
            columns = table[f"src{suffix}"], table[f"dst{suffix}"]
            return np.concatenate([column.fill_null(_NO_MARK) for column in columns])

        ids, first_index, ends = np.unique(
            concat_endpoints(""), return_index=True, return_inverse=True
        )
        src, dst = np.split(ends, 2)
        ahead = _propagate_marks(concat_endpoints("_ahead")[first_index], dst, src)
        behind = _propagate_marks(concat_endpoints("_behind")[first_index], src, dst)
        messages = pa.record_batch({"id": ids, "ahead": ahead, "behind": behind})
        yield messages.filter(np.minimum(ahead, behind) < _NO_MARK)


def _propagate_marks(
    marks: np.ndarray, senders: np.ndarray, receivers: np.ndarray
) -> np.ndarray:
    """Return the minimum mark that reaches each vertex, using DFS in ascending mark order."""
    order = np.argsort(senders)
    offsets = np.searchsorted(senders[order], np.arange(len(marks) + 1)).tolist()
    successors = receivers[order].tolist()
    origin = [-1] * len(marks)
    for source in np.argsort(marks).tolist():
        stack = [source]
        while stack:
            vertex = stack.pop()
            if origin[vertex] < 0:
                origin[vertex] = source
                stack += successors[offsets[vertex] : offsets[vertex + 1]]
    return marks[origin]
