"""Distributed greedy matching, equivalent to a sequential pass over the sorted edges."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.plans.checkpoints import checkpoint_with_metrics
from knotwork.plans.joins import Lookup
from knotwork.plans.limits import iter_block_sizes
from knotwork.plans.ordering import with_running_sum
from knotwork.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)


def greedy_matching(
    edges: Lookup, order: Sequence[Column], by: Sequence[str] = ()
) -> Lookup:
    """Return the ``(src, dst)`` edges that share no endpoint with an earlier matched edge.

    Edges are sorted by ``order``, then ``src`` and ``dst``. The input must have no self-loops or
    duplicate pairs. If ``by`` is given, each group is matched as a separate graph.

    An edge that ranks first at both endpoints is *locally dominant* and always matched
    (Preis 1999), which unblocks later edges. Matching only those would resolve one edge of a
    dependency chain per iteration. Instead, the sorted edges are split into bounded blocks, and
    each task resolves every chain in its block until it depends on an earlier block. The result
    is independent of block size, and each iteration completes at least the first unresolved block.
    """
    counted = edges.select("*", "1 AS one")
    ranked = with_running_sum(counted, by, [*order, "src", "dst"], "one")
    undecided = Lookup.of(ranked.selectExpr(*by, "src", "dst", "running - 1 AS rank"))
    matched, n_matched = [], 0
    for size in iter_block_sizes(edges.table.sparkSession):
        candidates, metrics = checkpoint_with_metrics(
            _judge_blocks(undecided, size, by),
            n_rows="count(1)",
            n_matched="count_if(is_matched)",
        )
        matched.append(candidates.where("is_matched").select(*by, "src", "dst"))
        n_matched += metrics["n_matched"]
        if metrics["n_rows"] == metrics["n_matched"]:
            break
        endpoints = matched[-1].selectExpr(
            *by, "explode(array(src, dst)) AS id", "true AS taken"
        )
        flagged = Lookup(endpoints, 2 * metrics["n_matched"]).join_ends(
            candidates, "left", by
        )
        remaining = flagged.where("src_taken IS NULL AND dst_taken IS NULL")
        undecided = Lookup.of(remaining.select(undecided.table.columns))
        if not undecided.size:
            break
    return Lookup(reduce(DataFrame.union, matched), n_matched)


def _judge_blocks(undecided: Lookup, size: int, by: Sequence[str]) -> DataFrame:
    """Match each block and return the edges it does not reject, with an ``is_matched`` flag."""
    blocked = undecided.compact().table.selectExpr("*", f"rank div {size} AS block")
    first_blocks = (
        blocked.selectExpr(*by, "explode(array(src, dst)) AS id", "block")
        .groupBy("id", *by)
        .agg(F.expr("min(block) AS first_block"))
    )
    return (
        Lookup(first_blocks, 2 * undecided.size)
        .join_ends(blocked, by=by)
        .groupBy("block", *by)
        .applyInArrow(
            _match_block, undecided.table.selectExpr("*", "true AS is_matched").schema
        )
    )


def _match_block(edges: pa.Table) -> pa.Table:
    """Greedily match one block, deferring edges that touch an earlier undecided edge."""
    edges = edges.sort_by("rank")
    block = edges["block"][0].as_py()
    matched_ids = set()
    pending_ids = set()
    for endpoint in ("src", "dst"):
        in_earlier_block = edges[f"{endpoint}_first_block"].to_numpy() < block
        pending_ids.update(edges[endpoint].to_numpy()[in_earlier_block].tolist())

    is_matched = {}
    for index, endpoints in enumerate(
        zip(edges["src"].to_pylist(), edges["dst"].to_pylist())
    ):
        if matched_ids.isdisjoint(endpoints):
            is_matched[index] = pending_ids.isdisjoint(endpoints)
            (matched_ids if is_matched[index] else pending_ids).update(endpoints)
    candidates = edges.drop_columns(
        ["block", "src_first_block", "dst_first_block"]
    ).take(list(is_matched))
    return candidates.append_column(
        "is_matched", pa.array(is_matched.values(), pa.bool_())
    )
