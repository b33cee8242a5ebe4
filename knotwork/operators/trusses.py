"""Truss decomposition and communities of triangles connected by shared edges."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knotwork.operators.assignments import with_community_totals
from knotwork.operators.cascade import fallen_members
from knotwork.operators.components import component_labels
from knotwork.operators.stored_graph import StoredGraph
from knotwork.operators.triangles import triangles_with_values
from knotwork.plans.checkpoints import checkpoint_with_metrics
from knotwork.plans.joins import Lookup
from knotwork.plans.limits import partitions_for
from knotwork.plans.polls import VotingEngine, should_use_voting
from knotwork.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_SIDE_COLUMNS = ("ab", "ac", "bc")

# Rewriting the tables is not worthwhile while at most this fraction of the edges is removed.
_FEW_REMOVED_FRACTION = 0.2

# Peeling that runs for this many iterations indicates long chains of removals.
_PLAIN_STEPS = 16

# While more than this fraction of the bounds is too high, most triangles contain an affected edge.
_FEW_TOO_HIGH = 0.02

# Propagating along chains scans all triangles, so it runs once per this many frontier iterations.
_PLAIN_LOWERINGS = 4


def truss_edges(edges: DataFrame, k: int = 4) -> DataFrame:
    """Return ``(src, dst, triangles)`` for the ``k``-truss of a canonical graph, with ``k >= 3``.

    The ``k``-truss is the largest subgraph in which every edge is in at least ``k - 2`` triangles
    (Cohen 2008). Triangles are enumerated and counted once. Edges with insufficient support are
    then removed, and only the triangles containing them are subtracted. Once removals are few,
    an iteration only scans the large tables and shuffles just the support decrements.
    Large triangle sets are first peeled by a `VotingEngine`, leaving only long chains to this loop.
    """
    if k < 3:
        raise ValueError(f"A truss needs k of at least 3, not {k}.")
    indexed_edges, triangles = _index_triangles(edges)
    intact = Lookup.of(triangles.select("a", *_SIDE_COLUMNS))
    if should_use_voting(intact):
        remaining_edges, converged = _peel_support_by_voting(intact, k)
        if converged:
            return indexed_edges.join(remaining_edges.table, "id").select(
                "src", "dst", "triangles"
            )
        intact = Lookup.of(
            remaining_edges.select("id").join_ends(intact.table, ends=_SIDE_COLUMNS)
        )
    edge_slack = _count_sides(intact.table).selectExpr("id", f"n - {k - 2} AS slack")
    has_long_chains = False
    while True:
        edge_slack, metrics = checkpoint_with_metrics(
            edge_slack, size="count(1)", n_weak="count_if(slack < 0)"
        )
        if not metrics["n_weak"]:
            break
        support = Lookup(edge_slack, metrics["size"])
        removed = Lookup(edge_slack.where("slack < 0"), metrics["n_weak"])
        if has_long_chains:
            removed = _peel_within_blocks(intact, support)
            has_long_chains = False
        elif removed.is_small and removed.size <= _FEW_REMOVED_FRACTION * support.size:
            removed, has_long_chains = _cascade_removals(intact, support, removed, k)
        intact, decrements = _remove_broken_triangles(intact, removed)
        edge_slack = (
            decrements.join(edge_slack, "id", "left")
            .selectExpr("id", "slack - coalesce(n, 0) AS slack")
            .where(f"slack + {k - 2} > 0")
        )
    return indexed_edges.join(edge_slack, "id").selectExpr(
        "src", "dst", f"slack + {k - 2} AS triangles"
    )


def truss_numbers(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst, truss_number)``: the largest ``k`` whose ``k``-truss contains each edge.

    Triangles are enumerated once. Each edge has an upper bound on ``k - 2``, initialized to its
    triangle count. A triangle's strength is the minimum bound of its edges, and each bound is
    lowered to the h-index of its triangles' strengths until convergence (Sariyüce, Seshadhri and
    Pinar 2018). All values of ``k`` are computed together. Once few bounds are too high, an
    iteration shuffles only the triangles containing those edges, and chains of unit decrements
    are propagated periodically. For large triangle sets, a `VotingEngine` lowers the bounds first,
    leaving only long chains to these iterations.
    """
    indexed_edges, triangles = _index_triangles(edges)
    intact = Lookup.of(triangles.select("a", *_SIDE_COLUMNS))
    if should_use_voting(intact):
        bounds, converged = _lower_bounds_by_voting(intact)
    else:
        bounds = Lookup.of(_count_sides(intact.table).toDF("id", "bound"))
        converged = False
    if not converged:
        bounds = _converge_bounds(intact, bounds)
    return indexed_edges.join(bounds.table, "id", "left").selectExpr(
        "src", "dst", "coalesce(bound, 0) + 2 AS truss_number"
    )


def triangle_linked_communities(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst, group_src, group_dst, n_edges)`` for every edge in a triangle.

    A community is a set of triangles connected by shared edges (Palla et al. 2005), identified by
    its smallest edge. Communities may share vertices.
    """
    indexed_edges, triangles = _index_triangles(edges)
    labels = component_labels(
        triangles.selectExpr("ab AS src", "explode(array(ac, bc)) AS dst")
    )
    return with_community_totals(
        indexed_edges.join(labels, "id"),
        smallest="min(struct(src, dst))",
        n_edges="count(1)",
    ).selectExpr(
        "src",
        "dst",
        "smallest.src AS group_src",
        "smallest.dst AS group_dst",
        "n_edges",
    )


def _index_triangles(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the edges with a unique ``id``, and the triangles with the ids of their edges.

    The ids are materialized before use, so a task retry cannot change them.
    """
    graph = StoredGraph.of(
        edges.selectExpr("src", "dst", "monotonically_increasing_id() AS id")
    )
    return graph.edges, triangles_with_values(graph, "id")


def _count_sides(triangles: DataFrame) -> DataFrame:
    """Return ``(id, n)``: the number of the given triangles that contain each edge."""
    edge_ids = triangles.selectExpr(f"explode(array({', '.join(_SIDE_COLUMNS)})) AS id")
    return edge_ids.groupBy("id").agg(F.expr("count(1) AS n"))


def _peel_support_by_voting(intact: Lookup, k: int) -> tuple[Lookup, bool]:
    """Peel in place and return the remaining edges as ``(id, triangles)``, and a convergence flag."""

    def zero_low_support(n_triangles: np.ndarray) -> np.ndarray:
        return np.where(n_triangles >= k - 2, n_triangles, 0).astype(np.int64)

    with VotingEngine(intact, _SIDE_COLUMNS) as engine:
        result = engine.settle(
            lambda _, n_triangles: zero_low_support(n_triangles),
            lambda support: support.all(axis=0),
            lambda support, edges, _, counts: zero_low_support(
                np.bincount(edges, counts, len(support))
            ),
        )
        return Lookup.of(result.values.toDF("id", "triangles")), not result.n_fallen


def _lower_bounds_by_voting(intact: Lookup) -> tuple[Lookup, bool]:
    """Tighten upper bounds without moving triangles; return ``(id, bound)`` and a convergence flag."""
    with VotingEngine(intact, _SIDE_COLUMNS) as engine:
        result = engine.settle(
            lambda _, n: n, lambda bounds: bounds.min(axis=0), _compute_h_indexes
        )
        return Lookup.of(result.values.toDF("id", "bound")), not result.n_fallen


def _compute_h_indexes(
    bounds: np.ndarray, edges: np.ndarray, strengths: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Compute new bounds for a batch of edges from their triangle counts per strength."""
    too_high = (
        np.bincount(edges, counts * (strengths == bounds[edges]), len(bounds)) < bounds
    )
    indices = np.flatnonzero(too_high[edges])
    indices = indices[np.lexsort((-strengths[indices], edges[indices]))]
    edges = edges[indices]
    strengths = strengths[indices]
    counts = counts[indices]
    cumulative = counts.cumsum()
    cumulative_per_edge = cumulative - (cumulative - counts)[edges.searchsorted(edges)]
    new_bounds = np.where(too_high, 0, bounds)
    np.maximum.at(new_bounds, edges, np.minimum(strengths, cumulative_per_edge))
    return new_bounds


def _converge_bounds(intact: Lookup, bounds: Lookup) -> Lookup:
    """Tighten the upper bounds ``(id, bound)`` until convergence, with no iteration limit."""
    while True:
        evaluated, frontier = _checkpoint_with_frontier(
            _evaluate_bounds(_with_strength(intact.table, bounds))
        )
        if frontier.size <= _FEW_TOO_HIGH * evaluated.size:
            break
        bounds = evaluated.select("id", "h_index AS bound")
    for iteration in itertools.count(1):
        if not frontier.size:
            break
        if iteration % _PLAIN_LOWERINGS == 0:
            edges_to_lower = _propagate_bound_drops(intact, evaluated)
            frontier = Lookup.of(edges_to_lower.union(frontier.table).distinct())
        evaluated, frontier = _checkpoint_with_frontier(
            _lower_frontier(intact, evaluated, frontier)
        )
    return evaluated


def _with_strength(triangles: DataFrame, bounds: Lookup) -> DataFrame:
    min_bound = F.least(*[f"{side}_bound" for side in _SIDE_COLUMNS])
    return bounds.join_ends(triangles, ends=_SIDE_COLUMNS).withColumn(
        "strength", min_bound
    )


def _evaluate_bounds(scored_triangles: DataFrame) -> DataFrame:
    """Return ``(id, bound, h_index, slack)``; slack is the surplus of triangles meeting the bound.

    Triangles are pre-aggregated by strength, so the window stays small even for a hub edge.
    """
    stack_args = ", ".join(f"{side}, {side}_bound" for side in _SIDE_COLUMNS)
    strength_window = Window.partitionBy("id").orderBy(F.desc("strength"))
    return (
        scored_triangles.selectExpr(
            f"stack(3, {stack_args}) AS (id, bound)", "strength"
        )
        .groupBy("id", "bound", "strength")
        .count()
        .withColumn("reach", F.sum("count").over(strength_window))
        .groupBy("id", "bound")
        .agg(
            F.expr("max(least(strength, reach)) AS h_index"),
            F.expr("sum(if(strength = bound, count, 0)) - bound AS slack"),
        )
    )


def _checkpoint_with_frontier(judged: DataFrame) -> tuple[Lookup, Lookup]:
    """Checkpoint the evaluated bounds and also return the frontier: ids whose bound is too high."""
    checkpointed, metrics = checkpoint_with_metrics(
        judged, size="count(1)", n_high="count_if(slack < 0)"
    )
    frontier = Lookup(checkpointed.where("slack < 0").select("id"), metrics["n_high"])
    return Lookup(checkpointed, metrics["size"]), frontier


def _lower_frontier(intact: Lookup, judged: Lookup, too_high: Lookup) -> DataFrame:
    """Lower the bounds of the ``too_high`` edges and return ``(id, bound, slack)`` for all edges.

    Only triangles containing a frontier edge can lose strength. They determine the new bounds,
    and the slack of each of their edges is adjusted by its net change over those triangles.
    """
    affected = Lookup.of(
        _flag_broken_triangles(intact.table, too_high).where("broken")
    ).compact()
    max_affected_edges = min(len(_SIDE_COLUMNS) * affected.size, judged.size)
    affected_edges = Lookup(_count_sides(affected.table), max_affected_edges)
    affected_bounds = Lookup.of(
        affected_edges.join(judged.table, "id", "semi").select("id", "bound")
    )
    scored_triangles = _with_strength(affected.table, affected_bounds)
    new_bounds = Lookup.of(
        too_high.join(_evaluate_bounds(scored_triangles), "id", "semi").selectExpr(
            "id", "least(bound - 1, h_index) AS lowered"
        )
    )
    stack_args = ", ".join(
        f"{s}, {s}_bound, coalesce({s}_lowered, {s}_bound)" for s in _SIDE_COLUMNS
    )
    changes = (
        new_bounds.join_ends(scored_triangles, "left", ends=_SIDE_COLUMNS)
        .withColumn(
            "weakened",
            F.least("strength", *[f"{side}_lowered" for side in _SIDE_COLUMNS]),
        )
        .selectExpr(f"stack(3, {stack_args}) AS (id, old, new)", "strength", "weakened")
        .groupBy("id", "old", "new")
        .agg(
            F.expr(
                "count_if(weakened = new) - count_if(strength = old) + old - new AS gain"
            )
        )
    )
    return (
        Lookup(changes, max_affected_edges)
        .join(judged.table, "id", "left")
        .selectExpr(
            "id", "coalesce(new, bound) AS bound", "slack + coalesce(gain, 0) AS slack"
        )
    )


def _propagate_bound_drops(intact: Lookup, judged: Lookup) -> DataFrame:
    """Propagate decrements among each triangle's minimum-bound edges and return the edges to lower.

    An edge with a higher bound is unaffected, so it is replaced by a sentinel that is never lowered.
    """
    is_min_bound = {side: f"{side}_bound = strength" for side in _SIDE_COLUMNS}
    triangles = _with_strength(
        intact.table, judged.select("id", "bound", "slack")
    ).selectExpr(
        "strength",
        "a",
        *[f"if({is_min_bound[side]}, {side}, -1L) AS {side}" for side in _SIDE_COLUMNS],
        *[
            f"if({is_min_bound[side]}, {side}_slack, {2**62}L) AS {side}_slack"
            for side in _SIDE_COLUMNS
        ],
    )
    n_partitions = partitions_for(intact.table.sparkSession, intact.size)
    blocks = triangles.repartitionByRange(n_partitions, "strength", "a", "ab")
    return fallen_members(
        blocks, _SIDE_COLUMNS, [f"{side}_slack" for side in _SIDE_COLUMNS]
    )


def _flag_broken_triangles(triangles: DataFrame, edge_ids: Lookup) -> DataFrame:
    flagged = edge_ids.select("id", "true AS fell").join_ends(
        triangles, "left", ends=_SIDE_COLUMNS
    )
    return flagged.selectExpr(
        "a", *_SIDE_COLUMNS, "coalesce(ab_fell, ac_fell, bc_fell, false) AS broken"
    )


def _remove_broken_triangles(intact: Lookup, removed: Lookup) -> tuple[Lookup, Lookup]:
    """Return the triangles with no removed edge, and the support decrement for each edge."""
    flagged, metrics = checkpoint_with_metrics(
        _flag_broken_triangles(intact.table, removed), n_broken="count_if(broken)"
    )
    decrements = Lookup(
        _count_sides(flagged.where("broken")), len(_SIDE_COLUMNS) * metrics["n_broken"]
    )
    return Lookup(flagged.where("NOT broken"), intact.size), decrements


def _cascade_removals(
    intact: Lookup, support: Lookup, removed: Lookup, k: int
) -> tuple[Lookup, bool]:
    """Return ``removed`` extended by cascading removals, and whether the cascade is still active."""
    # Upper bound: each initially removed edge is in fewer than k - 2 triangles.
    n_broken = (k - 3) * removed.size
    for _ in range(_PLAIN_STEPS):
        broken = _flag_broken_triangles(intact.table, removed).where("broken")
        decrements = Lookup(_count_sides(broken), len(_SIDE_COLUMNS) * n_broken)
        next_removed, metrics = checkpoint_with_metrics(
            decrements.join(support.table, "id").where("slack < n"),
            size="count(1)",
            n_triangles=f"sum(slack + {k - 2})",
        )
        if metrics["size"] == removed.size:
            return removed, False
        removed = Lookup(next_removed, metrics["size"])
        n_broken = metrics["n_triangles"]
    return removed, True


def _peel_within_blocks(intact: Lookup, support: Lookup) -> Lookup:
    """Return the edges removed by peeling each range partition of triangles to local convergence."""
    n_partitions = partitions_for(intact.table.sparkSession, intact.size)
    triangles = support.join_ends(intact.table, ends=_SIDE_COLUMNS)
    blocks = triangles.repartitionByRange(n_partitions, "a", "ab")
    return Lookup.of(
        fallen_members(
            blocks, _SIDE_COLUMNS, [f"{side}_slack" for side in _SIDE_COLUMNS]
        )
    )
