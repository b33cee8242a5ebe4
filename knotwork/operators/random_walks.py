"""Local community detection with personalised PageRank, batched over many seed vertices."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.functions.pairs import explode_both_directions
from knotwork.operators.stored_graph import Graph, StoredGraph
from knotwork.plans.checkpoints import checkpoint_with_metrics
from knotwork.plans.joins import Lookup

# Momentum is only a speed-up. After this many steps, use plain pushes, which always converge.
_MAX_MOMENTUM_STEPS = 40


def local_communities(
    edges: Graph, ids: DataFrame, restart: float = 0.15, tolerance: float = 1e-4
) -> DataFrame:
    """Return ``(watched_id, id, score)``, the personalised PageRank for each seed ``watched_id``.

    Each score's error is at most ``tolerance`` times the degree of ``id``, and omitted vertices
    score no more than that bound. Probability mass is pushed only from vertices that exceed
    their tolerance (Andersen, Chung and Lang 2006), so state size depends on the tolerance rather
    than the graph size, and a hub pushes only once it has accumulated enough residual. Momentum
    reduces the number of pushes to about a third.
    """
    graph = StoredGraph.of(edges)
    neighbors = (
        graph.degrees.join_ends(graph.edges)
        .select(explode_both_directions(["degree"]))
        .select("id", "neighbor", "neighbor_degree")
        .persist()
    )
    state = graph.degrees.table.join(
        ids.select("id").distinct(), "id", "semi"
    ).selectExpr(
        "id AS watched_id",
        "id",
        "degree",
        "0D AS score",
        "1D AS residual",
        "0D AS push",
    )
    try:
        for step in itertools.count():
            momentum = (
                _compute_optimal_momentum(restart)
                if step < _MAX_MOMENTUM_STEPS
                else 0.0
            )
            push_sql = f"{1 + momentum}D * residual + {momentum}D * push"
            push = F.expr(
                f"if(abs({push_sql}) > {tolerance}D * degree, {push_sql}, 0D)"
            )
            state, metrics = checkpoint_with_metrics(
                state.withColumn("push", push),
                n_unsettled=f"count_if(abs(residual) > {tolerance}D * degree)",
                n_pushing="count_if(push <> 0)",
            )
            if not metrics["n_unsettled"]:
                break
            state = _push_residuals(state, metrics["n_pushing"], neighbors, restart)
    finally:
        neighbors.unpersist()
    return state.where("score > 0").select("watched_id", "id", "score")


def _compute_optimal_momentum(restart: float) -> float:
    """Return Polyak's heavy-ball factor for eigenvalues between ``restart`` and ``2 - restart``."""
    root = math.sqrt((2 - restart) / restart)
    return ((root - 1) / (root + 1)) ** 2


def _push_residuals(
    state: DataFrame, n_pushing: int, neighbors: DataFrame, restart: float
) -> DataFrame:
    """Add the ``restart`` share of each ``push`` to the score and send the rest to neighbours."""
    outgoing = state.where("push <> 0").selectExpr(
        "watched_id", "id", f"{1 - restart}D * push / degree AS residual"
    )
    incoming = Lookup(outgoing, n_pushing).join(neighbors, "id")
    updated_state = state.selectExpr(
        "watched_id",
        "id",
        "degree",
        f"score + {restart}D * push AS score",
        "residual - push AS residual",
        "push",
    )
    return (
        incoming.selectExpr(
            "watched_id", "neighbor AS id", "neighbor_degree AS degree", "residual"
        )
        .unionByName(updated_state, allowMissingColumns=True)
        .groupBy("watched_id", "id", "degree")
        .agg(
            *[
                F.expr(f"coalesce(sum({c}), 0) AS {c}")
                for c in ("score", "residual", "push")
            ]
        )
    )
