"""Partition a graph into an exact number of communities, which need not be connected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.louvain.level import Level
from knotwork.louvain.method import DEFAULT_TARGET, build_refined_top_level
from knotwork.operators.modularity import modularity_gains
from knotwork.plans.checkpoints import checkpoint, checkpoint_with_metrics
from knotwork.plans.joins import Lookup
from knotwork.plans.ordering import with_running_sum

# Gains per unit of degree below this threshold are treated as floating-point noise.
_GAIN_EPSILON = 1e-12


def exact_communities(
    edges: DataFrame, n_communities: int = DEFAULT_TARGET
) -> DataFrame:
    """Return ``(id, community, modularity)`` with exactly ``n_communities``, given enough vertices.

    Louvain first runs to completion. If it finds too many communities, they are packed into groups
    of balanced volume, keeping linked ones together. If it finds too few, the most weakly attached
    vertices are split off. Packing takes a few passes per group, so it is meant for small counts.
    """
    if n_communities < 1:
        raise ValueError("There must be at least one community.")
    bottom_level = Level.bottom(edges)
    level = build_refined_top_level(bottom_level)
    n_missing = n_communities - level.vertices.size
    if n_missing < 0:
        level = level.merged(_pack_into_groups(level, n_communities))
    elif n_missing > 0:
        level = bottom_level.merged(
            _detach_weakest_members(
                bottom_level, checkpoint(level.members()), n_missing
            )
        )
    return level.assignment()


def _pack_into_groups(level: Level, n_groups: int) -> Lookup:
    """Assign a level's vertices to groups so that no single move would increase modularity.

    The highest-degree vertices each anchor one group. The rest are initially hash-partitioned,
    together with their most strongly connected neighbour. Each iteration moves vertices into one
    group. Edges among the incoming vertices can only add to their gains, so each is penalized only
    for the volume of those ahead of it, and every iteration is guaranteed to increase modularity.
    """
    vertices, groups = level.vertices, range(n_groups)
    anchor_ids = [
        row["id"]
        for row in vertices.table.orderBy(F.desc("degree"), "id").take(n_groups)
    ]
    anchor_index = (
        F.array_position(F.lit(anchor_ids).cast("array<bigint>"), F.col("id")) - 1
    )
    hash_bucket = F.expr(f"pmod(xxhash64(least(id, closest)), {n_groups})")
    group_weights = F.array(
        *[F.expr(f"sum(if(community = {group}, weight, 0))") for group in groups]
    )
    group_volumes = F.array(
        *[F.expr(f"sum(if(community = {group}, degree, 0))") for group in groups]
    )
    with level.adjacency() as adjacency:
        state = (
            adjacency.gather(vertices.table.select("id"))
            .groupBy("id")
            .agg(
                F.expr(
                    "max(struct(weight / neighbor_degree, neighbor)).neighbor AS closest"
                )
            )
            .withColumn(
                "community",
                F.when(anchor_index >= 0, anchor_index).otherwise(hash_bucket),
            )
        )
        while True:
            assignment_df, metrics = checkpoint_with_metrics(
                adjacency.gather(state)
                .groupBy("id", "degree", "volume")
                .agg(F.expr("max(if(id = neighbor, community, NULL))"), group_weights)
                .toDF("id", "degree", "volume", "community", "links"),
                loads=group_volumes,
            )
            movable_df = assignment_df.where(anchor_index < 0).withColumn(
                "loads", F.lit(metrics["loads"])
            )
            volume_aggs = [
                F.sum(
                    F.when(
                        _move_gain_per_degree(group) > _GAIN_EPSILON, F.col("degree")
                    )
                )
                for group in groups
            ]
            candidate_volumes = [
                degree or 0 for degree in movable_df.agg(*volume_aggs).first()
            ]
            if not any(candidate_volumes):
                return Lookup(assignment_df.select("id", "community"), vertices.size)
            moves = _select_group_moves(
                Lookup(movable_df, vertices.size),
                candidate_volumes.index(max(candidate_volumes)),
            )
            state = moves.join(assignment_df, "id", "left").selectExpr(
                "id", "coalesce(target, community) AS community"
            )


def _move_gain_per_degree(group: int) -> Column:
    """Return the gain per unit of degree if a vertex alone moves to ``group``."""
    current_group = "int(community)"
    return F.expr(
        f"(links[{group}] - links[{current_group}]) / degree"
        f" - (loads[{group}] - loads[{current_group}] + degree) / volume"
    )


def _select_group_moves(movable: Lookup, group: int) -> Lookup:
    """Return ``(id, target)`` for moves to ``group`` that still gain after all higher-ranked ones."""
    candidates_df = movable.table.withColumn(
        "appeal", _move_gain_per_degree(group)
    ).where(F.col("appeal") > _GAIN_EPSILON)
    order_by = [F.desc("appeal"), "id"]
    ranked_df = with_running_sum(
        Lookup(candidates_df, movable.size), [], order_by, "degree"
    )
    accepted_df = ranked_df.where("appeal > 2D * (running - degree) / volume")
    return Lookup(accepted_df.selectExpr("id", f"{group}L AS target"), movable.size)


def _detach_weakest_members(
    bottom_level: Level, members: DataFrame, n_vertices: int
) -> Lookup:
    """Return ``members`` without the ``n_vertices`` most weakly attached vertices.

    Each community keeps the member whose id is its label.
    """
    edges = bottom_level.edges.table.select("src", "dst", "weight")
    own_community_gains = (
        modularity_gains(edges, members).where("is_own").select("id", "gain")
    )
    weakest_df = (
        members.where("id <> community")
        .join(own_community_gains, "id", "left")
        .orderBy("gain", "id")
        .limit(n_vertices)
    )
    return Lookup(
        members.join(weakest_df.select("id"), "id", "anti"), bottom_level.vertices.size
    )
