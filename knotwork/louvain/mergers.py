"""Vertex merges that are guaranteed to increase modularity even when applied simultaneously."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.functions.arithmetic import excess_weight_sql
from knotwork.functions.pairs import explode_both_directions
from knotwork.louvain.graphs import GraphSelection
from knotwork.louvain.level import HAS_MERGE_GAIN_SQL, MERGE_GAIN_SQL, Level
from knotwork.operators.matching import greedy_matching
from knotwork.plans.joins import Lookup
from knotwork.plans.ordering import top_k_per_group, with_running_sum


def match_merge_pairs(
    level: Level, graphs: GraphSelection, condition: str = "true"
) -> Lookup:
    """Return a greedy matching ``(src, dst)`` of the positive-gain edges satisfying ``condition``.

    Edges are matched by descending gain, with ties broken by ascending id. No two pairs share a
    vertex, so their gains are additive.
    """
    candidate_edges = _get_positive_gain_edges(level, graphs).where(condition)
    return greedy_matching(candidate_edges, [F.expr(MERGE_GAIN_SQL).desc()], level.by)


def get_merge_partners(level: Level, pairs: Lookup) -> DataFrame:
    """Return ``(id, partner, rise, community)`` for every vertex of a single graph.

    ``pairs`` is the output of `match_merge_pairs`. ``rise`` is the modularity gain from merging a
    pair, and ``community`` is the smaller of its two ids. An unmatched vertex has a null partner
    and rise, and is its own community.
    """
    matched_df = pairs.join(level.edges.table, ["src", "dst"], "semi").select(
        explode_both_directions(),
        F.expr(f"2 * double({MERGE_GAIN_SQL}) / (double(volume) * volume) AS rise"),
    )
    return (
        Lookup(matched_df, 2 * pairs.size)
        .join(level.vertices.table, "id", "left")
        .selectExpr(
            "id", "neighbor AS partner", "rise", "least(id, neighbor) AS community"
        )
    )


def merge_safely(level: Level, graphs: GraphSelection) -> Lookup:
    """Return ``(id, community)`` for vertices that can all merge into a neighbour and still gain.

    A *target* is a vertex with no positive-gain edge to a higher-degree vertex. Every other vertex
    is a *source* and proposes to its best adjacent target. A target processes proposals by
    descending ``weight / degree`` and accepts any number of them, provided each still gains with
    all preceding sources merged in. A graph with any positive-gain edge makes at least one merge.
    """
    by = level.by
    candidate_edges = _get_positive_gain_edges(level, graphs)
    has_lower_degree = (
        "degree < neighbor_degree "
        "OR (degree = neighbor_degree AND xxhash64(id) < xxhash64(neighbor))"
    )
    directed_edges = candidate_edges.table.select(
        *by, "volume", "weight", explode_both_directions(["degree"])
    ).where(has_lower_degree)
    source_ids = directed_edges.selectExpr(*by, "id AS neighbor").distinct()
    max_sources = min(candidate_edges.size, level.vertices.size)
    edges_to_targets = Lookup(source_ids, max_sources).join(
        directed_edges, ["neighbor", *by], "anti"
    )
    gain = F.expr(excess_weight_sql("volume", "weight", "degree", "neighbor_degree"))
    proposals_df = top_k_per_group(
        edges_to_targets, ["id", *by], [gain.desc(), "neighbor"], 1
    )

    order_by = [F.expr("weight / degree").desc(), "id"]
    marginal_gain = excess_weight_sql(
        "volume", "weight", "degree", "running - degree + neighbor_degree"
    )
    accepted_df = (
        with_running_sum(
            Lookup(proposals_df, max_sources), ["neighbor", *by], order_by, "degree"
        )
        .where(f"{marginal_gain} > 0")
        .selectExpr(*by, "id", "neighbor AS community")
    )
    return Lookup(accepted_df, max_sources)


def _get_positive_gain_edges(level: Level, graphs: GraphSelection) -> Lookup:
    positive_gain_df = graphs.among(
        level.edges.compact().table.where(HAS_MERGE_GAIN_SQL)
    )
    return Lookup(positive_gain_df, graphs.total("n_rising"))
