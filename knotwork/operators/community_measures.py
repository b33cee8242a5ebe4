"""Per-community metrics and measures for comparing graph partitions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.functions.arithmetic import safe_product
from knotwork.functions.pairs import explode_both_directions
from knotwork.operators.assignments import (
    Assignment,
    join_communities,
    join_endpoint_communities,
)
from knotwork.operators.modularity import community_weights, score_communities
from knotwork.operators.triangles import triangle_counts
from knotwork.plans.checkpoints import checkpoint
from knotwork.plans.joins import Lookup
from knotwork.plans.ordering import top_k_per_group


def community_cohesion(edges: DataFrame, assignment: Assignment) -> DataFrame:
    """Compute size, internal and cut edges, conductance and internal triangles per community.

    ``edges`` must be canonical. ``triangle_share`` is the fraction of members that belong to at
    least one internal triangle.
    """
    labelled = checkpoint(
        join_endpoint_communities(edges.select("src", "dst"), assignment)
    )
    internal = triangle_counts(
        labelled.where("src_community = dst_community").select("src", "dst")
    )
    members = (
        labelled.select(explode_both_directions(["community"]))
        .groupBy("id")
        .agg(F.min("community").alias("community"), F.count("*").alias("n_ends"))
    )
    communities = checkpoint(
        members.join(internal, "id", "left")
        .groupBy("community")
        .agg(
            F.expr("count(1) AS n_members"),
            F.expr("sum(n_ends) AS n_ends"),
            F.expr("coalesce(sum(degree), 0) AS n_inner_ends"),
            F.expr("coalesce(sum(triangles), 0) div 3 AS inner_triangles"),
            F.expr("count_if(triangles > 0) / count(1) AS triangle_share"),
        )
    )
    complement_volume = communities.agg(F.sum("n_ends")).scalar() - F.col("n_ends")
    cut_size = F.expr("n_ends - n_inner_ends")
    return communities.select(
        "community",
        "n_members",
        F.expr("n_inner_ends div 2 AS inner_edges"),
        cut_size.alias("cut_edges"),
        F.try_divide(cut_size, F.least("n_ends", complement_volume)).alias(
            "conductance"
        ),
        "inner_triangles",
        "triangle_share",
    )


def community_leaders(
    edges: DataFrame, assignment: Assignment, n_leaders: int = 3
) -> DataFrame:
    """Return ``(community, place, id, links)`` for the top ``n_leaders`` of each community.

    Members are ranked by their total edge weight to other members of the same community.
    """
    internal_weights = (
        join_endpoint_communities(edges.where("src <> dst"), assignment)
        .where("src_community = dst_community")
        .selectExpr(
            "src_community AS community", "explode(array(src, dst)) AS id", "weight"
        )
        .groupBy("community", "id")
        .agg(F.sum("weight").alias("links"))
    )
    leaders = top_k_per_group(
        internal_weights, ["community"], [F.desc("links"), "id"], n_leaders
    )
    return leaders.select("community", "place", "id", "links")


def bridge_vertices(edges: DataFrame, assignment: Assignment) -> DataFrame:
    """Return the vertices that have neighbours in more than one community.

    ``participation`` is the participation coefficient of Guimerà and Amaral (2005), which
    measures how evenly a vertex's edge weight is distributed across communities.
    """
    return (
        join_endpoint_communities(edges.where("src <> dst"), assignment)
        .select(explode_both_directions(["community"]), "weight")
        .groupBy("id", "community", "neighbor_community")
        .agg(F.sum("weight").alias("links"))
        .groupBy("id", "community")
        .agg(
            F.expr("count(1) AS n_communities"),
            F.expr(
                "sum(if(community = neighbor_community, 0, links)) AS outside_weight"
            ),
            F.expr("1 - sum(pow(links, 2)) / pow(sum(links), 2) AS participation"),
        )
        .where("n_communities > 1")
    )


def with_majority_class(members: DataFrame, column: str) -> DataFrame:
    """Annotate each member with its community's size and majority class.

    Takes ``(id, community, <column>)`` and returns ``(id, community, n_members, main_<column>)``.
    The majority class is the most frequent non-null value; ties resolve to the smallest value.
    """
    member_lookup = Lookup.of(members)
    mode_sql = f"min(if({column} IS NULL, NULL, struct(-n, {column}))).{column}"
    community_stats = (
        member_lookup.table.groupBy("community", column)
        .agg(F.count("*").alias("n"))
        .groupBy("community")
        .agg(F.sum("n").alias("n_members"), F.expr(f"{mode_sql} AS main_{column}"))
    )
    joined = Lookup(community_stats, member_lookup.size).join(
        member_lookup.table, "community"
    )
    return joined.select("id", "community", "n_members", f"main_{column}")


def compare_partitions(
    edges: DataFrame, attributes: DataFrame, schemes: Mapping[str, Column]
) -> DataFrame:
    """Return ``(scheme, n_communities, coverage, modularity)`` for each partitioning scheme.

    ``attributes`` has one row per vertex, and each scheme is a numeric label computed from it.
    The edges are joined to the vertices once, regardless of the number of schemes.
    """
    labels = Lookup.of(
        attributes.select("id", F.array(*schemes.values()).alias("labels"))
    )
    labelled = (
        labels.join_ends(edges)
        .selectExpr("*", "posexplode(src_labels) AS (scheme_no, src_community)")
        .withColumn("dst_community", F.expr("dst_labels[scheme_no]"))
    )
    scores = score_communities(
        community_weights(labelled, ["scheme_no"]), ["scheme_no"]
    )
    scheme_names = edges.sparkSession.range(1).select(
        F.posexplode(F.lit(list(schemes))).alias("scheme_no", "scheme")
    )
    return scheme_names.join(scores, "scheme_no", "left").selectExpr(
        "scheme",
        "coalesce(n_communities, 0) AS n_communities",
        "coverage",
        "modularity",
    )


def partition_agreement(
    classes: DataFrame, column: str, assignment: DataFrame
) -> DataFrame:
    """Compare a community assignment with the class labels in ``column`` of a vertex table.

    Returns one row with ``n_items``, ``n_communities``, ``n_classes``, ``purity``, ``nmi`` and
    ``adjusted_rand``. Ids without a class are excluded, and undefined metrics are null.
    """
    cells = checkpoint(
        join_communities(classes.select("id", column).dropna(), assignment)
        .groupBy("community", column)
        .agg(F.count("*").alias("n"))
    )
    marginals = [F.sum("n").alias("n"), F.max("n").alias("largest")]
    group_sizes = (
        cells.selectExpr("'cell' AS kind", "n", "n AS largest")
        .union(
            cells.groupBy("community")
            .agg(*marginals)
            .selectExpr("'community'", "n", "largest")
        )
        .union(
            cells.groupBy(column).agg(*marginals).selectExpr("'class'", "n", "largest")
        )
    )
    aggregations = [
        F.expr("coalesce(sum(n) FILTER (WHERE kind = 'cell'), 0) AS n_items"),
        F.expr("sum(largest) FILTER (WHERE kind = 'community') AS n_pure"),
    ]
    entropies = {}
    for kind in ("cell", "community", "class"):
        size = F.expr(f"if(kind = '{kind}', n, NULL)")
        aggregations += [
            F.count(size).alias(f"{kind}_count"),
            F.sum(size * F.ln(size)).alias(f"{kind}_logs"),
            F.sum(safe_product(size, size - 1)).cast("double").alias(f"{kind}_pairs"),
        ]
        # Special-case a single group so its entropy is exactly 0, with no floating-point error.
        entropies[f"{kind}_entropy"] = F.expr(
            f"if({kind}_count > 1, ln(n_items) - {kind}_logs / n_items, 0D)"
        )
    return (
        group_sizes.agg(*aggregations)
        .withColumns(entropies)
        .withColumn(
            "all_pairs", safe_product("n_items", F.expr("n_items - 1")).cast("double")
        )
        .withColumn(
            "by_chance", F.expr("community_pairs * try_divide(class_pairs, all_pairs)")
        )
        .selectExpr(
            "n_items",
            "community_count AS n_communities",
            "class_count AS n_classes",
            "try_divide(n_pure, n_items) AS purity",
            """try_divide(greatest(community_entropy + class_entropy - cell_entropy, 0D),
                          (community_entropy + class_entropy) / 2) AS nmi""",
            """try_divide(cell_pairs - by_chance,
                          (community_pairs + class_pairs) / 2 - by_chance) AS adjusted_rand""",
        )
    )
