"""Vertex similarity based on common neighbours in a canonical graph."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knotwork.functions.pairs import explode_both_directions, canonical_pair
from knotwork.operators.stored_graph import Graph, StoredGraph
from knotwork.plans.adjacency import Adjacency
from knotwork.plans.checkpoints import checkpoint
from knotwork.plans.joins import Lookup, grid_join
from knotwork.plans.limits import partitions_for
from knotwork.plans.ordering import top_k_per_group

# Number of hash buckets used to break ties between neighbours of equal degree.
_TIE_CLASSES = 16

# Columns that hold a neighbour set's bitmap signature, 64 bits each.
_SIGNATURE_COLUMNS = ("bits0", "bits1", "bits2", "bits3")


def common_neighbors(edges: Graph, pairs: DataFrame) -> DataFrame:
    """Return ``(src, dst, neighbor)`` for every common neighbour of each distinct unordered pair.

    Only the lower-degree endpoint's neighbours are enumerated, and each is checked for an edge to
    the other endpoint. A pair with a hub costs no more than one without.
    """
    graph = StoredGraph.of(edges)
    distinct_pairs = checkpoint(
        pairs.where("src <> dst").select(*canonical_pair()).distinct()
    )
    oriented_pairs = Lookup.of(
        graph.degrees.join_ends(distinct_pairs).selectExpr(
            "if(src_degree <= dst_degree, src, dst) AS id",
            "if(src_degree <= dst_degree, dst, src) AS other",
        )
    )
    probes = oriented_pairs.join(graph.neighbor_rows(), "id").select(
        "id", "other", "neighbor", *canonical_pair("other", "neighbor")
    )
    edge_lookup = Lookup(graph.edges.select("src", "dst"), graph.n_edges)
    matches = edge_lookup.join(probes, ["src", "dst"], "semi", sample_by=["id"])
    return matches.select(*canonical_pair("id", "other"), "neighbor")


def pair_similarity(edges: Graph, pairs: DataFrame) -> DataFrame:
    """Add ``n_common``, ``jaccard`` and ``rarity_score`` to every row of ``pairs``.

    ``rarity_score`` is the Adamic-Adar index (2003). All three are null for rows with a null
    endpoint or equal endpoints. Also adds ``src_degree`` and ``dst_degree`` (0 for unknown ids).
    """
    graph = StoredGraph.of(edges)
    pair_scores = (
        graph.degrees.select("id AS neighbor", "degree")
        .join(checkpoint(common_neighbors(graph, pairs)), "neighbor")
        .groupBy(F.col("src").alias("_low"), F.col("dst").alias("_high"))
        .agg(
            F.expr("count(1) AS n_common"),
            F.expr("sum(1 / ln(degree)) AS rarity_score"),
        )
    )
    keyed = pairs.selectExpr(
        "*", "least(src, dst) AS _low", "greatest(src, dst) AS _high"
    )
    union_size = "greatest(src_degree + dst_degree - n_common, 1)"
    return (
        graph.degrees.join_ends(
            Lookup.of(pair_scores).join(keyed, ["_low", "_high"], "left"), "left"
        )
        .fillna(0, ["n_common", "rarity_score", "src_degree", "dst_degree"])
        .selectExpr(
            *pairs.columns,
            "if(src <> dst, n_common, NULL) AS n_common",
            f"if(src <> dst, n_common / {union_size}, NULL) AS jaccard",
            "if(src <> dst, rarity_score, NULL) AS rarity_score",
            "src_degree",
            "dst_degree",
        )
    )


def suggest_links(
    edges: DataFrame, ids: DataFrame, n_suggestions: int = 10
) -> DataFrame:
    """Return ``(id, place, candidate, n_common)`` for missing edges closing the most triangles."""
    graph = StoredGraph.of(edges.select("src", "dst"))
    neighbors = graph.neighbor_rows()
    first_hop = Lookup.of(
        Lookup.of(ids.select("id").distinct()).join(neighbors, "id", "semi")
    )
    with Adjacency(neighbors, 2 * graph.n_edges, first_hop.size) as adjacency:
        candidates = (
            _walks(graph, adjacency, first_hop)
            .groupBy("id", "candidate")
            .agg(F.expr("count(1) AS n_common"), F.expr("max(is_direct) AS is_linked"))
            .where("NOT is_linked")
        )
        top_k = top_k_per_group(
            candidates, ["id"], [F.desc("n_common"), "candidate"], n_suggestions
        )
        return checkpoint(top_k.select("id", "place", "candidate", "n_common"))


def _walks(graph: StoredGraph, adjacency: Adjacency, first_hop: Lookup) -> DataFrame:
    """Return ``(id, candidate, is_direct)`` for every one- or two-hop walk to another vertex.

    Hubs cause a large fan-out, so walks are counted first and repartitioned into partitions of
    bounded size. The task that generates them never has to hold them in memory.
    """
    midpoints = first_hop.table.selectExpr("id AS origin", "neighbor AS id")
    n_walks = graph.degrees.join(midpoints, "id").agg(F.sum("degree")).first()[0] or 0
    return (
        adjacency.gather(midpoints)
        .selectExpr("origin AS id", "id AS candidate", "false AS is_direct")
        .where("candidate <> id")
        .union(first_hop.table.selectExpr("id", "neighbor", "true"))
        .repartition(
            partitions_for(graph.edges.sparkSession, n_walks), "candidate", "id"
        )
    )


def similar_vertices(
    edges: Graph, min_jaccard: float = 0.5, min_common: int = 5
) -> DataFrame:
    """Return ``(id_a, id_b, n_common, jaccard)`` for all pairs with similar neighbour sets.

    Two filters with no false negatives avoid comparing every pair that shares a neighbour. The
    prefix filter requires an overlap among the sets' rarest members (Xiao et al. 2008), so hubs
    do not generate candidates. The bitmap filter requires signatures to differ in only a few bits
    (Sandes, Teodoro and Melo 2020). Candidates that pass both are verified with an exact count.
    """
    if not 0 < min_jaccard <= 1 or min_common < 1:
        raise ValueError(
            "min_jaccard must lie in (0, 1] and min_common must be at least 1."
        )
    graph = StoredGraph.of(edges)
    threshold = Fraction(min_jaccard).limit_denominator(10_000)
    overlap_counts = checkpoint(
        common_neighbors(graph, _generate_candidate_pairs(graph, threshold, min_common))
        .groupBy("src", "dst")
        .agg(F.count("*").alias("n_common"))
    )
    return (
        graph.degrees.join_ends(overlap_counts)
        .where(_build_overlap_condition("n_common", threshold, min_common))
        .selectExpr(
            "src AS id_a",
            "dst AS id_b",
            "n_common",
            "n_common / (src_degree + dst_degree - n_common) AS jaccard",
        )
    )


def _build_overlap_condition(
    overlap: str,
    threshold: Fraction,
    min_common: int,
    sizes: str = "src_degree + dst_degree",
) -> str:
    """Build a SQL predicate that checks ``overlap`` against the Jaccard and count thresholds.

    ``sizes`` is a SQL expression for the sum of the two set sizes.
    """
    p, q = threshold.as_integer_ratio()
    return f"({overlap}) >= {min_common} AND ({overlap}) * {p + q} >= ({sizes}) * {p}"


def _generate_candidate_pairs(
    graph: StoredGraph, threshold: Fraction, min_common: int
) -> DataFrame:
    """Return ``(src, dst)`` pairs that pass both filters, once per shared prefix neighbour."""
    rank_sql = (
        f"neighbor_degree * {_TIE_CLASSES} + pmod(hash(neighbor), {_TIE_CLASSES})"
    )
    members = checkpoint(
        graph.degrees.join_ends(graph.edges)
        .select(explode_both_directions(["degree"]))
        .where(f"degree >= {min_common} AND neighbor_degree > 1")
        .selectExpr("id", "degree", "neighbor", f"{rank_sql} AS rank")
    )
    with_profiles = Lookup.of(_build_set_profiles(members, threshold, min_common)).join(
        members, "id"
    )

    def select_prefixes(endpoint: str, last_rank: str) -> DataFrame:
        columns = [
            f"{name} AS {endpoint}_{name}" for name in ("degree", *_SIGNATURE_COLUMNS)
        ]
        return with_profiles.where(f"rank <= {last_rank}").selectExpr(
            "neighbor", f"id AS {endpoint}", *columns
        )

    hamming_distance = " + ".join(
        f"bit_count(src_{column} ^ dst_{column})" for column in _SIGNATURE_COLUMNS
    )
    max_overlap = f"(src_degree + dst_degree - ({hamming_distance})) div 2"
    src_prefixes = Lookup.of(select_prefixes("src", "last_rank_if_smaller"))
    return (
        grid_join(
            src_prefixes, select_prefixes("dst", "last_rank_if_larger"), "neighbor"
        )
        .where("src_degree < dst_degree OR (src_degree = dst_degree AND src < dst)")
        .where(
            _build_overlap_condition(
                f"least(src_degree, {max_overlap})", threshold, min_common
            )
        )
    )


def _build_set_profiles(
    members: DataFrame, threshold: Fraction, min_common: int
) -> DataFrame:
    """Compute each vertex's bitmap signature and prefix filter rank cutoffs.

    The overlap of two sets is bounded by the number of members at or after the rank of their
    first common member. Members are pre-aggregated by rank, so a hub's window stays small.
    """
    word = f"pmod(hash(neighbor, 1), {len(_SIGNATURE_COLUMNS)})"
    bit = "shiftleft(1L, hash(neighbor, 2))"
    window = Window.partitionBy("id").orderBy(F.desc("rank"))
    in_smaller_prefix = _build_overlap_condition(
        "n_left", threshold, min_common, sizes="2 * degree"
    )
    in_larger_prefix = _build_overlap_condition(
        "n_left", threshold, min_common, sizes="degree + n_left"
    )
    return (
        members.groupBy("id", "degree", "rank")
        .agg(
            F.count("*").alias("n"),
            *[
                F.expr(f"bit_or(if({word} = {index}, {bit}, 0L)) AS {column}")
                for index, column in enumerate(_SIGNATURE_COLUMNS)
            ],
        )
        .withColumn(
            "n_left", F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, 0))
        )
        .groupBy("id")
        .agg(
            F.expr(f"max(if({in_smaller_prefix}, rank, NULL)) AS last_rank_if_smaller"),
            F.expr(f"max(if({in_larger_prefix}, rank, NULL)) AS last_rank_if_larger"),
            *[F.bit_or(column).alias(column) for column in _SIGNATURE_COLUMNS],
        )
    )
