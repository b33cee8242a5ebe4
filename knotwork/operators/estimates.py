"""Approximate metrics for canonical graphs where exact computation is too expensive.

All sampling is hash-based, so results are deterministic for a given graph and seed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.functions.hashing import uniform_hash
from knotwork.functions.pairs import explode_both_directions, canonical_pair
from knotwork.operators.assignments import Assignment, join_endpoint_communities
from knotwork.operators.stored_graph import Graph, StoredGraph
from knotwork.operators.triangles import triangles
from knotwork.plans.checkpoints import checkpoint, checkpoint_with_metrics
from knotwork.plans.joins import Lookup

# Samples target this multiple of the required number of triangles.
_OVERSAMPLING_FACTOR = 1.5

# The first attempt at per-vertex counts pairs each edge with up to roughly this many others.
_INITIAL_NEIGHBORS_PER_COLOR = 16

# Minimum number of sampled triangles for a reliable error estimate of per-vertex counts.
_MIN_SAMPLED_TRIANGLES = 1_000

# Vertices with at least this many triangles should be accurate individually, not just on average.
_MANY_TRIANGLES_THRESHOLD = 100

# Sketch bytes equivalent to one vertex table row when estimating broadcast size.
_BYTES_PER_ROW = 64


def estimate_triangle_total(
    edges: Graph, relative_error: float = 0.015, seed: int = 0
) -> DataFrame:
    """Estimate the total triangle count, returning one row ``(n_edges, estimate)``.

    The relative standard error is at most ``relative_error``. The sample size depends on that
    error rather than on the graph, so apart from computing degrees, the edges are scanned but
    never shuffled. Samples accumulate until they contain enough triangles, which means a graph
    with few triangles falls back to an exact count.
    """
    graph = StoredGraph.of(edges)
    n_required = 2 / relative_error**2
    # Size the first sample for the densest case, since its cost grows with the triangle count.
    rate = _OVERSAMPLING_FACTOR * n_required / _get_triangle_upper_bound(graph)
    prev_rate = 0.0
    n_sampled = 0
    while rate < 1:
        n_sampled += _count_sampled_triangles(
            graph, rate - prev_rate, (seed, prev_rate)
        )
        if n_sampled >= n_required:
            break
        prev_rate = rate
        rate = rate * _OVERSAMPLING_FACTOR * n_required / max(n_sampled, 1)
    estimate = n_sampled / rate if rate < 1 else triangles(graph).count()
    return graph.edges.sparkSession.range(1).selectExpr(
        f"{graph.n_edges}L AS n_edges", f"{estimate}D AS estimate"
    )


def estimate_triangle_counts(
    edges: Graph, relative_error: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate the triangle count of every vertex, returning ``(id, degree, estimate)``.

    The cost is linear in the edge count: sparse regions are counted exactly and dense regions
    are sampled. The sample grows until its estimated standard error is within ``relative_error``,
    both summed over all vertices and for a typical vertex with many triangles.
    """
    graph = StoredGraph.of(edges)
    neighbors_per_color = _INITIAL_NEIGHBORS_PER_COLOR
    while True:
        estimates, metrics = checkpoint_with_metrics(
            _sample_monochromatic_triangles(graph, neighbors_per_color, seed)
            .selectExpr(
                "explode(array(low, src, dst)) AS id", "double(n_colors) AS weight"
            )
            .unionByName(graph.degrees.table, allowMissingColumns=True)
            .groupBy("id")
            .agg(
                F.expr("max(degree) AS degree"),
                F.expr("count(weight) AS n_sampled"),
                F.expr("coalesce(sum(weight), 0) AS estimate"),
                F.expr("sum(weight * (weight - 1)) AS variance"),
            ),
            is_exact=f"coalesce(max(degree), 0) <= {neighbors_per_color}",
            n_sampled="sum(n_sampled) div 3",
            error=f"""greatest(
                sum(sqrt(variance)) / nullif(sum(estimate), 0),
                sqrt(avg(if(estimate >= {_MANY_TRIANGLES_THRESHOLD}, variance / pow(estimate, 2), NULL)))
            )""",
        )
        if metrics["is_exact"] or (
            metrics["n_sampled"] >= _MIN_SAMPLED_TRIANGLES
            and metrics["error"] <= relative_error
        ):
            return estimates.selectExpr(
                "id",
                "degree",
                "least(estimate, degree * (degree - 1D) / 2) AS estimate",
            )
        # Variance is inversely proportional to neighbors_per_color, so one retry usually suffices.
        variance_ratio = ((metrics["error"] or 0) / relative_error) ** 2
        neighbors_per_color = math.ceil(
            neighbors_per_color * max(2, _OVERSAMPLING_FACTOR * variance_ratio)
        )


def estimate_clustering_by_degree(
    edges: Graph, n_wedges: int = 15_000, seed: int = 0
) -> DataFrame:
    """Estimate the mean clustering coefficient per power-of-two degree band, starting at 2.

    Returns ``(band, n_vertices, mean_clustering)``. About ``n_wedges`` wedges (neighbour pairs)
    are sampled per band and checked for a closing edge (Seshadhri, Pinar and Kolda 2013). The
    worst-case standard error is about ``0.5 / sqrt(n_wedges)``, regardless of graph size.
    """
    graph = StoredGraph.of(edges)
    vertex_bands = graph.degrees.table.where("degree > 1").selectExpr(
        "id", "degree", "shiftleft(1L, length(bin(degree)) - 1) AS band"
    )
    band_sizes = Lookup.of(
        vertex_bands.groupBy("band").agg(F.count("*").alias("n_vertices"))
    )
    centers = Lookup.of(
        band_sizes.join(vertex_bands, "band")
        .where(uniform_hash(seed, "id") < F.expr(f"{n_wedges} / n_vertices"))
        .selectExpr("id", "degree", "band", f"ceil({n_wedges} / n_vertices) AS n_draws")
    )
    # Sample pairs from a random subset of neighbours to avoid holding a hub's full adjacency list.
    wedges = Lookup.of(
        centers.join(graph.neighbor_rows(), "id")
        .where(
            uniform_hash(seed, "id", "neighbor") < F.expr("(2 * n_draws + 30) / degree")
        )
        .groupBy("id", "band", "n_draws")
        .agg(
            F.expr("sort_array(collect_list(neighbor)) AS pool"),
            F.expr("int(count(1)) AS n"),
        )
        .where("n > 1")
        .selectExpr("*", "explode(sequence(1, n_draws)) AS draw")
        .selectExpr(
            "*",
            f"pmod(xxhash64({seed}, id, draw), n) AS start",
            f"pmod(xxhash64({seed}, id, -draw), n - 1) + 1 AS stride",
        )
        .selectExpr(
            "band", "pool[int(start)] AS src", "pool[int((start + stride) % n)] AS dst"
        )
        .groupBy("band", *canonical_pair())
        .agg(F.count("*").alias("n_drawn"))
    )
    closed = wedges.join(graph.edges, ["src", "dst"]).selectExpr(
        "band", "n_drawn AS n_closed"
    )
    clustering = (
        wedges.table.unionByName(closed, allowMissingColumns=True)
        .groupBy("band")
        .agg(F.expr("coalesce(sum(n_closed), 0) / sum(n_drawn) AS mean_clustering"))
    )
    return band_sizes.join(clustering, "band").select(
        "band", "n_vertices", "mean_clustering"
    )


def estimate_community_reach(
    edges: DataFrame, assignment: Assignment, precision_bits: int = 12
) -> DataFrame:
    """Estimate the number of vertices within one and two hops of each community.

    Returns ``(community, hops, n_members, reach)``. The one-hop count is exact. For two hops,
    each vertex gets a HyperLogLog sketch of its neighbours, and each community merges the sketches
    of all vertices within one hop. A hub therefore contributes one sketch instead of its full
    adjacency list. The standard error is ``1.04 / sqrt(2**precision_bits)``.
    """
    adjacency = checkpoint(
        join_endpoint_communities(edges.select("src", "dst"), assignment)
    ).select(explode_both_directions(["community"]))
    sketches, metrics = checkpoint_with_metrics(
        adjacency.groupBy("id").agg(
            F.hll_sketch_agg("neighbor", precision_bits).alias("sketch")
        ),
        size=f"count(1) + coalesce(sum(length(sketch)), 0) div {_BYTES_PER_ROW}",
    )
    within_one_hop = (
        adjacency.selectExpr(
            "community", "stack(2, id, true, neighbor, false) AS (id, is_member)"
        )
        .groupBy("community", "id")
        .agg(F.max("is_member").alias("is_member"))
    )
    return (
        Lookup(sketches, metrics["size"])
        .join(within_one_hop, "id", sample_by=["community"])
        .groupBy("community")
        .agg(
            F.expr("count_if(is_member) AS n_members"),
            F.expr("count(1) AS one_hop"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS two_hops"),
        )
        .selectExpr(
            "*", "stack(2, 1, one_hop, 2, greatest(one_hop, two_hops)) AS (hops, reach)"
        )
        .select("community", "hops", "n_members", "reach")
    )


def _get_triangle_upper_bound(graph: StoredGraph) -> float:
    """Return a positive upper bound on the total triangle count.

    A vertex's triangle count cannot exceed its number of neighbour pairs or the total edge count.
    """
    vertex_bound_sql = (
        f"least(cast(degree AS decimal(19)) * (degree - 1), {2 * graph.n_edges})"
    )
    return (
        int(graph.degrees.table.selectExpr(f"sum({vertex_bound_sql})").first()[0] or 1)
        / 6
    )


def _count_sampled_triangles(graph: StoredGraph, rate: float, seed: object) -> int:
    """Count triangles sampled with probability ``rate`` via the wedge at their lowest vertex.

    Edges are sampled first, and each is then paired with at most one other edge on average.
    Triangles are thus sampled almost independently, and the count's variance is at most twice
    its mean.
    """
    oriented = graph.oriented(
        f"least({rate}D * least(src_degree, dst_degree), 1D) AS first_rate"
    )
    sampled_edges = oriented.where(
        uniform_hash(seed, "low", "high") < F.col("first_rate")
    )
    wedges = (
        Lookup.of(sampled_edges.selectExpr("low", "high AS src"))
        .join(oriented.withColumnRenamed("high", "dst"), "low")
        .where("src < dst")
        .where(uniform_hash(seed, "low", "src", "dst") < rate / F.col("first_rate"))
    )
    wedge_counts = Lookup.of(wedges.groupBy("src", "dst").count())
    return (
        wedge_counts.join(graph.edges, ["src", "dst"]).agg(F.sum("count")).first()[0]
        or 0
    )


def _sample_monochromatic_triangles(
    graph: StoredGraph, neighbors_per_color: int, seed: int
) -> DataFrame:
    """Sample each triangle with probability ``1 / n_colors`` as ``(low, src, dst, n_colors)``.

    Each vertex colours its outgoing edges, using one colour per ``neighbors_per_color``
    neighbours. A triangle is sampled if both edges at its lowest vertex have the same colour.
    Sampling is pairwise independent, even for triangles that share an edge, so hubs do not
    inflate the variance.
    """
    colored_edges = graph.oriented(
        f"ceil(least(src_degree, dst_degree) / {neighbors_per_color}) AS n_colors"
    ).withColumn("color", F.expr(f"pmod(xxhash64({seed}, low, high), n_colors)"))
    wedges = (
        colored_edges.repartition(graph.n_partitions, "low", "color")
        .groupBy("low", "color", "n_colors")
        .agg(F.expr("sort_array(collect_list(high)) AS alike"))
        .selectExpr("low", "n_colors", "alike", "posexplode(alike) AS (position, src)")
        .selectExpr(
            "low",
            "n_colors",
            "src",
            "explode(slice(alike, position + 2, size(alike))) AS dst",
        )
    )
    edge_lookup = Lookup(graph.edges.select("src", "dst"), graph.n_edges)
    return edge_lookup.join(wedges, ["src", "dst"], "semi", sample_by=["low"])
