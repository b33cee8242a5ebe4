"""Profile raw edge data and its graph before running more expensive analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knotwork.functions.pairs import ENDPOINTS_NOT_NULL, canonical_pair
from knotwork.operators.graph import degrees, neighbor_counts, weighted_edges
from knotwork.plans.joins import Lookup


def readings_summary(raw: DataFrame) -> DataFrame:
    """Compute the input's size as a canonical graph, simple graph and multigraph in one pass."""
    totals = degrees(weighted_edges(raw)).agg(
        F.expr("count(1) AS n_all"),
        F.expr("count_if(n_neighbors > 0) AS n_linked"),
        F.expr("coalesce(sum(n_neighbors), 0) div 2 AS n_links"),
        F.expr("count_if(loop_degree > 0) AS n_loops"),
        F.expr("coalesce(sum(degree), 0) div 2 AS n_rows"),
    )
    return totals.selectExpr("""
        stack(3,
            'canonical', n_linked, n_links, 0L, n_links,
            'simple', n_all, n_links + n_loops, n_loops, n_links + n_loops,
            'multigraph', n_all, n_links + n_loops, n_loops, n_rows
        ) AS (reading, n_vertices, n_edges, n_self_loops, total_weight)
        """)


def audit_raw_edges(raw: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Count null or unknown endpoints, self-loops, duplicates and mutual pairs in a single row."""
    directed = (
        raw.groupBy(*raw.columns)
        .agg(F.count("*").alias("n_copies"))
        .groupBy("src", "dst")
        .agg(F.sum("n_copies").alias("n"), F.count("*").alias("n_distinct"))
    )
    known = Lookup.of(known_ids.selectExpr("id", "true AS known").distinct())
    has_unknown_id = "(src IS NOT NULL AND src_known IS NULL) OR (dst IS NOT NULL AND dst_known IS NULL)"
    pair_metrics = {
        "n_rows": "sum(n)",
        "n_null_end": f"sum(if({ENDPOINTS_NOT_NULL}, 0, n))",
        "n_self_loops": "sum(if(src = dst, n, 0))",
        "n_exact_repeats": "sum(n - n_distinct)",
        "n_pair_repeats": f"sum(if({ENDPOINTS_NOT_NULL}, n - 1, 0))",
        "n_mutual_pairs": "count_if(src <> dst) div 2",
        "n_unknown_end": f"sum(if({has_unknown_id}, n, 0))",
    }
    return (
        known.join_ends(directed, "left")
        .groupBy(F.struct(*canonical_pair()))
        .agg(*[F.expr(sql).alias(name) for name, sql in pair_metrics.items()])
        .agg(*[F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in pair_metrics])
    )


def degree_distribution(edges: DataFrame) -> DataFrame:
    """Return the degree histogram with cumulative tail statistics.

    ``n_at_least`` counts vertices of that degree or higher, and ``degree_share`` is their share
    of the total degree. The unpartitioned window processes one row per distinct degree, which is
    at most ``2 * sqrt(m)`` rows for ``m`` edges.
    """
    histogram = (
        neighbor_counts(edges).groupBy("degree").agg(F.count("*").alias("n_vertices"))
    )
    tail_window = Window.orderBy(F.desc("degree"))
    full_window = tail_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    volume = F.sum(F.expr("degree * n_vertices"))
    return histogram.select(
        "degree",
        "n_vertices",
        F.sum("n_vertices").over(tail_window).alias("n_at_least"),
        (volume.over(tail_window) / volume.over(full_window)).alias("degree_share"),
    )
