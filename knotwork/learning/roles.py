"""Structural role assignment and outlier detection from vertex degrees and triangle counts."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.operators.stored_graph import Graph, StoredGraph
from knotwork.operators.triangles import triangle_counts
from knotwork.plans.checkpoints import (
    checkpoint,
    checkpoint_counted,
    checkpoint_with_metrics,
)

ROLE_FEATURES = ("degree", "triangles", "mean_neighbor_degree")


def compute_role_features(edges: Graph) -> DataFrame:
    """Return ``(id, degree, triangles, mean_neighbor_degree)`` for a canonical graph."""
    graph = StoredGraph.of(edges)
    mean_neighbor_degrees = (
        graph.degrees.select("id AS neighbor", "degree")
        .join(graph.neighbor_rows(), "neighbor")
        .groupBy("id")
        .agg(F.expr("sum(degree) / count(1) AS mean_neighbor_degree"))
    )
    return triangle_counts(graph).join(mean_neighbor_degrees, "id")


def assign_structural_roles(
    edges: Graph, n_roles: int = 5, n_starts: int = 4
) -> DataFrame:
    """Add ``role_no`` to `compute_role_features` using k-means on ``ln(1 + x)`` of each feature.

    Identical points are deduplicated and weighted by their count. The best of ``n_starts`` runs
    is used, and roles are numbered in ascending order of degree.
    """
    features = checkpoint(compute_role_features(edges))
    log_features = F.array(*[F.log1p(name) for name in ROLE_FEATURES])
    points, n_points = checkpoint_counted(
        features.groupBy(*ROLE_FEATURES)
        .count()
        .select(array_to_vector(log_features).alias("features"), "count")
    )
    if n_points <= n_roles:
        centers = [row["features"].toArray() for row in points.take(n_roles)]
    else:
        centers = _fit_best_kmeans(points, n_roles, n_starts).clusterCenters()

    distances = [
        " + ".join(
            f"pow(log1p({name}) - {x!r}D, 2)" for name, x in zip(ROLE_FEATURES, center)
        )
        for center in sorted(center.tolist() for center in centers)
    ]
    with_distances = features.withColumn(
        "distances", F.array(*map(F.expr, distances or ["0D"]))
    )
    return with_distances.selectExpr(
        *features.columns,
        "int(array_position(distances, array_min(distances))) - 1 AS role_no",
    )


def score_triangle_outliers(counts: DataFrame) -> DataFrame:
    """Add ``fitted`` and ``ratio`` to the triangle counts of vertices with two or more neighbours.

    ``1 + triangles`` is fitted as a power law of the degree (Akoglu, McGlohon and Faloutsos 2010).
    A high ratio indicates a clique member, and a low ratio the centre of a star.
    """
    counts, regression = checkpoint_with_metrics(
        counts.where("degree > 1"),
        slope="if(min(degree) < max(degree), regr_slope(log1p(triangles), ln(degree)), 0D)",
        x="coalesce(avg(ln(degree)), 0)",
        y="coalesce(avg(log1p(triangles)), 0)",
    )
    fitted = F.exp(
        regression["y"] + regression["slope"] * (F.ln("degree") - regression["x"])
    )
    return counts.withColumn("fitted", fitted).selectExpr(
        "*", "(1 + triangles) / fitted AS ratio"
    )


def _fit_best_kmeans(points: DataFrame, k: int, n_starts: int) -> KMeansModel:
    """Fit ``n_starts`` models concurrently and return the one with the lowest training cost."""

    @inheritable_thread_target(points.sparkSession)
    def fit(seed: int) -> KMeansModel:
        return KMeans(k=k, seed=seed, weightCol="count", maxIter=30, tol=0.01).fit(
            points
        )

    with ThreadPoolExecutor(n_starts) as pool:
        return min(
            pool.map(fit, range(n_starts)), key=lambda model: model.summary.trainingCost
        )
