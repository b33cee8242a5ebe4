"""Citation graph triangles: counts, listings, weighted metrics, growth and incremental updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from knotwork.jobs.upkeep import TriangleCountTable
from knotwork.operators import baskets, triangle_measures, triangles
from knotwork.operators.graph import edges_within
from knotwork.operators.links import supplied_edges
from knotwork.plans.checkpoints import new_scratch_path
from knotwork.queries.inputs import GRAPH_CTES, load_canonical_graph
from knotwork.sources.tables import read_table


def vertex_triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's triangle count and local clustering coefficient."""
    return triangles.with_clustering(
        triangles.triangle_counts(load_canonical_graph(spark, data_dir))
    )


VERTEX_TRIANGLE_COUNTS_SQL = f"""{GRAPH_CTES}
SELECT *, if(degree = 1, 0, 2 * triangles / (degree * (degree - 1))) AS clustering FROM counts
"""


def triangle_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact and truncated triangle totals, wedge count and transitivity."""
    return triangles.triangle_totals(
        triangles.triangle_counts(load_canonical_graph(spark, data_dir))
    )


TRIANGLE_TOTAL_SQL = f"""{GRAPH_CTES}
SELECT *, 3 * n_triangles / nullif(n_wedges, 0) AS transitivity
FROM (
    SELECT (SELECT count(*) FROM triples) AS n_triangles,
           coalesce(sum(triangles // 3), 0)::BIGINT AS floor_total,
           coalesce(sum(degree * (degree - 1) // 2), 0)::BIGINT AS n_wedges
    FROM counts
)
"""


def subject_triangle_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute triangle totals and transitivity per subject subgraph to compare cohesion."""
    papers = read_table(spark, data_dir, "papers").select("id", "subject")
    internal_edges = edges_within(
        load_canonical_graph(spark, data_dir), papers, "subject"
    ).select("src", "dst")
    counts = triangles.triangle_counts(internal_edges).join(papers, "id")
    return triangles.triangle_totals(counts, by=["subject"]).drop("floor_total")


SUBJECT_TRIANGLE_TOTALS_SQL = f"""{GRAPH_CTES},
wedges AS (
    SELECT x.subject, count(*) * (count(*) - 1) // 2 AS n
    FROM adjacent JOIN papers x USING (id)
    JOIN papers y ON y.id = neighbor AND y.subject = x.subject
    GROUP BY x.subject, x.id
),
closed AS (
    SELECT min(subject) AS subject
    FROM (SELECT *, unnest([a, b, c]) AS id FROM triples) JOIN papers USING (id)
    GROUP BY a, b, c HAVING count(subject) = 3 AND min(subject) = max(subject)
)
SELECT subject, (SELECT count(*) FROM closed WHERE closed.subject = wedges.subject) AS n_triangles,
       sum(n)::BIGINT AS n_wedges,
       3 * (SELECT count(*) FROM closed WHERE closed.subject = wedges.subject) / nullif(sum(n), 0)
           AS transitivity
FROM wedges GROUP BY subject
"""


def triangle_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each triangle exactly once."""
    return triangles.triangles(load_canonical_graph(spark, data_dir))


TRIANGLE_LISTING_SQL = (
    f"{GRAPH_CTES} SELECT a AS id_a, b AS id_b, c AS id_c FROM triples"
)


def edge_triangle_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles per edge to distinguish embedded edges from local bridges."""
    return triangles.edge_overlap(load_canonical_graph(spark, data_dir))


EDGE_TRIANGLE_SUPPORT_SQL = f"""{GRAPH_CTES},
sides AS (SELECT unnest([a, a, b]) AS src, unnest([b, c, c]) AS dst FROM triples)
SELECT src, dst, count(sides.src) AS triangles,
       triangles / nullif(a.degree + b.degree - 2 - triangles, 0) AS overlap
FROM edges LEFT JOIN sides USING (src, dst)
JOIN degrees a ON a.id = src JOIN degrees b ON b.id = dst
GROUP BY src, dst, a.degree, b.degree
"""


def directed_triangle_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vertex's directed triangles by type to detect cyclic and mutual citations."""
    return triangle_measures.directed_triangle_kinds(
        read_table(spark, data_dir, "citations")
    )


DIRECTED_TRIANGLE_KINDS_SQL = f"""{GRAPH_CTES},
ways AS (
    SELECT least(src, dst) AS low, greatest(src, dst) AS high,
           bool_or(src < dst)::INT - bool_or(src > dst)::INT AS way
    FROM citations WHERE src <> dst GROUP BY ALL
),
kinds AS (
    SELECT unnest([a, b, c]) AS id,
           CASE WHEN ab.way * bc.way * ac.way = 0 THEN 'mutual'
                WHEN abs(ab.way + bc.way - ac.way) = 3 THEN 'cyclic'
                ELSE 'transitive' END AS kind
    FROM triples
    JOIN ways ab ON ab.low = a AND ab.high = b
    JOIN ways bc ON bc.low = b AND bc.high = c
    JOIN ways ac ON ac.low = a AND ac.high = c
)
SELECT id, count(*) FILTER (kind = 'mutual') AS n_mutual,
       count(*) FILTER (kind = 'cyclic') AS n_cyclic,
       count(*) FILTER (kind = 'transitive') AS n_transitive
FROM kinds GROUP BY id
"""


def weighted_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's weighted clustering coefficient from the supplied link weights."""
    edges = supplied_edges(read_table(spark, data_dir, "weighted_links"))
    return triangle_measures.weighted_clustering(edges)


WEIGHTED_CLUSTERING_SQL = f"""{GRAPH_CTES},
ties AS (
    SELECT unnest([src, dst]) AS id, unnest([dst, src]) AS neighbor, weight
    FROM supplied WHERE src <> dst
),
closed AS (
    SELECT x.id, count(*) AS triangles, sum(x.weight + y.weight) AS weight
    FROM ties x
    JOIN ties y ON y.id = x.id AND x.neighbor < y.neighbor
    JOIN supplied ON src = x.neighbor AND dst = y.neighbor
    GROUP BY x.id
)
SELECT id, n_neighbors, strength, coalesce(triangles, 0) AS triangles,
       coalesce(weight / (strength * (n_neighbors - 1)), 0) AS clustering
FROM (SELECT id, count(*) AS n_neighbors, sum(weight) AS strength FROM ties GROUP BY id)
LEFT JOIN closed USING (id)
"""


def triangle_growth_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute new and cumulative edge and triangle counts by citation month."""
    return triangle_measures.triangle_growth(
        read_table(spark, data_dir, "citations"), "cited_at"
    )


TRIANGLE_GROWTH_BY_MONTH_SQL = f"""{GRAPH_CTES},
births AS (
    SELECT least(src, dst) AS low, greatest(src, dst) AS high,
           date_trunc('month', min(cited_at))::DATE AS month_start
    FROM citations WHERE src <> dst AND cited_at IS NOT NULL GROUP BY ALL
),
closings AS (
    SELECT greatest(ab.month_start, bc.month_start, ac.month_start) AS month_start, count(*) AS n
    FROM triples
    JOIN births ab ON ab.low = a AND ab.high = b
    JOIN births bc ON bc.low = b AND bc.high = c
    JOIN births ac ON ac.low = a AND ac.high = c
    GROUP BY ALL
)
SELECT month_start, new_edges, coalesce(n, 0) AS new_triangles,
       (sum(new_edges) OVER (ORDER BY month_start))::BIGINT AS total_edges,
       (sum(coalesce(n, 0)) OVER (ORDER BY month_start))::BIGINT AS total_triangles
FROM (SELECT month_start, count(*) AS new_edges FROM births GROUP BY ALL)
LEFT JOIN closings USING (month_start)
"""


def triangle_counts_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the triangle counts, apply the change log and return the changed counts."""
    table = TriangleCountTable(spark, new_scratch_path(spark, "triangle-counts"))
    table.create(load_canonical_graph(spark, data_dir))
    return table.apply(read_table(spark, data_dir, "edge_changes"))


TRIANGLE_COUNTS_AFTER_CHANGES_SQL = f"""{GRAPH_CTES},
recounted AS (
    SELECT id, count(*) AS triangles
    FROM (
        SELECT unnest([ab.src, ab.dst, bc.dst]) AS id
        FROM changed ab
        JOIN changed bc ON bc.src = ab.dst AND ab.src < ab.dst AND bc.src < bc.dst
        JOIN changed ac ON ac.src = ab.src AND ac.dst = bc.dst
    )
    GROUP BY id
)
SELECT id, coalesce(counts.triangles, 0) AS triangles_before,
       coalesce(recounted.triangles, 0) AS triangles_after
FROM counts FULL JOIN recounted USING (id)
WHERE triangles_before <> triangles_after
"""


def basket_triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles per part in the dense co-purchase graph."""
    line_items = read_table(spark, data_dir, "lineitem")
    return baskets.basket_triangle_counts(
        line_items, basket="l_orderkey", item="l_partkey"
    )


BASKET_TRIANGLE_COUNTS_SQL = """
WITH together AS (
    SELECT DISTINCT a.l_partkey AS src, b.l_partkey AS dst
    FROM lineitem a JOIN lineitem b ON a.l_orderkey = b.l_orderkey AND a.l_partkey < b.l_partkey
)
SELECT id, count(*) FILTER (is_edge) AS degree, count(*) FILTER (NOT is_edge) AS triangles
FROM (
    SELECT unnest([src, dst]) AS id, true AS is_edge FROM together
    UNION ALL
    SELECT unnest([ab.src, ab.dst, bc.dst]), false
    FROM together ab
    JOIN together bc ON bc.src = ab.dst
    JOIN together ac ON ac.src = ab.src AND ac.dst = bc.dst
)
GROUP BY id
"""
