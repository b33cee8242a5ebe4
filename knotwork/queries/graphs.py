"""Build, query and profile the citation graph in its canonical, simple and multigraph forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from knotwork.functions.pairs import ENDPOINTS_NOT_NULL
from knotwork.jobs.export import export_edge_lists, read_exported_lines
from knotwork.jobs.graph_store import GraphStore, answer_lookups
from knotwork.jobs.loading import load_weighted_links
from knotwork.jobs.upkeep import EdgeTable
from knotwork.operators import graph, profile
from knotwork.plans.checkpoints import new_scratch_path
from knotwork.queries.inputs import GRAPH_CTES, load_canonical_graph, multigraph
from knotwork.sources.tables import read_table


def canonical_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated undirected edges without self-loops, used for triangle counting."""
    return load_canonical_graph(spark, data_dir)


CANONICAL_EDGES_SQL = f"{GRAPH_CTES} SELECT src, dst, 1::BIGINT AS weight FROM edges"


def simple_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the undirected, unweighted edges, including self-loops."""
    return graph.simple_edges(read_table(spark, data_dir, "citations"))


SIMPLE_EDGES_SQL = f"{GRAPH_CTES} SELECT src, dst, 1::BIGINT AS weight FROM multi"


def multigraph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the undirected edges, weighted by citation count."""
    return multigraph(spark, data_dir)


MULTIGRAPH_EDGES_SQL = f"{GRAPH_CTES} SELECT * FROM multi"


def supplied_weight_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the links with supplied weights as a graph, and quarantine the invalid ones."""
    links = read_table(spark, data_dir, "weighted_links")
    return load_weighted_links(links, new_scratch_path(spark, "weighted-links")).edges


SUPPLIED_WEIGHT_EDGES_SQL = f"{GRAPH_CTES} SELECT * FROM supplied"


def dense_vertex_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the degree of every id from 0 to the maximum, collapsing unused ids into ranges."""
    return graph.dense_vertex_ranges(read_table(spark, data_dir, "citations"))


DENSE_VERTEX_RANGES_SQL = f"""{GRAPH_CTES},
used AS (
    SELECT id, sum(weight)::BIGINT AS degree, lag(id, 1, -1) OVER (ORDER BY id) AS previous
    FROM arcs WHERE id >= 0 AND neighbor >= 0 GROUP BY id
)
SELECT id AS first_id, id AS last_id, degree FROM used
UNION ALL SELECT previous + 1, id - 1, 0 FROM used WHERE previous + 1 < id
"""


def watchlist_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neighbours of each watchlist vertex, with edge weights."""
    citations = read_table(spark, data_dir, "citations").where(ENDPOINTS_NOT_NULL)
    watchlist = read_table(spark, data_dir, "watchlist")
    return graph.neighbors(
        citations.selectExpr("src", "dst", "1L AS weight"), watchlist
    )


WATCHLIST_NEIGHBORS_SQL = f"""{GRAPH_CTES}
SELECT id, neighbor, sum(weight)::BIGINT AS weight
FROM arcs SEMI JOIN watchlist USING (id) GROUP BY ALL
"""


def edge_weight_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each requested pair is an edge of the multigraph, and its weight."""
    requests = read_table(spark, data_dir, "pair_requests")
    return graph.edge_weights(multigraph(spark, data_dir), requests)


EDGE_WEIGHT_LOOKUP_SQL = f"""{GRAPH_CTES}
SELECT request_id, src, dst, weight IS NOT NULL AS has_edge, coalesce(weight, 0) AS weight
FROM pair_requests LEFT JOIN (SELECT DISTINCT * FROM arcs) ON id = src AND neighbor = dst
"""


def weighted_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weighted degree and neighbour count of every vertex and catalogued paper."""
    papers = read_table(spark, data_dir, "papers")
    return graph.degrees_with_isolated(multigraph(spark, data_dir), papers)


WEIGHTED_DEGREES_SQL = f"""{GRAPH_CTES}
SELECT id, coalesce(members.degree, 0)::BIGINT AS degree,
       coalesce(degrees.degree, 0) AS n_neighbors, members.degree IS NOT NULL AS in_graph
FROM members LEFT JOIN degrees USING (id) FULL JOIN papers USING (id)
"""


def graph_readings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the graph's size under each way of handling duplicate edges and self-loops."""
    return profile.readings_summary(read_table(spark, data_dir, "citations"))


GRAPH_READINGS_SUMMARY_SQL = f"""{GRAPH_CTES}
SELECT 'canonical' AS reading, (SELECT count(*) FROM degrees) AS n_vertices,
       count(*) AS n_edges, 0::BIGINT AS n_self_loops, count(*) AS total_weight
FROM edges
UNION ALL
SELECT 'simple', (SELECT count(*) FROM members), count(*), count(*) FILTER (src = dst), count(*)
FROM multi
UNION ALL
SELECT 'multigraph', (SELECT count(*) FROM members), count(*), count(*) FILTER (src = dst),
       coalesce(sum(weight), 0)::BIGINT
FROM multi
"""


def citation_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality issues in the raw citations."""
    return profile.audit_raw_edges(
        read_table(spark, data_dir, "citations"), read_table(spark, data_dir, "papers")
    )


CITATION_QUALITY_AUDIT_SQL = """
WITH pairs AS (SELECT DISTINCT src, dst FROM citations WHERE src IS NOT NULL AND dst IS NOT NULL)
SELECT count(*) AS n_rows,
       count(*) FILTER (src IS NULL OR dst IS NULL) AS n_null_end,
       count(*) FILTER (src = dst) AS n_self_loops,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM citations)) AS n_exact_repeats,
       n_rows - n_null_end - (SELECT count(*) FROM pairs) AS n_pair_repeats,
       (SELECT count(*) FROM pairs a JOIN pairs b ON a.src = b.dst AND a.dst = b.src
        WHERE a.src < a.dst) AS n_mutual_pairs,
       count(*) FILTER (src IS DISTINCT FROM citing.id OR dst IS DISTINCT FROM cited.id)
           AS n_unknown_end
FROM citations LEFT JOIN papers citing ON citing.id = src LEFT JOIN papers cited ON cited.id = dst
"""


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the degree histogram and its tail distribution, which show the graph's skew."""
    return profile.degree_distribution(load_canonical_graph(spark, data_dir))


DEGREE_DISTRIBUTION_SQL = f"""{GRAPH_CTES}
SELECT seen.degree, count(*) FILTER (degrees.degree = seen.degree) AS n_vertices,
       count(*) AS n_at_least,
       sum(degrees.degree) / (SELECT sum(degree) FROM degrees) AS degree_share
FROM (SELECT DISTINCT degree FROM degrees) seen JOIN degrees ON degrees.degree >= seen.degree
GROUP BY seen.degree
"""


def edge_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the multigraph, merge the change log into it, and return the stored result."""
    table = EdgeTable(spark, new_scratch_path(spark, "edge-table"))
    table.create(multigraph(spark, data_dir))
    table.merge(read_table(spark, data_dir, "edge_changes"))
    return table.edges()


EDGE_TABLE_MERGE_SQL = f"{GRAPH_CTES} SELECT * FROM changed"


def subject_edge_list_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each subject's induced subgraph as edge-list files, and return their lines."""
    papers = read_table(spark, data_dir, "papers")
    edges = graph.edges_within(load_canonical_graph(spark, data_dir), papers, "subject")
    output_path = new_scratch_path(spark, "subject-edge-lists")
    export_edge_lists(edges, "subject", output_path)
    return read_exported_lines(spark, output_path, "subject")


SUBJECT_EDGE_LIST_EXPORT_SQL = f"""{GRAPH_CTES}
SELECT a.subject, src || chr(9) || dst AS line_text
FROM edges JOIN papers a ON a.id = src JOIN papers b ON b.id = dst AND b.subject = a.subject
"""


def graph_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the multigraph once, then serve the pair and watchlist lookups from the store."""
    path = new_scratch_path(spark, "graph-store")
    GraphStore.build(multigraph(spark, data_dir), path)
    request_dfs = (
        read_table(spark, data_dir, name) for name in ("pair_requests", "watchlist")
    )
    return answer_lookups(path, *request_dfs)


GRAPH_STORE_JOB_SQL = f"""{GRAPH_CTES},
answers AS (
    SELECT 'pair' AS kind, request_id, asked.src, asked.dst, coalesce(weight, 0) AS weight
    FROM pair_requests asked LEFT JOIN multi
        ON multi.src = least(asked.src, asked.dst) AND multi.dst = greatest(asked.src, asked.dst)
        AND asked.src IS NOT NULL AND asked.dst IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'neighbor', NULL, id, neighbor, weight FROM arcs SEMI JOIN watchlist USING (id)
)
SELECT answers.*, coalesce(near.degree, 0)::bigint AS src_degree,
       coalesce(far.degree, 0)::bigint AS dst_degree
FROM answers LEFT JOIN members near ON near.id = src LEFT JOIN members far ON far.id = dst
"""
