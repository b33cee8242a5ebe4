"""Graphs and community assignments shared by many queries, as DataFrames and as SQL CTEs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from knotwork.operators.assignments import resolve_assignment
from knotwork.operators.graph import canonical_edges, weighted_edges
from knotwork.sources.tables import read_table


def load_canonical_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the citations as deduplicated edges without self-loops."""
    return canonical_edges(read_table(spark, data_dir, "citations"))


def multigraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the citations as edges weighted by their row count."""
    return weighted_edges(read_table(spark, data_dir, "citations"))


def load_editor_assignments(
    spark: SparkSession, data_dir: str, table_name: str = "assignments"
) -> DataFrame:
    """Load the editors' assignments, deduplicated to one community per id."""
    return resolve_assignment(read_table(spark, data_dir, table_name))


# Shared common table expressions. Each query appends more CTEs or its final SELECT.
GRAPH_CTES = """
WITH RECURSIVE
multi AS (
    SELECT least(src, dst) AS src, greatest(src, dst) AS dst, count(*) AS weight
    FROM citations WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY ALL
),
arcs AS (
    SELECT src AS id, dst AS neighbor, weight FROM multi
    UNION ALL SELECT dst, src, weight FROM multi
),
volume AS (SELECT sum(weight) AS m FROM arcs),
filed AS (SELECT id, min(community) AS community FROM assignments GROUP BY id),
parents AS (SELECT id, min(community) AS community FROM coarse_assignments GROUP BY id),
members AS (
    SELECT id, coalesce(community, id) AS community, sum(weight) AS degree
    FROM arcs LEFT JOIN filed USING (id) GROUP BY ALL
),
labelled AS (
    SELECT arcs.*, near.community, far.community AS other
    FROM arcs JOIN members near ON near.id = arcs.id JOIN members far ON far.id = arcs.neighbor
),
communities AS (
    SELECT community, count(DISTINCT id) AS n_members,
           sum(if(community = other, weight, 0)) AS inside, sum(weight) AS total
    FROM labelled GROUP BY community
),
edges AS (SELECT src, dst FROM multi WHERE src <> dst),
adjacent AS (SELECT id, neighbor FROM arcs WHERE id <> neighbor),
degrees AS (SELECT id, count(*) AS degree FROM adjacent GROUP BY id),
triples AS (
    SELECT ab.src AS a, ab.dst AS b, bc.dst AS c
    FROM edges ab
    JOIN edges bc ON bc.src = ab.dst
    JOIN edges ac ON ac.src = ab.src AND ac.dst = bc.dst
),
counts AS (
    SELECT id, degree, count(corners.id) AS triangles
    FROM degrees LEFT JOIN (SELECT unnest([a, b, c]) AS id FROM triples) corners USING (id)
    GROUP BY ALL
),
supplied AS (
    SELECT least(src, dst) AS src, greatest(src, dst) AS dst,
           sum(coalesce(weight, 1)) AS weight, count(*) AS n_rows
    FROM weighted_links
    WHERE src IS NOT NULL AND dst IS NOT NULL AND coalesce(weight > 0 AND isfinite(weight), true)
    GROUP BY ALL
),
decided AS (
    SELECT least(src, dst) AS src, greatest(src, dst) AS dst, max(change_id) AS change_id,
           arg_max_null(if(weight > 0, weight, NULL), change_id) AS weight
    FROM edge_changes WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY ALL
),
changed AS (
    SELECT * FROM multi ANTI JOIN decided USING (src, dst)
    UNION ALL SELECT src, dst, weight FROM decided WHERE weight IS NOT NULL
)
"""
