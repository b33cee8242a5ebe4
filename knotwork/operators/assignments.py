"""Build, clean and combine assignments of vertices to communities.

A vertex that is missing from an assignment defaults to its own id as its community.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.plans.joins import Lookup

Assignment = DataFrame | Lookup


def singleton_communities(ids: DataFrame) -> DataFrame:
    """Assign each vertex to its own community."""
    return ids.selectExpr("id", "id AS community")


def resolve_assignment(raw_assignment: DataFrame) -> DataFrame:
    """Drop nulls and deduplicate by id, keeping the smallest community label on conflict."""
    non_null = raw_assignment.select("id", "community").dropna()
    return non_null.groupBy("id").agg(F.min("community").alias("community"))


def join_communities(
    ids: DataFrame, assignment: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``community`` to a table with one row per ``id``."""
    labelled = ids.join(assignment.select(*by, "id", "community"), ["id", *by], "left")
    return labelled.withColumn("community", F.coalesce("community", "id"))


def join_endpoint_communities(
    edges: DataFrame, assignment: Assignment, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``src_community`` and ``dst_community`` to every edge."""
    labels = Lookup.of(assignment).select(*by, "id", "community")
    return labels.join_ends(edges, "left", by).withColumns(
        {
            f"{end}_community": F.coalesce(f"{end}_community", end)
            for end in ("src", "dst")
        }
    )


def compose_assignments(
    fine: DataFrame, coarse: Assignment, by: Sequence[str] = ()
) -> DataFrame:
    """Map the communities of ``fine`` through ``coarse`` to ``(id, fine_community, community)``."""
    parents = Lookup.of(coarse).select(*by, "id AS fine_community", "community")
    members = fine.selectExpr(*by, "id", "community AS fine_community")
    return parents.join(members, ["fine_community", *by], "left").selectExpr(
        *by, "id", "fine_community", "coalesce(community, fine_community) AS community"
    )


def compose_steps(steps: Sequence[Lookup], by: Sequence[str] = ()) -> DataFrame:
    """Compose a chain of materialized assignments, each grouping the previous one's communities.

    Composition starts at the coarsest level, so the largest assignment is joined only once.
    """
    composed = steps[-1]
    for step in reversed(steps[:-1]):
        composed = Lookup(compose_assignments(step.table, composed, by), step.size)
    return composed.table.select(*by, "id", "community")


def with_community_totals(
    assignment: Assignment, by: Sequence[str] = (), **aggregates: str
) -> DataFrame:
    """Add per-community aggregates, given as SQL expressions, to each row.

    A window function is used only if the table's row count is small. Otherwise the aggregates are
    computed separately and joined back, so that no single task holds a very large community. The
    aggregated rows are counted first, to avoid shuffling the members if there are few communities.
    """
    members = Lookup.of(assignment)
    keys = ["community", *by]
    window = f"OVER (PARTITION BY {', '.join(keys)})" if members.is_small else ""
    columns = [
        F.expr(f"{aggregate} {window} AS {name}")
        for name, aggregate in aggregates.items()
    ]
    if members.is_small:
        return members.table.select("*", *columns)
    totals = members.table.groupBy(*keys).agg(*columns)
    return Lookup.of(totals).join(members.table, keys)


def label_by_smallest_member(
    assignment: Assignment, by: Sequence[str] = ()
) -> DataFrame:
    """Relabel each community with its smallest member id."""
    with_min_id = with_community_totals(assignment, by, smallest="min(id)")
    return with_min_id.selectExpr(*by, "id", "smallest AS community")


def audit_assignment(ids: DataFrame, raw_assignment: DataFrame) -> DataFrame:
    """Return ``(id, n_rows, n_communities, status)`` for each id in the graph or the assignment."""
    assignment_counts = (
        raw_assignment.where("id IS NOT NULL")
        .groupBy("id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("community").alias("n_communities"),
        )
    )
    status = """
        CASE
            WHEN in_graph IS NULL THEN 'not_in_graph'
            WHEN n_communities = 0 THEN 'unassigned'
            WHEN n_communities > 1 THEN 'conflicting'
            ELSE 'ok'
        END AS status
    """
    return (
        ids.selectExpr("id", "true AS in_graph")
        .join(assignment_counts, "id", "full")
        .fillna({"n_rows": 0, "n_communities": 0})
        .selectExpr("id", "n_rows", "n_communities", status)
    )
