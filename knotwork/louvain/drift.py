"""Incrementally update the communities of a growing graph, reclustering only where it changed.

A community's *drift* is the fraction of its total degree added since it was last rebuilt from
cells. While drift is low, its unchanged cells are contracted into one vertex, so the Louvain sweeps
run on a graph roughly the size of the change. Merging alone can never split a community, so one
whose cumulative drift exceeds the threshold is *released* (split back into its cells), however
small the individual updates were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.louvain.cells import Cells, cluster_cells
from knotwork.operators.assignments import (
    label_by_smallest_member,
    with_community_totals,
)
from knotwork.operators.modularity import contract_graph
from knotwork.plans.joins import Lookup

MAX_DRIFT = 0.1

ASSIGNMENT_SCHEMA = (
    "id bigint, degree bigint, cell bigint, community bigint, modularity double, "
    "settled_degree bigint"
)


def recluster_cells(
    cells: Cells, previous: DataFrame, max_drift: float = MAX_DRIFT
) -> DataFrame:
    """Update the ``previous`` community assignment for a graph that has grown into ``cells``.

    Both assignments follow `ASSIGNMENT_SCHEMA`, where ``settled_degree`` is a vertex's degree when
    its community was last released. If ``previous`` is empty, no cells are frozen.
    """
    members = with_drift(cells.members, previous, max_drift)
    frozen_groups = find_frozen_groups(members)
    grouped_members = frozen_groups.select("id AS cell", "community AS block").join(
        members.table, "cell", "left"
    )
    clustered = cluster_cells(
        grouped_members.selectExpr(
            "id",
            "degree",
            "cell AS own_cell",
            "coalesce(block, cell) AS cell",
            "if(is_released, degree, settled_degree) AS settled_degree",
        ),
        (
            contract_graph(cells.edges, frozen_groups)
            if frozen_groups.size
            else cells.edges
        ),
    )
    return clustered.selectExpr(
        "id", "degree", "own_cell AS cell", "community", "modularity", "settled_degree"
    )


def with_drift(members: DataFrame, previous: DataFrame, max_drift: float) -> Lookup:
    """Add each cell member's previous ``community`` and whether that community ``is_released``.

    A vertex ``is_untouched`` if it has gained no edges since the previous assignment. A new vertex
    is treated as a released singleton community.
    """
    previous_state = previous.selectExpr(
        "id", "community", "settled_degree", "degree AS earlier_degree"
    )
    joined = (
        members.select("id", "degree", "cell")
        .join(previous_state, "id", "left")
        .selectExpr(
            "id",
            "degree",
            "cell",
            "coalesce(community, id) AS community",
            "coalesce(settled_degree, 0) AS settled_degree",
            "degree <=> earlier_degree AS is_untouched",
        )
    )
    with_totals = with_community_totals(
        joined, total="sum(degree)", settled="sum(settled_degree)"
    )
    has_drifted = f"total - settled > {max_drift}D * total AS is_released"
    return Lookup.of(with_totals.selectExpr(*joined.columns, has_drifted))


def find_frozen_groups(members: Lookup) -> Lookup:
    """Return ``(id, community)`` for frozen cells, labelling each group by its smallest cell id.

    A cell is frozen if all its members are untouched and belong to a single community that is not
    released. Any other cell can be reassigned to any community.
    """
    frozen_cells = (
        members.compact()
        .table.groupBy(F.col("cell").alias("id"))
        .agg(
            F.expr(
                "if(min(community) = max(community), min(community), NULL) AS community"
            ),
            F.expr("every(is_untouched AND NOT is_released) AS is_held"),
        )
        .where("is_held AND community IS NOT NULL")
    )
    return Lookup.of(label_by_smallest_member(frozen_cells))
