"""Monitor fixed community assignments, or update them incrementally, on a citation stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from knotwork.functions.arithmetic import divide_by_squared_volume, safe_product
from knotwork.functions.pairs import explode_both_directions
from knotwork.louvain.cells import Cells
from knotwork.louvain.drift import ASSIGNMENT_SCHEMA, MAX_DRIFT, recluster_cells
from knotwork.operators.assignments import Assignment, join_endpoint_communities
from knotwork.operators.graph import weighted_edges
from knotwork.plans.checkpoints import checkpoint
from knotwork.plans.joins import Lookup
from knotwork.sources.stored_table import sum_by_keys
from knotwork.sources.tables import SCHEMAS
from knotwork.streaming.job import StreamJob


class ModularityMonitor(StreamJob):
    """Tracks the cumulative modularity of a fixed community assignment by month.

    The state is two sums per month and community, so rows may arrive in any order.
    """

    def __init__(self, spark: SparkSession, path: str, assignment: Assignment):
        super().__init__(spark, path)
        self._assignment = Lookup.of(assignment)
        self._sums = self._table(
            "sums",
            "month_start date, community bigint, internal_weight bigint, degree_sum bigint",
            sum_by_keys("month_start", "community"),
        )
        self._months = self._table(
            "months", "month_start date, total_weight bigint, modularity double"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        monthly = batch.withColumn(
            "month_start", F.expr("trunc(date(received_at), 'month')")
        )
        sums = (
            join_endpoint_communities(
                weighted_edges(monthly, by=["month_start"]), self._assignment
            )
            .select("month_start", explode_both_directions(["community"]), "weight")
            .groupBy("month_start", "community")
            .agg(
                F.expr(
                    "sum(if(community = neighbor_community, weight, 0)) AS internal_weight"
                ),
                F.expr("sum(weight) AS degree_sum"),
            )
        )
        self._sums.upsert(batch_id, sums)
        self._months.replace(
            batch_id, _compute_cumulative_modularity(self._sums.read())
        )

    def result(self) -> DataFrame:
        """Return cumulative ``(month_start, total_weight, modularity)`` per month with data."""
        return self._months.read()


class CommunityTraffic(StreamJob):
    """Counts weekly internal and outgoing citations per community for a fixed assignment.

    Citations arrive in ``received_at`` order. A redelivered row matches the original in every
    column, including ``received_at``, so deduplication only retains the last ``retention_hours``
    of rows. Older arrivals are quarantined like any other invalid row, never silently dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        assignment: Assignment,
        max_delay_hours: int = 720,
        retention_hours: int = 24,
    ):
        super().__init__(spark, path)
        self._assignment = Lookup.of(assignment)
        self._max_delay = f"INTERVAL {max_delay_hours} HOURS"
        self._memory = f"INTERVAL {retention_hours} HOURS"
        self._recent = self._table("recent", SCHEMAS["citations"])
        self._set_aside = self._table(
            "set_aside", f"{SCHEMAS['citations']}, reason string"
        )
        self._weeks = self._table(
            "weeks",
            "week_start date, community bigint, n_inside bigint, n_outgoing bigint",
            sum_by_keys("week_start", "community"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        recent = self._recent.read(before=batch_id)
        reason_sql = f"""
            CASE
                WHEN src IS NULL OR dst IS NULL OR cited_at IS NULL THEN 'incomplete'
                WHEN received_at < cited_at THEN 'received_before_cited'
                WHEN received_at > cited_at + {self._max_delay} THEN 'late'
                WHEN received_at < horizon THEN 'out_of_order'
            END
        """
        rows = checkpoint(
            batch.withColumn("is_new", F.lit(True))
            .unionByName(recent.withColumn("is_new", F.lit(False)))
            .groupBy(*recent.columns)
            .agg(F.min("is_new").alias("is_new"))
            .withColumn("horizon", self._horizon(recent))
            .withColumn("reason", F.expr(reason_sql))
        )
        self._set_aside.upsert(batch_id, rows.where("is_new AND reason IS NOT NULL"))
        self._weeks.upsert(
            batch_id, self._count(rows.where("is_new AND reason IS NULL"))
        )
        self._recent.replace(
            batch_id, rows.where(F.col("received_at") >= self._horizon(rows))
        )

    def result(self) -> DataFrame:
        """Return ``(week_start, community, n_inside, n_outgoing)`` by source community."""
        return self._weeks.read()

    def set_aside(self) -> DataFrame:
        """Return the distinct quarantined rows, each with a ``reason``."""
        return self._set_aside.read()

    def _horizon(self, citations: DataFrame) -> Column:
        return citations.selectExpr(f"max(received_at) - {self._memory}").scalar()

    def _count(self, citations: DataFrame) -> DataFrame:
        return (
            join_endpoint_communities(citations, self._assignment)
            .groupBy(
                F.expr("trunc(date(cited_at), 'week') AS week_start"),
                F.expr("src_community AS community"),
            )
            .agg(
                F.expr("count_if(src_community = dst_community) AS n_inside"),
                F.expr("count_if(src_community <> dst_community) AS n_outgoing"),
            )
        )


class CommunityUpkeep(StreamJob):
    """Maintains the Louvain communities of a growing multigraph.

    The job stores the graph's `Cells` alongside its edges. Each batch scores only the affected
    vertices, whose cells are then assigned to communities. A community is reclustered from its
    cells once more than ``max_drift`` of its degree sum has arrived since it was last reclustered.
    """

    def __init__(self, spark: SparkSession, path: str, max_drift: float = MAX_DRIFT):
        super().__init__(spark, path)
        self._max_drift = max_drift
        edge_schema = "src bigint, dst bigint, weight bigint"
        self._edges = self._table("edges", edge_schema, sum_by_keys("src", "dst"))
        self._cell_edges = self._table("cell_edges", edge_schema)
        self._assignment = self._table("assignment", ASSIGNMENT_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_edges = checkpoint(weighted_edges(batch))
        previous = Cells(
            self._assignment.read(batch_id), self._cell_edges.read(batch_id)
        )
        cells = previous.grown(new_edges, self._edges.unmerged(before=batch_id))
        self._edges.upsert(batch_id, new_edges)
        self._cell_edges.replace(batch_id, cells.edges)
        self._assignment.replace(
            batch_id, recluster_cells(cells, previous.members, self._max_drift)
        )

    def result(self) -> DataFrame:
        """Return ``(id, community, modularity)`` for every vertex seen so far."""
        return self._assignment.read().select("id", "community", "modularity")


def _compute_cumulative_modularity(sums: DataFrame) -> DataFrame:
    """Compute modularity from running totals. Both windows have one row per calendar month."""
    total = F.sum("degree_sum").over(
        Window.partitionBy("community").orderBy("month_start")
    )
    # A degree sum that grows by d to t adds t**2 - (t - d)**2 to the sum of squares.
    squares_delta = safe_product("degree_sum", 2 * total - F.col("degree_sum"))
    cumulative_window = Window.orderBy("month_start")
    volume, internal, squares = (
        F.sum(name).over(cumulative_window)
        for name in ("degree_sum", "internal_weight", "squares")
    )
    months = sum_by_keys("month_start")(
        sums.withColumn("squares", squares_delta).drop("community")
    )
    return months.select(
        "month_start",
        F.shiftright(volume, 1).alias("total_weight"),
        divide_by_squared_volume(
            safe_product(volume, internal) - squares, volume
        ).alias("modularity"),
    )
