"""A graph without self-loops, checkpointed with its degrees for repeated reads."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from knotwork.functions.pairs import explode_both_directions
from knotwork.operators.graph import neighbor_counts
from knotwork.plans.adjacency import Adjacency
from knotwork.plans.checkpoints import checkpoint_counted
from knotwork.plans.joins import Lookup
from knotwork.plans.limits import partitions_for


@dataclass(frozen=True)
class StoredGraph:
    """Checkpointed canonical edges, their count, and an ``(id, degree)`` lookup."""

    edges: DataFrame
    n_edges: int
    degrees: Lookup

    @classmethod
    def of(cls, edges: DataFrame | StoredGraph) -> StoredGraph:
        """Checkpoint canonical edges with any extra columns, or return a `StoredGraph` as is."""
        if isinstance(edges, StoredGraph):
            return edges
        checkpointed, n_edges = checkpoint_counted(edges)
        return cls(checkpointed, n_edges, Lookup.of(neighbor_counts(checkpointed)))

    @property
    def n_vertices(self) -> int:
        """The number of distinct endpoints."""
        return self.degrees.size

    @property
    def n_partitions(self) -> int:
        """The partition count for work that scales with the number of edges."""
        return partitions_for(self.edges.sparkSession, 2 * self.n_edges)

    def neighbor_rows(self) -> DataFrame:
        """Return ``(id, neighbor)`` for both directions of every edge."""
        return self.edges.select(explode_both_directions())

    def closed_neighbor_rows(self) -> DataFrame:
        """Return the neighbour rows plus a self-loop row for each vertex."""
        self_loops = self.degrees.table.selectExpr("id", "id AS neighbor")
        return self.neighbor_rows().unionByName(self_loops)

    def adjacency(self, state_width: int = 1) -> Adjacency:
        """Build an `Adjacency` over the closed neighbourhoods for iterative algorithms.

        ``state_width`` is the state size per vertex, measured in rows of a few numeric columns.
        """
        n_rows = 2 * self.n_edges + self.n_vertices
        return Adjacency(
            self.closed_neighbor_rows(), n_rows, self.n_vertices * state_width
        )

    def oriented(self, *columns: str) -> DataFrame:
        """Orient each edge as ``(low, high)``, where ``low`` has the smaller ``(degree, id)``.

        A hub is then almost never ``low``, and no vertex is ``low`` in more than
        ``sqrt(2 * n_edges)`` edges (Schank and Wagner 2005; Suri and Vassilvitskii 2011).
        """
        return self.degrees.join_ends(self.edges).selectExpr(
            "if(src_degree <= dst_degree, src, dst) AS low",
            "if(src_degree <= dst_degree, dst, src) AS high",
            *columns,
        )


Graph = DataFrame | StoredGraph
