"""One level of the Louvain hierarchy, for a single graph or a batch of graphs."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.functions.arithmetic import (
    EXACT_TYPE,
    get_product_type,
    excess_weight_sql,
)
from knotwork.functions.pairs import explode_both_directions
from knotwork.louvain.blocks import BlockedGraph
from knotwork.louvain.graphs import (
    GraphSelection,
    MultiGraphSelection,
    SingleGraphSelection,
)
from knotwork.operators.assignments import compose_steps, with_community_totals
from knotwork.operators.graph import degrees
from knotwork.plans.adjacency import Adjacency
from knotwork.plans.checkpoints import checkpoint, checkpoint_with_metrics
from knotwork.plans.joins import Lookup
from knotwork.plans.limits import UNPACKED_EDGES

# Half the score gain from merging the two endpoints of an edge.
MERGE_GAIN_SQL = excess_weight_sql("volume", "weight", "src_degree", "dst_degree")
HAS_MERGE_GAIN_SQL = f"(src <> dst AND {MERGE_GAIN_SQL} > 0)"

# The score equivalent to a modularity of 1, as an expression over a graph's statistics.
MODULARITY_SCALE_SQL = "(double(volume) * double(degree_sum))"

# Matches graphs whose scores may overflow 64 bits. The others avoid slow decimal arithmetic.
_NEEDS_DECIMAL_SQL = f"greatest(volume, degree_sum) >= {2**31}"

# Fractional weights are quantized to integers that sum to at most 2 to this power.
_WEIGHT_BITS = 60

# Weights are multiplied by this so that the volume stays an integer when divided by a resolution.
_RESOLUTION_SCALE = 256


class Level:
    """Checkpointed graphs with integer weights, whose vertices are groups of original vertices.

    ``edges`` has the schema ``(src, dst, weight, src_degree, dst_degree, volume)`` and ``vertices``
    has ``(id, degree, volume)``, both with the ``by`` key columns. Community size is normalized by
    ``volume``. ``graphs`` holds the per-graph statistics, and ``steps`` holds the assignments from
    the bottom level up to this one. Edges passed as a `Lookup` are not checkpointed again.
    """

    def __init__(
        self,
        edges: DataFrame | Lookup,
        vertices: Lookup,
        graphs: GraphSelection,
        number: int,
        steps: Sequence[Lookup] = (),
        blocks: BlockedGraph | None = None,
    ):
        stats_exprs = _build_edge_stats_exprs(
            EXACT_TYPE if graphs.where(_NEEDS_DECIMAL_SQL) else "bigint"
        )
        if isinstance(edges, Lookup):
            agg_columns = [
                F.expr(f"{sql} AS {name}") for name, sql in stats_exprs.items()
            ]
            stats_df = edges.table.groupBy(*graphs.by).agg(*agg_columns)
            _, self.graphs = graphs.measure(
                stats_df, **{name: f"max({name})" for name in stats_exprs}
            )
            self.edges = edges
        else:
            self.edges, self.graphs = graphs.measure(edges, **stats_exprs)
        self.vertices = vertices
        self.by = graphs.by
        self.number = number
        self.steps = tuple(steps)
        self._adjacency: Adjacency | None = None
        self._blocks, self._n_holds = blocks, 0

    @classmethod
    def bottom(
        cls,
        edges: DataFrame | Lookup,
        by: str | None = None,
        number: int = 0,
        volume: str = "sum(degree)",
    ) -> Level:
        """Build the bottom level for a single graph, or for one graph per value of column ``by``.

        Integer-weighted edges passed as a `Lookup` are assumed to be checkpointed already.
        """
        columns = [*([f"{by} AS graph"] if by else []), "src", "dst", "weight"]
        is_checkpointed = isinstance(edges, Lookup)
        edges_df = (edges.table if is_checkpointed else edges).selectExpr(*columns)
        graphs = (
            MultiGraphSelection() if by else SingleGraphSelection(edges_df.sparkSession)
        )
        if get_product_type(edges_df) != EXACT_TYPE:
            checkpointed = _quantize_weights(edges_df)
        else:
            checkpointed = (
                Lookup(edges_df, edges.size) if is_checkpointed else Lookup.of(edges_df)
            )
        blocks = BlockedGraph.of(checkpointed, graphs.by)
        degrees_df = (
            blocks.degrees() if blocks else degrees(checkpointed.table, graphs.by)
        )
        degree_lookup, graphs = graphs.measure(
            degrees_df.select(*graphs.by, "id", "degree"),
            n_vertices="count(1)",
            degree_sum="sum(degree)",
            volume=volume,
        )
        joined_df = (
            blocks.edges()
            if blocks
            else degree_lookup.join_ends(checkpointed.table, by=graphs.by)
        )
        vertices, edges = (
            graphs.attach(df, "bigint(volume)", "volume")
            for df in (degree_lookup.table, joined_df)
        )
        edges = Lookup(edges, checkpointed.size) if blocks else edges
        return cls(
            edges, Lookup(vertices, degree_lookup.size), graphs, number, blocks=blocks
        )

    @classmethod
    def at_resolutions(cls, edges: DataFrame, resolutions: Sequence[float]) -> Level:
        """Build level 0 with one copy of the graph per resolution, used as its ``graph`` key.

        Dividing the volume by the resolution ranks partitions the same way as multiplying the size
        penalty by it. The ``modularity`` reported by this level is the quality at that resolution.
        """
        replicated_edges = _scale_for_resolutions(resolutions, edges).select(
            F.explode(F.lit(list(resolutions))).alias("graph"), "*"
        )
        return cls.bottom(replicated_edges, "graph", volume=_build_volume_sql("graph"))

    @classmethod
    def at_resolution(cls, edges: DataFrame, resolution: float) -> Level:
        """Build level 0 as in `at_resolutions`, but as a single graph at one resolution."""
        return cls.bottom(
            _scale_for_resolutions([resolution], edges),
            volume=_build_volume_sql(f"{resolution!r}D"),
        )

    @property
    def blocks(self) -> BlockedGraph | None:
        """The lazily built `BlockedGraph` of a large level. Use it inside a `holding` context."""
        self._blocks = self._blocks or BlockedGraph.of(self.edges, self.by)
        return self._blocks

    @contextmanager
    def holding(self) -> Iterator[None]:
        """Keep `blocks` cached until the outermost `holding` or `adjacency` context exits."""
        self._n_holds += 1
        try:
            yield
        finally:
            self._n_holds -= 1
            if self._blocks and not self._n_holds:
                self._blocks.unpersist()

    @contextmanager
    def adjacency(self) -> Iterator[Adjacency]:
        """Yield the result of `build_weighted_adjacency`, reusing it across nested contexts."""
        if self._adjacency is not None:
            yield self._adjacency
            return
        try:
            adjacency = build_weighted_adjacency(
                self.edges, self.vertices, self.vertices.size, self.by
            )
            with self.holding(), adjacency as self._adjacency:
                yield self._adjacency
        finally:
            self._adjacency = None

    def assigned(self, moves: Lookup) -> Lookup:
        """Join ``(id, community, ...)`` moves onto the vertices. Unmatched ones stay singletons."""
        vertices = self.vertices.select(*self.by, "id", "degree", "volume").compact()
        joined_df = moves.join(vertices.table, ["id", *self.by], "left")
        return Lookup(
            joined_df.withColumn("community", F.coalesce("community", "id")),
            vertices.size,
        )

    def merged(self, moves: Lookup) -> Level:
        """Build the next level by contracting each community from `assigned` into one vertex.

        The new vertex takes the smallest member id and inherits any extra columns from that
        member's row in ``moves``. Extra columns must contain ids.
        """
        by = self.by
        extra_columns = [
            name for name in moves.table.columns if name not in (*by, "id", "community")
        ]
        with self.holding():
            # Don't build new blocks if the vertices are small enough to broadcast.
            if blocks := self._blocks if self.vertices.is_small else self.blocks:
                labeled_df, contracted_edges = blocks.merged(moves.table, extra_columns)
                labeled_df = self.graphs.attach(labeled_df, "bigint(volume)", "volume")
            else:
                labeled_df = with_community_totals(
                    self.assigned(moves), by, smallest="min(id)", total="sum(degree)"
                ).withColumn("community", F.col("smallest"))
        labeled_df = labeled_df.select(
            *by, "id", "degree", "volume", "community", "total", *extra_columns
        )
        step, graphs = self.graphs.measure(
            labeled_df, n_vertices="count_if(id = community)"
        )

        representatives = step.where("id = community")
        representatives = representatives.select(
            *by, "id", "total AS degree", "volume", *extra_columns
        )
        # A table that is treated as small must not be backed by a filter over a large one.
        representatives = (
            representatives.table
            if representatives.is_small
            else checkpoint(representatives.table)
        )
        steps = (
            *self.steps,
            Lookup(step.table.drop("total", *extra_columns), self.vertices.size),
        )
        vertices = Lookup(representatives, graphs.total("n_vertices"))
        if blocks:
            edges = graphs.attach(contracted_edges.table, "bigint(volume)", "volume")
            if contracted_edges.size > UNPACKED_EDGES.get(edges.sparkSession):
                edges = Lookup(edges, contracted_edges.size)
        else:
            community_lookup = step.select(*by, "id", "community", "total")
            edges = _contracted(
                community_lookup.join_ends(self.edges.compact().table, by=by), by
            )
        return Level(edges, vertices, graphs, self.number + 1, steps)

    def members(self) -> DataFrame:
        """Return ``(id, community)`` for the original vertices."""
        if self.steps:
            return compose_steps(self.steps, self.by)
        return self.vertices.table.selectExpr(*self.by, "id", "id AS community")

    def assignment(self, ids: DataFrame | None = None) -> DataFrame:
        """Return `members` with the ``modularity`` of each row's graph.

        For a single graph, additional distinct ``ids`` are included as singleton communities.
        """
        members = self.members()
        if ids is not None:
            members = members.join(ids.select("id").dropna(), "id", "full").selectExpr(
                "id", "coalesce(community, id) AS community"
            )
        return self.with_modularity(members)

    def with_modularity(self, df: DataFrame) -> DataFrame:
        """Add the ``modularity`` of each row's graph, using this level's vertices as communities."""
        return self.graphs.attach(
            df, f"try_divide(double(score), {MODULARITY_SCALE_SQL})", "modularity"
        )


def build_weighted_adjacency(
    edges: Lookup, vertices: Lookup, state_size: int, by: Sequence[str] = ()
) -> Adjacency:
    """Build the adjacency rows for some or all vertices.

    The inputs use the `Level` schemas, and ``edges`` must include every edge of those vertices.
    Each vertex also gets a zero-weight self-loop, through which it receives its own state.
    """
    both_directions = explode_both_directions(["degree"])
    neighbors_df = edges.table.where("src <> dst").select(
        *by, both_directions, "weight", "volume"
    )
    if vertices.size < state_size:
        neighbors_df = vertices.select(*by, "id").join(
            neighbors_df, ["id", *by], "semi"
        )
    self_loops_df = vertices.table.selectExpr(
        *by,
        "id",
        "id AS neighbor",
        "degree",
        "degree AS neighbor_degree",
        "0L AS weight",
        "volume",
    )
    return Adjacency(
        neighbors_df.unionByName(self_loops_df),
        2 * edges.size + vertices.size,
        state_size,
        by,
    )


def _build_edge_stats_exprs(product_type: str) -> dict[str, str]:
    """Return SQL aggregates for a graph's edge statistics, with products in ``product_type``."""
    gain = excess_weight_sql(
        "volume", "weight", "src_degree", "dst_degree", product_type
    )
    has_gain = f"(src <> dst AND {gain} > 0)"
    # The sum of squared degrees equals the sum over edges of weight * (src_degree + dst_degree).
    internal_weight = "if(src = dst, 2 * weight, 0)"
    endpoint_degrees = "src_degree + dst_degree"
    return {
        "score": f"sum({excess_weight_sql('volume', internal_weight, 'weight', endpoint_degrees, product_type)})",
        "n_rising": f"count_if({has_gain})",
        "best_rise": f"max(if({has_gain}, {gain}, NULL))",
        "all_rises": f"sum(if({has_gain}, {gain}, NULL))",
        "link_weight": "sum(if(src <> dst, weight, 0))",
        "tied_weight": f"sum(if({has_gain} AND src_degree = dst_degree, weight, 0))",
    }


def _contracted(ends: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate edges to community level, given each endpoint's ``community`` and ``total``."""
    is_ordered = "src_community <= dst_community"
    return (
        ends.selectExpr(
            *by,
            "least(src_community, dst_community) AS src",
            "greatest(src_community, dst_community) AS dst",
            f"if({is_ordered}, src_total, dst_total) AS src_degree",
            f"if({is_ordered}, dst_total, src_total) AS dst_degree",
            "volume",
            "weight",
        )
        .groupBy(*by, "src", "dst", "src_degree", "dst_degree", "volume")
        .agg(F.expr("sum(weight) AS weight"))
    )


def _scale_for_resolutions(resolutions: Sequence[float], edges: DataFrame) -> DataFrame:
    if not all(
        1 / _RESOLUTION_SCALE <= resolution <= _RESOLUTION_SCALE
        for resolution in resolutions
    ):
        raise ValueError(
            f"A resolution must be within a factor of {_RESOLUTION_SCALE} of 1."
        )
    if get_product_type(edges) != EXACT_TYPE:
        edges = _quantize_weights(
            edges, _WEIGHT_BITS - 2 * _RESOLUTION_SCALE.bit_length()
        ).table
    return edges.selectExpr("src", "dst", f"weight * {_RESOLUTION_SCALE}L AS weight")


def _build_volume_sql(resolution: str) -> str:
    return f"sum(degree) div cast({resolution} AS decimal(12, 8))"


def _quantize_weights(edges: DataFrame, n_bits: int = _WEIGHT_BITS) -> Lookup:
    """Scale fractional weights and round them to positive integers.

    Modularity is scale-invariant and integer sums do not depend on summation order, so all
    downstream comparisons are exact and need no tolerance.
    """
    checkpointed_df, metrics = checkpoint_with_metrics(
        edges, total="coalesce(sum(double(weight)), 1)", size="count(1)"
    )
    if not math.isfinite(metrics["total"]):
        raise ValueError("The edge weights must have a finite sum.")
    normalizer = math.ldexp(0.5, math.frexp(metrics["total"])[1])
    quantized_sql = (
        f"greatest(1L, bigint(rint(weight / {normalizer!r}D * {2 ** (n_bits - 1)}D)))"
    )
    return Lookup(
        checkpointed_df.withColumn("weight", F.expr(quantized_sql)), metrics["size"]
    )
