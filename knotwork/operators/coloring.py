"""Colour a graph so that neighbours differ and vertices of one colour can be updated in parallel."""

from __future__ import annotations

import itertools
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from knotwork.operators.stored_graph import Graph, StoredGraph
from knotwork.plans.checkpoints import checkpoint_with_metrics
from knotwork.plans.joins import Lookup
from knotwork.plans.limits import iter_block_sizes
from knotwork.plans.ordering import with_running_sum
from knotwork.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_COLORED_BLOCK_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "rank": pa.int64(),
        "earlier": pa.list_(pa.int64()),
        "taken": pa.list_(pa.int32()),
        "color": pa.int32(),
    }
)


def greedy_coloring(edges: Graph) -> DataFrame:
    """Return ``(id, color, n_colors)`` for canonical edges, with colours numbered from 0.

    Once all its earlier neighbours are coloured, a vertex gets the smallest colour that none of
    them uses (Jones and Plassmann 1993). Vertices are ordered from the densest part of the graph
    outwards (Besta et al. 2020). With ``k`` the largest core number, even a hub therefore depends
    on at most ``2 * k`` neighbours, and at most ``2 * k + 1`` colours are used.

    The ordering is split into blocks of bounded size, and each task colours the vertices in its
    block that do not depend on an earlier block. Block boundaries do not affect the result.
    """
    graph = StoredGraph.of(edges)
    pending = _rank_for_coloring(graph)
    colored = []
    n_colors = 0
    for block_size in iter_block_sizes(graph.edges.sparkSession):
        blocks = pending.groupBy(F.expr(f"rank div {block_size}"))
        result, metrics = checkpoint_with_metrics(
            blocks.applyInArrow(_color_block, from_arrow_schema(_COLORED_BLOCK_SCHEMA)),
            n_rows="count(1)",
            n_colored="count(color)",
            n_colors="coalesce(max(color) + 1, 0)",
        )
        colored.append(result.where("color IS NOT NULL").select("id", "color"))
        n_colors = max(n_colors, metrics["n_colors"])
        if metrics["n_colored"] == metrics["n_rows"]:
            break
        pending = _propagate_colors(
            result.where("color IS NULL"), Lookup(colored[-1], metrics["n_colored"])
        )
    return reduce(DataFrame.union, colored).withColumn("n_colors", F.lit(n_colors))


def compute_peeling_layers(graph: StoredGraph) -> Lookup:
    """Peel the graph by degree and return ``(id, layer)``.

    With ``k`` the largest core number, each vertex has at most ``2 * k`` neighbours in its own or
    a higher layer. Every subgraph has fewer than ``k`` edges per vertex, which gives a lower bound
    on ``k``. Each round removes all vertices whose remaining degree is at most twice that bound.
    This threshold exceeds the mean degree, so every round removes a fraction of the vertices, even
    on a long path.
    """
    layers = [graph.degrees.table.selectExpr("id", "0 AS layer")]
    k_lower_bound = 0
    while graph.n_edges:
        k_lower_bound = max(k_lower_bound, graph.n_edges // graph.n_vertices + 1)
        remaining = graph.degrees.where(f"degree > {2 * k_lower_bound}").select("id")
        layers.append(remaining.table.selectExpr("id", f"{len(layers)} AS layer"))
        graph = StoredGraph.of(remaining.join_ends(graph.edges, "semi"))
    by_vertex = reduce(DataFrame.union, layers).groupBy("id")
    return Lookup.of(by_vertex.agg(F.max("layer").alias("layer")))


def _rank_for_coloring(graph: StoredGraph) -> DataFrame:
    """Order the vertices for colouring and return ``(id, rank, earlier, taken)``.

    ``rank`` is a running count of vertices and the entries in their ``earlier`` lists.
    """
    layers = compute_peeling_layers(graph)
    src_first = "if(src_layer = dst_layer, xxhash64(src) < xxhash64(dst), src_layer > dst_layer)"
    predecessors = (
        layers.join_ends(graph.edges)
        .selectExpr(
            f"if({src_first}, dst, src) AS id", f"if({src_first}, src, dst) AS neighbor"
        )
        .unionByName(layers.table, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.expr("max(layer) AS layer"),
            F.expr("collect_list(neighbor) AS earlier"),
            F.expr("count(1) AS n_entries"),
        )
    )
    lookup = Lookup(predecessors, graph.n_vertices + graph.n_edges)
    ranked = with_running_sum(
        lookup, [], [F.desc("layer"), F.xxhash64("id")], "n_entries"
    )
    return ranked.selectExpr(
        "id", "running AS rank", "earlier", "array()::array<int> AS taken"
    )


def _propagate_colors(pending: DataFrame, colored: Lookup) -> DataFrame:
    """Remove newly coloured neighbours from ``earlier`` and add their colours to ``taken``."""
    exploded = pending.selectExpr(
        "id", "rank", "taken", "posexplode(earlier) AS (place, neighbor)"
    )
    exploded = exploded.withColumn("taken", F.expr("if(place = 0, taken, NULL)")).drop(
        "place"
    )
    return (
        colored.select("id AS neighbor", "color")
        .join(exploded, "neighbor", "left")
        .groupBy("id", "rank")
        .agg(
            F.expr("collect_list(if(color IS NULL, neighbor, NULL)) AS earlier"),
            F.expr(
                "array_union(flatten(collect_list(taken)), collect_set(color)) AS taken"
            ),
        )
    )


def _color_block(block: pa.Table) -> pa.Table:
    """Add ``color``, which is null if an earlier neighbour is in another block or uncoloured."""
    block, colors = block.sort_by("rank"), {}
    for vertex, predecessors, taken in zip(
        *(block[name].to_pylist() for name in ("id", "earlier", "taken"))
    ):
        used = {*taken, *map(colors.get, predecessors)}
        available = (color for color in itertools.count() if color not in used)
        colors[vertex] = None if None in used else next(available)
    return block.append_column("color", pa.array(colors.values(), pa.int32())).cast(
        _COLORED_BLOCK_SCHEMA
    )
