"""Multi-source shortest paths with no limit on path length."""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knotwork.operators.components import compute_locality_keys
from knotwork.operators.stored_graph import Graph, StoredGraph
from knotwork.plans.adjacency import Adjacency
from knotwork.plans.checkpoints import checkpoint, checkpoint_with_metrics
from knotwork.plans.joins import Lookup, salted_join
from knotwork.plans.limits import iter_block_sizes
from knotwork.plans.ordering import with_running_sum
from knotwork.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# BFS depth before switching to block search. In a graph with hubs, nearly all vertices are
# within this many hops, and the rest are on long chains.
_PLAIN_STEPS = 24

# Approximate number of sources per block search task.
_SOURCES_PER_TASK = 8


def shortest_paths(edges: Graph, sources: DataFrame) -> DataFrame:
    """Return ``(source, id, hops, next_id)`` for each source ``id`` and each vertex it reaches.

    ``next_id`` is the smallest neighbour one hop closer to the source, or null at the source
    itself. Sources are deduplicated, and those not in the graph produce no rows.

    A single breadth-first search (BFS) covers all sources. Each source is one bit of the 64-bit
    ``bits`` word, so one row propagates up to 64 sources along an edge. Each iteration shuffles
    only the last two layers, since earlier layers cannot be adjacent to the next one.
    """
    graph = StoredGraph.of(edges)
    source_bits = _assign_source_bits(
        sources.select("id").distinct().join(graph.degrees.table, "id", "semi")
    )
    layers = [
        source_bits.select(
            "id", "word_no", "bits", "bigint(NULL) AS next_id", "0 AS hops"
        )
    ]
    n_words = max(1, math.ceil(source_bits.size / 64)) * graph.n_vertices
    with Adjacency(graph.neighbor_rows(), 2 * graph.n_edges, n_words) as adjacency:
        while layers[-1].size and len(layers) <= _PLAIN_STEPS:
            known = _union_layers(layers[-2:])
            layers.append(
                Lookup.of(_next_layer(adjacency, layers[-1].table, known, len(layers)))
            )
    short_paths = _expand_per_source(layers, source_bits)
    if not layers[-1].size:
        return short_paths
    pruned_graph = _prune_finished_vertices(graph, layers)
    distances = _far_hops(
        pruned_graph, _expand_per_source(layers[-2:], source_bits), source_bits.size
    )
    predecessors = distances.selectExpr("source", "id AS neighbor", "hops + 1 AS hops")
    next_hops = (
        salted_join(pruned_graph.neighbor_rows(), predecessors, "neighbor")
        .groupBy("source", "id", "hops")
        .agg(F.expr("min(neighbor) AS next_id"))
    )
    long_paths = distances.where(f"hops > {_PLAIN_STEPS}")
    return short_paths.union(
        checkpoint(next_hops.join(long_paths, ["source", "id", "hops"], "semi"))
    )


def _assign_source_bits(ids: DataFrame) -> Lookup:
    """Return ``(id, word_no, bits)``, assigning a unique bit to each of the distinct ids."""
    numbered = with_running_sum(
        Lookup.of(ids.selectExpr("id", "1 AS n")), [], ["id"], "n"
    )
    bit = "shiftleft(1L, int((running - 1) % 64))"
    return Lookup.of(
        numbered.selectExpr("id", "(running - 1) div 64 AS word_no", f"{bit} AS bits")
    )


def _union_layers(layers: list[Lookup]) -> DataFrame:
    return reduce(DataFrame.union, [layer.table for layer in layers])


def _expand_per_source(layers: list[Lookup], source_bits: Lookup) -> DataFrame:
    return (
        source_bits.select("id AS source", "word_no", "bits AS own_bit")
        .join(_union_layers(layers), "word_no")
        .where("bits & own_bit <> 0")
        .select("source", "id", "hops", "next_id")
    )


def _next_layer(
    adjacency: Adjacency, last: DataFrame, known: DataFrame, hops: int
) -> DataFrame:
    """Compute the next BFS layer, choosing the smallest predecessor for each newly seen source.

    Neighbours with identical source bits are aggregated first, so even a hub's window is small.
    """
    frontier = last.groupBy("id", "word_no").agg(F.expr("bit_or(bits) AS bits"))
    window = Window.partitionBy("id", "word_no").orderBy(F.asc_nulls_first("next_id"))
    seen_bits = F.bit_or("bits").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        adjacency.gather(frontier)
        .groupBy("id", "word_no", "bits")
        .agg(F.expr("min(neighbor) AS next_id"))
        .union(known.selectExpr("id", "word_no", "bits", "NULL"))
        .withColumn("taken", F.coalesce(seen_bits, F.lit(0)))
        .selectExpr(
            "id", "word_no", "bits & ~taken AS bits", "next_id", f"{hops} AS hops"
        )
        .where("next_id IS NOT NULL AND bits <> 0")
    )


def _prune_finished_vertices(graph: StoredGraph, layers: list[Lookup]) -> StoredGraph:
    """Remove the vertices that every active search has already expanded."""
    active_sources = Lookup.of(
        layers[-1].table.groupBy("word_no").agg(F.expr("bit_or(bits) AS going"))
    )
    finished_vertices = Lookup.of(
        active_sources.join(_union_layers(layers[:-1]), "word_no")
        .groupBy("id", "word_no", "going")
        .agg(F.expr("bit_or(bits) AS bits"))
        .where("going & ~bits = 0")
        .groupBy("id")
        .count()
        .where(f"count = {active_sources.size}")
    )
    flagged = finished_vertices.join_ends(graph.edges.select("src", "dst"), "left")
    return StoredGraph.of(
        flagged.where("coalesce(src_count, dst_count) IS NULL")["src", "dst"]
    )


def _far_hops(graph: StoredGraph, rim: DataFrame, n_sources: int) -> DataFrame:
    """Return ``(source, id, hops)`` for the last two BFS layers (``rim``) and all later ones.

    The graph is partitioned into bounded blocks of connected vertices. Each task searches its
    whole block from the vertices whose distance just decreased, so a path needs one iteration
    per block it crosses.
    """
    rows = _build_locality_adjacency(graph)
    batch_sql = (
        f"pmod(xxhash64(source), {math.ceil(n_sources / _SOURCES_PER_TASK)}) AS batch"
    )
    known = rim.selectExpr("source", "id", "hops", f"hops = {_PLAIN_STEPS} AS is_new")
    for size in iter_block_sizes(rim.sparkSession):
        block_edges = rows.selectExpr(f"place div {size} AS block", "id", "neighbor")
        vertex_blocks = block_edges.select("id", "block").distinct()
        block_distances = checkpoint(
            known.selectExpr("*", batch_sql).join(vertex_blocks, "id")
        )
        active_tasks = Lookup.of(
            block_distances.where("is_new").select("block", "batch").distinct()
        )
        task_key = F.col("block"), F.col("batch")
        updates = (
            active_tasks.join(block_distances, ["block", "batch"], "semi")
            .groupBy(*task_key)
            .cogroup(active_tasks.join(block_edges, "block").groupBy(*task_key))
            .applyInArrow(_search_block, "source bigint, id bigint, hops int")
        )
        known, metrics = checkpoint_with_metrics(
            updates.unionByName(
                known.withColumn("before", F.col("hops")), allowMissingColumns=True
            )
            .groupBy("source", "id")
            .agg(
                F.expr("min(hops) AS hops"),
                F.expr("NOT min(hops) <=> min(before) AS is_new"),
            ),
            n_new="count_if(is_new)",
        )
        if not metrics["n_new"]:
            break
    return known.drop("is_new")


def _build_locality_adjacency(graph: StoredGraph) -> DataFrame:
    """Return ``(id, neighbor, place)``, where ``place`` is a position in locality order.

    Each vertex's rows are hashed across a range of positions as wide as its degree.
    """
    with_locality = Lookup(
        graph.degrees.join(compute_locality_keys(graph.edges), "id"), graph.n_vertices
    )
    end_offsets = Lookup.of(
        with_running_sum(with_locality, [], ["locality", "id"], "degree").drop(
            "locality"
        )
    )
    position_sql = "running - 1 - pmod(xxhash64(neighbor), degree) AS place"
    return checkpoint(
        end_offsets.join(graph.neighbor_rows(), "id").selectExpr(
            "id", "neighbor", position_sql
        )
    )


def _search_block(known: pa.Table, rows: pa.Table) -> pa.Table:
    """Run Dijkstra's algorithm per source within one block and return the improved distances."""
    neighbors = defaultdict(list)
    for vertex, neighbor in zip(rows["id"].to_pylist(), rows["neighbor"].to_pylist()):
        neighbors[vertex].append(neighbor)
    parts = [known.select(["source", "id", "hops"]).slice(0, 0)]
    for source in known.filter(known["is_new"])["source"].unique().to_pylist():
        reached = known.filter(known["source"].to_numpy() == source)
        distances = dict(zip(reached["id"].to_pylist(), reached["hops"].to_pylist()))
        heap = sorted(
            (distances[v], v)
            for v in reached.filter(reached["is_new"])["id"].to_pylist()
        )
        improved = {}
        while heap:
            hops, vertex = heapq.heappop(heap)
            for neighbor in neighbors.get(vertex, ()):
                if hops + 1 < distances.get(neighbor, math.inf):
                    distances[neighbor] = improved[neighbor] = hops + 1
                    heapq.heappush(heap, (hops + 1, neighbor))
        columns = [[source] * len(improved), list(improved), list(improved.values())]
        parts.append(pa.table(columns, schema=parts[0].schema))
    return pa.concat_tables(parts)
