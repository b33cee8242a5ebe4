"""Count triangles in a graph's dense core using bitsets.

Intersecting two out-neighbour lists takes time linear in their length, which in a dense core is a
large fraction of the core's size. Instead, core vertices are renumbered from 0 and each
neighbourhood is stored as one bit per core vertex. This tests and counts 64 candidate common
neighbours at a time without materialising a row per triangle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.functions.pairs import explode_both_directions
from knotwork.operators.stored_graph import StoredGraph
from knotwork.plans.checkpoints import checkpoint
from knotwork.plans.joins import Lookup
from knotwork.plans.limits import ELEMENTS_PER_ROW
from knotwork.plans.ordering import with_running_sum

# Intersecting one bitset word costs about as much as intersecting this many list entries.
_ENTRIES_PER_WORD = 2

# Bitsets must save this many list entries per edge of the whole graph to offset their build cost.
MIN_SAVED_ENTRIES = 64


def find_dense_core(graph: StoredGraph, out_lists: Lookup) -> Lookup | None:
    """Return ``(id, number)`` for the high-degree core that maximises the savings from bitsets.

    Returns ``None`` if the savings are too small. ``out_lists`` holds the graph's out-neighbour
    lists. Edges point towards higher degrees, so a core vertex's list stays within the core.
    """
    # Bucket degrees on a log scale, eight bands per doubling, to collect at most 512 rows.
    bands = (
        graph.degrees.table.join(
            out_lists.table.selectExpr("id", "size(out) AS n_out"), "id", "left"
        )
        .fillna({"n_out": 0})
        .groupBy(F.expr("int(8 * log2(degree)) AS band"))
        .agg(
            F.min("degree"), F.count("*"), F.sum("n_out"), F.expr("sum(pow(n_out, 2))")
        )
    )
    n_vertices = n_edges = n_entries = 0
    savings = {}
    for _, degree, *counts in sorted(bands.collect(), reverse=True):
        n_vertices, n_edges, n_entries = map(
            sum, zip((n_vertices, n_edges, n_entries), counts)
        )
        savings[degree] = n_entries - _ENTRIES_PER_WORD * n_edges * math.ceil(
            n_vertices / 64
        )
    min_degree = max(savings, key=savings.get)
    if savings[min_degree] < MIN_SAVED_ENTRIES * graph.n_edges:
        return None
    core = Lookup.of(
        graph.degrees.where(f"degree >= {min_degree}").select("id", "1 AS n").table
    )
    numbered = with_running_sum(core, [], ["id"], "n")
    return Lookup.of(numbered.selectExpr("id", "running - 1 AS number"))


def core_triangle_counts(graph: StoredGraph, core: Lookup) -> DataFrame:
    """Return ``(id, triangles)``, counting only triangles entirely within the numbered core."""
    core_edges = core.join_ends(graph.edges.select("src", "dst"))
    edges = checkpoint(core_edges.repartition(graph.n_partitions, "src", "dst"))
    n_words = math.ceil(core.size / 64)
    zero_words = core.table.selectExpr(
        "id", f"explode(sequence(0L, {n_words - 1}))", "0L"
    )
    bitsets = checkpoint(
        edges.select(explode_both_directions(["number"]))
        .selectExpr(
            "id",
            "neighbor_number div 64 AS word_no",
            "shiftleft(1L, int(neighbor_number % 64)) AS bits",
        )
        .union(zero_words)
        .groupBy("id", "word_no")
        .agg(F.expr("bit_or(bits) AS bits"))
        .groupBy("id")
        .agg(F.expr("sort_array(collect_list(struct(word_no, bits))).bits AS words"))
    )
    popcounts = "zip_with(src_words, dst_words, (a, b) -> bit_count(a & b))"
    # Halve the sum because each triangle is counted on two of a vertex's incident edges.
    return (
        Lookup(bitsets, core.size * (1 + n_words // ELEMENTS_PER_ROW))
        .join_ends(edges.select("src", "dst"))
        .selectExpr(
            "src",
            "dst",
            f"aggregate({popcounts}, 0L, (total, n) -> total + n) AS n_shared",
        )
        .selectExpr("explode(array(src, dst)) AS id", "n_shared")
        .groupBy("id")
        .agg(F.expr("sum(n_shared) div 2 AS triangles"))
    )
