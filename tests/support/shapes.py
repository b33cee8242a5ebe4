"""Small graphs with known properties, as ``{(src, dst): weight}`` with ``src <= dst``."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import combinations

Edges = dict[tuple[int, int], float]


def unit_weight_edges(pairs: Iterable[tuple[int, int]]) -> Edges:
    return {(min(pair), max(pair)): 1 for pair in pairs}


def clique(ids: Iterable[int]) -> Edges:
    return unit_weight_edges(combinations(ids, 2))


def path(ids: Iterable[int]) -> Edges:
    ids = list(ids)
    return unit_weight_edges(zip(ids, ids[1:]))


def star(center: int, leaves: Iterable[int]) -> Edges:
    return unit_weight_edges((center, leaf) for leaf in leaves)


def grid(side: int) -> Edges:
    rows = [range(side * row, side * (row + 1)) for row in range(side)]
    return unit_weight_edges(
        pair for line in (*rows, *zip(*rows)) for pair in path(line)
    )


def hypercube(n_dimensions: int) -> Edges:
    vertices = range(2**n_dimensions)
    return unit_weight_edges(
        (vertex, vertex ^ 1 << axis)
        for vertex in vertices
        for axis in range(n_dimensions)
    )


def scatter_ids(edges: Edges, keep_order: bool) -> Edges:
    """Relabel vertices with sparse random ids, optionally preserving their order."""
    old_ids = sorted({vertex for pair in edges for vertex in pair})
    new_ids = random.Random(0).sample(range(-(10**12), 10**12), len(old_ids))
    id_map = dict(zip(old_ids, sorted(new_ids) if keep_order else new_ids))
    return {
        tuple(sorted((id_map[a], id_map[b]))): weight
        for (a, b), weight in edges.items()
    }


def permute_ids(edges: Edges) -> Edges:
    """Relabel vertices with a random permutation of the existing ids."""
    old_ids = sorted({vertex for pair in edges for vertex in pair})
    id_map = dict(zip(old_ids, random.Random(0).sample(old_ids, len(old_ids))))
    return {
        tuple(sorted((id_map[a], id_map[b]))): weight
        for (a, b), weight in edges.items()
    }


def ring_of_cliques(n_cliques: int, size: int) -> Edges:
    n = n_cliques * size
    edges = unit_weight_edges(
        (start - 1, start % n) for start in range(size, n + 1, size)
    )
    for start in range(0, n, size):
        edges |= clique(range(start, start + size))
    return edges


def planted_partition(
    n_groups: int, size: int, inside: float, between: float, seed: int = 0
) -> Edges:
    """Generate a random graph with groups of consecutive ids.

    The edge probability is ``inside`` within a group and ``between`` across groups.
    """
    rand = random.Random(seed).random
    return unit_weight_edges(
        (a, b)
        for a, b in combinations(range(n_groups * size), 2)
        if rand() < (inside if a // size == b // size else between)
    )


DIAMOND = clique([1, 2, 3]) | clique([2, 3, 4])
BARBELL = clique([1, 2, 3]) | clique([4, 5, 6]) | path([3, 4])
