"""Unoptimized reference implementations that follow the definitions directly."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable
from fractions import Fraction

import numpy as np

from tests.support.shapes import Edges

Labels = dict[int, int]


def build_neighbor_sets(pairs: Iterable[tuple]) -> dict:
    neighbors = defaultdict(set)
    for a, b in pairs:
        neighbors[a] |= {b} - {a}
        neighbors[b] |= {a} - {b}
    return dict(neighbors)


def degrees(edges: Edges) -> Counter:
    degree = Counter()
    for (a, b), weight in edges.items():
        degree[a] += weight
        degree[b] += weight
    return degree


def edge_support(edges: Edges) -> dict[tuple[int, int], int]:
    neighbors = build_neighbor_sets(edges)
    return {(a, b): len(neighbors[a] & neighbors[b]) for a, b in edges}


def triangle_counts(edges: Edges) -> dict[int, int]:
    return {
        vertex: support // 2 for vertex, support in degrees(edge_support(edges)).items()
    }


def count_triangles(edges: Edges) -> int:
    return sum(edge_support(edges).values()) // 3


def components(pairs: Iterable[tuple]) -> dict:
    """Map each vertex to the minimum id in its connected component."""
    neighbors, labels = build_neighbor_sets(pairs), {}
    for root in sorted(neighbors):
        stack = [root]
        while stack:
            vertex = stack.pop()
            if vertex not in labels:
                labels[vertex] = root
                stack.extend(neighbors[vertex])
    return labels


def shortest_paths(edges: Edges, sources: Iterable) -> list[tuple]:
    """Return sorted ``(source, vertex, hops, smallest predecessor)`` tuples using BFS."""
    neighbors, rows = build_neighbor_sets(edges), []
    for source in neighbors.keys() & set(sources):
        hops, queue = {source: 0}, [source]
        for vertex in queue:
            unvisited = [
                neighbor for neighbor in neighbors[vertex] if neighbor not in hops
            ]
            hops |= dict.fromkeys(unvisited, hops[vertex] + 1)
            queue += unvisited
        for vertex, distance in hops.items():
            predecessors = (
                neighbor for neighbor in neighbors[vertex] if hops[neighbor] < distance
            )
            rows.append((source, vertex, distance, min(predecessors, default=None)))
    return sorted(rows)


def maximal_cliques(edges: Edges) -> list[list[int]]:
    """Return the sorted maximal cliques of size three or more, built one vertex at a time."""
    neighbors = build_neighbor_sets(edges)
    cliques_by_vertex = {}
    for vertex in sorted(neighbors, key=lambda vertex: -len(neighbors[vertex])):
        visited = {v for v in neighbors[vertex] if v in cliques_by_vertex}
        candidates = {
            clique & visited for v in visited for clique in cliques_by_vertex[v]
        } or {frozenset()}
        cliques_by_vertex[vertex] = set()
        for candidate in candidates:
            if not any(candidate < other for other in candidates):
                for member in candidate | {vertex}:
                    cliques_by_vertex[member].discard(candidate)
                    cliques_by_vertex[member].add(candidate | {vertex})
    cliques = {
        clique
        for vertex_cliques in cliques_by_vertex.values()
        for clique in vertex_cliques
    }
    return sorted(sorted(clique) for clique in cliques if len(clique) > 2)


def cycle_groups(arcs: Iterable[tuple[int, int]]) -> Labels:
    """Map each vertex to the minimum id in its strongly connected component."""
    successors, reachable = defaultdict(set), {}
    for a, b in arcs:
        successors[a].add(b)
        reachable[a], reachable[b] = {a}, {b}
    for visited in reachable.values():
        stack = list(visited)
        while stack:
            unvisited = successors[stack.pop()] - visited
            visited |= unvisited
            stack += unvisited
    return {
        v: min(other for other in reachable[v] if v in reachable[other])
        for v in reachable
    }


def core_numbers(edges: Edges) -> dict[int, int]:
    neighbors = build_neighbor_sets(edges)
    coreness = {}
    k = 0
    while neighbors:
        k += 1
        stack = list(neighbors)
        while stack:
            vertex = stack.pop()
            if vertex in neighbors and len(neighbors[vertex]) <= k:
                coreness[vertex] = k
                for neighbor in neighbors.pop(vertex):
                    neighbors[neighbor].remove(vertex)
                    stack.append(neighbor)
    return coreness


def k_truss(edges: Edges, k: int) -> dict[tuple[int, int], int]:
    while True:
        supported_edges = {
            edge: n for edge, n in edge_support(edges).items() if n >= k - 2
        }
        if len(supported_edges) == len(edges):
            return supported_edges
        edges = supported_edges


def propagate_labels(edges: Edges, n_steps: int) -> Labels:
    neighbors = build_neighbor_sets(edges)
    labels = {vertex: vertex for vertex in neighbors}
    for _ in range(n_steps):
        label_counts = {
            v: Counter(labels[u] for u in {v, *neighbors[v]}) for v in neighbors
        }
        labels = {
            v: max((n, label) for label, n in label_counts[v].items())[1]
            for v in neighbors
        }
    return labels


def personalized_page_ranks(
    edges: Edges, seeds: Iterable[int], restart_prob: float
) -> dict[int, dict[int, float]]:
    ids, endpoints = np.unique(
        np.array(list(edges), dtype=np.int64), return_inverse=True
    )
    sources = endpoints.ravel()
    targets = endpoints.reshape(-1, 2)[:, ::-1].ravel()
    degree, scores_by_seed = np.bincount(sources), {}
    for seed in seeds:
        scores = personalization = (ids == seed).astype(float)
        for _ in range(120):
            propagated = np.bincount(targets, (scores / degree)[sources])
            scores = restart_prob * personalization + (1 - restart_prob) * propagated
        scores_by_seed[seed] = dict(zip(ids.tolist(), scores))
    return scores_by_seed


def page_ranks(arcs: list[tuple[int, int]], damping: float) -> dict[int, float]:
    ids, endpoints = np.unique(np.array(arcs, dtype=np.int64), return_inverse=True)
    sources, targets = endpoints.reshape(-1, 2).T
    out_degree = np.bincount(sources, minlength=len(ids))
    scores = np.ones(len(ids))
    for _ in range(200):
        propagated = damping * np.bincount(
            targets, scores[sources] / out_degree[sources], len(ids)
        )
        scores = propagated + 1 - propagated.sum() / max(len(ids), 1)
    return dict(zip(ids.tolist(), scores))


def contract(edges: Edges, labels: Labels) -> Edges:
    contracted = Counter()
    for (a, b), weight in edges.items():
        contracted[min(labels[a], labels[b]), max(labels[a], labels[b])] += weight
    return dict(contracted)


def modularity(edges: Edges, labels: Labels, resolution: float = 1) -> Fraction:
    contracted = contract(edges, labels)
    volume = Fraction(2 * sum(contracted.values()))
    return sum(
        2 * Fraction(contracted.get((label, label), 0)) / volume
        - Fraction(resolution) * (Fraction(total) / volume) ** 2
        for label, total in degrees(contracted).items()
    )


def best_merge_gain(edges: Edges, labels: Labels, resolution: float = 1) -> float:
    """Return the maximum modularity gain from merging two adjacent communities."""
    contracted = contract(edges, labels)
    totals = degrees(contracted)
    volume = 2 * sum(contracted.values())
    gains = (
        2 * (volume * weight - resolution * totals[a] * totals[b]) / volume**2
        for (a, b), weight in contracted.items()
        if a != b
    )
    return max(gains, default=0)


def best_move_gain(edges: Edges, labels: Labels) -> int:
    """Return the best unnormalized gain from moving a vertex to an adjacent or new community."""
    neighbors = build_neighbor_sets(edges)
    degree = degrees(edges)
    totals = degrees(contract(edges, labels))
    volume = degree.total()
    best_gain = 0
    for vertex, current in labels.items():
        weights = Counter({current: 0})
        for neighbor in neighbors[vertex]:
            weights[labels[neighbor]] += edges[
                min(vertex, neighbor), max(vertex, neighbor)
            ]
        gains = {
            c: volume * weight - degree[vertex] * totals[c]
            for c, weight in weights.items()
        }
        baseline = gains.pop(current) + degree[vertex] ** 2
        best_gain = max(best_gain, max([0, *gains.values()]) - baseline)
    return best_gain


def greedy_matching(edges: Edges) -> list[tuple[int, int]]:
    """Select edges with two unmatched endpoints, by descending weight and then ascending ids."""
    matching, matched_vertices = [], set()
    for pair in sorted(edges, key=lambda pair: (-edges[pair], pair)):
        if matched_vertices.isdisjoint(pair):
            matching.append(pair)
            matched_vertices.update(pair)
    return matching


def serial_sweep(edges: Edges, labels: Labels, resolution: float = 1) -> Labels:
    """Move each vertex, in id order, to the adjacent community with the highest positive gain."""
    labels = dict(labels)
    neighbors = build_neighbor_sets(edges)
    degree = degrees(edges)
    totals = degrees(contract(edges, labels))
    volume = degree.total()
    for vertex in sorted(neighbors):
        current, weights = labels[vertex], Counter()
        for neighbor in neighbors[vertex]:
            weights[labels[neighbor]] += edges[
                min(vertex, neighbor), max(vertex, neighbor)
            ]
        totals[current] -= degree[vertex]
        penalty = resolution * degree[vertex]
        candidates = [
            (penalty * totals[c] - volume * weights[c], c != current, c)
            for c in weights
        ]
        labels[vertex] = min([(0, False, current), *candidates])[2]
        totals[labels[vertex]] += degree[vertex]
    return labels


def serial_louvain(
    edges: Edges,
    target: int = 1,
    initial_labels: Labels | None = None,
    resolution: float = 1,
) -> Labels:
    """Run Louvain with one serial sweep per level, as a quality baseline."""
    labels = {vertex: vertex for vertex in degrees(edges)}
    level_labels = serial_sweep(edges, initial_labels or labels, resolution)
    while True:
        labels = {vertex: level_labels[label] for vertex, label in labels.items()}
        edges = contract(edges, level_labels)
        singletons = {label: label for label in level_labels.values()}
        if (
            len(singletons) <= target
            or (level_labels := serial_sweep(edges, singletons, resolution))
            == singletons
        ):
            return labels


def kmeans_cost(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = [points[labels == label] for label in set(labels)]
    return sum(len(cluster) * cluster.var(axis=0).sum() for cluster in clusters)


def best_kmeans_cost(points: np.ndarray, k: int, n_runs: int) -> float:
    """Return the lowest cost across ``n_runs`` converged k-means++ runs."""

    def squared_distances(centers) -> np.ndarray:
        return ((points[:, None] - np.array(centers)) ** 2).sum(axis=2)

    rng, costs = np.random.default_rng(0), []
    for _ in range(n_runs):
        centers = [rng.choice(points)]
        while len(centers) < k:
            min_distances = squared_distances(centers).min(axis=1)
            centers.append(rng.choice(points, p=min_distances / min_distances.sum()))
        labels = None
        while not np.array_equal(
            labels, labels := squared_distances(centers).argmin(axis=1)
        ):
            centers = [
                points[labels == label].mean(axis=0) for label in sorted(set(labels))
            ]
        costs.append(kmeans_cost(points, labels))
    return min(costs)


def area_under_curve(positives, negatives) -> float:
    """Return ROC AUC: the probability that a positive outscores a negative (ties count half)."""
    negatives = np.sort(negatives)
    doubled_ranks = np.searchsorted(negatives, positives) + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.mean() / 2 / len(negatives)
