"""Optimal binary labelling of a graph's nodes via a minimum s-t cut (Greig et al. 1989)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def solve_min_cut(
    terminals: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut.

    A positive terminal capacity is an edge from the source to the node, and a negative one is an
    edge from the node to the sink. ``edges`` are undirected ``(node, node, capacity)`` tuples.
    Ties are broken in favor of the cut with the fewest nodes on the source side.

    Each node pushes its excess flow along shortest augmenting paths. Once no path remains, every
    node it can reach is permanently disconnected from the sink and is skipped in later searches.
    """
    excess = list(terminals)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    is_source_side = [False] * len(excess)

    def find_augmenting_path(start: int) -> list[int]:
        """Return a shortest augmenting path in reverse order, ending at ``start``.

        If there is none, mark all visited nodes as source-side and return an empty list.
        """
        parent, queue = {start: start}, [start]
        for node in queue:
            if excess[node] < 0:
                path = [node]
                while path[-1] != start:
                    path.append(parent[path[-1]])
                return path
            for neighbor, residual_capacity in residual[node].items():
                if (
                    residual_capacity
                    and neighbor not in parent
                    and not is_source_side[neighbor]
                ):
                    parent[neighbor] = node
                    queue.append(neighbor)
        for node in queue:
            is_source_side[node] = True
        return []

    for start in range(len(excess)):
        while excess[start] > 0 and (path := find_augmenting_path(start)):
            path_edges = list(zip(path[1:], path))
            flow = min(
                excess[start],
                -excess[path[0]],
                *(residual[u][v] for u, v in path_edges),
            )
            excess[start] -= flow
            excess[path[0]] += flow
            for u, v in path_edges:
                residual[u][v] -= flow
                residual[v][u] += flow
    return is_source_side
