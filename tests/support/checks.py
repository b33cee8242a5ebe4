"""Assertions shared across test modules."""

from __future__ import annotations

import math
from collections.abc import Callable
from types import ModuleType

import pytest
from pyspark.sql import DataFrame

from tests.support import brute_force
from tests.support.brute_force import Labels
from tests.support.frames import collect_as_dict, nulls_first, collect_sorted
from tests.support.shapes import Edges
from tests.support.tables import Tables

_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "BIGINT[]": "array<bigint>",
}


def discover_sql_queries(*modules: ModuleType) -> dict[str, tuple[Callable, str]]:
    """Return ``{name: (query, sql)}`` for queries with a ``<NAME>_SQL`` constant in their module."""
    return {
        name: (query, vars(module)[f"{name.upper()}_SQL"])
        for module in modules
        for name, query in vars(module).items()
        if f"{name.upper()}_SQL" in vars(module)
    }


def assert_matches_sql(result_df: DataFrame, tables: Tables, sql: str) -> None:
    reference = tables.database.sql(sql)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in reference.types
    ]
    assert result_df.dtypes == list(zip(reference.columns, types))
    found = collect_sorted(result_df)
    expected = sorted(reference.fetchall(), key=nulls_first)
    assert len(found) == len(expected)
    for row, expected_row in zip(found, expected):
        assert all(
            map(_values_match, row, expected_row)
        ), f"{row} should be {expected_row}"


def assert_labelled_by_min_id(labels: Labels) -> None:
    assert all(
        label <= vertex and labels[label] == label for vertex, label in labels.items()
    )


def assert_within_components(edges: Edges, labels: Labels) -> None:
    component = brute_force.components(edges)
    assert labels.keys() == component.keys()
    assert all(
        component[vertex] == component[label] for vertex, label in labels.items()
    )


def assert_connected(edges: Edges, labels: Labels) -> None:
    """Assert that each community is internally connected and labeled by its minimum vertex id."""
    internal_edges = [(a, b) for a, b in edges if labels[a] == labels[b]]
    assert brute_force.components([*internal_edges, *zip(labels, labels)]) == labels


def assert_locally_optimal(edges: Edges, labels: Labels) -> None:
    assert_louvain_quality(edges, labels, target=1)
    assert brute_force.best_move_gain(edges, labels) == 0


def assert_greedy_coloring(edges: Edges, rows: list) -> None:
    """Assert that each vertex has the lowest color unused by its neighbors.

    The color count must match the reported value and be at most ``2 * degeneracy + 1``.
    """
    colors = collect_as_dict(rows, "color")
    neighbors = brute_force.build_neighbor_sets(edges)
    assert colors.keys() == neighbors.keys()
    for vertex, color in colors.items():
        neighbor_colors = {colors[neighbor] for neighbor in neighbors[vertex]}
        assert color not in neighbor_colors and neighbor_colors >= set(range(color))
    n_colors = len(set(colors.values()))
    assert all(row["n_colors"] == n_colors for row in rows)
    assert n_colors <= 2 * max(brute_force.core_numbers(edges).values(), default=0) + 1


def assert_reported_modularity(rows: list, edges: Edges, labels: Labels) -> None:
    if rows:
        (reported,) = {row["modularity"] for row in rows}
        assert reported == pytest.approx(
            float(brute_force.modularity(edges, labels)), abs=1e-11
        )


def assert_louvain_quality(
    edges: Edges,
    labels: Labels,
    target: int,
    initial_labels: Labels | None = None,
    margin: float = 0.03,
    is_connected: bool = True,
) -> None:
    """Assert that every vertex is assigned and the communities are close to serial quality.

    Modularity may trail serial Louvain by at most ``margin``. If there are more than ``target``
    communities, no merge may improve it.
    """
    assert labels.keys() == brute_force.degrees(edges).keys()
    assert_labelled_by_min_id(labels)
    assert_within_components(edges, labels)
    if is_connected:
        assert_connected(edges, labels)
    if len(set(labels.values())) > target:
        has_int_weights = all(isinstance(weight, int) for weight in edges.values())
        assert brute_force.best_merge_gain(edges, labels) <= (
            0 if has_int_weights else 1e-12
        )
    baseline = brute_force.modularity(
        edges, brute_force.serial_louvain(edges, target, initial_labels)
    )
    assert float(brute_force.modularity(edges, labels)) >= float(baseline) - margin


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-14)
    return found == expected
