"""Tests that approximate queries stay within their documented error bounds."""

from collections import defaultdict
from statistics import mean

import pytest

from knotwork.queries import estimates
from tests.support import brute_force
from tests.support.frames import collect_as_dict


def test_triangle_total(spark, tables):
    (row,) = estimates.approx_triangle_total(spark, tables.folder).collect()
    assert row.n_edges == len(tables.canonical)
    assert row.estimate == pytest.approx(
        brute_force.count_triangles(tables.canonical), rel=0.05
    )


def test_vertex_triangles(spark, tables):
    expected = brute_force.triangle_counts(tables.canonical)
    rows = estimates.approx_vertex_triangles(spark, tables.folder).collect()
    errors = {row.id: abs(row.estimate - expected[row.id]) for row in rows}
    within_tolerance = [
        errors[vertex] <= 0.25 * n for vertex, n in expected.items() if n >= 100
    ]

    assert collect_as_dict(rows, "degree") == brute_force.degrees(tables.canonical)
    assert all(0 <= row.estimate <= row.degree * (row.degree - 1) / 2 for row in rows)
    assert sum(errors.values()) <= 0.25 * sum(expected.values())
    assert sum(within_tolerance) >= 0.95 * len(within_tolerance)


def test_clustering_by_degree(spark, tables):
    triangles = brute_force.triangle_counts(tables.canonical)
    bands = defaultdict(list)
    for vertex, d in brute_force.degrees(tables.canonical).items():
        if d > 1:
            bands[1 << d.bit_length() - 1].append(2 * triangles[vertex] / (d * (d - 1)))
    rows = estimates.approx_clustering_by_degree(spark, tables.folder).collect()

    assert collect_as_dict(rows, "n_vertices", "band") == {
        band: len(bands[band]) for band in bands
    }
    expected = {band: mean(values) for band, values in bands.items()}
    assert collect_as_dict(rows, "mean_clustering", "band") == pytest.approx(
        expected, abs=0.02
    )


def test_community_reach(spark, tables):
    neighbors = brute_force.build_neighbor_sets(tables.canonical)
    members = defaultdict(set)
    for vertex, community in tables.filed_under(neighbors).items():
        members[community].add(vertex)
    rows = estimates.approx_community_reach(spark, tables.folder).collect()

    assert sorted(row[:2] for row in rows) == sorted(
        (c, h) for c in members for h in (1, 2)
    )
    for row in rows:
        reached = members[row.community]
        for _ in range(row.hops):
            reached = reached.union(*(neighbors[vertex] for vertex in reached))
        assert row.n_members == len(members[row.community]) <= row.reach
        assert row.reach == pytest.approx(len(reached), rel=0.1 * (row.hops - 1))
