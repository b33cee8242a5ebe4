"""Tests that exact queries with no SQL equivalent match brute-force results."""

from collections import Counter

import pytest

from knotwork.queries import partitions, similarity
from tests.support import brute_force


def test_member_pages_list_every_vertex_once(spark, tables):
    assignment = tables.filed_under(brute_force.degrees(tables.multigraph))
    sizes = Counter(assignment.values())
    pages = partitions.community_member_pages(
        spark, tables.folder, page_size=8
    ).collect()

    actual = [(vertex, page.community) for page in pages for vertex in page.members]
    assert sorted(actual) == sorted(assignment.items())
    assert all(
        page.n_members == sizes[page.community] and len(page.members) < 30
        for page in pages
    )


def test_local_communities_are_within_tolerance(spark, tables):
    degree = brute_force.degrees(tables.canonical)
    component = brute_force.components(tables.canonical)
    seeds = {vertex for (vertex,) in tables.rows("FROM watchlist") if vertex in degree}
    rows = similarity.watchlist_local_communities(spark, tables.folder).collect()
    scores = {(row.watched_id, row.id): row.score for row in rows}

    assert len(scores) == len(rows)
    assert all(seed in seeds and component[seed] == component[v] for seed, v in scores)
    assert all(score > 0 for score in scores.values())
    for seed, ranks in brute_force.personalized_page_ranks(
        tables.canonical, seeds, 0.15
    ).items():
        for vertex, rank in ranks.items():
            assert abs(scores.get((seed, vertex), 0) - rank) <= 1e-4 * degree[vertex]
