"""Trusses of a large graph are computed without joining triangles to their edges."""

import pytest

from knotwork.operators import trusses
from knotwork.plans import polls
from knotwork.plans.limits import BROADCAST_ROWS
from tests.support import brute_force, shapes
from tests.support.frames import make_edges_df, settings, collect_sorted

TUBE = shapes.unit_weight_edges(
    (a, a + step) for a in range(200, 216) for step in (1, 4, 5)
)
EDGES = (
    shapes.planted_partition(3, 10, inside=0.6, between=0.05)
    | shapes.star(99, range(30))
    | TUBE
)


@pytest.fixture(params=["to the end", "with chains left over"])
def polled(spark, no_single_task, monkeypatch, request):
    monkeypatch.setattr(polls, "partitions_for", lambda *_: 2)
    if request.param == "to the end":
        monkeypatch.delattr(trusses, "_count_sides")
        monkeypatch.delattr(trusses, "_with_strength")
    else:
        monkeypatch.setattr(polls, "_PLAIN_STEPS", 1)
    with settings(spark, {BROADCAST_ROWS.key: "100"}):
        yield


def test_distributed_truss_numbers_match_brute_force(spark, polled):
    expected = dict.fromkeys(EDGES, 2)
    for k in range(3, 15):
        expected |= dict.fromkeys(brute_force.k_truss(EDGES, k), k)
    result_df = trusses.truss_numbers(make_edges_df(spark, EDGES))
    assert collect_sorted(result_df) == sorted(
        (*edge, k) for edge, k in expected.items()
    )


@pytest.mark.parametrize("k", [4, 40])
def test_distributed_truss_edges_match_brute_force(spark, polled, k):
    expected = sorted(
        (*edge, support) for edge, support in brute_force.k_truss(EDGES, k).items()
    )
    assert (
        collect_sorted(trusses.truss_edges(make_edges_df(spark, EDGES), k)) == expected
    )
