"""Tests that giant strongly connected components are found without joining labels to edges."""

from unittest.mock import Mock

import pytest

from knotwork.operators import cycles
from knotwork.plans import polls
from knotwork.plans.limits import BROADCAST_ROWS
from tests.support import brute_force
from tests.support.frames import collect_as_dict, make_raw_edges_df, settings

TWO_LARGE_COMPONENTS = [
    (a + n, (a * b + 1) % 31 + n)
    for n in (0, 100)
    for a in range(31)
    for b in (1, 2, 3)
]
SMALL_RING = [(200, 201), (201, 202), (202, 200)]
ARCS = [
    *TWO_LARGE_COMPONENTS,
    *SMALL_RING,
    (5, 200),
    (202, 105),
    (-2, -1),
    (-1, 0),
    (100, 300),
]


@pytest.fixture
def search(spark, no_single_task, monkeypatch):
    monkeypatch.setattr(
        cycles, "_first_reached", spy := Mock(wraps=cycles._first_reached)
    )
    with settings(spark, {BROADCAST_ROWS.key: "80"}):
        yield spy


def test_only_small_components_fall_back_to_joins(spark, search, monkeypatch):
    monkeypatch.setattr(polls, "partitions_for", lambda *_: 2)
    monkeypatch.setattr(cycles, "_N_PIVOTS", 40)
    actual = collect_as_dict(
        cycles.strongly_connected_components(make_raw_edges_df(spark, ARCS)),
        "cycle_group",
    )
    assert actual == brute_force.cycle_groups(ARCS)
    assert [call.args[0].size for call in search.call_args_list] == [len(SMALL_RING)]


def test_unconverged_labels_do_not_split_components(spark, search, monkeypatch):
    monkeypatch.setattr(polls, "_PLAIN_STEPS", 1)
    actual = collect_as_dict(
        cycles.strongly_connected_components(make_raw_edges_df(spark, ARCS)),
        "cycle_group",
    )
    assert actual == brute_force.cycle_groups(ARCS)
