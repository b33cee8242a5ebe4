"""Tests that VotingEngine counts all votes across blocks without shuffling its cached tables."""

import re
from collections import Counter

import numpy as np

from knotwork.plans import polls
from knotwork.plans.joins import Lookup
from tests.support.frames import make_df, collect_as_dict, make_raw_edges_df


def test_aggregates_votes_across_blocks(spark, monkeypatch, capsys):
    monkeypatch.setattr(polls, "partitions_for", lambda *_: 3)
    ids = [-(2**63), 2**63 - 1, *range(-20, 20)]
    edges = [(7, other) for other in ids] * 2 + list(zip(ids, ids[1:]))
    degrees = Counter(vertex for edge in edges for vertex in edge)
    expected = Counter()
    for src, dst in edges:
        expected[src] += degrees[dst] + dst % 1000
        expected[dst] += degrees[src] + src % 1000

    with polls.VotingEngine(
        Lookup.of(make_raw_edges_df(spark, edges).repartition(2)), ["src", "dst"]
    ) as engine:
        result = engine.settle(
            lambda ids, degrees: degrees + ids % 1000,
            lambda values: values[::-1],
            lambda values, targets, votes, counts: np.bincount(
                targets, votes * counts, len(values)
            ),
            n_steps=1,
        )
        assert collect_as_dict(result.values, "value") == expected
        state = make_df(spark, [(0, 0), (0, -1)], "home int, sender int")
        engine._step(state.selectExpr("*", "X'00' AS data"), None, None).explain()
    # Strip InMemoryRelation lines, which describe how each cached table was populated.
    plan = re.sub(r"(?m)^(\W+)InMemoryRelation.*", "", capsys.readouterr().out)
    assert (
        len(re.findall(r"Sort \[home.*\n(?:\W+Project.*\n)?\W+InMemoryTableScan", plan))
        == 2
    )
