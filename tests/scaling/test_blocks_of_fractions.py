"""Tests that block-based scores stay exact when fractional weights are scaled to large integers."""

import numpy as np

from knotwork.louvain import blocks
from knotwork.louvain.level import Level
from knotwork.louvain.method import build_next_level
from knotwork.plans.adjacency import Adjacency
from knotwork.plans.parcels import pack_arrays
from tests.scaling.test_blocks import HUB_GRAPH, snapshot_level
from tests.support.frames import make_df


def test_block_scores_match_row_scores_beyond_64_bits(spark, request, monkeypatch):
    rows = [(src, dst, 0.1 + src * dst % 7 / 3) for src, dst in HUB_GRAPH]
    edges = make_df(spark, rows, "src bigint, dst bigint, weight double")
    expected = build_next_level(Level.bottom(edges, number=1))
    assert expected.graphs.total("score") > 2**64
    request.getfixturevalue("in_blocks")
    monkeypatch.delattr(Adjacency, "gather")
    assert snapshot_level(
        build_next_level(Level.bottom(edges, number=1))
    ) == snapshot_level(expected)


def test_messages_do_not_repeat_large_totals_per_link():
    rng = np.random.default_rng(0)
    labels = np.sort(rng.integers(2**62, size=200))
    totals = rng.integers(2**56, size=200)
    src, dst = np.nonzero(np.triu(rng.random((200, 200)) < 0.3))
    messages = list(
        blocks._build_link_messages(3, labels, totals, src, dst, np.ones_like(src))
    )
    assert sum(len(pack_arrays(*message.arrays)) for message in messages) < 4 * len(src)
    sent_links = [
        link
        for msg_labels, msg_totals, a, b, _ in (message.arrays for message in messages)
        for link in zip(msg_labels[a], msg_totals[a], msg_labels[b], msg_totals[b])
    ]
    assert sorted(sent_links) == sorted(
        zip(labels[src], totals[src], labels[dst], totals[dst])
    )
