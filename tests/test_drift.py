"""Incremental Louvain recomputes communities only where the graph has changed."""

import random

import pytest
from knotwork.streaming.communities import CommunityUpkeep
from tests.support import checks, shapes
from tests.support.frames import collect_as_dict, make_raw_edges_df

RING = shapes.ring_of_cliques(6, 8)


def test_consecutive_small_batches_keep_modularity_within_tolerance(spark, tmp_path):
    edges = shapes.planted_partition(12, 30, inside=0.3, between=0.006)
    pairs = random.Random(0).sample(sorted(edges), len(edges))
    batches = [pairs[240:], pairs[:80], pairs[80:160], pairs[160:240]]
    for batch_id, batch in enumerate(batches):
        job = CommunityUpkeep(spark, str(tmp_path))
        job.process(make_raw_edges_df(spark, batch), batch_id)

    rows = job.result().collect()
    checks.assert_louvain_quality(
        edges, collect_as_dict(rows, "community"), 1, margin=0.05, is_connected=False
    )
    checks.assert_reported_modularity(rows, edges, collect_as_dict(rows, "community"))
