"""Plans for data too large to broadcast meet the same guarantees as broadcast plans."""

import pytest
from knotwork.streaming.triangles import TriangleCounts
from tests import test_triangles
from tests.queries import test_estimates, test_structure
from tests.support import brute_force, shapes
from tests.support.frames import collect_as_dict, make_raw_edges_df

HUB_GRAPH = shapes.planted_partition(3, 10, inside=0.6, between=0.05) | shapes.star(
    99, range(30)
)


@pytest.mark.parametrize(
    "check",
    [
        test_structure.test_local_communities_are_within_tolerance,
        test_estimates.test_triangle_total,
        test_estimates.test_vertex_triangles,
        test_estimates.test_community_reach,
    ],
)
def test_query_with_salted_joins(spark, odd_tables, large_joins, check):
    check(spark, odd_tables)


def test_large_baskets_with_salted_joins(spark, large_joins):
    test_triangles.test_large_baskets_count_like_listed_ones(spark, large_basket=4)


def test_streaming_triangle_counts_with_salted_joins(spark, tmp_path, large_joins):
    job = TriangleCounts(spark, str(tmp_path))
    pairs = list(HUB_GRAPH)
    for batch_id, batch in enumerate([pairs[:-8], pairs[-12:]]):
        job.process(make_raw_edges_df(spark, batch), batch_id)
    assert collect_as_dict(job.result(), "triangles") == brute_force.triangle_counts(
        HUB_GRAPH
    )
