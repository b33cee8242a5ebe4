"""Tests that walks through a hub vertex are counted in partitions of bounded size."""

from knotwork.operators import similarity
from knotwork.plans import limits
from tests.support import shapes
from tests.support.frames import make_edges_df, collect_sorted


def test_hub_walks_are_distributed_across_partitions(spark, monkeypatch):
    partition_sizes = []
    original_walks = similarity._walks

    def record_partition_sizes(*args):
        walks = original_walks(*args)
        counts = (
            walks.selectExpr("spark_partition_id() AS part").groupBy("part").count()
        )
        partition_sizes.extend(row["count"] for row in counts.collect())
        return walks

    monkeypatch.setattr(limits, "MAX_PARTITION_ROWS", 1_000)
    monkeypatch.setattr(similarity, "_walks", record_partition_sizes)
    edges = make_edges_df(spark, shapes.star(-1, range(1_000)))
    actual = similarity.suggest_links(edges, spark.range(1, 21), n_suggestions=1)
    assert collect_sorted(actual) == [
        (watched_id, 1, 0, 1) for watched_id in range(1, 21)
    ]
    assert sum(partition_sizes) == 20 * 1_000 and max(partition_sizes) < 1_200
