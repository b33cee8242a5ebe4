"""Single-pass comparison of candidate moves returns the same rows as the group-by plan."""

import pytest

from knotwork.louvain.level import Level
from knotwork.louvain.sweeps import compare_all_offers
from knotwork.plans.limits import TASK_EDGES
from tests.support import shapes
from tests.support.frames import make_df, settings, collect_sorted

HUB_GRAPH = shapes.planted_partition(3, 10, inside=0.6, between=0.05) | shapes.star(
    99, range(30)
)
EXTREME_ID_EDGES = {(-(2**63), 3): 2**40, (3, 2**63 - 1): 1, (-7, -7): 2}
GRAPHS = {"hub": HUB_GRAPH | EXTREME_ID_EDGES, "ties": shapes.hypercube(5)}


@pytest.mark.parametrize("joins", ["spark", "parcels_only"])
def test_single_pass_matches_group_by(spark, request, capsys, joins):
    rows = [
        (name, *pair, weight)
        for name, edges in GRAPHS.items()
        for pair, weight in edges.items()
    ]
    edges = make_df(spark, rows, "name string, src bigint, dst bigint, weight bigint")
    level = Level.bottom(edges, "name")
    state = level.vertices.select(
        "graph", "id", "degree", "if(id % 3 = 0, id, id % 8) community"
    )
    with level.adjacency() as adjacency:
        expected = collect_sorted(
            compare_all_offers(adjacency, state, level.by, 1.4375)
        )

    request.getfixturevalue(joins)
    small_batch_conf = {
        TASK_EDGES.key: "0",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, small_batch_conf), level.adjacency() as adjacency:
        result_df = compare_all_offers(adjacency, state, level.by, 1.4375)
        assert collect_sorted(result_df) == expected
        result_df.explain()
    assert "MapInArrow" in capsys.readouterr().out
