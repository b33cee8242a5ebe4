"""Tests that totals for a few large communities are joined without shuffling their members."""

from knotwork.operators.assignments import with_community_totals
from knotwork.plans.limits import BROADCAST_ROWS
from tests.support.frames import make_assignment_df, collect_as_dict, settings


def test_members_are_not_shuffled_with_few_communities(spark, large_joins):
    members = make_assignment_df(spark, {v: int(v >= 10) for v in range(40)})
    with settings(spark, {BROADCAST_ROWS.key: "5"}):
        result = with_community_totals(members, n_members="count(1)")
    assert (
        "hashpartitioning" not in result._jdf.queryExecution().executedPlan().toString()
    )
    assert collect_as_dict(result, "n_members") == {
        v: 30 if v >= 10 else 10 for v in range(40)
    }
