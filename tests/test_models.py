"""Models avoid label leakage and handle missing training data."""

from datetime import date

import pytest
from knotwork.learning.roles import assign_structural_roles
from tests.support import shapes
from tests.support.frames import make_edges_df, collect_as_dict
from tests.support.tables import make_edge_case_rows, write_tables

EARLY_CUTOFF_DATE = date(1900, 1, 1)


@pytest.fixture(scope="module")
def other_answers(tmp_path_factory):
    """Return the edge-case tables with all subjects and verdicts outside the training periods changed."""
    rows = make_edge_case_rows()
    rows["papers"] = [
        (paper, day, subject if day and day.year < 2022 else "changed")
        for paper, day, subject in rows["papers"]
    ]
    rows["link_reviews"] = [
        (*row[:4], row[4] if row[3].month < 9 else not row[4])
        for row in rows["link_reviews"]
    ]
    return write_tables(tmp_path_factory.mktemp("other-answers"), rows)


def test_fewer_distinct_points_than_roles(spark):
    roles = assign_structural_roles(make_edges_df(spark, shapes.star(0, [1, 2, 3])))
    assert collect_as_dict(roles, "role_no") == {0: 1, 1: 0, 2: 0, 3: 0}
