"""Tests that filtering a file's lines for valid edges does not parse them twice."""

from knotwork.jobs.loading import validate_edge_files
from tests.support.frames import collect_sorted


def test_parses_each_accepted_endpoint_once(spark, tmp_path):
    (tmp_path / "clean").write_text("# two edges\n1 2\n -3\t+4 \n")
    (tmp_path / "refused").write_text("5 6\n7\n")
    accepted, _ = validate_edge_files(spark, str(tmp_path))
    plan = accepted._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract(") == 2
    assert collect_sorted(accepted) == [("clean", -3, 4), ("clean", 1, 2)]
