"""End-to-end job tests covering reports, reruns and recovery from interrupted writes.

The malformed input lines are synthetic test data.
"""

from pathlib import Path

import pytest

from knotwork import cli
from knotwork.jobs.hierarchy import build_hierarchy, read_hierarchy
from knotwork.jobs.upkeep import EdgeTable, TriangleCountTable
from knotwork.sources import reports
from knotwork.sources.stored_table import StoredTable, sum_by_keys
from knotwork.sources.versions import Versions
from tests.support import brute_force, shapes
from tests.support.files import stopped_at_write, write_files
from tests.support.frames import make_edges_df, make_df, collect_as_dict, collect_sorted

CHANGES_SCHEMA = "change_id bigint, src bigint, dst bigint, weight bigint"


def format_edge_lines(edges):
    return [f"{a} {b}" for a, b in edges]


def read_report_lines(spark, path):
    parts = sorted(Path(Versions(spark, path).current_folder()).glob("part-*"))
    return "".join(part.read_text("utf-8") for part in parts).splitlines()


def test_triangle_report_is_replaced_only_by_successful_run(spark, tmp_path):
    files = {"a": ["# note", "10 9", "broken"], "b": ["2 9", "2 10"]}
    first_input = write_files(tmp_path / "first", files)
    second_input = write_files(tmp_path / "second", {"a": ["5 5"]})
    output_path = str(tmp_path / "out")

    cli.main(["triangle-report", first_input, output_path], spark)
    with stopped_at_write(1):
        cli.main(["triangle-report", second_input, output_path], spark)
    assert read_report_lines(spark, output_path) == [
        "Total number of triangles in the graph: 1",
        *[f"Vertex {vertex} is part of 1 triangles." for vertex in (2, 9, 10)],
    ]

    cli.main(["triangle-report", second_input, output_path], spark)
    assert read_report_lines(spark, output_path) == [
        "Total number of triangles in the graph: 0"
    ]


@pytest.mark.parametrize(("reading", "n_edges"), [("simple", 7), ("multigraph", 8)])
def test_community_report_lists_rejected_files(
    spark, tmp_path, caplog, reading, n_edges
):
    files = {
        "good": [*format_edge_lines(shapes.BARBELL), "2 1"],
        "bad": ["70 80", "broken"],
    }
    input_path = write_files(tmp_path / "in", files)
    output_path = str(tmp_path / "out")
    cli.main(
        [
            "community-report",
            input_path,
            output_path,
            "--reading",
            reading,
            "--target",
            "2",
        ],
        spark,
    )

    assert "Refused 1 file(s)" in caplog.text
    assert read_report_lines(spark, f"{output_path}/refused") == [
        "bad: line 2 is malformed"
    ]
    assert read_report_lines(spark, output_path) == [
        "图的节点数: 6",
        f"图的边数: {n_edges}",
        "最终社区划分：",
        "社区 1: 包含节点 1, 2, 3",
        "社区 4: 包含节点 4, 5, 6",
    ]


def test_multiline_community_round_trips(spark, tmp_path):
    assignment = spark.range(-50, 50).selectExpr(
        "id", "if(id < 45, -50L, 45L) AS community"
    )
    summary = make_df(spark, [(100, 7)], "n_vertices bigint, n_edges bigint")
    reports.write_community_report(
        summary, assignment, str(tmp_path), members_per_line=20
    )

    assert len(read_report_lines(spark, str(tmp_path))) == 3 + 5 + 1
    actual = collect_sorted(reports.read_community_report(spark, str(tmp_path)))
    assert actual == [(*row, 100, 7) for row in collect_sorted(assignment)]


def test_large_community_line_spans_multiple_part_files(spark, tmp_path, monkeypatch):
    community_expr = (
        "CASE WHEN id % 7 = 0 THEN id WHEN id < 20 THEN -50 ELSE 20 END AS community"
    )
    assignment = spark.range(-50, 67).selectExpr("id", community_expr)
    summary = make_df(spark, [(117, 7)], "n_vertices bigint, n_edges bigint")
    baseline_path = str(tmp_path / "whole")
    fragmented_path = str(tmp_path / "fragments")
    reports.write_community_report(summary, assignment, baseline_path)
    monkeypatch.setattr(reports, "_FRAGMENT_MEMBERS", 10)
    monkeypatch.setattr(reports, "_FILE_CHARACTERS", 100)
    report_dir = reports.write_community_report(summary, assignment, fragmented_path)

    assert read_report_lines(spark, fragmented_path) == read_report_lines(
        spark, baseline_path
    )
    assert (
        max(
            part.read_text("utf-8").count(",")
            for part in Path(report_dir).glob("part-*")
        )
        == 10
    )
    for read in (reports.read_report, reports.read_community_report):
        assert collect_sorted(read(spark, fragmented_path)) == collect_sorted(
            read(spark, baseline_path)
        )


def test_query_command_writes_parquet(spark, odd_tables, tmp_path):
    output_path = str(tmp_path / "out")
    cli.main(["query", "canonical_edges", odd_tables.folder, output_path], spark)
    assert spark.read.parquet(output_path).count() == len(odd_tables.canonical)


def test_stored_table_compacts_and_deletes_only_its_own_versions(spark, tmp_path):
    def open_table():
        return StoredTable(
            spark, str(tmp_path), "id bigint, n bigint", sum_by_keys("id"), 2
        )

    increment_df = make_df(spark, [(7, 1)], "id bigint, n bigint")
    open_table().upsert(0, increment_df)
    table = open_table()
    for version in (0, 1, 2, 2, 3, 4):
        table.upsert(version, increment_df)

    assert collect_sorted(table.read()) == [(7, 5)]
    assert collect_sorted(table.read(before=4)) == [(7, 4)]
    assert sorted(int(version_dir.name[:8]) for version_dir in tmp_path.glob("0*")) == [
        0,
        2,
        3,
        4,
    ]


def test_edge_table_merge_handles_interruptions_replays_and_stale_changes(
    spark, tmp_path
):
    table = EdgeTable(spark, str(tmp_path))
    table.create(make_edges_df(spark, {(1, 2): 3, (2, 3): 1, (3, 4): 1}))
    new_changes = make_df(
        spark,
        [(5, 2, 1, 9), (6, 2, 3, None), (7, 8, 8, 2), (8, 5, 6, 0)],
        CHANGES_SCHEMA,
    )
    stale_changes = make_df(spark, [(1, 1, 2, 4), (2, 3, 2, 4)], CHANGES_SCHEMA)

    with stopped_at_write(1):
        table.merge(new_changes)
    assert collect_sorted(table.edges()) == [(1, 2, 3), (2, 3, 1), (3, 4, 1)]
    for changes in (new_changes, new_changes, stale_changes):
        table.merge(changes)
        assert collect_sorted(table.edges()) == [(1, 2, 9), (3, 4, 1), (8, 8, 2)]


def test_triangle_table_recovers_interrupted_update_and_is_idempotent(spark, tmp_path):
    table = TriangleCountTable(spark, str(tmp_path))
    table.create(make_edges_df(spark, shapes.DIAMOND))
    clique_changes = make_df(spark, [(1, 4, 1, 1)], CHANGES_SCHEMA)
    new_vertex_changes = make_df(spark, [(2, 5, 1, 1), (3, 5, 2, 1)], CHANGES_SCHEMA)

    # The third write stores the counts, so failing it leaves the graph updated and the counts stale.
    with stopped_at_write(3):
        table.apply(clique_changes)
    table.apply(new_vertex_changes)
    assert table.apply(new_vertex_changes).isEmpty()
    expected = brute_force.triangle_counts(
        shapes.clique([1, 2, 3, 4]) | shapes.star(5, [1, 2])
    )
    assert collect_as_dict(table.counts(), "triangles") == expected


def test_triangle_report_truncates_total_with_floor_total_flag(spark, tmp_path):
    input_path = write_files(tmp_path / "in", {"a": format_edge_lines(shapes.DIAMOND)})
    cli.main(
        ["triangle-report", input_path, str(tmp_path / "out"), "--floor-total"], spark
    )
    first_row = reports.read_report(spark, str(tmp_path / "out")).first()
    assert first_row.line_text == reports.TRIANGLE_TOTAL_LINE % 0


def test_legacy_reports_list_unused_ids_and_replace_previous_output(spark, tmp_path):
    for run_id, edges in enumerate([{(0, 1): 1}, {(2, 7): 1}]):
        make_edges_df(spark, edges).write.parquet(
            input_path := str(tmp_path / f"rows-{run_id}")
        )
        cli.main(
            ["legacy-reports", input_path, str(tmp_path / "out"), "--max-levels", "1"],
            spark,
        )
    lines = reports.read_report(spark, str(tmp_path / "out" / "communities")).collect()
    assert [row.line_text for row in lines] == [
        reports.VERTEX_COUNT_LINE % 8,
        reports.EDGE_COUNT_LINE % 1,
        reports.PARTITION_LINE,
        reports.ISOLATED_RUN_LINE % (0, 1),
        reports.COMMUNITY_LINE % (2, "2, 7"),
        reports.ISOLATED_RUN_LINE % (3, 6),
    ]


def test_append_only_table_is_never_compacted(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint", compact_every=2)
    for version in range(4):
        table.upsert(version, spark.range(version, version + 1))
    assert collect_sorted(table.read()) == [(0,), (1,), (2,), (3,)]
    assert [entry.kind for entry in Versions(spark, str(tmp_path)).finished()] == [
        "changes"
    ] * 4


def test_hierarchy_resumes_from_last_completed_level(spark, tmp_path):
    edges = make_edges_df(spark, shapes.ring_of_cliques(16, 3))
    expected = collect_sorted(build_hierarchy(edges, str(tmp_path / "unbroken")))
    path = str(tmp_path / "stopped")

    with stopped_at_write(3):
        build_hierarchy(edges, path)
    assert collect_sorted(read_hierarchy(spark, path)) == [
        row for row in expected if row[0] < 2
    ]
    # Resuming needs only the stored levels, so the input can be empty.
    assert collect_sorted(build_hierarchy(edges.limit(0), path)) == expected
