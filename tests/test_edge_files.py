"""Tests for reading, loading and exporting edge-list files. All malformed lines are synthetic."""

import pytest

from knotwork.jobs.export import export_edge_lists
from knotwork.jobs.loading import (
    load_edge_files_leniently,
    load_edge_files_strictly,
    load_weighted_links,
)
from knotwork.sources.edge_files import (
    summarize_edge_files,
    read_edge_lines,
    read_edge_list,
)
from tests.support.files import write_files
from tests.support.frames import make_df, settings, collect_sorted

EDGE_LINES = {
    "1\t2": (1, 2),
    "2   3": (2, 3),
    " \t4 5 \r": (4, 5),
    "6\r7": (6, 7),
    "+007\f-0": (7, 0),
    "9007199254740993 -9223372036854775808": (2**53 + 1, -(2**63)),
    "0" * 20_000 + "8" + " " * 20_000 + "8": (8, 8),
}
COMMENTS = ["#", "#1 2", "# 注释"]
MALFORMED_LINES = [
    "",
    " \t",
    "1",
    "1 2 3",
    "x y",
    "1,2",
    "1.0 2",
    "1e3 2",
    "--1 2",
    "9223372036854775808 1",
    " # indented",
    "1 2 # trailing",
    "1\N{NO-BREAK SPACE}2",
    "４２ 1",
    "1 2\N{LINE SEPARATOR}",
]


def test_lenient_load_keeps_edges_and_quarantines_malformed_lines(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"a b+%.txt": [*COMMENTS, *EDGE_LINES, *MALFORMED_LINES]}
    )
    edges, quarantine = load_edge_files_leniently(
        spark, input_dir, str(tmp_path / "out")
    )

    assert collect_sorted(edges) == sorted(
        ("a b+%.txt", *pair) for pair in EDGE_LINES.values()
    )
    assert collect_sorted(quarantine) == sorted(
        ("a b+%.txt", line) for line in MALFORMED_LINES
    )


def test_malformed_line_raises_or_is_dropped(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a.txt": ["% note", "1 2", "7 8 9"]})
    assert collect_sorted(
        read_edge_list(spark, input_dir, "%", on_malformed="drop")
    ) == [(1, 2)]
    with pytest.raises(Exception, match="Malformed line in a.txt: 7 8 9"):
        read_edge_list(spark, input_dir, "%").collect()


def test_byte_order_mark_is_skipped_only_at_file_start(spark, tmp_path):
    bom_lines = ["\N{BYTE ORDER MARK}1 2", "\N{BYTE ORDER MARK}3 4"]
    lines_df = read_edge_lines(
        spark, write_files(tmp_path / "marked", {"a": bom_lines})
    )
    assert collect_sorted(lines_df.select("kind", "src")) == [
        ("edge", 1),
        ("malformed", None),
    ]


def test_downstream_filter_does_not_suppress_malformed_line_error(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a.txt": ["1 2", "x y"]})
    with pytest.raises(Exception, match="Malformed line in a.txt: x y"):
        read_edge_list(spark, input_dir).where("src <> dst").count()


def test_strict_load_accepts_or_rejects_entire_files(spark, tmp_path):
    files = {
        "good": ["# note", "1 2", "1 2"],
        "bad": ["3 4", "#", "", "5 6", "x"],
        "notes": ["#"],
    }
    input_dir = write_files(tmp_path / "in", files)
    edges, load_report = load_edge_files_strictly(
        spark, input_dir, str(tmp_path / "out")
    )

    assert collect_sorted(edges) == [("good", 1, 2)] * 2
    assert collect_sorted(load_report) == [
        ("bad", 1, 2, 2, 3, False, 0),
        ("good", 1, 2, 0, None, True, 2),
        ("notes", 1, 0, 0, None, True, 0),
    ]


def test_line_numbers_are_correct_across_input_splits(spark, tmp_path):
    lines = [f"{n} {n + 1}" for n in range(3000)]
    lines[2344] = lines[2900] = "broken"
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        lines_df = read_edge_lines(spark, write_files(tmp_path, {"long.txt": lines}))
        assert lines_df.select("block_start").distinct().count() > 10
        assert summarize_edge_files(lines_df).first()[2:] == (0, 2998, 2, 2345)


def test_invalid_weights_are_quarantined_with_a_reason(spark, tmp_path):
    weights = [0.5, None, 0.0, -2.0, float("nan"), float("-inf")]
    rows = [(2, 1, weight) for weight in weights] + [(None, 1, 1.0)]
    links = make_df(spark, rows, "src bigint, dst bigint, weight double")
    edges, quarantine = load_weighted_links(links, str(tmp_path))

    assert collect_sorted(edges) == [(1, 2, 1.5, 2)]
    assert collect_sorted(quarantine.groupBy("reason").count()) == [
        ("infinite_weight", 1),
        ("nan_weight", 1),
        ("null_end", 1),
        ("weight_not_positive", 2),
    ]


def test_exported_partitions_are_readable_in_strict_mode(spark, tmp_path):
    rows = [("tides", -1, 2), ("tides", 2, 2**63 - 1), ("foams", 5, 6)]
    edges = make_df(spark, rows, "subject string, src bigint, dst bigint")
    output_dir = export_edge_lists(edges, "subject", str(tmp_path))
    tides_df = read_edge_list(spark, f"{output_dir}/subject=tides", on_malformed="fail")
    assert collect_sorted(tides_df) == [(-1, 2), (2, 2**63 - 1)]
