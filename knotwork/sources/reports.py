"""Read and write text reports, stored as directories of UTF-8 part files ordered by file name.

A very large community's line is split across files, so no single task holds the entire line.
Rewriting a report atomically replaces the previous version; see `Versions`.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.operators.member_sets import paginate_members
from knotwork.plans.checkpoints import checkpoint_with_metrics
from knotwork.plans.joins import Lookup
from knotwork.plans.ordering import with_running_sum
from knotwork.sources.versions import Versions

# Line templates for both reports; consumers depend on this wording. The community report
# is in Chinese: vertex count, edge count, "final partition", and "community C: has vertices L".
TRIANGLE_TOTAL_LINE = "Total number of triangles in the graph: %s"
TRIANGLE_VERTEX_LINE = "Vertex %s is part of %s triangles."
VERTEX_COUNT_LINE = "图的节点数: %s"
EDGE_COUNT_LINE = "图的边数: %s"
PARTITION_LINE = "最终社区划分："
COMMUNITY_LINE = "社区 %s: 包含节点 %s"
MEMBER_SEPARATOR = ", "

# "Isolated vertices A to B: each forms its own community", for a range of ids with no edges.
ISOLATED_RUN_LINE = "孤立节点 %s 至 %s: 各自成为一个社区"

# Maximum members per line fragment, and approximate size of files containing complete lines.
_FRAGMENT_MEMBERS = 1_000_000
_FILE_CHARACTERS = 2**26

# Maps each file that starts with a fragment to its community. Text readers skip this directory.
_FRAGMENT_INDEX = "_index/fragments"


def write_triangle_report(
    counts: DataFrame, path: str, floor_total: bool = False
) -> str:
    """Write the total and one line per ``(id, triangles)``, and return the report directory.

    ``floor_total`` floor-divides each vertex's count by 3 before summing, as in legacy reports.
    """
    total_expr = "sum(triangles div 3)" if floor_total else "sum(triangles) div 3"
    counts, metrics = checkpoint_with_metrics(
        counts.select("id", "triangles"), total=f"coalesce({total_expr}, 0)"
    )
    body = counts.select(
        F.col("id").alias("position"),
        F.format_string(TRIANGLE_VERTEX_LINE, "id", "triangles").alias("line_text"),
    )
    with Versions(counts.sparkSession, path).publish() as report_dir:
        _write_lines(
            _prepend_header([TRIANGLE_TOTAL_LINE % metrics["total"]], body), report_dir
        )
    return report_dir


def write_community_report(
    summary: DataFrame,
    assignment: DataFrame,
    path: str,
    members_per_line: int | None = None,
    isolated: DataFrame | None = None,
) -> str:
    """Write the graph size and each community's members, and return the report directory.

    ``summary`` is one ``(n_vertices, n_edges)`` row. Each community takes one line regardless of
    size, unless ``members_per_line`` sets a limit. ``isolated`` holds ``(first_id, last_id)``
    ranges of isolated vertices, written as one line per range.
    """
    graph_size = summary.first()
    header = [
        VERTEX_COUNT_LINE % graph_size["n_vertices"],
        EDGE_COUNT_LINE % graph_size["n_edges"],
    ]
    members = F.array_join(F.col("members").cast("array<string>"), MEMBER_SEPARATOR)
    is_fragment = F.lit(members_per_line is None) & (
        F.col("n_members") > _FRAGMENT_MEMBERS
    )
    has_next_page = F.expr(f"(page + 1) * {_FRAGMENT_MEMBERS} < n_members")
    full_line = F.format_string(COMMUNITY_LINE, "community", members)
    body = paginate_members(assignment, members_per_line or _FRAGMENT_MEMBERS).select(
        F.col("community").alias("position"),
        "page",
        F.when(is_fragment & (F.col("page") > 0), members)
        .otherwise(full_line)
        .alias("line_text"),
        F.when(is_fragment, has_next_page).alias("goes_on"),
    )
    if isolated is not None:
        range_text = F.format_string(ISOLATED_RUN_LINE, "first_id", "last_id")
        range_lines = isolated.select("first_id", range_text).toDF(
            "position", "line_text"
        )
        body = body.unionByName(range_lines, allowMissingColumns=True)

    body, metrics = checkpoint_with_metrics(
        body, size="count(1)", n_fragments="count(goes_on)"
    )
    lines = _prepend_header([*header, PARTITION_LINE], body)
    with Versions(body.sparkSession, path).publish() as report_dir:
        if metrics["n_fragments"]:
            _write_fragments(
                Lookup(lines, metrics["size"] + len(header) + 1), report_dir
            )
        else:
            _write_lines(lines, report_dir, "page")
    return report_dir


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the current report under ``path`` as ``line_text``. Each line must fit in one row."""
    full_lines, fragments = _read_parts(spark, path)
    if fragments is None:
        return full_lines
    sorted_texts = "sort_array(collect_list(struct(page, line_text))).line_text"
    reassembled = fragments.groupBy("community").agg(
        F.expr(f"array_join({sorted_texts}, '')")
    )
    return full_lines.union(reassembled.drop("community"))


def read_report_paginated(spark: SparkSession, path: str) -> DataFrame:
    """Read the current report, returning very large communities as multiple bounded lines."""
    full_lines, fragments = _read_parts(spark, path)
    if fragments is None:
        return full_lines
    text = F.regexp_replace("line_text", f"{MEMBER_SEPARATOR}$", "")
    prefixed_text = F.when(
        F.col("page") > 0, F.format_string(COMMUNITY_LINE, "community", text)
    )
    return full_lines.union(fragments.select(prefixed_text.otherwise(text)))


def read_community_report(spark: SparkSession, path: str) -> DataFrame:
    """Parse the current community report into ``(id, community, n_vertices, n_edges)``."""
    lines = read_report_paginated(spark, path)
    communities = lines.select(
        _extract_field(COMMUNITY_LINE, 1).try_cast("bigint").alias("community"),
        F.split(_extract_field(COMMUNITY_LINE, 2), MEMBER_SEPARATOR).alias("members"),
    )
    return (
        communities.where("community IS NOT NULL")
        .selectExpr("explode(cast(members AS array<bigint>)) AS id", "community")
        .withColumn("n_vertices", parse_header_number(lines, VERTEX_COUNT_LINE))
        .withColumn("n_edges", parse_header_number(lines, EDGE_COUNT_LINE))
    )


def parse_header_number(lines: DataFrame, template: str) -> Column:
    """Return the number in the header line matching ``template`` as a scalar subquery."""
    return lines.agg(F.max(_extract_field(template, 1).try_cast("bigint"))).scalar()


def parse_report_rows(lines: DataFrame, template: str, *names: str) -> DataFrame:
    """Parse lines matching ``template`` into integer columns with the given names."""
    fields = [
        _extract_field(template, i + 1).try_cast("bigint") for i in range(len(names))
    ]
    return lines.select(fields).toDF(*names).dropna()


def _extract_field(template: str, number: int) -> Column:
    """Extract placeholder ``number`` (1-based), or an empty string if the line does not match."""
    pattern = "(.+?)".join(re.escape(part) for part in template.split("%s"))
    return F.regexp_extract("line_text", f"^{pattern}$", number)


def _prepend_header(header: list[str], body: DataFrame) -> DataFrame:
    """Union the header lines (``section`` 0) with the body (``section`` 1)."""
    exploded = F.posexplode(F.lit(header)).alias("position", "line_text")
    header_lines = (
        body.sparkSession.range(1).select(exploded).withColumn("section", F.lit(0))
    )
    return header_lines.unionByName(
        body.withColumn("section", F.lit(1)), allowMissingColumns=True
    )


def _write_lines(lines: DataFrame, report_dir: str, *extra_sort_cols: str) -> None:
    lines.orderBy("section", "position", *extra_sort_cols).select(
        "line_text"
    ).write.text(report_dir)


def _write_fragments(lines: Lookup, report_dir: str) -> None:
    """Write a mix of complete lines and fragments, starting a new file at each fragment.

    Spark allows one line separator per write, so two writes share one sequence of file numbers.
    Rows with ``goes_on`` true end with the member separator; all others end with a newline.
    """
    size_expr = f"if(goes_on IS NULL, length(line_text), {_FILE_CHARACTERS}) AS room"
    with_offsets = with_running_sum(
        lines.select("*", size_expr), [], ["section", "position", "page"], "room"
    )
    with_file_no, metrics = checkpoint_with_metrics(
        with_offsets.selectExpr("*", f"int(running div {_FILE_CHARACTERS}) AS file_no"),
        n_files="max(file_no) + 1",
    )
    for predicate, line_sep in (
        ("goes_on", MEMBER_SEPARATOR),
        ("goes_on IS NOT TRUE", "\n"),
    ):
        partitioned = with_file_no.where(predicate).repartitionById(
            metrics["n_files"], "file_no"
        )
        sorted_lines = partitioned.sortWithinPartitions("running").select("line_text")
        sorted_lines.write.mode("append").text(report_dir, lineSep=line_sep)
    fragments = with_file_no.where("goes_on IS NOT NULL")
    index = fragments.selectExpr("file_no", "position AS community", "page")
    index.write.parquet(f"{report_dir}/{_FRAGMENT_INDEX}")


def _read_parts(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame | None]:
    """Read a report's complete lines and any ``(community, page, line_text)`` fragments."""
    version_log = Versions(spark, path)
    report_dir = version_log.current_folder()
    raw_lines = spark.read.text(report_dir)
    if not version_log.exists(f"{report_dir}/{_FRAGMENT_INDEX}"):
        return raw_lines.toDF("line_text"), None
    file_no_expr = (
        "int(regexp_extract(_metadata.file_name, 'part-([0-9]+)')) AS file_no"
    )
    index = Lookup.of(spark.read.parquet(f"{report_dir}/{_FRAGMENT_INDEX}"))
    lines = index.join(
        raw_lines.selectExpr("value AS line_text", file_no_expr), "file_no", "left"
    )
    # Complete lines may follow a final fragment in the same file, but never start with an id.
    is_fragment = F.expr(
        "page IS NOT NULL AND (page = 0 OR line_text RLIKE '^-?[0-9]')"
    )
    return lines.where(~is_fragment).select("line_text"), lines.where(is_fragment)
