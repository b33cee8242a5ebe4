"""Remove boilerplate lines that a site repeats across its pages, such as menus, slogans and notices.

Line frequency is computed per host, as the fraction of the host's pages that contain the line.
A phrase that is a footer on one site is therefore kept where another site quotes it, and
templates are detected as reliably on small sites as on large ones.

Lines are shuffled as 64-bit hashes, and every count is pre-aggregated. Rows are never collected
per host, so even a skewed host with a third of all pages is spread over all tasks. Texts are
shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.llm.columns import (
    WHITESPACE,
    evaluate_once,
    text_or_empty,
    unique_column_name,
)
from knotwork.plans.checkpoints import checkpoint
from knotwork.plans.joins import Lookup

MAX_RATIO = 0.05
MIN_PAGES = 3

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)"
)


def drop_boilerplate_lines(
    pages: DataFrame, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """Remove per-host boilerplate lines from the ``text`` of ``(page_id, url, text)`` rows.

    A line is removed from all pages of a host if it appears on strictly more than ``max_ratio`` of
    them and on at least ``min_pages``. Lines are split on line feeds and trimmed for comparison.
    A line counts once per page, and blank lines are always kept.

    Every row is returned, with ``host``, ``n_lines`` and ``n_dropped_lines`` added or overwritten;
    all other columns are preserved. A null text is treated as empty, which is one blank line.
    Pages whose URL is null or has no host keep all their lines. Null ids are allowed. Duplicate
    rows count as separate pages, so remove exact duplicates first.
    """
    lines = F.split(text_or_empty(), "\n")
    host = extract_host(F.col("url").cast("string"))
    page_key = F.struct(
        "page_id", F.xxhash64(host, text_or_empty()).alias("content_hash")
    )
    hashed_df = checkpoint(
        pages.select(
            page_key.alias("page"),
            host.alias("host"),
            F.transform(lines, _hash_line).alias("lines"),
        )
    )
    key_col = unique_column_name(pages, "page")
    dropped_col = unique_column_name(pages, "dropped")
    exploded_df = hashed_df.select(
        "page", "host", F.posexplode("lines").alias("place", "line")
    )
    dropped_positions_df = (
        _find_boilerplate_lines(hashed_df, max_ratio, min_pages)
        .join(exploded_df, ["line", "host"], "semi")
        .groupBy(F.col("page").alias(key_col))
        .agg(F.collect_set("place").alias(dropped_col))
    )

    def remove_lines(all_lines: Column) -> Column:
        kept_positions = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), dropped_col
        )
        return F.array_join(
            F.transform(kept_positions, lambda pos: all_lines[pos]), "\n"
        )

    joined_df = pages.withColumn(key_col, page_key).join(
        dropped_positions_df, key_col, "left"
    )
    cleaned = F.when(F.isnull(dropped_col), text_or_empty()).otherwise(
        evaluate_once(lines, remove_lines)
    )
    return joined_df.withColumns(
        {
            "host": host,
            "n_lines": F.size(lines).cast("long"),
            "n_dropped_lines": F.coalesce(F.array_size(dropped_col), F.lit(0)).cast(
                "long"
            ),
            "text": cleaned,
        }
    ).drop(key_col, dropped_col)


def extract_host(url: Column) -> Column:
    """Return a URL's lower-cased host without user info or port, or null if it has no host."""
    return F.nullif(F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)), F.lit(""))


def _hash_line(line: Column) -> Column:
    """Hash the trimmed line, or return null if it is blank."""
    return F.when(line.rlike(r"\S"), F.xxhash64(F.btrim(line, F.lit(WHITESPACE))))


def _find_boilerplate_lines(
    hashed_df: DataFrame, max_ratio: float, min_pages: int
) -> Lookup:
    """Return a ``(line, host)`` lookup of the lines that are too frequent on their host."""
    with_host_df = hashed_df.where("host IS NOT NULL")
    host_counts_df = with_host_df.groupBy("host").agg(F.count("*").alias("host_pages"))
    repeated_lines_df = (
        with_host_df.select("host", F.explode(F.array_distinct("lines")).alias("line"))
        .where("line IS NOT NULL")
        .groupBy("line", "host")
        .agg(F.count("*").alias("n_pages"))
        .where(F.col("n_pages") >= min_pages)
    )
    eligible_hosts = Lookup.of(host_counts_df.where(F.col("host_pages") >= min_pages))
    candidates_df = eligible_hosts.join(repeated_lines_df, "host", sample_by=["line"])
    boilerplate_df = candidates_df.where(
        F.col("n_pages") / F.col("host_pages") > max_ratio
    )
    return Lookup.of(boilerplate_df.select("line", "host"))
