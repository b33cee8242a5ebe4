"""Tests that a line is dropped exactly when it exceeds the per-host frequency threshold."""

from collections import Counter
from urllib.parse import urlsplit

from knotwork.llm import queries
from knotwork.llm.columns import WHITESPACE
from knotwork.llm.kernels.html_blocks import parse_page
from knotwork.llm.line_dedup import MAX_RATIO, MIN_PAGES, drop_boilerplate_lines
from tests.llm.corpus import LONG_TEXT, add_conflicting_columns
from tests.support.frames import make_df

SCHEMA = "page_id bigint, url string, text string"
RESULT_COLUMNS = ["page_id", "url", "text", "host", "n_lines", "n_dropped_lines"]


def reference_line_dedup(rows, max_ratio, min_pages):
    pages = [
        (urlsplit(url or "").hostname, (text or "").split("\n"))
        for _, url, text in rows
    ]
    pages_per_host = Counter(host for host, _ in pages)
    line_counts = Counter(
        (host, line)
        for host, lines in pages
        for line in {x.strip(WHITESPACE) for x in lines}
    )
    boilerplate = {
        (host, line)
        for (host, line), n in line_counts.items()
        if host and line and n >= min_pages and n / pages_per_host[host] > max_ratio
    }
    result = Counter()
    for (page_id, url, _), (host, lines) in zip(rows, pages):
        kept_lines = [
            line for line in lines if (host, line.strip(WHITESPACE)) not in boilerplate
        ]
        result[
            page_id,
            url,
            "\n".join(kept_lines),
            host,
            len(lines),
            len(lines) - len(kept_lines),
        ] += 1
    return result


def test_pages_lose_what_brute_force_drops(spark, corpus):
    rows = [
        (page_id, url, "\n".join(block.text for block in parse_page(html or "").blocks))
        for page_id, url, html in corpus.rows("SELECT * FROM pages")
    ]
    actual = (
        queries.pages_without_boilerplate(spark, corpus.folder)
        .select(RESULT_COLUMNS)
        .collect()
    )
    assert Counter(actual) == reference_line_dedup(rows, MAX_RATIO, MIN_PAGES)


def test_line_frequency_is_computed_per_host(spark, large_joins):
    def make_text(n):
        shared_lines = (
            ["Quote"] * 3 * (n < 20) + ["Tie"] * (n < 50) + ["Over"] * (n < 51)
        )
        return "\n".join(["Menu", f"own {n}", *shared_lines])

    rows = [(n, f"https://big.example/{n}", make_text(n)) for n in range(200)]
    rows += [
        (-n, f"http://me@Small.example:80/{n}", f" Quote\r\n\nown {n}")
        for n in range(1, 4)
    ]
    rows += [(-9, "//lone.example", "Menu")]
    actual = (
        drop_boilerplate_lines(make_df(spark, rows, SCHEMA), 0.25)
        .select(RESULT_COLUMNS)
        .collect()
    )

    assert Counter(actual) == reference_line_dedup(rows, 0.25, MIN_PAGES)
    texts = {row.page_id: row.text for row in actual}
    assert (texts[30], texts[-1], texts[-9]) == ("own 30\nTie", "\nown 1", "Menu")
    assert texts[0].count("Quote") == 3


def test_preserves_columns_for_edge_case_rows(spark):
    url = "http://a.example"
    rows = [(1, url, LONG_TEXT)] * 3 + [
        (1, url, "x\nNav"),
        (None, url, "Nav\ny"),
        (2, url, "Nav"),
    ]
    rows += [
        (None, None, None),
        (3, url, None),
        (4, url, ""),
        *[(5, "no host", "Nav")] * 3,
    ]
    pages = add_conflicting_columns(make_df(spark, rows, SCHEMA))
    result = drop_boilerplate_lines(pages)
    assert result.columns == [*pages.columns, "n_dropped_lines"]
    assert Counter(result.select(RESULT_COLUMNS).collect()) == reference_line_dedup(
        rows, MAX_RATIO, MIN_PAGES
    )
