"""Tests for min-cut optimality and boilerplate removal across synthetic page layouts."""

import html
import random
import re
import time
from itertools import product

import numpy as np
import pytest

from knotwork.llm import queries
from knotwork.llm.html_extraction import (
    extract_main_text,
    fit_block_classifier,
    label_blocks,
    train_block_classifier,
)
from knotwork.llm.kernels.html_blocks import parse_page
from knotwork.llm.kernels.min_cut import solve_min_cut
from knotwork.llm.kernels.page_designs import designed_page
from knotwork.llm.kernels.page_layout import FEATURES, Layout
from tests.llm.corpus import prose, add_conflicting_columns
from tests.support.frames import make_df

ARTICLE = {
    "title": "A plain headline",
    "first": prose(1, 50),
    "short": "So.",
    "last": prose(2, 40),
}
PARTS = {
    **ARTICLE,
    "menu": "<ul><li><a href=/a>Home</a><li><a href=/b>About us</a></ul>",
    "other": prose(3, 25),
    "remark": prose(4, 150),
}
BODY = "<p>{first}</p><p>{short}</p><p>{last}</p>"
LAYOUT_TEMPLATES = {
    "landmarks": f"""<header><h1>Site</h1>{{menu}}</header><main><article><header><h1>{{title}}</h1>
        </header>{BODY}<footer>{{other}}</footer></article><section id=comments><h2>Comments</h2>
        <article><p>{{remark}}</article></section></main><aside><p>{{other}}</aside>""",
    "classes": f"""<div class="page has-sidebar"><div class=cookie-bar>{{other}}</div>{{menu}}
        <div class=post><h1>{{title}}</h1><div class=entry-content>{BODY}</div></div>
        <div class=comment-list><div class=content><p>{{remark}}</div></div></div>""",
    "nameless": f"""<div class=q1>{{menu}}</div><div class=q2>{{other}}</div><div class=q3>
        <h1>{{title}}</h1>{BODY}</div><div class=q4><div class=q5><b>ann</b><p>{{remark}}</div>
        <div class=q5><b>bo</b><p>{{remark}}</div></div><div class=q6><p>{{other}}</div>""",
    "nested_comments": f"""{{menu}}<div class=x7ad3f><h1>{{title}}</h1>{BODY}<div class=k1>
        <div class=k2><b>ann</b><p>{{remark}}</div><div class=k2><b>bo</b><p>{{remark}}</div></div>
        </div><div id=siteFooter><p>{{remark}}</div>""",
    "wrapped_paragraphs": """<title>{title} | Site</title><div>{other}</div><div><div>{title}</div>
        <div><p>{first}</div><h2>{short}</h2><div><p>{last}</div></div><div><p>{other}</div>""",
    "table": """<table><tr><td>{menu}<td><h1>{title}</h1>{first}<br><br>{short}<br>{last}
        <tr><td colspan=2>&copy; Somebody</table>""",
    "flat": f"{{menu}}<h1>{{title}}</h1>{BODY}<div>{{other}}</div>",
    "whole_page_form": f"<form>{{menu}}<div><h1>{{title}}</h1>{BODY}</div></form>",
    "interrupted": """<article><h1>{title}</h1><section><p>{first}</section><div class=ad-slot>
        {other}</div><p hidden>{other}</p><form><p>{other}<input></form>{menu}<section><ul>
        <li>{short}</ul><blockquote>{last}</blockquote></section></article>""",
}

# Article content that resembles boilerplate, and boilerplate that resembles content.
TOPICS = "discussion related-work side-effects legal-status social-impact binary-search".split()
CONTENT_SNIPPETS = [
    *[
        f"<section id={topic}><h2>On this</h2><p>{{other}}</p></section>"
        for topic in TOPICS
    ],
    *[f"<div id={topic}><p>{{other}}</p></div>" for topic in TOPICS],
    *[f"<div class={topic}>{{other}}</div>" for topic in TOPICS[1:]],
    "<div class=highlight><pre>x = 1 <span class=comment># one</span></pre></div>" * 2,
    "<div class=step><b>Step 1</b><p>{other}</div><div class=step><b>Step 2</b><p>{short}</div>",
    "<div class=step><h4>Mix</h4><p>{other}</p></div>" * 2,
    "<p>© 2020 Somebody. All rights reserved.</p>",
    "<p>{remark} Every browser uses cookies. {remark}</p>",
    "<table><tr><th>Year<th>Count<tr><td>2020<td>7</table>",
]
BOILERPLATE_SNIPPETS = [
    "<ins class=adsbygoogle>{other}</ins>",
    "<span class=advert>{other}</span>",
    "<p class=advert>{remark}</p>",
    "<comment-list class=comments><p>{remark}</p></comment-list>",
    "<section><h3>3 Comments</h3><ol><li>{other}<li><p>{remark}</p><li>{short}</ol></section>",
    "<p>We use cookies to improve this site. {other}</p>",
    "<div>This site uses cookies. {first} <button>Accept</button></div>",
    "<div class=notice>{other}</div>",
    "<div class=related><h3>More</h3><p>{other}</p></div>",
    "<aside><p>{remark}</p></aside>",
]


def make_labelled_layouts(seeds):
    layouts = [(Layout(source), text) for source, text in map(designed_page, seeds)]
    return [(layout, label_blocks(layout, text)) for layout, text in layouts]


def extract_visible_words(source):
    return re.sub("<[^>]*>", " ", source).split()


@pytest.fixture(scope="module")
def examples():
    rows = [
        row
        for _, block_rows in make_labelled_layouts(range(1_000))
        for row in block_rows
    ]
    return np.unique(rows, axis=0, return_counts=True)


@pytest.fixture(scope="module")
def trained(examples):
    return fit_block_classifier(*examples)


@pytest.mark.parametrize("seed", range(40))
def test_min_cut_matches_brute_force(seed):
    rng = random.Random(seed)
    terminals = [rng.randint(-9, 9) for _ in range(8)]
    edges = [(*rng.sample(range(8), 2), rng.randint(0, 5)) for _ in range(12)]

    def cost(labels):
        unary_cost = sum(
            abs(t) for t, label in zip(terminals, labels) if label != (t > 0)
        )
        return unary_cost + sum(c for a, b, c in edges if labels[a] != labels[b]), sum(
            labels
        )

    assert tuple(solve_min_cut(terminals, edges)) == min(
        product((False, True), repeat=8), key=cost
    )


@pytest.mark.parametrize("design", LAYOUT_TEMPLATES)
def test_extracts_article_from_each_layout(trained, design):
    page = LAYOUT_TEMPLATES[design].format(**PARTS)
    assert trained.main_text(page).split() == " ".join(ARTICLE.values()).split()


@pytest.mark.parametrize("part", CONTENT_SNIPPETS + BOILERPLATE_SNIPPETS)
def test_separates_content_from_embedded_boilerplate(trained, part):
    for body in (BODY + "{part}", BODY.replace("<p>{last}", "{part}<p>{last}")):
        render_page = f"<article><h1>{{title}}</h1>{body}</article>".format
        expected = render_page(
            part=part.format(**PARTS) * (part in CONTENT_SNIPPETS), **PARTS
        )
        actual = trained.main_text(render_page(part=part.format(**PARTS), **PARTS))
        assert actual.split() == extract_visible_words(expected)


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<title>Hi all</title><body><b>Hi all</b><p>Some text.</p>",
            "Hi all Some text.",
        ),
        (
            '<h1>Hi</h1><article class="post comments-open"><p>One.<p>Two.</article>',
            "Hi One. Two.",
        ),
        (
            "<article><p>Un<span class=advert>Buy!</span>cut <i class=ad>x</i> line.",
            "Uncut line.",
        ),
        (
            "<article><h1>Hi</h1><p>One.<h2>3 Comments</h2><ol><li>Yes.<li>No.</ol>",
            "Hi One.",
        ),
    ],
)
def test_small_pages(trained, page, expected):
    assert trained.main_text(page) == expected


def test_smoothness_edges_reduce_error_on_held_out_layouts(trained, examples):
    rows, counts = examples[0].copy(), examples[1]
    rows[:, len(FEATURES) : -1] = 0
    held_out = make_labelled_layouts(range(1_000, 1_500))

    def error_rate(classifier):
        pairs = (
            pair
            for layout, rows in held_out
            for pair in zip(classifier.label(layout), rows)
        )
        return np.mean([label != row[-1] for label, row in pairs])

    assert error_rate(trained) < min(
        0.02, 0.75 * error_rate(fit_block_classifier(rows, counts))
    )


def test_ambiguous_block_label_depends_on_neighbours(trained):
    link = "<a href=/x>See the other story</a>"
    text = f"<p>{prose(1)}</p>"
    extract = trained.main_text
    assert "other story" in extract(f"<article>{text}<p>{link}</p>{text}</article>")
    assert "other story" not in extract(
        f"<article>{text}{text}<div>{link}</div></article>"
    )


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        (
            "<p>a&amp;b &lt;i&gt; &#233;&#x4e2d;&nbsp;\n c&amp;lt;",
            ["a&b <i> é中 c&lt;"],
        ),
        ("<P>un<b>bro</b>ken<br/>line<p>1 < 2", ["unbroken line", "1 < 2"]),
        (
            '<script>x="</p>"</script><!-- <p>no --><p title="a>b">yes<style>p{}</style>',
            ["yes"],
        ),
        (
            "<svg/><p>a<span style='display: none'>b</span><noscript>c</noscript><!-- d",
            ["a"],
        ),
        ("&#" + "9" * 5_000 + ";", ["\N{REPLACEMENT CHARACTER}"]),
    ],
)
def test_parses_markup_like_a_browser(source, blocks):
    assert [block.text for block in parse_page(source).blocks] == blocks


@pytest.mark.parametrize(
    "unit", ["<div>x", "<p>x", "<a ", '<a b="', "<script ", "<!--", "</i>"]
)
def test_large_malformed_pages_are_not_truncated(trained, unit):
    text = trained.main_text("<article>" + unit * 30_000)
    assert len(text.split()) == (30_000 if unit[-1] == "x" else 0)


@pytest.mark.parametrize(
    "unit", ["<div>x", "<p>xy", "<i class=ad>x<div>", "<div><h2>Comments"]
)
def test_runtime_scales_linearly_with_page_size(trained, unit):
    def time_extraction(n_units):
        start = time.thread_time()
        trained.main_text(
            f"<title>{'x' * 20 * n_units}</title><article>{unit * n_units}"
        )
        return time.thread_time() - start

    assert time_extraction(16_000) < 4 * 16 * time_extraction(1_000)


def test_handles_random_malformed_html(trained):
    tags = "p div h1 h2 header hgroup main article li td form a b svg title pre x-ad".split()
    fragments = [f"<{slash}{tag}>" for tag in tags for slash in ("", "/")] + [
        "x ",
        " x x ",
    ] * 6
    fragments += ["<title>x</title>", "<i class=ad>", "<div class=k>", " Comments "]
    rng = random.Random(0)
    for _ in range(10_000):
        markup = "".join(rng.choices(fragments, k=rng.randrange(20)))
        assert set(trained.main_text(markup).split()) <= {"x", "Comments"}


def test_main_text_matches_article_element(spark, corpus):
    expected = []
    for page_id, url, source in corpus.rows("SELECT * FROM pages ORDER BY page_id"):
        article = (source or "").split("<article>")[-1].split("</article>")[0]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert sorted(queries.page_main_texts(spark, corpus.folder).collect()) == expected


def test_preserves_columns_for_edge_case_rows(spark, trained):
    rows = [
        (None, None, "<p>Same."),
        (None, None, "<p>Same."),
        (1, "u", None),
        (1, "u", "<nav>x"),
    ]
    pages = add_conflicting_columns(
        make_df(spark, rows, "page_id bigint, url string, html string")
    )
    pages = pages.selectExpr("*", "7 AS text")
    result = extract_main_text(pages, trained)
    assert result.columns == pages.columns
    assert [row.text for row in result.collect()] == ["Same.", "Same.", "", ""]


def test_classifier_learns_from_labelled_pages(spark):
    rows = [
        (1, "<nav>Keep this</nav><p>Drop that", "Keep  this"),
        (None, None, None),
    ] * 2
    train_df = make_df(spark, rows, "page_id bigint, html string, text string")
    assert (
        train_block_classifier(train_df).main_text("<p>No.</p><nav>Yes</nav>") == "Yes"
    )
    assert train_block_classifier(train_df.limit(0)).main_text("<p>No.") == ""
