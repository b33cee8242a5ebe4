"""Parse HTML into blocks of visible text in linear time, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|textarea|title) (?:\s[^<>]*)? (?<!/)> (.*?) (?:</\1\s*>|\Z)
      | [!?][^>]*>?
      | (/?) ([a-z][^\s/>]*) ((?:[^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | =)*) >?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# HTML tags grouped by layout behavior. All other elements are inline.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio canvas iframe noscript object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)

# The open elements that each start tag implicitly closes. Every block tag also closes a <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

BlockPredicate = Callable[[str, dict[str, str]], bool]


@dataclass(eq=False)
class Element:
    """A block-level element that contains ``page.blocks[first:end]``."""

    tag: str
    attributes: dict[str, str]
    parent: Element | None
    first: int
    end: int = 0


class Block(NamedTuple):
    """Whitespace-normalized text with its link character count and innermost element.

    ``is_glued`` is true if it continues the previous block on the same line without whitespace.
    """

    text: str
    link_chars: int
    element: Element
    is_glued: bool


class Page(NamedTuple):
    """A parsed page: its title, blocks in document order, and elements with parents first."""

    title: str
    blocks: list[Block]
    elements: list[Element]


def parse_page(html: str, block_predicate: BlockPredicate | None = None) -> Page:
    """Parse a page, decoding entities and skipping scripts, styles, comments and hidden elements.

    An inline element outside ``<pre>`` and ``<code>`` is also treated as a block if
    ``block_predicate`` returns true for its tag and attributes.
    """
    builder, title = _PageBuilder(block_predicate), ""
    parts = iter(_MARKUP.split(html.removeprefix("\N{BYTE ORDER MARK}")))
    builder.add_text(next(parts))
    for raw_tag, raw_text, slash, tag, attributes, text in zip(
        *[parts] * (_MARKUP.groups + 1)
    ):
        if slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
        elif raw_tag and not title and raw_tag.lower() == "title":
            title = " ".join(_decode_entities(raw_text).split())
        if text:
            builder.add_text(text)
    builder.finish()
    return Page(title, builder.blocks, builder.elements)


def _decode_entities(text: str) -> str:
    # Truncate numeric references because int() rejects strings with thousands of digits. No valid
    # code point has more than seven.
    return unescape(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text)) if "&" in text else text


class _PageBuilder:
    """Tracks the stack of open elements and flushes a text block at each block-level boundary."""

    def __init__(self, block_predicate: BlockPredicate | None):
        self._stands_out = block_predicate
        self.blocks: list[Block] = []
        self.elements = [Element("body", {}, None, 0)]
        self._current = self.elements[0]
        self._open: list[tuple[str, bool, bool, bool]] = []
        self._open_blocks = ["body"]
        self._is_in_word = False
        self._n_open: dict[str, int] = defaultdict(int)
        self._n_hiding = self._n_linking = self._link_chars = 0
        self._texts: list[str] = []

    def add_text(self, text: str) -> None:
        if not self._n_hiding:
            self._texts.append(_decode_entities(text))
            if self._n_linking:
                self._link_chars += len(self._texts[-1].strip())

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and _is_self_closing(raw_attributes)
        ):
            if tag in ("br", "hr"):
                self.add_text(" ")
            return
        matches = _ATTRIBUTE.findall(raw_attributes.lower()) if raw_attributes else ()
        attributes = {name: "".join(values) for name, *values in matches}
        is_block = tag in _BLOCK_TAGS
        if is_block:
            while self._open_blocks[-1] in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self.close(self._open_blocks[-1])
            self._open_blocks.append(tag)
        elif self._stands_out and not (self._n_open["pre"] or self._n_open["code"]):
            is_block = self._stands_out(tag, attributes)
        if is_block:
            self._end_block(tag)
            self._current = Element(tag, attributes, self._current, len(self.blocks))
            self.elements.append(self._current)
        is_hidden = tag in _INVISIBLE_TAGS or bool(
            attributes and _is_hidden(attributes)
        )
        is_link = tag == "a" and "href" in attributes
        self._open.append((tag, is_hidden, is_link, is_block))
        self._n_open[tag] += 1
        self._n_hiding += is_hidden
        self._n_linking += is_link

    def close(self, tag: str) -> None:
        if self._n_open.get(tag):
            while self._close_innermost() != tag:
                pass
        elif tag in _BLOCK_TAGS or tag == "br":
            self.add_text(" ")

    def finish(self) -> None:
        while self._open:
            self._close_innermost()
        self._end_block("body")
        self._current.end = len(self.blocks)

    def _close_innermost(self) -> str:
        tag, is_hidden, is_link, is_block = self._open.pop()
        self._n_open[tag] -= 1
        self._n_hiding -= is_hidden
        self._n_linking -= is_link
        if tag in _BLOCK_TAGS:
            self._open_blocks.pop()
        if is_block:
            self._end_block(tag)
            self._current.end = len(self.blocks)
            self._current = self._current.parent
        return tag

    def _end_block(self, boundary_tag: str) -> None:
        if raw_text := "".join(self._texts):
            if text := " ".join(raw_text.split()):
                is_continuation = self._is_in_word and not raw_text[0].isspace()
                link_chars = min(self._link_chars, len(text))
                self.blocks.append(
                    Block(text, link_chars, self._current, is_continuation)
                )
            self._texts, self._link_chars, self._is_in_word = (
                [],
                0,
                not raw_text[-1].isspace(),
            )
        self._is_in_word &= boundary_tag not in _BLOCK_TAGS


def _is_self_closing(attributes: str) -> bool:
    return attributes == "/" or attributes.endswith((" /", '"/', "'/"))


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
