"""Extract text, markup and position features from a page's blocks for the classifier.

No classification happens here. Positions are relative to two reference points: the headline and
the *anchor*, which is the group of similar blocks with the most prose shortly after the headline.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate

from knotwork.llm.kernels.html_blocks import Block, Element, parse_page
from knotwork.llm.kernels.page_names import HEADING_TAGS, NO_CUE, Cue, get_element_cues

_TEXT_FEATURES = (
    """constant log_length link_share is_link is_listed_link ends_sentence site_talk
    legal_talk loose_legal_talk is_paragraph is_heading is_item""".split()
)
_POSITION_FEATURES = (
    """is_headline before_headline in_lead beside_anchor in_twin in_signed_box
    under_remarks_heading vague_id_near_anchor heads_no_prose""".split()
)
FEATURES = (
    *_TEXT_FEATURES,
    *(f"in_{cue.name.lower()}" for cue in Cue),
    *_POSITION_FEATURES,
)

# For each link type, a block is linked to the closest preceding block in the same group.
LINK_TYPES = ("page", "siblings", "same_kind", "same_box")

# Patterns for site boilerplate, legal notices and comment section headings.
_BOILERPLATE_PATTERN = re.compile(
    r"uses? cookies|accept (?:all )?cookies|our newsletter|^(?:advertisement|sponsored)\b"
    r"|^share (?:this|on)|^leave a (?:comment|reply)|^skip to"
)
_LEGAL_PATTERN = re.compile(
    "©|all rights reserved|privacy policy|terms of (?:use|service)"
)
_COMMENT_HEADING_PATTERN = re.compile(
    r"(?:(?:\d+|no|one|reader|user) )?(?:comments?|replies)(?: \(?\d+\)?)?:?"
    r"|\d+ (?:responses?|reply)|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories)|you m\w+ also like",
    re.IGNORECASE,
)

# Approximate number of surrounding characters that one phrase match counts for.
_PHRASE_SEARCH_CHARS = 250

# A candidate anchor's score is halved when it starts this many prose characters after the headline.
_HALVING_DISTANCE = 200

_PARAGRAPH_TAGS = frozenset(("blockquote", "p", "pre"))
_ITEM_TAGS = frozenset("caption dd dt figcaption li td th".split())
_PROSE_TAGS = (
    HEADING_TAGS
    | _PARAGRAPH_TAGS
    | frozenset("dd dl dt figcaption figure li ol ul".split())
)

_BOILERPLATE_CUES = (
    Cue.LANDMARK | Cue.FORM | Cue.HEADER | Cue.PLAIN_NAME | Cue.VAGUE_CLASS
)
_CUE_FEATURE_VECTORS = [
    tuple(float(cues & cue > 0) for cue in Cue) for cues in range(2 ** len(Cue))
]


class Layout:
    """A page's ``blocks``, their ``features``, and the links between them (see `ties`)."""

    def __init__(self, html: str):
        title, self.blocks, self._elements = parse_page(html, _stands_out)
        self._prose = [
            0,
            *accumulate(len(block.text) - block.link_chars for block in self.blocks),
        ]
        self._cues: dict[Element | None, Cue] = {None: NO_CUE}
        self._kinds: dict[Element | None, int] = {None: -1}
        self._read_markup()
        self._remarks = self._under_remarks_headings()
        self._headline = self._find_headline(title)
        self._anchor = self._find_anchor()
        self.features = [
            (
                *_extract_text_features(block),
                *_CUE_FEATURE_VECTORS[self._cues[block.element]],
                *map(float, position_features),
            )
            for block, position_features in zip(self.blocks, self._places())
        ]

    def ties(self) -> Iterator[tuple[int, int, int]]:
        """Yield ``(earlier block, block, LINK_TYPES index)`` for blocks likely to share a label.

        Blocks are the same kind if they have the same path of tags and classes. A box is the
        outermost ``div`` that does not contain the anchor's first block. A change in cues may mean
        a change in label, so only ``same_box`` links connect blocks with different cues.
        """
        boxes: dict[Element | None, Element | None] = {None: None}
        for node in self._elements:
            is_box = node.tag == "div" and not node.first <= self._anchor[0] < node.end
            boxes[node] = boxes[node.parent] or (node if is_box else None)
        last_index: dict[tuple, int] = {}
        for index, (_, _, element, _) in enumerate(self.blocks):
            cues, box = self._cues[element], boxes[element]
            group_keys = (
                cues,
                (element.parent, cues),
                (self._kinds[element], cues),
                box or index,
            )
            for group in enumerate(group_keys):
                if group in last_index and (group[0] or last_index[group] == index - 1):
                    yield last_index[group], index, group[0]
                last_index[group] = index

    def _read_markup(self) -> None:
        """Propagate cues down the tree, ignoring boilerplate cues on whole-article wrappers."""
        path_ids: dict[tuple, int] = {}
        n_h1 = [0, *accumulate(block.element.tag == "h1" for block in self.blocks)]
        main = next((node for node in self._elements if node.tag == "main"), None)
        main_ancestors = set(_ancestors(main))
        for element in self._elements:
            path = (
                self._kinds[element.parent],
                element.tag,
                element.attributes.get("class"),
            )
            self._kinds[element] = path_ids.setdefault(path, len(path_ids))
            inherited = self._cues[element.parent]
            own = get_element_cues(element.tag, element.attributes)
            if own:
                prose_chars = self._prose[element.end] - self._prose[element.first]
                has_h1 = (
                    n_h1[element.end] > n_h1[element.first] and element.tag != "header"
                )
                if element in main_ancestors or (
                    has_h1 and 2 * prose_chars > self._prose[-1]
                ):
                    own &= Cue.CONTENT
                inherited |= (
                    own & ~Cue.HEADER if Cue.CONTENT in inherited | own else own
                )
            self._cues[element] = inherited

    def _under_remarks_headings(self) -> set[int]:
        """Return block indices from a heading such as "3 Comments" to the end of its section."""
        indices, end, heading_tag = set(), 0, ""
        for index, (text, link_chars, element, _) in enumerate(self.blocks):
            if element.tag in HEADING_TAGS and element.tag <= heading_tag:
                end = 0
            is_heading = (
                element.tag in HEADING_TAGS and element.tag != "h1" and not link_chars
            )
            if is_heading and _COMMENT_HEADING_PATTERN.fullmatch(text):
                containers = (
                    node for node in _ancestors(element) if node.end > index + 1
                )
                end = max(end, next(containers, element).end)
                heading_tag = element.tag
            if index < end:
                indices.add(index)
        return indices

    def _find_headline(self, title: str) -> int:
        """Return the index of the best title match, falling back to the first ``h1``, then -1."""
        scores = {}
        for index, (text, _, element, _) in enumerate(self.blocks):
            match_length = (
                len(text) if title.startswith(text) or title.endswith(text) else 0
            )
            cues = self._cues[element]
            is_title = 2 * match_length > len(title)
            if (is_title or element.tag == "h1") and not cues & _BOILERPLATE_CUES:
                scores[index] = (
                    Cue.CONTENT in cues,
                    match_length,
                    element.tag == "h1",
                    -index,
                )
        return max(scores, key=scores.get, default=-1)

    def _find_anchor(self) -> list[int]:
        groups = defaultdict(list)
        for index, (_, _, element, _) in enumerate(self.blocks):
            groups[element.parent, self._kinds[element], self._cues[element]].append(
                index
            )
        return max(groups.values(), key=self._claim, default=[0])

    def _places(self) -> Iterator[tuple[bool, ...]]:
        """Yield the `_POSITION_FEATURES` of each block."""
        anchor = self._anchor
        first, last = (self.blocks[index].element for index in (anchor[0], anchor[-1]))
        ancestors = _ancestors(first if first is last else first.parent)
        containers = [node for node in ancestors if node.tag not in _PROSE_TAGS]
        container = next(
            (node for node in containers if node.tag == "article"), containers[0]
        )

        neighbors = _get_block_indices(
            self._loose_prose(container) if container.parent is None else [container]
        )
        neighbors.update(anchor)
        continuations = self._in_twins(container, anchor[0])
        comment_blocks = self._in_signed_boxes(anchor[-1])
        for index, block in enumerate(self.blocks):
            is_near = index in neighbors or index in continuations
            is_subheading = (
                block.element.tag in HEADING_TAGS and index != self._headline
            )
            yield (
                index == self._headline,
                index < self._headline,
                0 <= self._headline < index < anchor[0] and not is_near,
                index in neighbors,
                index in continuations and index not in neighbors,
                index in comment_blocks,
                index in self._remarks,
                is_near and Cue.VAGUE_ID in self._cues[block.element],
                is_subheading and not self._is_prose(index + 1),
            )

    def _is_prose(self, index: int) -> bool:
        if index == len(self.blocks):
            return False
        text, link_chars, element, _ = self.blocks[index]
        return 2 * link_chars < len(text) and Cue.FORM not in self._cues[element]

    def _claim(self, group: list[int]) -> tuple[bool, float]:
        """Score a candidate anchor by prose length, weighted by cues and headline proximity."""
        first = group[0]
        cues = self._cues[self.blocks[group[0]].element]
        score = sum(self._prose[index + 1] - self._prose[index] for index in group)
        if Cue.CONTENT in cues:
            score *= 4
        if cues & (Cue.PLAIN_WORD | Cue.VAGUE_ID) or group[-1] <= self._headline:
            score /= 4
        if self._is_under_headline(first):
            score *= 8
        if self._headline >= 0:
            distance = max(0, self._prose[first] - self._prose[self._headline + 1])
            score /= 1 + distance / _HALVING_DISTANCE
        return not (cues & _BOILERPLATE_CUES or first in self._remarks), score

    def _is_under_headline(self, index: int) -> bool:
        """Return whether a block follows the headline within the same non-root container."""
        if not 0 <= self._headline < index:
            return False
        container = self.blocks[self._headline].element.parent
        if container is not None and container.tag in ("header", "hgroup"):
            container = container.parent
        return (
            container is not None
            and container.parent is not None
            and index < container.end
        )

    def _loose_prose(self, parent: Element | None) -> list[Element]:
        children = (node for node in self._elements if node.parent is parent)
        return [child for child in children if child.tag in _PROSE_TAGS]

    def _in_twins(self, container: Element, anchor_start: int) -> set[int]:
        """Return indices of blocks that may continue the article in or between similar containers."""
        is_marked = container.tag == "section" or "class" in container.attributes
        is_eligible = is_marked or self._is_under_headline(anchor_start)
        if container.tag not in ("div", "section") or not is_eligible:
            return set()
        similar = [
            node
            for node in self._elements
            if self._kinds[node] == self._kinds[container]
        ]
        prose_siblings = self._loose_prose(container.parent)
        return _get_block_indices(
            similar
            + [
                node
                for node in prose_siblings
                if similar[0].first <= node.first < similar[-1].end
            ]
        )

    def _in_signed_boxes(self, anchor_end: int) -> set[int]:
        """Return indices of likely comments: repeated containers with a byline, after the anchor."""
        candidates = [
            node
            for node in self._elements
            if node.tag in ("article", "div", "li")
            and anchor_end < node.first < node.end - 1
            and _is_byline(self.blocks[node.first])
        ]
        sibling_counts = Counter(
            (node.parent, self._kinds[node]) for node in candidates
        )
        return _get_block_indices(
            node
            for node in candidates
            if sibling_counts[node.parent, self._kinds[node]] > 1
        )


def _stands_out(tag: str, attributes: dict[str, str]) -> bool:
    """Return whether an inline element's cues warrant classifying it as a separate block."""
    return bool(
        get_element_cues(tag, attributes)
        & (Cue.PLAIN_NAME | Cue.VAGUE_CLASS | Cue.LANDMARK)
    )


def _is_byline(block: Block) -> bool:
    is_numbered = re.match(
        r"\d|step|part|example|figure|listing", block.text, re.IGNORECASE
    )
    has_byline_tag = block.element.tag in ("article", "div", "header", "li", "p")
    return (
        has_byline_tag
        and len(block.text) < 50
        and block.text[-1] not in ".!?"
        and not is_numbered
    )


def _ancestors(element: Element | None) -> Iterator[Element]:
    """Yield an element and then its ancestors, innermost first."""
    while element is not None:
        yield element
        element = element.parent


def _get_block_indices(elements: Iterable[Element]) -> set[int]:
    indices: set[int] = set()
    for element in elements:
        if element.first not in indices:
            indices.update(range(element.first, element.end))
    return indices


def _extract_text_features(block: Block) -> tuple[float, ...]:
    """Return the `_TEXT_FEATURES`, quantized so that many blocks share a feature vector."""
    text, tag = block.text.lower(), block.element.tag
    link_density = block.link_chars / len(block.text)
    boilerplate_score, legal_score = (
        round(min(1, _PHRASE_SEARCH_CHARS * len(pattern.findall(text)) / len(text)), 1)
        for pattern in (_BOILERPLATE_PATTERN, _LEGAL_PATTERN)
    )
    return (
        1.0,
        round(math.log2(len(text))) / 4 - 1.5,
        round(link_density, 1),
        float(link_density > 0.8),
        float(link_density > 0.8 and tag != "p"),
        float(text[-1] in ".!?。"),
        boilerplate_score,
        legal_score,
        legal_score * (tag not in _PARAGRAPH_TAGS),
        float(tag in _PARAGRAPH_TAGS),
        float(tag in HEADING_TAGS),
        float(tag in _ITEM_TAGS),
    )
