"""Derive cues from an element's tag, classes and id. Cues are classifier inputs, not labels."""

from __future__ import annotations

import re
from enum import IntFlag, auto
from functools import lru_cache


class Cue(IntFlag):
    """A markup signal about the role of a page element."""

    CONTENT = auto()
    # A tag or ARIA role for non-article regions, such as navigation or a footer.
    LANDMARK = auto()
    FORM = auto()
    HEADER = auto()
    # An unambiguous boilerplate name, such as "cookie-bar".
    PLAIN_NAME = auto()
    # A boilerplate word combined with unknown words, as in "acme-ad" but also "cookie-recipe".
    PLAIN_WORD = auto()
    # An ambiguous name that could also be a topic, such as "discussion". Ids often name topics.
    VAGUE_CLASS = auto()
    VAGUE_ID = auto()
    VAGUE_WORD = auto()


NO_CUE = Cue(0)

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Cues for the tags and ARIA roles that mark page regions.
_LANDMARK_CUES = {
    **dict.fromkeys("article main".split(), Cue.CONTENT),
    **dict.fromkeys("aside button dialog footer menu nav".split(), Cue.LANDMARK),
    **dict.fromkeys(
        "alert alertdialog banner complementary contentinfo".split(), Cue.LANDMARK
    ),
    **dict.fromkeys("navigation search".split(), Cue.LANDMARK),
    "form": Cue.FORM,
    "header": Cue.HEADER,
}

# Words commonly used in the class names and ids of those regions.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"""advert|breadcrumb|comment(?!ary)|cookie|footer|navbar|navigation|newsletter|sidebar|sponsor
    |^(?:ads?|ad(?:box|sbygoogle|sense|slot|unit)|aside|consent|copyright|disqus|foot|gdpr|login
    |masthead|modal|nav|pager|pagination|popup|promo|signup|subscribe|toolbar|topbar)$""",
    re.VERBOSE,
)
_AMBIGUOUS_WORDS = frozenset(
    """alert banner disclaimer discussion legal menu notice promotion recommended related replies
    reply respond responses search share sharing side skip social teaser trending widget""".split()
)
_HEADER_WORDS = frozenset(("head", "header"))
_CONTENT_WORDS = frozenset("article articlebody content entry main post story".split())
_FILLER_WORDS = _CONTENT_WORDS | frozenset(
    """area articles bar block body bottom box buttons col column container form global icons inline
    inner item items left link links list message page panel posts primary reader right secondary
    section site slot stories text tools top unit user wrap wrapper""".split()
)

# Modifiers such as "has-sidebar" or "comments-open" describe an element's state, not its role.
_MODIFIER_NAME_PATTERN = re.compile(
    "^(?:has|with|without|no|tag|category)[-_]|[-_](?:open|closed|enabled|disabled|free|on|off)$"
)

# Allow a trailing digit, but ignore letters inside generated names such as "x7ad3f".
_WORD = re.compile(r"(?<![a-z\d])[a-z]+(?=\d?(?![a-z\d]))")


def get_element_cues(tag: str, attributes: dict[str, str]) -> Cue:
    """Return an element's cues. Heading ids are ignored, as they derive from the heading text."""
    element_id = "" if tag in HEADING_TAGS else attributes.get("id", "")
    attribute_values = (
        attributes.get(key, "") for key in ("role", "class", "itemprop")
    )
    return _cues(tag, element_id, *attribute_values)


@lru_cache(maxsize=4_096)
def _cues(tag: str, given_id: str, role: str, classes: str, item: str) -> Cue:
    cues = _LANDMARK_CUES.get(tag, NO_CUE) | _LANDMARK_CUES.get(role, NO_CUE)
    # Treat the tag of a custom element like a class name.
    for name in [*classes.split(), *item.split(), tag * ("-" in tag)]:
        cues |= _get_name_cue(name, Cue.VAGUE_CLASS)
    return cues | _get_name_cue(given_id, Cue.VAGUE_ID)


def _get_name_cue(name: str, ambiguous_cue: Cue) -> Cue:
    words = set() if _MODIFIER_NAME_PATTERN.search(name) else set(_WORD.findall(name))
    boilerplate_words = set(filter(_BOILERPLATE_NAME_PATTERN.search, words))
    all_words_known = (
        words <= boilerplate_words | _AMBIGUOUS_WORDS | _HEADER_WORDS | _FILLER_WORDS
    )
    if boilerplate_words:
        return Cue.PLAIN_NAME if all_words_known else Cue.PLAIN_WORD
    if words & _AMBIGUOUS_WORDS:
        return ambiguous_cue if all_words_known else Cue.VAGUE_WORD
    if words & _HEADER_WORDS and not words & (_CONTENT_WORDS - {"main"}):
        return Cue.HEADER
    return Cue.CONTENT if words & _CONTENT_WORDS else NO_CUE
