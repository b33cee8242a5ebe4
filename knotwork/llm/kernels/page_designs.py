"""Generate synthetic HTML pages with random layouts and known main text, as labeled examples.

Each template uses HTML landmarks and descriptive class names or ids always, sometimes or never.
Articles consist of random words and include content easily misclassified as boilerplate: short
lines, links, code, steps, and sections whose ids or wording resemble site boilerplate.
"""

from __future__ import annotations

import random
from string import ascii_lowercase

# Page component -> (landmark tag, common class names and ids).
_PAGE_COMPONENTS = {
    "advert": (
        "div",
        "ad ad-slot advert ads sponsored promo-box banner acme-ad adsbygoogle",
    ),
    "article": ("article", "post entry story content main-content"),
    "body": ("div", "entry-content post-body story-text prose"),
    "comments": (
        "section",
        "comments comment-list discussion responses disqus_thread replies",
    ),
    "footer": ("footer", "footer site-footer legal copyright foot-notes"),
    "header": ("header", "header site-header masthead topbar"),
    "main": ("main", "main page-content wrapper has-sidebar"),
    "menu": ("nav", "nav menu navbar main-menu breadcrumbs"),
    "notice": (
        "div",
        "cookie-bar notice consent alert disclaimer site-notice cookie-law",
    ),
    "share": ("div", "share social share-buttons social-links share-this"),
    "sidebar": (
        "aside",
        "sidebar related widget trending side related-posts recommended-reads",
    ),
}
_BOILERPLATE_PHRASES = (
    "We use cookies to",
    "This site uses cookies.",
    "Subscribe to our newsletter",
    "Advertisement",
    "Sponsored:",
    "Share this",
)
_LEGAL_PHRASES = ("© 2020", "All rights reserved.", "Privacy policy")
_COMMENT_HEADINGS = ("Comments", "12 comments", "3 Responses", "Leave a reply")
_TOPICS = "discussion legal search social related-work side-effects social-impact results".split()


def designed_page(seed: int) -> tuple[str, str]:
    """Return the HTML and the main text of one synthetic page."""
    template = _PageTemplate(random.Random(seed))
    return template.page(), " ".join(template.main_text)


class _PageTemplate:
    def __init__(self, rng: random.Random):
        self._chance = rng
        self._uses_landmarks = rng.choice((0, 0.5, 1, 1))
        self._uses_names = rng.choice((0, 0.6, 1, 1))
        self._paragraph_tag = rng.choice(("p", "p", "p", "div"))
        self.main_text: list[str] = []

    def page(self) -> str:
        title = self._main(self._words(2, 10))
        head = self._maybe(0.8, f"<title>{title}{self._maybe(0.5, ' | Site')}</title>")
        headline_tag = self._pick("h1", "h1", "h1", "h1", "h2", "div")
        headline = f"<{headline_tag}>{title}</{headline_tag}>"
        if self._chance.random() < 0.25:
            headline += self._tagged(
                self._pick("p", "div"), self._main(self._words(2, 25))
            )
        outer_headline, inner_headline = self._pick(
            (headline, ""), *[("", headline)] * 5
        )
        comments = self._maybe(0.5, self._comments())
        inner_comments, outer_comments = self._pick(
            (comments, ""), ("", comments), ("", comments)
        )
        article = self._part("article", inner_headline + self._body() + inner_comments)
        middle = (
            outer_headline
            + article
            + self._extras(self._share, self._sidebar, self._advert)
            + outer_comments
        )
        middle = self._pick(middle, self._part("main", middle))
        top = self._extras(
            self._notice, self._header, self._header, self._menu, self._advert
        )
        bottom = self._extras(self._sidebar, self._advert, self._form, self._notice)
        rows = (top, f"{self._menu()}<td>{middle}", bottom, f"© {self._words(1, 9)}")
        table_layout = self._maybe(
            0.1, f"<table><tr><td>{'<tr><td>'.join(rows)}</table>"
        )
        return head + (
            table_layout or top + middle + bottom + self._maybe(0.8, self._footer())
        )

    def _body(self) -> str:
        group_tag = self._pick(None, None, None, "section", "div")
        groups = []
        for _ in range(self._chance.randint(1, 4)):
            fragments = [self._paragraph()]
            for _ in range(self._chance.randrange(4)):
                fragments.append(
                    self._pick(self._paragraph, self._insert, self._intrusion)()
                )
            id_attr = (
                self._maybe(0.6, f" id={self._pick(*_TOPICS)}")
                if group_tag == "section"
                else ""
            )
            group = "".join(fragments)
            groups.append(
                self._tagged(group_tag, group, id_attr) if group_tag else group
            )
        return self._pick("".join(groups), self._part("body", "".join(groups)))

    def _paragraph(self) -> str:
        text = self._sentences()
        if self._chance.random() < 0.06:
            text = f"{self._pick(*_LEGAL_PHRASES)} {text}"
        elif self._chance.random() < 0.03:
            text = f"{self._words(80, 200)} uses cookies {text}"
        first_word, space, rest = self._main(text).partition(" ")
        first_word = (
            self._maybe(0.25 * (len(rest) > 20), self._link(first_word)) or first_word
        )
        return self._tagged(self._paragraph_tag, first_word + space + rest)

    def _insert(self) -> str:
        """Generate article content other than a plain paragraph, such as a list or a table."""
        item_template, wrapper_template = self._pick(
            ("<h2>{short}</h2>", "{}"),
            ("<h3>{short}</h3><p>{long}</p>", "{}"),
            ("<li>{long}", "<ul>{}</ul>"),
            ("<li>{short}", "<ol>{}</ol>"),
            ("<p><a href=/>{short}</a></p>", "{}"),
            ("<blockquote>{long}</blockquote>", "{}"),
            ("<div class=highlight><pre>{short}</pre></div>", "{}"),
            ("<div class=step><h4>{short}</h4><p>{long}</p></div>", "{}"),
            ("<div class=step>{long}</div>", "{}"),
            ("<div class=caption>{short}</div>", "{}"),
            ("<figure><figcaption>{short}</figcaption></figure>", "{}"),
            ("<tr><td>{short}<td>{long}", "<table>{}</table>"),
            ("<p>{long}</p>", f"<section id={self._pick(*_TOPICS)}>{{}}</section>"),
            ("<p>{long}</p>", f"<div class={self._pick(*_TOPICS)}-notes>{{}}</div>"),
        )
        fragments = []
        for _ in range(self._pick(1, 1, 2, 3)):
            texts = {"short": self._words(1, 7), "long": self._sentences()}
            used_texts = {
                name: self._main(text)
                for name, text in texts.items()
                if name in item_template
            }
            fragments.append(item_template.format(**used_texts))
        return wrapper_template.format("".join(fragments))

    def _intrusion(self) -> str:
        """Generate in-article boilerplate, which must carry a signal that identifies it as such."""
        _, names = _PAGE_COMPONENTS[self._pick("advert", "notice", "share", "sidebar")]
        class_name = self._pick(*names.split()[:5])
        line = self._words(1, 5)
        tag = self._pick("div", "div", "p", "section", "span", "ins")
        return self._pick(
            self._tagged(tag, self._text_block(tag), f" class={class_name}"),
            self._tagged(tag, self._text_block(tag), f" class={class_name}"),
            self._tagged(
                "div", self._text_block("div"), f" class={self._words(1, 1)}-ad"
            ),
            self._tagged(self._pick("aside", "footer", "nav"), self._text_block("div")),
            self._tagged(self._pick("div", "p"), self._site_talk()),
            self._tagged(
                "div", f"<p>{self._site_talk()}</p><p>{line}</p><button>OK</button>"
            ),
            self._tagged(
                "div", f"<h4>{line}</h4>{self._pick(self._menu, self._form)()}"
            ),
            self._pick(self._menu, self._share)(),
            self._form(),
        )

    def _comments(self) -> str:
        comment_tag = self._pick("div", "article", "li")
        author_tag = self._pick("b", "b", "div", "p", None)
        heading = self._maybe(
            0.5 if author_tag else 1, f"<h3>{self._pick(*_COMMENT_HEADINGS)}</h3>"
        )
        reply_link = self._maybe(0.3, self._link("Reply"))
        comments = ""
        for _ in range(self._chance.randint(2, 4)):
            byline = self._tagged(author_tag, self._words(1, 3)) if author_tag else ""
            comments += self._tagged(
                comment_tag, f"{byline}<p>{self._sentences()}</p>{reply_link}"
            )
        section = heading + (
            f"<ol>{comments}</ol>" if comment_tag == "li" else comments
        )
        return self._pick(section, *[self._part("comments", section)] * 3)

    def _header(self) -> str:
        site_name = self._tagged(
            self._pick("h1", "h2", "div", "div"), self._words(1, 3)
        )
        return self._part(
            "header", site_name + self._maybe(0.5, f"<p>{self._words(3, 12)}</p>")
        )

    def _menu(self) -> str:
        links = [
            self._link(self._words(1, 3)) for _ in range(self._chance.randint(2, 5))
        ]
        return self._part(
            "menu", self._pick(" ".join(links), f"<ul><li>{'<li>'.join(links)}</ul>")
        )

    def _share(self) -> str:
        return self._part(
            "share", " ".join(self._link(self._words(1, 3)) for _ in range(2))
        )

    def _sidebar(self) -> str:
        teasers = (
            self._maybe(0.6, self._menu()) + self._text_block("div") for _ in range(2)
        )
        heading = self._maybe(0.6, f"<h3>{self._words(1, 3)}</h3>")
        return self._part("sidebar", heading + "".join(teasers))

    def _advert(self) -> str:
        return self._part("advert", self._text_block("div"))

    def _notice(self) -> str:
        text = self._pick(self._site_talk, self._sentences)()
        return self._part(
            "notice", self._pick(text, f"<p>{text}</p><button>Accept</button>")
        )

    def _form(self) -> str:
        return f"<form>{self._text_block('div')}<input><button>Send</button></form>"

    def _footer(self) -> str:
        text = f"{self._maybe(0.6, self._pick(*_LEGAL_PHRASES))} {self._words(2, 30)}"
        inner_html = self._pick(text, f"<p>{text}</p>") + self._maybe(0.3, self._menu())
        return self._part("footer", inner_html)

    def _part(self, component: str, inner_html: str) -> str:
        landmark, names = _PAGE_COMPONENTS[component]
        attribute = self._maybe(0.7, f" class=x{self._chance.randrange(10**6)}")
        if self._chance.random() < self._uses_names:
            attribute = (
                f" {self._pick('class', 'class', 'id')}={self._pick(*names.split())}"
            )
        return self._tagged(
            self._maybe(self._uses_landmarks, landmark) or "div", inner_html, attribute
        )

    def _extras(self, *builders) -> str:
        return "".join(build() for build in builders if self._chance.random() < 0.35)

    def _site_talk(self) -> str:
        return f"{self._pick(*_BOILERPLATE_PHRASES)} {self._words(0, 45)}{self._pick('', '.')}"

    def _text_block(self, parent_tag: str) -> str:
        text = self._sentences()
        return (
            self._pick(text, f"<p>{text}</p>")
            if parent_tag in ("div", "section")
            else text
        )

    def _sentences(self) -> str:
        return self._words(1, self._pick(4, 30, 80, 150)) + self._maybe(0.7, ".")

    def _words(self, min_words: int, max_words: int) -> str:
        letters = self._chance.choices(
            ascii_lowercase, k=self._chance.randint(min_words, max_words)
        )
        stem = "".join(self._chance.choices(ascii_lowercase, k=4))
        return " ".join(stem + letter for letter in letters)

    def _main(self, text: str) -> str:
        self.main_text.append(text)
        return text

    def _maybe(self, probability: float, text: str) -> str:
        return text if self._chance.random() < probability else ""

    def _pick(self, *options):
        return self._chance.choice(options)

    @staticmethod
    def _link(text: str) -> str:
        return f"<a href=/>{text}</a>"

    @staticmethod
    def _tagged(tag: str, inner_html: str, attributes: str = "") -> str:
        return f"<{tag}{attributes}>{inner_html}</{tag}>"
