"""Synthetic training pages for the block labeller, built from crawled text and random layouts.

Crawled pages are unlabelled, and those with article markup are not representative of those without.
In a synthetic page the main text is known, and a section may have a semantic tag, a descriptive
class name, or neither.
"""

import string
from collections.abc import Callable, Sequence
from html import escape
from random import Random

from shiftlake.llm.html_blocks import Block, parse_leaf_blocks

# A private-use character that prefixes main-text blocks and is stripped after parsing.
_MAIN_TEXT_MARKER = ""
_CONTAINER_TEMPLATES = ["<div{}>{}</div>"] * 8 + [
    "<section{}>{}</section>",
    "<table><tr><td{}>{}</table>",
]


def generate_synthetic_page(
    words: Sequence[str], rng: Random
) -> tuple[list[Block], list[bool]]:
    """Generate a page from slices of ``words`` and return its blocks and their main-text labels."""
    blocks = parse_leaf_blocks(_LayoutGenerator(words, rng).page())
    labels = [block.text.startswith(_MAIN_TEXT_MARKER) for block in blocks]
    return [
        block._replace(text=block.text.removeprefix(_MAIN_TEXT_MARKER))
        for block in blocks
    ], labels


def generate_random_word(rng: Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))


class _LayoutGenerator:
    def __init__(self, words: Sequence[str], rng: Random):
        self._words, self._random = words, rng
        self._is_marked = rng.random() < 0.7

    def page(self) -> str:
        article = self._article()
        main_template = (
            self._part("{}", "main", "main content")
            if self._random.random() < 0.4
            else "{}"
        )
        # Some sites use semantic markup for the article but not the surrounding boilerplate.
        self._is_marked &= self._random.random() < 0.7
        header = self._some(0.6, self._notice, self._header, self._menu, self._advert)
        after_article = self._some(
            0.4, self._related, self._comments, self._form, self._sidebar, self._advert
        )
        body = main_template.format(
            self._some(0.25, self._sidebar) + article + after_article
        )
        footer = self._some(0.8, self._footer) + self._some(0.2, self._notice)
        return self._nested(header + body + footer)

    def _article(self) -> str:
        headline = self._some(0.85, lambda: self._main("h1", 1, 12))
        if self._is_marked and self._random.random() < 0.2:
            byline = self._part(self._text(2, 8), "div", "byline meta")
            headline = f"<header>{headline}{byline}</header>"
        paragraph_tag = self._random.choice(["p"] * 7 + ["div"])
        weights = {
            lambda: self._main(paragraph_tag, 12, 150): 24,
            lambda: self._main(paragraph_tag, 1, 12): 5 if self._is_marked else 1,
            lambda: self._main("h2 h3 h4", 1, 8) + self._main("p", 12, 90): 3,
            lambda: self._main("pre blockquote figcaption dd", 2, 40): 2,
            lambda: self._element("blockquote section", self._main("p", 5, 90)): 2,
            self._linking_paragraph: 4,
            self._list: 2,
            self._table: 1,
            self._interruption: 3 if self._is_marked else 0,
        }
        builders = self._random.choices(
            list(weights), list(weights.values()), k=self._between(1, 40)
        )
        footer = self._some(0.15 * self._is_marked, self._footer, self._comments)
        body = headline + "".join(build() for build in builders) + footer
        if self._random.random() < 0.15:
            return self._anonymous(body)
        return self._part(body, "article", "article post entry-content story")

    def _linking_paragraph(self) -> str:
        return f"<p>{_MAIN_TEXT_MARKER}{self._text(5, 60)} <a>{self._text(1, 5)}</a> {self._text(1, 30)}</p>"

    def _list(self) -> str:
        return self._element(
            "ul ol", self._repeat(2, 5, lambda: self._main("li", 1, 25))
        )

    def _table(self) -> str:
        rows = self._repeat(
            1, 3, lambda: "<tr>" + self._main("th", 1, 3) + self._main("td", 1, 8)
        )
        return self._element("table", rows)

    def _interruption(self) -> str:
        return self._random.choice([self._advert, self._related, self._form])()

    def _main(self, tags: str, min_words: int, max_words: int) -> str:
        return self._element(tags, _MAIN_TEXT_MARKER + self._text(min_words, max_words))

    def _element(self, tags: str, content: str) -> str:
        tag = self._random.choice(tags.split())
        return f"<{tag}>{content}</{tag}>"

    def _menu(self) -> str:
        return self._part(self._links(1, 3), "nav", "menu navbar breadcrumbs")

    def _header(self) -> str:
        site_name = self._element("div p h1", self._text(1, 6))
        content = site_name + self._some(0.6, lambda: self._links(1, 2))
        return self._part(content, "header", "header masthead")

    def _notice(self) -> str:
        button = self._some(0.6, lambda: self._element("button", self._text(1, 2)))
        return self._part(self._loose(2, 40) + button, "dialog", "cookie-banner notice")

    def _advert(self) -> str:
        content = (
            self._loose(1, 50) if self._is_marked else f"<a>{self._text(3, 15)}</a>"
        )
        return self._part(content, "div", "ad ads advert promo sponsored banner")

    def _related(self) -> str:
        return self._part(
            f"<h3>{self._text(1, 3)}</h3>{self._links(2, 12)}",
            "aside",
            "related share tags",
        )

    def _sidebar(self) -> str:
        blurb = self._some(0.5, lambda: self._loose(8, 70))
        content = f"<h3>{self._text(1, 4)}</h3>{blurb}{self._links(1, 8)}"
        return self._part(content, "aside", "sidebar widget")

    def _comments(self) -> str:
        def build_comment() -> str:
            author = self._element("a b div", self._text(1, 4))
            return self._element("div div li", f"{author}<p>{self._text(3, 80)}</p>")

        content = f"<h3>{self._text(1, 3)}</h3>{self._repeat(1, 6, build_comment)}"
        return self._part(content, "section", "comments discussion")

    def _form(self) -> str:
        fields = f"<label>{self._text(1, 3)}</label><input><button>{self._text(1, 2)}</button>"
        return f"<form>{self._some(0.6, lambda: self._loose(3, 30))}{fields}</form>"

    def _footer(self) -> str:
        content = self._some(0.5, lambda: self._links(1, 3)) + self._loose(2, 30)
        return self._part(content, "footer", "footer copyright")

    def _links(self, min_words: int, max_words: int) -> str:
        def build_link() -> str:
            return f"<a>{self._text(min_words, max_words)}</a> "

        if self._random.random() < 0.3:
            return self._repeat(2, 8, build_link)
        return self._element(
            "ul", self._repeat(1, 8, lambda: self._element("li", build_link()))
        )

    def _part(self, content: str, tag: str, class_names: str) -> str:
        """Wrap a section in a semantic tag or descriptive class if the page uses semantic markup."""
        if not self._is_marked:
            return self._anonymous(content)
        if tag not in ("div", "section") and self._random.random() < 0.5:
            return f"<{tag}>{self._nested(content)}</{tag}>"
        return f'<div class="{self._random.choice(class_names.split())}">{self._nested(content)}</div>'

    def _anonymous(self, content: str) -> str:
        class_attr = self._some(
            0.7, lambda: f' class="x{generate_random_word(self._random)}"'
        )
        return self._random.choice(_CONTAINER_TEMPLATES).format(
            class_attr, self._nested(content)
        )

    def _nested(self, content: str) -> str:
        return self._anonymous(content) if self._random.random() < 0.25 else content

    def _loose(self, min_words: int, max_words: int) -> str:
        return self._random.choice(["{}", "<p>{}</p>"]).format(
            self._text(min_words, max_words)
        )

    def _text(self, min_words: int, max_words: int) -> str:
        start = self._random.randrange(len(self._words))
        return escape(
            " ".join(self._words[start : start + self._between(min_words, max_words)])
        )

    def _between(self, low: int, high: int) -> int:
        """Sample an integer log-uniformly between ``low`` and ``high``."""
        return round(low * (high / low) ** self._random.random())

    def _repeat(self, min_count: int, max_count: int, build: Callable[[], str]) -> str:
        return "".join(
            build() for _ in range(self._random.randint(min_count, max_count))
        )

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(
            build() for build in builders if self._random.random() < probability
        )
