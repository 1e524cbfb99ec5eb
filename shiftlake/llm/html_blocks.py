"""Parse a web page into leaf blocks: runs of text, each with the tags of its enclosing elements.

Like a browser, the parser tolerates malformed HTML: tags may be unclosed, closed twice or truncated.
"""

import re
from collections import Counter
from enum import IntEnum
from functools import lru_cache
from html import unescape
from itertools import compress
from typing import NamedTuple
from zlib import crc32

# HTML elements grouped by how they are parsed. Any other element starts a new block.
SKIPPED_TAGS = "script style title noscript template textarea select svg iframe".split()
INLINE_TAGS = frozenset(
    """abbr area b base bdi bdo big body cite code col data del dfn em embed font head html i img
    input ins kbd link mark meta nobr param picture q rp rt ruby s samp small source span strike
    strong sub sup time track tt u var wbr""".split()
)
BLOCK_TAGS = """
    address article aside blockquote button caption dd details dialog div dl dt figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header label li main menu nav ol p pre section table td th tr ul
""".split()
SIBLING_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords that classify an element by its tag name or the words in its class, id or role.
CONTENT_NAMES = frozenset("article content entry main post story".split())
LAYOUT_NAMES = frozenset(
    """ad ads banner bar byline form header masthead menu meta rail search sidebar tags toolbar
    topbar widget""".split()
)
BOILERPLATE_NAMES = frozenset(
    """advert advertisement adverts alert aside breadcrumb breadcrumbs button comment comments
    complementary consent contentinfo cookie cookies copyright dialog discussion footer hidden label
    login modal nav navbar navigation newsletter notice pagination popup promo recommended related
    replies reply share social sponsor sponsored subscribe""".split()
)
HINT_BUCKETS = 32
TAG_COUNT = len(BLOCK_TAGS) + 1

_TAG_IDS = {tag: tag_id for tag_id, tag in enumerate(BLOCK_TAGS, start=1)}
_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_RE = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|({'|'.join(SKIPPED_TAGS)})(?=[\s>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?"
    r"|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_NAME_ATTRIBUTE_RE = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_HIDDEN_ATTRIBUTE_RE = re.compile(
    r"""\shidden\b|display\s*:\s*none|aria-hidden=["']?true""", re.IGNORECASE
)
# Names such as "has-sidebar" or "tag-social" describe the page's state or topic, not the element.
_QUALIFIER_RE = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Zone(IntEnum):
    """The type of page region an element belongs to, inferred from its markup.

    Content can be nested in ``FRAME`` (layout), but not in ``FURNITURE`` (boilerplate).
    """

    UNMARKED = 0
    CONTENT = 1
    FRAME = 2
    FURNITURE = 3


class Element(NamedTuple):
    """An open element. ``path`` and ``hints`` are bitmasks covering it and all its ancestors."""

    name: str
    tag: int
    path: int
    hints: int
    zone: Zone
    depth: int
    number: int
    parent: int


class Block(NamedTuple):
    """Text with HTML entities decoded and whitespace collapsed, along with its link density."""

    text: str
    link_share: float
    element: Element


_ROOT = Element("", 0, 0, 0, Zone.UNMARKED, 0, 0, 0)


def parse_leaf_blocks(html: str) -> list[Block]:
    """Return all text blocks in document order, skipping scripts, styles and HTML comments."""
    parts = _MARKUP_RE.split(html)
    blocks = []
    stack = [_ROOT]
    open_counts = Counter()
    fragments = [unescape(parts[0])]
    link_chars = 0
    in_link = False
    tags = zip(
        [*parts[2::5], ""], [*parts[3::5], "hr"], [*parts[4::5], ""], [*parts[5::5], ""]
    )
    for tag_index, (is_closing, name, attributes, text) in enumerate(tags, start=1):
        name = name and name.lower()
        if name == "a":
            in_link = not is_closing
        elif name == "br":
            fragments.append(" ")
        elif name and name not in INLINE_TAGS:
            if fragments:
                if block_text := " ".join("".join(fragments).split()):
                    blocks.append(
                        Block(
                            block_text,
                            min(1.0, link_chars / len(block_text)),
                            stack[-1],
                        )
                    )
                fragments, link_chars = [], 0
            if is_closing:
                in_link = False
                _close_element(stack, open_counts, name)
            elif name != "hr":
                _open(stack, open_counts, name, attributes, tag_index)
        if text:
            fragments.append(unescape(text))
            link_chars += len(fragments[-1]) * in_link
    return blocks


def label_blocks_from_markup(blocks: list[Block]) -> list[bool]:
    """Return whether each block is main content according to the markup.

    If an ``article`` contains the headline, only content inside articles is labeled. An article
    without the headline may be just a teaser.
    """
    is_content = [block.element.zone == Zone.CONTENT for block in blocks]
    article_mask = 1 << _TAG_IDS["article"]
    in_article = [
        marked and b.element.path & article_mask > 0
        for marked, b in zip(is_content, blocks)
    ]
    has_headline = any(b.element.name == "h1" for b in compress(blocks, in_article))
    return in_article if has_headline else is_content


def _close_element(stack: list[Element], open_counts: Counter, name: str) -> None:
    """Close the innermost open ``name`` element, if any, along with its unclosed descendants."""
    closed_name = None
    while open_counts[name] and closed_name != name:
        closed_name = stack.pop().name
        open_counts[closed_name] -= 1


def _open(
    stack: list[Element],
    open_counts: Counter,
    name: str,
    attributes: str,
    tag_index: int,
) -> None:
    while stack[-1].name == "p" or stack[-1].name in SIBLING_TAGS.get(name, ()):
        open_counts[stack.pop().name] -= 1
    parent, tag_id = stack[-1], _TAG_IDS.get(name, 0)
    hints, zone = _extract_markup_hints(name, attributes)
    is_content_header = name == "header" and parent.zone == Zone.CONTENT
    if not zone or is_content_header or parent.zone == Zone.FURNITURE:
        zone = parent.zone
    elif (
        zone == Zone.CONTENT and parent.zone == Zone.FRAME and name not in CONTENT_NAMES
    ):
        zone = Zone.FRAME
    path = parent.path | 1 << tag_id
    hints = parent.hints | hints
    stack.append(
        Element(name, tag_id, path, hints, zone, len(stack), tag_index, parent.number)
    )
    open_counts[name] += 1


@lru_cache(maxsize=1024)
def _extract_markup_hints(name: str, attributes: str) -> tuple[int, Zone]:
    """Return a bitmask of an element's hashed class, id and role words, and its inferred zone."""
    attribute_text = _QUALIFIER_RE.sub(
        "", " ".join(_NAME_ATTRIBUTE_RE.findall(attributes))
    )
    words = {word.lower() for word in _NAME_WORD_RE.findall(attribute_text)}
    hints = sum({1 << crc32(word.encode()) % HINT_BUCKETS for word in words})
    if (
        name in BOILERPLATE_NAMES
        or words & BOILERPLATE_NAMES
        or _HIDDEN_ATTRIBUTE_RE.search(attributes)
    ):
        return hints, Zone.FURNITURE
    if name not in CONTENT_NAMES and (name in LAYOUT_NAMES or words & LAYOUT_NAMES):
        return hints, Zone.FRAME
    return hints, (
        Zone.CONTENT
        if name in CONTENT_NAMES or words & CONTENT_NAMES
        else Zone.UNMARKED
    )
