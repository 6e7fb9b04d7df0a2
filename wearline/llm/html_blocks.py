"""Split an HTML page into text blocks, each annotated with features of its enclosing markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q "
    "rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea "
    "title video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)

# Keywords matched against an element's class or id.
ADVERT_NAMES = frozenset(
    "ad ads advert advertisement adverts promo sponsor sponsored".split()
)
ASIDE_NAMES = ADVERT_NAMES | set(
    "comment comments related replies reply teaser".split()
)
BOILERPLATE_NAMES = ASIDE_NAMES | set(
    "banner breadcrumb breadcrumbs consent cookie cookies copyright foot footer masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup share sharing side sidebar "
    "signup social subscribe toolbar widget".split()
)
CONTENT_NAMES = frozenset("article content entry main post story".split())

# How strongly an element's markup indicates main content, from weakest to strongest.
UNMARKED, NAMED, MAIN, ARTICLE = range(4)

_CLOSED_BY_SIBLING = ({"li"}, {"dt", "dd"}, {"td", "th"})
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Eight digits already exceed the Unicode range, and Python rejects ints with thousands of digits.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    tag: str
    parent: Element | None = None
    container: Element | None = None
    """The nearest block-level ancestor, including this element."""
    region: Element | None = None
    """The outermost ancestor with the highest `claim`, including this element."""
    claim: int = UNMARKED
    silent: bool = False
    """Whether its text is skipped because it is definitely not main content."""
    suspect: bool = False
    """Whether it is likely boilerplate. Cleared if it turns out to be a page wrapper."""
    in_link: bool = False
    prose_chars: int = 0
    holds_title: bool = False


@dataclass
class Block:
    text: str
    link_chars: int
    element: Element


def _open_element(tag: str, attributes: dict[str, str], parent: Element) -> Element:
    element = Element(
        tag, parent, parent.container, parent.region, silent=parent.silent
    )
    element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
    names, role = frozenset(), attributes.get("role")
    if attributes:
        attr_text = " ".join(
            attributes.get(name, "") for name in ("class", "id", "itemprop")
        )
        names = {word.lower() for word in _NAME_WORDS.findall(attr_text)}
        if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        ):
            element.silent = True
    if tag in NON_TEXT_TAGS or (tag in INLINE_TAGS and names & ADVERT_NAMES):
        element.silent = True
    if tag in NON_TEXT_TAGS or tag in INLINE_TAGS:
        return element

    element.container = element
    # A header inside an article contains the article title; elsewhere it is the site header.
    in_article = parent.region is not None and parent.region.claim >= MAIN
    if (
        tag in BOILERPLATE_TAGS
        or role in BOILERPLATE_ROLES
        or (tag == "header" and not in_article)
    ):
        element.silent = True
    elif tag in ("article", "main") or role in ("article", "main"):
        element.claim = ARTICLE if "article" in (tag, role) else MAIN
        element.suspect = bool(names & ASIDE_NAMES)
    elif tag not in ("html", "body"):
        is_site_header = (
            "header" in names and not in_article and not names & CONTENT_NAMES
        )
        element.claim = NAMED if names & CONTENT_NAMES else UNMARKED
        element.suspect = (
            tag == "form" or is_site_header or bool(names & BOILERPLATE_NAMES)
        )
    if element.claim > (parent.region.claim if parent.region else UNMARKED):
        element.region = element
    return element


class _BlockParser(HTMLParser):
    """A linear-time parser that handles unclosed and unmatched tags roughly as browsers do."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._current = Element("")
        self._current.container = self._current
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self.elements: list[Element] = []
        self.blocks: list[Block] = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID_TAGS and tag != "hr":
            return
        if tag not in INLINE_TAGS and tag not in NON_TEXT_TAGS:
            self._start_block(tag)
        if tag not in VOID_TAGS:
            attributes = {name: value or "" for name, value in attrs}
            self._current = _open_element(tag, attributes, self._current)
            self._open_tags[tag] += 1
            self.elements.append(self._current)

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            element = self._current
            if element.container is element:
                if tag in INLINE_TAGS:
                    return
                self.end_block()
            self._current = element.parent
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._current.silent:
            self._pieces.append(data)
            if self._current.in_link:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(Block(text, self._link_chars, self._current.container))
            self._current.container.prose_chars += len(text) - self._link_chars
        self._pieces, self._link_chars = [], 0

    def _start_block(self, tag: str) -> None:
        if any(map(self._open_tags.get, ("svg", "button", "select"))):
            return
        self.end_block()
        open_tag = self._current.container.tag
        if open_tag == "p" or any(
            {tag, open_tag} <= siblings for siblings in _CLOSED_BY_SIBLING
        ):
            self.handle_endtag(open_tag)


def split_blocks(html: str) -> list[Block]:
    """Return a page's text blocks in order, excluding those whose markup indicates boilerplate."""
    parser = _BlockParser()
    parser.feed(_DECIMAL_REFERENCE.sub(r"&#\1", html))
    parser.close()
    parser.end_block()

    for element in reversed(parser.elements):
        element.parent.prose_chars += element.prose_chars
        element.parent.holds_title |= element.holds_title or element.tag in (
            "h1",
            "main",
        )
    page_chars = sum(len(block.text) - block.link_chars for block in parser.blocks)
    for element in parser.elements:
        wraps_page = element.holds_title and 2 * element.prose_chars > page_chars
        element.suspect = element.parent.suspect or (element.suspect and not wraps_page)
    return [block for block in parser.blocks if not block.element.suspect]
