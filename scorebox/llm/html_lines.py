"""A streaming HTML parser that splits a page into the lines of text a browser would display."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that can contain an entire article.
CONTAINERS = frozenset("article body center div form html main section td".split())
# Block-level elements, which start and end a line.
_BLOCK_TAGS = (
    CONTAINERS
    | HEADINGS
    | frozenset(
        "address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer header hgroup hr "
        "legend li menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
    )
)
# Elements that have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not readable text.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_ENDS = {
    "a": {"a"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies copyright disclaimer discussion foot footer gdpr header legal login masthead menu modal nav "
    "navbar navigation newsletter notice overlay pager pagination popup promo recommended related replies reply share "
    "sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Class/id keywords that indicate article content.
_ARTICLE_WORDS = frozenset("article content entry main post story".split())

_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as "has-sidebar" and "tag-cookies" do not identify an element's role.
_DESCRIPTIVE_NAME = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# An out-of-range numeric character reference. The parser fails on references with thousands of digits.
_OVERSIZE_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_CHUNK_CHARS = 1 << 16


@dataclass(slots=True, eq=False)
class Element:
    """Metadata for an HTML element spanning the lines from ``first`` to ``end`` (exclusive).

    ``kind`` is its tag plus its classes, and ``holder`` is its nearest ancestor container.
    """

    tag: str
    kind: str
    first: int
    end: int = 0
    holder: Element | None = None
    furniture: bool = False
    article: bool = False
    unseen: bool = False
    link: bool = False


@dataclass(slots=True)
class Line:
    """The text of one block, with the number of tags since the previous line and of characters inside links.

    ``block`` is the block's tag, and ``holder`` is the nearest container, which may be the block itself.
    """

    text: str
    tags: int
    linked: int
    block: str
    holder: Element


def parse_page(html: str) -> tuple[list[Line], list[Element]]:
    """Parse a page into lines and elements, in document order. Malformed markup is parsed on a best-effort basis."""
    parser = _LineParser()
    html = _OVERSIZE_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html)
    for start in range(0, len(html), _CHUNK_CHARS):
        parser.feed(html[start : start + _CHUNK_CHARS])
    parser.close()
    return parser.lines, parser.elements


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.elements = [Element("html", "html", 0)]
        self._open = self.elements[:]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._tags = self._linked = 0
        self._blocks, self._containers = ["html"], self.elements[:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].unseen:
            self._end_line()
        self._tags += 1
        if tag in _VOID_TAGS:
            return
        if tag in _BLOCK_TAGS and self._blocks[-1] == "p":
            self._close("p")
        while self._open[-1].tag in _IMPLIED_ENDS.get(tag, ()):
            self._pop()
        element = self._describe(tag, {name: value or "" for name, value in attrs})
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self._blocks.append(tag)
            self.elements.append(element)
        if tag in CONTAINERS:
            self._containers.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        parent = self._open[-1]
        if not parent.unseen:
            self._parts.append(data)
            self._linked += parent.link * len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...`` as a comment, as browsers do. The inherited method fails on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        while self._open:
            self._pop()

    def _describe(self, tag: str, attributes: dict[str, str]) -> Element:
        parent = self._open[-1]
        role = attributes.get("role", "").lower()
        # Ignore a heading's id, which usually repeats its text.
        classes = attributes.get("class", "")
        html_id = "" if tag in HEADINGS else attributes.get("id", "")
        # In code blocks, classes such as "comment" are only used for syntax highlighting.
        words = (
            frozenset()
            if self._open_tags["pre"] and tag not in _BLOCK_TAGS
            else _tokenize_names(f"{classes} {html_id}")
        )
        markers = (
            words & _BOILERPLATE_WORDS
            | {tag} & _BOILERPLATE_TAGS
            | {role} & _BOILERPLATE_ROLES
        )
        if self._open_tags["article"] or words & _ARTICLE_WORDS - {"main"}:
            markers -= {"header"}
        is_hidden = (
            "hidden" in attributes
            or _INVISIBLE_STYLE.search(attributes.get("style", "")) is not None
        )
        return Element(
            tag,
            kind=f"{tag} {classes}".strip(),
            first=len(self.lines),
            holder=self._containers[-1],
            furniture=bool(markers) and tag not in ("html", "body"),
            article=tag in ("article", "main")
            or role in ("article", "main")
            or bool(words & _ARTICLE_WORDS),
            unseen=parent.unseen
            or is_hidden
            or tag in _NON_TEXT_TAGS
            or bool(markers)
            and tag not in _BLOCK_TAGS,
            link=parent.link or tag == "a" and "href" in attributes,
        )

    def _close(self, tag: str) -> None:
        """Close an open element and its descendants. Closing an inline formatting tag never closes a block."""
        is_formatting = (
            tag not in _BLOCK_TAGS and tag not in _NON_TEXT_TAGS and tag != "a"
        )
        while (
            not (is_formatting and self._open[-1].tag in _BLOCK_TAGS)
            and self._pop() != tag
        ):
            pass

    def _pop(self) -> str:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element.tag in _BLOCK_TAGS:
            if not element.unseen:
                self._end_line()
            self._blocks.pop()
        if element.tag in CONTAINERS:
            self._containers.pop()
        element.end = len(self.lines)
        return element.tag

    def _end_line(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            linked_chars = min(self._linked, len(text))
            self.lines.append(
                Line(
                    text,
                    self._tags,
                    linked_chars,
                    self._blocks[-1],
                    self._containers[-1],
                )
            )
            self._tags = 0
        self._parts, self._linked = [], 0


@lru_cache(maxsize=4096)
def _tokenize_names(names: str) -> frozenset[str]:
    return frozenset(
        word.lower() for word in _WORD.findall(_DESCRIPTIVE_NAME.sub("", names))
    )
