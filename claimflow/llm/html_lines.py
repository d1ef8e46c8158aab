"""Parse a page into text lines with tag counts, using the standard library's event-based HTML parser."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags, grouped by their role in text extraction.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset(
    "article aside body center div footer form header html main nav section td".split()
)
_BLOCK_TAGS = (
    HEADINGS
    | CONTAINERS
    | frozenset(
        """address blockquote caption dd details dialog dl dt fieldset figcaption figure hgroup hr legend li menu ol p
        pre summary table tbody tfoot th thead tr ul""".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    """audio button canvas iframe label noscript object option script select style svg template textarea title
    video""".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")

# ARIA roles and class/id tokens that indicate boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments
    consent cookie cookies copyright crumbs disqus foot footer gdpr masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo recommended related replies reply share sharing side sidebar signup skip social
    sponsor sponsored subscribe toolbar topbar widget""".split()
)
_PAGE_HEADER_WORDS = frozenset("global header main site top".split())
# Tokens of modifier classes such as "has-sidebar", which describe an element rather than identify it.
_QUALIFIERS = frozenset("category has no tag with without".split())

_CLASSIFICATION_ATTRIBUTES = frozenset("aria-hidden class hidden id role style".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{1000,};?")
_TRUNCATED_MARKUP = re.compile(r"<[A-Za-z/!?]")


@dataclass(eq=False)
class Element:
    """An HTML element spanning lines `first` to `end` (exclusive).

    `furniture` flags boilerplate identified by tag or role. `suspect` flags possible boilerplate: forms and
    elements with a boilerplate token in their class or id.
    """

    tag: str
    parent: Element | None
    first: int
    end: int = 0
    style_class: str = ""
    furniture: bool = False
    suspect: bool = False
    hidden: bool = False
    is_main: bool = False


class Line(NamedTuple):
    """A text block with the number of tags since the previous block, its link count and its link text length."""

    text: str
    tags: int
    links: int
    link_chars: int
    element: Element


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's lines and block elements in document order. The first element is a synthetic page root."""
    parser = _LineParser()
    parser.feed(_OVERLONG_CHAR_REFERENCE.sub("�", html))
    parser.close()
    return parser.lines, parser.elements


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        root = Element("page", None, 0)
        self.lines: list[Line] = []
        self.elements = [root]
        self._open = [root]
        self._blocks = [root]
        self._open_tags = defaultdict(int)
        self._text: list[str] = []
        self._tags = self._links = self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" and not self._after_break:
            self.handle_data(" ")
            self._after_break = True
        elif tag == "br" or tag in _BLOCK_TAGS:
            self._end_implied(tag)
            if not self._open[-1].hidden:
                self._end_line()
        elif tag == "a":
            self._links += 1
            if self._open[-1].tag == "a":
                self._pop()
        self._tags += 1
        if tag not in _VOID_TAGS:
            self._push(tag, attrs)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _VOID_TAGS:
            self._pop()

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in HEADINGS and self._blocks[-1].tag in HEADINGS:
            tag = self._blocks[-1].tag
        if self._open_tags[tag]:
            # The end tag of an inline element never closes a block.
            while (
                tag in _BLOCK_TAGS
                or tag in _IGNORED_TAGS
                or self._open[-1] is not self._blocks[-1]
            ) and self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1].hidden:
            self._text.append(data)
            self._after_break = self._after_break and data.isspace()
            if self._open_tags["a"]:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def updatepos(self, i: int, j: int) -> int:
        """Skip line number tracking, which is unused here and takes 10% of the runtime."""
        return j

    def close(self) -> None:
        if not _TRUNCATED_MARKUP.match(self.rawdata):
            super().close()
        self._end_line()
        for element in self._open:
            element.end = len(self.lines)

    def _end_implied(self, tag: str) -> None:
        while tag != "br" and (
            self._blocks[-1].tag == "p"
            or self._blocks[-1].tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._pop()

    def _push(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        element = Element(
            tag,
            self._blocks[-1],
            len(self.lines),
            suspect=tag == "form",
            is_main=tag == "main",
        )
        element.furniture = (
            tag in _BOILERPLATE_TAGS
            or tag == "header"
            and not self._is_inside("article", "main")
        )
        element.hidden = self._open[-1].hidden or tag in _IGNORED_TAGS
        if attrs and not _CLASSIFICATION_ATTRIBUTES.isdisjoint(
            values := {name: value or "" for name, value in attrs}
        ):
            self._mark(element, values)
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self._blocks.append(element)
            self.elements.append(element)

    def _mark(self, element: Element, attrs: dict[str, str]) -> None:
        """Classify an element from its attributes.

        Heading ids are ignored because they only repeat the heading text. Elements inside code are not checked
        for boilerplate tokens, because syntax highlighting uses classes like "comment".
        """
        element.style_class, role = attrs.get("class", ""), attrs.get("role")
        words = _tokenize_names(
            f"{element.style_class} {'' if element.tag in HEADINGS else attrs.get('id', '')}"
        )
        is_page_header = (
            "header" in words
            and words <= _PAGE_HEADER_WORDS
            and not self._is_inside("article", "main")
        )
        element.is_main |= role == "main"
        element.furniture |= role in _BOILERPLATE_ROLES or is_page_header
        if element.tag not in ("html", "body") and not self._is_inside("pre", "code"):
            element.suspect |= not words.isdisjoint(_BOILERPLATE_WORDS)
        element.hidden |= (
            "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
            or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
            or (
                element.tag not in _BLOCK_TAGS
                and (element.furniture or element.suspect)
            )
        )

    def _is_inside(self, *tags: str) -> bool:
        return any(self._open_tags[tag] for tag in tags)

    def _pop(self) -> str:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element is self._blocks[-1]:
            if not element.hidden:
                self._end_line()
            self._blocks.pop().end = len(self.lines)
        return element.tag

    def _end_line(self) -> None:
        if text := " ".join("".join(self._text).split()):
            self.lines.append(
                Line(
                    text,
                    self._tags,
                    self._links,
                    min(self._link_chars, len(text)),
                    self._blocks[-1],
                )
            )
            self._tags = 0
        self._text.clear()
        self._links = self._link_chars = 0
        self._after_break = False


def _tokenize_names(names: str) -> set[str]:
    word_sets = (
        {word.lower() for word in _NAME_WORD.findall(name)} for name in names.split()
    )
    return {
        word for words in word_sets if words.isdisjoint(_QUALIFIERS) for word in words
    }
