"""A lenient HTML parser that builds a DOM tree and collects text in document order."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label link mark math meta "
    "nobr noscript picture q rp rt ruby s samp script select small source span strike strong style sub sup svg "
    "template time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio canvas iframe noscript object script style svg template title video".split()
)
# Maps a start tag to the open elements that it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
    "option": {"option"},
    **dict.fromkeys(HEADINGS | {"p"}, HEADINGS),
}
_TRUNCATED_TAG = re.compile(r"<[A-Za-z/!][^<>]*\Z")


@dataclass(eq=False, repr=False)
class Element:
    """A DOM element. ``block`` is the element itself if it is block-level, or else its nearest block-level ancestor."""

    tag: str
    attributes: dict[str, str]
    parent: Element | None
    children: list[Element] = field(default_factory=list)

    def __post_init__(self):
        parent = self.parent
        self.block = parent.block if self.tag in _INLINE_TAGS else self
        self.is_link = self.tag == "a" and "href" in self.attributes
        self.in_link = self.is_link or (parent is not None and parent.in_link)
        self.is_shown = self.tag not in _SKIPPED_TAGS and (
            parent is None or parent.is_shown
        )


class TextRun(NamedTuple):
    """A run of text without markup. Runs with the same ``line`` have no block boundary between them."""

    element: Element
    line: int
    text: str


class _TreeBuilder(HTMLParser):
    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea")

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("body", {}, None)]
        self.runs = []
        self._current = self.elements[0]
        self._open = Counter()
        self._line = 0

    def _close(self, tag: str) -> None:
        while True:
            closed, self._current = self._current, self._current.parent
            self._open[closed.tag] -= 1
            self._line += closed.block is closed and closed.is_shown
            if closed.tag == tag:
                return

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag == "a" and self._open["a"]:
            self._close("a")
        if tag not in _INLINE_TAGS and self._current.is_shown:
            self._line += 1
            while (
                block_tag := self._current.block.tag
            ) == "p" or block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(block_tag)
        element = Element(
            tag, {name: value or "" for name, value in attributes}, self._current
        )
        if element.is_shown and tag not in ("base", "link", "meta"):
            self.elements.append(element)
            self._current.children.append(element)
        if tag not in _VOID_TAGS:
            self._current = element
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if self._current.is_shown:
            self.runs.append(TextRun(self._current, self._line, data))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do; the base class raises an error on unknown keywords."""
        return self.parse_bogus_comment(start, report)


def parse_page(html: str) -> tuple[list[Element], list[TextRun]]:
    """Parse a page into its visible elements (body first, parents before children) and decoded text runs.

    Missing end tags are inferred, unmatched ones are ignored, and a truncated trailing tag or comment is dropped.
    """
    builder = _TreeBuilder()
    builder.feed(_TRUNCATED_TAG.sub("", html) + "<!-- -->")
    builder.close()
    return builder.elements, builder.runs
