"""Parse possibly malformed HTML into elements and their text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by their role in page layout.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form head header hgroup hr html legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_STYLE_TAGS = frozenset("b big code em font i nobr s small strike strong tt u".split())
_HEAD_TAGS = frozenset("base link meta noscript script style template title".split())
# The open blocks that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADINGS, HEADINGS),
}
# int() rejects strings with thousands of digits, and eight digits already exceed any code point.
_LONG_NUMERIC_CHARREF = re.compile(r"&#([0-9]{9,})")
# Matches the rest of a comment after "<!--": all terminators browsers accept, plus legacy "-- >".
_COMMENT_REST = re.compile(r"-?>|.*?--(?:!|\s*)>", re.DOTALL)


@dataclass(eq=False, slots=True)
class Element:
    tag: str
    attributes: dict[str, str | None]
    parent: Element | None
    # The nearest block element: itself or an ancestor.
    block: Element | None = None
    in_link: bool = False


class Text(NamedTuple):
    element: Element
    text: str


def parse_html(html: str) -> tuple[list[Element], list[list[Text]]]:
    """Return the elements, parents first, and the text runs between block boundaries."""
    builder = _TreeBuilder()
    html = _LONG_NUMERIC_CHARREF.sub(
        lambda match: "&#0" + match[1].lstrip("0")[:8], html
    )
    # The newline flushes trailing text. Unterminated tags and comments are dropped, as in browsers;
    # calling close() would instead rescan them from every "<" they contain.
    builder.feed(html + "\n")
    return builder.elements, [run for run in builder.runs if run]


class _TreeBuilder(HTMLParser):
    """Tree builder that infers omitted end tags. Per-step cost is independent of tree depth."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._current = Element("", {}, None)
        self._current.block = self._current
        self._open: Counter[str] = Counter()
        self._after_line_break = False
        self.elements = [self._current]
        self.runs: list[list[Text]] = [[]]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._current.tag == "head" and tag not in _HEAD_TAGS:
            self._close("head")
        if tag in BLOCK_TAGS:
            while (
                open_tag := self._current.block.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(open_tag)
            self._end_run()
        elif tag == "br":
            self._break_line()
        elif tag == "a":
            self._close("a")
        # Skip style tags: they are often misnested or unclosed, and do not affect text extraction.
        if tag not in _VOID_TAGS and tag not in _STYLE_TAGS:
            parent = self._current
            self._current = Element(
                tag, dict(attrs), parent, in_link=parent.in_link or tag == "a"
            )
            self._current.block = self._current if tag in BLOCK_TAGS else parent.block
            self.elements.append(self._current)
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("body", "html"):
            self._close(tag)
        if tag == "p":
            self._end_run()

    def handle_data(self, data: str) -> None:
        self.runs[-1].append(Text(self._current, data))
        self._after_line_break &= data.isspace()

    def parse_comment(self, i: int, report: int = 1) -> int:
        """Skip a comment, also ending it at ``<!-->``, ``<!--->`` and ``--!>`` as browsers do."""
        match = _COMMENT_REST.match(self.rawdata, i + len("<!--"))
        return match.end() if match else -1

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...>`` as a comment regardless of its content, as browsers do."""
        return self.parse_bogus_comment(i, report)

    def _break_line(self) -> None:
        """Treat a single line break as whitespace and two in a row as a block boundary."""
        if self._after_line_break:
            self._end_run()
        else:
            self.runs[-1].append(Text(self._current, " "))
        self._after_line_break = True

    def _close(self, tag: str) -> None:
        open_count = self._open[tag]
        while open_count and self._open[tag] == open_count:
            if self._current.block is self._current:
                self._end_run()
            self._open[self._current.tag] -= 1
            self._current = self._current.parent

    def _end_run(self) -> None:
        if self.runs[-1]:
            self.runs.append([])
