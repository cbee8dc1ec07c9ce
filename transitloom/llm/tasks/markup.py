"""Parse possibly malformed HTML into containers and text blocks in a single linear pass."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# HTML tags grouped by their role in text layout.
CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header main nav section td".split()
)
_BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    """address blockquote br caption dd details dialog dl dt fieldset figcaption figure h1 h2 h3 h4
    h5 h6 hgroup hr legend li menu ol p pre summary table tbody tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_IMPLIED_TAGS = frozenset("html head body".split())
# Maps a start tag to the elements with optional end tags that it implicitly closes.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"|!--(?:-?>|.*?(?:-->|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
# Used to truncate long numeric character references: int() rejects strings with thousands of
# digits, and a valid code point has at most seven.
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Element:
    """An HTML element, with the index of its ``parent`` and the index range of its descendants."""

    def __init__(self, tag: str, attributes: str, parent: int, number: int):
        self.tag = tag
        self.attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        self.parent = parent
        self.number = self.last_inside = number


class TextFragment(NamedTuple):
    """Text between two tags, with the indices of its enclosing element and block."""

    element: int
    block: int
    text: str


class ParsedHtml:
    """The elements and text fragments of a page, in document order. Element 0 is the body."""

    def __init__(self, html: str):
        self.elements = [Element("body", "", -1, 0)]
        self.fragments: list[TextFragment] = []
        self._open = self.elements.copy()
        self._open_blocks = ["body"]
        self._n_open: Counter[str] = Counter()
        self._block = 0
        self._read(html)

    def _read(self, html: str) -> None:
        position = 0
        while match := _MARKUP_PATTERN.search(html, position):
            self._add_text(html[position : match.start()])
            position = match.end()
            is_end_tag, tag, attributes = match.groups()
            if not tag or (tag := tag.lower()) in _IMPLIED_TAGS:
                continue
            self._block += tag in _BLOCK_TAGS
            if is_end_tag:
                self._end(tag)
            elif tag not in _RAW_TEXT_END_PATTERNS:
                self._start(tag, attributes)
            elif not attributes.endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
        self._add_text(html[position:])
        self._close_through("body")

    def _add_text(self, text: str) -> None:
        if text:
            text = (
                unescape(_LONG_CHARREF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self.fragments.append(
                TextFragment(self._open[-1].number, self._block, text)
            )

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or (
            attributes.endswith(('"/', " /")) and tag not in _BLOCK_TAGS
        ):
            return
        if tag in _BLOCK_TAGS:
            while (
                open_tag := self._open_blocks[-1]
            ) == "p" or open_tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._close_through(open_tag)
            self._open_blocks.append(tag)
        element = Element(tag, attributes, self._open[-1].number, len(self.elements))
        self.elements.append(element)
        self._open.append(element)
        self._n_open[tag] += 1

    def _end(self, tag: str) -> None:
        if self._n_open[tag]:
            self._close_through(tag)

    def _close_through(self, tag: str) -> None:
        while True:
            element = self._open.pop()
            element.last_inside = len(self.elements) - 1
            self._n_open[element.tag] -= 1
            if element.tag in _BLOCK_TAGS:
                self._open_blocks.pop()
                self._block += 1
            if element.tag == tag:
                return
