"""Parse possibly malformed HTML into trees of block elements with text blocks as leaves."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape

ROOT, TEXT = "#root", "#text"

# Element categories from the HTML standard that are relevant to text extraction.
BLOCK_TAGS = frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    search section summary table tbody td tfoot th thead tr ul""".split()
)
UNRENDERED_TAGS = (
    "iframe noscript script select style svg template textarea title".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements implicitly closed by each start tag. Any block also closes an open paragraph or heading.
IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_TAGS_CLOSED_BY = {
    tag: {"p", *HEADINGS, *IMPLIED_END_TAGS.get(tag, ())} for tag in BLOCK_TAGS
}
_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
        | (?P<unrendered>{"|".join(UNRENDERED_TAGS)})(?=[\s>]){_ATTRIBUTES_PATTERN}(?<!/)>
            .*?(?:</(?P=unrendered)\s*>|\Z)
        | (?P<end>/)?(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})(?:>|\Z)
        | [!?/][^>]*+(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)


class DomForest:
    """DOM trees for a batch of pages, stored as parallel node sequences in document order.

    Inline elements do not create nodes; their text belongs to the enclosing block. Each root is its
    own parent, and only leaves tagged ``TEXT`` contain text.
    """

    def __init__(self, pages: Iterable[str]):
        nodes: list[tuple] = []
        for html in pages:
            _PageParser(nodes).read(html)
        columns = zip(*nodes) if nodes else [()] * 6
        (
            self.parent,
            self.depth,
            self.tag,
            self.attributes,
            self.text,
            self.link_chars,
        ) = columns


class _PageParser:
    """Appends a page's nodes to a list as ``parent, depth, tag, attributes, text, link_chars``."""

    def __init__(self, nodes: list[tuple]):
        self._nodes = nodes
        self._open = [(ROOT, len(nodes))]
        self._open_counts = Counter()
        self._run, self._link_chars = [], 0
        nodes.append((len(nodes), 0, ROOT, "", "", 0))

    def read(self, html: str) -> None:
        parts = _MARKUP_PATTERN.split(html)
        in_link = False
        self._run.append(parts[0].removeprefix("\N{BYTE ORDER MARK}"))
        for is_end_tag, tag, attributes, text in zip(
            *(parts[i::5] for i in range(2, 6))
        ):
            tag = tag and tag.lower()
            if tag in BLOCK_TAGS or tag == "hr":
                self._end_text()
                if is_end_tag:
                    self._close(tag)
                    in_link = False
                elif tag != "hr":
                    self._start(tag, attributes)
            elif tag == "a":
                in_link = not is_end_tag and "href" in attributes.lower()
            elif tag == "br":
                self._run.append(" ")
            if text:
                self._run.append(text)
                self._link_chars += in_link * len(text)
        self._end_text()

    def _start(self, tag: str, attributes: str) -> None:
        while self._open[-1][0] in _TAGS_CLOSED_BY[tag]:
            self._pop()
        self._add(tag, attributes, "", 0)
        self._open.append((tag, len(self._nodes) - 1))
        self._open_counts[tag] += 1

    def _close(self, tag: str) -> None:
        if self._open_counts[tag]:
            while self._pop() != tag:
                pass

    def _pop(self) -> str:
        tag, _ = self._open.pop()
        self._open_counts[tag] -= 1
        return tag

    def _end_text(self) -> None:
        if self._run:
            if text := " ".join("".join(map(_decode_references, self._run)).split()):
                self._add(TEXT, "", text, min(self._link_chars, len(text)))
            self._run, self._link_chars = [], 0

    def _add(self, *fields) -> None:
        self._nodes.append((self._open[-1][1], len(self._open), *fields))


def _decode_references(text: str) -> str:
    """Decode character references, truncating long numbers to avoid Python's int digit limit."""
    if "&#" in text:
        text = re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text)
    return unescape(text)
