"""Extract names from HTML pages by tag and CSS class.

Real pages are not well-formed XML, so Spark's `xpath` functions reject them. This is the only
text processing step that runs in Python, on Arrow batches.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from placewise.config import DIRECTORY_CONFIG, Directory

_TOKEN = re.compile(
    r"""
      <(?P<raw>script|style)(?=[\s/>]) .*? (?:</(?P=raw)\s*>|\Z)
    | <(?P<slash>/?) (?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+) >
    | (?P<text>[^<]+|<(?![a-z!?/]))
    | <!-- .*? (?:-->|\Z)
    | <[^>]*>?
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_SELF_CLOSING = re.compile(r"""(?<![^\s"'])/\Z""")
_LONG_ENTITY = re.compile(r"&#([0-9]{8,})")

# HTML void elements, which never have content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)


def extract_html_items(
    html: Column | str, directory: Directory = DIRECTORY_CONFIG
) -> Column:
    """Return an array with one item per matching container element, in document order.

    Each item is the stripped text of the container's first `child` descendant, or null if it has
    none. A null page returns an empty array.
    """

    @arrow_udf("array<string>")
    def extract_items(pages: pa.Array) -> pa.Array:
        items = [page_items(page or "", directory) for page in pages.to_pylist()]
        return pa.array(items, pa.list_(pa.string()))

    return extract_items(html)


def page_items(html: str, directory: Directory = DIRECTORY_CONFIG) -> list[str | None]:
    """Extract the items from one page. Unclosed elements end with their parent or the page."""
    parser = _PageParser(directory)
    for _, slash, tag, attributes, text in _TOKEN.findall(html):
        if slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        else:
            parser.add_text(text)
    return [None if parts is None else "".join(parts).strip() for parts in parser.items]


class _PageParser:
    """Track the stack of open elements and collect item text while parsing a page."""

    def __init__(self, directory: Directory) -> None:
        self.items: list[list[str] | None] = []
        self._directory = directory
        self._open_tags: list[str] = []
        self._open_count: dict[str, int] = defaultdict(int)
        # Both are keyed by depth. `_waiting` holds the item index of each open container with no
        # child yet; `_reading` holds the text buffer of each open first child.
        self._waiting: dict[int, int] = {}
        self._reading: dict[int, list[str]] = {}

    def open(self, tag: str, attributes: str) -> None:
        depth = len(self._open_tags)
        directory = self._directory
        if tag == directory.child and self._waiting:
            self._reading[depth] = []
            while self._waiting:
                self.items[self._waiting.popitem()[1]] = self._reading[depth]
        if tag == directory.container and _has_class(attributes, directory.css_class):
            self._waiting[depth] = len(self.items)
            self.items.append(None)
        self._open_tags.append(tag)
        self._open_count[tag] += 1
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and _SELF_CLOSING.search(attributes)
        ):
            self.close(tag)

    def close(self, tag: str) -> None:
        initial_count = self._open_count[tag]
        while initial_count and self._open_count[tag] == initial_count:
            self._open_count[self._open_tags.pop()] -= 1
            self._waiting.pop(len(self._open_tags), None)
            self._reading.pop(len(self._open_tags), None)

    def add_text(self, text: str) -> None:
        for parts in self._reading.values():
            parts.append(_decode_entities(text))


def _decode_entities(text: str) -> str:
    """Decode HTML entities.

    `unescape` fails on very long numeric references, so they are truncated to eight significant
    digits, which is still outside the Unicode range.
    """
    if "&#" in text:
        text = _LONG_ENTITY.sub(lambda match: "&#0" + match[1].lstrip("0")[:8], text)
    return unescape(text)


def _has_class(attributes: str, css_class: str) -> bool:
    if css_class not in attributes and "&" not in attributes:
        return False
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    return css_class in _decode_entities(values.get("class", "")).split()
