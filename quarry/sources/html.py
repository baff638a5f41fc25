"""HTML pages as a distributed source: first-table rows and element text.

Pages are decoded inside executors (``mapInPandas``) with the standard
library's ``html.parser``; only rows come back, never whole pages to the
driver. The tree rules are the forgiving ones of that parser family:
an element ends at its own end tag, at an end tag of an ancestor, or at the
end of the page; void elements (``br``, ``img``, ...) hold nothing; script
and style content is text, never markup; entities are decoded.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

from quarry.sources.tables import spread

VOID_TAGS = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link",
                       "meta", "param", "source", "track", "wbr"})

# Elements whose content may be text without markup, depending on the version of ``html.parser``.
TEXT_ONLY_TAGS = frozenset({"iframe", "noembed", "noframes", "noscript", "plaintext", "script", "style", "textarea", "title", "xmp"})

# An end tag, or a start tag with plainly quoted attributes, and the text up to the next tag.
_PLAIN_MARKUP = re.compile(r'<(?:/([a-z][a-z0-9]*)|([a-z][a-z0-9]*)(?: [a-z][a-z-]*="[^"]*")*)>(?:([^<]+)(?=<))?')


class Node:
    __slots__ = ("tag", "children", "order")

    def __init__(self, tag: str, order: int):
        self.tag = tag
        self.children: list = []  # Node or str, in document order
        self.order = order

    def text(self) -> str:
        parts: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(parts)

    def iter(self, tags: frozenset[str]):
        """Descendants with one of ``tags``, in start-tag order (self excluded)."""
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                continue
            if node.tag in tags:
                yield node
            stack.extend(reversed(node.children))


class _TreeBuilder(HTMLParser):
    def __init__(self, until: str | None = None, closed: bool = True):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", -1)
        self.stack = [self.root]
        self.count = 0
        self.until = until      # stop once the first element with this tag ...
        self.closed = closed    # ... has closed (True) or merely opened (False)
        self.target: Node | None = None
        self.done = False

    def parse_starttag(self, i):
        """Read plain markup from here on as one run, without its attributes; the standard parser reads all other tags."""
        start = i
        while (found := _PLAIN_MARKUP.match(self.rawdata, i)) and found[2] not in TEXT_ONLY_TAGS:
            ended, started, text = found.groups()
            if started:
                self.handle_starttag(started, ())
            else:
                self.handle_endtag(ended)
            if text:
                self.handle_data(unescape(text))
            i = found.end()
        return i if i > start else super().parse_starttag(i)

    def handle_starttag(self, tag, attrs):
        node = Node(tag, self.count)
        self.count += 1
        self.stack[-1].children.append(node)
        if tag == self.until and self.target is None:
            self.target = node
            self.done = not self.closed
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, self.count)
        self.count += 1
        self.stack[-1].children.append(node)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                if self.target is not None and self.target in self.stack[i:]:
                    self.done = True
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


FEED_CHUNK = 8192


def parse_html(html: str, until: str | None = None, closed: bool = True) -> Node:
    """The element tree of a page (tag names lower case).

    With ``until``, parsing stops (chunk by chunk) once the first element
    with that tag has closed, or opened when ``closed`` is False; the tree
    then holds everything up to that point, which is all a first-table
    lookup needs.
    """
    builder = _TreeBuilder(until, closed)
    for start in range(0, len(html), FEED_CHUNK):
        builder.feed(html[start:start + FEED_CHUNK])
        if builder.done:
            return builder.root
    builder.close()
    return builder.root


def first_table_rows(html: str) -> tuple[list[str], list[list[str]]] | None:
    """Headers and data rows of the first table, or None when there is none.

    Headers: stripped text of every ``th`` in the table. Data rows: each
    ``tr`` after the table's first, as the stripped texts of its ``td`` cells.
    """
    root = parse_html(html, until="table")
    table = next(root.iter(frozenset({"table"})), None)
    if table is None:
        return None
    headers = [th.text().strip() for th in table.iter(frozenset({"th"}))]
    rows = list(table.iter(frozenset({"tr"})))[1:]
    return headers, [[td.text().strip() for td in tr.iter(frozenset({"td"}))] for tr in rows]


def element_texts(html: str, tags: frozenset[str]) -> list[tuple[str, str]]:
    """(tag, stripped text) of every element with one of ``tags``, in document order."""
    return [(n.tag, n.text().strip()) for n in parse_html(html).iter(tags)]


TABLE_ROWS_SCHEMA = "page_id bigint, row_no int, headers array<string>, cells array<string>, ragged boolean"

TABLE_STATUS_SCHEMA = "page_id bigint, has_table boolean"

ELEMENT_TEXT_SCHEMA = "page_id bigint, position int, tag string, text string"


# Rows that a page reader hands on at a time, about; a page may have any number of them.
ROWS_AT_ONCE = 2_000

NO_TABLE_ROW = -1  # marker row_no of a page without a table
HEADER_ROW = 0     # marker row_no carrying a page's headers


def table_rows(pages: DataFrame, id_col: str = "page_id", html_col: str = "html",
               markers: bool = False) -> DataFrame:
    """First-table rows of every page; pages without a table give no rows.

    With ``markers``, each page also yields one marker row from the same
    parse: ``row_no`` 0 with its headers when it has a table, -1 when it has
    none, so one decoding pass serves both the rows and the page status.
    """
    names = ["page_id", "row_no", "headers", "cells", "ragged"]

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = []
        for batch in batches:
            for page_id, html in zip(batch[id_col], batch[html_col]):
                found = first_table_rows(html) if isinstance(html, str) else None
                if found is None:
                    if markers:
                        out.append((page_id, NO_TABLE_ROW, None, None, False))
                    continue
                headers, rows = found
                if markers:
                    out.append((page_id, HEADER_ROW, headers, None, False))
                for n, cells in enumerate(rows, start=1):
                    out.append((page_id, n, headers, cells, len(cells) != len(headers)))
                    if len(out) >= ROWS_AT_ONCE:
                        yield pd.DataFrame(out, columns=names)
                        out = []
        yield pd.DataFrame(out, columns=names)
    return spread(pages.select(id_col, html_col)).mapInPandas(extract, TABLE_ROWS_SCHEMA)


def table_status(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Whether each page holds a table element outside script and style."""
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            flags = [isinstance(h, str) and
                     next(parse_html(h, until="table", closed=False).iter(frozenset({"table"})), None)
                     is not None for h in batch[html_col]]
            yield pd.DataFrame({"page_id": batch[id_col], "has_table": flags})
    return spread(pages.select(id_col, html_col)).mapInPandas(check, TABLE_STATUS_SCHEMA)


def element_text(pages: DataFrame, tags: list[str], id_col: str = "page_id",
                 html_col: str = "html") -> DataFrame:
    """Text of every element with one of ``tags`` (matched case-insensitively)."""
    wanted = frozenset(t.lower() for t in tags)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for page_id, html in zip(batch[id_col], batch[html_col]):
                if not isinstance(html, str):
                    continue
                for pos, (tag, text) in enumerate(element_texts(html, wanted)):
                    out.append((page_id, pos, tag, text))
            yield pd.DataFrame(out, columns=["page_id", "position", "tag", "text"])
    return spread(pages.select(id_col, html_col)).mapInPandas(extract, ELEMENT_TEXT_SCHEMA)
