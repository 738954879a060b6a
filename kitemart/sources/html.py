"""Extraction of one HTML table per page, run inside Spark tasks.

Markup is parsed with the standard library's ``html.parser`` into a small element
tree (unclosed elements close with their parent), which tolerates HTML that is not
well-formed XML. The chosen table is the first in document order whose class
attribute, split on white space, contains the wanted token (case-sensitive).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

EXTRACT_SCHEMA = ("url string, fetched_at timestamp_ntz, row_no int, headers array<string>, "
                  "cells array<string>, status string")

_ARROW_SCHEMA = pa.schema([
    ("url", pa.string()), ("fetched_at", pa.timestamp("us")), ("row_no", pa.int32()),
    ("headers", pa.list_(pa.string())), ("cells", pa.list_(pa.string())), ("status", pa.string())])

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
         "param", "source", "track", "wbr"}


class _Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag, self.attrs, self.children, self.parent = tag, attrs, [], parent

    def text(self) -> str:
        parts = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(parts)

    def find_all(self, tag: str) -> list:
        found, stack = [], list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                continue
            if node.tag == tag:
                found.append(node)
            stack.extend(reversed(node.children))
        return found


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#document", {}, None)
        self.current = self.root

    def handle_starttag(self, tag, attrs):
        node = _Node(tag, dict(attrs), self.current)
        self.current.children.append(node)
        if tag not in _VOID:
            self.current = node

    def handle_startendtag(self, tag, attrs):
        self.current.children.append(_Node(tag, dict(attrs), self.current))

    def handle_endtag(self, tag):
        node = self.current
        while node is not None and node.tag != tag:
            node = node.parent
        if node is not None and node.parent is not None:
            self.current = node.parent

    def handle_data(self, data):
        self.current.children.append(data)


def parse_html(html: str) -> _Node:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def extract_table(html: str | None, http_status, table_class: str = "cats"):
    """Return (status, headers, rows) for one page, as described in the module doc."""
    if html is None or http_status != 200:
        return "fetch_failed", None, []
    root = parse_html(html)
    table = next((t for t in root.find_all("table")
                  if table_class in (t.attrs.get("class") or "").split()), None)
    if table is None:
        return "no_table", None, []
    headers = [th.text().strip() for th in table.find_all("th")]
    rows = []
    for tr in table.find_all("tr"):
        cells = [td.text().strip() for td in tr.find_all("td")]
        if cells:
            rows.append(cells)
    widest = max((len(r) for r in rows), default=len(headers))
    if len(headers) < 2 or widest != len(headers):
        return "bad_shape", headers, []
    return "ok", headers, rows


def table_rows(batches: Iterable[pa.RecordBatch], table_class: str) -> Iterator[pa.RecordBatch]:
    """The output rows of each page, passed on before the next page is parsed."""
    for batch in batches:
        for place in range(batch.num_rows):
            page = {name: batch.column(name)[place].as_py() for name in ("url", "fetched_at", "http_status", "html")}
            status, headers, rows = extract_table(page["html"], page["http_status"], table_class)
            key = {"url": page["url"], "fetched_at": page["fetched_at"], "status": status}
            out = [{**key, "row_no": i, "headers": headers, "cells": cells} for i, cells in enumerate(rows, start=1)]
            if status != "ok":
                out = [key]
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=_ARROW_SCHEMA)


def html_table_extract(pages: DataFrame, table_class: str = "cats") -> DataFrame:
    """One row per data row of each page's table, or one status row for a failed page.

    A task holds one Arrow batch of pages, which Spark limits in bytes
    (``spark.sql.execution.arrow.maxBytesPerBatch``), and the parsed form of one page.
    """
    cols = pages.select("url", "fetched_at", "http_status", "html")
    return cols.mapInArrow(lambda batches: table_rows(batches, table_class), EXTRACT_SCHEMA)
