"""Visible text of HTML pages, laid out as a browser would show it.

A tree builder adds the end tags that HTML lets authors leave out. Rendering
skips what is not displayed, collapses white space as browsers do, puts
blocks on lines of their own, marks and indents list items and aligns the
cells of tables.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from html import unescape
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _tags(names: str) -> frozenset[str]:
    return frozenset(names.split())


VOID = _tags("area base br col embed hr img input link meta source track wbr")
NOT_SHOWN = _tags("head title style script noscript template iframe object audio video canvas svg "
                  "datalist noframes")
#: Blocks with a blank line before and after them, and blocks without.
SPACED = _tags("p h1 h2 h3 h4 h5 h6 ul ol dl pre blockquote table figure hr")
PLAIN = _tags("html body div section article aside header footer main nav address form fieldset legend "
              "details summary dialog li dt dd figcaption caption tr thead tbody tfoot option center")
BLOCKS = SPACED | PLAIN
#: A start tag ends these open elements, unless one of the boundaries lies between.
IMPLIED_ENDS = {
    "li": ("li", "ul ol"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "option": ("option", "select"),
    "td": ("td th", "table"), "th": ("td th", "table"), "tr": ("tr", "table"),
    "thead": ("thead tbody tfoot", "table"), "tbody": ("thead tbody tfoot", "table"),
    "tfoot": ("thead tbody tfoot", "table"), "body": ("head", "html"),
}
#: What may stand in a head; anything else ends it.
HEAD_CONTENT = _tags("base basefont bgsound link meta noframes noscript script style template title")
#: A part of a table ends whatever is open within the innermost of these elements.
TABLE_PARTS = {tag: _tags(within) for tags, within in (
    ("td th", "tr thead tbody tfoot table"), ("tr", "thead tbody tfoot table"),
    ("thead tbody tfoot caption colgroup", "table")) for tag in tags.split()}
#: Elements nested deeper are put beside each other, as browsers do.
MAX_DEPTH = 200
#: Cells wider than this don't widen their column.
MAX_COLUMN = 60
#: The most columns that a cell may span, and rows for a cell that spans all below it.
MAX_COLUMNS, MAX_ROWS = 1000, 65534
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
#: Elements whose content is not markup.
RAW = _tags("script style title textarea iframe noembed noframes xmp")
_MARK = re.compile(r"<(?:(?P<end>/)?(?P<name>[a-zA-Z][^\s/>]*+)|(?P<other>!--|[!?/]))")
_TAG_REST = re.compile(r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+>""")
_ATTRIBUTE = re.compile(r"""([^\s=/>"']++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+)))?""")
_SPACE = re.compile(r"[ \t\n\r\f]+")


def _attributes(tag_rest: str) -> dict[str, str]:
    """Attributes by lower-case name; only those of tags that may hide, number or span something."""
    if not re.search("hidden|style|start|span", tag_rest, re.IGNORECASE):
        return {}
    return {name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(tag_rest)}


def _number(value: str | None) -> int:
    """A span as written, 1 where it is missing or no number."""
    value = (value or "").strip()
    return int(value) if value.isdecimal() and len(value) < 10 else 1


class Element:
    __slots__ = ("tag", "shown", "start", "columns", "rows", "children")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag = tag
        self.shown = tag not in NOT_SHOWN and "hidden" not in attrs and not _HIDDEN.search(attrs.get("style", ""))
        self.start = attrs.get("start") or "1"
        self.columns = min(_number(attrs.get("colspan")) or 1, MAX_COLUMNS)
        self.rows = _number(attrs.get("rowspan")) or MAX_ROWS
        self.children: list[Element | str] = []


class TreeBuilder:
    """Builds the element tree of a page below ``root`` in one pass, as browsers do.

    A tag or comment that never ends takes the rest of the page with it.
    """

    def __init__(self):
        self.root = Element("html", {})
        self.open = [self.root]

    def feed(self, html: str) -> None:
        at = 0
        while mark := _MARK.search(html, at):
            self._text(html[at:mark.start()])
            name = (mark["name"] or "").lower()
            if name:
                rest = _TAG_REST.match(html, mark.end())
                at = rest.end() if rest else -1
            else:
                until = "-->" if mark["other"] == "!--" else ">"
                at = html.find(until, mark.end())
                at += len(until) if at >= 0 else 0
            if at < 0:
                return
            if name and mark["end"]:
                self._end(name, "" if name == "table" else "table")
            elif name:
                self._start(name, _attributes(rest[0]))
                if name in RAW:
                    close = re.compile(f"</{name}(?=[\\s/>])", re.IGNORECASE).search(html, at)
                    if name == "textarea":
                        self._text(html[at:close.start() if close else None])
                    if not close:
                        return
                    at = close.start()
        self._text(html[at:])

    def _end(self, tags: str, boundary: str) -> None:
        tags, boundary = tags.split(), boundary.split()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                del self.open[i:]
                return
            if self.open[i].tag in boundary:
                return

    def _start(self, tag: str, attrs: dict[str, str]) -> None:
        if self.open[-1].tag == "head" and tag not in HEAD_CONTENT:
            self.open.pop()
        if tag in BLOCKS:
            self._end("p", "table td th li button")
        if tag in IMPLIED_ENDS:
            self._end(*IMPLIED_ENDS[tag])
        if tag in TABLE_PARTS:
            holder = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i].tag in TABLE_PARTS[tag]), None)
            if holder:
                del self.open[holder + 1:]
        element = Element(tag, attrs)
        self.open[-1].children.append(element)
        if tag not in VOID and len(self.open) < MAX_DEPTH:
            self.open.append(element)

    def _text(self, data: str) -> None:
        if data:
            if self.open[-1].tag == "head" and _SPACE.sub("", data):
                self.open.pop()
            self.open[-1].children.append(unescape(data))


class Cell(NamedTuple):
    """A table cell's lines of text and how many columns and rows it spans."""

    lines: list[str]
    columns: int
    rows: int


def _placed(rows: list[list[Cell]]) -> list[list[tuple[int, int, list[str]]]]:
    """First column, column after the last and lines of each cell, past the cells that reach down from above."""
    placed, busy = [], {}
    for r, row in enumerate(rows):
        placed.append([])
        at = 0
        for cell in row:
            while busy.get(at, -1) >= r:
                at += 1
            if cell.rows > 1:
                busy.update(dict.fromkeys(range(at, at + cell.columns), r + cell.rows - 1))
            placed[-1].append((at, at + cell.columns, cell.lines))
            at += cell.columns
    return placed


def _aligned(rows: list[list[tuple[int, int, list[str]]]]) -> Iterator[str]:
    """Lines of a table whose cells start where their column does."""
    starts = sorted({first for row in rows for first, *_ in row})
    rows = [[(bisect_left(starts, first), bisect_left(starts, after), lines) for first, after, lines in row]
            for row in rows]
    widths = [0] * len(starts)
    for first, after, lines in sorted((cell for row in rows for cell in row), key=lambda cell: cell[1] - cell[0]):
        wanted = min(MAX_COLUMN, max(map(len, lines), default=0))
        widths[after - 1] += max(0, wanted - sum(widths[first:after]) - 2 * (after - first - 1))
    offsets = [0, *accumulate(width + 2 for width in widths)]
    for row in rows:
        for k in range(max((len(lines) for *_, lines in row), default=0)):
            line = ""
            for first, _, lines in row:
                if k < len(lines) and lines[k]:
                    line = (line + "  " if line else "").ljust(offsets[first]) + lines[k]
            yield line


class Layout:
    """Lines of text that grow as elements are added."""

    def __init__(self):
        self.lines: list[str] = []
        self.inline: list[str] = []
        self.gap = 0

    def put(self, lines: list[str]) -> None:
        if lines:
            if self.lines:
                self.lines += [""] * self.gap
            self.lines += lines
            self.gap = 0

    def end_line(self) -> None:
        text, self.inline = _SPACE.sub(" ", "".join(self.inline)).strip(" "), []
        if text:
            self.put([text])

    def add(self, node: Element | str) -> None:
        if isinstance(node, str):
            self.inline.append(node)
        elif node.shown:
            if node.tag == "br":
                self.end_line()
            elif node.tag in BLOCKS:
                self.end_line()
                self.gap = max(self.gap, node.tag in SPACED)
                self._block(node)
                self.end_line()
                self.gap = max(self.gap, node.tag in SPACED)
            else:
                for child in node.children:
                    self.add(child)

    def _block(self, node: Element) -> None:
        if node.tag == "pre":
            self.put("".join(_strings(node)).strip("\n").split("\n") if node.children else [])
        elif node.tag in ("ul", "ol"):
            self._list(node)
        elif node.tag == "table":
            self._table(node)
        else:
            for child in node.children:
                self.add(child)

    def _list(self, node: Element) -> None:
        number = int(node.start) if node.start.isdecimal() and len(node.start) < 10 else 1
        for child in node.children:
            if isinstance(child, Element) and child.tag == "li" and child.shown:
                mark = f"{number}. " if node.tag == "ol" else "- "
                number += 1
                lines = render(child.children)
                self.end_line()
                self.put([(mark if i == 0 else " " * len(mark)) + line if line else ""
                          for i, line in enumerate(lines)])
            else:
                self.add(child)

    def _table(self, node: Element) -> None:
        before, captions = len(self.lines), []
        rows = self._rows(node, captions)
        self.end_line()
        if len(self.lines) > before:
            self.gap = 1
        for caption in captions:
            self.add(caption)
        self.end_line()
        for line in _aligned(_placed(rows)):
            self.put([line])

    def _rows(self, node: Element, captions: list[Element]) -> list[list[Cell]]:
        """The cells of each row; what stands outside cells and captions is added before the table."""
        rows: list[list[Cell]] = []
        loose = False
        for child in node.children:
            if isinstance(child, str):
                self.add(child)
            elif child.shown and child.tag in ("td", "th"):
                if not loose:
                    rows.append([])
                rows[-1].append(Cell(render(child.children), child.columns, child.rows))
                loose = True
            elif child.shown and child.tag in ("tr", "thead", "tbody", "tfoot"):
                found = self._rows(child, captions)
                if child.tag != "tr":  # no cell reaches beyond its group of rows
                    found = [[cell._replace(rows=min(cell.rows, len(found) - i)) for cell in row]
                             for i, row in enumerate(found)]
                rows += found
                loose = False
            elif child.tag == "caption":
                captions.append(child)
            else:
                self.add(child)
        return rows


def _strings(node: Element) -> list[str]:
    """Text below a preformatted element, as written."""
    found: list[str] = []
    for child in node.children:
        if isinstance(child, str):
            found.append(child)
        elif child.shown:
            found += ["\n"] if child.tag == "br" else _strings(child)
    return found


def render(nodes: list[Element | str]) -> list[str]:
    layout = Layout()
    for node in nodes:
        layout.add(node)
    layout.end_line()
    return layout.lines


def page_text(html: str | None) -> str | None:
    """Visible text of a page; null for null, empty where nothing is shown."""
    if html is None:
        return None
    builder = TreeBuilder()
    builder.feed(html)
    return "\n".join(render(builder.root.children))


@F.arrow_udf(StringType())
def visible_text(html: pa.Array) -> pa.Array:
    """:func:`page_text` of each page."""
    return pa.array([page_text(page) for page in html.to_pylist()], pa.string())


def text_of_pages(spark: SparkSession, root: str) -> DataFrame:
    """Visible text of every page."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    return pages.select("page_id", "url", visible_text("html").alias("text"))
