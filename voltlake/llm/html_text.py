"""Visible text of web pages, laid out as a browser would break it.

A tree builder supplies the end tags that HTML lets authors omit.  The renderer
walks the tree without hidden parts and writes all visible text: blocks on
lines of their own, paragraphs apart by an empty line, list items with their
marks, and table cells in aligned columns.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.llm.arrays import schema_with

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("head title script style template noscript iframe object svg datalist".split())
APART = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure fieldset hr".split())
BLOCKS = APART | set("html body div section article nav aside header footer main form address li dt dd tr td th "
                     "thead tbody tfoot caption figcaption details summary legend option".split())
#: What a head may hold; anything else ends it, as authors may leave out its end tag.
HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
#: An opening tag ends the open elements of its list, unless one of ``SCOPES`` stands between.
IMPLIED_ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
    "tr": {"tr", "td", "th", "caption"}, "td": {"td", "th"}, "th": {"td", "th"},
    "thead": {"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, "tbody": {"thead", "tbody", "tfoot", "tr", "td", "th", "caption"},
    "tfoot": {"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, "body": {"head"},
}
SCOPES = {"li": {"ul", "ol", "table"}, "dt": {"dl", "table"}, "dd": {"dl", "table"}, "option": {"select"}}
#: Opening tags that end an open paragraph, unless one of ``PARAGRAPH_SCOPE`` stands between.
ENDS_PARAGRAPH = BLOCKS - set("html body tr td th thead tbody tfoot caption legend option".split())
PARAGRAPH_SCOPE = set("table td th caption button object template".split())
NESTED_TABLES = 100  # deeper tables are written as plain blocks
WIDEST_COLUMN = 32  # characters that a column is padded to; longer cells push their own line on
PADDING = 8  # times the characters of its cells and tags that an aligned table may take; others are written cell below cell
MOST_COLUMNS = 1000  # that one cell may span

_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.I)
_SPACE = re.compile(r"[ \t\n\f\r]+")


class Node:
    """An element; ``parts`` holds texts and elements in order, ``number`` the first item of a list or the columns of a cell."""

    __slots__ = ("tag", "hidden", "number", "parts")

    def __init__(self, tag: str, hidden: bool = False, number: int = 1) -> None:
        self.tag, self.hidden, self.number, self.parts = tag, hidden, number, []


def _number(text: str | None) -> int:
    return int(text) if text and text.isascii() and text.isdigit() and len(text) < 10 else 1


class TreeBuilder(HTMLParser):
    """Builds the element tree of a page; bad markup never raises."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self._open = [self.root]
        self._places: dict[str, list[int]] = defaultdict(list)  # where elements of each name stand in _open

    def _cut(self, place: int) -> None:
        for node in self._open[place:]:
            self._places[node.tag].pop()
        del self._open[place:]

    def _last(self, tags: set[str]) -> int:
        return max((self._places[tag][-1] for tag in tags if self._places[tag]), default=0)

    def _end(self, tags: set[str], scope: set[str]) -> None:
        """End the outermost open element of ``tags`` inside the innermost of ``scope``, with all it holds."""
        inner = [places for places in map(self._places.__getitem__, tags) if places]
        if inner:
            wall = self._last(scope)
            found = [places[bisect_right(places, wall)] for places in inner if places[-1] > wall]
            if found:
                self._cut(min(found))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if tag in ENDS_PARAGRAPH:
            self._end({"p"}, PARAGRAPH_SCOPE)
        if self._open[-1].tag == "head" and tag not in HEAD:
            self._cut(len(self._open) - 1)
        if tag in IMPLIED_ENDS:
            self._end(IMPLIED_ENDS[tag], SCOPES.get(tag, {"table"}))
        own = dict(attrs)
        hidden = tag in HIDDEN or "hidden" in own or (tag == "input" and own.get("type") == "hidden") \
            or bool(_INVISIBLE.search(own.get("style") or ""))
        node = Node(tag, hidden, _number(own.get("start" if tag == "ol" else "colspan")))
        self._open[-1].parts.append(node)
        if tag not in VOID:
            self._places[tag].append(len(self._open))
            self._open.append(node)

    def handle_endtag(self, tag: str) -> None:
        place = self._last({tag})
        if place and place >= self._last({"table"}):
            self._cut(place)

    def handle_data(self, data: str) -> None:
        if self._open[-1].tag == "head" and data.strip():
            self._cut(len(self._open) - 1)
        self._open[-1].parts.append(data)


class _Page:
    """Collects lines; white space between words and blocks is written when text follows."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self._line: list[str] = []
        self._space = self._apart = False
        self.indent, self.mark = 0, ""

    def write(self, text: str) -> None:
        for k, word in enumerate(_SPACE.split(text)):
            self._space |= k > 0
            if word:
                if not self._line:
                    if self._apart and self.lines:
                        self.lines.append("")
                    self._apart = False
                    self._line.append(" " * max(0, self.indent - len(self.mark)) + self.mark)
                    self.mark = ""
                elif self._space:
                    self._line.append(" ")
                self._line.append(word)
                self._space = False

    def end_line(self, apart: bool = False) -> None:
        if self._line:
            self.lines.append("".join(self._line))
            self._line = []
        self._space = False
        self._apart |= apart

    def raw(self, text: str) -> None:
        """Lines whose own spacing is kept."""
        self.end_line()
        rows = text.strip("\n").split("\n")
        if any(row.strip() for row in rows):
            if self._apart and self.lines:
                self.lines.append("")
            self._apart = False
            self.lines += [(" " * self.indent + row).rstrip() for row in rows]


def _inner_text(node: Node) -> str:
    out, stack = [], [node]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            out.append(part)
        elif part.tag == "br":
            out.append("\n")
        elif not part.hidden:
            stack += reversed(part.parts)
    return "".join(out)


def _rows(table: Node) -> list[list[Node]] | None:
    """Cells by row, or None if the table also holds text or elements outside its cells and captions."""
    rows, stack = [], [table]
    while stack:
        node = stack.pop()
        for part in reversed(node.parts) if node.tag != "tr" else ():
            if isinstance(part, str):
                if part.strip():
                    return None
            elif part.hidden:
                continue
            elif part.tag in ("thead", "tbody", "tfoot", "tr"):
                stack.append(part)
            elif part.tag not in ("colgroup", "col", "caption"):
                return None
        if node.tag == "tr":
            if any(p.strip() if isinstance(p, str) else p.tag not in ("td", "th") for p in node.parts):
                return None
            rows.append([p for p in node.parts if isinstance(p, Node) and not p.hidden])
    return rows


def _table(rows: list[list[Node]], depth: int) -> str:
    """The cells in aligned columns, or below each other where alignment would be mostly padding."""
    placed, starts, size = [], set(), 0
    for row in rows:
        column, cells = 0, []
        for cell in row:
            lines = _render(cell, depth + 1)
            cells.append((column, column + min(max(cell.number, 1), MOST_COLUMNS), lines))
            starts.add(column)
            column = cells[-1][1]
            size += len("<td>") + sum(len(line) - line.count(" ") for line in lines)
        placed.append(cells)
    # columns in which no cell starts take no room
    order = sorted(starts)
    places = {column: k for k, column in enumerate(order)}
    widths = [0] * len(order)
    for cells in placed:
        for column, end, lines in cells:
            k = places[column]
            if k + 1 == len(order) or order[k + 1] >= end:
                widths[k] = max(widths[k], min(WIDEST_COLUMN, max(map(len, lines), default=0)))
    offsets = [0]
    for width in widths:
        offsets.append(offsets[-1] + width + 2)
    heights = [max((len(lines) for _, _, lines in cells), default=0) for cells in placed]
    if sum(h * offsets[places[cells[-1][0]]] for h, cells in zip(heights, placed) if h) > PADDING * size:
        return "\n".join(line for cells in placed for _, _, lines in cells for line in lines)
    out = []
    for height, cells in zip(heights, placed):
        for k in range(height):
            parts, length = [], 0
            for column, _, lines in cells:
                if k < len(lines) and lines[k]:
                    gap = max(offsets[places[column]] - length, 2 if length else 0)
                    parts += [" " * gap, lines[k]]
                    length += gap + len(lines[k])
            out.append("".join(parts))
    return "\n".join(out)


def _render(root: Node, depth: int = 0) -> list[str]:
    page, lists = _Page(), []
    stack: list = [(root, False)]
    while stack:
        node, leaving = stack.pop()
        if isinstance(node, str):
            page.write(node)
            continue
        if node.hidden:
            continue
        if leaving:
            if node.tag in ("ul", "ol", "dd", "blockquote"):
                page.end_line()
                page.indent -= 4
                if node.tag in ("ul", "ol"):
                    lists.pop()
            page.end_line(node.tag in APART and not (lists and node.tag in ("ul", "ol")))
            continue
        if node.tag == "br":
            page.end_line()
            continue
        if node.tag in BLOCKS:
            page.end_line(node.tag in APART and not (lists and node.tag in ("ul", "ol")))
            if node.tag in ("ul", "ol", "dd", "blockquote"):
                page.indent += 4
            if node.tag in ("ul", "ol"):
                lists.append(None if node.tag == "ul" else node.number)
            if node.tag == "li":
                page.mark = "- "
                if lists and lists[-1] is not None:
                    page.mark, lists[-1] = f"{lists[-1]}. ", lists[-1] + 1
            stack.append((node, True))
        if node.tag == "pre":
            page.raw(_inner_text(node))
            continue
        rows = _rows(node) if node.tag == "table" and depth < NESTED_TABLES else None
        if rows is not None:
            for part in node.parts:
                if isinstance(part, Node) and part.tag == "caption" and not part.hidden:
                    page.raw("\n".join(_render(part, depth + 1)))
            page.raw(_table(rows, depth))
            continue
        stack += [(part, False) for part in reversed(node.parts)]
    page.end_line()
    return page.lines


def visible_text(html: str | None) -> str:
    """The visible text of a page; empty for a null or empty page."""
    if not html:
        return ""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return "\n".join(_render(builder.root))


def extract_text(pages: DataFrame, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns of each row with the page's visible ``text``."""
    keep = [c for c in pages.columns if c not in (html, "text")] if keep is None else keep

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [visible_text(page) for page in part.column(part.num_columns - 1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], [*part.schema.names[:-1], "text"])

    rows = pages.select(*[F.col(f"`{c}`") for c in keep], F.col(html).cast("string").alias("_html"))
    return rows.mapInArrow(run, schema_with(rows.drop("_html"), "text string"))
