"""Visible text of HTML pages, laid out by block, list and table."""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.text import column_values

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[(?P<cdata>.*?)(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)",
    re.S,
)
_ATTRS = re.compile(r"(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+>")
_ATTR = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_SPACES = re.compile(r"[ \t\n\r\f]+")
_RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
_HIDDEN = {"script", "style", "head", "title", "template", "noscript", "iframe", "object", "audio", "video", "canvas", "datalist", "noembed", "noframes", "dialog"}
#: Parts of a drawing that describe or define it and don't show.
_HIDDEN_IN_SVG = {"desc", "defs", "metadata"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "pre", "blockquote", "figure"}
_BLOCK = _SPACED | {
    "address", "article", "aside", "body", "center", "dd", "details", "dialog", "div", "dt", "fieldset", "figcaption", "footer",
    "form", "header", "hr", "html", "legend", "li", "main", "menu", "nav", "option", "section", "summary", "tr", "caption",
    "text",  # a label of a drawing
}
#: A start tag closes these open elements, unless an element of the second set lies between.
_IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}),
    "option": ({"option"}, {"select"}),
    "body": ({"head"}, set()),
}
_CLOSES_P = _BLOCK - {"body", "html", "li", "dt", "dd", "tr", "option", "caption", "legend", "summary", "text"}
_ROW_PARTS = {"tr", "tbody", "tfoot"}
_TABLE_PARTS = _ROW_PARTS | {"thead", "table", "body", "html"}
#: Fields whose value stands on the page.
_SHOWN_FIELDS = {"submit", "reset", "button", "text", "search", "email", "url", "tel", "number"}
#: Tables inside more tables than this are laid out as plain blocks.
_DEEPEST_TABLE = 40
#: Lists and quotes are indented by so many levels at most.
_DEEPEST_INDENT = 40
#: Cells further right don't reach down into later rows.
_MOST_COLUMNS = 1000
#: A cell of up to this length always counts towards the width of its column.
_NARROW = 80
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)


class Node:
    """An element: its tag, whether it shows, text or elements inside, and a cell's columns and rows."""

    __slots__ = ("children", "columns", "rows", "start", "tag", "visible")

    def __init__(self, tag: str, visible: bool = True, start: int = 1):
        self.tag, self.visible, self.start = tag, visible, start
        self.columns = self.rows = 1
        self.children: list[Node | str] = []


class _Open:
    """The open elements, with the places of each tag, so that none has to be searched for."""

    def __init__(self, root: Node):
        self.nodes = [root]
        self.places: dict[str, list[int]] = {}

    def push(self, node: Node) -> None:
        self.places.setdefault(node.tag, []).append(len(self.nodes))
        self.nodes.append(node)

    def innermost(self, tags: Iterable[str]) -> int:
        """Place of the innermost open element with one of the tags, else 0."""
        return max((self.places[t][-1] for t in tags if self.places.get(t)), default=0)

    def close(self, place: int) -> None:
        while len(self.nodes) > place:
            self.places[self.nodes.pop().tag].pop()


def build_tree(source: str) -> Node:
    """Parse a page leniently: missing end tags are implied, stray ones ignored.

    A tag ends at the first ``>`` outside quotes.  Once a quote stays open to
    the page's end, later tags end at the next ``>``, so no page is scanned
    more than a few times.
    """
    root = Node("#root")
    opened = _Open(root)
    at = 0
    quotes = True
    while m := _TOKEN.search(source, at):
        if m.start() > at:
            opened.nodes[-1].children.append(html.unescape(source[at : m.start()]))
        at = m.end()
        attrs = ""
        if m["tag"]:
            inside = _ATTRS.match(source, at) if quotes else None
            quotes = inside is not None
            end = inside.end() - 1 if inside else source.find(">", at)
            if end < 0:
                at = m.start()
                break
            attrs, at = source[m.end() : end], end + 1
        if m["cdata"]:
            opened.nodes[-1].children.append(m["cdata"])
        if not m["tag"]:
            continue
        tag = m["tag"].lower()
        if m["close"]:
            place = opened.innermost((tag,))
            if place and (tag in _TABLE_PARTS or place >= opened.innermost(("td", "th", "table"))):
                opened.close(place)
            continue
        _close_implied(opened, tag)
        node = _element(tag, attrs)
        in_svg = opened.innermost(("svg",)) > 0
        if tag in _HIDDEN_IN_SVG and in_svg:
            node.visible = False
        opened.nodes[-1].children.append(node)
        if tag in _RAW and not (attrs.endswith("/") and in_svg):
            end = re.compile(rf"</{tag}\s*>", re.I).search(source, at)
            if node.visible and tag not in _HIDDEN:
                node.children.append(html.unescape(source[at : end.start() if end else len(source)]))
            at = end.end() if end else len(source)
        elif tag not in _VOID and not attrs.endswith("/"):
            opened.push(node)
    opened.nodes[-1].children.append(html.unescape(source[at:]))
    return root


def _close_implied(opened: _Open, tag: str) -> None:
    ends, until = _IMPLIED.get(tag, (set(), set()))
    if tag in _CLOSES_P:
        ends, until = ends | {"p"}, until | {"table", "td", "th", "li", "div", "svg"}
    while (place := opened.innermost(ends)) > opened.innermost(until):
        opened.close(place)
        if tag not in _ROW_PARTS:
            break


def _element(tag: str, attrs: str) -> Node:
    if not attrs:
        return Node(tag, tag not in _HIDDEN)
    found = {k.lower(): a or b or c for k, a, b, c in _ATTR.findall(attrs)}
    hidden = (tag in _HIDDEN and not (tag == "dialog" and "open" in found)) or "hidden" in found or _INVISIBLE_STYLE.search(found.get("style", ""))
    hidden = hidden or (tag == "input" and found.get("type", "").lower() == "hidden")
    start = found.get("start", "1")
    node = Node(tag, not hidden, int(start) if re.fullmatch(r"-?[0-9]{1,9}", start) else 1)
    if tag in ("td", "th"):
        node.columns = min(_whole(found.get("colspan")) or 1, _MOST_COLUMNS)
        # A cell of 0 rows reaches to the end of its group.
        node.rows = _whole(found.get("rowspan")) if "rowspan" in found else 1
    if tag == "img" and found.get("alt"):
        node.children.append(html.unescape(found["alt"]))
    if tag == "input" and found.get("value") and (found.get("type") or "text").lower() in _SHOWN_FIELDS:
        node.children.append(f" {html.unescape(found['value'])} ")
    return node


def _whole(value: str | None) -> int:
    return int(value) if re.fullmatch(r"[0-9]{1,5}", value or "") else 1


class _Page:
    """Collects lines, with white space collapsed as a browser does."""

    def __init__(self, padding: int, tables: int = 0) -> None:
        self.padding = padding
        self.tables = tables
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = False
        self.indent = 0
        self.mark = ""

    def text(self, value: str) -> None:
        value = _SPACES.sub(" ", value)
        if (not self.line or self.line[-1].endswith(" ")) and value.startswith(" "):
            value = value[1:]
        if value:
            self.line.append(value)

    def end(self) -> None:
        """End the line, if it has text."""
        value = "".join(self.line).rstrip(" ")
        self.line = []
        if value.strip():
            self.put(value)

    def put(self, value: str) -> None:
        if self.gap and self.lines:
            self.lines.append("")
        self.gap = False
        self.lines.append("  " * min(self.indent, _DEEPEST_INDENT) + self.mark + value)
        self.mark = ""


def render(source: str | None, table_padding: int = 1_000_000) -> str:
    """All visible text of a page.

    Paragraphs, headings, lists and tables are set off by an empty line, list
    items get a bullet or their number, and the cells of a table's columns are
    aligned, also below and beside cells that span several.  NULL gives an
    empty text.

    Aligning a column takes as many characters in each row as its longest cell
    has.  ``table_padding`` bounds them for a table: a cell too long for it
    runs over instead of widening its column.
    """
    page = _Page(table_padding)
    _render(build_tree(source or ""), page)
    page.end()
    return "\n".join(page.lines)


def _render(top: Node, page: _Page) -> None:
    # An explicit stack: pages may nest deeper than Python's recursion allows.
    work: list[tuple[str, Node | str, str]] = [("open", top, "")]
    numbers: list[int | None] = []
    while work:
        what, node, extra = work.pop()
        if isinstance(node, str):
            if extra == "pre":
                for i, line in enumerate(node.split("\n")):
                    if i:
                        page.put("".join(page.line)) if page.line else page.put("")
                        page.line = []
                    if line:
                        page.line.append(line)
            else:
                page.text(node)
            continue
        tag = node.tag
        if what == "close":
            page.end()
            page.gap = page.gap or (tag in _SPACED and not (tag in ("ul", "ol", "menu") and len(numbers) > 1))
            if tag in ("ul", "ol", "menu"):
                numbers.pop()
            if tag in ("blockquote", "dd"):
                page.indent -= 1
            if tag == "li":
                page.mark = ""
            continue
        if not node.visible:
            continue
        if tag == "br":
            if page.line:
                page.end()
            continue
        if tag in ("td", "th"):
            page.text(" ")
        block = tag in _BLOCK
        if block:
            page.end()
            page.gap = page.gap or (tag in _SPACED and not (tag in ("ul", "ol") and numbers) and not page.mark)
        if tag == "table" and page.tables < _DEEPEST_TABLE:
            _table(node, page)
            page.gap = True
            continue
        if tag in ("ul", "ol", "menu"):
            numbers.append(node.start if tag == "ol" else None)
        if tag == "li":
            mark = "- "
            if numbers and numbers[-1] is not None:
                mark = f"{numbers[-1]}. "
                numbers[-1] += 1
            page.mark = "  " * min(len(numbers) - 1, _DEEPEST_INDENT) + mark
        if block:
            work.append(("close", node, ""))
            if tag in ("blockquote", "dd"):
                page.indent += 1
        pre = "pre" if tag == "pre" or extra == "pre" else ""
        work.extend(("open", child, pre) for child in reversed(node.children))


def _table(table: Node, page: _Page) -> None:
    """Rows of a table with its columns aligned; cells of several lines keep them apart by a space."""
    rows: list[list[tuple[int, int, str]]] = []  # cells: first column, column after the last, text
    row: list[tuple[int, int, str]] | None = None
    held: dict[int, int] = {}  # rows that a cell above still takes of a column
    work: list[Node | str] = list(reversed(table.children))
    while work:
        node = work.pop()
        if isinstance(node, str):
            if node.strip():
                rows.append([(0, 1, _SPACES.sub(" ", node).strip())])
        elif not node.visible:
            continue
        elif node.tag in ("td", "th"):
            if row is None:
                rows.append(row := [])
            at = row[-1][1] if row else 0
            while held.get(at, 0) > 0:
                at += 1
            row.append((at, at + node.columns, _cell_text(node, page)))
            if node.rows != 1:
                # Counted from this row on, whose end takes one off.
                held.update((c, -(node.rows or 1_000_000)) for c in range(at, min(at + node.columns, _MOST_COLUMNS)))
        elif node.tag == "tr":
            held = {c: abs(n) - 1 for c, n in held.items() if abs(n) > 1}
            rows.append(row := [])
            work.extend(reversed(node.children))
        elif node.tag in ("thead", "tbody", "tfoot"):
            held, row = {}, None
            work.extend(reversed(node.children))
        else:
            inner = _Page(page.padding, page.tables + 1)
            _render(node, inner)
            inner.end()
            rows.extend([(0, 1, x)] for x in inner.lines if x)
    for line in _aligned([r for r in rows if any(text for _, _, text in r)], page.padding):
        page.put(line)


def _cell_text(node: Node, page: _Page) -> str:
    cell = _Page(page.padding, page.tables + 1)
    body = Node("div")
    body.children = node.children
    _render(body, cell)
    cell.end()
    return " ".join(x.strip() for x in cell.lines if x)


def _aligned(rows: list[list[tuple[int, int, str]]], padding: int) -> Iterator[str]:
    """Each row as a line whose cells start where their columns do."""
    widest = max(_NARROW, padding // max(sum(map(len, rows)), 1))
    columns = sorted({first for row in rows for first, _, _ in row})
    place = {c: i for i, c in enumerate(columns)}
    widths = [0] * len(columns)
    spanning = []
    for row in rows:
        if len(row) == 1 and row[0][0] == 0:
            continue  # a heading or note across the table
        for first, end, text in row:
            i, last = place[first], bisect_left(columns, end) - 1
            if i == last and len(text) <= widest:
                widths[i] = max(widths[i], len(text))
            elif i < last < len(columns) - 1:
                spanning.append((last, i, len(text)))
    for last, i, size in sorted(spanning):
        if size <= widest:
            widths[last] += max(0, size - sum(widths[i : last + 1]) - 2 * (last - i))
    starts = [0, *accumulate(w + 2 for w in widths)]
    for row in rows:
        parts, size = [], 0
        for first, _, text in row:
            if text:
                gap = max(starts[place[first]] - size, 2 if size else 0)
                parts += [" " * gap, text]
                size += gap + len(text)
        yield "".join(parts)


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", table_padding: int = 1_000_000) -> DataFrame:
    """``page_id``, visible ``text`` and its number of characters, one row per input row.

    NULL or empty pages give an empty text, and any mark-up is read without an
    error, however deep it nests.  An empty table gives an empty one, repeated
    rows each give theirs, and other columns are ignored.  ``table_padding`` is
    that of :func:`render`.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in column_values(batches, 500):
            texts = [render(x.as_py(), table_padding) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "text", "n_chars"],
            )

    return pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(html_col).cast("string").alias("html")).mapInArrow(
        run, "page_id long, text string, n_chars long"
    )
