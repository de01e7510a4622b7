"""Visible text of HTML pages, laid out much as a browser would.

Tags are read in order and a stack of open elements is kept, with the end tags that HTML lets authors leave
out. Elements that a browser does not show (scripts, styles, the head, hidden elements) are skipped with all
they hold. Blocks start on a line of their own, paragraphs and headings stand apart, list items are marked and
indented, and the cells of a table row share a line, in columns.

A null or empty page gives an empty text. Markup that is cut off or not closed is closed at the end.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weave.session import ship_package

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*> | <(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>""",
    re.S | re.X,
)
ATTRIBUTE = re.compile(r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
MAY_HIDE = re.compile("hidden|style", re.I)
STYLE = re.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*([\w-]+)", re.I)
# A slash at the end closes the element, unless it belongs to a value without quotes.
IN_VALUE = re.compile(r"""=\s*[^\s"']*/$""")
RAW = {"script", "style", "noscript", "textarea", "title", "iframe", "noembed", "noframes", "xmp"}
UNSEEN = {"head", "script", "style", "title", "template", "noscript", "iframe", "noembed", "noframes", "object", "svg", "datalist"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "blockquote", "pre", "figure"}
# All other start tags, and text, end an open head.
IN_HEAD = {"head", "base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
FOREIGN = {"svg", "math"}
# Nothing inside these ends an element around them.
SCOPES = {"template", "object"}
SPAN = re.compile(r"""\b(colspan|rowspan)\s*=\s*["']?\s*(\d{1,5})""", re.I)
BLOCKS = SPACED | {
    "address", "article", "aside", "body", "dd", "details", "div", "dt", "fieldset", "figcaption", "footer", "form", "header",
    "hr", "html", "legend", "li", "main", "nav", "option", "section", "summary", "tr",
}
# A start tag ends these open elements, unless one of the barriers stands between.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
    "tbody": ({"thead", "tbody"}, {"table"}), "tfoot": ({"thead", "tbody"}, {"table"}), "body": ({"head"}, set()),
} | {name: ({"p"}, {"table", "td", "th", "li"}) for name in BLOCKS - {"li", "dt", "dd", "option", "tr", "body", "html"}}
# Columns are padded up to this width; longer cells keep their whole text.
COLUMN = 40


def styling(attributes: str) -> tuple[bool, bool | None]:
    """Whether the attribute ``hidden`` or the inline style removes the element, and the visibility that the style sets, if any."""
    if not MAY_HIDE.search(attributes):
        return False, None
    values: dict[str, str] = {}
    for name, *value in ATTRIBUTE.findall(attributes):
        values.setdefault(name.lower(), "".join(value))
    style = {name.lower(): value.lower() for name, value in STYLE.findall(html.unescape(values.get("style", "")))}
    visible = {"hidden": False, "collapse": False, "visible": True}.get(style.get("visibility", ""))
    return "hidden" in values or style.get("display") == "none", visible


class Flow:
    """Lines of text: white space collapses, and at most one empty line separates blocks."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.depth, self.mark, self.gap = 0, "", False

    def text(self, text: str, exact: bool = False) -> None:
        if not exact:
            self.line.append(text)
            return
        first, *more = text.split("\n")
        self.line.append(first.replace(" ", "\0"))
        for line in more:
            self.end_line(force=True)
            self.line.append(line.replace(" ", "\0"))

    def end_line(self, gap: bool = False, force: bool = False) -> None:
        line = " ".join("".join(self.line).split()).replace("\0", " ")
        self.line = []
        if line or force:
            if self.gap and self.lines:
                self.lines.append("")
            indent = "  " * max(0, self.depth - 1) if self.mark or not self.depth else "  " * self.depth
            self.lines.append((indent + self.mark + line).rstrip())
            self.mark, self.gap = "", False
        self.gap = self.gap or gap

    def result(self) -> list[str]:
        self.end_line()
        return self.lines


def placed(rows: list[list[tuple]]) -> list[dict[int, tuple[list[str], int]]]:
    """Per row of a table the lines and width of its cells by column, from (lines, columns, rows) for each cell."""
    out, taken = [], {}  # taken: for how many more rows a cell from above fills a column
    for row in rows:
        line, at = {}, 0
        held = {c for c, n in taken.items() if n > 0}
        taken = {c: n - 1 for c, n in taken.items() if n > 1}
        for lines, across, down in row:
            while at in held:
                at += 1
            line[at] = (lines, across)
            if down > 1:
                taken |= dict.fromkeys(range(at, at + across), down - 1)
            at += across
        out.append(line)
    return out


def aligned(rows: list[list[tuple]]) -> list[str]:
    """The lines of a table whose cells are (lines, columns, rows). A cell over several columns doesn't widen them."""
    table = placed(rows)
    widths = [0] * max((at + across for row in table for at, (_, across) in row.items()), default=0)
    for row in table:
        for at, (cell, across) in row.items():
            if across == 1:
                widths[at] = max(widths[at], *[min(len(x), COLUMN) for x in cell], 0)
    starts = [0]
    for width in widths:
        starts.append(starts[-1] + width + 2)
    out = []
    for row in table:
        for k in range(max((len(cell) for cell, _ in row.values()), default=0)):
            line = ""
            for at, (cell, _) in row.items():
                # A cell that is longer than its column moves the next ones on.
                line = line.ljust(starts[at]) if len(line) + 2 <= starts[at] or not line else line + "  "
                line += cell[k] if k < len(cell) else ""
            out.append(line.rstrip())
    return out


class Page:
    """Open elements, from the outermost, and the text that they have given so far."""

    def __init__(self) -> None:
        self.open: list[str] = []
        self.visible: list[bool] = []
        self.spans: list[tuple[int, int]] = []
        self.lists: list[int | None] = []
        self.flows = [Flow()]
        self.tables: list[list[list[tuple]]] = []
        self.unseen_from: int | None = None

    def closes_itself(self, name: str, rest: str) -> bool:
        """Only SVG and MathML elements can; in HTML the slash means nothing."""
        if not rest.endswith("/") or name in VOID or IN_VALUE.search(rest):
            return False
        inner = next((x for x in reversed(self.open) if x in FOREIGN or x == "foreignobject"), None)
        return name in FOREIGN or inner in FOREIGN

    def start(self, name: str, rest: str) -> None:
        if self.open and self.open[-1] == "head" and name not in IN_HEAD:
            self.close(len(self.open) - 1)
        ended, barriers = ENDS.get(name, (set(), set()))
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at] in ended:
                self.close(at)
            elif self.open[at] in barriers or self.open[at] in SCOPES:
                break
        removed, visible = styling(rest)
        unseen = name in UNSEEN or removed
        if self.unseen_from is None and not unseen:
            self.show(name, rest)
        if name not in VOID:
            if unseen and self.unseen_from is None:
                self.unseen_from = len(self.open)
            self.open.append(name)
            self.visible.append(visible if visible is not None else not self.visible or self.visible[-1])

    def show(self, name: str, rest: str) -> None:
        flow = self.flows[-1]
        if name == "br":
            flow.end_line(force=not "".join(flow.line).strip() and not flow.gap)
        elif name in BLOCKS:
            flow.end_line(gap=name in SPACED and not (name in ("ul", "ol") and self.lists))
        if name in ("ul", "ol"):
            self.lists.append(0 if name == "ol" else None)
            flow.depth += 1
        elif name == "li":
            if self.lists and self.lists[-1] is not None:
                self.lists[-1] += 1
                flow.mark = f"{self.lists[-1]}. "
            else:
                flow.mark = "- "
        elif name == "table":
            self.tables.append([])
        elif name == "tr" and self.tables:
            self.tables[-1].append([])
        elif name in ("td", "th") and self.tables:
            if not self.tables[-1]:
                self.tables[-1].append([])
            self.flows.append(Flow())
            spans = {k.lower(): max(1, int(n)) for k, n in SPAN.findall(rest)}
            self.spans.append((min(spans.get("colspan", 1), 1000), spans.get("rowspan", 1)))

    def end(self, name: str) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at] == name:
                self.close(at)
                break
            if self.open[at] in SCOPES:
                break
            if self.open[at] in ("td", "th") and name not in ("tr", "table", "tbody", "thead", "tfoot", "body", "html"):
                break

    def close(self, at: int) -> None:
        """Close the element at place ``at`` and all within it."""
        while len(self.open) > at:
            name = self.open.pop()
            self.visible.pop()
            if self.unseen_from is not None:
                if len(self.open) == self.unseen_from:
                    self.unseen_from = None
                continue
            if name in ("td", "th") and self.tables and len(self.flows) > 1:
                self.tables[-1][-1].append((self.flows.pop().result() or [""], *self.spans.pop()))
            flow = self.flows[-1]
            if name == "table" and self.tables:
                for line in aligned(self.tables.pop()):
                    flow.text(line, exact=True)
                    flow.end_line()
            if name in BLOCKS:
                flow.end_line(gap=name in SPACED and not (name in ("ul", "ol") and len(self.lists) > 1))
            if name in ("ul", "ol") and self.lists:
                self.lists.pop()
                flow.depth = max(0, flow.depth - 1)

    def text(self, text: str) -> None:
        if self.open and self.open[-1] == "head" and text.strip(" \t\n\f\r"):
            self.close(len(self.open) - 1)
        if self.unseen_from is None and text and (not self.visible or self.visible[-1]):
            self.flows[-1].text(html.unescape(text), exact="pre" in self.open)


def visible_text(source: str | None) -> str:
    """The text of one page."""
    source, page, at = source or "", Page(), 0
    while tag := TAG.search(source, at):
        page.text(source[at : tag.start()])
        at = tag.end()
        if not tag["name"]:
            continue
        name = tag["name"].lower()
        if tag["end"]:
            page.end(name)
            continue
        if page.closes_itself(name, tag["rest"]):
            continue
        page.start(name, tag["rest"])
        if name in RAW:
            stop = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(source, at)
            page.text(source[at : stop.start() if stop else len(source)])
            page.end(name)
            at = stop.end() if stop else len(source)
    page.text(source[at:])
    page.close(0)
    return "\n".join(page.flows[0].result())


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row per row of ``pages``: ``id_col`` and ``text``."""
    ship_package(pages.sparkSession)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([visible_text(x.as_py()) for x in batch], pa.string())

    return pages.select(id_col, F.arrow_udf(run, "string")(F.col(html_col)).alias("text"))
