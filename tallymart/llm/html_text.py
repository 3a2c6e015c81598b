"""Visible text of web pages, laid out as a reader sees it.

Tags are read in one pass into a stack of open elements.  Implied end tags are
supplied, hidden elements are skipped with all they hold, and the rest is written with line
breaks around blocks, marks before list items, and table cells in aligned columns.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.llm.common import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that show no text of their own.
UNSEEN = frozenset("head script style template noscript iframe object audio video canvas select datalist title".split())
#: What may stand in a head; anything else ends it.
IN_HEAD = frozenset("html head base basefont bgsound link meta title noscript noframes style script template".split())
#: Elements with rules of their own, the one that leads back to those of pages, and what the former do not show.
FOREIGN = frozenset("svg math foreignobject".split())
UNDRAWN = frozenset("desc metadata defs symbol clippath mask pattern marker annotation annotation-xml".split())
#: Blocks with an empty line around them, and blocks on lines of their own.
APART = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr".split())
BLOCKS = APART | frozenset("html body div section article aside header footer nav main address form fieldset li dt dd tr caption figcaption details summary".split())
#: Open elements that a start tag closes, and the elements beyond which none is closed.
CLOSES = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr", "td", "th"}, {"table"}),
    "thead": ({"tr", "tbody"}, {"table"}), "tbody": ({"tr", "thead", "tbody"}, {"table"}), "tfoot": ({"tr", "tbody"}, {"table"}),
    "option": ({"option"}, {"select"}), "body": ({"head"}, set()),
}
SECTIONS = frozenset("td th li dd table body".split())
_HIDDEN = re.compile(r"display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.I)
_BLANK = re.compile(r"[ \t\n\r\f]+")


def _span(given: str | None) -> int:
    """Columns or rows that a cell takes."""
    return min(max(int(given), 1), 1000) if re.fullmatch("[0-9]{1,9}", given or "") else 1


def aligned(rows: list[list[tuple[str, int]]]) -> list[str]:
    """Lines of a table whose ``rows`` have cells of (text, columns), with two spaces between columns.

    A cell of several columns widens the last of them if its text needs more room.
    """
    widths: dict[int, int] = {}
    for wide in (False, True):
        for row in rows:
            at = 0
            for text, n in row:
                if (n > 1) == wide:
                    others = sum(widths.get(k, 0) + 2 for k in range(at, at + n - 1))
                    widths[at + n - 1] = max(widths.get(at + n - 1, 0), len(text) - others)
                at += n
    lines = []
    for row in rows:
        at, cells = 0, []
        for text, n in row:
            cells.append(text.ljust(sum(widths.get(k, 0) + 2 for k in range(at, at + n)) - 2))
            at += n
        lines.append("  ".join(cells).rstrip())
    return lines


class Page(HTMLParser):
    """Collects the lines of one page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        #: Open elements: name, whether it hides all it holds, and whether text before it was visible.
        self.open: list[tuple[str, bool, bool]] = []
        self.names: Counter[str] = Counter()
        self.hidden = self.kept = 0
        self.visible, self.opened_pre = True, False
        self.lines: list[str] = []
        #: Parts of the line that is being written.
        self.line: list[str] = []
        self.mark, self.gap = "", False
        self.lists: list[int | None] = []
        #: Per open table: its rows of cells, and the text before it.
        self.tables: list[dict] = []

    def _foreign(self) -> bool:
        """Whether the place lies in a drawing or formula."""
        if not (self.names["svg"] or self.names["math"]):
            return False
        return next((t for t, *_ in reversed(self.open) if t in FOREIGN), "foreignobject") != "foreignobject"

    def _end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self._close({"head"}, set())

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        self.opened_pre = False
        if tag in BLOCKS:
            self._close({"p"}, SECTIONS)
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        given = dict(attrs)
        if tag not in VOID:
            style = given.get("style") or ""
            hidden = tag in UNSEEN or tag in UNDRAWN and self._foreign() or "hidden" in given or bool(_HIDDEN.search(style))
            self.open.append((tag, hidden, self.visible))
            self.names[tag] += 1
            self.hidden += hidden
            if found := _VISIBILITY.search(style):
                self.visible = found[1].lower() == "visible"
        if self.hidden:
            return
        if tag == "text" and self._foreign():
            self.handle_data(" ")  # labels of a drawing stand apart
        if tag == "br":
            self._end_line(keep=True)
        elif tag in ("td", "th") and self.tables:
            self._start_cell(_span(given.get("colspan")), _span(given.get("rowspan")))
        elif tag in BLOCKS:
            self._end_line()
            self.gap |= tag in APART and not self.mark
        if tag == "table":
            self.tables.append({"rows": [], "held": {}, "taken": set(), "outer": (self.lines, self.gap, self.mark)})
            self.lines, self.gap, self.mark = [], False, ""
        elif tag == "tr" and self.tables:
            self._start_row()
        elif tag in ("ul", "ol"):
            start = given.get("start") or ""
            self.lists.append(None if tag == "ul" else int(start) if re.fullmatch(r"-?[0-9]{1,9}", start) else 1)
            self.gap &= len(self.lists) < 2
        elif tag == "li":
            number = self.lists[-1] if self.lists else None
            self.mark = "  " * max(0, len(self.lists) - 1) + ("- " if number is None else f"{number}. ")
            if number is not None:
                self.lists[-1] = number + 1
        elif tag == "pre":
            self.kept += 1
            self.opened_pre = True

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        # Only drawings, formulas and their parts can close themselves.
        if tag not in VOID and (tag in ("svg", "math") or self._foreign()):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID:
            self._close({tag}, SECTIONS - {tag} if tag in ("p", "li", "td", "th", "dd") else set())

    def _close(self, tags: set[str], upto: set[str] | frozenset[str]) -> None:
        """Close the innermost open element of ``tags`` and all within it, unless one of ``upto`` comes first."""
        if not any(self.names[t] for t in tags):
            return
        for k in range(len(self.open) - 1, -1, -1):
            tag = self.open[k][0]
            if tag in tags:
                while len(self.open) > k:
                    self._left(*self.open.pop())
                if "tr" in tags and tag != "tr":
                    self._close(tags, upto)
                return
            if tag in upto:
                return

    def _left(self, tag: str, hidden: bool, visible: bool) -> None:
        self.names[tag] -= 1
        self.visible = visible
        seen = not self.hidden
        self.hidden -= hidden
        if not seen:
            return
        if tag in ("td", "th") and self.tables:
            self._end_cell()
        elif tag == "table" and self.tables:
            self._end_table()
        elif tag in BLOCKS:
            self._end_line()
            self.gap |= tag in APART
        if tag in ("ul", "ol") and self.lists:
            self.lists.pop()
            self.gap &= not self.lists
        elif tag == "li":
            self.mark = ""
        elif tag == "pre":
            self.kept -= 1

    def handle_data(self, data: str) -> None:
        if not _BLANK.fullmatch(data):
            self._end_head()
        if self.hidden or not self.visible:
            return
        if self.kept:
            # A line break right after the tag only ends the tag's own line.
            first, *more = data.removeprefix("\n" if self.opened_pre else "").split("\n")
            self.opened_pre = False
            self._write(first)
            for line in more:
                self._end_line(keep=True)
                self._write(line)
            return
        text = _BLANK.sub(" ", data)
        self._write(text[1:] if text[0] == " " and (not self.line or self.line[-1][-1] == " ") else text)

    def _write(self, text: str) -> None:
        if text:
            self.line.append(text)

    def _end_line(self, keep: bool = False) -> None:
        line = "".join(self.line)
        line = line.rstrip() if self.kept else line.strip()
        self.line = []
        if not line and not (keep and self.lines):
            return
        if self.gap and self.lines and self.lines[-1]:
            self.lines.append("")
        self.lines.append(self.mark + line)
        self.gap = False
        self.mark = " " * len(self.mark)

    def _start_row(self) -> None:
        """Begin a row, in which cells that reach down from above take their columns."""
        table = self.tables[-1]
        table["rows"].append([])
        table["taken"] = set(table["held"])
        table["held"] = {column: rows - 1 for column, rows in table["held"].items() if rows > 1}

    def _start_cell(self, columns: int, rows: int) -> None:
        self._end_line()
        table = self.tables[-1]
        if not table["rows"]:
            self._start_row()
        table["span"] = columns, rows
        # What stands in a table outside its cells, such as a caption, stays above it.
        table.setdefault("above", []).extend(self.lines)
        self.lines, self.gap, self.mark = [], False, ""

    def _end_cell(self) -> None:
        self._end_line()
        table = self.tables[-1]
        if table["rows"]:
            row, (columns, rows) = table["rows"][-1], table.pop("span", (1, 1))
            at = sum(n for _, n in row)
            while at in table["taken"]:
                row.append(("", 1))
                at += 1
            row.append((" ".join(x.strip() for x in self.lines if x.strip()), columns))
            if rows > 1:
                table["held"].update(dict.fromkeys(range(at, at + columns), rows - 1))
        self.lines, self.gap, self.mark = [], False, ""

    def _end_table(self) -> None:
        self._end_line()
        table = self.tables.pop()
        rest, rows = self.lines, [r for r in table["rows"] if any(text for text, _ in r)]
        self.lines, self.gap, self.mark = table["outer"]
        for line in [*table.get("above", []), *aligned(rows), *rest]:
            self.line = [line]
            self.kept += 1
            self._end_line()
            self.kept -= 1
        self.gap = True

    def text(self) -> str:
        self.close()
        while self.open:
            self._left(*self.open.pop())
        self._end_line()
        return "\n".join(self.lines).strip("\n")


def render(html: str | None) -> str:
    """The visible text of a page; null and empty pages give the empty text."""
    page = Page()
    page.feed(html or "")
    return page.text()


def _render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(map(render, batch["html"].to_pylist()), pa.string())], ["page_id", "url", "text"])


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and visible ``text`` of every row of ``pages`` (with ``html``)."""
    return pages.select("page_id", "url", "html").mapInArrow(_render, pages.select("page_id", "url", F.lit("").alias("text")).schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every page."""
    return extract(read_table(spark, folder, "pages"))
