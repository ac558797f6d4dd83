"""Text of web pages as a reader sees it: paragraphs, lists and tables laid out in plain text.

A page is read once, tag by tag. Open elements form a stack that follows the rules for tags that
HTML lets authors leave out, and every element is laid out when it closes, so nesting may be of
any depth. Hidden elements are left out; all other text is kept, in page order.
"""

from __future__ import annotations

import re
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.text import map_texts, read_table

VOID = frozenset("area base basefont bgsound br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head script style template noscript iframe object audio video canvas datalist".split())
#: Elements that may stand in a head; any other start tag there, or text, ends it.
HEAD_PARTS = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Block elements set apart by a blank line, and those that only begin a new line.
SPACED = frozenset("blockquote dl fieldset figure form h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
PLAIN = frozenset(
    "address article aside body caption center dd details dialog div dt figcaption footer header hgroup html legend li "
    "main menu nav optgroup option search section summary tbody td tfoot th thead tr".split()
)
BLOCKS = SPACED | PLAIN
#: Elements that a start tag ends if they are still open, and the elements beyond which it ends none.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "thead": ({"tbody", "tr", "td", "th", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tr", "td", "th", "caption"}, {"table"}),
    "body": ({"head"}, set()),
}
#: A paragraph ends where one of these begins.
ENDS_PARAGRAPH = BLOCKS - {"body", "html", "caption", "option", "optgroup", "tbody", "thead", "tfoot", "tr", "td", "th", "legend", "summary"} | {"hr"}
#: Cells are padded up to this width, so one long cell does not widen a whole table.
MAX_COLUMN = 40

_UNSEEN = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))\b", re.IGNORECASE)
_SPACE = re.compile(r"[ \t\n\r\f]+")
_BREAK = "\0"


@dataclass
class _Element:
    tag: str
    hidden: bool
    attributes: dict[str, str | None] = field(default_factory=dict)
    #: Finished lines, each with whether a blank line goes before it.
    lines: deque[tuple[bool, str]] = field(default_factory=deque)
    #: Text of the line in progress.
    text: deque[str] = field(default_factory=deque)
    rows: list[list[str]] = field(default_factory=list)
    items: int = 0
    blank: bool = False

    def end_line(self, keep_space: bool) -> None:
        if not self.text:
            return
        text, self.text = "".join(self.text), deque()
        lines = text.replace(_BREAK, "\n").split("\n") if keep_space else [_SPACE.sub(" ", x).strip(" ") for x in text.split(_BREAK)]
        while lines and not lines[-1].strip():
            lines.pop()
        for line in lines:
            if line.strip() or self.lines:
                self.lines.append((self.blank, line))
                self.blank = False


def _joined(first: deque, then: deque) -> deque:
    """Both in one, for which only the shorter is copied."""
    if len(first) < len(then):
        then.extendleft(reversed(first))
        return then
    first.extend(then)
    return first


class PageText(HTMLParser):
    """Lays out one page; feed it the page, then take ``result()``."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self._stack = [_Element("", False)]
        #: Where in the stack the open elements of each tag are.
        self._places: defaultdict[str, list[int]] = defaultdict(list)
        self._pre = 0
        self._hidden = HIDDEN

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_PARTS:
            self._leave_head()
        if tag in ENDS_PARAGRAPH:
            self._end({"p"}, {"button", "table", "td", "th", "caption", "object"})
        if tag in ENDS:
            ended, limit = ENDS[tag]
            while self._end(ended, limit):
                pass
        top = self._stack[-1]
        if tag == "br":
            top.text.append(_BREAK)
        elif tag == "hr":
            top.end_line(bool(self._pre))
            top.blank = bool(top.lines)
        if tag in VOID:
            return
        attributes = dict(attrs)
        unseen = tag in self._hidden or "hidden" in attributes or _UNSEEN.search(attributes.get("style") or "") is not None
        if tag in BLOCKS and not unseen:
            top.end_line(bool(self._pre))
        self._pre += tag == "pre"
        self._places[tag].append(len(self._stack))
        self._stack.append(_Element(tag, top.hidden or unseen, attributes))

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID:
            self._end({tag}, {"td", "th", "table"} - {tag} if tag not in ("table", "tr", "tbody", "thead", "tfoot", "body", "html") else set())

    def handle_data(self, data: str) -> None:
        if data.strip(" \t\n\r\f"):
            self._leave_head()
        if not self._stack[-1].hidden:
            self._stack[-1].text.append(data.replace(_BREAK, ""))

    def result(self) -> str:
        self.close()
        while len(self._stack) > 1:
            self._close()
        root = self._stack[0]
        root.end_line(False)
        return "\n".join(("\n" if blank and k else "") + line for k, (blank, line) in enumerate(root.lines))

    def _leave_head(self) -> None:
        """End the head if it is the innermost open element. Its title may still follow, and stays hidden."""
        if self._stack[-1].tag == "head":
            self._close()
            self._hidden = HIDDEN | {"title", "noframes"}

    def _end(self, tags: set[str], limit: set[str]) -> bool:
        """Close the innermost open element of ``tags`` and all within it, unless ``limit`` lies between."""
        depth = self._innermost(tags)
        if not depth or self._innermost(limit) > depth:
            return False
        while len(self._stack) > depth:
            self._close()
        return True

    def _innermost(self, tags: set[str]) -> int:
        """Place of the innermost open element of ``tags``; 0 if there is none."""
        found = 0
        for tag in tags:
            places = self._places.get(tag)
            if places and places[-1] > found:
                found = places[-1]
        return found

    def _close(self) -> None:
        done, parent = self._stack.pop(), self._stack[-1]
        tag = done.tag
        self._places[tag].pop()
        if tag in BLOCKS:
            done.end_line(bool(self._pre))
        self._pre -= tag == "pre"
        if done.hidden:
            return
        if tag in ("td", "th") and parent.tag == "tr":
            span = done.attributes.get("colspan") or ""
            width = min(100, int(span)) if span.isascii() and span.isdigit() else 1
            parent.rows.append([" ".join(line.strip() for _, line in done.lines if line.strip())] + [""] * (width - 1))
            return
        if tag == "tr" and parent.tag in ("table", "tbody", "thead", "tfoot"):
            parent.rows.append([cell for cells in done.rows for cell in cells])
            done.rows = []
        elif tag in ("tbody", "thead", "tfoot") and parent.tag == "table":
            parent.rows += done.rows
            done.rows = []
        elif done.rows:
            rows = done.rows if tag != "tr" else [[cell for cells in done.rows for cell in cells]]
            done.lines += [(False, line) for line in _aligned(rows)]
        if tag == "li":
            parent.items += 1
            mark = f"{parent.items}. " if parent.tag == "ol" else "- "
            done.lines = deque((blank and k > 0, (" " * len(mark) if k else mark) + line) for k, (blank, line) in enumerate(done.lines))
        elif tag in ("blockquote", "dd"):
            done.lines = deque((blank, "  " + line) for blank, line in done.lines)
        self._hand_over(done, parent)

    def _hand_over(self, done: _Element, parent: _Element) -> None:
        if done.lines:
            parent.end_line(bool(self._pre))
            spaced = parent.blank or (done.tag in SPACED and parent.tag != "li")
            done.lines[0] = (spaced or done.lines[0][0], done.lines[0][1])
            parent.lines = _joined(parent.lines, done.lines)
            parent.blank = done.blank or (done.tag in SPACED and parent.tag != "li")
        parent.text = _joined(parent.text, done.text)


def _aligned(rows: list[list[str]]) -> list[str]:
    widths: list[int] = []
    for row in rows:
        widths += [0] * (len(row) - len(widths))
        for k, cell in enumerate(row):
            widths[k] = max(widths[k], min(MAX_COLUMN, len(cell)))
    lines = ("  ".join(cell.ljust(width) for cell, width in zip(row, widths, strict=False)).rstrip() for row in rows)
    return [line for line in lines if line]


def page_text(html: str | None) -> str:
    """Visible text of a page; empty for NULL. A tag cut off by the page's end counts as text."""
    reader = PageText()
    reader.feed(html or "")
    return reader.result()


def extract_text(pages: DataFrame) -> DataFrame:
    """``(page_id, text)`` for every row of ``pages`` (page_id, html).

    Repeated rows each give a row, other columns are left out, and a NULL page has an empty text.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([page_text(html.as_py()) for html in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), texts], ["page_id", "text"])

    return map_texts(pages.selectExpr("cast(page_id as long) page_id", "html"), extract, "page_id long, text string")


def run_html_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visible text of every page."""
    return extract_text(read_table(spark, source_dir, "pages"))
