"""The visible text of HTML pages, laid out as lines.

A page is read tag by tag while a stack of open elements is kept, with the
end tags that HTML lets authors leave out supplied (a ``p`` ends before a
block, a ``td`` before the next one, a ``head`` before the first content).  Hidden subtrees are skipped.  Blocks
start on a line of their own, paragraphs and headings stand apart, list items
are marked and indented, and table columns are aligned.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^>]*+>", re.S)
_ATTRIBUTE = re.compile(r"([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>\"'][^\s>]*+)))?")
_MAY_HIDE = re.compile("hidden|style", re.I)
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.S)
_NUMBER = re.compile(r"\s*(-?\d{1,9})")
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
UNSEEN = frozenset("head script style template title iframe noembed noframes datalist object audio video canvas svg".split())
APART = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure".split())
BLOCKS = APART | frozenset(
    "address article aside body center details dd div dt fieldset figcaption footer form header hr html legend li main "
    "menu nav option section summary tr td th caption thead tbody tfoot".split())
# A start tag ends the nearest open element of these kinds, unless one of the second set lies between.
_CELLS = frozenset({"td", "th"})
_IMPLIED = {
    "li": (frozenset({"li"}), frozenset({"ul", "ol", "menu"})),
    "dt": (frozenset({"dt", "dd"}), frozenset({"dl"})), "dd": (frozenset({"dt", "dd"}), frozenset({"dl"})),
    "option": (frozenset({"option"}), frozenset({"select", "datalist"})),
    "td": (_CELLS, frozenset({"table", "tr"})), "th": (_CELLS, frozenset({"table", "tr"})),
    "tr": (frozenset({"tr"}), frozenset({"table"})),
    **{t: (frozenset({"thead", "tbody", "tfoot"}), frozenset({"table"})) for t in ("thead", "tbody", "tfoot")},
}
# Any other tag, and any text, ends an open head.
_IN_HEAD = frozenset("head base basefont bgsound link meta title noscript noframes style script template".split())
_P = (frozenset({"p"}), frozenset({"td", "th", "table", "button", "caption"}))
# Wider cells are not padded, so one long cell does not widen every row.
WIDEST_PADDING = 40


def _attributes(source: str) -> dict[str, str]:
    """Names, in lower case, and values; the first of equal names counts."""
    out: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(source):
        out.setdefault(name.lower(), html.unescape("".join(values)))
    return out


def _hides(source: str) -> bool:
    """Whether an element with these attributes is not shown."""
    if not _MAY_HIDE.search(source):
        return False
    attributes = _attributes(source)
    if "hidden" in attributes:
        return True
    style: dict[str, tuple[bool, str]] = {}
    for declaration in _COMMENT.sub("", attributes.get("style", "")).lower().split(";"):
        name, _, value = declaration.partition(":")
        value, important, _ = value.partition("!")
        # The last declaration counts, but for important ones.
        if important or not style.get(name.strip(), (False,))[0]:
            style[name.strip()] = bool(important), value.strip()
    return style.get("display", (False, ""))[1] == "none" or style.get("visibility", (False, ""))[1] == "hidden"


class _Flow:
    """Lines of a page or table cell."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.inline: list[str] = []
        self.apart = False
        self.mark = ""

    def end_line(self, indent: int = 0, exact: bool = False) -> None:
        text = "".join(self.inline)
        self.inline.clear()
        for line in (text.strip("\n").split("\n") if exact else [" ".join(text.split())]):
            if line.strip():
                self.add("  " * indent + self.mark + line)
                self.mark = ""

    def add(self, line: str) -> None:
        if self.apart and self.lines:
            self.lines.append("")
        self.apart = False
        self.lines.append(line)


def _table_lines(rows: list[list[list[str]]]) -> list[str]:
    widths: dict[int, int] = {}
    for row in rows:
        for i, cell in enumerate(row):
            widths[i] = max(widths.get(i, 0), *[min(len(line), WIDEST_PADDING) for line in cell or [""]])
    out = []
    for row in rows:
        for j in range(max((len(c) for c in row), default=0)):
            out.append("  ".join((c[j] if j < len(c) else "").ljust(widths[i]) for i, c in enumerate(row)).rstrip())
    return out


class _Page:
    def __init__(self) -> None:
        self.open: list[str] = []
        self.count: dict[str, int] = {}
        self.flows = [_Flow()]
        self.lists: list[int | None] = []
        self.tables: list[list[list[list[str]]]] = []
        self.hidden_at = 0

    def _end_head(self) -> None:
        while self.open and self.open[-1] == "head":
            self._close()

    def text(self, data: str) -> None:
        if self.hidden_at and self.open[-1] == "head" and data.strip():
            self._end_head()
        if data and not self.hidden_at:
            self.flows[-1].inline.append(html.unescape(data) if "&" in data else data)

    def break_line(self) -> None:
        # Inside a cell, list marks start afresh, so its own lists are indented by their depth alone.
        self.flows[-1].end_line(max(0, len(self.lists) - 1), bool(self.count.get("pre")))

    def start(self, tag: str, attributes: str) -> None:
        if tag not in _IN_HEAD:
            self._end_head()
        if tag in BLOCKS and self.count.get("p"):
            self._end_nearest(*_P)
        if tag in _IMPLIED:
            self._end_nearest(*_IMPLIED[tag])
        if tag == "br" and not self.hidden_at:
            self.flows[-1].inline.append("\n") if self.count.get("pre") else self.break_line()
        elif tag == "img" and not self.hidden_at:
            self.flows[-1].inline.append(" ")
        if tag not in VOID:
            self.open.append(tag)
            self.count[tag] = self.count.get(tag, 0) + 1
            if not self.hidden_at and (tag in UNSEEN or attributes and _hides(attributes)):
                self.hidden_at = len(self.open)
        if self.hidden_at or tag not in BLOCKS:
            return
        self.break_line()
        flow = self.flows[-1]
        flow.apart = flow.apart or tag in APART and not (self.lists and tag in ("ul", "ol", "p"))
        if tag in ("ul", "ol", "menu"):
            number = _NUMBER.match(_attributes(attributes).get("start", "")) if tag == "ol" else None
            self.lists.append((int(number[1]) if number else 1) if tag == "ol" else None)
        elif tag == "li":
            n = self.lists[-1] if self.lists else None
            flow.mark = "- " if n is None else f"{n}. "
            if n is not None:
                self.lists[-1] = n + 1
        elif tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in _CELLS and self.tables:
            if not self.tables[-1]:
                self.tables[-1].append([])
            self.flows.append(_Flow())

    def end(self, tag: str) -> None:
        if self.count.get(tag):
            while self._close() != tag:
                pass
        elif tag == "p":
            self.start("p", "")
            self._close()

    def _end_nearest(self, ends: frozenset[str], unless: frozenset[str]) -> None:
        if not any(self.count.get(t) for t in ends):
            return
        for tag in reversed(self.open):
            if tag in ends:
                self.end(tag)
                return
            if tag in unless:
                return

    def _close(self) -> str:
        tag, hidden = self.open[-1], bool(self.hidden_at)
        if not hidden and tag in BLOCKS:
            self.break_line()
        self.open.pop()
        self.count[tag] -= 1
        if hidden:
            if len(self.open) < self.hidden_at:
                self.hidden_at = 0
            return tag
        flow = self.flows[-1]
        if tag in ("ul", "ol", "menu"):
            self.lists.pop()
            flow.apart = flow.apart or not self.lists
        elif tag in _CELLS and self.tables and len(self.flows) > 1:
            self.tables[-1][-1].append(self.flows.pop().lines)
        elif tag == "table":
            for line in _table_lines(self.tables.pop()):
                flow.add(line)
            flow.apart = True
        elif tag in APART and not (self.lists and tag == "p"):
            flow.apart = True
        elif tag == "li":
            flow.mark = ""
        return tag

    def finish(self) -> str:
        while self.open:
            self._close()
        self.break_line()
        return "\n".join(self.flows[0].lines)


def visible_text(page: str | None) -> str | None:
    """The text that a reader of the page sees; null stays null."""
    if page is None:
        return None
    out, at = _Page(), 0
    while found := _TAG.search(page, at):
        out.text(page[at:found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            out.end(tag)
            continue
        out.start(tag, found[3])
        if tag in RAW:
            close = re.compile(f"</{tag}(?=[\\s/>])", re.I).search(page, at)
            until = close.start() if close else len(page)
            out.text(page[at:until])
            at = until
    out.text(page[at:])
    return out.finish()


def _visible_texts(pages: pa.Array) -> pa.Array:
    return pa.array((visible_text(p.as_py()) for p in pages), pa.string())


def add_visible_text(pages: DataFrame, column: str = "html", to: str = "text") -> DataFrame:
    """``pages`` with the visible text of ``column`` in ``to`` (replaced if present)."""
    return pages.withColumn(to, F.arrow_udf(_visible_texts, "string")(F.col(column)))


def page_texts(spark, data_dir: str) -> DataFrame:
    """The visible text of every crawled page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "html")
    return add_visible_text(pages).select("page_id", "text")
