"""Render web pages as plain text, laid out as a reader sees them.

Tags build a tree with the end tags that HTML lets authors leave out. Hidden
elements are skipped. Blocks stand on lines of their own, paragraphs are set
apart by blank lines, list items carry marks and are indented, and the cells of
a table are aligned in columns.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.words import text_chunks
from marquee.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head title script style template noscript datalist iframe object canvas svg audio video".split())
#: All that may stand in a head; any other tag or text ends a head that has no end tag.
HEAD_CONTENT = frozenset("base basefont bgsound link meta title style script noscript noframes template".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure fieldset".split())
BLOCKS = SPACED | frozenset("html body address article aside details dialog dd div dt figcaption footer form header hgroup legend li main menu nav option search section summary tr td th thead tbody tfoot caption".split())
#: An opening tag ends these open elements, looked for up to the given boundary.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
    "body": ({"head"}, set()),
}
INVISIBLE = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.IGNORECASE)
COUNT = re.compile(r"[0-9]{1,9}")
WIDEST = 40  # longer lines of a cell are written whole, but other rows aren't padded to them


class Block:
    """An open block element: the lines it has so far, and the text of the line being written."""

    def __init__(self, tag: str, pre: bool = False, span: int = 1):
        self.tag, self.pre, self.span = tag, pre, span
        self.lines: list[str] = []
        self.inline: list[str] = []
        self.items = 0
        self.rows: list[list[tuple[list[str], int]]] = []

    def end_line(self) -> None:
        text = "".join(self.inline)
        self.inline = []
        if self.pre:
            self.lines += text.strip("\n").split("\n") if text else []
        elif text := " ".join(text.split()):
            self.lines.append(text)

    def add(self, lines: list[str], spaced: bool) -> None:
        if lines:
            if spaced and self.lines and self.lines[-1]:
                self.lines.append("")
            if self.lines:
                self.lines += lines
            else:
                self.lines = lines
            if spaced:
                self.lines.append("")


def _indent(lines: list[str], mark: str) -> list[str]:
    return [(" " * len(mark) if i else mark) + line if line else "" for i, line in enumerate(lines)]


def _width(widths: dict[int, int], at: int, span: int) -> int:
    return sum(widths[i] for i in range(at, at + span)) + 2 * (span - 1)


def _columns(rows: list[list[tuple[list[str], int]]]) -> list[str]:
    """Lay out rows of cells, each with its lines and the number of columns it spans."""
    widths: dict[int, int] = defaultdict(int)
    # Cells that span columns widen the last of them if the columns' own cells leave too little room.
    for spanning in (False, True):
        for row in rows:
            at = 0
            for lines, span in row:
                if (span > 1) == spanning:
                    longest = max((len(line) for line in lines if len(line) <= WIDEST), default=0)
                    widths[at + span - 1] += max(0, longest - _width(widths, at, span))
                at += span
    laid_out = []
    for row in rows:
        for number in range(max(len(lines) for lines, _ in row) if row else 0):
            at, line = 0, []
            for lines, span in row:
                line.append((lines[number] if number < len(lines) else "").ljust(_width(widths, at, span)))
                at += span
            laid_out.append("  ".join(line).rstrip())
    return laid_out


class TextLayout(HTMLParser):
    """Feed it a page, then read ``text()``."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, Block | None]] = []  # inline elements have no block of their own
        self.named: Counter[str] = Counter()  # how many open elements have each name
        self.blocks = [Block("")]
        self.hidden = 0  # depth in the stack from which nothing shows; 0 if all shows

    def _end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self._pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_CONTENT:
            self._end_head()
        if tag in VOID:
            return self._void(tag, dict(attrs))
        if tag in ENDS:
            self._close(*ENDS[tag])
        elif tag in BLOCKS:
            self._close({"p"}, BLOCKS - {"p"})
        shown = dict(attrs)
        if not self.hidden and (tag in HIDDEN or "hidden" in shown or INVISIBLE.search(shown.get("style") or "")):
            self.hidden = len(self.open) + 1
        block = None
        if tag in BLOCKS and not self.hidden:
            self.blocks[-1].end_line()
            span = shown.get("colspan") or ""
            block = Block(tag, self.blocks[-1].pre or tag == "pre", min(max(int(span), 1), 1000) if COUNT.fullmatch(span) else 1)
            self.blocks.append(block)
        self.open.append((tag, block))
        self.named[tag] += 1

    def _void(self, tag: str, attrs: dict[str, str | None]) -> None:
        if self.hidden:
            return
        here = self.blocks[-1]
        if tag == "br":
            here.inline.append("\n") if here.pre else here.end_line()
        elif tag == "hr":
            here.end_line()
            here.add(["---"], True)
        elif tag == "img" and attrs.get("alt"):
            here.inline.append(f" {attrs['alt']} ")

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID:
            self._close({tag}, {"td", "th", "table"} - {tag} if tag not in ("tr", "table", "tbody", "thead", "tfoot", "body", "html") else set())

    def _close(self, tags: set[str], boundary: set[str]) -> None:
        """End the innermost open element named in ``tags`` and all within it, unless a boundary comes first."""
        if not any(self.named[tag] for tag in tags):
            return
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] in tags:
                while len(self.open) > depth:
                    self._pop()
                return
            if self.open[depth][0] in boundary:
                return

    def _pop(self) -> None:
        tag, block = self.open.pop()
        self.named[tag] -= 1
        if self.hidden > len(self.open):
            self.hidden = 0
        if block is None:
            return
        self.blocks.pop()
        block.end_line()
        while block.lines and not block.lines[-1]:
            block.lines.pop()
        outer = self.blocks[-1]
        if tag in ("td", "th") and any(b.tag == "table" for b in self.blocks[-3:]):
            outer.rows = outer.rows or [[]]
            outer.rows[0].append((block.lines or [""], block.span))
        elif tag in ("tr", "thead", "tbody", "tfoot"):
            outer.rows += block.rows
            outer.add(block.lines, False)
        elif tag == "li":
            outer.items += 1
            outer.add(_indent(block.lines, f"{outer.items}. " if outer.tag == "ol" else "- "), False)
        elif tag in ("dd", "blockquote"):
            outer.add(_indent(block.lines, "    "), tag in SPACED)
        else:
            outer.add(block.lines + (_columns(block.rows) if block.rows else []), tag in SPACED)

    def handle_data(self, data: str) -> None:
        if data.strip(" \t\n\f\r"):
            self._end_head()
        if not self.hidden:
            self.blocks[-1].inline.append(data)

    def text(self) -> str:
        while self.open:
            self._pop()
        page = self.blocks[0]
        page.end_line()
        lines = page.lines + (_columns(page.rows) if page.rows else [])
        return "\n".join(lines).strip("\n")


def render(html: str) -> str:
    layout = TextLayout()
    layout.feed(html)
    layout.close()
    return layout.text()


def _render(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches, "html"):
        texts = [render(html or "") for html in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """Visible text of every page: page_id, url, text.

    A null or empty page gives an empty text; broken markup gives the text that
    can be read from it. Every input row gives one output row.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(_render, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of all pages."""
    return extract_text(read_table(spark, data_dir, "pages"))
