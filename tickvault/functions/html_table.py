"""Table extraction from an HTML page (a small per-page helper).

Spark's ``xpath`` needs well-formed XML and listing pages are not (unclosed
``<br>``, bare ``&amp;``), so the standard library's tolerant HTML parser is
used on executors, one page at a time.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

_SPACE = re.compile(r"\s+")


def clean_cell(text: str) -> str:
    """Collapse every run of white space to one space and trim."""
    return _SPACE.sub(" ", text).strip()


class _Table(HTMLParser):
    """Reads one of a page's tables; ``skipped`` tables stand before it."""

    def __init__(self, skipped: int) -> None:
        super().__init__(convert_charrefs=True)
        self.skipped = skipped
        self.depth = 0
        self.started = False
        self.done = False
        self.rows: list[list[str]] = []
        self._row: list[str] | None = None
        self._cell: list[str] | None = None

    def _close_cell(self) -> None:
        if self._cell is not None and self._row is not None:
            self._row.append(clean_cell("".join(self._cell)))
        self._cell = None

    def _close_row(self) -> None:
        self._close_cell()
        if self._row is not None:
            self.rows.append(self._row)
        self._row = None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            self.depth += 1
            self.started = True
            return
        if self.depth != 1:
            if tag == "br" and self._cell is not None:
                self._cell.append(" ")
            return
        if tag == "tr":
            self._close_row()
            self._row = []
        elif tag in ("td", "th"):
            self._close_cell()
            if self._row is None:
                self._row = []
            self._cell = []
        elif tag == "br" and self._cell is not None:
            self._cell.append(" ")

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag == "table":
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if self.done or not self.started:
            return
        if tag == "table":
            self.depth -= 1
            if self.depth <= 0:
                self._close_row()
                self.done = self.skipped == 0
                if not self.done:
                    self.skipped -= 1
                    self.depth, self.started, self.rows = 0, False, []
            return
        if self.depth != 1:
            return
        if tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            self._close_row()

    def handle_data(self, data):
        if self.started and not self.done and self._cell is not None:
            self._cell.append(data)


def table_rows(html: str | None, number: int = 0) -> list[list[str]]:
    """Rows of cell texts of one ``<table>`` of the page (header row first); [] without such a table."""
    if not html:
        return []
    parser = _Table(number)
    parser.feed(html)
    parser.close()
    if not parser.done:
        parser._close_row()
    return parser.rows if parser.started and not parser.skipped else []


def table_records(html: str | None, number: int = 0) -> list[tuple[int, dict[str, str]]]:
    """(pos, {header: cell}) for every data row of one table, the first by default."""
    rows = table_rows(html, number)
    if not rows:
        return []
    header = rows[0]
    out = []
    for pos, cells in enumerate(rows[1:]):
        mapping: dict[str, str] = {}
        for name, cell in zip(header, cells):
            mapping.setdefault(name, cell)
        out.append((pos, mapping))
    return out
