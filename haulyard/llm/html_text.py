"""Visible text extraction from HTML, with a layout similar to a text-mode browser's."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from haulyard.llm.corpus import Corpus
from haulyard.llm.html_tree import (
    BLOCKS,
    CELLS,
    LISTS,
    PARAGRAPHS,
    PREFORMATTED,
    ROW_GROUPS,
    Element,
    parse,
)

_COLLAPSIBLE_WHITESPACE = re.compile(r"[ \t\n\f]{2,}|[\t\n\f]")
_COLUMN_GAP = 2
# Cells are not padded past this offset, so one huge cell cannot inflate the whole table.
_MAX_COLUMN_START = 240
_MAX_COLUMN_SPAN = 1_000
# CSS `display` values that start a new line, and inline controls that are surrounded by spaces.
_BLOCK_DISPLAYS = (
    "block",
    "flex",
    "flow-root",
    "grid",
    "list-item",
    "table",
    "table-row",
)
_CONTROLS = ("button", "input")

# A cell's start column, stop column (exclusive) and lines of text.
_PlacedCell = tuple[int, int, list[str]]


def extract_text(pages: DataFrame) -> DataFrame:
    """Add a `text` column with the visible text of the `html` column.

    Paragraphs, headings, lists and tables are separated by a blank line, and other blocks start a
    new line. List items get a bullet or number and a hanging indent, table cells are aligned in
    columns, and preformatted text keeps its whitespace. Scripts, styles, comments, the title,
    collapsed `details` content, and anything hidden by the `hidden` attribute or an inline style
    are dropped; stylesheets are not applied. Navigation and footers are visible, so they are kept.

    Malformed markup is repaired and never raises an error. A null page returns null, a page with
    no visible text returns an empty string, and duplicate rows are each rendered. Each page is
    rendered as a whole, and no shuffle is needed.

    Texts are never truncated, and empty input returns no rows. Input columns are preserved,
    whatever their names, unless they collide with an output column.
    """

    def render_batch(batch: pa.Array) -> pa.Array:
        texts = [render_page(page.as_py()) if page.is_valid else None for page in batch]
        return pa.array(texts, pa.string())

    corpus = Corpus(pages)
    text = arrow_udf(render_batch, "string")(make_valid_utf8(corpus["html"]))
    return corpus.result(corpus.rows, text=text)


def render_page(page: str) -> str:
    """Return the visible text of an HTML page."""
    return "\n".join(_TextFlow().lines_of([parse(page)]))


def _display_width(line: str) -> int:
    if line.isascii():
        return len(line)
    base_chars = (c for c in line if not unicodedata.combining(c))
    return sum(2 if unicodedata.east_asian_width(c) in "WF" else 1 for c in base_chars)


class _TextFlow:
    """Renders the lines of one layout box, such as a page, list item, blockquote or table cell."""

    def __init__(
        self,
        is_visible: bool = True,
        preserve_whitespace: bool = False,
        in_list: bool = False,
    ):
        self._is_visible = is_visible
        self._keeps_space = preserve_whitespace
        self._in_list = in_list
        self._number, self._step = 0, 0
        self._pieces: list[str] = []
        self._breaks = 0
        self._needs_space = False

    def lines_of(self, nodes: Iterable[Element | str]) -> list[str]:
        self._add_all(nodes)
        text = "".join(self._pieces).lstrip("\n").rstrip()
        return [line.rstrip() for line in text.split("\n")] if text else []

    def _inner(
        self, nodes: Iterable[Element | str], in_list: bool = False
    ) -> list[str]:
        return _TextFlow(self._is_visible, self._keeps_space, in_list).lines_of(nodes)

    def _write(self, text: str) -> None:
        if text:
            if self._pieces:
                self._pieces.append("\n" * self._breaks or " " * self._needs_space)
            self._pieces.append(text)
            self._breaks, self._needs_space = 0, False

    def _add_all(self, nodes: Iterable[Element | str]) -> None:
        for node in nodes:
            if isinstance(node, Element):
                self._add_element(node)
            elif not self._is_visible:
                self._needs_space |= node != ""
            elif self._keeps_space:
                self._write(node)
            else:
                text = _COLLAPSIBLE_WHITESPACE.sub(" ", node)
                self._needs_space |= text.startswith(" ")
                self._write(text.strip(" ").replace("\xa0", " "))
                self._needs_space |= text.endswith(" ")

    def _add_element(self, element: Element) -> None:
        tag = element.tag
        style = element.style
        children = element.displayed_children()
        saved_state = self._is_visible, self._keeps_space
        if style.get("visibility") in ("collapse", "hidden", "visible"):
            self._is_visible = style["visibility"] == "visible"
        self._keeps_space |= tag in PREFORMATTED or style.get(
            "white-space", ""
        ).startswith("pre")
        margin = self._margin(element)
        self._breaks = max(self._breaks, margin)
        if tag == "br":
            self._breaks = min(self._breaks + 1, 2)
        elif tag == "table":
            self._add_table(element)
        elif tag in LISTS:
            self._add_list(element, children)
        elif tag == "li":
            self._add_box(self._inner(children, in_list=True), self._marker(element))
        elif tag == "blockquote" or tag in PREFORMATTED:
            self._add_box(self._inner(children), "  " if tag == "blockquote" else "")
        elif tag in _CONTROLS or style.get("display") == "table-cell":
            self._needs_space = True
            self._add_all(children)
            self._needs_space = True
        else:
            self._add_all(children)
        self._breaks = max(self._breaks, margin)
        self._is_visible, self._keeps_space = saved_state

    def _margin(self, element: Element) -> int:
        """Return the number of line breaks required before and after an element."""
        display = element.style.get("display", "")
        if display.startswith(("inline", "table-cell")):
            return 0
        if element.tag in PARAGRAPHS and not (self._in_list and element.tag in LISTS):
            return 2
        return int(element.tag in BLOCKS or display in _BLOCK_DISPLAYS)

    def _add_box(self, lines: list[str], marker: str) -> None:
        if lines:
            indented = (line and " " * len(marker) + line for line in lines[1:])
            self._write("\n".join([marker + lines[0], *indented]))

    def _add_list(self, element: Element, items: list[Element | str]) -> None:
        saved_numbering = self._number, self._step
        is_reversed = "reversed" in element.attributes
        n_items = sum(isinstance(item, Element) and item.tag == "li" for item in items)
        self._number = element.number("start", n_items if is_reversed else 1)
        self._step = (-1 if is_reversed else 1) if element.tag == "ol" else 0
        self._add_all(items)
        self._number, self._step = saved_numbering

    def _marker(self, item: Element) -> str:
        if not self._step:
            return "* "
        number = item.number("value", self._number)
        self._number = number + self._step
        return f"{number}. "

    def _add_table(self, table: Element) -> None:
        """Render the caption and any content outside cells, then the header, bodies and footer."""
        row_groups, non_cell_nodes = [("tbody", [])], []

        def collect_rows(parent: Element, row: list | None) -> None:
            for child in parent.displayed_children():
                tag = child.tag if isinstance(child, Element) else None
                if tag and "visibility" in parent.style:
                    child.style.setdefault("visibility", parent.style["visibility"])
                if tag == "tr":
                    _, rows = row_groups[-1]
                    rows.append([])
                    collect_rows(child, rows[-1])
                elif tag in ROW_GROUPS:
                    row_groups.append((tag, []))
                    collect_rows(child, None)
                    row_groups.append(("tbody", []))
                elif tag in CELLS and row is not None:
                    row.append((child, self._inner([child])))
                else:
                    non_cell_nodes.append(child)

        collect_rows(table, None)
        row_groups.sort(key=lambda group: ("thead", "tbody", "tfoot").index(group[0]))
        placed_rows = [row for _, rows in row_groups for row in _place_cells(rows)]
        self._add_box([*self._inner(non_cell_nodes), *_render_grid(placed_rows)], "")


def _place_cells(
    rows: list[list[tuple[Element, list[str]]]],
) -> list[list[_PlacedCell]]:
    """Assign column ranges to a row group's cells, skipping columns occupied by a `rowspan`."""
    placed_rows, span_ends = [], {}
    for row_index, row in enumerate(rows):
        placed_rows.append([])
        column = 0
        for cell, lines in row:
            while span_ends.get(column, (0, 0))[0] > row_index:
                column = span_ends[column][1]
            stop = column + min(max(cell.number("colspan", 1), 1), _MAX_COLUMN_SPAN)
            span_ends[column] = (
                row_index + (cell.number("rowspan", 1) or len(rows)),
                stop,
            )
            if lines:
                placed_rows[-1].append((column, stop, lines))
            column = stop
    return placed_rows


def _render_grid(placed_rows: list[list[_PlacedCell]]) -> list[str]:
    """Compute column offsets and render each row as aligned lines of text."""
    cells = [cell for row in placed_rows for cell in row]
    widths_by_stop = {
        edge: [] for edge in sorted({edge for cell in cells for edge in cell[:2]})
    }
    for column, stop, lines in cells:
        widths_by_stop[stop].append(
            (column, max(map(_display_width, lines)) + _COLUMN_GAP)
        )
    column_offsets, offset = {}, 0
    for edge, widths in widths_by_stop.items():
        column_offsets[edge] = offset = max(
            [offset, *(column_offsets[left] + width for left, width in widths)]
        )

    grid = []
    for row in placed_rows:
        for cell_lines in zip_longest(*(lines for _, _, lines in row)):
            line, width = [], 0
            for (column, _, _), cell_line in zip(row, cell_lines):
                if cell_line:
                    padding = min(column_offsets[column], _MAX_COLUMN_START) - width
                    line.append(
                        " " * max(padding, _COLUMN_GAP if line else 0) + cell_line
                    )
                    width += _display_width(line[-1])
            grid.append("".join(line))
    return grid
