"""Extract all visible text from HTML pages, with a layout similar to a text browser's."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm.corpus import text_or_empty
from closebook.llm.html_tree import (
    BLOCK_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    PREFORMATTED_TAGS,
    ROW_GROUP_TAGS,
    Element,
    parse_visible_tree,
)

_PARAGRAPH_TAGS = (
    HEADING_TAGS | LIST_TAGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_LINE_BREAK_TAGS = BLOCK_TAGS | {"option", "textarea"}
_INDENTED_TAGS = ("blockquote", "dd")
_COLUMN_GAP = 2
# Padding limits. Cells that are wider or start further right are written in full but not aligned.
_MAX_COLUMN_WIDTH = 60
_MAX_TABLE_WIDTH = 400
_MAX_COLSPAN = 100
_COLLAPSIBLE_WHITESPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
_NUMBER = re.compile(r"\s*(-?[0-9]{1,9})")


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace the `html` column with its visible `text`, preserving all rows and other columns.

    Paragraphs and headings are separated by a blank line, other blocks by a line break. List items
    are indented and bulleted or numbered, table cells are aligned in columns, and preformatted text
    keeps its whitespace. Scripts, styles, the title, comments and hidden elements are dropped.
    Inline `style` attributes are applied, but style sheets are not. Navigation and footers are kept
    because they are visible.

    Any string is accepted: null or empty input produces empty text, and malformed HTML is repaired.
    Rows are rendered independently, without a shuffle. An existing `text` column is overwritten.
    """

    def render_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [render(html.as_py()).encode() for html in html_batch], pa.string()
        )

    text = F.arrow_udf(render_batch, "string")(text_or_empty(pages["html"]))
    return pages.withColumn("text", text).drop("html")


def render(html: str) -> str:
    return "\n".join(_render_children(parse_visible_tree(html), keep_space=False))


class _LineBuffer:
    """Accumulates lines, collapsing adjacent block breaks and dropping leading and trailing ones."""

    def __init__(self, in_list: bool) -> None:
        self.lines: list[str] = []
        self._in_list = in_list
        self._line: list[str] = []
        self._blank_line_due = False

    def add_children(self, element: Element, keep_space: bool) -> None:
        white_space = element.style.get(
            "white-space", "pre" if element.tag in PREFORMATTED_TAGS else ""
        )
        keep_space = white_space.startswith("pre") if white_space else keep_space
        markers = _list_markers(element)
        for child in element.children:
            if isinstance(child, str):
                self._add_text(child, keep_space)
            elif child.tag == "br":
                self._end_line()
            elif child.tag == "li":
                self._add_box(_render_children(child, keep_space), 1, next(markers))
            elif child.tag == "table":
                self._add_box(_render_table(child), 2)
            elif child.tag in _INDENTED_TAGS or (
                child.tag in LIST_TAGS and element.tag in LIST_TAGS
            ):
                breaks = 2 if child.tag == "blockquote" else 1
                self._add_box(_render_children(child, keep_space), breaks, "  ")
            else:
                breaks = self._breaks_around(child)
                self.ask_for_breaks(breaks)
                self.add_children(child, keep_space)
                self.ask_for_breaks(breaks)

    def ask_for_breaks(self, count: int) -> None:
        if count and self._line:
            self._end_line()
        self._blank_line_due |= count > 1

    def _breaks_around(self, element: Element) -> int:
        display = element.style.get("display", "")
        if display.startswith("inline"):
            return 0
        if element.tag in _PARAGRAPH_TAGS and not (
            self._in_list and element.tag in LIST_TAGS
        ):
            return 2
        return int(
            element.tag in _LINE_BREAK_TAGS
            or display in ("block", "flex", "grid", "list-item")
        )

    def _add_text(self, text: str, keep_space: bool) -> None:
        if keep_space:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._line.append(line)
                self._end_line()
        else:
            if "  " in text or not text.isprintable():
                text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
            if not self._line or self._line[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self._line.append(text)

    def _add_box(self, lines: list[str], breaks: int, marker: str = "") -> None:
        self.ask_for_breaks(breaks)
        for line in lines:
            self._line = [marker, line]
            self._end_line()
            marker = " " * len(marker)
        self.ask_for_breaks(breaks)

    def _end_line(self) -> None:
        line = "".join(self._line).replace("\xa0", " ").replace("\xad", "").rstrip()
        if self._blank_line_due and self.lines and self.lines[-1] and line:
            self.lines.append("")
        if line or self.lines:
            self.lines.append(line)
        self._line, self._blank_line_due = [], False


def _render_children(element: Element, keep_space: bool) -> list[str]:
    buffer = _LineBuffer(in_list=element.tag == "li")
    buffer.add_children(element, keep_space)
    buffer.ask_for_breaks(1)
    while buffer.lines and not buffer.lines[-1]:
        buffer.lines.pop()
    return buffer.lines


def _list_markers(parent: Element) -> Iterator[str]:
    """Yield the bullet or number for each `li` child of `parent`."""
    items = [
        child
        for child in parent.children
        if not isinstance(child, str) and child.tag == "li"
    ]
    step = -1 if "reversed" in parent.attributes else 1
    number = _int_attribute(parent, "start", 1 if step > 0 else len(items)) - step
    for item in items:
        number = _int_attribute(item, "value", number + step)
        yield f"{number}. " if parent.tag == "ol" else "- "


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]


def _render_table(table: Element) -> list[str]:
    """Render the captions, then the header, body and footer rows with aligned columns."""
    sections = sorted(
        table.children, key=lambda child: (child.tag != "thead", child.tag == "tfoot")
    )
    captions = (section for section in sections if section.tag not in ROW_GROUP_TAGS)
    lines = [line for caption in captions for line in _render_children(caption, False)]
    rows = [
        row
        for section in sections
        if section.tag in ROW_GROUP_TAGS
        for row in _layout_rows(section)
    ]
    column_offsets = _column_starts([cell for row in rows for cell in row])
    for row in rows:
        height = max((len(cell.lines) for cell in row), default=0)
        fragments = [[] for _ in range(height)]
        widths = [0] * height
        for cell in row:
            for line_index, text in enumerate(cell.lines):
                min_padding = _COLUMN_GAP if widths[line_index] else 0
                padding = max(
                    column_offsets[cell.column] - widths[line_index], min_padding
                )
                fragments[line_index] += [" " * padding, text]
                widths[line_index] += padding + _display_width(text)
        lines += map("".join, fragments)
    return lines


def _layout_rows(group: Element) -> Iterator[list[_Cell]]:
    """Yield each row's non-empty cells, skipping columns occupied by an earlier row's rowspan."""
    rowspan_ends: dict[int, int] = {}
    for row_index, row in enumerate(group.children):
        cells, column = [], 0
        for cell in row.children:
            while rowspan_ends.get(column, 0) > row_index and column < _MAX_TABLE_WIDTH:
                column += 1
            colspan = min(max(_int_attribute(cell, "colspan", 1), 1), _MAX_COLSPAN)
            if (
                rowspan := _int_attribute(cell, "rowspan", 1) or len(group.children)
            ) > 1:
                rowspan_ends.update(
                    dict.fromkeys(range(column, column + colspan), row_index + rowspan)
                )
            cells.append(_Cell(column, colspan, _render_children(cell, False)))
            column += colspan
        yield [cell for cell in cells if cell.lines]


def _column_starts(cells: list[_Cell]) -> dict[int, int]:
    cells_by_end_column: dict[int, list[_Cell]] = {cell.column: [] for cell in cells}
    for cell in cells:
        cells_by_end_column.setdefault(cell.column + cell.span, []).append(cell)
    offsets, offset = {}, 0
    for column in sorted(cells_by_end_column):
        for cell in cells_by_end_column[column]:
            width = min(max(map(_display_width, cell.lines)), _MAX_COLUMN_WIDTH)
            offset = max(offset, offsets[cell.column] + width + _COLUMN_GAP)
        offsets[column] = min(offset, _MAX_TABLE_WIDTH)
    return offsets


def _display_width(text: str) -> int:
    """Return the terminal width, counting wide characters as two and combining marks as zero."""
    if text.isascii():
        return len(text)
    base_chars = (char for char in text if not unicodedata.combining(char))
    return sum(
        2 if unicodedata.east_asian_width(char) in "WF" else 1 for char in base_chars
    )


def _int_attribute(element: Element, name: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(name, ""))
    return int(match[1]) if match else default
