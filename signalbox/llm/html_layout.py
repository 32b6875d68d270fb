"""Render a tree of visible HTML content as plain text, much as a text-mode browser would."""

import re
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

from signalbox.llm.html_markers import LIST_STYLES, LIST_TYPES, format_marker
from signalbox.llm.html_tree import BLOCKS, CELLS, HEADINGS, LISTS, ROW_GROUPS, Element

# Cap padding so that pathological pages cannot inflate the output. Text is never truncated.
MAX_COLUMN_WIDTH = 80
MAX_TABLE_WIDTH = 400
MAX_SPAN = 64

_BLANK_LINE_TAGS = HEADINGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
_OWN_LINE_TAGS = BLOCKS | {"optgroup", "option", "textarea"}
_BLOCK_DISPLAYS = {
    "block",
    "flex",
    "flow-root",
    "grid",
    "list-item",
    "table",
    "table-row",
}
_INLINE_DISPLAYS = {
    "inline",
    "inline-block",
    "inline-flex",
    "inline-grid",
    "table-cell",
}
_INDENTED_TAGS = {"blockquote", "dd"}
_COLUMN_GAP = 2
_NO_BREAK_SPACE = "\xa0"
_SPACES = re.compile("  +")
_NUMBER = re.compile(r"\s*(-?[0-9]{1,9})")


class _LineBuffer:
    """Tracks completed lines, the current line's text, and whether a blank line is pending."""

    def __init__(self, in_list: bool = False):
        self.lines = []
        self.parts = []
        self.gap_due = False
        self.in_list = in_list

    def end_line(self, even_if_empty: bool = False) -> None:
        if self.parts or even_if_empty:
            line = (
                collapse_whitespace("".join(self.parts))
                .replace(_NO_BREAK_SPACE, " ")
                .rstrip(" ")
            )
            self.parts = []
            if line or (even_if_empty and self.lines):
                self.add([line])

    def end_block(self, needs_gap: bool) -> None:
        self.end_line()
        self.gap_due |= needs_gap

    def add(self, lines: list[str]) -> None:
        if lines:
            if self.gap_due and self.lines and self.lines[-1] and lines[0]:
                self.lines.append("")
            self.lines += lines
            self.gap_due = False

    def add_preformatted(self, text: str) -> None:
        for line_no, line in enumerate(
            text.expandtabs().replace(" ", _NO_BREAK_SPACE).split("\n")
        ):
            if line_no:
                self.end_line(even_if_empty=True)
            self.parts.append(line)

    def finish(self) -> list[str]:
        self.end_line()
        while self.lines and not self.lines[-1]:
            self.lines.pop()
        return self.lines


@dataclass
class _Numbering:
    """Counter state of the enclosing list: marker style, next item number and increment."""

    style: str = "disc"
    number: int = 1
    step: int = 1


class _Cell(NamedTuple):
    column: int
    end_column: int
    lines: list[str]


def render(root: Element) -> str:
    """Render a tree from ``html_tree.parse`` as plain text."""
    return "\n".join(_render_lines(root))


def collapse_whitespace(text: str) -> str:
    """Collapse each run of HTML whitespace to a single space and trim both ends."""
    for char in "\n\t\r\f":
        text = text.replace(char, " ")
    return (_SPACES.sub(" ", text) if "  " in text else text).strip(" ")


def _render_lines(element: Element, in_list: bool = False) -> list[str]:
    buffer = _LineBuffer(in_list)
    _lay_out_children(element, buffer, _Numbering())
    return buffer.finish()


def _lay_out_children(
    parent: Element, buffer: _LineBuffer, numbering: _Numbering
) -> None:
    for child in parent.children:
        if isinstance(child, str) and parent.preformatted:
            buffer.add_preformatted(child)
        elif isinstance(child, str):
            buffer.parts.append(child)
        elif child.tag == "br":
            buffer.end_line(even_if_empty=True)
        elif _is_block(child):
            _lay_out_block(child, buffer, numbering)
        elif child.tag in _OWN_LINE_TAGS:
            # Pad blocks styled as inline with spaces, since margins separate them in a browser.
            buffer.parts.append(" ")
            _lay_out_children(child, buffer, _get_child_numbering(child, numbering))
            buffer.parts.append(" ")
        else:
            _lay_out_children(child, buffer, numbering)


def _is_block(element: Element) -> bool:
    display = element.style.get("display")
    if element.tag in _OWN_LINE_TAGS:
        return element.tag == "table" or display not in _INLINE_DISPLAYS
    return display in _BLOCK_DISPLAYS


def _lay_out_block(block: Element, buffer: _LineBuffer, numbering: _Numbering) -> None:
    needs_gap = block.tag in _BLANK_LINE_TAGS or (
        block.tag in LISTS and not buffer.in_list
    )
    buffer.end_block(needs_gap)
    if block.tag == "table":
        buffer.add(_render_table(block))
    elif block.tag == "li":
        buffer.add(
            _prefix_with_marker(
                _next_list_marker(block, numbering), _render_lines(block, in_list=True)
            )
        )
    elif block.tag in _INDENTED_TAGS:
        buffer.add(_prefix_with_marker("  ", _render_lines(block, buffer.in_list)))
    else:
        _lay_out_children(block, buffer, _get_child_numbering(block, numbering))
    buffer.end_block(needs_gap)


def _get_child_numbering(element: Element, parent_numbering: _Numbering) -> _Numbering:
    if element.tag not in LISTS:
        return parent_numbering
    style = _list_style(element, "decimal" if element.tag == "ol" else "disc")
    if "reversed" in element.attributes:
        return _Numbering(
            style,
            _get_int_attribute(element, "start", len(_find_children(element, {"li"}))),
            -1,
        )
    return _Numbering(style, _get_int_attribute(element, "start", 1))


def _list_style(element: Element, default: str) -> str:
    css_values = element.style.get("list-style-type", "").split()
    fallback_style = LIST_TYPES.get(element.attributes.get("type"), default)
    return next((value for value in css_values if value in LIST_STYLES), fallback_style)


def _next_list_marker(item: Element, numbering: _Numbering) -> str:
    number = _get_int_attribute(item, "value", numbering.number)
    numbering.number = number + numbering.step
    return format_marker(_list_style(item, numbering.style), number)


def _prefix_with_marker(marker: str, lines: list[str]) -> list[str]:
    """Prefix the first line with the marker and indent the remaining lines to match."""
    indent = " " * len(marker)
    return [
        line and (indent if line_no else marker) + line
        for line_no, line in enumerate(lines)
    ]


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _find_children(parent: Element, tags) -> list[Element]:
    return [
        child
        for child in parent.children
        if not isinstance(child, str) and child.tag in tags
    ]


def _render_table(table: Element) -> list[str]:
    """Render the caption and any other non-cell content, then the rows with aligned columns."""
    non_cell = Element("div", {})

    def extract(parent: Element, tags) -> list[Element]:
        non_cell.children += [
            c for c in parent.children if isinstance(c, str) or c.tag not in tags
        ]
        return _find_children(parent, tags)

    rows = [
        extract(row, CELLS)
        for group in extract(table, ROW_GROUPS)
        for row in extract(group, {"tr"})
    ]
    grid = _build_cell_grid(rows)
    offsets = _compute_column_offsets(grid)
    return _render_lines(non_cell) + [
        line for cells in grid for line in _render_row(cells, offsets)
    ]


def _render_row(cells: list[_Cell], offsets: list[int]) -> list[str]:
    """Render a row's cells side by side. Indentation from nested tables counts as padding."""
    height = max((len(cell.lines) for cell in cells), default=0)
    line_parts = [[] for _ in range(height)]
    widths = [0] * height
    for cell in cells:
        for line_no, text in enumerate(cell.lines):
            indent = len(text) - len(text.lstrip(" "))
            start = min(offsets[cell.column], MAX_TABLE_WIDTH - indent)
            padding = max(
                start - widths[line_no], _COLUMN_GAP if widths[line_no] else 0
            )
            line_parts[line_no].append(" " * padding + text)
            widths[line_no] += padding + len(text)
    return ["".join(parts).rstrip(" ") for parts in line_parts]


def _build_cell_grid(rows: list[list[Element]]) -> list[list[_Cell]]:
    """Assign each cell a column range, skipping columns occupied by an earlier ``rowspan``."""
    grid, rowspan_ends = [], {}
    for row_no, row in enumerate(rows):
        grid.append([])
        column = 0
        for cell in row:
            while column < MAX_TABLE_WIDTH and rowspan_ends.get(column, 0) > row_no:
                column += 1
            end = min(
                column + min(max(_get_int_attribute(cell, "colspan", 1), 1), MAX_SPAN),
                MAX_TABLE_WIDTH,
            )
            rowspan_ends.update(
                dict.fromkeys(
                    range(column, end), row_no + _get_int_attribute(cell, "rowspan", 1)
                )
            )
            grid[-1].append(_Cell(column, end, _render_lines(cell)))
            column = end
    return grid


def _compute_column_offsets(grid: list[list[_Cell]]) -> list[int]:
    """Return each column's start offset, leaving room for every cell that ends before it."""
    spans_by_end = defaultdict(list)
    for cells in grid:
        for cell in cells:
            if cell.lines and cell.column < cell.end_column:
                width = min(max(map(len, cell.lines)), MAX_COLUMN_WIDTH) + _COLUMN_GAP
                spans_by_end[cell.end_column].append((cell.column, width))
    offsets = [0]
    for column in range(
        1, max((cells[-1].column for cells in grid if cells), default=0) + 1
    ):
        required = max(
            (offsets[start] + width for start, width in spans_by_end[column]), default=0
        )
        offsets.append(min(max(offsets[-1], required), MAX_TABLE_WIDTH))
    return offsets
