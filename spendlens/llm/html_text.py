"""Extract the visible text from HTML pages, preserving layout.

Paragraphs and headings are separated by blank lines, and other blocks by line breaks. List items
get markers and hanging indents, table cells are padded into columns, and preformatted text keeps
its whitespace. Boilerplate such as menus and footers is not removed.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import accumulate
from unicodedata import combining, east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from spendlens.llm.html_style import Styles
from spendlens.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Document,
    Element,
)

# Elements hidden by a browser's default style sheet when scripting is enabled.
HIDDEN_TAGS = frozenset(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style
    template title video""".split()
)
# Blocks with vertical margins, and elements that preserve whitespace.
BLANK_LINE_TAGS = HEADING_TAGS | {
    "blockquote",
    "dl",
    "figure",
    "hr",
    "listing",
    "p",
    "pre",
    "table",
    "xmp",
}
PREFORMATTED_TAGS = frozenset({"listing", "pre", "textarea", "xmp"})
LINE_BREAK_TAGS = BLOCK_TAGS | CELL_TAGS | {"caption", "option"}
# The ``white-space`` values that preserve all whitespace, and all supported values.
PRESERVE_SPACE_MODES = frozenset({"pre", "pre-wrap", "break-spaces"})
WHITE_SPACE_MODES = PRESERVE_SPACE_MODES | {"pre-line", "normal", "nowrap"}
# Roman numerals with their values, largest first.
ROMAN_NUMERALS = dict(
    m=1000, cm=900, d=500, cd=400, c=100, xc=90, l=50, xl=40, x=10, ix=9, v=5, iv=4, i=1
)

COLUMN_SEPARATOR = " | "
# Cap padding so it cannot grow quadratically with page size. Text is never truncated.
MAX_INDENT = 64
MAX_COLUMN_WIDTH = 80
MAX_SPAN = 64
MAX_PADDING = 512
# Tables nested deeper than this are not aligned: each cell is rendered on its own lines.
MAX_NESTED_TABLES = 8

_WHITESPACE = re.compile(r"[\t\n\f][ \t\n\f]*| [ \t\n\f]+")


def extract_text(pages_df: DataFrame) -> DataFrame:
    """Replace the ``html`` column with its visible ``text``, overwriting any existing ``text``.

    Null or empty HTML yields an empty string. Malformed markup is repaired, never rejected, and
    pages of any length or depth are rendered in full. Does not trigger a shuffle.
    """

    def render_batch(pages: pa.Array) -> pa.Array:
        return pa.array((render(page.as_py() or "") for page in pages), pa.string())

    text = arrow_udf(render_batch, "string")(make_valid_utf8("html"))
    return pages_df.withColumn("text", text).drop("html")


def render(html: str) -> str:
    """Return a page's visible text. The body is always shown, as pages hide it only during load."""
    document, buffer = Document(html), _TextBuffer()
    layout = _Layout(Styles(document))
    # Each generator yields its children's generators, avoiding recursion on deeply nested pages.
    stack = [layout.nodes(document.root.children, _Context(buffer))]
    while stack:
        child_iter = next(stack[-1], None)
        if child_iter:
            stack.append(child_iter)
        else:
            stack.pop()
    return "\n".join(buffer.lines())


class _TextBuffer:
    """Output line buffer. Line breaks, spaces and list markers are deferred until text follows."""

    def __init__(self):
        self._lines: list[list[str]] = []
        self._breaks, self._space = 0, False
        self.indent, self.marker = 0, ""

    def separate(self, num_breaks: int) -> None:
        self._breaks = max(self._breaks, num_breaks)

    def break_line(self) -> None:
        self._breaks += 1

    def flow(self, text: str) -> None:
        text = _WHITESPACE.sub(" ", text)
        self._space |= text.startswith(" ")
        self.put(text.strip(" "))
        self._space |= text.endswith(" ")

    def write(self, text: str, white_space: str) -> None:
        if white_space in PRESERVE_SPACE_MODES:
            self.verbatim(text.split("\n"))
        elif white_space == "pre-line":
            for line_idx, line in enumerate(text.split("\n")):
                self._breaks += line_idx > 0
                self.flow(line)
        else:
            self.flow(text)

    def verbatim(self, lines: list[str]) -> None:
        for line_idx, line in enumerate(lines):
            self._breaks += line_idx > 0
            self.put(line)

    def put(self, text: str) -> None:
        if not text:
            return
        if self._breaks or not self._lines:
            self._lines += [[] for _ in range(self._breaks - 1 if self._lines else 0)]
            self._lines.append([self.marker.rjust(min(self.indent, MAX_INDENT))])
        elif self._space:
            self._lines[-1].append(" ")
        self._lines[-1].append(text)
        self._breaks, self._space, self.marker = 0, False, ""

    def lines(self) -> list[str]:
        return ["".join(line).replace("\xa0", " ").rstrip(" ") for line in self._lines]


@dataclass
class _ListCounter:
    """Counter for an ordered list. ``kind`` is its ``type`` attribute: 1, a, A, i or I."""

    upcoming: int
    step: int
    kind: str


@dataclass
class _Context:
    """Rendering state inherited from the parent. ``numbers`` is the ordered list counter."""

    canvas: _TextBuffer
    visible: bool = True
    white_space: str = "normal"
    numbers: _ListCounter | None = None
    tables: int = 0


@dataclass
class _Cell:
    column: int
    span: int
    lines: list[str]


@dataclass
class _Layout:
    styles: Styles

    def element(self, element: Element, context: _Context) -> Iterator[Iterator]:
        tag = element.tag
        buffer = context.canvas
        style = self._style(element)
        if style.get("display") == "none":
            return
        child_context = _Context(
            buffer,
            _is_visible(style, context.visible),
            _resolve_white_space(tag, style, context.white_space),
            _create_list_counter(element) if tag in LIST_TAGS else context.numbers,
            context.tables + (tag == "table"),
        )
        num_breaks = _count_line_breaks(
            tag, style.get("display", ""), is_nested=buffer.indent > 0
        )
        marker = _format_list_marker(element, context) if tag == "li" else ""
        indent = 2 if tag in ("blockquote", "dd") else len(marker)
        buffer.separate(num_breaks)
        buffer.indent, buffer.marker = buffer.indent + indent, buffer.marker + marker
        if tag == "br":
            buffer.break_line()
        elif tag == "table" and context.tables < MAX_NESTED_TABLES:
            yield from self._table(element, child_context)
        else:
            yield from self.nodes(_get_visible_children(element), child_context)
        buffer.indent, buffer.marker = (
            buffer.indent - indent,
            buffer.marker.removesuffix(marker),
        )
        buffer.separate(num_breaks)

    def nodes(
        self, nodes: list[Element | str], context: _Context
    ) -> Iterator[Iterator]:
        for node in nodes:
            if isinstance(node, Element):
                yield self.element(node, context)
            elif context.visible:
                context.canvas.write(node, context.white_space)
            else:
                context.canvas.flow(" ")

    def _table(self, table: Element, context: _Context) -> Iterator[Iterator]:
        """Render a table. Captions and other content outside cells come first, as in a browser."""
        grid: list[list[_Cell]] = []
        non_cell_nodes: list[Element | str] = []

        def iter_table_parts(
            parent: Element, tags: frozenset, visible: bool
        ) -> Iterator[tuple[Element, bool]]:
            for child in parent.children:
                if isinstance(child, str) or child.tag not in tags:
                    non_cell_nodes.append(child)
                elif (style := self._style(child)).get("display") != "none":
                    yield child, _is_visible(style, visible)

        row_groups = iter_table_parts(table, ROW_GROUP_TAGS, context.visible)
        for group, group_visible in sorted(
            row_groups, key=lambda g: ("thead", "tbody", "tfoot").index(g[0].tag)
        ):
            rowspan_ends: dict[int, int] = {}
            for row, row_visible in iter_table_parts(
                group, frozenset({"tr"}), group_visible
            ):
                grid.append([])
                column = 0
                for cell, _ in iter_table_parts(row, CELL_TAGS, row_visible):
                    while rowspan_ends.get(column, 0) > len(grid):
                        column += 1
                    cell_context = replace(
                        context, canvas=_TextBuffer(), visible=row_visible, numbers=None
                    )
                    yield self.element(cell, cell_context)
                    colspan, rowspan = (
                        _get_cell_span(cell, name) for name in ("colspan", "rowspan")
                    )
                    grid[-1].append(_Cell(column, colspan, cell_context.canvas.lines()))
                    rowspan_ends |= dict.fromkeys(
                        range(column, column + colspan), len(grid) + rowspan
                    )
                    column += colspan
        yield from self.nodes(non_cell_nodes, context)
        context.canvas.separate(1)
        context.canvas.verbatim(_format_table(grid))

    def _style(self, element: Element) -> dict[str, str]:
        """Resolve an element's CSS properties from browser defaults, then the page's styles."""
        tag, attributes = element.tag, element.attributes
        if tag in HIDDEN_TAGS:
            return {"display": "none"}
        if "hidden" in attributes or tag == "dialog" and "open" not in attributes:
            return {"display": "none"} | self.styles.of(element)
        return self.styles.of(element)


def _is_visible(style: dict[str, str], inherited: bool) -> bool:
    visibility_map = {"visible": True, "hidden": False, "collapse": False}
    return visibility_map.get(style.get("visibility"), inherited)


def _resolve_white_space(tag: str, style: dict[str, str], inherited: str) -> str:
    if style.get("white-space") in WHITE_SPACE_MODES:
        return style["white-space"]
    return "pre" if tag in PREFORMATTED_TAGS else inherited


def _count_line_breaks(tag: str, display: str, is_nested: bool) -> int:
    if display.startswith("inline") and tag != "li":
        return 0
    if tag in BLANK_LINE_TAGS or tag in LIST_TAGS and not is_nested:
        return 2
    return int(tag in LINE_BREAK_TAGS or display in ("block", "flex", "grid"))


def _get_visible_children(element: Element) -> list[Element | str]:
    tag = element.tag
    attributes = element.attributes
    children = element.children
    if tag == "details" and "open" not in attributes:
        elements = [node for node in children if isinstance(node, Element)]
        return [node for node in elements if node.tag == "summary"][:1]
    if tag == "input" and attributes.get("type", "text").lower() in (
        "text",
        "button",
        "submit",
    ):
        return [attributes.get("value", "")]
    if tag in PREFORMATTED_TAGS and children and isinstance(children[0], str):
        return [children[0].removeprefix("\n"), *children[1:]]
    return children


def _create_list_counter(element: Element) -> _ListCounter | None:
    if element.tag != "ol":
        return None
    list_type = element.attributes.get("type", "1")
    if "reversed" not in element.attributes:
        return _ListCounter(_get_int_attribute(element, "start", 1), 1, list_type)
    num_items = sum(
        isinstance(child, Element) and child.tag == "li" for child in element.children
    )
    return _ListCounter(_get_int_attribute(element, "start", num_items), -1, list_type)


def _format_list_marker(item: Element, context: _Context) -> str:
    if (counter := context.numbers) is None:
        return "- "
    number = _get_int_attribute(item, "value", counter.upcoming)
    counter.upcoming = number + counter.step
    return f"{_format_numeral(number, item.attributes.get('type', counter.kind))}. "


def _format_numeral(number: int, list_type: str) -> str:
    """Format a number as letters or Roman numerals per ``list_type``, falling back to decimal."""
    numeral, remaining = "", number
    if list_type in ("a", "A"):
        while remaining > 0:
            remaining, letter_idx = divmod(remaining - 1, 26)
            numeral = string.ascii_lowercase[letter_idx] + numeral
    elif list_type in ("i", "I") and 0 < number < 4000:
        for symbol, value in ROMAN_NUMERALS.items():
            count, remaining = divmod(remaining, value)
            numeral += symbol * count
    return (numeral.upper() if list_type.isupper() else numeral) or str(number)


def _get_cell_span(cell: Element, name: str) -> int:
    return min(max(_get_int_attribute(cell, name, 1), 1), MAX_SPAN)


def _get_int_attribute(element: Element, name: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(name, ""))
    return int(match[1]) if match else default


def _format_table(grid: list[list[_Cell]]) -> list[str]:
    """Format a table as lines. Columns fit their cells; a spanning cell widens its last column."""
    cells = sorted((cell for row in grid for cell in row), key=lambda cell: cell.span)
    col_widths = [len(COLUMN_SEPARATOR)] * max(
        (cell.column + cell.span for cell in cells), default=0
    )
    for cell in cells:
        required_width = min(
            max(map(_display_width, cell.lines), default=0), MAX_COLUMN_WIDTH
        ) + len(COLUMN_SEPARATOR)
        end = cell.column + cell.span
        col_widths[end - 1] += max(
            required_width - sum(col_widths[cell.column : end]), 0
        )
    col_offsets = [0, *accumulate(col_widths)]
    lines = []
    for row in grid:
        height = max((len(cell.lines) for cell in row), default=0)
        line_parts = [[] for _ in range(height)]
        line_widths = [0] * height
        for cell in row if height else ():
            for line_idx, text in enumerate(cell.lines or [""]):
                if cell.column:
                    padding = min(
                        col_offsets[cell.column] - line_widths[line_idx], MAX_PADDING
                    )
                    text = COLUMN_SEPARATOR.rjust(padding) + text
                line_parts[line_idx].append(text)
                line_widths[line_idx] += _display_width(text)
        lines += map("".join, line_parts)
    return lines


def _display_width(text: str) -> int:
    """Return the width of ``text`` in monospace columns."""
    if text.isascii():
        return len(text)
    return sum(
        2 if east_asian_width(c) in "WF" else 1 for c in text if not combining(c)
    )
