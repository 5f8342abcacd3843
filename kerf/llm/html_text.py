"""Extract visible text from HTML pages, laid out as in a text browser."""

import re
import unicodedata
from collections import defaultdict
from itertools import chain, repeat
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerf.llm.frames import unwrap_row, wrap_row
from kerf.llm.html_tree import (
    BLOCK_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    parse,
)

# Tags that a browser's default stylesheet hides, separates with blank lines, or treats as preformatted.
HIDDEN_TAGS = {
    "audio",
    "canvas",
    "datalist",
    "defs",
    "desc",
    "iframe",
    "metadata",
    "noembed",
    "noframes",
    "noscript",
    "rp",
    "script",
    "style",
    "template",
    "title",
    "video",
}
SPACED_BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | {"blockquote", "dl", "figure", "hr", "listing", "p", "pre", "table", "xmp"}
)
PREFORMATTED_TAGS = {"listing", "pre", "textarea", "xmp"}
BLOCK_DISPLAYS = {
    "block",
    "flex",
    "flow-root",
    "grid",
    "list-item",
    "table",
    "table-row",
}

WHITESPACE_PATTERN = re.compile(r"[ \t\n\f]{2,}|[\t\n\f]")
INDENTS = {"blockquote": "  ", "dd": "    "}
BULLET, GUTTER = "* ", 2
# Wider cells are rendered in full, but their column is not padded to match.
MAX_ALIGNED_WIDTH = 120
MAX_SPAN = 1000


def extract_text(pages: DataFrame) -> DataFrame:
    """Add a `text` column with the visible text of `html`, preserving layout. Requires no shuffle.

    Block elements get their own lines and paragraphs are separated by a blank line. List items get
    bullets or numbers with a hanging indent, and table cells are padded into columns. Scripts,
    styles, comments, closed dialogs and details, and content hidden by the `hidden` attribute or an
    inline style are omitted. Stylesheets are not applied.

    Null HTML yields null, and a page with no visible content yields an empty string. Each row is
    rendered independently and in full, including malformed pages of any length or nesting depth.
    An existing `text` column is replaced.
    """

    @F.arrow_udf("string")
    def render_html(html: pa.Array) -> pa.Array:
        texts = (render(page.as_py()) if page.is_valid else None for page in html)
        return pa.array(texts, pa.string(), size=len(html))

    return unwrap_row(wrap_row(pages, text=render_html("html")), text=F.col("text"))


def render(html: str) -> str:
    """Return the visible text of a single HTML page."""
    html = html.removeprefix("\ufeff").replace("\r\n", "\n").replace("\r", "\n")
    page = _Box()
    page.add(parse(html), _InheritedStyle())
    return "\n".join(page.finish())


class _InheritedStyle(NamedTuple):
    visible: bool = True
    preformatted: bool = False
    in_list: bool = False


class _Box:
    """A buffer of rendered lines. List items, blockquotes and cells use their own box, merged into the parent."""

    def __init__(self) -> None:
        self._lines: list[str] = []
        self._words: list[str] = []
        self._blank_due = False
        self._next_number: int | None = None

    def finish(self) -> list[str]:
        self._end_line()
        return self._lines

    def add(self, element: Element, state: _InheritedStyle) -> None:
        tag, style = element.tag, _parse_style(element)
        if _is_hidden(element, style):
            return
        state = _inherit_style(element, style, state)
        display = style.get("display")
        is_block = (
            display in BLOCK_DISPLAYS
            if display
            else tag in BLOCK_TAGS or tag in ("caption", "option")
        )
        needs_blank_line = (
            is_block
            and tag in SPACED_BLOCK_TAGS
            and not (tag in LIST_TAGS and state.in_list)
        )
        if is_block:
            self._end_line(needs_blank_line)
        if tag == "br":
            self._end_line(not self._words)
        elif tag == "table":
            self._add_table(element, state)
        elif tag in LIST_TAGS:
            outer_number = self._next_number
            self._next_number = (
                _parse_int_attribute(element, "start", 1) if tag == "ol" else None
            )
            self._add_children(element, state._replace(in_list=True))
            self._next_number = outer_number
        elif is_block and (tag == "li" or tag in INDENTS):
            marker = INDENTS.get(tag) or self._item_marker(element)
            lines = _Box()._add_children(element, state).finish()
            prefixes = chain([marker], repeat(" " * len(marker)))
            self._place(
                [line and prefix + line for prefix, line in zip(prefixes, lines)]
            )
        else:
            self._add_children(element, state)
        if is_block:
            self._end_line(needs_blank_line)

    def _add_children(self, element: Element, state: _InheritedStyle) -> "_Box":
        children = element.children
        if element.tag == "details" and "open" not in element.attributes:
            children = [
                child for child in children if getattr(child, "tag", None) == "summary"
            ][:1]
        for child in children:
            if not isinstance(child, str):
                self.add(child, state)
            elif state.visible:
                self._write(child, state.preformatted)
        return self

    def _write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._words.append(line)
                self._end_line()
        else:
            text = WHITESPACE_PATTERN.sub(" ", text)
            if not self._words or self._words[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self._words.append(text)

    def _end_line(self, blank_after: bool = False) -> None:
        if self._words:
            line, self._words = "".join(self._words).rstrip(), []
            self._place([line] if line else [])
            blank_after |= not line
        self._blank_due |= blank_after

    def _place(self, lines: list[str]) -> None:
        if lines:
            self._lines += [""] * (self._blank_due and bool(self._lines)) + lines
            self._blank_due = False

    def _item_marker(self, item: Element) -> str:
        if self._next_number is None:
            return BULLET
        number = _parse_int_attribute(item, "value", self._next_number)
        self._next_number = number + 1
        return f"{number}. "

    def _add_table(self, table: Element, state: _InheritedStyle) -> None:
        row_groups = [
            child
            for child in table.children
            if getattr(child, "tag", None) in ROW_GROUP_TAGS
        ]
        other_children = [
            child
            for child in table.children
            if getattr(child, "tag", None) not in ROW_GROUP_TAGS
        ]
        self._add_children(Element("div", children=other_children), state)._end_line()
        row_groups.sort(key=lambda group: ("thead", "tbody", "tfoot").index(group.tag))
        rows = []
        for group, group_state in _filter_visible(row_groups, state):
            rowspan_ends: dict[int, int] = {}
            for row_index, (row, row_state) in enumerate(
                _filter_visible(group.children, group_state)
            ):
                rows.append([])
                column = 0
                for cell, cell_state in _filter_visible(row.children, row_state):
                    while rowspan_ends.get(column, 0) > row_index:
                        column += 1
                    colspan = _parse_span(cell, "colspan")
                    rowspan = _parse_span(cell, "rowspan")
                    rowspan_ends |= dict.fromkeys(
                        range(column, column + colspan), row_index + rowspan
                    )
                    lines = _Box()._add_children(cell, cell_state).finish()
                    rows[-1].append(_Cell(column, column + colspan, lines))
                    column += colspan
        self._place(_align_columns(rows))


class _Cell(NamedTuple):
    first: int
    stop: int
    lines: list[str]


def _align_columns(rows: list[list[_Cell]]) -> list[str]:
    """Render table rows as lines of text, with each cell left-aligned in its column."""
    column_offsets: dict[int, int] = defaultdict(int)
    max_offset = 0
    for cell in sorted(
        (cell for row in rows for cell in row), key=lambda cell: cell.stop
    ):
        width = min(
            max(map(_display_width, cell.lines), default=-GUTTER), MAX_ALIGNED_WIDTH
        )
        max_offset = column_offsets[cell.stop] = max(
            max_offset, column_offsets[cell.first] + width + GUTTER
        )
    lines = []
    for row in rows:
        line_parts: dict[int, list[str]] = defaultdict(list)
        line_widths: dict[int, int] = defaultdict(int)
        for cell in row:
            for index, line in enumerate(cell.lines):
                padding = max(
                    column_offsets[cell.first] - line_widths[index],
                    GUTTER if line_widths[index] else 0,
                )
                line_parts[index] += " " * padding, line
                line_widths[index] += padding + _display_width(line)
        lines += ("".join(line).rstrip() for line in line_parts.values())
    return lines


def _display_width(line: str) -> int:
    """Return the number of columns a line occupies in a monospace font."""
    if line.isascii():
        return len(line)
    return sum(
        0 if unicodedata.combining(c) else 1 + (unicodedata.east_asian_width(c) in "WF")
        for c in line
    )


def _filter_visible(
    elements: list[Element], state: _InheritedStyle
) -> list[tuple[Element, _InheritedStyle]]:
    styled = ((element, _parse_style(element)) for element in elements)
    return [
        (element, _inherit_style(element, style, state))
        for element, style in styled
        if not _is_hidden(element, style)
    ]


def _parse_style(element: Element) -> dict[str, str]:
    if "style" not in element.attributes:
        return {}
    declarations = (
        part.partition(":") for part in element.attributes["style"].lower().split(";")
    )
    return {
        name.strip(): value.partition("!")[0].strip() for name, _, value in declarations
    }


def _is_hidden(element: Element, style: dict[str, str]) -> bool:
    is_closed_dialog = element.tag == "dialog" and "open" not in element.attributes
    hidden_by_default = is_closed_dialog or "hidden" in element.attributes
    return element.tag in HIDDEN_TAGS or (
        style["display"] == "none" if "display" in style else hidden_by_default
    )


def _inherit_style(
    element: Element, style: dict[str, str], state: _InheritedStyle
) -> _InheritedStyle:
    if style.get("visibility") in ("visible", "hidden", "collapse"):
        state = state._replace(visible=style["visibility"] == "visible")
    if "white-space" in style or element.tag in PREFORMATTED_TAGS:
        state = state._replace(
            preformatted=style.get("white-space", "pre").startswith("pre")
        )
    return state


def _parse_span(cell: Element, attribute: str) -> int:
    return min(max(_parse_int_attribute(cell, attribute, 1), 1), MAX_SPAN)


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
