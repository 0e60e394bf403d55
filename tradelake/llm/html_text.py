"""Extract the visible text from HTML pages, with a layout similar to a text browser's."""

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.batches import arrow_udf_columns
from tradelake.llm.html_style import Cascade, Style
from tradelake.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    Element,
    Page,
    names,
)

# Default browser rendering behaviour, by tag.
HIDDEN_TAGS = names(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title video"
)
PARAGRAPH_BREAK_TAGS = HEADING_TAGS | names(
    "blockquote dir dl figure hr listing menu ol p pre table ul xmp"
)
LINE_BREAK_TAGS = BLOCK_TAGS | names("caption optgroup option textarea")
PREFORMATTED_TAGS = names("listing pre textarea xmp")
LIST_TAGS = names("dir menu ol ul")
INDENTED_TAGS = names("blockquote dd")
# Table headers render first and footers last, regardless of source order.
ROW_GROUP_ORDER = {"thead": -1, "tfoot": 1}

# Maps a list's ``type`` attribute to its CSS numbering style.
NUMBERING_STYLES = {
    "1": "decimal",
    "a": "lower-alpha",
    "A": "upper-alpha",
    "i": "lower-roman",
    "I": "upper-roman",
}
ROMAN_NUMERALS = {
    "m": 1000,
    "cm": 900,
    "d": 500,
    "cd": 400,
    "c": 100,
    "xc": 90,
    "l": 50,
    "xl": 40,
    "x": 10,
    "ix": 9,
    "v": 5,
    "iv": 4,
    "i": 1,
}
BULLET_STYLES = names("circle disc square")
# Fraction of a cell's padding placed to the left of its text.
ALIGNMENTS = {"center": 0.5, "right": 1.0, "end": 1.0}

# These limits apply only to whitespace, so that deep nesting or one huge cell cannot inflate the output.
MAX_INDENT = 40
MAX_ALIGNED_CELL_WIDTH = 60
MAX_ALIGNED_COLUMNS = 64
MAX_ALIGNED_TABLE_DEPTH = 8
COLUMN_GAP = 2

_COLLAPSIBLE_WHITESPACE = re.compile(r"[ \t\n\f\r]{2,}|[\t\n\f\r]")
_NUMBER = re.compile(r"\s*(-?[0-9]{1,9})")


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    return (
        int(match[1])
        if (match := _NUMBER.match(element.attributes.get(attribute, "")))
        else default
    )


def _display_width(text: str) -> int:
    """Return the width of the text in terminal columns."""
    if text.isascii():
        return len(text)
    return sum(
        (
            0
            if unicodedata.combining(c)
            else 2 if unicodedata.east_asian_width(c) in "WF" else 1
        )
        for c in text
    )


class _TextFlow:
    """Text buffer that defers line breaks until more text is written, so adjacent block margins collapse."""

    def __init__(self):
        self._parts: list[str] = []
        self._margin = self._forced_breaks = 0
        self._space_is_due = False
        self.marker = ""

    def part(self, min_breaks: int) -> None:
        """Require at least ``min_breaks`` line breaks before the next text."""
        self._margin = max(self._margin, min_breaks)

    def break_line(self) -> None:
        """Add a forced line break before the next text."""
        self._forced_breaks += 1

    def put(self, text: str, indent: int) -> None:
        """Append single-line text verbatim."""
        if (num_breaks := max(self._margin, self._forced_breaks)) or not self._parts:
            self._parts.append(
                ("\n" * num_breaks if self._parts else "") + self.marker.rjust(indent)
            )
        elif self._space_is_due or self.marker:
            self._parts.append(" ")
        self._parts.append(text)
        self._margin, self._forced_breaks, self._space_is_due, self.marker = (
            0,
            0,
            False,
            "",
        )

    def put_words(self, text: str, indent: int) -> None:
        """Append inline text, collapsing whitespace runs and trimming whitespace at line boundaries."""
        text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
        self._space_is_due |= text.startswith(" ")
        if stripped := text.strip(" "):
            self.put(stripped, indent)
            self._space_is_due = text.endswith(" ")

    def put_lines(self, text: str, indent: int) -> None:
        """Append preformatted text, preserving spaces and line breaks."""
        for line_idx, line in enumerate(text.split("\n")):
            if line_idx:
                self.break_line()
            if line:
                self.put(line, indent)

    def text(self) -> str:
        """Return the buffered text."""
        return "".join(self._parts)


def _format_table(rows: list[list[tuple[Element, _TextFlow, float]]]) -> str:
    """Format table cells as aligned columns, each sized to its widest line."""
    grid, col_widths, occupied_until = (
        [],
        [0] * MAX_ALIGNED_COLUMNS,
        [0] * MAX_ALIGNED_COLUMNS,
    )
    for row_idx, row in enumerate(rows):
        col_idx, lines = 0, {}
        for cell, flow, alignment in row:
            while col_idx < MAX_ALIGNED_COLUMNS and occupied_until[col_idx] > row_idx:
                col_idx += 1
            colspan = max(_parse_int_attribute(cell, "colspan", 1), 1)
            for spanned_idx in range(
                col_idx, min(col_idx + colspan, MAX_ALIGNED_COLUMNS)
            ):
                occupied_until[spanned_idx] = row_idx + _parse_int_attribute(
                    cell, "rowspan", 1
                )
            for line_idx, line in enumerate(
                text.split("\n") if (text := flow.text()) else ()
            ):
                lines.setdefault(line_idx, []).append(
                    (col_idx, colspan, alignment, line, width := _display_width(line))
                )
                if col_idx < MAX_ALIGNED_COLUMNS:
                    fits_column = colspan == 1 and width <= MAX_ALIGNED_CELL_WIDTH
                    col_widths[col_idx] = max(
                        col_widths[col_idx], (width if fits_column else 1) + COLUMN_GAP
                    )
            col_idx += colspan
        grid += lines.values()

    def pad_cells(cells: list[tuple[int, int, float, str, int]]) -> Iterator[str]:
        offset = 0
        for col_idx, colspan, alignment, line, width in cells:
            padding = max(
                sum(col_widths[col_idx : col_idx + colspan]) - COLUMN_GAP - width, 0
            )
            left_pad = max(
                sum(col_widths[:col_idx]) + int(padding * alignment) - offset,
                COLUMN_GAP if offset else 0,
            )
            offset += left_pad + width
            yield " " * left_pad + line

    return "\n".join("".join(pad_cells(cells)).rstrip(" ") for cells in grid)


def _format_list_number(number: int, numbering: str) -> str:
    """Format a list item number as letters or Roman numerals, falling back to decimal if neither applies."""
    label = ""
    if numbering.endswith(("-alpha", "-latin")):
        while number > 0:
            number, letter_idx = divmod(number - 1, 26)
            label = chr(ord("a") + letter_idx) + label
    elif numbering.endswith("-roman") and 0 < number < 4000:
        for numeral, value in ROMAN_NUMERALS.items():
            count, number = divmod(number, value)
            label += numeral * count
    return (label.upper() if numbering.startswith("upper") else label) or str(number)


def _get_list_style(element: Element, style: Style, default: str) -> str:
    list_style = style.get("list-style", "inherit")
    if list_style in (
        "inherit",
        "initial",
        "inside",
        "outside",
        "revert",
        "unset",
        "url",
    ):
        return NUMBERING_STYLES.get(element.attributes.get("type"), default)
    return list_style


@dataclass
class _List:
    """State of an open list: its marker style, next item number and increment."""

    numbering: str = "disc"
    number: int = 1
    step: int = 1

    @classmethod
    def of(cls, element: Element, style: Style) -> "_List":
        """Create the initial state for a list element."""
        start, step = 1, 1
        if "reversed" in element.attributes:
            start = sum(
                isinstance(child, Element) and child.tag == "li"
                for child in element.children
            )
            step = -1
        numbering = _get_list_style(
            element, style, "decimal" if element.tag == "ol" else "disc"
        )
        return cls(numbering, _parse_int_attribute(element, "start", start), step)

    def marker(self, item: Element, style: Style) -> str:
        """Return the item's bullet or number marker and advance the counter."""
        number = _parse_int_attribute(item, "value", self.number)
        numbering = _get_list_style(item, style, self.numbering)
        self.number = number + self.step
        if numbering == "none":
            return ""
        return (
            "* "
            if numbering in BULLET_STYLES
            else f"{_format_list_number(number, numbering)}. "
        )


@dataclass(frozen=True)
class _LayoutContext:
    """Layout state inherited by an element's children."""

    flow: _TextFlow
    indent: int = 0
    is_visible: bool = True
    is_preformatted: bool = False
    open_list: _List | None = None
    table_rows: list | None = None
    table_depth: int = 0


def _build_child_context(
    element: Element, style: Style, parent_ctx: _LayoutContext
) -> _LayoutContext:
    """Build the layout context for an element's children. Also sets list markers and registers table rows and cells."""
    tag, overrides = element.tag, {}
    if style.get("visibility") in ("visible", "hidden", "collapse"):
        overrides["is_visible"] = style["visibility"] == "visible"
    if tag in PREFORMATTED_TAGS or "white-space" in style:
        overrides["is_preformatted"] = style.get("white-space", "pre").startswith(
            ("pre", "break")
        )
    if tag in LIST_TAGS:
        overrides["open_list"] = _List.of(element, style)
    elif tag == "li":
        marker = (parent_ctx.open_list or _List()).marker(element, style)
        parent_ctx.flow.marker = (parent_ctx.flow.marker + marker)[-MAX_INDENT:]
        overrides["indent"] = min(parent_ctx.indent + len(marker), MAX_INDENT)
    elif tag in INDENTED_TAGS:
        overrides["indent"] = min(parent_ctx.indent + 2, MAX_INDENT)
    elif tag == "table":
        overrides["table_rows"] = (
            [] if parent_ctx.table_depth < MAX_ALIGNED_TABLE_DEPTH else None
        )
        overrides["table_depth"] = parent_ctx.table_depth + 1
    elif tag == "tr" and parent_ctx.table_rows is not None:
        parent_ctx.table_rows.append([])
    elif tag in CELL_TAGS and parent_ctx.table_rows:
        overrides |= {
            "flow": _TextFlow(),
            "indent": 0,
            "open_list": None,
            "table_rows": None,
        }
        alignment = ALIGNMENTS.get(
            style.get("text-align") or element.attributes.get("align", "").lower(), 0.0
        )
        parent_ctx.table_rows[-1].append((element, overrides["flow"], alignment))
    return replace(parent_ctx, **overrides) if overrides else parent_ctx


def _margin(tag: str, display: str, ctx: _LayoutContext) -> int:
    """Return the number of line breaks around an element: 2 for paragraphs, 1 for other blocks, 0 for inline."""
    if tag in CELL_TAGS:
        return int(ctx.table_rows is None)
    if display.startswith("inline") and tag != "table":
        return 0
    if tag in PARAGRAPH_BREAK_TAGS and not (tag in LIST_TAGS and ctx.open_list):
        return 2
    return int(
        tag in LINE_BREAK_TAGS
        or display in ("block", "flex", "grid", "list-item", "table-row")
    )


def _render_element(
    element: Element, parent_ctx: _LayoutContext, cascade: Cascade
) -> Iterator[tuple[Element, _LayoutContext, Cascade]]:
    """Render an element's text nodes, yielding each child element for the caller to render in order."""
    tag, flow, children = element.tag, parent_ctx.flow, element.children
    style, cascade = cascade.enter(element)
    if tag == "body":
        # Ignore body styles, since pages only hide the body until a script has run.
        style = {}
    if tag in HIDDEN_TAGS or style.get("display") == "none":
        return
    if tag == "br":
        flow.break_line()
    elif tag == "input" and element.attributes.get("type", "text").lower() in (
        "button",
        "reset",
        "submit",
        "text",
    ):
        children = [f" {element.attributes.get('value', '')} "]
    elif tag == "details" and "open" not in element.attributes:
        children = [
            child
            for child in children
            if isinstance(child, Element) and child.tag == "summary"
        ][:1]
    elif tag == "table":
        children = sorted(
            children,
            key=lambda node: (
                0 if isinstance(node, str) else ROW_GROUP_ORDER.get(node.tag, 0)
            ),
        )

    margin = _margin(tag, style.get("display", ""), parent_ctx)
    previous_marker = flow.marker
    flow.part(margin)
    child_ctx = _build_child_context(element, style, parent_ctx)
    for child in children:
        if not isinstance(child, str):
            yield child, child_ctx, cascade
        elif child_ctx.is_visible:
            (
                child_ctx.flow.put_lines
                if child_ctx.is_preformatted
                else child_ctx.flow.put_words
            )(child, child_ctx.indent)
    if tag == "table" and child_ctx.table_rows:
        flow.part(1)
        flow.put_lines(_format_table(child_ctx.table_rows), parent_ctx.indent)
    # Discard the pending marker of a list item that rendered no text.
    flow.marker = flow.marker and previous_marker
    flow.part(margin)


def render(markup: str) -> tuple[str | None, str]:
    """Return a page's title and visible text. Uses an explicit stack so deep trees cannot hit the recursion limit."""
    page, flow = Page(markup), _TextFlow()
    stack = [_render_element(page.body, _LayoutContext(flow), Cascade.of(page.styles))]
    while stack:
        if child := next(stack[-1], None):
            stack.append(_render_element(*child))
        else:
            stack.pop()
    title = " ".join("".join(page.titles[0].children).split()) if page.titles else None
    return title, flow.text().replace("\N{NO-BREAK SPACE}", " ")


def extract_text(pages_df: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``title`` and ``text`` columns with each page's title and visible text, including menus and footers.

    Paragraphs and headings are separated by a blank line, list items get markers and indentation, table cells
    are aligned in columns, and preformatted text is preserved. Scripts, styles, comments, templates, and closed
    dialogs and details are excluded, as is content hidden by ``hidden``, ``display`` or ``visibility``,
    whether set in an attribute or by the page's embedded stylesheets.

    ``text`` is null for null input and empty if the page has no visible text. ``title`` is null if the page has
    none. Malformed HTML never raises: unclosed elements are closed at the end of input, and truncated tags are
    dropped. Rows are not deduplicated.
    """

    def render_batch(batch: pa.Array) -> dict:
        titles, texts = zip(
            *(
                (None, None) if markup is None else render(markup)
                for markup in batch.to_pylist()
            )
        )
        return {
            "title": pa.array(titles, pa.string()),
            "text": pa.array(texts, pa.string()),
        }

    return pages_df.withColumns(
        arrow_udf_columns(
            render_batch, "title string, text string", F.make_valid_utf8(html_col)
        )
    )
