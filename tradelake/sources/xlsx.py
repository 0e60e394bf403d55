"""Read the cells of an Office Open XML workbook as raw strings.

No type inference or formatting is applied, so ids keep all their digits, codes keep their leading zeros, and
``NA`` remains a string.
"""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, islice
from xml.etree.ElementTree import (
    Element,
    ParseError,
    TreeBuilder,
    XMLParser,
    fromstring,
)

# Exceptions that ZIP and XML decoding can raise on corrupt, encrypted or non-XLSX input.
DECODING_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ParseError,
    LookupError,
    ValueError,
    EOFError,
    OSError,
    RuntimeError,
)

# The XLSX format's column limit per sheet.
MAX_COLUMNS = 16_384

XML_CHUNK_BYTES = 16 * 1024

_SHARED_STRING_INDEX_PATTERN = re.compile(rb't="s"[^<>]*><v>(\d+)<')
_HIGH_COLUMN_REF_PATTERN = re.compile(rb'<c r="([A-Z]{3,})\d')


def _iter_children(chunks: Iterable[bytes], parent_path: str) -> Iterator[Element]:
    """Stream the children of the XML element at ``parent_path``, releasing each after use."""
    builder = TreeBuilder()
    document = builder.start("document", {})
    parser = XMLParser(target=builder)
    for chunk in chunks:
        parser.feed(chunk)
        if (parent := document.find(parent_path)) is not None:
            # The last child may continue in the next chunk.
            yield from parent[:-1]
            del parent[:-1]
    parser.close()
    yield from document.iterfind(f"{parent_path}/*")


def _slice_sheet_xml(
    chunks: Iterator[bytes], size_bytes: int, part: int, num_parts: int
) -> Iterator[bytes]:
    """Yield a sheet's XML with only the rows that end in byte range ``part`` of ``num_parts`` equal ranges.

    Row boundaries are found by tag matching alone. If a match is wrong, some part is malformed and fails to parse.
    """
    prefix, delimiter, remainder = next(chunks, b"").partition(b"<sheetData>")
    if not delimiter and b"<sheetData/>" not in prefix:
        raise ValueError("the sheet cannot be split")
    yield prefix + delimiter
    chunks = chain([remainder], chunks)
    remainder = b""
    for index, chunk in enumerate(chunks):
        rows, delimiter, remainder = (remainder + chunk).rpartition(b"</row>")
        if index * XML_CHUNK_BYTES * num_parts // size_bytes == part:
            yield rows + delimiter
    yield remainder


def _extract_rich_text(item: Element) -> str:
    """Concatenate the text runs of a string item, ignoring phonetic hints."""
    if len(item) == 1 and item[0].tag.endswith("}t"):
        return item[0].text or ""
    return "".join(
        node.text or ""
        for path in ("{*}t", "{*}r/{*}t")
        for node in item.iterfind(path)
    )


def _column_index(letters: str) -> int:
    """Convert column letters to a zero-based index: 0 for ``A``, 26 for ``AA``."""
    number = 0
    for letter in letters:
        number = number * 26 + int(letter, 36) - 9
    if not 0 < number <= MAX_COLUMNS:
        raise ValueError(f"no such column: {letters}")
    return number - 1


class _ColumnIndexCache(dict):
    """A dict that memoizes ``_column_index``."""

    def __missing__(self, letters: str) -> int:
        return self.setdefault(letters, _column_index(letters))


class Workbook:
    """A reader for an in-memory workbook. ``sheets`` holds each sheet's name and ZIP member, in workbook order."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        sheets = fromstring(self._archive.read("xl/workbook.xml")).iterfind(
            "{*}sheets/{*}sheet"
        )
        members = {}
        self._strings = []
        self._unread_strings = iter(())
        for relationship in fromstring(
            self._archive.read("xl/_rels/workbook.xml.rels")
        ):
            member = posixpath.normpath(
                posixpath.join("/xl", relationship.attrib["Target"])
            ).lstrip("/")
            members[relationship.attrib["Id"]] = member
            if relationship.get("Type", "").endswith("/sharedStrings"):
                self._unread_strings = map(
                    _extract_rich_text, _iter_children(self._chunks(member), "{*}sst")
                )
        attributes = (
            {name.rpartition("}")[2]: value for name, value in sheet.items()}
            for sheet in sheets
        )
        self.sheets = [(sheet["name"], members[sheet["id"]]) for sheet in attributes]
        if not self.sheets:
            raise ValueError("the workbook has no sheets")

    def _chunks(self, member: str) -> Iterator[bytes]:
        with self._archive.open(member) as xml:
            while chunk := xml.read(XML_CHUNK_BYTES):
                yield chunk

    def _shared_string(self, index: int) -> str:
        """Return a shared string, lazily decoding the string table up to ``index``."""
        if index >= len(self._strings):
            self._strings += islice(
                self._unread_strings, index + 1 - len(self._strings)
            )
        return self._strings[index]

    def check(self, member: str) -> None:
        """Raise if a sheet is truncated, malformed, or references an invalid shared string or column. Builds no rows."""
        parser = XMLParser(target=object())
        max_index = -1
        tail = b""
        for chunk in self._chunks(member):
            parser.feed(chunk)
            for letters in set(_HIGH_COLUMN_REF_PATTERN.findall(tail + chunk)):
                _column_index(letters.decode())
            max_index = max(
                [
                    max_index,
                    *map(int, _SHARED_STRING_INDEX_PATTERN.findall(tail + chunk)),
                ]
            )
            tail = chunk[-100:]
        parser.close()
        if max_index >= 0:
            self._shared_string(max_index)

    def header(self, member: str) -> list[str | None] | None:
        """Return a sheet's first non-empty row, without trailing empty cells."""
        return next(self.rows(member), None)

    def rows(
        self, member: str, part: int = 0, num_parts: int = 1
    ) -> Iterator[list[str | None]]:
        """Yield the non-empty rows of a sheet, or of one of its ``num_parts`` parts.

        Rows are padded or truncated to the header's width, with ``None`` for empty cells.
        """
        chunks = self._chunks(member)
        width = 0
        column_indices = _ColumnIndexCache()
        if num_parts > 1:
            chunks = _slice_sheet_xml(
                chunks, self._archive.getinfo(member).file_size, part, num_parts
            )
            width = len(self.header(member) or ())
        for row in _iter_children(chunks, "*/{*}sheetData"):
            namespace = row.tag.removesuffix("row")
            value_tag = f"{namespace}v"
            inline_tag = f"{namespace}is"
            values, column = {}, -1
            for cell in row:
                cell_ref = cell.get("r")
                text = cell.findtext(value_tag)
                column = (
                    column_indices[cell_ref.rstrip("0123456789")]
                    if cell_ref
                    else column + 1
                )
                if text and cell.get("t") == "s":
                    text = self._shared_string(int(text))
                elif not text and (inline := cell.find(inline_tag)) is not None:
                    text = _extract_rich_text(inline)
                if text:
                    values[column] = text
            if values:
                width = width or max(values) + 1
                yield list(map(values.get, range(width)))
