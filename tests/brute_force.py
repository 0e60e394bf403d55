"""Brute-force reference implementations of file and value parsing, used to validate the Spark jobs."""

import io
import math
import re
import zipfile
from datetime import date
from decimal import Decimal, localcontext
from xml.etree import ElementTree

import pyarrow.parquet as pq

NUMBER = re.compile(r"\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*", re.ASCII)
MONTH_NAMES = "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre".split()


def number(text: str | None) -> Decimal | None:
    match = NUMBER.fullmatch(text or "")
    return Decimal(match[1]) if match and math.isfinite(float(match[1])) else None


def amount(text: str | None) -> float | None:
    value = number((text or "").replace(",", ""))
    return None if value is None else float(value)


def total(raw_amounts: list[str | None]) -> float | None:
    values = [value for value in map(amount, raw_amounts) if value is not None]
    return math.fsum(values) if values else None


def parse_date(text: str | None) -> date | None:
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{8}|\d{4}-\d\d-\d\d", text or "", re.ASCII)
            else None
        )
    except ValueError:
        return None


def formatted_id(text: str | None) -> str:
    if not (match := NUMBER.fullmatch(text or "")):
        return "sin_nit" if text is None else text
    with localcontext(prec=5000):
        return f"{Decimal(match[1]).normalize() + 0:f}"


def parse_reporting_month(
    file_name: str, extension_pattern: str = "xlsx"
) -> str | None:
    normalized_name = file_name.lower().replace("_setiem", "_septiem")
    match = re.fullmatch(
        rf"\d+_exportaciones_(\d{{4}})_(\w+)\.(?:{extension_pattern})", normalized_name
    )
    return (
        f"{match[1]}{MONTH_NAMES.index(match[2]) + 1:02}"
        if match and match[2] in MONTH_NAMES
        else None
    )


def normalize_header(header: list[str | None]) -> list[str]:
    return [(name or "").strip(" ").lower() for name in header]


def cells_by_column_name(header: list[str | None], cells: list[str | None]) -> dict:
    """Map normalized column names to a record's cells, using the first occurrence of a duplicate name."""
    return dict(reversed(list(zip(normalize_header(header), cells))))


def records(text: str) -> list[list[str | None] | None]:
    """Parse pipe-delimited text character by character into lists of fields; a truncated record is ``None``."""
    text = text.removeprefix("\N{BYTE ORDER MARK}")
    rows, fields, pos = [], [], 0
    while pos < len(text) or fields:
        if not fields and text.startswith(("\n", "\r\n"), pos):
            pos += 1
            continue
        field = ""
        if text.startswith('"', pos):
            pos += 1
            while text.startswith('""', pos) or not text.startswith('"', pos):
                if pos >= len(text):
                    return [*rows, None]
                field = field + text[pos]
                pos = pos + (2 if text[pos] == '"' else 1)
            pos += 1
        while pos < len(text) and not text.startswith(("|", "\n", "\r\n"), pos):
            field, pos = field + text[pos], pos + 1
        fields.append(field or None)
        if not text.startswith("|", pos):
            rows.append(fields)
            fields = []
        pos += 1
    return rows


def _parse_sheet_rows(
    root: ElementTree.Element, shared_strings: list[str]
) -> list[list[str | None]]:
    rows = []
    for row in root.iterfind(".//{*}row"):
        cells = {
            ord(cell.get("r")[0]) - ord("A"): ("".join(cell.itertext()), cell.get("t"))
            for cell in row
        }
        cells = {
            column: shared_strings[int(text)] if cell_type == "s" else text
            for column, (text, cell_type) in cells.items()
        }
        if non_empty_cells := {column: text for column, text in cells.items() if text}:
            rows.append(non_empty_cells)
    return [[row.get(column) for column in range(max(rows[0]) + 1)] for row in rows]


def sheets(content: bytes) -> list[tuple[str, list]] | None:
    """Return each sheet's name and non-empty rows (up to 26 columns), or ``None`` if the workbook is unreadable."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            parts = {
                name: ElementTree.fromstring(archive.read(name))
                for name in archive.namelist()
            }
        shared_strings = [
            "".join(item.itertext()) for item in parts.get("xl/sharedStrings.xml", [])
        ]
        targets = {
            rel.get("Id"): rel.get("Target")
            for rel in parts["xl/_rels/workbook.xml.rels"]
        }
    except (zipfile.BadZipFile, ElementTree.ParseError, KeyError):
        return None
    rel_id_attr = (
        "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
    )
    return [
        (
            sheet.get("name"),
            _parse_sheet_rows(
                parts[f"xl/{targets[sheet.get(rel_id_attr)]}"], shared_strings
            ),
        )
        for sheet in parts["xl/workbook.xml"].iterfind(".//{*}sheet")
    ]


def is_one_edit_apart(left: str, right: str) -> bool:
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    shorter, longer = sorted((left, right), key=len)
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def clip(values: list[float]) -> tuple[int, int, float]:
    """Apply sigma clipping and return the inlier count, the number of iterations with removals, and the inlier mean."""
    iterations = 0
    while True:
        mean = math.fsum(values) / len(values)
        max_deviation = (
            3
            * math.sqrt(
                math.fsum((value - mean) ** 2 for value in values) / len(values)
            )
            + 1e-9
        )
        inliers = [value for value in values if abs(value - mean) <= max_deviation]
        if len(inliers) == len(values):
            return len(inliers), iterations, mean
        values, iterations = inliers, iterations + 1
