"""Test data builders for export lines, workbooks and directories. All companies, ids and values are synthetic."""

import io
import zipfile
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tradelake import schema

START = datetime(2025, 1, 1, tzinfo=UTC)

COLUMN_ALIASES = {
    "month": schema.MONTH,
    "declaration": schema.DECLARATION,
    "serial": schema.SERIAL,
    "date": schema.RAW_DATE,
    "nit": schema.EXPORTER_ID,
    "name": schema.EXPORTER_NAME,
    "country": schema.DESTINATION,
    "code": schema.PRODUCT,
    "quantity": schema.RAW_QUANTITY,
    "fob": schema.RAW_FOB,
    "pesos": schema.RAW_PESOS,
    "text": schema.DESCRIPTION,
}
DEFAULT_VALUES = [
    "202501",
    "700",
    "1",
    "20250115",
    "900",
    "ACME",
    "PERU",
    "0101000000",
    "1",
    "10",
    "40000",
    "cafe",
]
DEFAULT_LINE = dict(zip(COLUMN_ALIASES, DEFAULT_VALUES))
LINE_FIELDS = {
    "line_id": pa.int64(),
    schema.MONTH: pa.string(),
    "landed_at": pa.timestamp("us", "UTC"),
    **dict.fromkeys(schema.SOURCE_COLUMNS, pa.string()),
}

HEADER = [
    "Nit_Exportador",
    " VALOR_FOB_USD",
    "valor_fob_pesos",
    schema.RAW_QUANTITY,
    schema.RAW_DATE,
]

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def line_table(rows: Sequence[Mapping], first_id: int = 1) -> pa.Table:
    """Build bronze lines from per-row overrides of ``DEFAULT_LINE``, with sequential ids and arrival times."""
    records = [
        {"line_id": line_id, "landed_at": START + timedelta(hours=line_id)}
        | {
            COLUMN_ALIASES.get(key, key): value
            for key, value in (DEFAULT_LINE | dict(row)).items()
        }
        for line_id, row in enumerate(rows, first_id)
    ]
    delivery_field = (
        {"delivery_no": pa.int32()} if any("delivery_no" in row for row in rows) else {}
    )
    return pa.Table.from_pylist(records, pa.schema(LINE_FIELDS | delivery_field))


def lines(spark: SparkSession, *rows: Mapping, first_id: int = 1) -> DataFrame:
    """Return the output of ``line_table`` as a DataFrame."""
    return spark.createDataFrame(line_table(rows, first_id))


def make_sheet(*amounts: str | None) -> list[list]:
    """Build a sheet with the required columns and one row per USD amount."""
    return [HEADER, *(["900", amount, "1", "1", "20250115"] for amount in amounts)]


def make_delimited_text(*amounts: str) -> str:
    """Serialize the output of ``make_sheet`` as pipe-delimited text."""
    return "".join("|".join(row) + "\n" for row in make_sheet(*amounts))


def parquet(*amounts: object, **extra_columns: list) -> bytes:
    """Serialize the output of ``make_sheet`` as Parquet. The amounts may be of any type."""
    header, *rows = make_sheet(*amounts)
    buffer = io.BytesIO()
    pq.write_table(
        pa.table(dict(zip(header, zip(*rows))) | extra_columns),
        buffer,
        row_group_size=1500,
    )
    return buffer.getvalue()


def make_zip_archive(members: Mapping[str, str]) -> bytes:
    """Build a deterministic ZIP archive."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in members.items():
            archive.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def make_raw_workbook(sheets: Mapping[str, str], shared_strings_xml: str = "") -> bytes:
    """Build a workbook from each sheet's row XML. Worksheet files are numbered in reverse sheet order."""
    members, sheet_entries, relationships = {}, "", ""
    for sheet_id, (name, rows_xml) in zip(range(len(sheets), 0, -1), sheets.items()):
        members[f"xl/worksheets/sheet{sheet_id}.xml"] = (
            f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
        sheet_entries += (
            f'<sheet name={quoteattr(name)} sheetId="{sheet_id}" r:id="r{sheet_id}"/>'
        )
        relationships += f'<Relationship Id="r{sheet_id}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet{sheet_id}.xml"/>'
    relationships += f'<Relationship Id="s" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
    members["xl/sharedStrings.xml"] = (
        f"<sst {_SPREADSHEET_XMLNS}>{shared_strings_xml}</sst>"
    )
    members["xl/workbook.xml"] = (
        f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheet_entries}</sheets></workbook>'
    )
    members["xl/_rels/workbook.xml.rels"] = (
        f"<Relationships>{relationships}</Relationships>"
    )
    return make_zip_archive(members)


def make_workbook(
    *sheets: Sequence[Sequence],
    names: Sequence[str] = ("Hoja1", "Hoja2", "Hoja3", "Hoja4"),
) -> bytes:
    """Build a workbook from rows of cells. Columns alternate between inline and shared strings; ``None`` is omitted."""
    shared_strings = []

    def render_cell(cell_ref: str, value: object) -> str:
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'
        text_xml = f'<t xml:space="preserve">{escape(value, {chr(13): "&#13;"})}</t>'
        if ord(cell_ref[0]) % 2:
            return f'<c r="{cell_ref}" t="inlineStr"><is>{text_xml}</is></c>'
        shared_strings.append(f"<si>{text_xml}</si>")
        return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_number: int, values: Sequence) -> str:
        cells_xml = "".join(
            render_cell(f"{chr(ord('A') + column)}{row_number}", value)
            for column, value in enumerate(values)
        )
        return f'<row r="{row_number}">{cells_xml}</row>'

    xml_by_sheet = {
        name: "".join(render_row(*numbered_row) for numbered_row in enumerate(rows, 1))
        for name, rows in zip(names, sheets)
    }
    return make_raw_workbook(xml_by_sheet, "".join(shared_strings))


def to_local_path(path: str) -> Path:
    """Convert a lake path to a local filesystem path."""
    return Path(path.removeprefix("file:"))


def put(directory: str, files: Mapping[str, bytes | str]) -> None:
    """Write files under a lake directory."""
    for name, content in files.items():
        path = to_local_path(directory) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)


def get_file_mtimes(directory: str) -> dict[Path, int]:
    """Return the modification time of each file under a lake directory."""
    return {
        path: path.stat().st_mtime_ns
        for path in to_local_path(directory).rglob("*")
        if path.is_file()
    }
