"""Column names, schemas and schema validation helpers for export declaration lines."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame

MONTH = "ingest_month"

DECLARATION = "numero_formulario"
SERIAL = "numero_serie"
RAW_DATE = "fecha_declaracion_exportacion"
EXPORTER_ID = "nit_exportador"
EXPORTER_NAME = "razon_social_exportador"
DESTINATION = "pais_destino_final"
PRODUCT = "subpartida"
RAW_QUANTITY = "cantidad_unidades_fisicas"
RAW_FOB = "valor_fob_usd"
RAW_PESOS = "valor_fob_pesos"
DESCRIPTION = "descripcion_mercancia"

FOB = "valor_fob_usd_num"
PESOS = "valor_fob_pesos_num"
QUANTITY = "cantidad_unidades_fisicas_num"
DATE = "fecha_declaracion_exportacion_parsed"

# Holds a file's columns outside SOURCE_COLUMNS as a name-to-string map, until silver flattens it into columns.
EXTRA_COLUMNS = "extra_columns"

# Columns provided by the customs source, in source order. All are strings.
SOURCE_COLUMNS = (
    DECLARATION,
    SERIAL,
    RAW_DATE,
    EXPORTER_ID,
    EXPORTER_NAME,
    DESTINATION,
    PRODUCT,
    RAW_QUANTITY,
    RAW_FOB,
    RAW_PESOS,
    DESCRIPTION,
)

# Columns required to clean a line.
REQUIRED_COLUMNS = (RAW_QUANTITY, RAW_DATE, RAW_PESOS, RAW_FOB)

COMPANY = (EXPORTER_ID, EXPORTER_NAME)

# Candidate headers for the exporter name, in priority order.
COMPANY_NAME_HEADERS = (
    "razon_social_exportador",
    "razon_social",
    "empresa",
    "empresa_nombre",
    "razon_social_exportadora",
    "nombre_exportador",
)

# Candidate headers for a gold table's total, in priority order.
TOTAL_HEADERS = ("total_fob", "total_fob_usd", "total_fob_usd_total")

BRONZE_LINES_SCHEMA = (
    f"line_id bigint, {MONTH} string, landed_at timestamp, "
    + ", ".join(f"{name} string" for name in SOURCE_COLUMNS)
)
DELIVERED_LINES_SCHEMA = f"{BRONZE_LINES_SCHEMA}, delivery_no int"

# Lines loaded from a table are keyed by line_id; lines loaded from files are keyed by file_path and row_no.
SILVER_SCHEMA = (
    f"{DELIVERED_LINES_SCHEMA}, file_path string, row_no bigint, "
    f"{FOB} double, {PESOS} double, {QUANTITY} double, {DATE} date, ingest_ts timestamp, row_hash string"
)

# Column names reserved by the lake. An extra source column that collides with one is stored with SOURCE_SUFFIX.
RESERVED_COLUMNS = (
    *re.findall(r"(\w+) \w+", SILVER_SCHEMA),
    EXTRA_COLUMNS,
    "copy_count",
    "month_count",
    "reasons",
)
SOURCE_SUFFIX = "_source"
_RESERVED_NAME_PATTERN = re.compile(
    f"(?:{'|'.join(set(RESERVED_COLUMNS) - set(SOURCE_COLUMNS))})(?:{SOURCE_SUFFIX})*"
)


class MissingColumnsError(ValueError):
    """Raised when a table is missing columns that a job requires."""


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``MissingColumnsError`` listing all missing columns if any of ``names`` is not in ``df``."""
    existing_columns = set(df.columns)
    missing = [name for name in names if name not in existing_columns]
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")


def find_first_column(df: DataFrame, candidates: Iterable[str]) -> str | None:
    """Return the first of ``candidates`` that is a column of ``df``, or ``None`` if there is no match."""
    existing_columns = set(df.columns)
    return next((name for name in candidates if name in existing_columns), None)


def quoted(name: str) -> str:
    """Quote a column name as a Spark SQL identifier so it can contain dots, spaces or backticks."""
    return f"`{name.replace('`', '``')}`"


def to_stored_name(name: str) -> str:
    """Return the silver name for an extra source column, suffixing reserved names. Distinct names never collide."""
    return name + SOURCE_SUFFIX if _RESERVED_NAME_PATTERN.fullmatch(name) else name


def source_name(name: str) -> str:
    """Return the original source column name; the inverse of ``to_stored_name``."""
    return (
        name.removesuffix(SOURCE_SUFFIX)
        if _RESERVED_NAME_PATTERN.fullmatch(name)
        else name
    )


def line_key_columns(lines: DataFrame) -> list[str]:
    """Return the key columns present in ``lines``: the line ID, the file path and row number, or all three."""
    return [
        name for name in ("line_id", "file_path", "row_no") if name in lines.columns
    ]
