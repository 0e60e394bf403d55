"""Parse and serialize pipe-delimited text with RFC 4180 quoting.

Spark's CSV reader applies one header to all files of a scan and does not number their records,
while every bronze file has its own column order and bad records must be traceable.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# These patterns behave the same in Java and Python. They never backtrack, so fields may be of any length.
_END_OF_INPUT = r"(?![\s\S])"
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+(?:[^|\r\n]++|\r(?!\n))*+'
RECORD_PATTERN = rf"(?!\r?\n|{_END_OF_INPUT}){_FIELD}(?:\|{_FIELD})*+"
UNCLOSED_RECORD_PATTERN = rf'\A(?:{_FIELD}\|)*+"{_QUOTED_TEXT}{_END_OF_INPUT}'


def split_records(text: Column) -> Column:
    """Split text into records, dropping line terminators and empty lines but preserving quoted line breaks."""
    return F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0)


def has_unclosed_quote(record: Column) -> Column:
    """Check whether the record ends inside a quoted field, as in a truncated file."""
    return record.contains('"') & record.rlike(UNCLOSED_RECORD_PATTERN)


def extract_header_record(content: Column) -> Column:
    """Return the first record of a file, or null if it is missing or incomplete."""
    header = F.regexp_extract(
        content, rf"\A{BYTE_ORDER_MARK}?+(?:\r?\n)*+({RECORD_PATTERN})", 1
    )
    return F.when((header != "") & ~has_unclosed_quote(header), header)


def _unquote_field(field: Column) -> Column:
    quoted_pattern = rf'(?s)\A"({_QUOTED_TEXT})"?+(.*)'
    unescaped = F.replace(
        F.regexp_extract(field, quoted_pattern, 1), F.lit('""'), F.lit('"')
    )
    unquoted = F.concat(unescaped, F.regexp_extract(field, quoted_pattern, 2))
    return F.when(field.startswith('"'), F.when(field != '""', unquoted)).when(
        field != "", field
    )


def split_cells(record: Column) -> Column:
    """Split a record into unquoted field values. Empty fields, quoted or not, become null."""
    with_quotes = F.regexp_extract_all(
        F.concat(F.lit("|"), record), F.lit(rf"\|({_FIELD})"), 1
    )
    without_quotes = F.transform(
        F.split(record, r"\|"), lambda field: F.when(field != "", field)
    )
    return F.when(
        record.contains('"'), F.transform(with_quotes, _unquote_field)
    ).otherwise(without_quotes)


def join_records(rows: Column, separator: str) -> Column:
    """Serialize an array of rows of cells as delimited text, quoting fields so that they round-trip."""

    def format_field(text: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(
            text.rlike(f'[{separator}"\r\n{BYTE_ORDER_MARK}]'), quoted
        ).otherwise(text)

    def format_record(cells: Column) -> Column:
        # A single empty field must be quoted, or the record would be skipped as an empty line.
        is_blank = (F.size(cells) == 1) & cells[0].isNull()
        line = F.when(is_blank, '""').otherwise(
            F.array_join(F.transform(cells, format_field), separator, "")
        )
        return F.concat(line, F.lit("\n"))

    return F.array_join(F.transform(rows, format_record), "")
