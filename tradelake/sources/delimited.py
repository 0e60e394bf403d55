"""Read pipe-delimited files as numbered records, using each file's own header.

Fields may contain line breaks, so a reader that starts mid-file cannot know whether it is inside
quotes, and Spark would read such a file in a single task. Large files are instead split in two passes,
following Ge et al., "Speculative Distributed CSV Data Parsing for Big Data Analytics" (2019). The first
pass scans each byte range assuming both a quoted and an unquoted start. The second chains these small
summaries to resolve the offset and row number of each range's first record.
"""

import codecs
import re
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tradelake.functions.delimited import (
    RECORD_PATTERN,
    UNCLOSED_RECORD_PATTERN,
    has_unclosed_quote,
    split_cells,
    split_records,
)
from tradelake.functions.headers import column_names
from tradelake.operators.joins import never_broadcast
from tradelake.operators.lineage import materialize
from tradelake.sources import storage
from tradelake.sources.folders import (
    repartition_by_size,
    collect_size_stats,
    single_row_batch,
    flat_map_files,
)

BYTES_PER_BLOCK = 4 * 1024 * 1024
_PEEK_BYTES = 64 * 1024

_RECORD = re.compile(RECORD_PATTERN.encode())
_UNCLOSED_RECORD = re.compile(UNCLOSED_RECORD_PATTERN.encode())

_SCAN_RESULT_TYPE = pa.struct(
    {"start": pa.int64(), "records": pa.int64(), "ends_quoted": pa.bool_()}
)
_RANGE_SCAN_SCHEMA = pa.schema(
    {
        "unquoted": _SCAN_RESULT_TYPE,
        "quoted": _SCAN_RESULT_TYPE,
        "lines": pa.list_(pa.int64()),
        "is_text": pa.bool_(),
    }
)
_HEADER_SCHEMA = pa.schema({"header": pa.string()})
_BLOCK_SCHEMA = pa.schema(
    {"header": pa.string(), "text": pa.string(), "error": pa.string()}
)


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the offset of the first line starting at or after ``offset``, or the file size if there is none."""
    if offset == 0:
        return (
            len(codecs.BOM_UTF8)
            if file.read_at(len(codecs.BOM_UTF8), 0) == codecs.BOM_UTF8
            else 0
        )
    for position in range(offset - 1, file.size(), _PEEK_BYTES):
        if (line_end := file.read_at(_PEEK_BYTES, position).find(b"\n")) >= 0:
            return position + line_end + 1
    return file.size()


def _scan_lines(chunk: bytes, offset: int, starts_quoted: bool) -> dict:
    """Return the first offset and count of records starting in ``chunk``, and whether it ends inside quotes."""
    text = b'"' + chunk if starts_quoted else chunk
    records = list(_RECORD.finditer(text))
    new_records = records[starts_quoted:]
    return {
        "start": (
            offset + new_records[0].start() - starts_quoted if new_records else offset
        ),
        "records": len(new_records),
        "ends_quoted": bool(records and _UNCLOSED_RECORD.match(records[-1][0])),
    }


def _scan_range(byte_range: dict) -> Iterator[pa.RecordBatch]:
    with storage.open_file(byte_range["path"]) as file:
        start = _find_line_start(file, byte_range["begin"])
        chunk = file.read_at(_find_line_start(file, byte_range["end"]) - start, start)
    scan_results = {
        "unquoted": _scan_lines(chunk, start, False),
        "quoted": _scan_lines(chunk, start, True),
    }
    is_utf8 = len(chunk.decode(errors="ignore").encode()) == len(chunk)
    yield single_row_batch(
        _RANGE_SCAN_SCHEMA,
        **scan_results,
        lines=[start, start + len(chunk)],
        is_text=is_utf8,
    )


def _ranges_to_blocks(ranges: pd.DataFrame) -> pd.DataFrame:
    """Convert one file's range summaries into blocks aligned to record boundaries.

    If the file is not valid UTF-8, only the first invalid block is returned. An unclosed quote would turn the
    rest of the file into a single record, so that record is truncated at the end of the range in which it starts.
    """
    file_info = ranges.iloc[0]
    block_rows = []
    in_quotes = False
    row_no = 0
    for summary in ranges.sort_values("begin").itertuples():
        start, end = summary.lines
        if not summary.is_text:
            return pd.DataFrame(
                [
                    {
                        "path": file_info["path"],
                        "start": start,
                        "end": end,
                        "first_row_no": 0,
                    }
                ]
            )
        scan_result = summary.quoted if in_quotes else summary.unquoted
        if scan_result["records"]:
            block_rows.append((scan_result["start"], row_no, end))
        in_quotes = scan_result["ends_quoted"]
        row_no = row_no + scan_result["records"]
    blocks = pd.DataFrame(
        block_rows or [(0, 0, 0)], columns=["start", "first_row_no", "end"]
    )
    last_end = blocks["end"].iloc[-1] if in_quotes else file_info["size_bytes"]
    return blocks.assign(
        path=file_info["path"], end=blocks["start"].shift(-1, fill_value=last_end)
    )


def _split_files(files: DataFrame, block_bytes: int) -> DataFrame:
    start_offsets = F.sequence(F.lit(0), F.col("size_bytes") - 1, F.lit(block_bytes))
    ranges = files.select("path", "size_bytes", F.explode(start_offsets).alias("begin"))
    ranges = repartition_by_size(
        ranges.withColumn("end", F.col("begin") + block_bytes),
        F.lit(block_bytes),
        ["path", "begin"],
    )
    blocks = (
        flat_map_files(ranges, _scan_range, _RANGE_SCAN_SCHEMA)
        .groupBy("path")
        .applyInPandas(
            _ranges_to_blocks,
            "path string, start bigint, end bigint, first_row_no bigint",
        )
    )
    return files.join(never_broadcast(materialize(blocks)), "path")


def _read_first_record(file: pa.NativeFile) -> str | None:
    """Return the file's first record, or ``None`` if it is missing or incomplete."""
    start = _find_line_start(file, 0)
    read_size = _PEEK_BYTES
    while True:
        chunk = file.read_at(read_size, start)
        record = _RECORD.search(chunk)
        if len(chunk) < read_size or (record and record.end() < read_size):
            return (
                record[0].decode(errors="replace")
                if record and not _UNCLOSED_RECORD.match(record[0])
                else None
            )
        read_size *= 4


def _read_header(listed: dict) -> Iterator[pa.RecordBatch]:
    with storage.open_file(listed["path"]) as file:
        yield single_row_batch(_HEADER_SCHEMA, header=_read_first_record(file))


def _read_block(block: dict) -> Iterator[pa.RecordBatch]:
    with storage.open_file(block["path"]) as file:
        start = block["start"] or _find_line_start(file, 0)
        try:
            text = file.read_at(block["end"] - start, start).decode()
        except UnicodeDecodeError as error:
            yield single_row_batch(
                _BLOCK_SCHEMA, error=f"byte {start + error.start} is not UTF-8"
            )
        else:
            yield single_row_batch(
                _BLOCK_SCHEMA, header=_read_first_record(file), text=text
            )


def with_headers(files: DataFrame) -> DataFrame:
    """Add a ``header`` column to a listing of UTF-8 files, reading only the start of each file."""
    return flat_map_files(
        repartition_by_size(files, F.least("size_bytes", F.lit(_PEEK_BYTES))),
        _read_header,
        _HEADER_SCHEMA,
    )


def read_text_blocks(
    files: DataFrame,
    block_bytes: int = BYTES_PER_BLOCK,
    sizes: Sequence[Row] | None = None,
) -> DataFrame:
    """Read the listed UTF-8 files as record-aligned blocks, preserving the listing's columns.

    Each block has its ``text``, the row number of its first record (``first_row_no``) and its file's
    ``header`` (record 0). Every file yields at least one block; a file with invalid UTF-8 yields a single block
    with an ``error``. ``sizes`` is an optional precomputed ``collect_size_stats`` result for the listing.
    """
    sizes = collect_size_stats(files, F.col("size_bytes")) if sizes is None else sizes
    is_large = F.col("size_bytes") > block_bytes
    zero = F.lit(0).cast("bigint")
    blocks = files.where(~is_large).withColumns(
        {"start": zero, "end": F.col("size_bytes"), "first_row_no": zero}
    )
    if any(stats.largest > block_bytes for stats in sizes):
        blocks, sizes = (
            blocks.unionByName(_split_files(files.where(is_large), block_bytes)),
            None,
        )
    blocks = repartition_by_size(
        blocks, F.col("end") - F.col("start"), ["path", "start"], sizes
    )
    return flat_map_files(blocks, _read_block, _BLOCK_SCHEMA).drop("start", "end")


def parse_text_records(blocks: DataFrame, **header_exprs: Column) -> DataFrame:
    """Parse blocks into one row per record, with ``row_no``, ``cells``, ``fault`` and ``detail``.

    Every file has a record 0, whose ``fault`` reports a missing header. ``detail`` holds a malformed record's raw text.
    ``header_exprs`` adds columns computed once per block from the file's ``header_cells`` and ``column_names``.
    """
    # A map lookup by sign references cells only once, so filtering on fault splits each record only once.
    field_count_errors = F.create_map(
        F.lit(-1.0), F.lit("too_few_fields"), F.lit(1.0), F.lit("too_many_fields")
    )
    fault = (
        F.when(F.col("error").isNotNull(), "not_utf8")
        .when(F.col("width").isNull(), "no_header")
        .when(has_unclosed_quote(F.col("record")), "unclosed_quote")
        .otherwise(
            F.try_element_at(
                field_count_errors, F.sign(F.size("cells") - F.col("width"))
            )
        )
    )
    return (
        blocks.withColumn("header_cells", split_cells(F.col("header")))
        .withColumn("column_names", column_names(F.col("header_cells")))
        .withColumns({"width": F.array_size("column_names"), **header_exprs})
        .select(
            "*",
            F.posexplode_outer(split_records(F.col("text"))).alias(
                "position", "record"
            ),
        )
        .withColumn("row_no", F.col("first_row_no") + F.coalesce("position", F.lit(0)))
        .withColumn("cells", split_cells(F.col("record")))
        .withColumn("fault", fault)
        .withColumn(
            "detail", F.when(F.col("fault").isNotNull(), F.coalesce("error", "record"))
        )
        .drop(
            "header",
            "header_cells",
            "column_names",
            "width",
            "text",
            "error",
            "first_row_no",
            "position",
            "record",
        )
    )
