"""Read Excel workbooks into DataFrames.

Python only parses a sheet's XML into blocks of rows; Spark does the rest. Usually one task decodes
a whole workbook. A workbook large enough to cause a straggler is split across several tasks, each of which
decompresses it (fast) and parses only its own range of rows (slow).
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tradelake.functions.headers import column_names
from tradelake.functions.paths import extension
from tradelake.operators.joins import lookup
from tradelake.operators.lineage import materialize
from tradelake.sources import storage
from tradelake.sources.folders import (
    repartition_by_size,
    collect_size_stats,
    single_row_batch,
    flat_map_files,
    read_all_or_raise,
)
from tradelake.sources.xlsx import DECODING_ERRORS, Workbook

ROWS_PER_BLOCK = 2000

# Every part repeats the decompression, so smaller parts or more of them would not be faster.
SMALLEST_PART_BYTES = 1024 * 1024
MAX_PARTS = 32

# A workbook over twice this size is split across tasks regardless of how many other workbooks there are.
MAX_PART_BYTES = 32 * 1024 * 1024

BLOCK_SCHEMA = pa.schema(
    {
        "sheet_no": pa.int32(),
        "sheet_name": pa.string(),
        "header": pa.list_(pa.string()),
        "first_row_no": pa.int64(),
        "rows": pa.list_(pa.list_(pa.string())),
        "error": pa.string(),
    }
)
INVENTORY_FIELDS = {
    "sheets": pa.list_(
        pa.struct({"sheet_name": pa.string(), "sample_rows": pa.int64()})
    ),
    "sheets_error": pa.string(),
}


def _iter_blocks(
    workbook: Workbook,
    part: int,
    num_parts: int,
    max_sheets: int | None,
    max_rows: int | None,
) -> Iterator[dict]:
    for sheet_no, (sheet_name, member) in enumerate(workbook.sheets[:max_sheets], 1):
        sheet = {"sheet_no": sheet_no, "sheet_name": sheet_name}
        header = workbook.header(member) if num_parts > 1 else None
        rows = islice(
            workbook.rows(member, part, num_parts),
            None if max_rows is None else max_rows + 1,
        )
        for index, block in enumerate(batched(rows, ROWS_PER_BLOCK)):
            header = header or block[0]
            yield sheet | {
                "header": header,
                "first_row_no": index * ROWS_PER_BLOCK,
                "rows": block,
            }
        if header is None and part == 0:
            yield sheet | {"first_row_no": 0, "rows": []}
    # Validate the sheets that were not fully decoded: corruption anywhere makes the whole workbook unreadable.
    if part == 0:
        decoded_sheets = workbook.sheets[:max_sheets] if max_rows is None else []
        for _, member in workbook.sheets[len(decoded_sheets) :]:
            workbook.check(member)


def format_error(error: Exception) -> str:
    """Format an exception as the error message stored in a reject or other record."""
    return f"{type(error).__name__}: {error}"


def _decode_file(
    file: dict, max_sheets: int | None, max_rows: int | None
) -> Iterable[pa.RecordBatch]:
    """Return all of a file's blocks, or a single error block if decoding fails at any point."""
    content = file["content"] if "content" in file else storage.read_bytes(file["path"])
    read_args = file.get("part", 0), file.get("parts", 1), max_sheets, max_rows
    try:
        return read_all_or_raise(
            lambda: (
                single_row_batch(BLOCK_SCHEMA, **block)
                for block in _iter_blocks(Workbook(content), *read_args)
            )
        )
    except DECODING_ERRORS as error:
        return [
            single_row_batch(BLOCK_SCHEMA, first_row_no=0, error=format_error(error))
        ]


def inspect_workbook(content: bytes, max_rows: int) -> dict:
    """Return a workbook's ``INVENTORY_FIELDS``: sheets with row counts capped at ``max_rows``, or the decoding error."""
    try:
        workbook, sheets = Workbook(content), []
        for name, member in workbook.sheets:
            workbook.check(member)
            sample_rows = sum(1 for _ in islice(workbook.rows(member), 1, max_rows + 1))
            sheets.append({"sheet_name": name, "sample_rows": sample_rows})
    except DECODING_ERRORS as error:
        return {"sheets": [], "sheets_error": format_error(error)}
    return {"sheets": sheets}


def filter_workbooks(files: DataFrame) -> DataFrame:
    """Keep files with an ``.xlsx`` extension (case-insensitive)."""
    return files.filter(extension(F.col("file_name")) == "xlsx")


def decode_sheet_blocks(
    files: DataFrame, max_sheets: int | None = None, max_rows: int | None = None
) -> DataFrame:
    """Decode each file from ``content`` (or ``path`` if absent) into blocks of sheet rows, keeping its other columns.

    A block has ``sheet_no``, ``sheet_name``, the sheet's ``header``, and ``rows`` numbered from
    ``first_row_no``; the header is row 0. An empty sheet yields one block with no rows, and an unreadable
    workbook yields one block with only its ``error``. ``max_rows`` limits the data rows, for previews.
    """
    return flat_map_files(
        files,
        partial(_decode_file, max_sheets=max_sheets, max_rows=max_rows),
        BLOCK_SCHEMA,
    )


def _read_in_parts(
    listing: DataFrame, part_bytes: float, max_sheets: int | None
) -> tuple[DataFrame, DataFrame]:
    """Decode workbooks in parallel parts. Return the blocks and a listing of the workbooks that failed."""
    parts = listing.withColumn(
        "parts", F.least(F.ceil(F.col("size_bytes") / part_bytes), F.lit(MAX_PARTS))
    )
    parts = parts.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    blocks = materialize(
        decode_sheet_blocks(
            repartition_by_size(
                parts, F.col("size_bytes") / F.col("parts"), ["path", "part"]
            ),
            max_sheets,
        )
    )

    # Row numbers restart at 0 in each part, so offset them by the row count of the preceding parts.
    cumulative_rows = F.sum("rows").over(
        Window.partitionBy("path", "sheet_no").orderBy("part")
    )
    file_failed = F.bool_or("failed").over(Window.partitionBy("path"))
    offsets = materialize(
        blocks.groupBy("path", "sheet_no", "part")
        .agg(
            F.sum(F.size("rows")).alias("rows"),
            F.bool_or(F.col("error").isNotNull()).alias("failed"),
        )
        .select(
            "path",
            "sheet_no",
            "part",
            (cumulative_rows - F.col("rows")).alias("offset"),
            file_failed.alias("failed"),
        )
    )
    renumbered_blocks = (
        lookup(blocks, offsets.filter(~F.col("failed")), ["path", "sheet_no", "part"])
        .withColumn("first_row_no", F.col("first_row_no") + F.col("offset"))
        .drop("part", "parts", "offset", "failed")
    )
    return renumbered_blocks, listing.join(
        offsets.filter("failed"), "path", "left_semi"
    )


def read_sheets(
    listing: DataFrame,
    max_sheets: int | None = None,
    sizes: Sequence[Row] | None = None,
) -> DataFrame:
    """Run ``decode_sheet_blocks`` on the listed workbooks, balancing tasks even when file sizes are skewed.

    A workbook's blocks are contiguous in one partition unless ``is_split`` is true. ``sizes`` is an
    optional precomputed result of ``collect_size_stats`` for the listing.
    """

    def read_unsplit(files: DataFrame, sizes: Sequence[Row] | None = None) -> DataFrame:
        partitioned_files = repartition_by_size(files, F.col("size_bytes"), sizes=sizes)
        return decode_sheet_blocks(partitioned_files, max_sheets).withColumn(
            "is_split", F.lit(False)
        )

    sizes = collect_size_stats(listing, F.col("size_bytes")) if sizes is None else sizes
    bytes_per_core = (
        sum(stats.bytes for stats in sizes)
        / listing.sparkSession.sparkContext.defaultParallelism
    )
    part_bytes = min(max(bytes_per_core / 2, SMALLEST_PART_BYTES), MAX_PART_BYTES)
    if all(stats.largest <= 2 * part_bytes for stats in sizes):
        return read_unsplit(listing, sizes)
    is_large = F.col("size_bytes") > 2 * part_bytes
    blocks, unsplittable_files = _read_in_parts(
        listing.filter(is_large), part_bytes, max_sheets
    )
    remaining_files = materialize(
        listing.filter(~is_large).unionByName(unsplittable_files)
    )
    return blocks.withColumn("is_split", F.lit(True)).unionByName(
        read_unsplit(remaining_files)
    )


def explode_sheet_records(
    blocks: DataFrame,
    unreadable_fault: str = "unreadable_workbook",
    **header_exprs: Column,
) -> DataFrame:
    """Explode blocks into one record per sheet row, with ``row_no``, ``cells``, ``fault`` and ``detail``.

    Every sheet and every unreadable workbook has a record 0, whose ``fault`` flags a read error or missing header.
    ``header_exprs`` adds columns derived from ``header_cells`` and ``column_names``, evaluated once per block.
    """
    fault = F.when(F.col("error").isNotNull(), unreadable_fault).when(
        F.col("header").isNull(), "no_header"
    )
    return (
        blocks.withColumns(
            {
                "header_cells": F.col("header"),
                "column_names": column_names(F.col("header")),
            }
        )
        .withColumns({"fault": fault, **header_exprs})
        .select("*", F.posexplode_outer("rows").alias("position", "cells"))
        .withColumn("row_no", F.col("first_row_no") + F.coalesce("position", F.lit(0)))
        .withColumnRenamed("error", "detail")
        .drop(
            "header",
            "header_cells",
            "column_names",
            "rows",
            "first_row_no",
            "position",
            "is_split",
        )
    )
