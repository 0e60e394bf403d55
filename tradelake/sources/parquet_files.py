"""Read incoming Parquet files as numbered string records, preserving each file's column names.

Spark's reader applies one schema to all files in a scan and fails on a corrupt file. Like workbooks, these files
have schema drift, and corrupt ones must be reported, so each file is read as a single-sheet workbook.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tradelake.sources import storage
from tradelake.sources.folders import (
    repartition_by_size,
    single_row_batch,
    flat_map_files,
    read_all_or_raise,
)
from tradelake.sources.workbooks import (
    BLOCK_SCHEMA,
    ROWS_PER_BLOCK,
    format_error,
    explode_sheet_records,
)


def _cast_to_string(column: pa.Array) -> pa.Array:
    """Cast a column to strings, replacing empty strings with null."""
    if pa.types.is_nested(column.type):
        column = pa.array(
            [None if value is None else str(value) for value in column.to_pylist()],
            pa.string(),
        )
    strings = column.cast(pa.string())
    strings.validate(full=True)
    return pc.if_else(pc.equal(strings, ""), None, strings)


def _iter_blocks(file: pa.NativeFile) -> Iterator[pa.RecordBatch]:
    parquet_file, row_no = pq.ParquetFile(file), 1
    header = parquet_file.schema_arrow.names
    yield single_row_batch(BLOCK_SCHEMA, header=header, first_row_no=0, rows=[header])
    for batch in parquet_file.iter_batches(ROWS_PER_BLOCK, use_threads=False):
        cells = pa.concat_arrays([_cast_to_string(column) for column in batch.columns])
        row_major_cells = cells.take(
            np.arange(len(cells)).reshape(len(header), -1).T.ravel()
        )
        rows = pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * len(header), row_major_cells
        )
        block = single_row_batch(BLOCK_SCHEMA, header=header, first_row_no=row_no)
        yield block.set_column(
            BLOCK_SCHEMA.get_field_index("rows"),
            "rows",
            pa.ListArray.from_arrays([0, len(rows)], rows),
        )
        row_no += len(batch)


def _decode_file(listed: dict) -> Iterable[pa.RecordBatch]:
    with storage.open_file(listed["path"]) as file:
        try:
            blocks = read_all_or_raise(lambda: _iter_blocks(file))
        except (pa.ArrowException, OSError, ValueError) as error:
            blocks = [
                single_row_batch(
                    BLOCK_SCHEMA, first_row_no=0, error=format_error(error)
                )
            ]
        yield from blocks


def read_parquet_records(
    listing_df: DataFrame, sizes: Sequence[Row] | None = None, **from_header: Column
) -> DataFrame:
    """Read the listed Parquet files into records using ``explode_sheet_records``.

    A file that fails to decode at any point produces only an error record.
    """
    blocks_df = flat_map_files(
        repartition_by_size(listing_df, F.col("size_bytes"), sizes=sizes),
        _decode_file,
        BLOCK_SCHEMA,
    )
    return explode_sheet_records(blocks_df, "unreadable_parquet", **from_header).drop(
        "sheet_no", "sheet_name"
    )
