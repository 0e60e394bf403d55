"""Ingest files into bronze: an unmodified copy, a JSON metadata record and optional previews."""

import hashlib
import logging
import os
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.delimited import join_records
from tradelake.functions.paths import safe_join_path
from tradelake.functions.periods import parse_file_period
from tradelake.lake import Lake
from tradelake.operators.lineage import materialize
from tradelake.operators.months import collect_months
from tradelake.schema import MONTH
from tradelake.session import run_concurrently
from tradelake.sources import storage
from tradelake.sources.folders import (
    repartition_by_size,
    list_files,
    single_row_batch,
    flat_map_files,
    write_files,
)
from tradelake.sources.tables import Table
from tradelake.sources.workbooks import (
    INVENTORY_FIELDS,
    filter_workbooks,
    decode_sheet_blocks,
    inspect_workbook,
)

log = logging.getLogger(__name__)

SAMPLE_ROWS = 50
MAX_PREVIEW_SHEET_NAME_LENGTH = 30

PERIOD_COLUMNS = ("year", "month", "yyyymm", "friendly_label")

_COPY_RESULT_SCHEMA = pa.schema(
    {"checksum_sha256": pa.string(), "size_bytes": pa.int64(), **INVENTORY_FIELDS}
)


def rejected_file_names_table(lake: Lake) -> Table:
    """Return the quarantine table of rejected file names and their rejection reasons."""
    return lake.table("quarantine/file_names", "file_name string, reason string")


def preview_file_name(sheet_name: Column) -> Column:
    """Build the preview file name for a sheet."""
    return F.concat(
        F.lit("sample_"),
        F.translate(sheet_name.substr(1, MAX_PREVIEW_SHEET_NAME_LENGTH), " ", "_"),
        F.lit(".csv"),
    )


def _preview_path(lake: Lake, sheet_no: Column, sheet_name: Column) -> Column:
    """Build a preview path: one folder per workbook and sheet to avoid collisions, outside bronze so silver skips it."""
    return safe_join_path(
        lake.previews,
        F.col("file_name"),
        sheet_no.cast("string"),
        preview_file_name(sheet_name),
    )


def write_previews(lake: Lake, blocks: DataFrame) -> None:
    """Write each sheet's sampled blocks as a CSV file with a header."""
    path = _preview_path(lake, F.col("sheet_no"), F.col("sheet_name"))
    sheets = blocks.filter(F.col("error").isNull())
    write_files(
        sheets.select(
            path.alias("path"), join_records(F.col("rows"), ",").alias("content")
        )
    )


def _report_rejected_names(lake: Lake, rejected_files: DataFrame) -> None:
    quarantine_table = rejected_file_names_table(lake)
    new_rejects = rejected_files.join(quarantine_table.read(), "file_name", "left_anti")
    if count := new_rejects.count():
        quarantine_table.append(new_rejects.hint("rebalance"))
        log.warning(
            "%d files were rejected for their name; see %s",
            count,
            quarantine_table.path,
        )


def accept_names(
    lake: Lake, files: DataFrame, formats: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return validly named files with their reporting period, and the distinct months. Report each invalid name once."""
    parsed_files = materialize(
        files.withColumns(parse_file_period(F.col("file_name"), formats))
    )
    is_valid = F.col("verdict") == "ok"
    accepted_files = parsed_files.filter(is_valid).drop("verdict")
    months, _ = run_concurrently(
        lake.spark,
        lambda: collect_months(accepted_files.withColumnRenamed("yyyymm", MONTH)),
        lambda: _report_rejected_names(
            lake,
            parsed_files.filter(~is_valid).select(
                "file_name", F.col("verdict").alias("reason")
            ),
        ),
    )
    return accepted_files, months


def bronze_path(lake: Lake) -> Column:
    """Build the bronze destination path for an accepted file."""
    return safe_join_path(lake.bronze, F.col("yyyymm"), F.col("file_name"))


def _copy_and_inspect_file(file: dict, sample_rows: int) -> list[pa.RecordBatch]:
    """Copy a file to its ``dest_path``, computing its checksum and sheet inventory from the same read."""
    checksum = hashlib.sha256()
    inventory = {"sheets": []}

    def hash_chunks(chunks: Iterator[bytes]) -> Iterator[bytes]:
        for chunk in chunks:
            checksum.update(chunk)
            yield chunk

    with storage.open_file(file["path"]) as source:
        chunks = iter(
            partial(source.read, min(source.size(), storage.COPY_BUFFER_BYTES)), b""
        )
        if file["file_name"].lower().endswith(".xlsx"):
            content = source.read()
            chunks, inventory = iter([content]), inspect_workbook(content, sample_rows)
        storage.write_bytes(file["dest_path"], hash_chunks(chunks))
        return [
            single_row_batch(
                _COPY_RESULT_SCHEMA,
                checksum_sha256=checksum.hexdigest(),
                size_bytes=source.tell(),
                **inventory,
            )
        ]


def _build_ingest_records(
    lake: Lake, copy_results: DataFrame, keep_samples: bool, sample_rows: int
) -> DataFrame:
    def with_sample_path(sheet: Column, index: Column) -> Column:
        path = _preview_path(lake, index + 1, sheet["sheet_name"])
        return sheet.withField(
            "sample_path", path if keep_samples else F.lit(None).cast("string")
        )

    utc_now = F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
    return copy_results.select(
        F.col("file_name").alias("source_name"),
        F.col("path").alias("source_path"),
        "dest_path",
        "checksum_sha256",
        "size_bytes",
        F.date_format(utc_now, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("ingest_ts"),
        *PERIOD_COLUMNS,
        F.transform("sheets", with_sample_path).alias("sheets"),
        "sheets_error",
    )


def land(
    lake: Lake,
    accepted_files: DataFrame,
    keep_samples: bool = False,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Copy accepted files to their bronze month folders, then write and return one ingest record per file.

    The copy, checksum and sheet inventory come from a single read, so the record matches the stored file.
    An unreadable workbook is still copied, with the error in its record. Re-ingesting overwrites file and record.
    """
    source_files = repartition_by_size(
        accepted_files.select("file_name", "path", "size_bytes", *PERIOD_COLUMNS),
        F.col("size_bytes"),
    )
    if keep_samples:
        write_previews(
            lake,
            decode_sheet_blocks(
                filter_workbooks(source_files).select("file_name", "path"),
                max_rows=sample_rows,
            ),
        )

    source_files = source_files.withColumn("dest_path", bronze_path(lake))
    copy_results = flat_map_files(
        source_files,
        partial(_copy_and_inspect_file, sample_rows=sample_rows),
        _COPY_RESULT_SCHEMA,
    )
    records = _build_ingest_records(lake, copy_results, keep_samples, sample_rows)
    json_file_columns = {
        "path": safe_join_path(
            lake.ingest_records,
            F.col("yyyymm"),
            F.concat("source_name", F.lit("_metadata.json")),
        ),
        "content": F.to_json(F.struct(*records.columns), {"ignoreNullFields": "false"}),
    }
    return write_files(records.withColumns(json_file_columns)).drop("path")


def list_source(lake: Lake, source: str | os.PathLike) -> DataFrame:
    """List a user-supplied file or folder. Raise ``FileNotFoundError`` if it does not exist."""
    path = storage.qualify_path(lake.spark, source)
    if not storage.exists(path):
        raise FileNotFoundError(f"no such file or folder: {path}")
    return list_files(lake.spark, [path])
