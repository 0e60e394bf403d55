"""Queries over landing files, workbooks and delimited bronze files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.periods import parse_file_period
from tradelake.jobs.bronze import load_sheets, quarantine_bronze
from tradelake.jobs.conversion import convert_workbooks, read_converted
from tradelake.jobs.discovery import (
    admit_by_checksum,
    fingerprint_files,
    build_ingest_queue,
    list_landing,
)
from tradelake.jobs.ingest import (
    PERIOD_COLUMNS,
    SAMPLE_ROWS,
    preview_file_name,
    write_previews,
)
from tradelake.jobs.run import ingest
from tradelake.operators.lineage import materialize
from tradelake.plans.snapshot import Snapshot, snapshot_path
from tradelake.sources.workbooks import (
    filter_workbooks,
    decode_sheet_blocks,
    explode_sheet_records,
)


def discover_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List landing files whose names have not been ingested yet, in processing order."""
    snapshot = Snapshot(spark, data_dir)
    snapshot.unpack_landing(names_only=True)
    snapshot.restore("processed_files", snapshot.lake.file_index)
    return build_ingest_queue(
        spark, snapshot.lake.landing, snapshot.lake.file_index.read()
    )


def file_name_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each landing file name into a reporting month or a rejection reason."""
    file_names = Snapshot(spark, data_dir).table("landing_files").select("file_name")
    return file_names.withColumns(parse_file_period(F.col("file_name")))


def upsert_checksum_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify landing files by checksum and upsert new and changed files into the index."""
    snapshot = Snapshot(spark, data_dir)
    snapshot.restore("processed_files", snapshot.lake.file_index)
    return admit_by_checksum(
        snapshot.lake.file_index, fingerprint_files(snapshot.table("landing_files"))
    )


def ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each workbook with a valid file name into its bronze month partition and return the ingest records."""
    snapshot = Snapshot(spark, data_dir)
    snapshot.unpack_landing()
    sheets = F.transform("sheets", lambda sheet: sheet.dropFields("sample_path")).alias(
        "sheets"
    )
    records = ingest(snapshot.lake, snapshot.lake.landing)
    return records.select(
        "source_name",
        *PERIOD_COLUMNS,
        "checksum_sha256",
        "size_bytes",
        sheets,
        "sheets_error"
    )


def workbooks_to_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each workbook's first sheet to pipe-delimited text and return the cells read from the output."""
    snapshot = Snapshot(spark, data_dir)
    snapshot.unpack_landing()
    convert_workbooks(snapshot.lake, list_landing(spark, snapshot.lake.landing))
    return read_converted(snapshot.lake)


def sheet_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a preview of each sheet's first 50 data rows and return those rows."""
    snapshot = Snapshot(spark, data_dir)
    workbooks = filter_workbooks(snapshot.spread_table("landing_files")).select(
        "file_name", "content"
    )
    samples = materialize(decode_sheet_blocks(workbooks, max_rows=SAMPLE_ROWS))
    write_previews(snapshot.lake, samples)
    preview_name = preview_file_name(F.col("sheet_name")).alias("preview_name")
    data_rows = explode_sheet_records(samples).filter(F.col("row_no") > 0)
    return data_rows.select(
        "file_name",
        "sheet_no",
        F.col("row_no").cast("int"),
        "sheet_name",
        preview_name,
        "cells",
    )


def load_all_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lines from all workbook sheets into one table and return a per-sheet summary."""
    snapshot = Snapshot(spark, data_dir)
    snapshot.unpack_landing()
    return load_sheets(snapshot.lake, list_landing(spark, snapshot.lake.landing))


def quarantine_delimited_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine delimited files and records that cannot be loaded, and return them with their rejection reasons."""
    snapshot = Snapshot(spark, data_dir)
    rejects = quarantine_bronze(snapshot.lake, snapshot.unpack_bronze())
    return rejects.withColumn("file_path", snapshot_path(F.col("file_path"))).drop(
        "detail"
    )
