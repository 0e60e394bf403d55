"""Convert workbooks to pipe-delimited text for tools that cannot open them."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.delimited import join_records
from tradelake.functions.fingerprints import file_fingerprint
from tradelake.functions.paths import safe_join_path
from tradelake.lake import Lake
from tradelake.operators.joins import never_broadcast
from tradelake.operators.lineage import materialize
from tradelake.sources.delimited import read_text_blocks, parse_text_records
from tradelake.sources.folders import list_files, read_files, write_files
from tradelake.sources.tables import Table
from tradelake.sources.workbooks import filter_workbooks, read_sheets

log = logging.getLogger(__name__)


def conversion_log_table(lake: Lake) -> Table:
    """Return the conversion log table, with the workbook checksum and any read error for each attempt."""
    schema = "file_name string, checksum_sha256 string, path string, error string, converted_at timestamp"
    return lake.table("metadata/conversions", schema)


def get_latest_conversions(lake: Lake) -> DataFrame:
    """Return the latest conversion log entry for each workbook."""
    latest = F.max_by(F.struct("checksum_sha256", "path", "error"), "converted_at")
    return (
        conversion_log_table(lake)
        .read()
        .groupBy("file_name")
        .agg(latest.alias("last"))
        .select("file_name", "last.*")
    )


def _find_unconverted_workbooks(lake: Lake, listing: DataFrame) -> DataFrame:
    """Return the listed workbooks that are new or changed since their last conversion, with their checksums."""
    workbooks = read_files(
        filter_workbooks(listing).select("file_name", "path", "size_bytes")
    )
    hashed = workbooks.withColumns(file_fingerprint(F.col("content"))).drop("content")
    return materialize(
        hashed.join(
            get_latest_conversions(lake), ["file_name", "checksum_sha256"], "left_anti"
        )
    )


def convert_workbooks(lake: Lake, listing: DataFrame) -> DataFrame:
    """Convert the first sheet of each listed workbook that is new or changed; return the new log entries."""
    blocks = read_sheets(
        _find_unconverted_workbooks(lake, listing), max_sheets=1
    ).select(
        "file_name",
        "checksum_sha256",
        safe_join_path(lake.converted, F.concat("file_name", F.lit(".csv"))).alias(
            "path"
        ),
        "error",
        "first_row_no",
        "is_split",
        join_records(F.col("rows"), "|").alias("content"),
    )
    # Each file is written by a single task, so stream a split workbook's serialized blocks through one partition.
    repartitioned = (
        blocks.filter("is_split")
        .repartition("path")
        .sortWithinPartitions("path", "first_row_no")
    )
    written = write_files(blocks.filter(~F.col("is_split")).unionByName(repartitioned))
    entries = written.filter(F.col("first_row_no") == 0).drop(
        "first_row_no", "is_split"
    )
    attempted_count, unreadable_count = entries.agg(
        F.count("*"), F.count("error")
    ).first()
    if attempted_count:
        conversion_log_table(lake).append(
            entries.withColumn("converted_at", F.current_timestamp()).hint("rebalance")
        )
    if unreadable_count:
        log.warning(
            "%d workbooks are unreadable; see %s",
            unreadable_count,
            conversion_log_table(lake).path,
        )
    return entries


def read_converted(lake: Lake) -> DataFrame:
    """Read the converted files as ``cells`` per workbook and ``row_no``; the header is row 0."""
    successful = (
        get_latest_conversions(lake)
        .filter(F.col("error").isNull())
        .select("file_name", "path")
    )
    files = never_broadcast(
        list_files(lake.spark, [lake.converted]).select("path", "size_bytes")
    )
    records = parse_text_records(
        read_text_blocks(materialize(files.join(successful, "path")))
    )
    return records.filter(F.col("cells").isNotNull()).select(
        "file_name", "row_no", "cells"
    )
