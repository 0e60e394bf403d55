"""Streaming ingestion of incoming files."""

import os
import posixpath
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.jobs.discovery import (
    DATA_EXTENSIONS,
    admit_by_checksum,
    data_files,
    fingerprint_files,
    list_landing,
)
from tradelake.jobs.run import process_new_files
from tradelake.lake import Lake
from tradelake.session import default_settings
from tradelake.sources import storage
from tradelake.streaming.runner import FILES_PER_BATCH, run_stream, watch_folder

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
LISTING_COLUMNS = ("file_name", "path", "size_bytes")
FILES_PER_LISTING_TASK = 200


def watch_landing(
    lake: Lake,
    landing_dir: str | os.PathLike | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    formats: Sequence[str] = DATA_EXTENSIONS,
) -> None:
    """Stream new files from the landing folder through the bronze, silver, quality and gold stages.

    Spark's file source skips empty files and names starting with a dot or underscore. These files contribute
    no rows, so they are listed and reported once per stream start rather than in every micro-batch.
    """
    folder = storage.qualify_path(lake.spark, landing_dir or lake.landing)
    storage.make_folder(folder)
    file_stream = watch_folder(
        lake.spark, folder, BINARY_FILE_SCHEMA, files_per_batch, "binaryFile"
    )
    listing_df = file_stream.select(
        F.substring_index("path", "/", -1), "path", "length"
    ).toDF(*LISTING_COLUMNS)
    top_level_path = F.concat_ws(
        "/",
        F.lit(posixpath.normpath(folder.partition(":")[2]).lstrip("/")),
        "file_name",
    )

    is_skipped = (F.col("size_bytes") == 0) | F.col("file_name").rlike(r"\A[._]")
    pending_skipped = [
        list_landing(lake.spark, folder).filter(is_skipped).select(*LISTING_COLUMNS)
    ]

    def process_batch(files: DataFrame) -> None:
        if pending_skipped:
            files = files.unionByName(
                pending_skipped.pop().join(files, "file_name", "left_anti")
            )
        process_new_files(lake, data_files(files), formats=formats)

    # Spark lists each file in a micro-batch again, using one task per file by default.
    num_tasks = max(
        lake.spark.sparkContext.defaultParallelism,
        files_per_batch // FILES_PER_LISTING_TASK,
    )
    with default_settings(
        lake.spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks)},
    ):
        run_stream(
            lake,
            "landing",
            listing_df.filter(F.col("path").endswith(top_level_path)),
            process_batch,
            every,
        )
    if pending_skipped:
        process_batch(pending_skipped.pop())


def keep_checksum_index(lake: Lake, files: DataFrame, every: str | None = None) -> None:
    """Deduplicate a stream of files by checksum, regardless of file name, using the persisted index as state."""
    run_stream(
        lake,
        "checksum_index",
        fingerprint_files(files),
        partial(admit_by_checksum, lake.file_index),
        every,
    )
