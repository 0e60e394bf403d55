"""Discover new landing files by name or by checksum."""

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.fingerprints import file_fingerprint
from tradelake.functions.paths import extension
from tradelake.functions.periods import parse_file_period
from tradelake.operators.joins import lookup, never_broadcast
from tradelake.operators.lineage import materialize
from tradelake.operators.ordering import with_rank
from tradelake.sources import storage
from tradelake.sources.folders import list_files, read_files
from tradelake.sources.tables import Table

# File extensions treated as data in the landing folder.
DATA_EXTENSIONS = ("xlsx", "csv", "parquet")


def data_files(files: DataFrame) -> DataFrame:
    """Add a lowercase ``extension`` column and keep the files that match ``DATA_EXTENSIONS``."""
    files = files.withColumn("extension", extension(F.col("file_name")))
    return files.filter(F.col("extension").isin(*DATA_EXTENSIONS))


def list_landing(spark: SparkSession, folder: str | os.PathLike) -> DataFrame:
    """List the data files in a landing folder. The result is empty if the folder does not exist."""
    return data_files(list_files(spark, [storage.qualify_path(spark, folder)]))


def find_unprocessed_by_name(files: DataFrame, index: DataFrame) -> DataFrame:
    """Return the files whose exact name is not in the index of processed files."""
    return files.join(
        index.select(F.col("source_name").alias("file_name")).distinct(),
        "file_name",
        "left_anti",
    )


def build_ingest_queue(
    spark: SparkSession, folder: str | os.PathLike, index: DataFrame
) -> DataFrame:
    """Return the landing files not yet ingested, numbered in processing order. File contents are not read."""
    pending = find_unprocessed_by_name(list_landing(spark, folder), index).select(
        "file_name", "extension"
    )
    return with_rank(pending, [F.asc("file_name")]).select(
        "file_name", "extension", F.col("rank_no").alias("queue_no")
    )


def add_to_index(index: Table, files: DataFrame) -> None:
    """Record files as processed by appending their name, checksum, size and the current timestamp to the index."""
    entries = files.select(
        F.col("file_name").alias("source_name"),
        "checksum_sha256",
        F.current_timestamp().alias("ingest_ts"),
        "size_bytes",
    )
    index.append(entries.hint("rebalance"))


def fingerprint_files(files: DataFrame) -> DataFrame:
    """Return the data files with a checksum and size in place of their ``content``."""
    hashed = data_files(files).withColumns(file_fingerprint(F.col("content")))
    return hashed.select("file_name", "modified_at", "checksum_sha256", "size_bytes")


def classify_by_checksum(files: DataFrame, index: DataFrame) -> DataFrame:
    """Classify each fingerprinted file, with its status in the ``verdict`` column.

    The status is ``known`` if the checksum is in the index, ``copy`` if an earlier file has the same checksum,
    ``changed`` if only the name is in the index, and ``new`` otherwise.
    """
    files = materialize(files)
    known_checksums = index.select(
        "checksum_sha256", F.lit(True).alias("is_known")
    ).distinct()
    known_names = index.select(
        F.col("source_name").alias("file_name"), F.lit(True).alias("is_named")
    ).distinct()
    checksum_lookup = (
        files.groupBy("checksum_sha256")
        .agg(F.min(F.struct("modified_at", "file_name"))["file_name"].alias("original"))
        .join(known_checksums, "checksum_sha256", "left")
    )
    status = (
        F.when(F.col("is_known"), "known")
        .when(F.col("file_name") != F.col("original"), "copy")
        .when(F.col("is_named"), "changed")
        .otherwise("new")
    )
    return (
        lookup(files, checksum_lookup, ["checksum_sha256"])
        .join(known_names, "file_name", "left")
        .select("file_name", "checksum_sha256", "size_bytes", status.alias("verdict"))
    )


def find_unprocessed_by_checksum(
    listing: DataFrame, index: DataFrame, extensions: Sequence[str] = DATA_EXTENSIONS
) -> DataFrame:
    """Filter out listed files whose checksum is already in the index or matches an earlier file.

    Files with invalid names will not be ingested, so they are not read and never mark another file as a duplicate.
    """
    valid_files = listing.filter(
        parse_file_period(F.col("file_name"), extensions)["verdict"] == "ok"
    )
    classified = classify_by_checksum(fingerprint_files(read_files(valid_files)), index)
    duplicates = classified.filter(F.col("verdict").isin("known", "copy"))
    return listing.join(never_broadcast(duplicates), "file_name", "left_anti")


def admit_by_checksum(index: Table, files: DataFrame) -> DataFrame:
    """Add new and changed fingerprinted files to the index; return each file's classification before the update."""
    classified = materialize(classify_by_checksum(files, index.read()))
    new_or_changed = classified.filter(F.col("verdict").isin("new", "changed"))
    if not new_or_changed.isEmpty():
        add_to_index(index, new_or_changed)
    return classified
