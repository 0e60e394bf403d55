"""Maintenance jobs: line deduplication, small-file compaction and company name upserts."""

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.lake import COMPANY_SCHEMA, Lake, validate_months
from tradelake.operators.joins import join_null_safe, lookup, lookup_by_month
from tradelake.operators.lineage import materialize
from tradelake.operators.sieves import BloomFilter, find_duplicate_hashes
from tradelake.schema import (
    EXPORTER_ID,
    EXPORTER_NAME,
    MONTH,
    SILVER_SCHEMA,
    line_key_columns,
)
from tradelake.sources.tables import MonthlyTable, Table

ROWS_PER_FILE = 1_000_000


def unique_lines_table(lake: Lake) -> MonthlyTable:
    """Return the deduplicated silver table, with each line's occurrence count and distinct month count."""
    return lake.line_table(
        "silver_unique", f"{SILVER_SCHEMA}, copy_count bigint, month_count bigint"
    )


def _find_duplicates(lines: DataFrame) -> DataFrame:
    """Return each ``_arrival`` of a duplicated ``_digest``, with a first-occurrence flag and line and month counts.

    Duplicates are rare, so prefiltering on a 64-bit hash of ``row_hash`` keeps most lines out of the costlier aggregation.
    """
    short_hash = F.xxhash64("row_hash")
    bloom_filter = BloomFilter.of(
        find_duplicate_hashes(lines.select(short_hash.alias("hash")))
    )
    candidates = materialize(
        bloom_filter.caught(lines, short_hash).select(MONTH, "_digest", "_arrival")
    )
    digest_stats = candidates.groupBy("_digest").agg(
        F.min("_arrival").alias("first"),
        F.count("*").alias("copy_count"),
        F.size(F.collect_set(MONTH)).cast("bigint").alias("month_count"),
    )
    duplicates = lookup(
        candidates.distinct(), digest_stats.filter(F.col("copy_count") > 1), ["_digest"]
    )
    return duplicates.withColumn("_is_first", F.col("_arrival") == F.col("first")).drop(
        "first"
    )


def dedupe_lines(lake: Lake, silver: DataFrame) -> DataFrame:
    """Deduplicate lines within and across months; write and return the earliest occurrences with all their columns.

    The input is scanned three times: for short hashes, for the narrow keys used to resolve duplicate candidates,
    and for the final write. Only the hashes and the candidates use scratch space.
    """
    dedupe_keys = {
        "_digest": F.unhex("row_hash"),
        "_arrival": F.struct("landed_at", *line_key_columns(silver), MONTH),
    }
    lines = silver.withColumns(dedupe_keys)
    lines = lookup_by_month(lines, _find_duplicates(lines), list(dedupe_keys))
    count_columns = {
        name: F.coalesce(name, F.lit(1)) for name in ("copy_count", "month_count")
    }
    unique_lines = (
        lines.filter(F.coalesce("_is_first", F.lit(True)))
        .drop("_is_first", *dedupe_keys)
        .withColumns(count_columns)
    )
    table = unique_lines_table(lake)
    table.without_sort().replace(unique_lines)
    return table.read()


def compact_silver(
    lake: Lake, months: Iterable[str] | None = None, rows_per_file: int = ROWS_PER_FILE
) -> list[str]:
    """Compact and return the months with more files than needed or a file exceeding ``rows_per_file`` rows."""
    silver = lake.silver.read_as_stored(
        lake.silver.months() if months is None else validate_months(months)
    )
    if silver.isEmpty():
        return []
    file_row_counts = silver.groupBy(MONTH, "_metadata.file_name").count()
    months_to_compact = sorted(
        month
        for month, total_rows, max_file_rows in file_row_counts.groupBy(MONTH)
        .agg(F.sum("count"), F.max("count"))
        .collect()
        if max_file_rows > rows_per_file
        or len(lake.silver.data_files(month)) > math.ceil(total_rows / rows_per_file)
    )
    if months_to_compact:
        lake.silver.compact(months_to_compact, rows_per_file)
    return months_to_compact


def current_names_table(lake: Lake) -> Table:
    """Return the company dimension table holding each exporter's most recent name."""
    return lake.table(
        "gold/dim_empresa_current", f"{COMPANY_SCHEMA}, name_month string"
    )


def get_latest_names(lines: DataFrame) -> DataFrame:
    """Return each exporter id's latest non-null name and its month. Ties go to the name that sorts first."""
    sort_key = F.struct(
        (-F.col(MONTH).cast("int")).alias("age"),
        EXPORTER_NAME,
        F.col(MONTH).alias("name_month"),
    )
    latest = F.min(F.when(F.col(EXPORTER_NAME).isNotNull(), sort_key))
    return (
        lines.groupBy(EXPORTER_ID)
        .agg(latest.alias("latest"))
        .select(EXPORTER_ID, "latest.*")
        .drop("age")
    )


def upsert_names(lake: Lake, lines: DataFrame) -> DataFrame:
    """Upsert exporter names from ``lines`` into the dimension, and return it with each row's ``merge_action``.

    A name is overwritten only by one from the same or a later month. Exporters are never deleted.
    """
    dimension = current_names_table(lake)
    name_struct = F.struct(EXPORTER_NAME, "name_month")
    stored = F.col("stored")
    incoming = F.col("incoming")
    use_incoming = stored["name_month"].isNull() | (
        incoming["name_month"] >= stored["name_month"]
    )
    resolved = F.when(use_incoming, incoming).otherwise(stored)
    merge_action = (
        F.when(stored.isNull(), "inserted")
        .when(resolved[EXPORTER_NAME].eqNullSafe(stored[EXPORTER_NAME]), "unchanged")
        .otherwise("updated")
    )
    joined = join_null_safe(
        dimension.read().select(EXPORTER_ID, name_struct.alias("stored")),
        get_latest_names(lines).select(EXPORTER_ID, name_struct.alias("incoming")),
        [EXPORTER_ID],
        "full",
    )
    with_actions = joined.withColumns(
        {"winner": resolved, "merge_action": merge_action}
    )
    merged = materialize(with_actions.select(EXPORTER_ID, "winner.*", "merge_action"))
    dimension.rewrite(merged.drop("merge_action"))
    return merged
