"""Bronze to silver: preserve each line's raw text and add typed columns, an ingest timestamp and a row hash."""

import logging
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.amounts import parse_amount
from tradelake.functions.fingerprints import row_hash
from tradelake.functions.headers import normalize_columns
from tradelake.functions.periods import parse_date
from tradelake.jobs import bronze
from tradelake.lake import Lake, validate_months
from tradelake.operators.months import arrange_by_month, rebalance_by_month
from tradelake.schema import (
    DATE,
    EXTRA_COLUMNS,
    FOB,
    MONTH,
    PESOS,
    QUANTITY,
    RAW_DATE,
    RAW_FOB,
    RAW_PESOS,
    RAW_QUANTITY,
    REQUIRED_COLUMNS,
    SOURCE_COLUMNS,
    require_columns,
    to_stored_name,
)
from tradelake.session import run_concurrently

log = logging.getLogger(__name__)


def conform_schema(lines: DataFrame) -> DataFrame:
    """Normalize bronze column names. Raise an error naming any missing required column."""
    lines = normalize_columns(lines)
    require_columns(lines, [*REQUIRED_COLUMNS, MONTH])
    return lines


def _fingerprint(lines: DataFrame) -> Column:
    """Build the ``row_hash`` expression for conformed lines, treating missing source columns as null."""
    available_columns = set(lines.columns)
    source_values = [
        F.col(name) if name in available_columns else F.lit(None)
        for name in SOURCE_COLUMNS
    ]
    extra_values = F.col(EXTRA_COLUMNS) if EXTRA_COLUMNS in available_columns else None
    return row_hash((value.cast("string") for value in source_values), extra_values)


def to_silver(lines: DataFrame) -> DataFrame:
    """Transform batch or streaming bronze lines to silver. Unparseable values become null; no line is dropped."""
    lines = conform_schema(lines)
    return lines.withColumns(
        {
            FOB: parse_amount(F.col(RAW_FOB)),
            PESOS: parse_amount(F.col(RAW_PESOS)),
            QUANTITY: parse_amount(F.col(RAW_QUANTITY)),
            DATE: parse_date(F.col(RAW_DATE)),
            "ingest_ts": F.current_timestamp(),
            "row_hash": _fingerprint(lines),
        }
    )


def write_run_records(lake: Lake, months: Sequence[str]) -> dict[str, int]:
    """Write a run record with the current row count of each given silver month, and return the counts."""
    row_counts = lake.silver.row_counts(months)
    for month, count in row_counts.items():
        record = {
            "month": month,
            "rows_written": count,
            "path": lake.silver.month_path(month),
        }
        lake.write_record(f"bronze_to_silver_{month}", record)
    return row_counts


def load_lines(
    lake: Lake, lines: DataFrame, months: Iterable[str] | None = None
) -> dict[str, int]:
    """Overwrite the given silver months (default: all in ``lines``) from a DataFrame of bronze rows.

    Previously loaded files for these months stay in bronze but are marked superseded, so later loads skip them.
    """
    requested_months = None if months is None else validate_months(months)
    lines = conform_schema(lines)
    arranged_lines, found_months = arrange_by_month(
        lines
        if requested_months is None
        else lines.filter(F.col(MONTH).isin(requested_months))
    )
    months = requested_months or validate_months(found_months)
    lake.silver.without_sort().replace_months(to_silver(arranged_lines), months)
    bronze.supersede(lake, months)
    return write_run_records(lake, months)


def _to_loaded_file_rows(files: DataFrame) -> DataFrame:
    """Convert a bronze file listing to ``loaded_files`` rows."""
    return files.drop("path", "extension").hint("rebalance")


@contextmanager
def _parse_bronze_files(
    lake: Lake, files: DataFrame
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Parse the listed bronze files and yield their silver lines and rejected records.

    Named extra columns become top-level columns. Unnamed ones contribute only to the row hash.
    """
    sizes = bronze.measure_bronze_files(files)
    with bronze.cache_if_fits(
        bronze.read_mapped_records(files, sizes), sizes
    ) as mapped_records:
        rejects, reject_counts, extra_names = bronze.summarize_records(mapped_records)
        extra_columns = {
            to_stored_name(name): F.col(EXTRA_COLUMNS)[name] for name in extra_names
        }
        lines = (
            to_silver(bronze.get_valid_lines(mapped_records))
            .withColumns(extra_columns)
            .drop(EXTRA_COLUMNS)
        )
        yield lines, rejects
    if reject_counts:
        log.warning(
            "bronze files and records were set aside: %s; see %s",
            reject_counts,
            bronze.rejected_records_table(lake).path,
        )


def load_bronze_months(
    lake: Lake, months: Iterable[str] | None = None
) -> dict[str, int]:
    """Reload the file-sourced lines of the given silver months (default: all) from their bronze folders.

    Lines loaded from a DataFrame have no source file and are preserved. Files they superseded are reported as rejects.
    """
    available_months = lake.bronze_months()
    months = available_months if months is None else validate_months(months)
    if missing_months := sorted(set(months) - set(available_months)):
        raise FileNotFoundError(
            f"{lake.bronze} has no folder for {', '.join(missing_months)}"
        )
    lines_without_file = lake.silver.read(months).filter(F.col("file_path").isNull())
    loaded_files_table = bronze.loaded_files(lake)

    def write_silver(lines: DataFrame) -> None:
        if lines_without_file.isEmpty():
            lake.silver.without_shuffle().replace_months(lines, months)
        else:
            lake.silver.rewrite(
                lines.unionByName(lines_without_file, allowMissingColumns=True), months
            )

    files = bronze.list_bronze(lake, months)
    current_files, superseded_files = bronze.split_superseded_files(lake, files)
    with _parse_bronze_files(lake, current_files) as (lines, rejects):
        rejects = rejects.unionByName(superseded_files, allowMissingColumns=True)
        run_concurrently(
            lake.spark,
            lambda: write_silver(lines),
            lambda: bronze.rejected_records_table(lake).replace_months(rejects, months),
        )
    loaded_files_table.rewrite(
        loaded_files_table.read()
        .filter(~F.col(MONTH).isin(months))
        .unionByName(_to_loaded_file_rows(files))
    )
    return write_run_records(lake, months)


def append_bronze_files(
    lake: Lake, files: DataFrame, months: Sequence[str]
) -> dict[str, int]:
    """Append the listed bronze files for ``months`` to silver. The files must not have been loaded already."""
    files = files.filter(F.col(MONTH).isin(*months))
    with _parse_bronze_files(lake, files) as (lines, rejects):
        run_concurrently(
            lake.spark,
            lambda: lake.silver.without_shuffle().append(lines),
            lambda: bronze.rejected_records_table(lake).append(rejects),
            lambda: bronze.loaded_files(lake).append(_to_loaded_file_rows(files)),
        )
    return write_run_records(lake, months)


def dedupe_by_line_id(lines: DataFrame) -> DataFrame:
    """Deduplicate by month and non-null ``line_id``. Full rows are shuffled only if duplicates exist."""
    dedupe_keys = [MONTH, "line_id"]
    has_id = F.col("line_id").isNotNull()
    if (
        "line_id" not in lines.columns
        or lines.filter(has_id)
        .groupBy(*dedupe_keys)
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return lines
    return (
        lines.filter(has_id)
        .dropDuplicates(dedupe_keys)
        .unionByName(lines.filter(~has_id))
    )


def append_missing_lines(lake: Lake, lines: DataFrame) -> dict[str, int]:
    """Clean and append bronze lines idempotently, skipping any whose month and ``line_id`` are already in silver.

    Only ids are compared. They increase with arrival order, so a range filter lets Parquet statistics skip
    most stored data. Full rows are joined only if some of the ids already exist.
    """
    join_keys = [MONTH, "line_id"]
    lines = dedupe_by_line_id(conform_schema(lines))
    months, min_id, max_id = lines.agg(
        F.collect_set(MONTH), F.min("line_id"), F.max("line_id")
    ).first()
    months = validate_months(months)
    if not months:
        return {}
    existing_keys = (
        lake.silver.read(months)
        .filter(F.col("line_id").between(min_id, max_id))
        .select(*join_keys)
    )
    if (
        not existing_keys.isEmpty()
        and existing_keys.join(lines.select(*join_keys), join_keys).count()
    ):
        new_lines = rebalance_by_month(
            lines.join(existing_keys, join_keys, "left_anti")
        )
    else:
        new_lines, _ = arrange_by_month(lines)
    lake.silver.without_sort().append(to_silver(new_lines))
    return write_run_records(lake, months)


def read_recent_lines(lake: Lake, month_count: int) -> DataFrame:
    """Read the latest ``month_count`` silver months, adding ``months_back`` (0 for the most recent)."""
    months = lake.silver.latest_months(month_count)
    position = F.array_position(F.lit(months).cast("array<string>"), F.col(MONTH))
    return lake.silver.read(months).withColumn("months_back", position.cast("int") - 1)
