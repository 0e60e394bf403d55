"""Read declaration lines from bronze files, regardless of file format and column order.

Files missing a required column and records that do not match their header are quarantined with
a reject reason. Everything else is loaded.
"""

import logging
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tradelake.functions.amounts import parse_amount
from tradelake.functions.arithmetic import exact_sum
from tradelake.functions.headers import (
    find_missing_columns,
    make_names_unique,
    normalize_header_names,
    position,
)
from tradelake.functions.paths import extension
from tradelake.lake import Lake
from tradelake.operators.joins import never_broadcast
from tradelake.operators.lineage import cached, materialize
from tradelake.schema import (
    EXTRA_COLUMNS,
    MONTH,
    RAW_FOB,
    REQUIRED_COLUMNS,
    SOURCE_COLUMNS,
)
from tradelake.sources.delimited import read_text_blocks, parse_text_records
from tradelake.sources.folders import list_files, collect_size_stats
from tradelake.sources.parquet_files import read_parquet_records
from tradelake.sources.tables import MonthlyTable, Table
from tradelake.sources.workbooks import (
    filter_workbooks,
    read_sheets,
    explode_sheet_records,
)

log = logging.getLogger(__name__)

LINE_COLUMNS = ("row_no", *SOURCE_COLUMNS, EXTRA_COLUMNS)
REJECT_COLUMNS = ("row_no", "reason", "missing_columns", "detail")
# The leading space prevents collisions with real column names, which are trimmed.
UNNAMED_COLUMN_PREFIX = " unnamed "
SHEET_KEY_COLUMNS = ("file_name", "sheet_no", "sheet_name")

# Decoded records take up to ten times the size of their files, so caching is skipped above this input size per core.
CACHED_BYTES_PER_CORE = 1024**3

MAX_EXTRA_COLUMNS = 10_000


def rejected_records_table(lake: Lake) -> MonthlyTable:
    """Return the table of rejected bronze files (``row_no`` 0) and records; ``detail`` is the raw text or error."""
    schema = f"file_path string, row_no bigint, {MONTH} string, reason string, missing_columns array<string>"
    return lake.monthly_table("quarantine/bronze", f"{schema}, detail string")


def sheet_lines_table(lake: Lake) -> Table:
    """Return the table of lines from all workbook sheets, stored as strings with their source file, sheet and row."""
    source_ddl = ", ".join(f"{name} string" for name in SOURCE_COLUMNS)
    lineage_ddl = "file_name string, sheet_no int, sheet_name string, row_no bigint"
    return lake.table(
        "bronze_rows",
        f"{lineage_ddl}, {source_ddl}, {EXTRA_COLUMNS} map<string,string>",
    )


def unreadable_workbooks_table(lake: Lake) -> Table:
    """Return the table of workbooks that ``load_sheets`` could not open, with the error for each."""
    return lake.table("quarantine/workbooks", "file_name string, detail string")


def loaded_files(lake: Lake) -> Table:
    """Return the table of bronze files loaded into silver and quarantine, with their metadata as of load time."""
    schema = (
        f"file_path string, {MONTH} string, size_bytes bigint, modified_at timestamp"
    )
    return lake.table("metadata/loaded_files", schema)


def superseded_files(lake: Lake) -> Table:
    """Return the table of ``loaded_files`` entries whose month has since been overwritten from a DataFrame."""
    return lake.table("metadata/superseded_files", loaded_files(lake).schema)


def supersede(lake: Lake, months: Sequence[str]) -> None:
    """Mark the files loaded so far for these months as superseded. This is idempotent."""
    if loaded_files(lake).exists():
        files = loaded_files(lake).read().filter(F.col(MONTH).isin(*months))
        superseded_table = superseded_files(lake)
        superseded_table.append(
            files.join(
                never_broadcast(superseded_table.read()), files.columns, "anti"
            ).hint("rebalance")
        )


def split_superseded_files(lake: Lake, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a listing into current files and rejects for superseded ones. A modified file becomes current again."""
    superseded = superseded_files(lake).read()
    current, outdated = (
        files.join(never_broadcast(superseded), superseded.columns, how)
        for how in ("anti", "semi")
    )
    reject_columns = {"row_no": F.lit(0).cast("bigint"), "reason": F.lit("superseded")}
    return current, outdated.select("file_path", MONTH).withColumns(reject_columns)


def list_bronze(lake: Lake, months: Sequence[str]) -> DataFrame:
    """List the bronze files for ``months``, each with its lake-relative ``file_path``, month and ``extension``."""
    file_path = F.substring_index("path", "/", -3)
    return list_files(
        lake.spark, [f"{lake.bronze}/{month}" for month in months]
    ).select(
        file_path.alias("file_path"),
        F.split(file_path, "/")[1].alias(MONTH),
        extension(file_path).alias("extension"),
        "path",
        "size_bytes",
        "modified_at",
    )


def measure_bronze_files(files: DataFrame) -> list[Row]:
    """Collect size statistics for the listed bronze files, grouped by ``extension``."""
    return collect_size_stats(
        filter_by_extension(files, "csv", "xlsx", "parquet"),
        F.col("size_bytes"),
        "extension",
    )


def stem() -> Column:
    """Strip ``.xlsx`` and ``.csv`` from ``file_path`` to get the join key between a workbook and its CSV conversion."""
    return F.regexp_replace("file_path", r"(?i)(\.xlsx)?(\.csv)?\z", "").alias("stem")


def _join_sibling_workbooks(
    csv_files: DataFrame, workbooks: DataFrame
) -> DataFrame | None:
    """Add the path of any loadable same-stem workbook to each CSV file as ``detail``; ``None`` if no stems match."""
    csv_files = csv_files.select("*", stem())
    siblings = materialize(
        workbooks.select("*", stem()).join(
            never_broadcast(csv_files), "stem", "left_semi"
        )
    )
    if siblings.isEmpty():
        return None
    headers = read_sheets(siblings, max_sheets=1).withColumn(
        "column_names", normalize_header_names(F.col("header"))
    )
    loadable = headers.filter(
        (F.col("first_row_no") == 0)
        & (F.array_size(find_missing_columns(REQUIRED_COLUMNS)) == 0)
    )
    workbook_paths = loadable.groupBy("stem").agg(F.min("file_path").alias("detail"))
    return materialize(
        csv_files.join(never_broadcast(workbook_paths), "stem", "left").drop("stem")
    )


def read_records(
    files: DataFrame, sizes: Sequence[Row] | None = None, **header_exprs: Column
) -> DataFrame:
    """Read the listed bronze files: all records of delimited and Parquet files, and the first sheet of each workbook.

    ``X.csv`` next to a loadable ``X.xlsx`` is assumed to be its conversion and is skipped to avoid double counting.
    It yields a single record with ``row_no`` 0 and ``fault`` set to ``beside_workbook``.
    """
    sizes = measure_bronze_files(files) if sizes is None else sizes
    sizes_by_ext = {
        ext: [stats for stats in sizes if stats.extension == ext]
        for ext in ("csv", "xlsx", "parquet")
    }
    csv_files = filter_by_extension(files, "csv")
    workbooks = filter_by_extension(files, "xlsx")
    record_dfs = []
    if sizes_by_ext["xlsx"]:
        blocks = read_sheets(workbooks, max_sheets=1, sizes=sizes_by_ext["xlsx"])
        record_dfs.append(
            explode_sheet_records(blocks, **header_exprs).drop("sheet_no", "sheet_name")
        )
    if sizes_by_ext["parquet"]:
        record_dfs.append(
            read_parquet_records(
                filter_by_extension(files, "parquet"),
                sizes_by_ext["parquet"],
                **header_exprs,
            )
        )
    if (
        sizes_by_ext["xlsx"]
        and sizes_by_ext["csv"]
        and (joined := _join_sibling_workbooks(csv_files, workbooks)) is not None
    ):
        reject_columns = {
            "row_no": F.lit(0).cast("bigint"),
            "fault": F.lit("beside_workbook"),
        }
        record_dfs.append(joined.dropna(subset="detail").withColumns(reject_columns))
        record_dfs.append(
            parse_text_records(
                read_text_blocks(joined.filter(F.isnull("detail")).drop("detail")),
                **header_exprs,
            )
        )
    elif sizes_by_ext["csv"] or not record_dfs:
        record_dfs.append(
            parse_text_records(
                read_text_blocks(csv_files, sizes=sizes_by_ext["csv"]), **header_exprs
            )
        )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), record_dfs)


def filter_by_extension(files: DataFrame, *extensions: str) -> DataFrame:
    """Filter the listed bronze files to those with one of ``extensions``."""
    return files.filter(F.col("extension").isin(*extensions))


def _resolve_header_layout() -> dict[str, Column]:
    """Build expressions for a header's missing required columns and the positions of its source and extra columns.

    An unnamed column is named ``UNNAMED_COLUMN_PREFIX`` followed by its 1-based position.
    """
    missing = find_missing_columns(REQUIRED_COLUMNS)
    normalized = normalize_header_names(F.col("header_cells"))
    names = make_names_unique(
        F.transform(
            normalized,
            lambda name, index: F.when(name != "", name).otherwise(
                _unnamed_column_name(index)
            ),
        )
    )
    positions = F.map_from_entries(
        F.transform(names, lambda name, index: F.struct(name, index))
    )
    return {
        "missing_columns": F.when(F.size(missing) > 0, missing),
        "positions": F.transform(F.lit(list(SOURCE_COLUMNS)), position),
        "extra_positions": F.map_filter(
            positions, lambda name, _: ~name.isin(*SOURCE_COLUMNS)
        ),
    }


def _unnamed_column_name(place: Column) -> Column:
    return F.concat(F.lit(UNNAMED_COLUMN_PREFIX), (place + 1).cast("string"))


def _map_source_columns(
    records: DataFrame, lineage_columns: Sequence[str]
) -> DataFrame:
    """Map cells to source columns using the positions from ``_resolve_header_layout``, and add any reject ``reason``."""
    return records.select(
        *lineage_columns,
        "row_no",
        *(
            F.get("cells", F.col("positions")[index]).alias(name)
            for index, name in enumerate(SOURCE_COLUMNS)
        ),
        F.transform_values(
            "extra_positions", lambda _, index: F.get("cells", index)
        ).alias(EXTRA_COLUMNS),
        F.when(F.col("missing_columns").isNotNull(), "missing_columns")
        .otherwise(F.col("fault"))
        .alias("reason"),
        "missing_columns",
        "detail",
    )


def _is_valid_line() -> Column:
    """Return whether a mapped record is a valid declaration line."""
    return F.col("reason").isNull() & (F.col("row_no") > 0)


def _is_reject() -> Column:
    """Return whether a mapped record should be reported as a reject. A file with missing columns is reported once."""
    return F.col("reason").isNotNull() & (
        (F.col("row_no") == 0) | F.col("missing_columns").isNull()
    )


def read_mapped_records(
    files: DataFrame, sizes: Sequence[Row] | None = None
) -> DataFrame:
    """Read the listed bronze files and map their records to the source columns, with any reject ``reason``."""
    return _map_source_columns(
        read_records(files, sizes, **_resolve_header_layout()), ["file_path", MONTH]
    )


def cache_if_fits(
    records: DataFrame, sizes: Sequence[Row]
) -> AbstractContextManager[DataFrame]:
    """Cache the records within a ``with`` block, unless ``sizes`` suggests they would fill the executors' disks."""
    max_bytes = (
        CACHED_BYTES_PER_CORE * records.sparkSession.sparkContext.defaultParallelism
    )
    return (
        cached(records)
        if sum(stats.bytes for stats in sizes) <= max_bytes
        else nullcontext(records)
    )


def get_valid_lines(records: DataFrame) -> DataFrame:
    """Return the valid declaration lines from the output of ``read_mapped_records``."""
    return records.filter(_is_valid_line()).select("file_path", MONTH, *LINE_COLUMNS)


def get_rejects(records: DataFrame) -> DataFrame:
    """Return the rejected files and records from the output of ``read_mapped_records``."""
    return records.filter(_is_reject()).select("file_path", MONTH, *REJECT_COLUMNS)


def summarize_records(
    records: DataFrame,
) -> tuple[DataFrame, dict[str, int], list[str]]:
    """Return rejects, reject counts by reason and extra column names in one pass over ``read_mapped_records`` output."""
    reject = F.when(_is_reject(), F.struct("file_path", MONTH, *REJECT_COLUMNS)).alias(
        "reject"
    )
    extra_names = F.when(_is_valid_line(), F.map_keys(EXTRA_COLUMNS)).alias("names")
    summary = materialize(records.select(reject, extra_names).distinct())
    reasons_and_names = summary.select(
        "reject.reason", F.explode_outer("names").alias("name")
    )
    counts = (
        reasons_and_names.groupBy("reason", "name").count().take(MAX_EXTRA_COLUMNS + 1)
    )
    if len(counts) > MAX_EXTRA_COLUMNS:
        raise ValueError(
            f"the files' headers name some {MAX_EXTRA_COLUMNS} columns or more, too many for one table"
        )
    names = sorted(
        name
        for _, name, _ in counts
        if name and not name.startswith(UNNAMED_COLUMN_PREFIX)
    )
    rejects = summary.filter(F.col("reject").isNotNull()).select("reject.*")
    return rejects, {reason: count for reason, _, count in counts if reason}, names


def quarantine_bronze(lake: Lake, months: Sequence[str]) -> DataFrame:
    """Quarantine and return the rejects for these bronze months, without loading the valid lines."""
    quarantine = rejected_records_table(lake)
    quarantine.replace_months(
        get_rejects(read_mapped_records(list_bronze(lake, months))), months
    )
    return quarantine.read(months)


def load_sheets(lake: Lake, listing: DataFrame) -> DataFrame:
    """Load every sheet that has the required columns from the listed workbooks; return a per-sheet summary."""
    workbooks = filter_workbooks(listing).select("file_name", "path", "size_bytes")
    sizes = collect_size_stats(workbooks, F.col("size_bytes"))
    records = explode_sheet_records(
        read_sheets(workbooks, sizes=sizes), **_resolve_header_layout()
    )
    with cache_if_fits(
        _map_source_columns(records, SHEET_KEY_COLUMNS), sizes
    ) as mapped:
        sheet_lines_table(lake).replace(
            mapped.filter(_is_valid_line()).select(*SHEET_KEY_COLUMNS, *LINE_COLUMNS)
        )
        sheet_stats = materialize(
            mapped.withColumn(
                "fob", F.when(_is_valid_line(), parse_amount(F.col(RAW_FOB)))
            )
            .groupBy(*SHEET_KEY_COLUMNS, "detail")
            .agg(
                F.max("row_no").alias("data_rows"),
                F.bool_and(F.col("reason").isNull()).alias("is_loaded"),
                exact_sum("fob").alias("total_fob"),
            )
        )
    unreadable = sheet_stats.filter(F.col("sheet_no").isNull()).select(
        "file_name", "detail"
    )
    unreadable_workbooks_table(lake).replace(unreadable.hint("rebalance"))
    if count := unreadable.count():
        log.warning(
            "%d workbooks are unreadable; see %s",
            count,
            unreadable_workbooks_table(lake).path,
        )
    return sheet_stats.filter(F.col("sheet_no").isNotNull()).drop("detail")
