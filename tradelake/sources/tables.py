"""Parquet tables with a declared schema, either unpartitioned or partitioned by month.

A table supports one writer at a time. Spark's overwrite deletes old files before the new ones are committed,
which is harmless when the rows can be recomputed. A change derived from the table itself first
writes a staging copy next to it: if the change is interrupted, reads use that copy, and the next
write restores the table from it.
"""

import secrets
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from itertools import islice
from typing import Self

from pyspark.sql import (
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
    Window,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradelake.operators.joins import join_null_safe, lookup
from tradelake.operators.months import collect_months, rebalance_by_month
from tradelake.schema import MONTH, quoted
from tradelake.sources import storage
from tradelake.sources.folders import copy_files, list_files

# Spark treats files and folders with these prefixes as metadata rather than data.
HIDDEN_PREFIXES = (".", "_")

# Lines are mostly amounts, free text and a fingerprint, which do not benefit from dictionary encoding.
# Low-level zstd output is half the size of snappy's and is no slower.
LINE_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}

# A task keeps writers open for up to four years of months, then falls back to sorting the remaining rows.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "48"}
# Each open writer buffers a row group and one page per column: about 10 MB for lines.
WRITER_BUFFER_OPTIONS = {
    "parquet.block.size": str(8 * 1024 * 1024),
    "parquet.page.size": str(128 * 1024),
}


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows to be empty."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(StructType.fromDDL(schema)).alias("row"))
        .select("row.*")
        .limit(0)
    )


def _with_settings(rows: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Bind ``rows`` to a copy of their session, using ``settings`` as defaults for unset config keys.

    Changing the original session would affect other threads' writes between planning and execution.
    """
    session = rows.sparkSession.newSession()
    for key, value in {
        **settings,
        **rows.sparkSession.conf.getAll,
    }.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    # A union inherits the session of its left side.
    return empty_frame(session, rows.schema.toNullable().toDDL()).union(rows)


def _list_data_entries(folder: str) -> set[str]:
    return {
        entry.base_name
        for entry in storage.list_entries(folder)
        if not entry.base_name.startswith(HIDDEN_PREFIXES)
    }


@dataclass(frozen=True)
class Table:
    """A table stored as a folder of Parquet files. It reads as empty until first written."""

    spark: SparkSession
    path: str
    schema: str
    write_options: Mapping[str, str] = field(default_factory=dict)

    @property
    def name(self) -> str:
        """The name of the table's folder."""
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return bool(_list_data_entries(self.path) or self._pending_copy())

    def location(self) -> str:
        """Return the current data folder, which is the staging copy during a ``rewrite``."""
        pending = self._pending_copy()
        return (
            self._staged(pending["copy"])
            if pending and not pending["months"]
            else self.path
        )

    def read(self) -> DataFrame:
        """Read all rows using the declared schema."""
        return (
            self._reader().parquet(self.location())
            if self.exists()
            else empty_frame(self.spark, self.schema)
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._recover()
        self._writer(rows).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(self.path)

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` to the table."""
        self._recover()
        # A unique attempt id keeps this write from committing task output left behind by a killed job.
        writer = self._writer(rows).option(
            "mapreduce.job.application.attempt.id", secrets.randbelow(2**31)
        )
        writer.mode("append").parquet(self.path)

    def rewrite(self, rows: DataFrame) -> None:
        """Overwrite the table via a staging copy, so it stays readable and ``rows`` may be derived from it."""
        if not self.exists():
            self.replace(rows)
            return
        with self._safety_copy(rows.write.parquet, rows.schema) as staged_df:
            self._publish(staged_df, [])

    def _read_schema(self) -> str:
        return self.schema

    def _reader(self) -> DataFrameReader:
        return self.spark.read.schema(self._read_schema())

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write.options(**self.write_options)

    def _publish(self, rows: DataFrame, _months: Sequence[str]) -> None:
        self._writer(rows).mode("overwrite").parquet(self.path)

    def _staged(self, *names: str) -> str:
        return "/".join([self.path.rpartition("/")[0], "_staging", self.name, *names])

    def _pending_copy(self) -> dict | None:
        return storage.read_json(self._staged("pending.json"))

    @contextmanager
    def _safety_copy(
        self,
        write: Callable[[str], object],
        schema: StructType,
        months: Sequence[str] = (),
    ) -> Iterator[DataFrame]:
        """Create a staging copy with ``write`` and serve reads from it until the ``with`` block succeeds."""
        self._recover()
        folder = storage.StagingFolder(self._staged())
        write(folder.path)
        manifest = {
            "copy": folder.name,
            "schema": schema.jsonValue(),
            "months": list(months),
        }
        storage.write_json(self._staged("pending.json"), manifest)
        yield self.spark.read.schema(schema).parquet(folder.path)
        storage.write_json(self._staged("pending.json"), {})
        folder.discard()

    def _recover(self) -> None:
        if pending := self._pending_copy():
            staged_df = self.spark.read.schema(
                StructType.fromJson(pending["schema"])
            ).parquet(self._staged(pending["copy"]))
            self._publish(staged_df, pending["months"])
            storage.write_json(self._staged("pending.json"), {})


@dataclass(frozen=True)
class MonthlyTable(Table):
    """A table partitioned by ``ingest_month``, which is read back as a string."""

    gathers_months: bool = True
    sorts_months: bool = True

    def without_shuffle(self) -> Self:
        """Return this table configured to write without a shuffle, for rows already clustered by month."""
        return replace(self, gathers_months=False)

    def without_sort(self) -> Self:
        """Like ``without_shuffle``, but also skip Spark's sort of multi-month partitions, which can spill to disk.

        Each task keeps one file open per month instead.
        """
        return replace(
            self.without_shuffle(),
            sorts_months=False,
            write_options=WRITER_BUFFER_OPTIONS | self.write_options,
        )

    def month_path(self, month: str) -> str:
        """Return the path of a month's partition."""
        return f"{self.path}/{MONTH}={month}"

    def data_files(self, month: str) -> set[str]:
        """Return the names of a month's Parquet files."""
        return _list_data_entries(self.month_path(month))

    def months(self) -> list[str]:
        """List the written months in ascending order, using partition names without reading any data."""
        prefix = f"{MONTH}="
        stored_months = {
            name.removeprefix(prefix)
            for name in _list_data_entries(self.path)
            if name.startswith(prefix)
        }
        return sorted(
            stored_months.union((self._pending_copy() or {}).get("months", ()))
        )

    def latest_months(self, count: int) -> list[str]:
        """Return the latest ``count`` non-empty months, newest first. Older partitions are not read."""
        return list(
            islice(
                (
                    month
                    for month in reversed(self.months())
                    if not self.read([month]).isEmpty()
                ),
                count,
            )
        )

    def read(self, months: Iterable[str] | None = None) -> DataFrame:
        """Read ``months`` (all by default) using the declared schema. Files in other partitions are not listed."""
        stored_months = set(self.months())
        selected_months = (
            stored_months if months is None else stored_months.intersection(months)
        )
        pending = self._pending_copy()
        staged_months = (
            selected_months.intersection(pending["months"]) if pending else set()
        )
        rows = self._scan(self._reader(), selected_months - staged_months)
        if staged_months:
            staged_df = self._reader().parquet(self._staged(pending["copy"]))
            rows = rows.unionByName(staged_df.filter(F.col(MONTH).isin(*staged_months)))
        return rows.select(*map(quoted, StructType.fromDDL(self._read_schema()).names))

    def read_as_stored(self, months: Iterable[str]) -> DataFrame:
        """Like ``read``, but use the merged schema of the months' files."""
        self._recover()
        stored_months = set(self.months()).intersection(months)
        merged_schema = (
            self._scan(self.spark.read.option("mergeSchema", True), stored_months)
            .drop(MONTH)
            .schema
        )
        return self._scan(
            self.spark.read.schema(merged_schema.add(MONTH, "string")), stored_months
        )

    def row_counts(self, months: Sequence[str]) -> dict[str, int]:
        """Return the row count for each month, which Spark reads from the Parquet footers."""
        return dict.fromkeys(months, 0) | dict(
            self.read(months).groupBy(MONTH).count().collect()
        )

    def replace_months(self, rows: DataFrame, months: Sequence[str]) -> None:
        """Overwrite ``months`` with ``rows``, emptying those that get no rows and leaving other months unchanged."""
        self._recover()
        self._publish(rows, months)

    def rewrite(self, rows: DataFrame, months: Sequence[str] | None = None) -> None:
        """Like ``replace_months``, but safe for rows derived from the table itself. Defaults to all months."""
        months = self.months() if months is None else months
        with self._safety_copy(rows.write.parquet, rows.schema, months) as staged_df:
            self._publish(staged_df, months)

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> list[str]:
        """Upsert ``rows``, matching on month and ``keys``, and return the affected months."""
        months = collect_months(rows)
        if set(months).intersection(self.months()):
            unmatched_df = join_null_safe(
                self.read(months),
                rows.select(MONTH, *keys),
                [MONTH, *keys],
                "left_anti",
            )
            self.rewrite(unmatched_df.unionByName(rows), months)
        elif months:
            self.replace_months(rows, months)
        return months

    def compact(self, months: Sequence[str], rows_per_file: int) -> None:
        """Compact each month into the fewest files of at most ``rows_per_file`` rows. Crash-safe like ``rewrite``."""

        def copy_data_files(folder: str) -> None:
            listing = list_files(
                self.spark, [self.month_path(month) for month in months]
            )
            data_files = listing.filter(
                ~F.left("file_name", F.lit(1)).isin(*HIDDEN_PREFIXES)
            )
            copy_files(
                data_files,
                F.concat_ws("/", F.lit(folder), F.substring_index("path", "/", -2)),
            )

        with self._safety_copy(
            copy_data_files, self.read_as_stored(months).schema, months
        ) as staged_df:
            writer = self.without_shuffle()._writer(
                _repartition_by_row_count(staged_df, rows_per_file)
            )
            self._overwrite(writer.option("maxRecordsPerFile", rows_per_file), months)

    def _scan(self, reader: DataFrameReader, months: set[str]) -> DataFrame:
        if not months:
            return empty_frame(self.spark, self._read_schema())
        return reader.option("basePath", self.path).parquet(
            *map(self.month_path, sorted(months))
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        rows = (
            rows
            if self.sorts_months
            else _with_settings(rows, CONCURRENT_WRITER_SETTINGS)
        )
        return (
            super()
            ._writer(rebalance_by_month(rows) if self.gathers_months else rows)
            .partitionBy(MONTH)
        )

    def _publish(self, rows: DataFrame, months: Sequence[str]) -> None:
        self._overwrite(self._writer(rows), months)

    def _overwrite(self, writer: DataFrameWriter, months: Sequence[str]) -> None:
        old_files = {month: self.data_files(month) for month in months}
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )
        # Dynamic partition overwrite skips months with no new rows, so empty those explicitly.
        for month, files in old_files.items():
            if files and files == self.data_files(month):
                empty_df = empty_frame(self.spark, self.schema).drop(MONTH)
                empty_df.write.mode("overwrite").parquet(self.month_path(month))


@dataclass(frozen=True)
class LineTable(MonthlyTable):
    """A monthly table with schema evolution: any undeclared column written to it is stored as a string.

    A sidecar file tracks their names, so reads include them all (null where absent) without opening data files.
    """

    def extra_columns(self) -> list[str]:
        """Return the names of the columns that are not in the declared schema."""
        return (storage.read_json(self._columns_note()) or {}).get("extra_columns", [])

    def _columns_note(self) -> str:
        return f"{self.path.rpartition('/')[0]}/_columns/{self.name}.json"

    def _read_schema(self) -> str:
        return ", ".join(
            [self.schema, *(f"{quoted(name)} string" for name in self.extra_columns())]
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        if extra_cols := set(rows.columns).difference(
            StructType.fromDDL(self.schema).names
        ):
            storage.write_json(
                self._columns_note(),
                {"extra_columns": sorted(extra_cols.union(self.extra_columns()))},
            )
            rows = rows.withColumns(
                {name: F.col(quoted(name)).cast("string") for name in extra_cols}
            )
        return super()._writer(rows)


def _repartition_by_row_count(scan_df: DataFrame, rows_per_file: int) -> DataFrame:
    """Repartition a Parquet scan into buckets of ``rows_per_file`` rows within each month.

    A row's position in its month is its index in its file plus the row counts of the preceding files.
    This avoids sorting the rows and lets each bucket be written by a separate task.
    """
    indexed_df = scan_df.withColumns(
        {"_file": F.col("_metadata.file_name"), "_index": F.col("_metadata.row_index")}
    )
    rows_before = F.sum("count").over(
        Window.partitionBy(MONTH).orderBy("_file")
    ) - F.col("count")
    offsets = (
        indexed_df.groupBy(MONTH, "_file")
        .count()
        .select(MONTH, "_file", rows_before.alias("_offset"))
    )
    bucket = F.floor((F.col("_offset") + F.col("_index")) / rows_per_file)
    bucketed_df = (
        lookup(indexed_df, offsets, [MONTH, "_file"])
        .withColumn("_lot", bucket)
        .drop("_file", "_index", "_offset")
    )
    return bucketed_df.repartition(MONTH, "_lot").drop("_lot")
