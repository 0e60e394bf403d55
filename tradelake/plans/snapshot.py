"""A snapshot of a lake's inputs: a directory with one Parquet table per input type.

==================  ===============================================================
export_lines        bronze lines, with ``line_id``, ``ingest_month``, ``landed_at``
resent_lines        full-month redeliveries, with their ``delivery_no``
landing_files       landing files: ``file_name``, ``modified_at``, ``content``
bronze_files        delimited files: ``file_path``, ``ingest_month``, ``content``
processed_files     index of files ingested by previous runs
stage_runs          log of previous stage attempts
==================  ===============================================================
"""

import math
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.paths import (
    escape_file_name,
    safe_join_path,
    unescape_file_name,
)
from tradelake.jobs.gold import build_gold
from tradelake.jobs.silver import load_lines, to_silver
from tradelake.lake import Lake
from tradelake.operators.lineage import new_scratch_dir
from tradelake.operators.months import SMALL_FILE_ROWS
from tradelake.schema import BRONZE_LINES_SCHEMA, DELIVERED_LINES_SCHEMA, MONTH
from tradelake.sources import storage
from tradelake.sources.folders import write_files
from tradelake.sources.tables import LINE_PARQUET_OPTIONS, Table
from tradelake.streaming.runner import watch_folder

REPLAY_BATCHES = 3

# Schemas of the tables that can be replayed as streams.
STREAM_SCHEMAS = {
    "export_lines": BRONZE_LINES_SCHEMA,
    "resent_lines": DELIVERED_LINES_SCHEMA,
    "landing_files": "file_name string, modified_at timestamp, content binary",
}


class Snapshot:
    """A directory of input tables, with a scratch lake for running jobs on them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def lake(self) -> Lake:
        """An initially empty lake in the shared scratch directory."""
        return Lake(self.spark, new_scratch_dir(self.spark, "lake"))

    def table(self, name: str) -> DataFrame:
        """Read an input table."""
        return self.spark.read.parquet(self._path(name))

    def optional_table(self, name: str, column: str = "*") -> DataFrame | None:
        """Read one or all columns of an input table, or return ``None`` if the table does not exist."""
        table_exists = storage.exists(
            storage.qualify_path(self.spark, self._path(name))
        )
        return self.table(name).select(column) if table_exists else None

    def spread_table(self, name: str) -> DataFrame:
        """Read an input table with at least one partition per core, for expensive per-row processing."""
        df = self.table(name)
        parallelism = self.spark.sparkContext.defaultParallelism
        return (
            df.repartition(parallelism)
            if df.rdd.getNumPartitions() <= parallelism
            else df
        )

    def silver(self, name: str = "export_lines") -> DataFrame:
        """Read a table of lines and clean it on the fly. Spark prunes any unused cleaned columns."""
        return to_silver(self.table(name))

    def lake_with_silver(self) -> Lake:
        """Load all export lines into silver and return the lake."""
        load_lines(self.lake, self.table("export_lines"))
        return self.lake

    def lake_with_gold(self) -> Lake:
        """Load silver, build gold and return the lake."""
        build_gold(self.lake_with_silver())
        return self.lake

    def restore(self, name: str, target: Table) -> None:
        """Overwrite ``target`` with the named snapshot table, if that table exists."""
        if (df := self.optional_table(name)) is not None:
            target.replace(df)

    def unpack_landing(self, names_only: bool = False) -> DataFrame:
        """Write the landing files (empty if ``names_only``) to the lake's landing directory and return their paths."""
        storage.make_folder(self.lake.landing)
        path = safe_join_path(self.lake.landing, F.col("file_name"))
        content = F.lit("") if names_only else F.col("content")
        return write_files(
            self.table("landing_files").select(
                path.alias("path"), content.alias("content")
            )
        )

    def unpack_bronze(self) -> list[str]:
        """Write the delimited files to bronze month partitions, named by escaped path, and return the months."""
        path = safe_join_path(
            self.lake.bronze,
            F.col(MONTH),
            F.concat(escape_file_name(F.col("file_path")), F.lit(".csv")),
        )
        write_files(self.table("bronze_files").select(path.alias("path"), "content"))
        return self.lake.bronze_months()

    def replay(
        self,
        name: str,
        job: Callable[[Lake, DataFrame], None],
        columns: Sequence[str] = ("*",),
    ) -> None:
        """Replay the given ``columns`` of an input table through a streaming job in several batches.

        The table is split into files regardless of its storage layout. The files are moved into an inbox
        directory one batch at a time, and the job stops after each batch and resumes for the next.
        """
        df = self.table(name)
        schema = STREAM_SCHEMAS[name]
        staging_dir = f"{self.lake.root}/outbox"
        inbox_dir = f"{self.lake.root}/inbox"
        file_names = _write_replay_files(df.select(*columns), staging_dir)
        storage.make_folder(inbox_dir)
        boundaries = {
            len(file_names) * batch_no // REPLAY_BATCHES
            for batch_no in range(REPLAY_BATCHES + 1)
        }
        for start, stop in pairwise(sorted(boundaries)):
            for file_name in file_names[start:stop]:
                storage.move(f"{staging_dir}/{file_name}", f"{inbox_dir}/{file_name}")
            job(self.lake, watch_folder(self.spark, inbox_dir, schema))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def replay_batch_size(count: int) -> int:
    """Return the replay batch size for a total of ``count`` files or rows."""
    return max(math.ceil(count / REPLAY_BATCHES), 1)


def _write_replay_files(df: DataFrame, folder: str) -> list[str]:
    """Write ``df`` as up to one file per core per batch and return the file names in row order."""
    rows_per_batch = replay_batch_size(df.count())
    files_per_batch = min(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(rows_per_batch / SMALL_FILE_ROWS),
    )
    df.write.options(
        **LINE_PARQUET_OPTIONS,
        maxRecordsPerFile=math.ceil(rows_per_batch / files_per_batch),
    ).parquet(folder)
    return sorted(
        entry.base_name
        for entry in storage.list_entries(folder)
        if entry.extension == "parquet"
    )


def snapshot_path(file_path: Column) -> Column:
    """Recover the original snapshot path of a file written by ``unpack_bronze``."""
    return unescape_file_name(F.regexp_extract(file_path, r"/([^/]*)\.csv\z", 1))
