"""The lake's directory layout and table schemas."""

import os
import re
from collections.abc import Iterable

from pyspark.sql import SparkSession

from tradelake.functions.periods import MONTH_KEY_PATTERN
from tradelake.schema import (
    DESTINATION,
    EXPORTER_ID,
    EXPORTER_NAME,
    MONTH,
    PRODUCT,
    SILVER_SCHEMA,
)
from tradelake.sources import storage
from tradelake.sources.tables import (
    LINE_PARQUET_OPTIONS,
    LineTable,
    MonthlyTable,
    Table,
)

COMPANY_SCHEMA = f"{EXPORTER_ID} string, {EXPORTER_NAME} string"
FILE_INDEX_SCHEMA = (
    "source_name string, checksum_sha256 string, ingest_ts timestamp, size_bytes bigint"
)
STAGE_RUNS_SCHEMA = (
    "run_id bigint, stage string, month_arg string, try_number int, outcome string, "
    "started_at timestamp, ended_at timestamp"
)


def validate_months(months: Iterable[str]) -> list[str]:
    """Return the distinct months, sorted. They are used in paths, so anything but ``YYYYMM`` raises ``ValueError``."""
    unique_months = set(months)
    if invalid_months := [
        month
        for month in unique_months
        if not re.fullmatch(MONTH_KEY_PATTERN, str(month))
    ]:
        raise ValueError(f"months must be given as YYYYMM, unlike {invalid_months}")
    return sorted(map(str, unique_months))


class Lake:
    """The folders and core tables under one root, on any file system supported by both Spark and Arrow."""

    def __init__(self, spark: SparkSession, root: str | os.PathLike):
        self.spark = spark
        self.root = storage.qualify_path(spark, root)

        self.landing = f"{self.root}/incoming"
        self.bronze = f"{self.root}/bronze"
        self.previews = f"{self.root}/previews"
        self.converted = f"{self.root}/converted"
        self.reports = f"{self.root}/reports"
        self.ingest_records = f"{self.root}/metadata/bronze"
        self.run_records = f"{self.root}/metadata/etl_runs"
        self.stream_checkpoints = f"{self.root}/metadata/streams"

        self.file_index = self.table("metadata/processed_files", FILE_INDEX_SCHEMA)
        self.stage_runs = self.table("metadata/stage_runs", STAGE_RUNS_SCHEMA)
        self.silver = self.line_table("silver", SILVER_SCHEMA)

        self.month_totals = self.table(
            "gold/total_fob_mes", f"{MONTH} string, total_fob_usd double"
        )
        self.company_totals = self.monthly_table(
            "gold/top_companies_by_month",
            f"{MONTH} string, {COMPANY_SCHEMA}, total_fob double",
        )
        self.destination_totals = self.monthly_table(
            "gold/top_destinations_by_month",
            f"{MONTH} string, {DESTINATION} string, total_fob double",
        )
        self.companies = self.table("gold/dim_empresa", COMPANY_SCHEMA)
        self.countries = self.table("gold/dim_pais", f"{DESTINATION} string")
        self.products = self.table("gold/dim_producto", f"{PRODUCT} string, hs2 string")

    @property
    def gold_facts(self) -> tuple[Table, ...]:
        """The gold fact tables: totals by month, by month and company, and by month and destination."""
        return self.month_totals, self.company_totals, self.destination_totals

    @property
    def gold_tables(self) -> tuple[Table, ...]:
        """The three fact tables and three dimension tables in gold."""
        return (*self.gold_facts, self.companies, self.countries, self.products)

    def table(self, relative_path: str, schema: str) -> Table:
        """Return an unpartitioned table in this lake."""
        return Table(self.spark, f"{self.root}/{relative_path}", schema)

    def monthly_table(self, relative_path: str, schema: str) -> MonthlyTable:
        """Return a month-partitioned table in this lake."""
        return MonthlyTable(self.spark, f"{self.root}/{relative_path}", schema)

    def line_table(self, relative_path: str, schema: str) -> LineTable:
        """Return a month-partitioned table with Parquet options tuned for full-width line records."""
        return LineTable(
            self.spark, f"{self.root}/{relative_path}", schema, LINE_PARQUET_OPTIONS
        )

    def bronze_months(self) -> list[str]:
        """Return the months that have a bronze folder, in ascending order."""
        folder_names = (
            entry.base_name
            for entry in storage.list_entries(self.bronze)
            if not entry.is_file
        )
        return sorted(
            name for name in folder_names if re.fullmatch(MONTH_KEY_PATTERN, name)
        )

    def write_record(self, name: str, record: dict) -> None:
        """Create or replace the JSON run record ``name``."""
        storage.write_json(f"{self.run_records}/{name}.json", record)

    def read_record(self, name: str) -> dict | None:
        """Read the JSON run record ``name``, or return ``None`` if it does not exist."""
        return storage.read_json(f"{self.run_records}/{name}.json")
