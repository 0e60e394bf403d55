"""Analysis inputs, either read from a lake or derived on the fly from a snapshot."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.analytics import facts
from tradelake.functions.delimited import extract_header_record
from tradelake.jobs.bronze import list_bronze, filter_by_extension
from tradelake.lake import Lake
from tradelake.plans.snapshot import Snapshot
from tradelake.sources.delimited import with_headers

# A lake, or the path to a snapshot directory.
Source = Lake | str


@dataclass(frozen=True)
class LakeInputs:
    """Inputs read from a lake's persisted layers. Analyses publish their output to the same lake."""

    lake: Lake

    def bronze_files(self) -> DataFrame:
        return list_bronze(self.lake, self.lake.bronze_months())

    def bronze_headers(self) -> DataFrame:
        return with_headers(filter_by_extension(self.bronze_files(), "csv"))

    def silver(self) -> DataFrame:
        # Drop extra columns: no named analysis uses them, and they could collide with columns an analysis adds.
        return self.lake.silver.read().drop(*self.lake.silver.extra_columns())

    def month_facts(self) -> DataFrame:
        return self.lake.month_totals.read()

    def company_facts(self) -> DataFrame:
        return self.lake.company_totals.read()

    def destination_facts(self) -> DataFrame:
        return self.lake.destination_totals.read()

    def stage_runs(self) -> DataFrame:
        return self.lake.stage_runs.read()


class SnapshotInputs(Snapshot):
    """Lake layers derived from a snapshot as part of the analysis's own query plan."""

    def bronze_files(self) -> DataFrame:
        return list_bronze(self.lake, self.unpack_bronze())

    def bronze_headers(self) -> DataFrame:
        return self.table("bronze_files").withColumn(
            "header", extract_header_record(F.col("content"))
        )

    def month_facts(self) -> DataFrame:
        return facts.month_totals(self.silver())

    def company_facts(self) -> DataFrame:
        return facts.company_totals(self.silver())

    def destination_facts(self) -> DataFrame:
        return facts.destination_totals(self.silver())

    def stage_runs(self) -> DataFrame:
        return self.table("stage_runs")


def resolve_inputs(spark: SparkSession, source: Source) -> LakeInputs | SnapshotInputs:
    """Return the input provider for a lake or a snapshot directory."""
    return (
        LakeInputs(source)
        if isinstance(source, Lake)
        else SnapshotInputs(spark, source)
    )
