"""Data quality for silver: non-blocking monthly metrics, and a quality gate that can block publishing a month."""

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.arithmetic import exact_sum
from tradelake.functions.identifiers import is_non_empty
from tradelake.lake import Lake, validate_months
from tradelake.operators.lineage import materialize
from tradelake.operators.months import collect_months
from tradelake.schema import EXPORTER_ID, FOB, MONTH, SERIAL, SILVER_SCHEMA
from tradelake.session import run_concurrently
from tradelake.sources import storage
from tradelake.sources.tables import MonthlyTable, empty_frame

COUNT_COLUMNS = ("rows", "null_valorfob", "negative_valorfob", "null_nit_exportador")
UNIQUE_RATIO = "numero_serie_unique_ratio"
COUNTS_SCHEMA = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
QUALITY_SCHEMA = f"{MONTH} string, {COUNTS_SCHEMA}, {UNIQUE_RATIO} double"

MAX_INVALID_RATIO = 0.05


def _violation_conditions() -> dict[str, Column]:
    return {
        "null_valorfob": F.col(FOB).isNull() | F.isnan(FOB),
        "negative_valorfob": F.col(FOB) < 0,
        "null_nit_exportador": ~is_non_empty(F.col(EXPORTER_ID)),
    }


def count_by_serial(silver: DataFrame) -> DataFrame:
    """Count rows and violations per month and serial number, the coarsest grain that supports all metrics."""
    missing_columns = {
        name: F.lit(None).cast("string")
        for name in (SERIAL, EXPORTER_ID)
        if name not in silver.columns
    }
    violation_counts = (
        F.count_if(condition).alias(name)
        for name, condition in _violation_conditions().items()
    )
    return (
        silver.withColumns(missing_columns)
        .groupBy(MONTH, SERIAL)
        .agg(F.count("*").alias("rows"), *violation_counts)
    )


def metrics_from_counts(serial_counts: DataFrame) -> DataFrame:
    """Aggregate per-serial counts into monthly quality metrics. Null serial numbers count as one distinct value."""
    sums = (F.sum(name).alias(name) for name in COUNT_COLUMNS)
    return serial_counts.groupBy(MONTH).agg(
        *sums, (F.count("*") / F.sum("rows")).alias(UNIQUE_RATIO)
    )


def compute_quality_metrics(silver: DataFrame) -> DataFrame:
    """Compute monthly quality metrics in one scan. Omit the uniqueness ratio if the serial column is missing."""
    metrics = metrics_from_counts(count_by_serial(silver))
    return metrics if SERIAL in silver.columns else metrics.drop(UNIQUE_RATIO)


def write_quality_records(
    lake: Lake, metrics: DataFrame, months: Iterable[str] = ()
) -> dict[str, dict]:
    """Overwrite and return the monthly JSON quality records. Any ``months`` absent from ``metrics`` get zero counts."""
    empty_record = dict.fromkeys(metrics.columns) | dict.fromkeys(COUNT_COLUMNS, 0)
    records = {month: empty_record | {MONTH: month} for month in months}
    records |= {row[MONTH]: row.asDict() for row in metrics.collect()}
    for month, record in records.items():
        lake.write_record(f"quality_{month}", record)
    return records


def check_quality(lake: Lake, months: Iterable[str] | None = None) -> dict[str, dict]:
    """Compute and write quality records for the given silver months (default: all), reading only those partitions."""
    months = lake.silver.months() if months is None else validate_months(months)
    return write_quality_records(
        lake, compute_quality_metrics(lake.silver.read_as_stored(months)), months
    )


def read_quality_records(lake: Lake) -> DataFrame:
    """Read the stored quality records for all months."""
    if not storage.exists(lake.run_records):
        return empty_frame(lake.spark, QUALITY_SCHEMA)
    return lake.spark.read.json(
        lake.run_records,
        QUALITY_SCHEMA,
        multiLine=True,
        pathGlobFilter="quality_*.json",
    )


def quarantined_lines_table(lake: Lake) -> MonthlyTable:
    """Return the table of lines that failed the quality gate, with all violations listed in ``reasons``."""
    return lake.line_table(
        "quarantine/lines", f"{SILVER_SCHEMA}, reasons array<string>"
    )


def published_totals_table(lake: Lake) -> MonthlyTable:
    """Return the table of FOB totals over valid lines for each month that passed the quality gate."""
    return lake.monthly_table(
        "gold/published_fob_mes", f"{MONTH} string, total_fob_usd double"
    )


def apply_quality_gate(
    lake: Lake, silver: DataFrame, max_invalid_ratio: float = MAX_INVALID_RATIO
) -> DataFrame:
    """Quarantine invalid lines, publish months at or below ``max_invalid_ratio``, and record each month's result."""
    reasons = F.array_remove(
        F.array(
            *(
                F.when(condition, name).otherwise("")
                for name, condition in _violation_conditions().items()
            )
        ),
        "",
    )
    is_invalid = F.greatest(*_violation_conditions().values())
    is_published = F.col("bad_count") <= F.col("line_count") * F.lit(
        Decimal(str(max_invalid_ratio))
    )
    gate_results = materialize(
        silver.groupBy(MONTH)
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(is_invalid).alias("bad_count"),
            exact_sum(F.when(~is_invalid, F.col(FOB))).alias("good_fob"),
        )
        .withColumns(
            {
                "is_published": is_published,
                "published_fob_usd": F.when(is_published, F.col("good_fob")),
            }
        )
        .drop("good_fob")
    )
    months = validate_months(collect_months(gate_results))
    totals = gate_results.filter("is_published").select(
        MONTH, F.col("published_fob_usd").alias("total_fob_usd")
    )
    run_concurrently(
        lake.spark,
        lambda: quarantined_lines_table(lake).replace_months(
            silver.filter(is_invalid).withColumn("reasons", reasons), months
        ),
        lambda: published_totals_table(lake).replace_months(totals, months),
    )
    for result in gate_results.collect():
        lake.write_record(f"gate_{result[MONTH]}", result.asDict())
    return gate_results
