"""Time series analysis of monthly totals. All window functions here run over one row per month."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tradelake.functions.arithmetic import exact_sum, sum_or_zero
from tradelake.functions.periods import (
    month_key,
    extract_month,
    month_ordinal,
    extract_year,
)
from tradelake.operators.lineage import materialize
from tradelake.operators.months import explode_trailing_windows, month_array
from tradelake.schema import EXPORTER_ID, MONTH
from tradelake.sources.tables import empty_frame


def _calendar_month_window(start: int, end: int) -> WindowSpec:
    """Return a range window in calendar months, so that an older row never substitutes for a missing month."""
    return Window.orderBy(month_ordinal(F.col(MONTH))).rangeBetween(start, end)


def build_monthly_series(facts_df: DataFrame) -> DataFrame:
    """Return the monthly totals in chronological order, with numeric year and month columns."""
    year = extract_year(F.col(MONTH))
    month = extract_month(F.col(MONTH))
    return facts_df.select(
        MONTH, year.alias("year"), month.alias("month"), "total_fob_usd"
    ).sort(MONTH)


def compute_monthly_change(facts_df: DataFrame) -> DataFrame:
    """Compute the month-over-month and year-over-year change in the monthly total."""
    total = F.col("total_fob_usd")
    prev_month_total, prev_year_total = (
        F.first(total).over(_calendar_month_window(-lag, -lag)) for lag in (1, 12)
    )
    return facts_df.select(
        MONTH,
        total,
        (total - prev_month_total).alias("change_usd"),
        F.try_divide(total - prev_month_total, prev_month_total).alias("change_ratio"),
        F.try_divide(total - prev_year_total, prev_year_total).alias(
            "year_change_ratio"
        ),
    )


def compute_moving_average(facts_df: DataFrame, window_months: int = 3) -> DataFrame:
    """Average the totals over the trailing ``window_months`` calendar months, ignoring missing totals."""
    window = _calendar_month_window(1 - window_months, 0)
    month_count = F.count("total_fob_usd").over(window)
    mean = F.try_divide(exact_sum("total_fob_usd", window), month_count)
    return facts_df.select(
        MONTH,
        "total_fob_usd",
        month_count.cast("int").alias("months_used"),
        mean.alias("moving_average"),
    )


def decompose_monthly_change(facts_df: DataFrame) -> DataFrame:
    """Break down the change from the previous available month by exporter movement, using company facts.

    Each exporter id is classified as ``entered``, ``left``, ``grown``, ``shrunk`` or ``level``.
    A month's rows sum to its total change.
    """
    change = F.col("change_usd")
    movement = (
        F.when(~F.col("was_there"), "entered")
        .when(~F.col("is_there"), "left")
        .when(change > 0, "grown")
        .when(change < 0, "shrunk")
        .otherwise("level")
    )
    facts_df = materialize(facts_df.select(MONTH, EXPORTER_ID, "total_fob"))
    is_current_month = F.col(MONTH) == F.col("window_end")
    return (
        explode_trailing_windows(facts_df, month_array(facts_df), 2)
        .filter(F.col("window_end") > facts_df.agg(F.min(MONTH)).scalar())
        .groupBy("window_end", EXPORTER_ID)
        .agg(
            F.bool_or(is_current_month).alias("is_there"),
            F.bool_or(~is_current_month).alias("was_there"),
            sum_or_zero(
                F.col("total_fob") * F.when(is_current_month, 1).otherwise(-1)
            ).alias("change_usd"),
        )
        .groupBy(F.col("window_end").alias(MONTH), movement.alias("movement"))
        .agg(
            F.count("*").alias("exporter_count"), exact_sum(change).alias("change_usd")
        )
    )


def compute_month_coverage(
    spark: SparkSession, keys: Mapping[str, DataFrame | None]
) -> DataFrame:
    """Count rows per month across tables with different month formats, and flag the latest month.

    ``keys`` maps each output column name to a single-column DataFrame of month keys, or ``None`` if the table
    is missing. Rows are aggregated before parsing, so each distinct value is parsed once per table.
    """

    def count_for_source(source_name: str) -> Column:
        return F.zeroifnull(
            F.sum(F.when(F.col("source") == source_name, F.col("count")))
        ).alias(source_name)

    count_dfs = (
        df.groupBy(
            df[0].cast("string").alias("spelling"), F.lit(source_name).alias("source")
        ).count()
        for source_name, df in keys.items()
        if df is not None
    )
    key = F.col("month_key")
    return (
        reduce(
            DataFrame.unionByName,
            count_dfs,
            empty_frame(spark, "spelling string, source string, count bigint"),
        )
        .withColumn(
            "month_key",
            F.explode(F.array_compact(F.array(month_key(F.col("spelling"))))),
        )
        .groupBy(key)
        .agg(
            extract_year(key).alias("year"),
            extract_month(key).alias("month"),
            *map(count_for_source, keys)
        )
        .withColumn("is_latest", F.lead(key).over(Window.orderBy(key)).isNull())
    )
