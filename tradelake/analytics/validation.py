"""Anomaly checks for declarations that parse successfully but have suspicious values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.analytics.facts import get_lines_with_tariff_code
from tradelake.functions.arithmetic import exact_sum, exceeds
from tradelake.functions.identifiers import is_non_empty
from tradelake.functions.periods import month_ordinal
from tradelake.operators.clipping import sigma_clip
from tradelake.operators.joins import lookup
from tradelake.operators.lineage import materialize
from tradelake.operators.quantiles import exact_quantiles
from tradelake.schema import (
    DATE,
    DECLARATION,
    FOB,
    MONTH,
    PESOS,
    PRODUCT,
    QUANTITY,
    SERIAL,
    line_key_columns,
)

# A line number: up to nine digits, to which a spreadsheet may have added ".0".
SERIAL_NUMBER_PATTERN = r"\A\d{1,9}(?=(?:\.0)?\z)"


def find_value_outliers(silver_df: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Return lines more than ``iqr_multiplier`` IQRs outside their chapter's exact ``q1`` and ``q3``."""
    lines_df = materialize(
        get_lines_with_tariff_code(silver_df).select(
            *line_key_columns(silver_df), "hs2", FOB
        )
    )
    quartiles_df = exact_quantiles(lines_df, ["hs2"], FOB, {"q1": 0.25, "q3": 0.75})
    value = F.col(FOB)
    q1 = F.col("q1")
    q3 = F.col("q3")
    is_outlier = exceeds(
        F.abs(value - (q1 + q3) / 2),
        (iqr_multiplier + 0.5) * (q3 - q1),
        F.abs(q1) + F.abs(q3),
    )
    side = F.when(value < q1, "low").otherwise("high")
    return (
        lookup(lines_df, quartiles_df, ["hs2"])
        .filter(is_outlier)
        .withColumn("side", side)
    )


def find_exchange_rate_outliers(
    silver_df: DataFrame, tolerance: float = 0.1
) -> DataFrame:
    """Return lines whose pesos-per-dollar rate is outside a relative ``tolerance`` of the exact daily median."""
    implied_rate = F.when(
        (F.col(FOB) > 0) & (F.col(PESOS) > 0), F.col(PESOS) / F.col(FOB)
    )
    rates_df = silver_df.select(
        *line_key_columns(silver_df),
        F.col(DATE).alias("declaration_date"),
        implied_rate.alias("implied_rate")
    )
    lines_df = materialize(rates_df).filter(F.col("declaration_date").isNotNull())
    daily_medians_df = exact_quantiles(
        lines_df, ["declaration_date"], "implied_rate", {"day_rate": 0.5}
    )
    median_rate = F.col("day_rate")
    is_outlier = exceeds(
        F.abs(F.col("implied_rate") - median_rate), tolerance * median_rate, median_rate
    )
    return lookup(lines_df, daily_medians_df, ["declaration_date"]).filter(is_outlier)


def summarize_declaration_lags(silver_df: DataFrame) -> DataFrame:
    """Aggregate line count and value by month and by calendar months elapsed since the declaration date."""
    lag = month_ordinal(F.col(MONTH)) - (F.year(DATE) * 12 + F.month(DATE))
    return silver_df.groupBy(MONTH, lag.alias("lag_months")).agg(
        F.count("*").alias("line_count"), exact_sum(FOB).alias("total_fob")
    )


def find_serial_number_errors(lines_df: DataFrame) -> DataFrame:
    """Return declarations with unparseable, duplicate or missing line numbers.

    Serials are tracked in 64-bit bitmaps, so a typical declaration aggregates to one row before the shuffle.
    """
    serial = F.col("serial")
    parsed_count = F.sum("readable")
    distinct_count = F.sum(F.bit_count("seen"))
    return (
        lines_df.filter(is_non_empty(F.col(DECLARATION)))
        .withColumn(
            "serial",
            F.nullif(
                F.regexp_substr(SERIAL, F.lit(SERIAL_NUMBER_PATTERN)).cast("int"),
                F.lit(0),
            ),
        )
        .groupBy(MONTH, DECLARATION, F.shiftright(serial, 6))
        .agg(
            F.count("*").alias("lines"),
            F.count(serial).alias("readable"),
            F.max(serial).alias("greatest"),
            F.bit_or(F.expr("shiftleft(1L, serial % 64)")).alias("seen"),
        )
        .groupBy(MONTH, DECLARATION)
        .agg(
            F.sum("lines").alias("line_count"),
            (F.sum("lines") - parsed_count).alias("unreadable_count"),
            (parsed_count - F.zeroifnull(distinct_count)).alias("repeated_count"),
            F.zeroifnull(F.max("greatest") - distinct_count).alias("missing_count"),
        )
        .filter(F.greatest("unreadable_count", "repeated_count", "missing_count") > 0)
    )


def estimate_unit_values(silver_df: DataFrame) -> DataFrame:
    """Estimate each product's dollars per unit as the geometric mean of its lines after sigma clipping."""
    log_values_df = get_lines_with_tariff_code(silver_df).select(
        PRODUCT, (F.log(FOB) - F.log(QUANTITY)).alias("log_unit_value")
    )
    return sigma_clip(log_values_df, PRODUCT, "log_unit_value").select(
        PRODUCT,
        F.col("row_count").alias("line_count"),
        "kept_count",
        F.col("removals").alias("round_count"),
        F.exp("mean").alias("typical_unit_value"),
    )
