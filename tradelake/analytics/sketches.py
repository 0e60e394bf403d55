"""Approximate aggregates with known error bounds, computed from mergeable sketches of bounded size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.analytics.facts import get_lines_with_tariff_code
from tradelake.functions.arithmetic import exact_sum
from tradelake.functions.identifiers import is_non_empty
from tradelake.operators.lineage import materialize
from tradelake.operators.months import explode_trailing_windows, month_array
from tradelake.schema import (
    DECLARATION,
    DESTINATION,
    EXPORTER_ID,
    FOB,
    MONTH,
    PRODUCT,
    SERIAL,
    SOURCE_COLUMNS,
)

# HyperLogLog with 2^14 buckets: 16 KB at most, and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def _approx_distinct_with_nulls(*columns: str) -> Column:
    """Estimate the distinct count, hashing each value with a null flag because sketches and hashes skip nulls."""
    key_hash = F.xxhash64(
        *(part for name in columns for part in (F.col(name), F.col(name).isNull()))
    )
    return F.hll_sketch_estimate(F.hll_sketch_agg(key_hash, HLL_LG_CONFIG_K))


def estimate_distinct_counts(lines_df: DataFrame) -> DataFrame:
    """Count lines per month and estimate distinct lines, declarations, serials, exporters and products."""
    return lines_df.groupBy(MONTH).agg(
        F.count("*").alias("line_count"),
        _approx_distinct_with_nulls(DECLARATION).alias("declaration_count"),
        _approx_distinct_with_nulls(SERIAL).alias("serial_count"),
        _approx_distinct_with_nulls(EXPORTER_ID).alias("exporter_count"),
        _approx_distinct_with_nulls(PRODUCT).alias("product_count"),
        _approx_distinct_with_nulls(*SOURCE_COLUMNS).alias("distinct_line_count"),
    )


def build_exporter_sketches(lines_df: DataFrame) -> DataFrame:
    """Return the line count and an HLL sketch of exporter ids per destination and month."""
    exporter_id = F.when(is_non_empty(F.col(EXPORTER_ID)), F.col(EXPORTER_ID))
    return lines_df.groupBy(DESTINATION, MONTH).agg(
        F.count("*").alias("line_count"),
        F.hll_sketch_agg(exporter_id, HLL_LG_CONFIG_K).alias("exporters"),
    )


def estimate_rolling_exporters(
    sketches_df: DataFrame, window_months: int = 6
) -> DataFrame:
    """Estimate distinct exporters per destination over the trailing window ending in each of its months."""
    return (
        explode_trailing_windows(sketches_df, month_array(sketches_df), window_months)
        .groupBy(DESTINATION, "window_end")
        .agg(
            F.max(MONTH).alias(MONTH),
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("exporters")).alias("exporter_count"),
        )
        .filter(F.col(MONTH) == F.col("window_end"))
        .drop("window_end")
    )


def estimate_chapter_quantiles(silver_df: DataFrame) -> DataFrame:
    """Estimate the quartiles and 99th percentile of line value per tariff chapter."""
    quantiles = F.percentile_approx(FOB, list(QUANTILES.values()), QUANTILE_ACCURACY)
    quantile_cols = (
        quantiles[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    chapters_df = (
        get_lines_with_tariff_code(silver_df)
        .groupBy("hs2")
        .agg(F.count(FOB).alias("value_count"), *quantile_cols)
    )
    return chapters_df.filter(F.col("value_count") > 0)


def find_heavy_hitter_exporters(
    silver_df: DataFrame, min_share: float = 0.01, tolerance: float = 0.002
) -> DataFrame:
    """Return exporters whose share of a month's positive FOB value is at least ``min_share - tolerance``.

    Partial aggregation reduces each task's lines to one row per month and exporter before the shuffle, regardless
    of skew. The sums are therefore exact, and ``tolerance`` only adds exporters just below ``min_share``.
    """
    lines_df = silver_df.filter(is_non_empty(F.col(EXPORTER_ID))).select(
        MONTH, EXPORTER_ID, FOB
    )
    exporter_totals_df = lines_df.groupBy(MONTH, EXPORTER_ID).agg(
        exact_sum(F.when(F.col(FOB) > 0, F.col(FOB))).alias("estimated_fob")
    )
    exporter_totals_df = materialize(exporter_totals_df)
    monthly_totals_df = exporter_totals_df.groupBy(MONTH).agg(
        exact_sum("estimated_fob").alias("month_fob")
    )
    return exporter_totals_df.join(F.broadcast(monthly_totals_df), MONTH).filter(
        F.col("estimated_fob") >= (min_share - tolerance) * F.col("month_fob")
    )
