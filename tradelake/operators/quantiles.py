"""Exact quantiles for groups of any size, using iterative histogram refinement.

Spark's ``percentile`` collects all of a group's values in one task, and a sort would shuffle them all.
This module only counts values per bin. The counts identify the bins that contain the target positions,
and each later pass splits only those bins, until each holds a single distinct value.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.operators.joins import lookup
from tradelake.operators.lineage import materialize

# Initial bins per unit on the log scale; the full double range fits into 91,000 bins.
INITIAL_BINS_PER_UNIT = 64

# Bins with more values than this are split into equal-width sub-bins; the rest are split by distinct value.
MAX_COLLECTED_BIN_SIZE = 50_000
SUB_BINS_PER_BIN = 1024


def _quantile_positions(quantile: float) -> tuple[Column, Column, Column]:
    """Return a quantile's 0-based position in its group's sorted values, with that position's floor and ceiling."""
    position = quantile * (F.col("_total") - 1)
    return position, F.floor(position), F.ceil(position)


def _bin_contains(position: Column) -> Column:
    return position.between(F.col("_before"), F.col("_before") + F.col("_count") - 1)


def _split_bins(
    values: DataFrame,
    group_cols: Sequence[str],
    sub_bin: Column,
    quantiles: Iterable[float],
) -> DataFrame:
    """Split the bins of ``values`` by ``sub_bin`` and keep the sub-bins that contain a target position.

    A bin is identified by ``_before``, the number of values that precede it in its group.
    """
    parent_window = Window.partitionBy(*group_cols, "_before")
    preceding_count = F.sum("_count").over(parent_window.orderBy("_low")) - F.col(
        "_count"
    )
    contains_target = F.greatest(
        *(
            _bin_contains(index)
            for quantile in quantiles
            for index in _quantile_positions(quantile)[1:]
        )
    )
    return (
        values.groupBy(*group_cols, "_before", "_total", sub_bin.alias("_part"))
        .agg(
            F.min("_value").alias("_low"),
            F.max("_value").alias("_high"),
            F.count("*").alias("_count"),
        )
        .withColumn("_total", F.coalesce("_total", F.sum("_count").over(parent_window)))
        .withColumn("_before", F.col("_before") + preceding_count)
        .filter(contains_target)
        .drop("_part")
    )


def _interpolate_quantile(quantile: float) -> Column:
    position, floor, ceiling = _quantile_positions(quantile)
    lower, upper = (
        F.max(F.when(_bin_contains(index), F.col("_low"))) for index in (floor, ceiling)
    )
    return F.when(lower == upper, lower).otherwise(
        lower + (upper - lower) * F.max(position - floor)
    )


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return one row per group with a linearly interpolated column per named quantile. Nulls are ignored.

    ``df`` is scanned once per pass. Two passes are enough unless very many values are tightly clustered.
    """
    values = df.select(*group_cols, F.col(value_col).alias("_value")).dropna(
        subset="_value"
    )
    value = F.col("_value")
    low = F.col("_low")
    high = F.col("_high")
    coarse_bin = F.rint(F.sign(value) * F.log1p(F.abs(value)) * INITIAL_BINS_PER_UNIT)
    equal_width_bin = F.rint((value - low) / (high - low) * SUB_BINS_PER_BIN)
    fine_bin = F.when(
        F.col("_count") > MAX_COLLECTED_BIN_SIZE, equal_width_bin
    ).otherwise(value)

    unbinned = values.withColumns(
        {"_before": F.lit(0), "_total": F.lit(None).cast("bigint")}
    )
    bins = materialize(
        _split_bins(unbinned, group_cols, coarse_bin, quantiles.values())
    )
    while not (unresolved_bins := bins.filter(low < high)).isEmpty():
        candidates = lookup(values, unresolved_bins, group_cols).filter(
            value.between(low, high)
        )
        bins = materialize(
            bins.filter(low == high).unionByName(
                _split_bins(candidates, group_cols, fine_bin, quantiles.values())
            )
        )
    return bins.groupBy(*group_cols).agg(
        *(
            _interpolate_quantile(quantile).alias(name)
            for name, quantile in quantiles.items()
        )
    )
