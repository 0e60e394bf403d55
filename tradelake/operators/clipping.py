"""Iterative sigma clipping for groups of any size.

The retained values always form an interval, so a group's state is just its lower and upper bounds. Each
pass aggregates a group's retained values into a histogram and runs the clipping iterations on that.
This is exact as long as every threshold falls between bins. If one falls inside a bin, the group is
deferred to the next pass, which filters the values by the new bounds and uses much finer bins near them.
"""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.operators.joins import lookup
from tradelake.operators.lineage import materialize

# Sized for log values: the full double range fits into 750,000 bins, and real data into a few thousand.
BIN_WIDTH = 1 / 256

# Once a group has bounds, the outer third of its interval is also binned on a grid with this many steps.
FINE_STEPS = 100_000

# Added to the threshold so that floating-point noise does not clip a group of identical values.
TOLERANCE = 1e-9

_CLIP_RESULT_SCHEMA = "low double, high double, removals int, kept_count bigint, mean double, is_done boolean"


def _clip_histogram(histogram: np.ndarray, num_sigmas: float) -> tuple:
    """Clip a flattened histogram until it converges or a threshold falls inside a bin."""
    bins = histogram.reshape(-1, 5)
    clip_iterations = 0
    while True:
        bin_mins, bin_maxes, counts, means, variances = bins.T
        count = counts.sum()
        mean = counts @ means / count
        max_deviation = (
            num_sigmas * np.sqrt(counts @ (variances + (means - mean) ** 2) / count)
            + TOLERANCE
        )
        low = max(mean - max_deviation, bin_mins[0])
        high = min(mean + max_deviation, bin_maxes[-1])
        in_bounds = (bin_mins >= low) & (bin_maxes <= high)
        if in_bounds.all():
            return low, high, clip_iterations, int(count), mean, True
        clip_iterations += 1
        if (~in_bounds & (bin_maxes >= low) & (bin_mins <= high)).any():
            return low, high, clip_iterations, int(count), mean, False
        bins = bins[in_bounds]


def _clip_pass(values: DataFrame, group_col: str, num_sigmas: float) -> DataFrame:
    """Run one pass over ``values``, which include their group's current bounds, ``row_count`` and ``removals``."""

    @F.pandas_udf(_CLIP_RESULT_SCHEMA)
    def clip_histograms(histograms: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_clip_histogram(histogram, num_sigmas) for histogram in histograms]
        )

    value = F.col("value")
    relative_position = F.try_divide(value - F.col("low"), F.col("high") - F.col("low"))
    fine_bin = F.when(
        F.abs(relative_position - 0.5) > 1 / 3, F.floor(relative_position * FINE_STEPS)
    )
    bin_stats = F.array(
        F.min(value),
        F.max(value),
        F.count("*").cast("double"),
        F.avg(value),
        F.var_pop(value),
    )
    return (
        values.groupBy(
            group_col, "row_count", "removals", F.floor(value / BIN_WIDTH), fine_bin
        )
        .agg(bin_stats.alias("bin"), F.count("*").alias("rows"))
        .groupBy(group_col, "row_count", F.col("removals").alias("earlier_removals"))
        .agg(
            F.flatten(F.sort_array(F.collect_list("bin"))).alias("histogram"),
            F.sum("rows").alias("rows"),
        )
        .withColumns(
            {
                "outcome": clip_histograms("histogram"),
                "row_count": F.coalesce("row_count", "rows"),
            }
        )
        .select(group_col, "row_count", "earlier_removals", "outcome.*")
        .withColumn("removals", F.col("removals") + F.col("earlier_removals"))
    )


def sigma_clip(
    df: DataFrame, group_col: str, value_col: str, num_sigmas: float = 3.0
) -> DataFrame:
    """Remove values more than ``num_sigmas`` standard deviations from their group's mean until convergence.

    Returns each group's ``row_count`` before clipping, ``kept_count`` and ``mean`` after clipping, and
    ``removals``, the number of iterations that removed at least one value. Null values are ignored.
    """
    if num_sigmas < 1:
        raise ValueError(
            "with less than one deviation, a group could lose all its values"
        )
    values = materialize(df.select(group_col, F.col(value_col).alias("value"))).where(
        F.col("value").isNotNull()
    )
    null_bigint = F.lit(None).cast("bigint")
    remaining = values.withColumns(
        {
            "low": null_bigint,
            "high": null_bigint,
            "row_count": null_bigint,
            "removals": F.lit(0),
        }
    )
    converged_dfs = []
    while True:
        results = materialize(_clip_pass(remaining, group_col, num_sigmas))
        converged_dfs.append(
            results.where("is_done").select(
                group_col, "row_count", "kept_count", "removals", "mean"
            )
        )
        pending = results.where(~F.col("is_done")).select(
            group_col, "row_count", "removals", "low", "high"
        )
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, converged_dfs)
        remaining = lookup(values, pending, [group_col]).where(
            F.col("value").between(F.col("low"), F.col("high"))
        )
