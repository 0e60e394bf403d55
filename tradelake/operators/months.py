"""Helpers for listing, filtering and partitioning by the months in a table.

The number of distinct months stays small regardless of row count. It is therefore safe to collect them,
store them in one array, or run an unpartitioned window over a table with one row per month.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.schema import MONTH

# Data in arrival order has up to about this many months per partition, because of late-arriving lines.
MONTHS_PER_ARRANGED_PARTITION = 6
SMALL_FILE_ROWS = 10_000


def collect_months(df: DataFrame) -> list[str]:
    """Return the distinct months in ascending order."""
    return sorted(row[MONTH] for row in df.select(MONTH).distinct().collect())


def rebalance_by_month(df: DataFrame) -> DataFrame:
    """Shuffle by month, keeping a small month in one partition and splitting a large one across several."""
    return df.hint("rebalance", MONTH)


def arrange_by_month(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Prepare ``df`` for a month-partitioned write without many small files, and return it with its months.

    Scans only the month column to check whether the existing partitioning avoids small files and has
    enough parallelism for the cluster. This holds for data in arrival order, or in any order if each
    partition has enough rows per month to produce reasonably sized files. Otherwise ``df`` is rebalanced.
    """
    counts = (
        df.select(MONTH, F.spark_partition_id().alias("partition"))
        .groupBy(MONTH, "partition")
        .count()
    )
    months, num_files, num_partitions, num_rows = counts.agg(
        F.collect_set(MONTH),
        F.count("*"),
        F.count_distinct("partition"),
        F.zeroifnull(F.sum("count")),
    ).first()
    has_enough_partitions = (
        2 * num_partitions > df.sparkSession.sparkContext.defaultParallelism
    )
    within_file_limit = num_files <= len(months) + max(
        MONTHS_PER_ARRANGED_PARTITION * num_partitions, num_rows // SMALL_FILE_ROWS
    )
    return (
        df if has_enough_partitions and within_file_limit else rebalance_by_month(df)
    ), sorted(months)


def month_array(df: DataFrame) -> Column:
    """Return a scalar subquery for the array of distinct months in ascending order."""
    return df.select(MONTH).distinct().agg(F.sort_array(F.collect_list(MONTH))).scalar()


def in_latest_months(df: DataFrame, num_months: int) -> Column:
    """Return a predicate matching the latest ``num_months`` months in ``df``, which need not be consecutive.

    The comparison with a scalar subquery is pushed down to the scan and prunes month partitions.
    """
    latest = df.select(MONTH).distinct().orderBy(F.desc(MONTH)).limit(num_months)
    return F.col(MONTH) >= latest.agg(F.min(MONTH)).scalar()


def latest_months(df: DataFrame, num_months: int) -> DataFrame:
    """Filter ``df`` to the latest ``num_months`` months it contains."""
    return df.filter(in_latest_months(df, num_months))


def fill_missing_months(
    totals: DataFrame, keys: Sequence[str], months: Column
) -> DataFrame:
    """Expand each key to all ``months``, filling gaps with 0. Expects at most one row per key and month."""
    measures = [name for name in totals.columns if name not in (*keys, MONTH)]
    measures_by_month = F.map_from_entries(
        F.collect_list(F.struct(MONTH, F.struct(*measures)))
    )
    month_values = F.try_element_at("_series", F.col(MONTH))
    return (
        totals.groupBy(*keys)
        .agg(measures_by_month.alias("_series"))
        .withColumn("_months", months)
        .withColumn(MONTH, F.explode("_months"))
        .select(
            *keys,
            MONTH,
            *(
                F.coalesce(month_values[name], F.lit(0)).alias(name)
                for name in measures
            ),
        )
    )


def explode_trailing_windows(
    totals: DataFrame, months: Column, window_size: int
) -> DataFrame:
    """Repeat each row per ``window_end`` whose trailing ``window_size`` entries of ``months`` include its month."""
    window_ends = F.slice(
        "_months", F.array_position("_months", F.col(MONTH)).cast("int"), window_size
    )
    return totals.withColumn("_months", months).select(
        *totals.columns, F.explode(window_ends).alias("window_end")
    )
