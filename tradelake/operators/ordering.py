"""Ranks, running totals and top-N queries for groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.arithmetic import AMOUNT_PARTS, merge_amount, split_amount
from tradelake.operators.lineage import materialize


def ranking_order(total_col: str, *keys: str) -> list[Column]:
    """Return the sort order used by all rankings: total descending, then keys ascending, with nulls last."""
    return [F.desc_nulls_last(total_col), *(F.asc_nulls_last(key) for key in keys)]


def key_with_max_weight(key: str, weight: Column) -> Column:
    """Aggregate to the non-null ``key`` of the row with the highest weight, breaking ties by smallest key."""
    return F.min(F.when(F.col(key).isNotNull(), F.struct(-weight, key)))[key]


def top_n(
    df: DataFrame, order_by: Sequence[Column], n: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows, per group if ``group_cols`` is given, numbered by ``rank_no``.

    Spark limits each partition to its local top rows before the shuffle.
    """
    rank_no = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    candidates = df if group_cols else df.orderBy(*order_by).limit(n)
    top_rows = candidates.withColumn("rank_no", rank_no).filter(F.col("rank_no") <= n)
    return top_rows.withColumn("rank_no", F.col("rank_no").cast("bigint"))


def with_rank(
    df: DataFrame,
    order_by: Sequence[Column],
    group_cols: Sequence[str] = (),
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``rank_no``, the 1-based row number within each group, and ``group_size``.

    For each column X in ``sum_cols``, also add its running total, ``X_running``, and its
    group total, ``X_overall``.

    A plain window would sort a whole group in one task. Instead, rows are range-partitioned by sort
    order, windows run per partition, and each partition is offset by the subtotals of the preceding ones.
    """
    # Range boundaries are sampled, so materialize the partitions before reading them twice.
    partitioned = df.repartitionByRange(*group_cols, *order_by).withColumn(
        "_slice_no", F.spark_partition_id()
    )
    partitioned = materialize(partitioned).withColumns(
        {"_slice": F.struct("_slice_no", *group_cols), "_rows": F.lit(1)}
    )
    measures = ["_rows", *sum_cols]

    group_window = Window.partitionBy(*(f"_slice.{key}" for key in group_cols))
    preceding_window = group_window.orderBy("_slice._slice_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = partitioned.groupBy("_slice").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    offsets = subtotals.select(
        "_slice",
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(name)
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_overall") for name in measures),
    )

    # Union each offset in as the first row of its window partition to avoid a join.
    is_offset = F.col("_slice_no").isNull()
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(is_offset.desc(), *order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {f"{name}_running": F.sum(name).over(running_window) for name in measures}
    sums |= {
        f"{name}_overall": F.first(f"{name}_overall").over(running_window)
        for name in measures
    }
    return (
        partitioned.unionByName(offsets, allowMissingColumns=True)
        .withColumns(sums)
        .filter(~is_offset)
        .select(*df.columns, *sums)
        .withColumnsRenamed({"_rows_running": "rank_no", "_rows_overall": "group_size"})
    )


def with_rank_and_running_total(
    df: DataFrame,
    amount_col: str,
    order_by: Sequence[Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply ``with_rank`` and add the exact ``running_total`` and ``group_total`` of ``amount_col``."""
    return with_rank(
        df.withColumns(split_amount(amount_col)), order_by, group_cols, AMOUNT_PARTS
    ).select(
        *df.columns,
        "rank_no",
        "group_size",
        merge_amount(*(F.col(f"{part}_running") for part in AMOUNT_PARTS)).alias(
            "running_total"
        ),
        merge_amount(*(F.col(f"{part}_overall") for part in AMOUNT_PARTS)).alias(
            "group_total"
        ),
    )
