"""Aggregate table for the monthly dashboard."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.arithmetic import AMOUNT_PARTS, merge_amount, split_amount
from tradelake.functions.identifiers import tariff_chapter, is_non_empty
from tradelake.schema import DESTINATION, EXPORTER_ID, FOB, MONTH, PRODUCT

CUBE_DIMENSIONS = (MONTH, DESTINATION, "hs2")


def build_value_cube(silver: DataFrame) -> DataFrame:
    """Aggregate line count, exporter count and value by month, destination and chapter, with all subtotals.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (month = 4, destination = 2, chapter = 1), which
    distinguishes a subtotal from a group with a null key. Lines are pre-aggregated to one row per exporter
    and cell before the cube expands each row into eight.
    """
    subsets = [
        subset
        for size in range(len(CUBE_DIMENSIONS) + 1)
        for subset in combinations(CUBE_DIMENSIONS, size)
    ]
    measures = {"line_count": F.lit(1), **split_amount(FOB)}
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    return (
        silver.withColumns({"hs2": tariff_chapter(F.col(PRODUCT)), **measures})
        .groupBy(*CUBE_DIMENSIONS, EXPORTER_ID)
        .agg(*sum_exprs)
        .groupingSets(
            [[EXPORTER_ID, *subset] for subset in subsets],
            EXPORTER_ID,
            *CUBE_DIMENSIONS
        )
        .agg(F.grouping_id().cast("int").alias("rolled_up"), *sum_exprs)
        .groupBy("rolled_up", *CUBE_DIMENSIONS)
        .agg(
            F.sum("line_count").alias("line_count"),
            F.count_if(is_non_empty(F.col(EXPORTER_ID))).alias("exporter_count"),
            merge_amount(*map(F.sum, AMOUNT_PARTS)).alias("total_fob"),
        )
    )
