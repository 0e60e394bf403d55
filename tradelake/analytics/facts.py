"""Monthly export value, overall and by company, destination, product and chapter.

A total is null if none of its lines has a parseable value. Null keys form their own groups.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.arithmetic import exact_sum
from tradelake.functions.identifiers import tariff_chapter
from tradelake.schema import COMPANY, DESTINATION, FOB, MONTH, PRODUCT


def month_totals(df: DataFrame, amount_col: str = FOB) -> DataFrame:
    """Sum export value by month, from silver or a finer-grained fact table."""
    return df.groupBy(MONTH).agg(exact_sum(amount_col).alias("total_fob_usd"))


def company_totals(silver: DataFrame) -> DataFrame:
    """Sum export value by month and company, where a company is an (id, name) pair."""
    return silver.groupBy(MONTH, *COMPANY).agg(exact_sum(FOB).alias("total_fob"))


def destination_totals(silver: DataFrame) -> DataFrame:
    """Sum export value by month and destination."""
    return silver.groupBy(MONTH, DESTINATION).agg(exact_sum(FOB).alias("total_fob"))


def get_lines_with_tariff_code(silver: DataFrame) -> DataFrame:
    """Return lines with a non-null tariff code, adding its chapter as ``hs2``."""
    return silver.filter(F.col(PRODUCT).isNotNull()).withColumn(
        "hs2", tariff_chapter(F.col(PRODUCT))
    )


def _aggregate_monthly_totals(lines: DataFrame, key_col: str) -> DataFrame:
    return lines.groupBy(key_col, MONTH).agg(
        F.count("*").alias("line_count"), exact_sum(FOB).alias("total_fob")
    )


def compute_product_totals(silver: DataFrame) -> DataFrame:
    """Compute the line count and total value per tariff code and month."""
    return _aggregate_monthly_totals(get_lines_with_tariff_code(silver), PRODUCT)


def compute_chapter_totals(silver: DataFrame) -> DataFrame:
    """Compute the line count and total value per tariff chapter and month."""
    return _aggregate_monthly_totals(get_lines_with_tariff_code(silver), "hs2")
