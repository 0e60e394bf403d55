"""Estimate a line's expected value as its quantity times the median unit value of its product.

Medians are robust to misplaced decimal points. A product without history falls back to its chapter's
median, and a chapter without history to the global median. Malformed tariff codes are repaired first
so that they match their product's history.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.identifiers import tariff_chapter, repair_tariff_code
from tradelake.operators.joins import lookup_all
from tradelake.operators.lineage import materialize
from tradelake.operators.months import in_latest_months
from tradelake.schema import FOB, PRODUCT, QUANTITY

# Log unit values are binned in steps of 0.1%, which bounds a product's histogram size regardless of line count.
LOG_STEP = 0.001

# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349

# Log values are clamped to this magnitude so that exp() returns a finite, positive double.
LOG_RANGE = 700.0

# Grouping IDs of the model's aggregation levels.
OF_PRODUCT, OF_CHAPTER, OF_ALL = 0, 1, 3


def log_unit_value() -> Column:
    """Return the log of a line's dollars per unit, or null unless both value and quantity are positive."""
    return F.log(FOB) - F.log(QUANTITY)


def with_product_keys(silver: DataFrame) -> DataFrame:
    """Add the repaired tariff ``code`` and its ``hs2`` chapter."""
    code = F.coalesce(repair_tariff_code(F.col(PRODUCT)), F.col(PRODUCT))
    return silver.withColumn("code", code).withColumn(
        "hs2", tariff_chapter(F.col("code"))
    )


def fit_unit_values(silver: DataFrame) -> DataFrame:
    """Compute the median ``log_price``, IQR-based ``spread`` and line count (``support``) at each ``level``."""

    def min_bin_value(condition: Column) -> Column:
        return F.min(F.when(condition, F.col("step"))) * LOG_STEP

    keys = ("level", "hs2", "code")
    group_window = Window.partitionBy(*keys)
    cdf = F.col("reached")
    bin_counts = silver.groupBy(
        PRODUCT, F.rint(log_unit_value() / LOG_STEP).alias("step")
    ).count()
    return materialize(
        with_product_keys(bin_counts.filter(F.col("step").isNotNull()))
        .groupingSets(
            [["step", "hs2", "code"], ["step", "hs2"], ["step"]], "step", "hs2", "code"
        )
        .agg(F.grouping_id().alias("level"), F.sum("count").alias("lines"))
        .withColumn(
            "reached",
            F.sum("lines").over(group_window.orderBy("step"))
            / F.sum("lines").over(group_window),
        )
        .groupBy(*keys)
        .agg(
            ((min_bin_value(cdf >= 0.5) + min_bin_value(cdf > 0.5)) / 2).alias(
                "log_price"
            ),
            (
                (min_bin_value(cdf >= 0.75) - min_bin_value(cdf >= 0.25)) / NORMAL_IQR
            ).alias("spread"),
            F.sum("lines").alias("support"),
        )
    )


def with_usual_price(
    silver: DataFrame, model: DataFrame, min_support: int = 1
) -> DataFrame:
    """Add a ``usual`` struct with the ``log_price`` and ``spread`` of the most granular level with enough lines."""
    estimate = F.struct("log_price", "spread")
    supported = model.filter(F.col("support") >= min_support)
    by_product = supported.filter(F.col("level") == OF_PRODUCT).select(
        "code", estimate.alias("of_product")
    )
    by_chapter = supported.filter(F.col("level") == OF_CHAPTER).select(
        "hs2", estimate.alias("of_chapter")
    )
    overall = model.filter(F.col("level") == OF_ALL).select(estimate).scalar()
    lines = lookup_all(
        with_product_keys(silver),
        {("code",): by_product.dropna(), ("hs2",): by_chapter.dropna()},
    )
    return lines.withColumn(
        "usual", F.coalesce("of_product", "of_chapter", overall)
    ).drop("of_product", "of_chapter")


def with_expected_value(silver: DataFrame, model: DataFrame) -> DataFrame:
    """Return lines with a positive quantity and add ``expected_fob``. An empty model yields no rows."""
    lines = with_usual_price(silver.filter(F.col(QUANTITY) > 0), model).filter(
        F.col("usual").isNotNull()
    )
    log_value = F.least(
        F.greatest(F.log(QUANTITY) + F.col("usual.log_price"), F.lit(-LOG_RANGE)),
        F.lit(LOG_RANGE),
    )
    return lines.select(*silver.columns, F.exp(log_value).alias("expected_fob"))


def backtest_expected_values(silver: DataFrame, held_out: int = 3) -> DataFrame:
    """Predict line values for the last ``held_out`` months with a model fitted on the earlier months."""
    is_held_out = in_latest_months(silver, held_out)
    return with_expected_value(
        silver.filter(is_held_out), fit_unit_values(silver.filter(~is_held_out))
    )
