"""Forecast each tariff chapter's monthly value from a linear trend and annual seasonality.

A single chapter's history is short and noisy, so its coefficients are shrunk towards the pooled mean
of all chapters. Noisier series are shrunk more (empirical Bayes shrinkage).
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelake.analytics.facts import compute_chapter_totals
from tradelake.functions.arithmetic import exact_sum, rounded_sum
from tradelake.operators.lineage import materialize
from tradelake.operators.months import collect_months
from tradelake.schema import MONTH
from tradelake.sources.tables import empty_frame

# Model terms and the minimum number of training months required to use each one.
TERMS = {"trend": 12, "sine": 18, "cosine": 18}

# Lower bound on residual variance, so that no single chapter dominates the pooled coefficients.
MIN_NOISE = 1e-4


def _build_orthonormal_terms(
    spark: SparkSession, training_months: Sequence[str], target_months: Sequence[str]
) -> DataFrame:
    """Build each month's terms, orthonormalized over the training months so that coefficients are dot products."""
    months = [*training_months, *target_months]
    month_index = np.array(
        [int(month[:4]) * 12 + int(month[4:]) for month in months], dtype=float
    )
    angle = month_index * np.pi / 6
    raw_terms = {
        "trend": month_index - month_index[0],
        "sine": np.sin(angle),
        "cosine": np.cos(angle),
    }
    train_slice = slice(len(training_months))
    basis = {"level": np.full(len(months), len(training_months) ** -0.5)}
    for name, values in raw_terms.items():
        residual = values - sum(
            (values[train_slice] @ vector[train_slice]) * vector
            for vector in basis.values()
        )
        norm = np.linalg.norm(residual[train_slice])
        basis[name] = (
            residual / norm
            if len(training_months) >= TERMS[name] and norm > 1
            else np.zeros(len(months))
        )
    return spark.createDataFrame(
        pa.table({MONTH: months} | {name: basis[name] for name in TERMS})
    )


def _fit_per_chapter(
    totals: DataFrame, terms: DataFrame, month_count: int
) -> DataFrame:
    """Fit each chapter's mean ``level``, plus its coefficients and residual variance (``noise``) relative to it."""
    value = F.greatest("total_fob", F.lit(0.0))
    relative_value = F.col("relative")
    coefficients = (
        rounded_sum(relative_value * F.col(name)).alias(name) for name in TERMS
    )
    residual_ss = (
        F.col("squares") - month_count - sum(F.col(name) ** 2 for name in TERMS)
    )
    return (
        totals.join(terms, MONTH)
        .withColumn("level", exact_sum(value, Window.partitionBy("hs2")) / month_count)
        .withColumn("relative", F.try_divide(value, "level"))
        .groupBy("hs2", "level")
        .agg(rounded_sum(relative_value**2).alias("squares"), *coefficients)
        .withColumn(
            "noise",
            F.greatest(
                residual_ss / max(month_count - 1 - len(TERMS), 1), F.lit(MIN_NOISE)
            ),
        )
    )


def _shrink_coefficients(fits: DataFrame) -> DataFrame:
    """Shrink each coefficient towards its precision-weighted mean across all chapters."""
    weight = 1 / F.col("noise")
    total_weight, moments = rounded_sum(weight), []
    for name in TERMS:
        mean = rounded_sum(weight * F.col(name)) / total_weight
        prior_variance = (
            rounded_sum(weight * F.col(name) ** 2) - F.count("*")
        ) / total_weight - mean**2
        moments.append(
            F.struct(
                F.coalesce(mean, F.lit(0.0)), F.greatest(prior_variance, F.lit(0.0))
            ).alias(name)
        )
    priors = fits.filter(F.col("level") > 0).agg(*moments).first()
    return fits.withColumns(
        {
            name: mean + (F.col(name) - mean) * variance / (variance + F.col("noise"))
            for name, (mean, variance) in zip(TERMS, priors)
        }
    )


def forecast_chapters(
    totals: DataFrame, training_months: Sequence[str], target_months: Sequence[str]
) -> DataFrame:
    """Forecast each chapter's totals for ``target_months`` from its totals in ``training_months``."""
    if not training_months or not target_months:
        return empty_frame(
            totals.sparkSession, f"hs2 string, {MONTH} string, forecast_fob double"
        )
    terms = _build_orthonormal_terms(
        totals.sparkSession, training_months, target_months
    )
    fits = materialize(
        _fit_per_chapter(
            totals.filter(F.col(MONTH).isin(*training_months)),
            terms,
            len(training_months),
        )
    )
    multiplier = 1 + sum(F.col(name) * F.col(f"{name}_value") for name in TERMS)
    # Values are skewed, so the median has a lower absolute error than the mean. The ratio assumes a log-normal.
    median_to_mean = 1 / F.sqrt(1 + F.col("noise"))
    return (
        _shrink_coefficients(fits)
        .withColumn(MONTH, F.explode(F.lit(list(target_months))))
        .join(
            terms.withColumnsRenamed({name: f"{name}_value" for name in TERMS}), MONTH
        )
        .select(
            "hs2",
            MONTH,
            F.greatest(F.col("level") * multiplier * median_to_mean, F.lit(0.0)).alias(
                "forecast_fob"
            ),
        )
    )


def backtest_chapters(silver: DataFrame, held_out: int = 6) -> DataFrame:
    """Forecast the last ``held_out`` months from the earlier ones and return the forecasts with the actuals."""
    months = collect_months(silver)
    totals = materialize(compute_chapter_totals(silver))
    forecasts = forecast_chapters(totals, months[:-held_out], months[-held_out:])
    actual = F.coalesce("total_fob", F.lit(0.0)).alias("actual_fob")
    return forecasts.join(totals, ["hs2", MONTH], "left").select(
        "hs2", MONTH, actual, "forecast_fob"
    )
