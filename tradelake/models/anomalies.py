"""Score how anomalous each line item is for its exporter by product, destination, price and volume.

All four components are surprisals in nats, so they sum to one score. Profiles use leave-one-out statistics,
so an isolated outlier cannot mask itself. They are smoothed with a market-wide prior, which is the only
baseline for a new exporter or a line item without an exporter.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.arithmetic import rounded_sum
from tradelake.functions.identifiers import (
    CANONICAL_ID_PATTERN,
    format_id,
    name_key,
    strip_id_formatting,
)
from tradelake.models.prices import fit_unit_values, log_unit_value, with_usual_price
from tradelake.operators.joins import lookup, lookup_all
from tradelake.operators.lineage import materialize
from tradelake.schema import (
    DESTINATION,
    EXPORTER_ID,
    FOB,
    MONTH,
    PRODUCT,
    QUANTITY,
    line_key_columns,
)

# Weight of the market prior, as a pseudo-count of the exporter's own line items.
MARKET_PRIOR_WEIGHT = 5

# Minimum number of line items required to use a product's own price statistics.
MIN_PRICE_SUPPORT = 5

# Lower bound on the spread of log prices and log volumes.
MIN_SPREAD = 0.1

# Degrees of freedom of the Student's t-distribution used to score deviations, which are heavy-tailed in practice.
DEGREES_OF_FREEDOM = 8

OUTPUT_COLUMNS = (MONTH, EXPORTER_ID, PRODUCT, DESTINATION, FOB)

# Profile name -> (grouping keys, measures to aggregate in addition to the row count).
PROFILE_SPECS = {
    "of_product": (("code",), ["volume"]),
    "of_place": (("place",), []),
    "own": (("exporter",), []),
    "own_place": (("exporter", "place"), []),
    "own_product": (("exporter", "code"), ["price", "volume"]),
}


def _prepare_observations(silver: DataFrame) -> DataFrame:
    """Return line items with normalized keys, ``price`` as a robust z-score and log-transformed ``volume``."""
    price_zscore = (log_unit_value() - F.col("usual.log_price")) / F.greatest(
        "usual.spread", F.lit(MIN_SPREAD)
    )
    # Normalization is expensive, so run it once per distinct value instead of once per row.
    malformed_id_rows = silver.filter(~F.col(EXPORTER_ID).rlike(CANONICAL_ID_PATTERN))
    id_lookup = malformed_id_rows.groupBy(EXPORTER_ID).agg(
        format_id(strip_id_formatting(F.col(EXPORTER_ID))).alias("tidy_id")
    )
    destination_lookup = silver.groupBy(DESTINATION).agg(
        name_key(F.col(DESTINATION)).alias("place")
    )
    priced_lines = with_usual_price(silver, fit_unit_values(silver), MIN_PRICE_SUPPORT)
    return lookup_all(
        priced_lines, {(DESTINATION,): destination_lookup, (EXPORTER_ID,): id_lookup}
    ).select(
        *line_key_columns(silver),
        *OUTPUT_COLUMNS,
        F.when(F.trim(EXPORTER_ID) != "", F.coalesce("tidy_id", EXPORTER_ID)).alias(
            "exporter"
        ),
        "code",
        "place",
        price_zscore.alias("price"),
        F.log(QUANTITY).alias("volume"),
    )


def _aggregate_profile(measures: list[str]) -> Column:
    """Build an aggregate struct of the row count (``lines``) and each measure's count, sum and sum of squares."""

    def aggregate_moments(value: Column) -> Column:
        total = rounded_sum(value)
        sum_squares = rounded_sum(value * value)
        return F.struct(
            F.count(value).alias("count"),
            total.alias("sum"),
            sum_squares.alias("squares"),
        )

    return F.struct(
        F.count("*").alias("lines"),
        *(aggregate_moments(F.col(name)).alias(name) for name in measures),
    )


def _categorical_surprisal(exporter_profile: str, market_profile: str) -> Column:
    """Return the negative log of the smoothed leave-one-out probability of this category for the exporter."""
    market_probability = F.col(f"{market_profile}.lines") / F.col("market.lines")
    category_count, total_count = (
        F.coalesce(F.col(f"{profile}.lines") - 1, F.lit(0))
        for profile in (exporter_profile, "own")
    )
    return F.log(
        (total_count + MARKET_PRIOR_WEIGHT)
        / (category_count + MARKET_PRIOR_WEIGHT * market_probability)
    )


def _blend_with_prior(
    measure: str, profile: str, prior_mean: Column, prior_variance: Column
) -> tuple[Column, Column]:
    """Return a measure's leave-one-out mean and variance within a profile, shrunk toward the prior."""
    value = F.col(measure)
    moments = F.col(f"{profile}.{measure}")
    weight = F.coalesce(moments["count"] - 1, F.lit(0)) + MARKET_PRIOR_WEIGHT
    total = (
        F.coalesce(moments["sum"] - value, F.lit(0.0))
        + MARKET_PRIOR_WEIGHT * prior_mean
    )
    sum_squares = F.coalesce(
        moments["squares"] - value * value, F.lit(0.0)
    ) + MARKET_PRIOR_WEIGHT * (prior_variance + prior_mean * prior_mean)
    return total / weight, F.greatest(
        sum_squares / weight - (total / weight) ** 2, F.lit(MIN_SPREAD**2)
    )


def _deviation_surprisal(measure: str, mean: Column, variance: Column) -> Column:
    return (
        (DEGREES_OF_FREEDOM + 1)
        / 2
        * F.log1p((F.col(measure) - mean) ** 2 / variance / DEGREES_OF_FREEDOM)
    )


def compute_anomaly_scores(silver: DataFrame) -> DataFrame:
    """Return each line item's four surprisals, their sum (``anomaly_score``) and the top component (``main_reason``).

    A surprisal is 0 when the values needed to compute it are missing.
    """
    observations = materialize(_prepare_observations(silver))
    profiles = {
        group_keys: observations.dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(_aggregate_profile(measures).alias(name))
        for name, (group_keys, measures) in PROFILE_SPECS.items()
    }
    # Join the profiles on the distinct keys first, so the line items only need a single join.
    join_keys = ["exporter", "place", "code"]
    lines = lookup(
        observations,
        lookup_all(observations.select(*join_keys).distinct(), profiles),
        join_keys,
    )
    lines = lines.withColumn(
        "market", materialize(observations.agg(_aggregate_profile(["volume"]))).scalar()
    )

    standard_prior = volume_stats = (F.lit(0.0), F.lit(1.0))
    for profile in ("market", "of_product", "own_product"):
        lines = lines.withColumns(
            dict(
                zip(
                    ("usual_volume", "volume_variance"),
                    _blend_with_prior("volume", profile, *volume_stats),
                )
            )
        )
        volume_stats = (F.col("usual_volume"), F.col("volume_variance"))
    surprisals = {
        "product": _categorical_surprisal("own_product", "of_product"),
        "destination": _categorical_surprisal("own_place", "of_place"),
        "price": _deviation_surprisal(
            "price", *_blend_with_prior("price", "own_product", *standard_prior)
        ),
        "volume": _deviation_surprisal("volume", *volume_stats),
    }
    scores = {reason: F.col(f"{reason}_surprise") for reason in surprisals}
    labeled_scores = (
        F.struct(score.alias("score"), F.lit(reason).alias("reason"))
        for reason, score in scores.items()
    )
    return lines.select(
        *line_key_columns(silver),
        *OUTPUT_COLUMNS,
        *(
            F.coalesce(surprisal, F.lit(0.0)).alias(f"{reason}_surprise")
            for reason, surprisal in surprisals.items()
        ),
    ).withColumns(
        {
            "anomaly_score": sum(scores.values()),
            "main_reason": F.greatest(*labeled_scores)["reason"],
        }
    )
