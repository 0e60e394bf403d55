"""Segment exporters by size and market reach using k-means.

MLlib initializes k-means from a sample that depends on partitioning, and may leave a cluster empty. This
implementation uses fixed initial centroids and exact sums, and reseeds empty clusters, so it is deterministic.
Each iteration is a single aggregation, and only the centroids are collected to the driver.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.analytics.companies import exporter_profiles
from tradelake.functions.arithmetic import exact_sum
from tradelake.functions.identifiers import is_non_empty
from tradelake.operators.lineage import materialize
from tradelake.schema import EXPORTER_ID, FOB

FEATURES = (
    "positive_fob",
    "line_count",
    "destination_count",
    "product_count",
    "active_months",
)
SCALED_FEATURES = tuple(f"{feature}_z" for feature in FEATURES)

# Stop iterating once the sum of squared distances improves by less than this fraction.
MIN_COST_IMPROVEMENT = 0.01

# A squared distance below this is floating-point noise.
ZERO_DISTANCE_TOLERANCE = 1e-24

Centroid = tuple[float, ...]


def build_exporter_features(silver: DataFrame) -> DataFrame:
    """Compute size and market reach features for each exporter ID."""
    lines = silver.filter(is_non_empty(F.col(EXPORTER_ID))).withColumn(
        FOB, F.greatest(FOB, F.lit(0.0))
    )
    return (
        exporter_profiles(lines)
        .withColumnRenamed("total_fob", "positive_fob")
        .select(EXPORTER_ID, *FEATURES)
    )


def _standardize_features(features: DataFrame) -> DataFrame:
    """Add ``SCALED_FEATURES``: the z-score of each log-transformed feature, or 0 if the feature is constant."""
    log_cols = [F.log1p(feature) for feature in FEATURES]

    def mean_and_stddev(column: Column) -> Column:
        mean, mean_square = (
            exact_sum(power) / F.count("*") for power in (column, column * column)
        )
        return F.struct(
            mean,
            F.when(
                F.min(column) < F.max(column), F.sqrt(F.abs(mean_square - mean * mean))
            ),
        )

    stats = features.agg(*map(mean_and_stddev, log_cols)).first()
    z_scores = (
        (column - mean) / stddev if stddev else F.lit(0.0)
        for column, (mean, stddev) in zip(log_cols, stats)
    )
    return features.withColumns(dict(zip(SCALED_FEATURES, z_scores)))


def _with_nearest_centroid(points: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """Add the index of each point's nearest centroid as ``segment``, and the squared ``distance`` to it."""
    distances = (
        " + ".join(
            f"pow({feature} - ({coord!r}D), 2)"
            for feature, coord in zip(SCALED_FEATURES, centroid)
        )
        for centroid in centroids
    )
    return (
        points.withColumn("distances", F.array(*map(F.expr, distances)))
        .withColumn("distance", F.array_min("distances"))
        .withColumn(
            "segment", F.array_position("distances", F.col("distance")).cast("int") - 1
        )
    )


def _fit_centroids(points: DataFrame, num_segments: int) -> list[Centroid]:
    # All features grow with exporter size, so space the initial centroids evenly along the diagonal.
    centroids = [
        (4 * (index + 0.5) / num_segments - 1.5,) * len(SCALED_FEATURES)
        for index in range(num_segments)
    ]
    means = F.array(*(exact_sum(feature) / F.count("*") for feature in SCALED_FEATURES))
    aggregates = (means.alias("mean"), exact_sum("distance").alias("cost"))
    previous_cost = math.inf
    while True:
        segments = (
            _with_nearest_centroid(points, centroids)
            .groupBy("segment")
            .agg(*aggregates)
            .collect()
        )
        cost = math.fsum(segment["cost"] for segment in segments)
        if (
            len(segments) == num_segments
            and cost >= (1 - MIN_COST_IMPROVEMENT) * previous_cost
        ):
            return centroids
        centroids = sorted(
            (tuple(segment["mean"]) for segment in segments),
            key=lambda centroid: (sum(centroid), centroid),
        )
        previous_cost = cost
        if len(centroids) < num_segments:
            distance, *farthest_point = (
                _with_nearest_centroid(points, centroids)
                .agg(F.max(F.struct("distance", *SCALED_FEATURES)))
                .first()[0]
            )
            if distance < ZERO_DISTANCE_TOLERANCE:
                return centroids
            centroids = [*centroids, tuple(farthest_point)]
            previous_cost = math.inf


def segment_exporters(silver: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each exporter's features and ``segment``, numbered from 0 for the smallest exporters."""
    features = materialize(build_exporter_features(silver))
    if features.isEmpty():
        return features.withColumn("segment", F.lit(0))
    points = materialize(_standardize_features(features))
    return _with_nearest_centroid(points, _fit_centroids(points, num_segments)).select(
        EXPORTER_ID, *FEATURES, "segment"
    )
