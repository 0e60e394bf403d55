"""Analyses based on probabilistic sketches and machine learning models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.analytics import sketches
from tradelake.jobs.gold import publish_gold_table
from tradelake.models import anomalies, forecast, prices, segments
from tradelake.plans.inputs import Source, resolve_inputs
from tradelake.schema import FOB, line_key_columns


def approx_distinct_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate monthly distinct counts of declarations, serials, exporters, products and lines."""
    return sketches.estimate_distinct_counts(resolve_inputs(spark, source).silver())


def approx_rolling_exporters(spark: SparkSession, source: Source) -> DataFrame:
    """Write exporter sketches and estimate distinct exporters per destination over a rolling six-month window."""
    inputs = resolve_inputs(spark, source)
    stored_sketches = publish_gold_table(
        inputs.lake,
        "exporter_sketches",
        sketches.build_exporter_sketches(inputs.silver()),
    )
    return sketches.estimate_rolling_exporters(stored_sketches)


def approx_fob_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the quartiles and 99th percentile of line value per tariff chapter."""
    return sketches.estimate_chapter_quantiles(resolve_inputs(spark, source).silver())


def approx_dominant_exporters(spark: SparkSession, source: Source) -> DataFrame:
    """Find exporters with at least 1% of a month's total value, with an error bound of 0.2% of that total."""
    return sketches.find_heavy_hitter_exporters(resolve_inputs(spark, source).silver())


def hs2_fob_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Return forecast and actual values per chapter for the last six months, training on earlier months."""
    return forecast.backtest_chapters(resolve_inputs(spark, source).silver())


def expected_fob_model(spark: SparkSession, source: Source) -> DataFrame:
    """Return declared FOB and the FOB predicted from earlier prices for each line in the last three months."""
    predictions = prices.backtest_expected_values(
        resolve_inputs(spark, source).silver()
    )
    return predictions.select(
        *line_key_columns(predictions), F.col(FOB).alias("declared_fob"), "expected_fob"
    )


def exporter_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster exporters into five segments by size and market reach."""
    return segments.segment_exporters(resolve_inputs(spark, source).silver())


def line_anomaly_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each line by how anomalous its product, destination, price and volume are for its exporter."""
    return anomalies.compute_anomaly_scores(resolve_inputs(spark, source).silver())
