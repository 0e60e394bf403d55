"""Reports on export value over time and by company, destination and product."""

from pyspark.sql import DataFrame, SparkSession

from tradelake.analytics import (
    companies,
    concentration,
    dashboard,
    destinations,
    products,
    trends,
)
from tradelake.jobs.gold import publish_gold_table
from tradelake.plans.inputs import Source, resolve_inputs


def monthly_fob_series(spark: SparkSession, source: Source) -> DataFrame:
    """Return total export value by month."""
    return trends.build_monthly_series(resolve_inputs(spark, source).month_facts())


def monthly_fob_change(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the month-over-month and year-over-year change in export value."""
    return trends.compute_monthly_change(resolve_inputs(spark, source).month_facts())


def monthly_fob_moving_average(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the moving average of monthly totals over three calendar months."""
    return trends.compute_moving_average(resolve_inputs(spark, source).month_facts())


def monthly_change_breakdown(spark: SparkSession, source: Source) -> DataFrame:
    """Break down each month's change in value by entering, exiting, growing and shrinking exporters."""
    return trends.decompose_monthly_change(
        resolve_inputs(spark, source).company_facts()
    )


def top_companies_latest_month(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top 10 companies by export value in the latest month."""
    return companies.top_companies(resolve_inputs(spark, source).company_facts())


def company_ranks_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Write and return every company's rank within each month."""
    inputs = resolve_inputs(spark, source)
    ranks = companies.company_ranks(inputs.company_facts())
    return publish_gold_table(
        inputs.lake, "company_ranks_by_month", ranks, by_month=True
    )


def company_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Write and return each exporter's active period, volume, main destination and main chapter."""
    inputs = resolve_inputs(spark, source)
    return publish_gold_table(
        inputs.lake, "dim_empresa_profile", companies.exporter_profiles(inputs.silver())
    )


def company_name_history(spark: SparkSession, source: Source) -> DataFrame:
    """Write and return each exporter ID's name history, with the months in which each name was used."""
    inputs = resolve_inputs(spark, source)
    return publish_gold_table(
        inputs.lake, "dim_empresa_history", companies.name_history(inputs.silver())
    )


def company_concentration_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the full Pareto curve of companies over the last 12 months."""
    return concentration.concentration_curve(
        resolve_inputs(spark, source).company_facts()
    )


def top_company_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of each month's value held by the top 1, 3, 5 and 10 companies."""
    return concentration.leader_shares(resolve_inputs(spark, source).company_facts())


def concentration_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Find months in which the share of the top five companies increased."""
    return concentration.rising_concentration(
        resolve_inputs(spark, source).company_facts()
    )


def rolling_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Count the companies that make up 80% of value and measure inequality over a rolling 12-month window."""
    return concentration.rolling_curve(resolve_inputs(spark, source).company_facts())


def product_exporter_dependence(spark: SparkSession, source: Source) -> DataFrame:
    """Measure exporter concentration for each product over the last 12 months."""
    return concentration.exporter_dependence(resolve_inputs(spark, source).silver())


def top_destinations_6m(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top 15 destinations by export value over the last six months."""
    return destinations.top_destinations(
        resolve_inputs(spark, source).destination_facts()
    )


def destination_ranks_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Write and return every destination's rank within each month, along with its previous month's rank."""
    inputs = resolve_inputs(spark, source)
    ranks = destinations.destination_ranks(inputs.destination_facts())
    return publish_gold_table(
        inputs.lake, "destination_ranks_by_month", ranks, by_month=True
    )


def destination_shipment_means(spark: SparkSession, source: Source) -> DataFrame:
    """Compute shipment counts and mean values per destination over the last six months."""
    return destinations.shipment_means(resolve_inputs(spark, source).silver())


def destination_mix_shift(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each destination's tariff chapter shares between the last six months and the previous six."""
    return destinations.mix_shift(resolve_inputs(spark, source).silver())


def top_products_month_pivot(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly values for the top 10 tariff codes and write a pivoted copy for a heat map."""
    inputs = resolve_inputs(spark, source)
    grid = products.top_product_grid(inputs.silver())
    publish_gold_table(inputs.lake, "top_products_by_month", products.widen_grid(grid))
    return grid


def product_month_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Sum both the cleaned and the leniently parsed amounts by tariff code and month."""
    return products.totals_by_both_readings(resolve_inputs(spark, source).silver())


def product_trend_slopes(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a linear trend to each tariff code's monthly value to identify growing and declining products."""
    return products.trend_slopes(resolve_inputs(spark, source).silver())


def hs2_monthly_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each tariff chapter's value and share by month."""
    return products.chapter_trend(resolve_inputs(spark, source).silver())


def hs2_seasonal_index(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each chapter's seasonal index by calendar month, relative to its monthly average."""
    return products.seasonal_index(resolve_inputs(spark, source).silver())


def hs2_price_volume(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose each chapter's annual growth into price and volume effects."""
    return products.price_and_volume(resolve_inputs(spark, source).silver())


def dashboard_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Write and return value, line and exporter counts by month, destination and chapter, with all subtotals."""
    inputs = resolve_inputs(spark, source)
    return publish_gold_table(
        inputs.lake, "dashboard_cube", dashboard.build_value_cube(inputs.silver())
    )
