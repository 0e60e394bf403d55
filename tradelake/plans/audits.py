"""Data quality audits of input files, export lines and pipeline runs."""

from pyspark.sql import DataFrame, SparkSession

from tradelake.analytics import (
    cleaning,
    file_schemas,
    identity,
    master_data,
    operations,
    validation,
)
from tradelake.jobs.bronze import read_records
from tradelake.jobs.gold import publish_gold_table
from tradelake.plans.inputs import Source, resolve_inputs
from tradelake.schema import MONTH, RAW_FOB, line_key_columns


def header_normalization(spark: SparkSession, source: Source) -> DataFrame:
    """Map the header fields of each delimited file to unique, normalized column names."""
    return file_schemas.extract_header_columns(
        resolve_inputs(spark, source).bronze_headers()
    )


def schema_drift_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Detect columns added to or removed from the delimited files from month to month."""
    return file_schemas.detect_schema_drift(
        resolve_inputs(spark, source).bronze_headers()
    )


def company_labels_by_schema(spark: SparkSession, source: Source) -> DataFrame:
    """Sum monthly value by company label across files that use different company name columns."""
    records = read_records(
        resolve_inputs(spark, source).bronze_files(),
        **file_schemas.resolve_label_columns()
    )
    return file_schemas.sum_by_company_label(records)


def cleaning_failures(spark: SparkSession, source: Source) -> DataFrame:
    """Count missing, unparseable and potentially misparsed values per month and field."""
    return cleaning.count_parse_failures(resolve_inputs(spark, source).silver())


def find_multi_number_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Find lines whose USD amount contains multiple numeric tokens under lenient parsing."""
    lines = cleaning.find_multi_number_lines(resolve_inputs(spark, source).silver())
    return lines.select(*line_key_columns(lines), MONTH, RAW_FOB, "tokens", "token_sum")


def compare_amount_parsing_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the cleaned, raw and leniently parsed USD amounts for each month."""
    return cleaning.compare_amount_parsers(resolve_inputs(spark, source).silver())


def normalize_exporter_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Map each exporter ID variant to its normalized ID."""
    return cleaning.profile_exporter_id_variants(resolve_inputs(spark, source).silver())


def repair_tariff_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each tariff code variant with its normalized code and total value."""
    return cleaning.profile_tariff_code_variants(resolve_inputs(spark, source).silver())


def repair_declaration_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each line's declaration date, recovering dates that cleaning left null, including Excel serial dates."""
    return cleaning.audit_date_repairs(resolve_inputs(spark, source).silver())


def destination_spellings(spark: SparkSession, source: Source) -> DataFrame:
    """Return each destination variant with its canonical spelling and the country's total across all variants."""
    return cleaning.profile_destination_variants(resolve_inputs(spark, source).silver())


def row_fingerprints(spark: SparkSession, source: Source) -> DataFrame:
    """Return each line's concatenated and safe fingerprints, flagging collisions in the concatenated one."""
    return cleaning.audit_fingerprint_collisions(resolve_inputs(spark, source).silver())


def fob_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Find lines whose FOB value is an outlier within their tariff chapter."""
    return validation.find_value_outliers(resolve_inputs(spark, source).silver())


def check_exchange_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Find lines whose peso/USD rate deviates by more than 10% from the rate implied by that day's lines."""
    return validation.find_exchange_rate_outliers(
        resolve_inputs(spark, source).silver()
    )


def late_declarations(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize how much of each reporting month was declared in earlier or later months."""
    return validation.summarize_declaration_lags(resolve_inputs(spark, source).silver())


def check_serial_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Find declarations with duplicate, missing or unparseable serial numbers."""
    return validation.find_serial_number_errors(resolve_inputs(spark, source).silver())


def unit_value_clipping(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each product's typical unit value, iteratively removing outliers until none remain."""
    return validation.estimate_unit_values(resolve_inputs(spark, source).silver())


def exporter_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster exporter IDs linked by shared names, either directly or transitively through renames."""
    return identity.cluster_exporter_ids(resolve_inputs(spark, source).silver())


def similar_company_names(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of company names with an edit distance of one."""
    return identity.find_similar_names(resolve_inputs(spark, source).silver())


def company_crosswalk(spark: SparkSession, source: Source) -> DataFrame:
    """Map each month's stored IDs and names to a resolved company, with the evidence for each match."""
    return master_data.resolve_companies(resolve_inputs(spark, source).silver())


def company_master_records(spark: SparkSession, source: Source) -> DataFrame:
    """Write and return one master record per resolved company, with its total across all variants."""
    inputs = resolve_inputs(spark, source)
    crosswalk = publish_gold_table(
        inputs.lake, "company_crosswalk", master_data.resolve_companies(inputs.silver())
    )
    return publish_gold_table(
        inputs.lake, "dim_empresa_master", master_data.build_master_records(crosswalk)
    )


def stage_run_health(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize failures, hung runs, retries and durations by stage and run month."""
    return operations.summarize_stage_runs(resolve_inputs(spark, source).stage_runs())
