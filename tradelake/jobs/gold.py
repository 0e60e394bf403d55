"""Build gold from silver: three monthly fact tables and the company, country and product dimensions.

Only month-partitioned tables are computed from silver. The rest are derived from those, so an incremental
refresh skips unchanged silver months and still matches a full rebuild. No table is truncated while its
new rows are computed: month partitions are swapped in once complete, and the other tables are rewritten.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.analytics.facts import company_totals, destination_totals, month_totals
from tradelake.analytics.revisions import reconcile, stacked_facts
from tradelake.functions.identifiers import tariff_chapter
from tradelake.lake import Lake, validate_months
from tradelake.operators.joins import join_null_safe, lookup
from tradelake.operators.lineage import materialize
from tradelake.schema import (
    COMPANY,
    DESTINATION,
    EXPORTER_ID,
    EXPORTER_NAME,
    MONTH,
    PRODUCT,
)
from tradelake.session import run_concurrently
from tradelake.sources.tables import MonthlyTable

SUMMARY_RECORD = "silver_to_gold_summary"


def _product_line_counts_table(lake: Lake) -> MonthlyTable:
    return lake.monthly_table(
        "metadata/product_lines", f"{MONTH} string, {PRODUCT} string, line_count bigint"
    )


def _write_and_read_back(
    table: MonthlyTable, df: DataFrame, months: list[str] | None
) -> DataFrame:
    """Overwrite the partitions for ``months`` (all of them if ``None``) and return the full table."""
    table.replace_months(df, table.months() if months is None else months)
    return table.read()


def _min_name_per_exporter(companies: DataFrame) -> DataFrame:
    return companies.groupBy(EXPORTER_ID).agg(F.min(EXPORTER_NAME).alias(EXPORTER_NAME))


def _merge_company_dimension(
    lake: Lake, facts: DataFrame, months: list[str]
) -> DataFrame:
    """Return the company dimension that results from replacing ``months`` with ``facts``.

    New names are merged in. Other months are read only for IDs that lose a name, which late-arriving lines never cause.
    """
    fact_table = lake.company_totals
    new_names = facts.select(*COMPANY)
    dimension = lake.companies.read()
    removed_names = join_null_safe(
        fact_table.read(months).select(*COMPANY), new_names, COMPANY, "left_anti"
    )
    if not (
        affected_ids := materialize(removed_names.select(EXPORTER_ID).distinct())
    ).isEmpty():
        other_month_companies = fact_table.read(
            set(fact_table.months()).difference(months)
        ).select(*COMPANY)
        dimension = join_null_safe(dimension, affected_ids, [EXPORTER_ID], "left_anti")
        dimension = dimension.unionByName(
            lookup(other_month_companies, affected_ids, [EXPORTER_ID], "left_semi")
        )
    return _min_name_per_exporter(dimension.unionByName(new_names))


def _build_companies(lake: Lake, silver: DataFrame, months: list[str] | None) -> None:
    if months is None or not lake.companies.exists():
        lake.companies.rewrite(
            _min_name_per_exporter(
                _write_and_read_back(
                    lake.company_totals, company_totals(silver), months
                )
            )
        )
        return
    # Write the dimension first, so that after a failure the old facts can still show which names were removed.
    facts = materialize(company_totals(silver))
    lake.companies.rewrite(_merge_company_dimension(lake, facts, months))
    _write_and_read_back(lake.company_totals, facts, months)


def _build_destinations(
    lake: Lake, silver: DataFrame, months: list[str] | None
) -> None:
    facts = _write_and_read_back(
        lake.destination_totals, destination_totals(silver), months
    )
    run_concurrently(
        lake.spark,
        lambda: lake.month_totals.rewrite(month_totals(facts, "total_fob")),
        lambda: lake.countries.rewrite(facts.select(DESTINATION).distinct()),
    )


def _build_products(lake: Lake, silver: DataFrame, months: list[str] | None) -> int:
    counts = _write_and_read_back(
        _product_line_counts_table(lake),
        silver.groupBy(MONTH, PRODUCT).agg(F.count("*").alias("line_count")),
        months,
    )
    lake.products.rewrite(
        counts.select(PRODUCT)
        .distinct()
        .withColumn("hs2", tariff_chapter(F.col(PRODUCT)))
    )
    return counts.agg(F.sum("line_count")).first()[0] or 0


def build_gold(
    lake: Lake, months: Iterable[str] | None = None, silver: DataFrame | None = None
) -> dict:
    """Rebuild gold from all of silver, or incrementally refresh it for ``months``; return the run record.

    The source is the lake's silver table unless cleaned lines are passed as ``silver``. A refresh from the lake's
    table also backfills months missing from gold, so the dimensions and ``rows_silver`` always cover all of silver.
    """
    months = None if months is None else validate_months(months)
    if silver is None:
        if months is not None:
            monthly_tables = (
                lake.company_totals,
                lake.destination_totals,
                _product_line_counts_table(lake),
            )
            built_months = set.intersection(
                *(set(table.months()) for table in monthly_tables)
            )
            months = sorted(
                set(lake.silver.months()).difference(built_months).union(months)
            )
        silver = lake.silver.read(months)
    elif months is not None:
        silver = silver.filter(F.col(MONTH).isin(months))
    *_, rows_silver = run_concurrently(
        lake.spark,
        lambda: _build_companies(lake, silver, months),
        lambda: _build_destinations(lake, silver, months),
        lambda: _build_products(lake, silver, months),
    )
    record = {"rows_silver": rows_silver}
    lake.write_record(SUMMARY_RECORD, record)
    return record


def reconcile_gold(lake: Lake) -> DataFrame:
    """Reconcile the stored gold facts against the silver table, month by month."""
    return reconcile(
        lake.silver.read(), stacked_facts(*(table.read() for table in lake.gold_facts))
    )


def publish_gold_table(
    lake: Lake, name: str, df: DataFrame, by_month: bool = False
) -> DataFrame:
    """Write ``df`` as an additional gold table, overwriting any previous version, and read it back."""
    table = (lake.monthly_table if by_month else lake.table)(
        f"gold/{name}", df.schema.toNullable().toDDL()
    )
    table.replace(df)
    return table.read()
