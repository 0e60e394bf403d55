"""Repair amounts already written to silver and rebuild the affected gold months."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.amounts import repair_amount
from tradelake.jobs.gold import build_gold
from tradelake.lake import Lake
from tradelake.operators.lineage import materialize
from tradelake.schema import (
    FOB,
    MONTH,
    PESOS,
    QUANTITY,
    RAW_FOB,
    RAW_PESOS,
    RAW_QUANTITY,
    line_key_columns,
)
from tradelake.sources.tables import MonthlyTable

AMOUNT_COLUMNS = {RAW_FOB: FOB, RAW_PESOS: PESOS, RAW_QUANTITY: QUANTITY}
REPAIR_RECORD = "amount_repair"


def amount_changes(lake: Lake) -> MonthlyTable:
    """Return the audit table of values changed by repairs, keyed by line and field."""
    key_schema = f"{MONTH} string, line_id bigint, file_path string, row_no bigint"
    change_schema = (
        "field_name string, raw_text string, old_value double, new_value double"
    )
    return lake.monthly_table(
        "metadata/amount_changes", f"{key_schema}, {change_schema}"
    )


def _find_pending_changes(silver: DataFrame) -> DataFrame:
    def build_change_struct(raw_column: str, parsed_column: str) -> Column:
        fields = {
            "field_name": F.lit(raw_column),
            "raw_text": F.col(raw_column),
            "old_value": F.col(parsed_column),
        }
        fields["new_value"] = repair_amount(F.col(raw_column))
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    candidates = silver.select(
        MONTH,
        *line_key_columns(silver),
        F.inline(
            F.array(*map(build_change_struct, AMOUNT_COLUMNS, AMOUNT_COLUMNS.values()))
        ),
    )
    return candidates.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))


def repair_amounts(lake: Lake) -> DataFrame:
    """Reparse silver's three amount columns with ``repair_amount``, refresh gold, and return ``amount_changes``.

    The repair is idempotent: source columns and row hashes are preserved, and unchanged months are not rewritten.
    Pending months are recorded before silver is modified, so the next repair can finish them if this one
    is interrupted.
    """
    silver = lake.silver.read()
    change_log = amount_changes(lake)
    changed_months = change_log.upsert(
        materialize(_find_pending_changes(silver)),
        [*line_key_columns(silver), "field_name"],
    )
    if pending_months := sorted(
        {
            *changed_months,
            *(lake.read_record(REPAIR_RECORD) or {}).get("unfinished_months", ()),
        }
    ):
        lake.write_record(REPAIR_RECORD, {"unfinished_months": pending_months})
        if changed_months:
            repaired_columns = {
                parsed_column: repair_amount(F.col(raw_column))
                for raw_column, parsed_column in AMOUNT_COLUMNS.items()
            }
            lake.silver.without_shuffle().rewrite(
                lake.silver.read_as_stored(changed_months).withColumns(
                    repaired_columns
                ),
                changed_months,
            )
        build_gold(lake, pending_months)
        lake.write_record(REPAIR_RECORD, {"unfinished_months": []})
    return change_log.read()
