"""Generate temporary column names that cannot collide with the caller's columns."""

from pyspark.sql import DataFrame


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Prefix ``name`` with more leading underscores than any column in ``dfs`` has."""
    underscore_counts = (
        len(column) - len(column.lstrip("_")) for df in dfs for column in df.columns
    )
    return "_" * (1 + max(underscore_counts, default=0)) + name
