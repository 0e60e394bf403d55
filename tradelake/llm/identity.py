"""Join keys for matching per-document results back to their source rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.operators.naming import unique_column_name


def identity_columns(
    documents_df: DataFrame, key_col: str, text_col: str
) -> dict[str, Column]:
    """Return row key and text hash columns, with names that do not collide with existing columns.

    The hash prevents a result from joining to the wrong rows when keys are null or duplicated.
    """
    return {
        unique_column_name("row_key", documents_df): F.col(key_col),
        unique_column_name("text_hash", documents_df): F.xxhash64(text_col),
    }
