"""Normalize column names and look up columns by name in files with schema drift."""

from collections.abc import Iterable
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalize_header_names(header: Column) -> Column:
    """Trim and lowercase each header cell, replacing nulls with empty strings."""
    return F.transform(
        header, lambda cell: F.lower(F.trim(F.coalesce(cell, F.lit(""))))
    )


def column_names(header: Column) -> Column:
    """Return normalized, unique column names for a header."""
    return make_names_unique(normalize_header_names(header))


def make_names_unique(names: Column) -> Column:
    """Make names unique by appending the first unused suffix (``_2``, ``_3`` and so on) to duplicates."""

    def append_unique_name(acc: Column, name: Column) -> Column:
        suffixes = F.sequence(F.lit(2), F.size(acc) + 1)
        candidates = F.transform(
            suffixes, lambda suffix: F.concat_ws("_", name, suffix.cast("string"))
        )
        unique_name = F.when(
            F.array_contains(acc, name), F.array_except(candidates, acc)[0]
        ).otherwise(name)
        return F.array_append(acc, unique_name)

    return F.aggregate(names, F.array().cast("array<string>"), append_unique_name)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename a DataFrame's columns using the same rules as ``column_names``."""
    unique_names: list[str] = []
    for column in df.columns:
        name = column.strip(" ").lower()
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
        unique_names.append(
            next(candidate for candidate in candidates if candidate not in unique_names)
        )
    return df.toDF(*unique_names)


def position(name: Column | str) -> Column:
    """Return the zero-based index of ``name`` in a file's ``column_names``, or -1 (matching no cell) if absent."""
    return F.array_position("column_names", name).cast("int") - 1


def find_missing_columns(expected_columns: Iterable[str]) -> Column:
    """Return the ``expected_columns`` missing from a file's ``column_names``, in the order given."""
    return F.array_except(F.lit(list(expected_columns)), "column_names")
