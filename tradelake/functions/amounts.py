"""Parse amounts from string columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NumericType

# Digits with an optional sign, decimal point and exponent, surrounded only by ASCII whitespace.
DECIMAL_NUMBER_PATTERN = (
    r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
)

# Fast paths for the most common formats, with and without commas. The length limit prevents double overflow.
SIMPLE_AMOUNT_PATTERN = r"\A\d[\d,]{0,300}+(?:\.\d*+)?+\z"
SIMPLE_NUMBER_PATTERN = r"\A\d{1,300}+(?:\.\d*+)?+\z"

# A numeric token in free text, used for lenient parsing.
NUMBER_TOKEN_PATTERN = r"[-+]?[0-9]*\.?[0-9]+"

# A digit after the first numeric token, which has at most one point or comma before or among its digits.
MULTI_NUMBER_PATTERN = r"\A\D*+(?>(?<=[.,])\d++|\d++(?:[.,]\d++)?+)\D*+\d"

# A comma after a point, or one that is not followed by exactly three digits.
DECIMAL_COMMA_PATTERN = r"(?s)\..*,|,(?!\d{3}(?!\d))"

# A string with a single comma, followed by only one or two digits.
TRAILING_DECIMAL_COMMA_PATTERN = r"\A[^,]*+,\d{1,2}\s*+\z"


def is_number(text: Column) -> Column:
    """Check whether the string is a decimal number within the range of a double.

    A plain cast would also accept ``NaN``, ``Infinity``, ``12d`` and hexadecimal floats.
    """
    return text.rlike(DECIMAL_NUMBER_PATTERN) & (
        F.abs(text.try_cast("double")) < math.inf
    )


def parse_number(text: Column) -> Column:
    """Parse the string as a finite double, returning null if it is invalid."""
    return F.when(
        text.rlike(SIMPLE_NUMBER_PATTERN) | is_number(text), text.try_cast("double")
    )


def parse_amount(text: Column) -> Column:
    """Parse an amount for silver: commas are thousands separators, and invalid values become null."""
    without_commas = F.replace(text, F.lit(","))
    return F.when(
        text.rlike(SIMPLE_AMOUNT_PATTERN) | is_number(without_commas),
        without_commas.try_cast("double"),
    )


def has_decimal_comma(text: Column) -> Column:
    """Check for a likely decimal comma, as in ``1.234,56``, which ``parse_amount`` parses incorrectly."""
    return text.contains(",") & text.rlike(DECIMAL_COMMA_PATTERN)


def extract_number_tokens(text: Column) -> Column:
    """Extract all numeric tokens from left to right, treating commas as decimal points."""
    return F.regexp_extract_all(
        F.replace(text, F.lit(","), F.lit(".")), F.lit(NUMBER_TOKEN_PATTERN), 0
    )


def has_several_numbers(text: Column) -> Column:
    """Check whether ``extract_number_tokens`` would find multiple tokens, without extracting them."""
    return text.rlike(MULTI_NUMBER_PATTERN)


def sum_numbers(numbers: Column) -> Column:
    """Sum an array of numbers or numeric strings, returning 0 if it is null or contains anything else."""
    total = F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x.try_cast("double"))
    return F.coalesce(total, F.lit(0.0))


def token_sum(text: Column) -> Column:
    """The lenient reading of a text: the sum of all numbers in it. ``1,234,567.89`` gives 2.691."""
    return F.when(text.rlike(SIMPLE_NUMBER_PATTERN), text.try_cast("double")).otherwise(
        sum_numbers(extract_number_tokens(text))
    )


def repair_amount(text: Column) -> Column:
    """Parse like ``parse_amount``, but also handle decimal commas and numbers embedded in text.

    ``1.234,56`` and ``USD 1,234.56`` both give 1234.56. Multiple numbers, as in ``10 20``, are summed.
    Return null if the string contains no number or the sum is not finite.
    """
    normalized = F.when(
        text.rlike(TRAILING_DECIMAL_COMMA_PATTERN), F.translate(text, ",.", ".")
    ).otherwise(F.replace(text, F.lit(",")))
    total = sum_numbers(extract_number_tokens(normalized))
    repaired = F.coalesce(
        parse_number(normalized),
        F.when(text.rlike("[0-9]") & (F.abs(total) < math.inf), total),
    )
    return F.when(text.rlike(SIMPLE_NUMBER_PATTERN), text.try_cast("double")).otherwise(
        repaired
    )


def number_or_zero(value: Column) -> Column:
    """Cast a value to double, returning 0 for null, NaN and non-numeric strings."""
    return F.nanvl(F.coalesce(value.try_cast("double"), F.lit(0.0)), F.lit(0.0))


def parse_amount_lenient(value: Column, data_type: DataType) -> Column:
    """Parse a column of any type leniently: cast numbers, and sum array elements or a string's numeric tokens."""
    if isinstance(data_type, NumericType):
        return number_or_zero(value)
    if isinstance(data_type, ArrayType):
        return sum_numbers(value)
    return token_sum(value.cast("string"))
