"""Column expressions that normalize exporter IDs, company names and tariff codes, and fix spreadsheet artifacts."""

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelake.functions.amounts import DECIMAL_NUMBER_PATTERN

# Placeholders shown in reports for a missing ID or name.
MISSING_ID_PLACEHOLDER = "sin_nit"
MISSING_NAME_PLACEHOLDER = "sin_nombre"

# An ID that is already in canonical form: digits only, with no leading zero.
CANONICAL_ID_PATTERN = r"\A[1-9]\d*\z"

# Maximum length of a Spark string, in bytes.
MAX_STRING_LENGTH = 2**31 - 16


def _build_accent_folding_map() -> dict[str, str]:
    """Map each uppercase Latin, Greek and Cyrillic letter with an accent or stroke to its base letter."""
    folding_map = {}
    for letter in filter(str.isupper, map(chr, range(0x80, 0x2000))):
        latin_match = re.fullmatch(
            r"LATIN CAPITAL LETTER (\w) WITH (?!SMALL).*", unicodedata.name(letter)
        )
        if (
            base_letter := (
                latin_match[1]
                if latin_match
                else unicodedata.normalize("NFD", letter)[0]
            )
        ) != letter:
            folding_map[letter] = base_letter
    return folding_map


ACCENT_FOLDING_MAP = _build_accent_folding_map()


def is_non_empty(text: Column) -> Column:
    """Return whether the string is neither null nor empty. Whitespace counts as content."""
    return text.isNotNull() & (text != "")


def _normalize_decimal_string(number: Column) -> Column:
    """Convert a decimal string to plain notation, without an exponent or redundant zeros.

    The decimal point is shifted with string operations because no numeric type holds arbitrarily long IDs exactly.
    """
    mantissa = F.regexp_extract(number, r"[\d.]+", 0)
    significant = F.regexp_replace(mantissa, r"\A[0.]+|\.", "")
    digits = F.rtrim(significant, F.lit("0"))
    exponent = F.when(
        number.rlike("[eE]"), F.regexp_extract(number, r"[eE]([+-]?\d+)", 1)
    ).otherwise("0")
    scale = F.length(F.regexp_extract(number, r"\.(\d*)", 1))
    point_pos = exponent.try_cast("int").cast("bigint") + F.length(significant) - scale
    overflow_error = F.raise_error(
        F.concat(F.lit("no text can hold all digits of the id "), number)
    )
    unsigned = (
        F.when(
            point_pos.isNull()
            | (F.abs(point_pos) + F.length(digits) > MAX_STRING_LENGTH),
            overflow_error,
        )
        .when(point_pos >= F.length(digits), F.rpad(digits, point_pos, "0"))
        .when(point_pos > 0, F.overlay(digits, F.lit("."), point_pos + 1, 0))
        .otherwise(F.concat(F.lit("0."), F.repeat(F.lit("0"), -point_pos), digits))
    )
    return F.when(digits == "", "0").otherwise(
        F.concat(F.regexp_extract(number, r"\A\s*(-?)", 1), unsigned)
    )


def format_id(exporter_id: Column) -> Column:
    """Format an ID for display: ``5100.0``, ``5.1E3`` and ``005100`` become ``5100``; non-numeric text is unchanged.

    Numbers of any length are expanded in full. One that exceeds the maximum string length raises an error naming it.
    """
    needs_normalization = ~exporter_id.rlike(CANONICAL_ID_PATTERN) & exporter_id.rlike(
        DECIMAL_NUMBER_PATTERN
    )
    return F.coalesce(
        F.when(needs_normalization, _normalize_decimal_string(exporter_id)),
        exporter_id,
        F.lit(MISSING_ID_PLACEHOLDER),
    )


def strip_id_formatting(exporter_id: Column) -> Column:
    """Remove comma thousands separators and any trailing check digit from an ID."""
    return F.regexp_replace(exporter_id, r",|(?<=\d)-\d\s*\z", "")


def format_company_name(name: Column) -> Column:
    """Return the company name for display, or a placeholder if it is null."""
    return F.coalesce(name, F.lit(MISSING_NAME_PLACEHOLDER))


def normalize_company_name(name: Column) -> Column:
    """Trim and lowercase a name and collapse repeated spaces; return null if the result is empty."""
    return F.nullif(F.lower(F.regexp_replace(F.trim(name), "  +", " ")), F.lit(""))


def name_key(name: Column) -> Column:
    """Build an alphanumeric match key from a name, ignoring case, accents, Unicode form and punctuation."""
    alphanumeric = F.regexp_replace(F.upper(name), r"[^\p{L}\p{N}]+", "")
    return F.nullif(
        F.translate(
            alphanumeric,
            "".join(ACCENT_FOLDING_MAP),
            "".join(ACCENT_FOLDING_MAP.values()),
        ),
        F.lit(""),
    )


def tariff_chapter(tariff_code: Column) -> Column:
    """Return the tariff chapter (HS2), the first two characters of the code."""
    return tariff_code.substr(1, 2)


def repair_tariff_code(tariff_code: Column) -> Column:
    """Normalize a code to ten digits, fixing padding, dots, a ``.0`` suffix or a lost leading zero; null if invalid."""
    digits = F.regexp_replace(F.trim(tariff_code), r"\.0\z|\.", "")
    return F.when(digits.rlike(r"\A\d{9,10}\z"), F.lpad(digits, 10, "0"))
