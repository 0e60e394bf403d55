"""Data quality checks on the cleaning of raw text and on upstream corruption by spreadsheets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.amounts import (
    has_decimal_comma,
    has_several_numbers,
    extract_number_tokens,
    parse_number,
    sum_numbers,
    token_sum,
)
from tradelake.functions.arithmetic import exact_sum, exceeds
from tradelake.functions.fingerprints import joined_hash
from tradelake.functions.identifiers import (
    tariff_chapter,
    format_id,
    is_non_empty,
    name_key,
    repair_tariff_code,
)
from tradelake.functions.periods import date_layout, repair_date
from tradelake.operators.joins import lookup
from tradelake.operators.ordering import ranking_order
from tradelake.schema import (
    DATE,
    DESTINATION,
    EXPORTER_ID,
    FOB,
    MONTH,
    PESOS,
    PRODUCT,
    QUANTITY,
    RAW_DATE,
    RAW_FOB,
    RAW_PESOS,
    RAW_QUANTITY,
    SOURCE_COLUMNS,
    line_key_columns,
)

CLEANED_FIELDS = {
    RAW_FOB: FOB,
    RAW_PESOS: PESOS,
    RAW_QUANTITY: QUANTITY,
    RAW_DATE: DATE,
}

# Maximum absolute difference at which two parsed amounts are considered equal.
PARSE_TOLERANCE = 1e-7


def _field_counts(raw_col: str, cleaned_col: str) -> Column:
    is_present = is_non_empty(F.col(raw_col))
    is_parsed = F.col(cleaned_col).isNotNull()
    return F.struct(
        F.lit(raw_col).alias("field_name"),
        F.count_if(~is_present).alias("missing_count"),
        F.count_if(is_parsed).alias("readable_count"),
        F.count_if(is_present & ~is_parsed).alias("unreadable_count"),
        F.count_if(is_parsed & has_decimal_comma(F.col(raw_col))).alias(
            "suspect_count"
        ),
    )


def count_parse_failures(silver: DataFrame) -> DataFrame:
    """Count missing, parsed, unparseable and likely misparsed values per month and cleaned field."""
    field_counts = F.array(
        *(
            _field_counts(raw_col, cleaned_col)
            for raw_col, cleaned_col in CLEANED_FIELDS.items()
        )
    )
    return (
        silver.groupBy(MONTH)
        .agg(field_counts.alias("fields"))
        .select(MONTH, F.inline("fields"))
    )


def find_multi_number_lines(lines: DataFrame) -> DataFrame:
    """Return lines whose raw amount parses leniently to multiple numbers, with the tokens and their sum."""
    amount = F.col(RAW_FOB)
    with_tokens = lines.filter(has_several_numbers(amount)).withColumn(
        "tokens", extract_number_tokens(amount)
    )
    return with_tokens.withColumn("token_sum", sum_numbers(F.col("tokens")))


def compare_amount_parsers(silver: DataFrame) -> DataFrame:
    """Compare the directly parsed and token-summed raw amounts with the cleaned amount, per month."""

    def count_mismatches(col_name: str) -> Column:
        return F.count_if(
            exceeds(F.abs(F.col(col_name) - F.col("clean")), F.lit(PARSE_TOLERANCE))
        )

    parsed_amounts = {
        "clean": F.coalesce(FOB, F.lit(0.0)),
        "raw": F.coalesce(parse_number(F.col(RAW_FOB)), F.lit(0.0)),
        "token": token_sum(F.col(RAW_FOB)),
    }
    return (
        silver.withColumns(parsed_amounts)
        .groupBy(MONTH)
        .agg(
            F.count("*").alias("line_count"),
            *(
                exact_sum(col_name).alias(f"{col_name}_total")
                for col_name in parsed_amounts
            ),
            count_mismatches("raw").alias("raw_differs"),
            count_mismatches("token").alias("token_differs"),
        )
    )


def profile_exporter_id_variants(lines: DataFrame) -> DataFrame:
    """Return each stored exporter id with its formatted id and the number of variants that share it."""
    variants = lines.groupBy(EXPORTER_ID).agg(
        format_id(F.col(EXPORTER_ID)).alias("formatted_id"),
        F.count("*").alias("line_count"),
    )
    return variants.withColumn(
        "spelling_count", F.count("*").over(Window.partitionBy("formatted_id"))
    )


def profile_tariff_code_variants(silver: DataFrame) -> DataFrame:
    """Return each stored tariff code with its repaired code and total value, flagging chapter changes."""
    repaired = repair_tariff_code(F.col(PRODUCT))
    stored_chapter = tariff_chapter(F.col(PRODUCT))
    repaired_chapter = tariff_chapter(repaired)
    return silver.groupBy(PRODUCT).agg(
        repaired.alias("repaired_code"),
        stored_chapter.alias("stored_hs2"),
        repaired_chapter.alias("repaired_hs2"),
        (repaired_chapter != stored_chapter).eqNullSafe(True).alias("chapter_changed"),
        F.count("*").alias("line_count"),
        exact_sum(FOB).alias("total_fob"),
    )


def audit_date_repairs(silver: DataFrame) -> DataFrame:
    """Return each line's raw declaration date, parsed date, detected format (``layout``) and repaired date."""
    raw_date = F.col(RAW_DATE)
    repaired = F.coalesce(DATE, repair_date(raw_date))
    audit_cols = {
        "parsed_date": F.col(DATE),
        "layout": date_layout(raw_date),
        "repaired_date": repaired,
    }
    return silver.withColumns(audit_cols).select(
        *line_key_columns(silver), RAW_DATE, *audit_cols
    )


def profile_destination_variants(silver: DataFrame) -> DataFrame:
    """Return each stored destination with its country's most common spelling and total value.

    Spellings map to the same country if they differ only in case, spacing, punctuation, accents or Unicode form.
    A value with no letters or digits, such as null or ``??``, identifies no country and forms its own group.
    """
    country_key = name_key(F.col(DESTINATION))
    country_window = Window.partitionBy(
        country_key, F.when(country_key.isNull(), F.col(DESTINATION))
    )
    variants = silver.groupBy(DESTINATION).agg(
        F.count("*").alias("line_count"), exact_sum(FOB).alias("total_fob")
    )
    most_common = F.first(DESTINATION).over(
        country_window.orderBy(*ranking_order("line_count", DESTINATION))
    )
    return variants.withColumns(
        {
            "usual_spelling": most_common,
            "country_fob": exact_sum("total_fob", country_window),
        }
    )


def audit_fingerprint_collisions(silver: DataFrame) -> DataFrame:
    """Return each line's ``joined_hash`` and ``safe_hash``, flagging ``joined_hash`` collisions.

    Lines that concatenate to the same string differ if and only if their field lengths differ, so only
    a hash of the lengths is compared.
    """
    concat_hash = joined_hash(map(F.col, SOURCE_COLUMNS))
    lengths_hash = F.xxhash64(
        *(F.coalesce(F.octet_length(name), F.lit(-1)) for name in SOURCE_COLUMNS)
    )
    collisions = (
        silver.select(
            F.unhex(concat_hash).alias("digest"), lengths_hash.alias("layout")
        )
        .groupBy("digest")
        .agg((F.min("layout") != F.max("layout")).alias("is_ambiguous"))
        .filter("is_ambiguous")
        .select(F.lower(F.hex("digest")).alias("joined_hash"), "is_ambiguous")
    )
    hashes = silver.select(
        *line_key_columns(silver),
        concat_hash.alias("joined_hash"),
        F.col("row_hash").alias("safe_hash"),
    )
    return lookup(hashes, collisions, ["joined_hash"], "left").fillna(
        False, "is_ambiguous"
    )
