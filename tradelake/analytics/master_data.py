"""Entity resolution: build one master record per company despite misspelt names and malformed or missing ids.

A tax id always takes precedence, even if malformed: companies rename themselves and reuse each other's
names, so two ids are never merged. Lines without one are matched to the most frequent id for their name in
that month, then across all months, then to the id of a name within one edit. Names that match no id are
clustered by edit distance into companies of their own.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.arithmetic import exact_sum
from tradelake.functions.identifiers import format_id, name_key, strip_id_formatting
from tradelake.operators.components import connected_components
from tradelake.operators.edits import find_one_edit_pairs
from tradelake.operators.joins import lookup, lookup_all
from tradelake.operators.lineage import materialize
from tradelake.operators.ordering import key_with_max_weight
from tradelake.schema import COMPANY, EXPORTER_ID, EXPORTER_NAME, FOB, MONTH

# A formatted tax id, with an optional decimal suffix left by a spreadsheet.
TAX_ID_PATTERN = r"\A([1-9]\d*)(?:\.\d+)?\z"

UNIDENTIFIED = "unidentified"


def _get_id_name_variants(silver_df: DataFrame) -> DataFrame:
    """Aggregate lines by month, raw id and raw name, and add the normalized ``tax_id`` and name ``key``."""
    raw_id = F.col(EXPORTER_ID)
    raw_name = F.col(EXPORTER_NAME)
    tax_id = F.nullif(F.regexp_extract("formatted_id", TAX_ID_PATTERN, 1), F.lit(""))
    name_in_id_column = F.when(~raw_id.rlike(r"\d"), raw_id)
    name = F.when(raw_name.rlike(r"[\p{L}\p{N}]"), raw_name).otherwise(
        name_in_id_column
    )
    return (
        silver_df.groupBy(MONTH, *COMPANY)
        .agg(F.count("*").alias("line_count"), exact_sum(FOB).alias("total_fob"))
        .withColumns(
            {
                "bare_id": strip_id_formatting(raw_id),
                "name": F.trim(F.regexp_replace(name, r"\s+", " ")),
            }
        )
        .withColumn("formatted_id", format_id(F.col("bare_id")))
        .withColumns({"tax_id": tax_id, "key": name_key(F.col("name"))})
        .drop("bare_id", "formatted_id")
    )


def _most_frequent_tax_id(
    variants_df: DataFrame, keys: list[str], output_col: str
) -> DataFrame:
    """Return the tax id with the most lines for each group of ``keys``."""
    line_counts_df = variants_df.groupBy(*keys, "tax_id").agg(
        F.sum("line_count").alias("lines")
    )
    return line_counts_df.groupBy(*keys).agg(
        key_with_max_weight("tax_id", F.col("lines")).alias(output_col)
    )


def _match_name_keys(variants_df: DataFrame, identified_df: DataFrame) -> DataFrame:
    """Match each name key to a tax id; for unmatched keys, add a one-edit fuzzy match and a cluster id."""
    keys_df = variants_df.select("key").dropna().distinct()
    keys_df = materialize(
        keys_df.join(
            _most_frequent_tax_id(identified_df, ["key"], "by_name"), "key", "left"
        )
    )
    unmatched_df = keys_df.filter(F.col("by_name").isNull()).select("key")
    symmetric_pairs = F.stack(F.lit(2), "text_a", "text_b", "text_b", "text_a").alias(
        "key", "near_key"
    )
    edges_df = materialize(
        find_one_edit_pairs(keys_df, "key")
        .select(symmetric_pairs)
        .join(unmatched_df, "key", "left_semi")
    )

    candidates_df = lookup(
        identified_df.withColumnRenamed("key", "near_key"), edges_df, ["near_key"]
    )
    fuzzy_matches_df = _most_frequent_tax_id(candidates_df, ["key"], "by_typo")
    unmatched_edges_df = edges_df.join(
        unmatched_df.toDF("near_key"), "near_key", "left_semi"
    )
    clusters_df = connected_components(unmatched_edges_df, "key", "near_key").toDF(
        "key", "cluster"
    )
    return keys_df.join(fuzzy_matches_df, "key", "left").join(
        clusters_df, "key", "left"
    )


def resolve_companies(silver_df: DataFrame) -> DataFrame:
    """Build the crosswalk from each month's raw id and name pairs to a ``master_id`` and ``matched_by`` rule."""
    variants_df = materialize(_get_id_name_variants(silver_df))
    identified_df = variants_df.dropna(subset=["tax_id", "key"])
    lookup_tables = {
        (MONTH, "key"): _most_frequent_tax_id(
            identified_df, [MONTH, "key"], "by_name_and_month"
        ),
        ("key",): _match_name_keys(variants_df, identified_df),
    }
    missing_id_df = lookup_all(
        variants_df.filter(F.col("tax_id").isNull()), lookup_tables
    )
    match_rules = {
        "tax_id": F.col("tax_id"),
        "name_and_month": F.col("by_name_and_month"),
        "name": F.col("by_name"),
        "similar_name": F.col("by_typo"),
        "name_only": F.concat(F.lit("name:"), F.coalesce("cluster", "key")),
        "nothing": F.lit(UNIDENTIFIED),
    }
    return (
        variants_df.filter(F.col("tax_id").isNotNull())
        .unionByName(missing_id_df, allowMissingColumns=True)
        .select(
            MONTH,
            *COMPANY,
            F.coalesce(*match_rules.values()).alias("master_id"),
            F.coalesce(
                *(
                    F.when(match.isNotNull(), rule)
                    for rule, match in match_rules.items()
                )
            ).alias("matched_by"),
            F.when(F.col("key").isNotNull(), F.upper("name")).alias("tidy_name"),
            "line_count",
            "total_fob",
        )
    )


def build_master_records(crosswalk_df: DataFrame) -> DataFrame:
    """Build one record per company, with its most frequent name and totals across all its variants.

    ``latest_name`` differs from ``master_name`` after a rename. ``recovered_lines`` counts the lines that had
    no usable tax id and were matched by name.
    """
    recovered_lines = F.when(
        ~F.col("matched_by").isin("tax_id", "nothing"), F.col("line_count")
    ).otherwise(0)
    measures = [
        F.min("first_month").alias("first_month"),
        F.max("last_month").alias("last_month"),
        F.sum("line_count").alias("line_count"),
        F.sum("recovered_lines").alias("recovered_lines"),
        exact_sum("total_fob").alias("total_fob"),
    ]
    master_name = key_with_max_weight("tidy_name", F.col("line_count")).alias(
        "master_name"
    )
    recency = F.when(
        F.col("tidy_name").isNotNull(),
        F.struct("last_month", "line_count", "tidy_name"),
    )
    latest_name = F.max(recency)["tidy_name"].alias("latest_name")
    return (
        crosswalk_df.withColumns(
            {
                "first_month": F.col(MONTH),
                "last_month": F.col(MONTH),
                "recovered_lines": recovered_lines,
            }
        )
        .groupBy("master_id", "tidy_name", *COMPANY)
        .agg(*measures)
        .groupBy("master_id", "tidy_name")
        .agg(F.count("*").alias("spellings"), *measures)
        .groupBy("master_id")
        .agg(
            master_name,
            latest_name,
            F.sum("spellings").alias("spelling_count"),
            *measures,
        )
    )
