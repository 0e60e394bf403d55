"""Bronze file header analysis: column name normalisation, schema drift and company label columns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.amounts import parse_amount
from tradelake.functions.arithmetic import exact_sum, sum_or_zero
from tradelake.functions.delimited import split_cells
from tradelake.functions.headers import column_names, normalize_header_names, position
from tradelake.functions.identifiers import format_id, format_company_name
from tradelake.operators.lineage import materialize
from tradelake.schema import COMPANY_NAME_HEADERS, EXPORTER_ID, MONTH, RAW_FOB


def extract_header_columns(files: DataFrame) -> DataFrame:
    """Explode each file's ``header`` into one row per field, with its raw name and unique column name."""
    name_pairs = F.arrays_zip(
        F.col("raw_name"), column_names(F.col("raw_name")).alias("column_name")
    )
    return (
        files.select("file_path", split_cells(F.col("header")).alias("raw_name"))
        .select("file_path", F.posexplode(name_pairs).alias("position", "field"))
        .select("file_path", (F.col("position") + 1).alias("column_no"), "field.*")
        .fillna("", "raw_name")
    )


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Classify each month's columns as ``added``, ``kept`` or ``dropped`` relative to the previous month.

    Files with a single-field header are not pipe-delimited and are ignored.
    """
    headers = files.select(
        MONTH, normalize_header_names(split_cells(F.col("header"))).alias("names")
    )
    # Append a null sentinel name to each header to get the monthly file counts in the same scan.
    names = F.when(
        F.size("names") > 1,
        F.array_append(F.array_distinct("names"), F.lit(None).cast("string")),
    )
    counts = (
        headers.select(MONTH, F.explode(names).alias("column_name"))
        .groupBy(MONTH, "column_name")
        .count()
    )
    counts = materialize(counts)

    month_window = Window.orderBy(MONTH)
    months = counts.filter(F.col("column_name").isNull()).select(
        MONTH,
        F.col("count").alias("file_count"),
        F.lag(MONTH).over(month_window).isNull().alias("is_first"),
        F.lead(MONTH).over(month_window).alias("next_month"),
    )
    current_columns = counts.dropna().withColumnRenamed("count", "files_with")
    previous_columns = current_columns.join(months, MONTH).select(
        F.col("next_month").alias(MONTH), "column_name", F.lit(True).alias("was_there")
    )
    drift = F.when(F.col("files_with") == 0, "dropped").when(
        F.col("is_first") | F.col("was_there"), "kept"
    )
    return (
        current_columns.join(previous_columns, [MONTH, "column_name"], "full")
        .join(months, MONTH)
        .fillna(0, "files_with")
        .select(
            MONTH,
            "column_name",
            "files_with",
            "file_count",
            drift.otherwise("added").alias("drift"),
        )
    )


def resolve_label_columns() -> dict[str, Column]:
    """Return expressions for a header's ``label_source`` (name, else id) and its label and amount positions."""
    label_header = F.get(
        F.array_intersect(F.lit([*COMPANY_NAME_HEADERS, EXPORTER_ID]), "column_names"),
        0,
    )
    source = F.coalesce(label_header, F.lit("none"))
    return {
        "label_source": source,
        "label_position": position(label_header),
        "fob_position": position(RAW_FOB),
    }


def sum_by_company_label(records: DataFrame) -> DataFrame:
    """Sum monthly value by company across files with different company columns.

    The records must have been read with ``resolve_label_columns``.
    """
    source = F.col("label_source")
    raw_label = F.col("text")
    label = F.when(source == EXPORTER_ID, format_id(raw_label)).otherwise(
        format_company_name(raw_label)
    )
    return (
        records.filter((F.col("row_no") > 0) & (F.col("fob_position") >= 0))
        .withColumns(
            {
                "text": F.get("cells", "label_position"),
                RAW_FOB: F.get("cells", "fob_position"),
            }
        )
        .withColumn("fob", parse_amount(F.col(RAW_FOB)))
        .filter(F.col("fault").isNull())
        .groupBy(MONTH, source, raw_label)
        .agg(F.count("*").alias("lines"), exact_sum("fob").alias("fob"))
        .groupBy(MONTH, source, label.alias("company_label"))
        .agg(F.sum("lines").alias("line_count"), sum_or_zero("fob").alias("total_fob"))
    )
