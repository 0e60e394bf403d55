"""Entity resolution candidates: exporter ids linked by shared names, and names one edit apart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.identifiers import normalize_company_name
from tradelake.operators.components import connected_components
from tradelake.operators.edits import find_one_edit_pairs
from tradelake.operators.joins import lookup
from tradelake.operators.lineage import materialize
from tradelake.schema import COMPANY, EXPORTER_ID, EXPORTER_NAME


def cluster_exporter_ids(lines: DataFrame) -> DataFrame:
    """Assign each exporter id to a cluster of ids transitively linked by shared names."""
    id_name_counts = materialize(
        lines.filter(F.trim(EXPORTER_ID) != "")
        .groupBy(*COMPANY)
        .agg(
            normalize_company_name(F.col(EXPORTER_NAME)).alias("name"),
            F.count("*").alias("lines"),
        )
        .drop(EXPORTER_NAME)
    )
    # Linking each id to the minimum id with the same name gives the same components as linking all pairs.
    named_ids = id_name_counts.filter(F.col("name").isNotNull())
    edges = lookup(
        named_ids,
        named_ids.groupBy("name").agg(F.min(EXPORTER_ID).alias("anchor")),
        ["name"],
    )
    components = connected_components(edges, EXPORTER_ID, "anchor").withColumnRenamed(
        "node", EXPORTER_ID
    )
    members = materialize(
        id_name_counts.groupBy(EXPORTER_ID)
        .agg(F.sum("lines").alias("lines"))
        .join(components, EXPORTER_ID, "left")
        .select(
            EXPORTER_ID, F.coalesce("component", EXPORTER_ID).alias("group_id"), "lines"
        )
    )
    cluster_sizes = members.groupBy("group_id").agg(
        F.count("*").alias("id_count"), F.sum("lines").alias("group_lines")
    )
    return lookup(members.drop("lines"), cluster_sizes, ["group_id"])


def find_similar_names(lines: DataFrame) -> DataFrame:
    """Return pairs of names one edit apart, ignoring case and spacing, with their line counts."""
    name_counts = materialize(
        lines.groupBy(EXPORTER_NAME)
        .count()
        .groupBy(normalize_company_name(F.col(EXPORTER_NAME)).alias("name"))
        .agg(F.sum("count").alias("lines"))
    ).dropna()
    return (
        find_one_edit_pairs(name_counts, "name")
        .toDF("name_a", "name_b")
        .join(name_counts.toDF("name_a", "lines_a"), "name_a")
        .join(name_counts.toDF("name_b", "lines_b"), "name_b")
        .select("name_a", "name_b", "lines_a", "lines_b")
    )
