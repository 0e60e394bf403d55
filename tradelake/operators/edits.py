"""Find pairs of strings at edit distance 1 without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.operators.joins import never_broadcast


def find_one_edit_pairs(df: DataFrame, text_col: str) -> DataFrame:
    """Return all pairs ``text_a`` < ``text_b`` at edit distance 1 among distinct, non-empty strings.

    Two strings are one edit apart if deleting a character from one gives the other, or if deleting the
    same position from both makes them equal (a substitution). Equi-joins on these deletion variants
    find every pair, with no false positives other than hash collisions, so the work scales with the
    output size. Variants are shuffled as hashes, so the cost per character does not grow with string length.

    ``df`` is read several times; pass a materialized DataFrame.
    """
    hashed = df.select(F.col(text_col).alias("text"), F.xxhash64(text_col).alias("id"))
    repartitioned = hashed.repartition(
        df.sparkSession.sparkContext.defaultParallelism, "id"
    )
    variants = repartitioned.withColumn(
        "position", F.explode(F.sequence(F.lit(1), F.length("text")))
    ).select(
        "id",
        "position",
        F.xxhash64(F.overlay("text", F.lit(""), "position", 1)).alias("rest"),
    )
    # Both sides of the self-join have the same plan, so Spark shuffles the variants only once.
    substitutions = variants.alias("a").join(
        never_broadcast(variants).alias("b"), ["rest", "position"]
    )
    substitutions = substitutions.filter(F.col("a.id") < F.col("b.id")).select(
        "a.id", F.col("b.id").alias("other")
    )
    deletions = variants.select("id", F.col("rest").alias("other"))
    return (
        substitutions.unionByName(deletions)
        .join(hashed.toDF("other_text", "other"), "other")
        .join(hashed, "id")
        .filter(F.levenshtein("text", "other_text", 1) == 1)
        .select(
            F.least("text", "other_text").alias("text_a"),
            F.greatest("text", "other_text").alias("text_b"),
        )
        .distinct()
    )
