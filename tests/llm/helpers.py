"""Test data and helpers for the corpus operators. All texts and vectors are synthetic."""

import random
import string
from collections import Counter
from collections.abc import Hashable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "a",
    "Two words",
    "  leading, and trailing  ",
    "ÉCOLE école\N{NO-BREAK SPACE}Straße \N{EM SPACE} x",
    "梦里 😀\U0010fffd \0 nul",
    "it's 1,234.50!\r\n\r\nNext\x0bline\x1c ",
    "a" * 3000,
    " " * 200 + "x",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id",
    "node",
    "row",
    "count",
    "word",
    "words",
    "window",
    "shingle",
    "place",
    "draw",
    "shard",
    "space",
    "vector",
    "language",
    "labels",
    "block",
    "bits",
    "origin",
    "text_hash",
    "component_id",
    "_row_key",
    "with.dot",
    "component",
    "_right_host",
    "_key",
    "_salt",
    "_salts",
)


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame with three partitions from the given rows."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema).repartition(3)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns whose names collide with those the operators use."""
    return df.withColumns(
        {name: F.lit("extra") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def random_text(
    seed: int, num_words: int, syllables: str = "ka lo mi nu pe ra si to vu ze"
) -> str:
    """Generate text in which each word has one to three random syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def to_multiset(rows: Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(repr, map(tuple, rows)))


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return each node's connected component, including the node itself."""
    components = [{node} for node in range(num_nodes)]
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            for node in components[right]:
                components[node] = components[left]
    return components


def min_non_null_id(ids: Iterable[Hashable | None]) -> Hashable | None:
    """Return the smallest non-null id, or ``None`` if there is none."""
    return min((value for value in ids if value is not None), default=None)
