"""Null-safe joins that handle skewed keys."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StructType

from tradelake.operators.lineage import materialize
from tradelake.operators.months import arrange_by_month
from tradelake.operators.naming import unique_column_name
from tradelake.operators.sieves import BloomFilter
from tradelake.schema import MONTH
from tradelake.session import run_concurrently

BROADCAST_BYTES = 64 * 1024 * 1024
BYTES_PER_VALUE = 16
ROWS_PER_TASK = 2_000_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``left.join(right, keys, how)``, but treat null keys as equal."""
    right_keys = {key: unique_column_name(f"right_{key}", left, right) for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_keys), conditions, how)
    if how in ("full", "right"):
        joined = joined.withColumns(
            {key: F.coalesce(key, right_key) for key, right_key in right_keys.items()}
        )
    return joined.drop(*right_keys.values())


def never_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that the next join shuffles these rows instead of broadcasting them.

    Spark estimates the output of an explode or a Python function, such as a file listing, to be as
    small as its input, and would broadcast it regardless of its actual size.
    """
    return rows.hint("merge")


def size_in_bytes(rows: DataFrame) -> int:
    """Estimate the in-memory size of the rows by scanning them."""
    sizes = (
        _value_bytes(rows[index], field.dataType)
        for index, field in enumerate(rows.schema)
    )
    return rows.agg(F.sum(reduce(add, sizes))).first()[0] or 0


def _value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return reduce(
            add,
            (_value_bytes(value[field.name], field.dataType) for field in data_type),
        )
    if isinstance(data_type, NumericType):
        return F.lit(BYTES_PER_VALUE)
    return F.zeroifnull(F.octet_length(value.cast("string"))) + BYTES_PER_VALUE


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return the hash of each key with too many rows for one task, and the number of salts it needs."""
    counts = rows.groupBy(F.xxhash64(*keys).alias("_key")).agg(
        F.ceil(F.count("*") / rows_per_task).alias("_salts")
    )
    # Safe to broadcast: at most two numbers per ``rows_per_task`` rows, or 8 MB for a trillion rows.
    return F.broadcast(materialize(counts.filter(F.col("_salts") > 1)))


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    hot: DataFrame,
    strategy: str = "merge",
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting each key from ``find_hot_keys`` across several tasks.

    Only ``table`` rows with hot keys are replicated. A row's salt comes from its source partition ID,
    which distributes even exact duplicates and assigns the same salts when a task is retried.
    ``strategy`` is a Spark shuffle join hint: ``merge`` or ``shuffle_hash``.
    """
    hash_col, count_col, salt_col = (
        unique_column_name(name, rows, table) for name in ("key", "salts", "salt")
    )
    hot = hot.toDF(hash_col, count_col)
    is_hot = F.xxhash64(*keys) == F.col(hash_col)
    num_salts = F.coalesce(count_col, F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot, is_hot, "left")
            .withColumn(salt_col, salt)
            .drop(hash_col, count_col)
        )

    salted_rows = add_salt(rows, F.spark_partition_id() % num_salts)
    replicated_table = add_salt(table, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return join_null_safe(
        salted_rows, replicated_table.hint(strategy), [*keys, salt_col], how
    ).drop(salt_col)


def _materialize_and_check_size(table: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized table and whether it is small enough to broadcast."""
    table = materialize(table)
    return table, size_in_bytes(table) <= BROADCAST_BYTES


def _choose_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> Callable[[DataFrame], DataFrame]:
    table, can_broadcast = _materialize_and_check_size(table)
    if can_broadcast:
        return partial(join_null_safe, right=F.broadcast(table), keys=keys, how=how)
    return partial(
        salted_join, table=table, keys=keys, how=how, hot=find_hot_keys(rows, keys)
    )


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup ``table`` with few rows per key.

    The table is materialized and sized first. A small table is broadcast, which avoids shuffling
    ``rows``; otherwise the join is salted.
    """
    return rows.transform(_choose_join(rows, table, keys, how))


def lookup_all(
    rows: DataFrame, tables: Mapping[tuple[str, ...], DataFrame]
) -> DataFrame:
    """Apply a left ``lookup`` for each of ``tables``, which are keyed by join keys and materialized concurrently."""
    join_planners = (
        partial(_choose_join, rows, table, keys, "left")
        for keys, table in tables.items()
    )
    for apply_join in run_concurrently(rows.sparkSession, *join_planners):
        rows = apply_join(rows)
    return rows


def lookup_by_month(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply a left ``lookup`` on month and row-level ``keys``, leaving the result ready for a month-partitioned write.

    A small table is broadcast. Otherwise the lookup shuffles only rows that match a Bloom filter of the table's keys.
    """
    table, can_broadcast = _materialize_and_check_size(table)
    partitioned, _ = arrange_by_month(rows)
    if can_broadcast:
        return join_null_safe(partitioned, F.broadcast(table), [MONTH, *keys], "left")
    # Cast the keys because equal values only have equal hashes if their types match.
    dtypes = dict(rows.dtypes)
    bloom_filter = BloomFilter.of(
        table.select(
            F.xxhash64(*(F.col(key).try_cast(dtypes[key]) for key in (MONTH, *keys)))
        )
    )
    candidates, unmatched = bloom_filter.split(partitioned, F.xxhash64(MONTH, *keys))
    return unmatched.unionByName(
        _lookup_in_buckets(candidates, table, keys), allowMissingColumns=True
    )


def _lookup_in_buckets(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform the lookup and partition by month in a single shuffle.

    Each month is hash-bucketed by key. Lookup rows are unioned in and share a bucket with the rows they match.
    """
    spark = rows.sparkSession
    num_buckets = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")) // 8,
    )
    combined = rows.unionByName(
        table.withColumn("_is_entry", F.lit(True)), allowMissingColumns=True
    )
    combined = combined.withColumn(
        "_lot", F.pmod(F.xxhash64(*keys), F.lit(num_buckets))
    ).repartition(MONTH, "_lot")
    key_window = Window.partitionBy(MONTH, "_lot", *keys)
    lookup_cols = {
        name: F.first(name, True).over(key_window)
        for name in table.columns
        if name not in (MONTH, *keys)
    }
    return (
        combined.withColumns(lookup_cols)
        .filter(F.col("_is_entry").isNull())
        .drop("_lot", "_is_entry")
    )
