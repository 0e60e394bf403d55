"""List, read and write whole files using DataFrames.

Listing is separate from reading, so a job can join the listing with an index and fetch only the
files it needs, and file contents are never shuffled. Spark's ``binaryFile`` source cannot do that, and
it skips empty files, which the lake has to report.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tradelake.operators.lineage import materialize
from tradelake.sources import storage

BYTES_PER_TASK = 128 * 1024 * 1024
BYTES_PER_BATCH = 8 * 1024 * 1024
HELD_BYTES = 256 * 1024 * 1024

# Listings are cheap to process and are repartitioned by size for reading, so one partition per core only adds overhead.
CORES_PER_LISTING_PARTITION = 4

# Opening a file takes about as long as reading this many bytes of it.
FILE_OPEN_COST_BYTES = 128 * 1024

# Files in the same task differ in read cost by less than this factor.
SIZE_CLASS_RATIO = 8.0

_LISTING_SCHEMA = pa.schema(
    {
        "folder": "string",
        "file_name": "string",
        "size_bytes": "int64",
        "modified_at": pa.timestamp("us", "UTC"),
    }
)
_CONTENT_SCHEMA = pa.schema({"content": pa.binary()})


def _list_sources(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for source in chain.from_iterable(batch["source"].to_pylist() for batch in batches):
        info = storage.stat(source)
        folder = source.rpartition("/")[0] if info.is_file else source
        files = (
            {
                "folder": folder,
                "file_name": entry.base_name,
                "size_bytes": entry.size,
                "modified_at": entry.mtime,
            }
            for entry in ([info] if info.is_file else storage.iter_files(source))
        )
        for rows in batched(files, storage.FILES_PER_PAGE):
            yield pa.RecordBatch.from_pylist(rows, _LISTING_SCHEMA)


def list_files(spark: SparkSession, sources: Sequence[str]) -> DataFrame:
    """Return a materialized, non-recursive file listing of ``sources`` (files or folders), skipping missing ones.

    Columns: ``folder``, ``file_name``, ``size_bytes``, ``modified_at`` and ``path``. Each folder is listed by
    a single task, but its entries are repartitioned across the cluster before further processing.
    """
    sources_df = spark.createDataFrame(
        pa.table({"source": pa.array(sources, pa.string())})
    )
    entries = sources_df.mapInArrow(_list_sources, from_arrow_schema(_LISTING_SCHEMA))
    num_partitions = max(
        spark.sparkContext.defaultParallelism // CORES_PER_LISTING_PARTITION, 2
    )
    listing = materialize(entries.repartition(num_partitions, "folder", "file_name"))
    return listing.withColumn("path", F.concat_ws("/", "folder", "file_name"))


def _size_class(size: Column) -> Column:
    return F.floor(
        F.log(SIZE_CLASS_RATIO, (size + FILE_OPEN_COST_BYTES) / FILE_OPEN_COST_BYTES)
    )


def collect_size_stats(files: DataFrame, size: Column, *group_cols: str) -> list[Row]:
    """Collect the ``files``, ``bytes`` and ``largest`` statistics, grouped by ``size_class`` and ``group_cols``.

    Readers need only these few rows to plan a read, so they are computed once per listing and passed along.
    """
    grouped = files.groupBy(_size_class(size).alias("size_class"), *group_cols)
    return grouped.agg(
        F.count("*").alias("files"),
        F.sum(size).alias("bytes"),
        F.max(size).alias("largest"),
    ).collect()


def repartition_by_size(
    files: DataFrame,
    size: Column,
    order: Sequence[str] = ("path",),
    sizes: Sequence[Row] | None = None,
) -> DataFrame:
    """Repartition files or file splits to use all cores while limiting the bytes per task.

    Spark balances partitions by row count, so each size class is partitioned separately. Range
    partitioning on ``order`` keeps the lines of a month folder together, so they can be written by
    month without a shuffle. ``sizes`` is an optional precomputed result of ``collect_size_stats``.
    """
    cores = files.sparkSession.sparkContext.defaultParallelism

    def repartition_size_class(stats: Row) -> DataFrame:
        required_tasks = math.ceil(
            (stats.bytes + stats.files * FILE_OPEN_COST_BYTES) / BYTES_PER_TASK
        )
        class_files = files.where(_size_class(size) == stats.size_class)
        return class_files.repartitionByRange(
            min(stats.files, max(cores, required_tasks)), *order
        )

    sorted_stats = sorted(
        collect_size_stats(files, size) if sizes is None else sizes, reverse=True
    )
    return reduce(
        DataFrame.unionByName, map(repartition_size_class, sorted_stats), files.limit(0)
    )


def single_row_batch(schema: pa.Schema, **values: object) -> pa.RecordBatch:
    """Build a single-row batch for ``flat_map_files``. Omitted fields are null."""
    return pa.RecordBatch.from_pylist([values], schema)


def read_all_or_raise(
    read: Callable[[], Iterator[pa.RecordBatch]],
) -> Iterable[pa.RecordBatch]:
    """Return the batches from ``read`` only after it has completed without an error.

    A file that fails partway must not produce partial output. Batches are buffered up to ``HELD_BYTES``;
    beyond that they are discarded, and the file is read a second time if it proves valid.
    """
    buffered, total_bytes = [], 0
    for result in read():
        buffered.append(result)
        if (total_bytes := total_bytes + result.get_total_buffer_size()) > HELD_BYTES:
            buffered.clear()
    return buffered if total_bytes <= HELD_BYTES else read()


def _attach_file_columns(
    files: pa.RecordBatch, file_indices: list[int], results: list[pa.RecordBatch]
) -> pa.RecordBatch:
    left = files.take(file_indices)
    right = pa.concat_batches(results)
    return pa.RecordBatch.from_arrays(
        left.columns + right.columns, left.schema.names + right.schema.names
    )


def flat_map_files(
    files: DataFrame,
    read: Callable[[dict], Iterable[pa.RecordBatch]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``read`` to each file's row and attach the file's columns to every ``single_row_batch`` it returns.

    Output batches are bounded in size regardless of how much a task reads. An input ``content`` column is dropped,
    and result fields replace input columns of the same name.
    """
    passthrough = files.drop("content", *schema.names).schema

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_indices, results, buffered_bytes = [], [], 0
            for index, file in enumerate(batch.to_struct_array()):
                for result in read(file.as_py()):
                    file_indices.append(index)
                    results.append(result)
                    buffered_bytes += result.get_total_buffer_size()
                    if buffered_bytes >= BYTES_PER_BATCH:
                        yield _attach_file_columns(
                            batch.select(passthrough.names), file_indices, results
                        )
                        file_indices, results, buffered_bytes = [], [], 0
            if results:
                yield _attach_file_columns(
                    batch.select(passthrough.names), file_indices, results
                )

    return files.mapInArrow(
        read_partition,
        StructType(passthrough.fields + from_arrow_schema(schema).fields),
    )


def read_files(listing: DataFrame) -> DataFrame:
    """Repartition the listed files by size and read each into a ``content`` column."""
    files = repartition_by_size(listing, F.col("size_bytes"))
    return flat_map_files(
        files,
        lambda file: [
            single_row_batch(_CONTENT_SCHEMA, content=storage.read_bytes(file["path"]))
        ],
        _CONTENT_SCHEMA,
    )


def _write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    metadata_batches = []

    def iter_chunks() -> Iterator[tuple[str, bytes]]:
        for batch in batches:
            metadata = batch.drop_columns("content")
            # Copy the metadata, since a view would keep the whole batch, including file contents, in memory.
            metadata_batches.append(
                metadata.take(pa.array(range(batch.num_rows), pa.int64()))
            )
            yield from zip(batch["path"].to_pylist(), batch["content"].to_pylist())

    for path, chunks in groupby(
        (chunk for chunk in iter_chunks() if chunk[1] is not None), key=itemgetter(0)
    ):
        storage.write_bytes(path, (content for _, content in chunks))
    yield from metadata_batches


def write_files(files: DataFrame) -> DataFrame:
    """Eagerly write each row's ``content`` to its ``path`` and return the rows without ``content``.

    Strings are written as UTF-8 and null content is skipped. Consecutive rows in a partition that
    have the same path are concatenated into one file.
    """
    files = files.withColumn("content", F.col("content").cast("binary"))
    return materialize(files.mapInArrow(_write_batches, files.drop("content").schema))


def _copy_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for source, target in zip(
            batch["source_path"].to_pylist(), batch["path"].to_pylist()
        ):
            storage.copy(source, target)
        yield batch


def copy_files(listing: DataFrame, target: Column) -> DataFrame:
    """Eagerly copy each listed file to ``target`` and return a listing of the copies with their ``source_path``."""
    copies = repartition_by_size(listing, F.col("size_bytes")).withColumns(
        {"source_path": F.col("path"), "path": target}
    )
    return materialize(copies.mapInArrow(_copy_batches, copies.schema))
