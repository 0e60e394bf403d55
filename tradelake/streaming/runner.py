"""Helpers for reading a folder as a stream and running streaming queries that write to a lake."""

from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.lake import Lake
from tradelake.operators.lineage import cached
from tradelake.schema import MONTH
from tradelake.session import default_settings
from tradelake.sources.tables import empty_frame

FILES_PER_BATCH = 1000

# State grows with the number of companies, so it is stored on disk rather than on the executor heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def watch_folder(
    spark: SparkSession,
    folder: str,
    schema: str,
    files_per_batch: int = FILES_PER_BATCH,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a folder recursively as a stream with the given schema, processing each file once regardless of name.

    Null months are filled from the partition directory name, such as ``ingest_month=202501``.
    """
    options = {
        "maxFilesPerTrigger": files_per_batch,
        # Files moved into the folder keep their modification times and must not be skipped as too old.
        "maxFileAge": "36500d",
        # Spark lists a batch's files again for each name like "f [1].parquet". Recursive lookup deduplicates them.
        "recursiveFileLookup": True,
    }
    df = spark.readStream.load(folder, file_format, schema, **options)
    partition_month = F.regexp_substr(
        F.col("_metadata.file_path"), F.lit(f"(?<=/{MONTH}=)[0-9]+(?=/)")
    )
    return (
        df.withColumn(MONTH, F.coalesce(MONTH, partition_month))
        if MONTH in df.columns
        else df
    )


def _state_settings(spark: SparkSession) -> dict[str, str]:
    """Return state store settings, with one state partition per core if the core count is known.

    The number of state partitions is fixed when a stream first starts.
    """
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return ROCKSDB_STATE_SETTINGS
    return ROCKSDB_STATE_SETTINGS | {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }


def run_stream(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame], object],
    every: str | None = None,
    output_mode: str = "append",
) -> None:
    """Pass each micro-batch to ``batch_handler``, resuming from the lake's checkpoint for stream ``name``.

    Returns once all available input is processed. If ``every`` is a trigger interval such as ``1 minute``,
    runs until stopped instead.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # Cache update-mode batches to avoid recomputing them from the state store. Files are cheaper to reread.
        with cached(batch_df) if output_mode == "update" else nullcontext():
            # A union uses its left side's SparkSession. The stream's session may have adaptive execution disabled.
            batch_handler(
                empty_frame(
                    lake.spark, batch_df.schema.toNullable().toDDL()
                ).unionByName(batch_df)
            )

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with default_settings(
        stream_df.sparkSession,
        {} if output_mode == "append" else _state_settings(lake.spark),
    ):
        query = writer.start(checkpointLocation=f"{lake.stream_checkpoints}/{name}")
    query.awaitTermination()
