"""Inputs for the corpus queries: a directory of Parquet tables and a directory of tokenizer files.

==========  ======================================================
documents   ``doc_id``, ``text``, ``lang``, and any other columns
benchmark   test items to exclude: ``item_id``, ``text``
pages       raw web pages: ``page_id``, ``url``, ``html``
embeddings  ``vec_id``, ``embedding``, ``label``
==========  ======================================================
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MB, unless a size is already configured.

    Several copies of each batch are held off-heap, so Spark's 64 MB default puts memory pressure on small executors.
    """
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, "4m")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the input would leave at least half of the cores idle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    # Spark can plan more splits than a file has row groups, so count only non-empty partitions.
    if (
        len(df.inputFiles()) * 2 > cores
        or df.select(F.spark_partition_id()).distinct().count() * 2 > cores
    ):
        return df
    return df.repartition(cores)


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
