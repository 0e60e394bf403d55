"""Corpus preprocessing pipeline: language filtering, near-deduplication, benchmark decontamination, tokenization.

Each stage takes a Spark session, the previous stage's output, and the corpus directory. Every stage except the last
only filters rows, preserving their values and all input columns regardless of column name. Empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tradelake.llm.corpus import (
    read_table,
    ensure_parallelism,
    get_tokenizer_path,
    configure_arrow_batch_size,
)
from tradelake.llm.decontamination import drop_contaminated
from tradelake.llm.language_id import filter_by_language, train_language_model
from tradelake.llm.pieces import PieceModel, encode_pieces
from tradelake.llm.queries import PIECE_MODEL, is_held_out
from tradelake.llm.simhash import drop_near_duplicates
from tradelake.operators.lineage import new_scratch_dir


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents in unrecognised languages.

    Texts that are null or contain no letters are dropped. Documents with a null label are still classified by text.
    """
    configure_arrow_batch_size(spark)
    return filter_by_language(docs, train_language_model(docs.filter(~is_held_out())))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, and deduplicate identical rows."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the words overlap benchmark passages. Null texts are kept."""
    configure_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ids using BPE dropout, verified by decoding. Nulls stay null."""
    configure_arrow_batch_size(spark)
    return encode_pieces(
        docs, PieceModel.load(get_tokenizer_path(PIECE_MODEL)), dropout=0.1
    ).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is checkpointed as Parquet under ``spark.checkpoint.dir`` and read back, so losing an
    executor only requires recomputing part of one stage.
    """
    checkpoint_dir = new_scratch_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        result_df = stage(spark, ensure_parallelism(docs), sf_dir)
        result_df.write.parquet(f"{checkpoint_dir}/{stage_name}")
        docs = spark.read.schema(result_df.schema).parquet(
            f"{checkpoint_dir}/{stage_name}"
        )
    return docs
