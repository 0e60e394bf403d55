"""Queries that run each operator with its standard parameters over a full table in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.corpus import read_table, ensure_parallelism, get_tokenizer_path
from tradelake.llm.decontamination import find_contamination
from tradelake.llm.embeddings import group_similar_embeddings
from tradelake.llm.html_text import extract_text
from tradelake.llm.language_id import identify_languages, train_language_model
from tradelake.llm.licenses import scan_licenses
from tradelake.llm.lm_scoring import score_documents, train_masked_model
from tradelake.llm.pieces import PieceModel, encode_pieces
from tradelake.llm.simhash import simhash_groups
from tradelake.llm.token_files import read_token_files, write_token_files
from tradelake.llm.tokenizing import TextEncoder
from tradelake.llm.url_filters import apply_url_rules
from tradelake.operators.lineage import new_scratch_dir

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2

URL_RULES = """
    VALUES ('com', '/', 'allow'),
           ('example.com', '/en/', 'block'),
           ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'),
           ('net', '/fr/', 'block') AS rules(host, path, verdict)
"""


def is_held_out() -> Column:
    """Return whether a document is in the 25% test split that is excluded from language identification training."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's title and visible text, preserving layout."""
    return extract_text(
        ensure_parallelism(read_table(spark, data_dir, "pages"))
    ).select("page_id", "url", "title", "text")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses, license category and matched sentence IDs."""
    scanned_df = scan_licenses(_read_documents(spark, data_dir))
    return scanned_df.select(
        "doc_id", "licenses", "license_category", "license_sentences"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash of 3-word shingles and its near-duplicate group (Hamming distance <= 2)."""
    groups_df = simhash_groups(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 13-gram benchmark overlap: matched word count, spans and a digest of the matched item IDs."""
    contamination_df = find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    joined_item_ids = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    n_items = F.size("item_ids").cast("bigint").alias("n_items")
    digest = F.sha2(joined_item_ids, 256).alias("items_sha256")
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items,
        digest,
        "contaminated",
        "item_ids",
        "spans",
    )


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece IDs with 10% merge dropout, and whether they decode back to its text."""
    encoded_df = encode_pieces(
        _read_documents(spark, data_dir),
        PieceModel.load(get_tokenizer_path(PIECE_MODEL)),
        dropout=0.1,
    )
    return encoded_df.select("doc_id", "piece_ids", "n_pieces", "lossless")


def packed_token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as bit-packed token files, and read back each document's offset, length and checksum."""
    scratch_dir = new_scratch_dir(spark, "tokens")
    encoder = TextEncoder(get_tokenizer_path(BYTE_TOKENIZER))
    write_token_files(
        read_table(spark, data_dir, "documents"), scratch_dir, encoder, END_OF_DOCUMENT
    )
    tokens_df = read_token_files(spark, scratch_dir, as_bytes=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edges and near-duplicate group within its label, at a cosine similarity threshold of 0.93."""
    return group_similar_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the labels of the training split."""
    documents = _read_documents(spark, data_dir)
    model = train_language_model(documents.filter(~is_held_out()))
    return identify_languages(documents, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudo-likelihood and perplexity under a masked language model trained on the full corpus."""
    documents = _read_documents(spark, data_dir)
    return score_documents(documents, train_masked_model(documents))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block decision and matching rule from ``URL_RULES``. Unmatched pages are allowed."""
    decisions_df = apply_url_rules(
        read_table(spark, data_dir, "pages"), spark.sql(URL_RULES)
    )
    return decisions_df.select("page_id", "host", "path", "rule", "verdict")
