"""Document scoring by masked pseudo-likelihood (Salazar et al., 2020).

Each token is masked in turn and predicted from its left and right context by a ``WindowNetwork``; the
document's score is the sum of the log-probabilities. Text is split on ASCII whitespace and A-Z is
lowercased, so extraneous symbols lower a text's score.

The vocabulary is open. The most frequent words have dedicated symbols, and every other word maps to a
suffix symbol. Such a word's probability is the predicted probability of its suffix times its relative
frequency within that suffix, based on exact corpus-wide counts. Frequent words are bounded in number, so
their counts are shipped with each task. Rare-word counts grow with the corpus and are joined from a table.

Training uses local gradient descent with parameter averaging (McDonald et al., 2010). Documents are
hash-partitioned into shards of bounded size. Each phase trains one replica of the network per shard in
parallel, then averages the replicas.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.llm.batches import (
    to_binary_array,
    to_list_array,
    arrow_udf_columns,
    concat_ranges,
    slice_by_size,
    segment_sums,
)
from tradelake.llm.window_network import (
    CONTEXT_OFFSETS,
    NUM_SYMBOLS,
    WindowNetwork,
    build_context_windows,
)
from tradelake.llm.words import PRIME_1, WHITESPACE, hash_words, locate_words, mix_bits
from tradelake.operators.joins import (
    ROWS_PER_TASK,
    find_hot_keys,
    never_broadcast,
    salted_join,
)
from tradelake.operators.lineage import materialize, new_scratch_dir

NUM_SUFFIX_SYMBOLS = 256
NUM_WORD_SYMBOLS = NUM_SYMBOLS - NUM_SUFFIX_SYMBOLS
MAX_FREQUENT_WORDS = 2**21
TOKENS_PER_COUNT_BATCH = 4_000_000
WINDOW_BYTES = 2 * (len(CONTEXT_OFFSETS) + 1)
# Cross-row sums use fixed-point integers so the result does not depend on summation order.
FIXED_POINT_UNIT = 1e-6


def compute_word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one key per token, and each text's offset into the keys.

    A key is the word's hash with the lowest byte replaced by a hash of the word's last two bytes.
    """
    data, starts, ends, offsets = locate_words(texts, WHITESPACE)
    byte_values = np.frombuffer(data, np.uint8)
    suffix_hashes = byte_values.take(ends - 2) * np.uint8(37) + byte_values.take(
        ends - 1
    )
    return (
        hash_words(data, starts, ends).view(np.int64) & -NUM_SUFFIX_SYMBOLS
        | suffix_hashes,
        offsets,
    )


@dataclass(frozen=True)
class Vocabulary:
    """Frequent words in descending order of frequency, their ``counts``, and the count of each symbol."""

    words: pd.Index
    counts: np.ndarray
    symbol_counts: np.ndarray

    def encode(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol and its index among the frequent words (-1 if absent)."""
        indices = self.words.get_indexer(keys)
        return (
            np.where(
                (indices >= 0) & (indices < NUM_WORD_SYMBOLS),
                indices,
                NUM_WORD_SYMBOLS + (keys & NUM_SUFFIX_SYMBOLS - 1),
            ),
            indices,
        )

    def log_shares(self, symbols: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Return the log-probability of each word given its symbol, using a count of 1 for infrequent words."""
        counts = (
            np.where(indices < 0, 1, self.counts[indices]) if len(self.counts) else 1
        )
        return np.log(
            counts
            / (self.symbol_counts + (np.arange(NUM_SYMBOLS) >= NUM_WORD_SYMBOLS))[
                symbols
            ]
        )


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A trained network's ``parameters``, its vocabulary, and the ``count`` of each rare ``word`` seen more than once."""

    parameters: np.ndarray
    vocabulary: Vocabulary
    rare_words: DataFrame


def count_words(texts_df: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``word`` key in a single-column DataFrame of texts."""

    def build_count_batch(keys: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.unique(np.concatenate(keys), return_counts=True)), ["word", "count"]
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, num_tokens = [], 0
        for chunk in (
            batch[0][row_slice]
            for batch in batches
            for row_slice in slice_by_size(batch[0])
        ):
            keys.append(compute_word_keys(chunk)[0])
            if (num_tokens := num_tokens + len(keys[-1])) >= TOKENS_PER_COUNT_BATCH:
                yield build_count_batch(keys)
                keys, num_tokens = [], 0
        if keys:
            yield build_count_batch(keys)

    return (
        texts_df.mapInArrow(count_partition, "word bigint, count bigint")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _build_vocabulary(
    counts_df: DataFrame, max_words: int
) -> tuple[Vocabulary, DataFrame]:
    """Split words into frequent and rare. Requiring 1/``max_words`` of all tokens caps frequent words at ``max_words``."""
    symbol_counts = np.zeros(NUM_SYMBOLS, np.int64)
    for suffix, count in (
        counts_df.groupBy(F.col("word").bitwiseAND(NUM_SUFFIX_SYMBOLS - 1))
        .sum("count")
        .collect()
    ):
        symbol_counts[NUM_WORD_SYMBOLS + suffix] = count
    is_frequent = F.col("count") >= math.ceil(symbol_counts.sum() / max_words)
    frequent = (
        counts_df.where(is_frequent)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    words = frequent["word"].to_numpy()
    word_counts = frequent["count"].to_numpy()
    top_words = words[:NUM_WORD_SYMBOLS]
    top_counts = word_counts[:NUM_WORD_SYMBOLS]
    symbol_counts[: len(top_words)] = top_counts
    np.subtract.at(
        symbol_counts,
        NUM_WORD_SYMBOLS + (top_words & NUM_SUFFIX_SYMBOLS - 1),
        top_counts,
    )
    return Vocabulary(pd.Index(words), word_counts, symbol_counts), counts_df.where(
        ~is_frequent & (F.col("count") > 1)
    )


def _sample_masked_windows(
    text: Column, row_seed: Column, vocabulary: Vocabulary, mask_rate: float
) -> Column:
    """Sample tokens to mask, deterministically from ``row_seed``, and return their context windows as bytes."""

    def sample_batch(texts: pa.Array, row_seeds: pa.Array) -> dict:
        keys, offsets = compute_word_keys(texts)
        random_values = (
            mix_bits(
                concat_ranges(row_seeds.to_numpy(), np.diff(offsets)).view(np.uint64)
                * PRIME_1
            )
            >> 11
        )
        masked_indices = np.flatnonzero(random_values < int(mask_rate * 2**53))
        windows = build_context_windows(vocabulary.encode(keys)[0], offsets).take(
            masked_indices, axis=0
        )
        return {
            "windows": to_binary_array(
                windows, np.searchsorted(masked_indices, offsets) * WINDOW_BYTES
            ).cast(pa.binary())
        }

    return arrow_udf_columns(sample_batch, "windows binary", text, row_seed)["windows"]


def _train_phase(
    examples_df: DataFrame,
    parameters: np.ndarray,
    lr: float,
    num_shards: int,
    batch_size: int,
) -> np.ndarray:
    """Train one replica for a single pass over each ``shard`` of the examples, and return the averaged parameters."""

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(
            row
            for batch in batches
            for row in zip(batch["draw"].to_pylist(), batch["windows"].to_pylist())
        )
        windows = np.frombuffer(b"".join(data for _, data in rows), np.int16).reshape(
            -1, len(CONTEXT_OFFSETS) + 1
        )
        network = WindowNetwork(parameters.copy())
        network.train(
            windows.take(np.random.default_rng(0).permutation(len(windows)), axis=0),
            lr,
            batch_size,
        )
        deltas = np.rint((network.parameters - parameters) / FIXED_POINT_UNIT).astype(
            np.int64
        )
        indices = np.flatnonzero(deltas)
        yield pa.record_batch({"place": indices, "change": deltas[indices]})

    deltas_df = examples_df.repartitionById(num_shards, "shard").mapInArrow(
        train_shard, "place bigint, change bigint"
    )
    indices, delta_sums = deltas_df.groupBy("place").sum("change").toArrow().columns
    averaged = parameters.copy()
    averaged[indices.to_numpy()] += delta_sums.to_numpy() * (
        FIXED_POINT_UNIT / num_shards
    )
    return averaged


def train_masked_model(
    documents: DataFrame,
    mask_rate: float = 0.15,
    phases: int = 3,
    epochs: int = 1,
    learning_rate: float = 0.1,
    batch_size: int = 1024,
    shard_windows: int = 600_000,
    most_frequent_words: int = MAX_FREQUENT_WORDS,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> MaskedLanguageModel:
    """Build a vocabulary from all documents, and train the network on a ``mask_rate`` fraction of each one's tokens.

    Null and empty texts produce no training examples. Rows with the same key and text all contribute to word
    counts, but would mask the same tokens, so they are deduplicated for training. If the corpus has no tokens,
    the network stays untrained.
    """
    counts_df = materialize(count_words(documents.select(text)))
    vocabulary, rare_words_df = _build_vocabulary(counts_df, most_frequent_words)
    num_shards = max(
        math.ceil(
            vocabulary.symbol_counts.sum() * mask_rate / (phases * shard_windows)
        ),
        1,
    )

    row_seed = F.xxhash64(F.lit(seed).cast("bigint"), key, text)
    examples_df = documents.select(
        row_seed, _sample_masked_windows(F.col(text), row_seed, vocabulary, mask_rate)
    ).toDF("draw", "windows")
    partition_columns = {
        "phase": F.pmod("draw", F.lit(phases)),
        "shard": F.pmod(F.hash("draw"), F.lit(num_shards)),
    }
    examples_df = examples_df.distinct().withColumns(partition_columns)
    scratch_dir = new_scratch_dir(documents.sparkSession, "masked-windows")
    examples_df.write.partitionBy("phase").parquet(scratch_dir)
    examples_df = documents.sparkSession.read.schema(examples_df.schema).parquet(
        scratch_dir
    )

    parameters = WindowNetwork.untrained(vocabulary.symbol_counts, seed).parameters
    num_steps = epochs * phases
    for step in range(num_steps):
        phase_df = examples_df.where(F.col("phase") == step % phases)
        phase_lr = learning_rate * (1 - step / num_steps)
        parameters = _train_phase(
            phase_df, parameters, phase_lr, num_shards, batch_size
        )
    return MaskedLanguageModel(parameters, vocabulary, rare_words_df)


def score_documents(
    documents: DataFrame,
    model: MaskedLanguageModel,
    key: str = "doc_id",
    text: str = "text",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return each row's key, ``n_tokens``, total ``log_likelihood`` and per-token ``perplexity``.

    Lower perplexity indicates more typical text. Words unseen in training get a count of 1. Null and empty
    texts have no tokens, a log-likelihood of 0 and null perplexity. Duplicate rows are scored independently.

    A word that was rare in training may be frequent here and skew the join, so keys with more than
    ``rows_per_task`` rows are salted.
    """
    parameters = model.parameters
    vocabulary = model.vocabulary

    def score_batch(texts: pa.Array) -> dict:
        keys, offsets = compute_word_keys(texts)
        symbols, vocab_indices = vocabulary.encode(keys)
        log_probs = WindowNetwork(parameters).log_probabilities(
            build_context_windows(symbols, offsets)
        )
        scaled_log_probs = np.rint(
            (log_probs + vocabulary.log_shares(symbols, vocab_indices))
            / FIXED_POINT_UNIT
        ).astype(np.int64)
        rare_positions = np.flatnonzero(vocab_indices < 0)
        rare_words = to_list_array(
            keys[rare_positions], np.searchsorted(rare_positions, offsets)
        )
        return {
            "n_tokens": np.diff(offsets),
            "units": segment_sums(scaled_log_probs, offsets),
            "rare_words": rare_words,
        }

    columns = arrow_udf_columns(
        score_batch,
        "n_tokens bigint, units bigint, rare_words array<bigint>",
        F.col(text),
    )
    scored_df = documents.select(key, *columns.values()).toDF("id", *columns)
    scored_df = materialize(
        scored_df.withColumn("row", F.monotonically_increasing_id())
    )

    occurrences_df = scored_df.select("row", F.explode("rare_words").alias("word"))
    corrections_df = model.rare_words.select(
        "word", F.rint(F.log("count") / FIXED_POINT_UNIT).cast("bigint").alias("gain")
    )
    corrections_df = salted_join(
        occurrences_df,
        corrections_df,
        ["word"],
        "inner",
        find_hot_keys(occurrences_df, ["word"], rows_per_task),
    )
    corrections_df = corrections_df.groupBy("row").agg(F.sum("gain").alias("gain"))

    log_likelihood = (F.col("units") + F.zeroifnull("gain")) * FIXED_POINT_UNIT
    return scored_df.join(never_broadcast(corrections_df), "row", "left").select(
        F.col("id").alias(key),
        "n_tokens",
        log_likelihood.alias("log_likelihood"),
        F.exp(F.try_divide(-log_likelihood, F.col("n_tokens"))).alias("perplexity"),
    )
