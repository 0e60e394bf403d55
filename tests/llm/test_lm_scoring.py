"""Tests for the masked language model: gradients, training, and scores against a per-token reference."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    random_text,
    table,
    with_conflicting_columns,
)
from tradelake.llm.lm_scoring import (
    NUM_SUFFIX_SYMBOLS,
    NUM_WORD_SYMBOLS,
    score_documents,
    train_masked_model,
    compute_word_keys,
)
from tradelake.llm.queries import document_likelihoods
from tradelake.llm.window_network import (
    PAD_SYMBOL,
    CONTEXT_OFFSETS,
    NUM_PARAMETERS,
    SYMBOLS_PER_GROUP,
    NUM_SYMBOLS,
    WindowNetwork,
)

SETTINGS = {
    "mask_rate": 1,
    "phases": 2,
    "batch_size": 64,
    "shard_windows": 4000,
    "most_frequent_words": 400,
}


def sentences(seed: int) -> str:
    """Generate synthetic text in which each noun determines the preceding article and the following verb."""
    rng = random.Random(seed)
    nouns = (rng.randrange(9) for _ in range(10))
    return " ".join(
        f"the{noun // 3} noun{noun} verb{noun % 3} {random_text(rng.random(), 1)}"
        for noun in nouns
    )


CORPUS = [
    *enumerate([*EDGE_CASE_TEXTS, *map(sentences, range(500))]),
    (3, "a"),
    (None, "no key"),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_masked_model(
        with_conflicting_columns(table(spark, CORPUS), "phase", "windows"), **SETTINGS
    )


@pytest.fixture(scope="module")
def network():
    return WindowNetwork(
        np.random.default_rng(1).normal(0, 0.3, NUM_PARAMETERS).astype(np.float32)
    )


def get_word_keys(text: str | None) -> list[int]:
    return compute_word_keys(pa.array([text], pa.string()))[0].tolist()


def test_symbol_probabilities_sum_to_one(network):
    windows = np.array(
        [[5, PAD_SYMBOL, 700, 3, symbol] for symbol in range(NUM_SYMBOLS)], np.int16
    )
    assert np.exp(
        network.log_probabilities(windows, batch_size=100)
    ).sum() == pytest.approx(1, abs=1e-5)


def test_word_keys_are_consistent_and_do_not_collide():
    stems = ["abcdefghi" * 5, "abcdefghj" * 5, "\0" * 12, "é" * 9]
    words = [
        stem[:size] + suffix
        for stem in stems
        for size in range(46)
        for suffix in ("a", "A", "b")
    ]
    texts = [*EDGE_CASE_TEXTS, " \t".join(words), "x", " ".join(reversed(words))]
    tokens = [(text or "").encode().lower().split() for text in texts]
    keys, offsets = compute_word_keys(pa.array(texts, pa.string()))
    assert np.diff(offsets).tolist() == list(map(len, tokens))
    tokens = [token for text_tokens in tokens for token in text_tokens]
    assert len(set(zip(tokens, keys))) == len(set(tokens)) == len(set(keys))


def test_batched_log_probabilities_match_per_window_reference(network):
    def reference_log_prob(window: np.ndarray) -> float:
        vectors = (
            network.embeddings[position * (NUM_SYMBOLS + 1) + symbol]
            for position, symbol in enumerate(window[:-1])
        )
        hidden, (member, group) = sum(vectors).astype(float).clip(0), divmod(
            window[-1], SYMBOLS_PER_GROUP
        )
        group_scores = np.exp(hidden @ network.group_weights + network.group_biases)
        member_scores = np.exp(
            hidden @ network.member_weights[group] + network.member_biases[group]
        )
        return math.log(
            group_scores[group]
            / group_scores.sum()
            * member_scores[member]
            / member_scores.sum()
        )

    windows = (
        np.random.default_rng(3).integers(0, NUM_SYMBOLS, (500, 5)).astype(np.int16)
    )
    assert network.log_probabilities(windows, batch_size=7) == pytest.approx(
        list(map(reference_log_prob, windows)), abs=1e-4
    )


def test_gradient_matches_finite_differences(network):
    windows = np.random.default_rng(2).integers(0, 70, (6, 5)).astype(np.int16)
    gradient = network.gradient(windows)
    for index in np.flatnonzero(gradient)[::97]:
        step = np.zeros(NUM_PARAMETERS, np.float32)
        step[index] = 1e-3
        lower, upper = (
            WindowNetwork(network.parameters + s).log_probabilities(windows)
            for s in (-step, step)
        )
        assert (lower - upper).sum() / 2e-3 == pytest.approx(gradient[index], abs=5e-3)


def test_prediction_uses_left_and_right_context(model):
    def noun4_probability(text: str) -> float:
        symbols, _ = model.vocabulary.encode(np.array(get_word_keys(text)))
        return math.exp(
            WindowNetwork(model.parameters).log_probabilities(
                symbols[None, [0, 1, 3, 4, 2]]
            )[0]
        )

    assert noun4_probability("ka the1 noun4 verb1 lo") > 0.8
    assert noun4_probability("ka the0 noun4 verb1 lo") < 0.1
    assert noun4_probability("ka the1 noun4 verb0 lo") < 0.1


def test_held_out_texts_have_lower_perplexity_than_shuffled_texts(spark, model):
    texts = [sentences(seed) for seed in range(1000, 1020)]
    texts += [" ".join(random.Random(1).sample(text.split(), 40)) for text in texts]
    perplexities = [
        row.perplexity
        for row in sorted(
            score_documents(table(spark, enumerate(texts)), model).collect()
        )
    ]
    assert 3 * max(perplexities[:20]) < min(perplexities[20:])


def test_scores_match_per_token_reference_with_corpus_wide_counts(spark, model):
    counts = Counter(key for _, text in CORPUS for key in get_word_keys(text))
    network = WindowNetwork(model.parameters)
    frequent_words = sorted(
        (-count, key) for key, count in counts.items() if count >= counts.total() / 400
    )
    word_symbols = {key: rank for rank, (_, key) in enumerate(frequent_words)}
    suffix_counts = Counter(
        key % NUM_SUFFIX_SYMBOLS for key in counts.elements() if key not in word_symbols
    )

    def reference_log_likelihood(text: str | None) -> float:
        keys = get_word_keys(text)
        symbols = [
            PAD_SYMBOL,
            PAD_SYMBOL,
            *(
                word_symbols.get(key, NUM_WORD_SYMBOLS + key % NUM_SUFFIX_SYMBOLS)
                for key in keys
            ),
            PAD_SYMBOL,
            PAD_SYMBOL,
        ]
        windows = [
            [symbols[position + 2 + offset] for offset in (*CONTEXT_OFFSETS, 0)]
            for position in range(len(keys))
        ]
        rare_word_probs = (
            max(counts[key], 1) / (suffix_counts[key % NUM_SUFFIX_SYMBOLS] + 1)
            for key in keys
            if key not in word_symbols
        )
        return math.fsum(
            [
                *network.log_probabilities(np.array(windows, np.int16)),
                *map(math.log, rare_word_probs),
            ]
        )

    texts = {
        **dict(CORPUS[:20]),
        90: "never seen",
        91: random_text(5, 70_000),
        None: "no key",
    }
    rows = score_documents(
        with_conflicting_columns(table(spark, [*texts.items(), (3, "a")]), "n_tokens"),
        model,
    ).collect()
    assert model.rare_words.count() > 100
    assert Counter(row.doc_id for row in rows) == Counter([*texts, 3])
    for doc_id, n_tokens, log_likelihood, perplexity in rows:
        assert n_tokens == len((texts[doc_id] or "").encode().split())
        assert log_likelihood == pytest.approx(
            reference_log_likelihood(texts[doc_id]), rel=1e-5
        )
        assert perplexity == (
            pytest.approx(math.exp(-log_likelihood / n_tokens)) if n_tokens else None
        )


def test_splitting_skewed_rare_word_lookup_preserves_scores(spark, model):
    documents_df = table(
        spark,
        [(doc_id, f"{sentences(doc_id)} {'kalomi ' * 50}") for doc_id in range(30)],
    )
    assert model.rare_words.filter(f"word = {get_word_keys('kalomi')[0]}").count() == 1
    split_scores_df = score_documents(documents_df, model, rows_per_task=100)
    assert sorted(split_scores_df.collect()) == sorted(
        score_documents(documents_df, model).collect()
    )


def test_training_is_independent_of_partitioning(spark, model):
    retrained_model = train_masked_model(
        table(spark, CORPUS[::-1]).coalesce(1), **SETTINGS
    )
    assert np.array_equal(retrained_model.parameters, model.parameters)


def test_empty_table(spark):
    model = train_masked_model(table(spark, []))
    assert score_documents(table(spark, []), model).collect() == []
    assert score_documents(
        table(spark, [(1, "a b")]), model
    ).first().perplexity == pytest.approx(NUM_SYMBOLS, rel=0.2)


def test_document_likelihoods_query(spark, data_root):
    texts = dict(
        spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    rows = document_likelihoods(spark, f"{data_root}/sf0.001").collect()
    assert {row.doc_id: row.n_tokens for row in rows} == {
        doc_id: len(text.split()) for doc_id, text in texts.items()
    }
    assert all(1 < row.perplexity < math.inf for row in rows)
