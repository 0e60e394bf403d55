"""Tests for language identification on held-out texts. The five languages are synthetic but use real codes."""

import zlib

import numpy as np
import pytest

from tests.llm.helpers import random_text, table, to_multiset, with_conflicting_columns
from tradelake.llm.language_id import (
    fit_linear_svm,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tradelake.llm.queries import document_languages

SCHEMA = "doc_id bigint, text string, lang string"
SYLLABLES = {
    "es": "la de ra mi to ci ón ñe",
    "pt": "la de ra mi to ci ão nh",
    "it": "la de ra mi to ci zz gl",
    "de": "sch ung ein ver keit ü ach",
    "zz": "жа ко лю ми ны ра",
}


def make_samples(seeds: range, num_words: int) -> list[tuple]:
    return [
        (seed, random_text(seed, num_words, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in seeds
    ]


TRAINING_ROWS = [
    *make_samples(range(40), 60),
    (1, "no label", None),
    (2, None, "xx"),
    (3, "123", "xx"),
    (4, "what", "und"),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        with_conflicting_columns(table(spark, TRAINING_ROWS, SCHEMA)),
        sample_per_language=30,
    )


def test_related_languages_share_a_family(model):
    assert model.families == [["de"], ["es", "it", "pt"], ["zz"]]
    assert model.weights.shape[1] == 3 + 3


def test_classifies_held_out_texts_of_any_length(spark, model):
    rows = make_samples(range(100, 140), 20) + make_samples(range(1), 50_000)
    rows.append(
        (
            0,
            f"{random_text(1, 2000, SYLLABLES['de'])} {random_text(1, 40_000, SYLLABLES['pt'])}".upper(),
            "pt",
        )
    )
    predictions = identify_languages(table(spark, rows, SCHEMA), model).collect()
    assert [row.lang_pred for row in predictions] == [row.lang for row in predictions]
    assert all(0.3 < row.score <= 1 for row in predictions)


def test_duplicates_and_partitioning_do_not_change_model(spark, model):
    retrained_model = train_language_model(
        table(spark, TRAINING_ROWS[::-1] + TRAINING_ROWS[:1] * 200, SCHEMA).coalesce(1),
        30,
    )
    assert np.array_equal(retrained_model.weights, model.weights)


def test_handles_edge_case_rows(spark, model):
    german_text = random_text(1, 30, SYLLABLES["de"])
    rows = [
        (1, None, "de"),
        (2, "", "de"),
        (3, "12 ?! 😀", "de"),
        (None, german_text, "es"),
        *[(4, german_text, None)] * 2,
    ]
    docs_df = with_conflicting_columns(table(spark, rows, SCHEMA), "score", "lang_pred")
    actual = [
        (row.doc_id, row.lang_pred, row.score > 0)
        for row in identify_languages(docs_df, model).collect()
    ]
    expected = [(doc_id, "und", False) for doc_id in (1, 2, 3)] + [
        (doc_id, "de", True) for doc_id in (None, 4, 4)
    ]
    assert to_multiset(actual) == to_multiset(expected)
    assert filter_by_language(docs_df, model).schema == docs_df.schema
    assert to_multiset(
        row[:3] for row in filter_by_language(docs_df, model).collect()
    ) == to_multiset(rows[3:])
    assert filter_by_language(docs_df, model, languages=["es"]).collect() == []
    assert filter_by_language(docs_df, model, min_score=1).collect() == []
    assert identify_languages(docs_df.limit(0), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([], ("und", 0)), (["fr"], ("fr", 1)), (["fr", "es"], ("es", 0.5))],
)
def test_handles_insufficient_training_data(spark, labels, expected):
    model = train_language_model(
        table(spark, [(1, "same text", label) for label in labels], SCHEMA)
    )
    docs_df = table(spark, [(1, "same text")])
    assert identify_languages(docs_df, model).first()[2:] == expected
    assert filter_by_language(docs_df, model).count() == 1


def test_linear_svm_maximizes_margin():
    features = np.array([[0.6, 0.8], [1, 0], [-0.6, 0.8], [-1, 0]], np.float32)
    assert fit_linear_svm(features, np.array([1, 1, -1, -1])) == pytest.approx(
        [1 / 0.6, 0], abs=0.03
    )


def test_query_is_accurate_on_held_out_split(spark, data_root):
    true_labels = dict(
        spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
        .select("doc_id", "lang")
        .collect()
    )
    rows = document_languages(spark, f"{data_root}/sf0.01").collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in true_labels
    }
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.95
    )
