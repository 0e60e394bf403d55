"""Tests for the corpus pipeline, using a synthetic corpus with cases for each stage."""

import pytest

import corpus_pipeline
from tests.llm.helpers import random_text, table, to_multiset, with_conflicting_columns

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
FRENCH_SYLLABLES = "eau oi que ré ment ç"
BENCHMARK_ITEM = random_text(500, 40)
CLEAN = [
    (
        doc_id,
        (
            random_text(doc_id, 80, FRENCH_SYLLABLES)
            if doc_id % 2
            else random_text(doc_id, 80)
        ),
        "fr" if doc_id % 2 else "en",
    )
    for doc_id in range(30)
]
CLEAN += [
    (30, random_text(30, 80_000), None),
    (None, random_text(31, 80), "en"),
    (32, f"{random_text(32, 900)} {BENCHMARK_ITEM}", "en"),
]
NO_LANGUAGE = [(40, None, "en"), (41, "", None), (42, "1234 5678", "fr")]
DUPLICATES = [(50, CLEAN[0][1], "en"), (51, f"{CLEAN[30][1]} more", "en"), CLEAN[1]]
CONTAMINATED = [(60, f"{random_text(60, 100)} {BENCHMARK_ITEM}", "en")]


def make_documents_df(spark, rows):
    return table(spark, [(*row, None, None) for row in rows], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    table(spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    documents_df = make_documents_df(
        spark, CLEAN + NO_LANGUAGE + DUPLICATES + CONTAMINATED
    )
    with_conflicting_columns(
        documents_df, "score", "contaminated", "piece_ids"
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    return str(corpus_dir)


def test_each_filter_stage_drops_only_expected_rows(spark, folder):
    remaining = CLEAN + CONTAMINATED + DUPLICATES + NO_LANGUAGE
    for (_, stage), dropped in zip(
        corpus_pipeline.STAGES, (NO_LANGUAGE, DUPLICATES, CONTAMINATED)
    ):
        input_df = make_documents_df(spark, remaining)
        remaining = remaining[: -len(dropped)]
        filtered_df = stage(spark, input_df, folder)
        assert filtered_df.schema == input_df.schema
        assert to_multiset(row[:3] for row in filtered_df.collect()) == to_multiset(
            remaining
        )


def test_pipeline_encodes_clean_documents(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert to_multiset((row.doc_id, row.lang) for row in rows) == to_multiset(
        (doc_id, lang) for doc_id, _, lang in CLEAN
    )
    assert all(
        row.lossless and row.n_pieces == len(row.piece_ids) > 0 and row.score == "extra"
        for row in rows
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_table(spark, folder, stage):
    assert stage(spark, make_documents_df(spark, []), folder).collect() == []
