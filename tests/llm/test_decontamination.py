"""Tests for benchmark decontamination, validated against a brute-force n-gram search."""

import hashlib
import re
from collections import defaultdict

import pytest

from tests.llm.helpers import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    random_text,
    table,
    to_multiset,
    with_conflicting_columns,
)
from tradelake.llm import decontamination
from tradelake.llm.decontamination import drop_contaminated, find_contamination
from tradelake.llm.queries import benchmark_contamination
from tradelake.operators import joins

ITEM_SCHEMA = "item_id bigint, text string"
PASSAGE = random_text(1, 30).split()
ITEMS = [
    (10, " ".join(PASSAGE)),
    (10, " ".join(PASSAGE)),
    (9, " ".join(PASSAGE[5:18])),
    (2, "Two, words!"),
    (3, "Straße"),
    (4, "la " * 20),
    (None, "an item without id"),
    (5, None),
    (6, "?!"),
    (7, random_text(7, 200, "a b")),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    ", ".join(PASSAGE).upper(),
    " ".join(PASSAGE[:12]),
    " ".join(PASSAGE[17:]),
    " ".join([*PASSAGE[:14], "x", *PASSAGE[15:]]),
    " ".join(reversed(PASSAGE)),
    " ".join(PASSAGE[:13] + ["x"] * 247),
    " ".join(PASSAGE[:13] + ["x"] * 248),
    f"{random_text(3, 100_000)} {' '.join(PASSAGE)}",
    "la " * 500,
    "straße an item without id",
    "an item without",
    "id words two",
    " ".join(
        random_text(7, 200, "a b").split()[50:90] + random_text(8, 300, "a b").split()
    ),
]
ROWS = [
    *enumerate(TEXTS),
    (4, "Two words"),
    (4, "same key"),
    (None, "two words"),
    (None, "clean"),
]


def tokenize_words(text: str | None) -> tuple[str, ...]:
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
        )
    )


def expected_rows(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    ngram_index, results = defaultdict(set), []
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index[words[start : start + 13]].add(item_id)
    ngram_lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if (ngram := words[start : start + length]) in ngram_index:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[ngram] - {None}
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(hit_positions),
                sorted(matched_ids),
                0 < len(words) <= 20 * len(hit_positions),
            )
        )
    return results


@pytest.mark.parametrize(
    "is_strained", [False, True], ids=["usual", "full sieve and salted joins"]
)
def test_handles_edge_case_documents_and_benchmark_items(
    spark, monkeypatch, is_strained
):
    if is_strained:
        monkeypatch.setattr(decontamination, "MOST_SIEVE_CELLS", 2)
        monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    docs_df = with_conflicting_columns(table(spark, ROWS), "n_words")
    benchmark_df = with_conflicting_columns(table(spark, ITEMS, ITEM_SCHEMA))
    actual = find_contamination(
        docs_df, benchmark_df, shingle_words=2 if is_strained else 3
    ).collect()
    actual = [
        (
            *row[:3],
            [position for span in row.spans for position in range(*span)],
            *row[4:],
        )
        for row in actual
    ]
    assert to_multiset(actual) == to_multiset(expected_rows(ROWS, ITEMS))


def test_only_contaminated_rows_are_dropped(spark):
    docs_df = with_conflicting_columns(table(spark, ROWS), "contaminated")
    clean_df = drop_contaminated(docs_df, table(spark, ITEMS, ITEM_SCHEMA))
    expected = [
        row for row, result in zip(ROWS, expected_rows(ROWS, ITEMS)) if not result[-1]
    ]
    assert clean_df.schema == docs_df.schema
    assert to_multiset(row[:2] for row in clean_df.collect()) == to_multiset(expected)


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(table(spark, []), table(spark, ITEMS, ITEM_SCHEMA)).collect()
        == []
    )
    result_df = find_contamination(
        table(spark, [(1, "a b")]), table(spark, [], ITEM_SCHEMA)
    )
    assert tuple(result_df.first()) == (1, 2, 0, [], [], False)


def test_query_matches_brute_force(spark, data_root):
    docs_df, benchmark_df = (
        spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    expected = [
        (
            doc_id,
            num_words,
            num_hits,
            len(item_ids),
            hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            is_contaminated,
        )
        for doc_id, num_words, num_hits, _, item_ids, is_contaminated in expected_rows(
            docs_df.select("doc_id", "text").collect(), benchmark_df.collect()
        )
    ]
    assert any(row[-1] for row in expected)
    assert to_multiset(
        row[:6]
        for row in benchmark_contamination(spark, f"{data_root}/sf0.01").collect()
    ) == to_multiset(expected)
