"""Check vectorized word splitting and hashing against per-element reference implementations."""

import numpy as np
import pyarrow as pa
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.helpers import EDGE_CASE_TEXTS, table
from tradelake.llm.batches import bounded_slices
from tradelake.llm.words import (
    NON_ALPHANUMERIC_BYTES,
    WHITESPACE,
    hash_ranges,
    split_words,
    word_array,
)


def test_hash_ranges_matches_xxhash_for_every_length():
    data = np.random.default_rng(1).bytes(200)
    starts, ends = np.triu_indices(201)
    expected = [
        xxhash.xxh64_intdigest(data[start:end], 42) for start, end in zip(starts, ends)
    ]
    assert hash_ranges(data, starts, ends).tolist() == expected


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aB É\t\n,\0😀", max_size=12), max_size=6))
def test_split_words_preserves_text_boundaries(texts):
    words = split_words(pa.array(["not wanted", *texts], pa.string())[1:], WHITESPACE)
    expected = [(text or "").encode().lower().split() for text in texts]
    assert words.counts.tolist() == [len(text_words) for text_words in expected]
    assert words.data.split(b" ")[:-1] == [
        word for text_words in expected for word in text_words
    ]


def test_word_hashes_match_spark(spark):
    hashes = F.transform(
        word_array(F.col("text"), NON_ALPHANUMERIC_BYTES), lambda word: F.xxhash64(word)
    )
    rows = sorted(
        table(spark, enumerate(EDGE_CASE_TEXTS)).select("doc_id", hashes).collect()
    )
    words = split_words(pa.array(EDGE_CASE_TEXTS), NON_ALPHANUMERIC_BYTES)
    assert words.hashes(words.shingles(1), 1).view(np.int64).tolist() == [
        value for row in rows for value in row[1]
    ]


def test_bounded_slices_isolates_oversized_element():
    assert list(bounded_slices(np.array([2, 3, 9, 0, 5]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
