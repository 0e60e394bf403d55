"""Tests that Bloom filters have no false negatives, even when saturated, and so preserve lookup results."""

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tradelake.operators import joins, sieves


@pytest.mark.parametrize(
    ("most_words", "most_caught"),
    [(sieves.MOST_WORDS, 1400), (1, 20_000)],
    ids=["roomy", "full"],
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, monkeypatch, most_words, most_caught
):
    monkeypatch.setattr(sieves, "MOST_WORDS", most_words)
    df = spark.range(20_000).withColumns(
        {name: F.lit("own") for name in ("hash", "_word", "_is_caught")}
    )
    matched, unmatched = sieves.BloomFilter.of(
        spark.range(1000).select(F.xxhash64("id"))
    ).split(df, F.xxhash64("id"))
    assert unmatched.filter("id < 1000").isEmpty() and matched.count() <= most_caught
    assert_same_rows(matched.union(unmatched).toArrow(), df.toArrow())


def test_bloom_filtered_lookup_handles_null_duplicate_and_wider_type_keys(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    entries = [("202501", 1, "one"), ("202501", None, "none")]
    expected = [*entries, entries[0], ("202501", 2, None), ("202502", 1, None)]
    left = spark.createDataFrame(
        [row[:2] for row in expected], "ingest_month string, key int"
    )
    right = spark.createDataFrame(
        [*entries, ("202501", 2**40, "wide")],
        "ingest_month string, key bigint, note string",
    )
    assert_same_rows(joins.lookup_by_month(left, right, ["key"]), expected)
