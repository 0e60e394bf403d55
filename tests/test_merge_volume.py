"""Tests that merging new lines shuffles short hashes but still deduplicates on the full row hash."""

import pytest
from pyspark.sql import functions as F

from tests.builders import lines
from tests.comparison import assert_same_rows
from tradelake.jobs import deliveries, silver
from tradelake.operators import joins


def test_non_broadcast_merge_shuffles_fewer_bytes_than_full_row_hashes(
    spark, lake, work, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    silver.load_lines(lake, lines(spark, *({"fob": str(fob)} for fob in range(20_000))))
    incoming_df = lines(
        spark, *({"fob": str(fob)} for fob in range(19_990, 39_990)), first_id=20_001
    )
    incoming_df = incoming_df.repartition(
        spark.sparkContext.defaultParallelism
    ).localCheckpoint()
    with work() as metrics:
        assert deliveries.merge_new_lines(lake, incoming_df) == {"202501": 39_990}
    assert metrics["shuffled_bytes"] < 64 * 20_000


@pytest.mark.parametrize("is_strained", [False, True])
def test_merge_handles_hash_collisions_null_ids_and_numeric_months(
    spark, lake, monkeypatch, is_strained
):
    if is_strained:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
        monkeypatch.setattr(
            deliveries, "_short_hash", lambda: F.xxhash64(F.length("row_hash"))
        )
    silver.load_lines(lake, lines(spark, {"fob": "1"}))
    rows = [
        *({"fob": fob} for fob in "1223"),
        {"fob": "1", "month": "202502"},
        *[{"fob": "4", "line_id": None}] * 2,
    ]
    incoming_df = lines(spark, *rows, first_id=2).withColumn(
        "ingest_month", F.col("ingest_month").cast("int")
    )
    assert deliveries.merge_new_lines(lake, incoming_df) == {"202501": 5, "202502": 1}
    assert_same_rows(
        lake.silver.read().select("line_id"), [(1,), (3,), (5,), (6,), (None,), (None,)]
    )
