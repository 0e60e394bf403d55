"""Check that deduplication and month-partitioned writes avoid unnecessary shuffles and sorts."""

import pytest
from pyspark.sql import functions as F

from tests.builders import lines
from tests.comparison import assert_same_rows
from tradelake.jobs import maintenance, silver
from tradelake.operators import joins
from tradelake.operators.months import arrange_by_month


def test_unique_rows_are_not_shuffled_when_duplicates_exceed_broadcast_threshold(
    spark, lake, work, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    lines_df = lines(
        spark,
        *({"fob": str(fob)} for fob in range(4000)),
        {"fob": "0"},
        {"fob": "0", "month": "202502"},
    )
    lines_df = lines_df.repartition(
        spark.sparkContext.defaultParallelism
    ).localCheckpoint()
    with work() as metrics:
        deduped_df = maintenance.dedupe_lines(lake, silver.to_silver(lines_df))
    assert metrics["shuffled"] < 5000
    expected = [(1, 3, 2), *((line_id, 1, 1) for line_id in range(2, 4001))]
    assert_same_rows(
        deduped_df.select("line_id", "copy_count", "month_count"), expected
    )


@pytest.mark.parametrize(
    ("rows_per_file", "is_shuffled"), [(10, True), (12_000, False)]
)
def test_mixed_months_are_shuffled_only_to_avoid_small_files(
    spark, capsys, rows_per_file, is_shuffled
):
    num_partitions = max(spark.sparkContext.defaultParallelism, 4)
    month_col = (F.col("id") % 12 + 202501).cast("string").alias("ingest_month")
    arranged_df, months = arrange_by_month(
        spark.range(0, 12 * num_partitions * rows_per_file, 1, num_partitions).select(
            month_col
        )
    )
    arranged_df.explain()
    assert ("Exchange" in capsys.readouterr().out) == is_shuffled and len(months) == 12


def test_load_does_not_sort_rows_by_month(spark, lake, work):
    lines_df = lines(spark, *[{}, {"month": "202502"}] * 50)
    with work() as metrics:
        lake.silver.without_sort().append(silver.to_silver(lines_df))
    assert (
        metrics["written"] == 100
        and metrics["buffered_bytes"] == metrics["shuffled"] == 0
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_task_writes_all_partitions_when_months_exceed_concurrent_writer_limit(
    spark, lake
):
    months = [
        f"{year}{month:02}" for year in range(2020, 2025) for month in range(1, 13)
    ] * 2
    lines_df = lines(spark, *({"month": month} for month in months)).coalesce(1)
    lake.silver.without_sort().append(silver.to_silver(lines_df))
    assert_same_rows(
        lake.silver.read().select("line_id", "ingest_month"), [*enumerate(months, 1)]
    )
