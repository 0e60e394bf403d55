"""Tests for the silver, data quality, gold and maintenance jobs, run against temporary lakes."""

import shutil

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    HEADER,
    make_delimited_text,
    get_file_mtimes,
    lines,
    to_local_path,
    put,
    make_sheet,
    make_workbook,
)
from tests.comparison import assert_same_rows
from tradelake import Lake
from tradelake.jobs import (
    bronze,
    catalog,
    deliveries,
    gold,
    maintenance,
    quality,
    repair,
    run,
    silver,
)
from tradelake.schema import MissingColumnsError
from tradelake.sources.tables import MonthlyTable, Table

FEBRUARY = {"month": "202502"}


@pytest.fixture
def loaded(spark, lake):
    """Return a lake with two January lines and one February line for a different exporter, country and product."""
    february_line = FEBRUARY | {
        "nit": "901",
        "name": "BETA",
        "country": "CHILE",
        "code": "0202000000",
        "fob": "4",
    }
    silver.load_lines(lake, lines(spark, {"fob": "1"}, {"fob": "2"}, february_line))
    return lake


def corrupt_silver_partition(lake, month):
    """Corrupt a silver partition's Parquet files so that any job reading them fails."""
    for path in to_local_path(lake.silver.month_path(month)).glob("*.parquet"):
        path.write_bytes(b"made-up bytes in place of Parquet")


def read_silver_amounts(lake):
    return lake.silver.read().select("ingest_month", "valor_fob_usd_num")


def test_error_lists_missing_required_columns(spark, lake):
    with pytest.raises(MissingColumnsError, match="valor_fob_pesos, valor_fob_usd"):
        silver.load_lines(
            lake, lines(spark, {}).drop("valor_fob_usd", "valor_fob_pesos")
        )


@pytest.mark.parametrize("month", ["2025", "202513", "../202501"])
def test_rejects_invalid_month_keys(lake, month):
    with pytest.raises(ValueError, match="YYYYMM"):
        silver.load_bronze_months(lake, [month])


def test_reload_overwrites_only_target_partition(spark, loaded):
    february_mtimes = get_file_mtimes(loaded.silver.month_path("202502"))
    silver.load_lines(loaded, lines(spark, {"fob": "9"}, FEBRUARY), ["202501"])
    assert_same_rows(read_silver_amounts(loaded), [("202501", 9.0), ("202502", 4.0)])
    assert get_file_mtimes(loaded.silver.month_path("202502")) == february_mtimes
    expected_record = {
        "month": "202501",
        "rows_written": 1,
        "path": loaded.silver.month_path("202501"),
    }
    assert loaded.read_record("bronze_to_silver_202501") == expected_record


def test_load_lines_preserves_extra_columns_with_normalized_names(spark, lake):
    silver.load_lines(lake, lines(spark, {}).withColumn(" Cód. Aduana", F.lit("7")))
    assert lake.silver.read_as_stored(["202501"]).first()["cód. aduana"] == "7"
    silver.load_lines(lake, lines(spark, FEBRUARY).withColumn("peso`", F.lit(8)))
    assert_same_rows(
        lake.silver.read().select("`cód. aduana`", "`peso```"),
        [("7", None), (None, "8")],
    )


def test_columns_are_matched_by_name_and_row_hash_ignores_column_order(lake):
    header = [*HEADER, "Modo", "Vía"]
    cells = ["900", "1", "2", "3", "20250115", "mar", ""]
    rows_by_file = {
        "a.csv": (header, cells),
        "b.CSV": (header[::-1], cells[::-1]),
        "c.csv": (header, [*cells[:5], "", "mar"]),
    }
    put(
        f"{lake.bronze}/202501",
        {name: "\n".join(map("|".join, rows)) for name, rows in rows_by_file.items()},
    )
    assert silver.load_bronze_months(lake, ["202501"]) == {"202501": 3}
    a, b, c = lake.silver.read().sort("file_path").collect()
    assert (a.modo, a.vía) == (b.modo, b.vía) == ("mar", None)
    assert a.row_hash == b.row_hash != c.row_hash


def test_mixed_format_partition_does_not_double_count_converted_workbooks(lake):
    files = {
        "a.xlsx": make_workbook(make_sheet("1")),
        "a.csv": make_delimited_text("1"),
        "b.csv": make_delimited_text("2") + "x\n",
        "c.txt": "x",
    }
    put(f"{lake.bronze}/202501", files)
    silver.load_bronze_months(lake)
    assert_same_rows(read_silver_amounts(lake), [("202501", 1.0), ("202501", 2.0)])
    rejected_df = (
        bronze.rejected_records_table(lake).read().select("row_no", "reason", "detail")
    )
    assert_same_rows(
        rejected_df,
        [(2, "too_few_fields", "x"), (0, "beside_workbook", "bronze/202501/a.xlsx")],
    )

    put(f"{lake.bronze}/202501", {"b.csv": make_delimited_text("3")})
    silver.load_bronze_months(lake)
    assert_same_rows(read_silver_amounts(lake), [("202501", 1.0), ("202501", 3.0)])
    assert_same_rows(
        bronze.rejected_records_table(lake).read().select("reason"),
        [("beside_workbook",)],
    )


def test_missing_bronze_partition_raises_and_preserves_silver(loaded):
    with pytest.raises(FileNotFoundError, match="202501"):
        silver.load_bronze_months(loaded, ["202501"])
    assert loaded.silver.read().count() == 3


def test_monthly_jobs_read_only_requested_partitions(loaded):
    gold.build_gold(loaded)
    corrupt_silver_partition(loaded, "202501")
    assert quality.check_quality(loaded, ["202502"])["202502"]["rows"] == 1
    assert gold.build_gold(loaded, ["202502"]) == {"rows_silver": 3}
    assert_same_rows(
        silver.read_recent_lines(loaded, 1).select("line_id", "months_back"), [(3, 0)]
    )


def test_serial_unique_ratio_is_omitted_for_missing_column_and_null_for_empty_month(
    spark, lake
):
    silver.load_lines(
        lake, lines(spark, {"fob": "-1"}, {"fob": "x", "nit": ""}).drop("numero_serie")
    )
    quality.check_quality(lake, ["202501"])
    quality.check_quality(lake, ["202502"])
    counts = {
        "rows": 2,
        "null_valorfob": 1,
        "negative_valorfob": 1,
        "null_nit_exportador": 1,
    }
    assert lake.read_record("quality_202501") == {"ingest_month": "202501", **counts}
    empty_metrics = dict.fromkeys(counts, 0) | {"numero_serie_unique_ratio": None}
    assert lake.read_record("quality_202502") == {
        "ingest_month": "202502",
        **empty_metrics,
    }


def test_quality_gate_passes_at_threshold_and_unpublishes_month_above_it(spark, lake):
    silver_df = silver.to_silver(
        lines(spark, *[{}] * 71, *[{"fob": "-1", "nit": None}] * 29)
    )
    quality.apply_quality_gate(lake, silver_df, 0.29)
    assert_same_rows(quality.published_totals_table(lake).read(), [("202501", 710.0)])
    reasons_df = quality.quarantined_lines_table(lake).read().select("reasons")
    assert_same_rows(reasons_df, [(["negative_valorfob", "null_nit_exportador"],)] * 29)

    quality.apply_quality_gate(lake, silver_df, 0.28)
    assert quality.published_totals_table(lake).read().isEmpty()
    assert lake.read_record("gate_202501")["is_published"] is False


def test_handles_out_of_order_partial_and_replayed_deliveries(spark, loaded):
    february_mtimes = get_file_mtimes(loaded.silver.month_path("202502"))
    first_part_df = lines(spark, {"fob": "20", "delivery_no": 2})
    second_part_df = lines(spark, {"fob": "20", "delivery_no": 2}, first_id=2)
    stale_df = lines(spark, {"fob": "10", "delivery_no": 1}, first_id=3)
    for delivery_df in (first_part_df, stale_df, second_part_df, first_part_df):
        deliveries.apply_deliveries(loaded, delivery_df)
    assert_same_rows(
        read_silver_amounts(loaded),
        [("202501", 20.0), ("202501", 20.0), ("202502", 4.0)],
    )
    assert loaded.read_record("bronze_to_silver_202501")["rows_written"] == 2
    assert get_file_mtimes(loaded.silver.month_path("202502")) == february_mtimes


def test_merge_new_lines_is_idempotent(spark, loaded):
    incoming_df = lines(
        spark, {"fob": "1"}, {"fob": "7"}, {"fob": "7"}, FEBRUARY | {"fob": "1"}
    )
    for _ in range(2):
        assert deliveries.merge_new_lines(loaded, incoming_df) == {
            "202501": 3,
            "202502": 2,
        }


def test_upsert_names_is_idempotent(spark, lake):
    maintenance.upsert_names(lake, lines(spark, FEBRUARY, FEBRUARY | {"nit": None}))
    incoming_df = lines(
        spark,
        {"name": "OLDER"},
        FEBRUARY | {"nit": None, "name": "NEWER"},
        {"nit": "7", "name": None},
    )
    expected = [("900", "ACME", "202502"), (None, "NEWER", "202502"), ("7", None, None)]
    for actions in (["unchanged", "updated", "inserted"], ["unchanged"] * 3):
        assert_same_rows(
            maintenance.upsert_names(lake, incoming_df),
            [(*row, action) for row, action in zip(expected, actions)],
        )
        assert_same_rows(maintenance.current_names_table(lake).read(), expected)


@pytest.fixture
def fragmented(spark, lake):
    lines_df = lines(spark, *[{}] * 25, FEBRUARY).withColumn(
        "modo", F.col("line_id").cast("string")
    )
    silver.to_silver(lines_df).repartition(7).write.partitionBy("ingest_month").parquet(
        lake.silver.path
    )
    return lake


@pytest.mark.parametrize("coalescing", [True, False])
def test_compaction_minimizes_file_count_and_preserves_data(
    fragmented, configure, coalescing
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", coalescing)
    snapshot = fragmented.silver.read_as_stored(["202501", "202502"]).toArrow()
    assert maintenance.compact_silver(fragmented, rows_per_file=10) == ["202501"]
    row_counts_df = (
        fragmented.silver.read(["202501"])
        .groupBy(F.input_file_name())
        .count()
        .select("count")
    )
    assert_same_rows(row_counts_df, [(10,), (10,), (5,)])
    assert_same_rows(
        fragmented.silver.read_as_stored(["202501", "202502"]).toArrow(), snapshot
    )
    assert maintenance.compact_silver(fragmented, rows_per_file=10) == []


def test_interrupted_compaction_causes_no_data_loss(fragmented, monkeypatch):
    def corrupt_partition_and_interrupt(*_):
        corrupt_silver_partition(fragmented, "202501")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(MonthlyTable, "_overwrite", corrupt_partition_and_interrupt)
        maintenance.compact_silver(fragmented)
    assert fragmented.silver.read().count() == 26
    maintenance.compact_silver(fragmented)
    assert (
        len(fragmented.silver.data_files("202501")) == 1
        and fragmented.silver.read().count() == 26
    )


def test_silver_and_gold_are_registered_with_string_partition_column(spark, loaded):
    gold.build_gold(loaded)
    assert len(catalog.register_tables(loaded)) == 7
    joined_df = spark.sql(
        "SELECT ingest_month, total_fob FROM top_destinations_by_month NATURAL JOIN dim_pais"
    )
    assert_same_rows(joined_df, [("202501", 3.0), ("202502", 4.0)])


def test_deduplication_preserves_all_columns(spark, lake):
    silver.load_lines(lake, lines(spark, FEBRUARY, {}, {}, {"fob": "2"}))
    deduped_df = maintenance.dedupe_lines(lake, lake.silver.read())
    assert_same_rows(
        deduped_df.select("line_id", "copy_count", "month_count"),
        [(1, 3, 2), (4, 1, 1)],
    )
    assert_same_rows(
        deduped_df.drop("copy_count", "month_count"),
        lake.silver.read().filter("line_id IN (1, 4)"),
    )


def test_duplicate_line_ids_within_batch_are_inserted_once(spark, tmp_path):
    batch_df = lines(
        spark,
        *[{"line_id": 1, "delivery_no": 1}] * 2,
        {"line_id": 2, "fob": "2", "delivery_no": 1},
    )
    for job in (
        silver.append_missing_lines,
        deliveries.merge_new_lines,
        deliveries.apply_deliveries,
    ):
        job(lake := Lake(spark, tmp_path / job.__name__), batch_df)
        assert_same_rows(lake.silver.read().select("line_id"), [(1,), (2,)])


def test_incremental_refresh_backfills_months_missing_from_gold(loaded):
    assert gold.build_gold(loaded, ["202502"]) == {"rows_silver": 3}
    assert_same_rows(loaded.companies.read(), [("900", "ACME"), ("901", "BETA")])


def test_refresh_reads_other_fact_partitions_only_for_ids_with_removed_names(
    spark, loaded
):
    gold.build_gold(loaded)
    silver.append_missing_lines(
        loaded, lines(spark, FEBRUARY | {"name": "AAA"}, first_id=9)
    )
    january_file = next(
        to_local_path(loaded.company_totals.month_path("202501")).glob("*.parquet")
    )
    original_bytes = january_file.read_bytes()
    january_file.write_bytes(b"made-up bytes in place of Parquet")
    gold.build_gold(loaded, ["202502"])
    assert_same_rows(loaded.companies.read(), [("900", "AAA"), ("901", "BETA")])

    january_file.write_bytes(original_bytes)
    silver.load_lines(loaded, lines(spark, FEBRUARY | {"name": "ZZZ"}))
    gold.build_gold(loaded, ["202502"])
    assert_same_rows(loaded.companies.read(), [("900", "ACME")])


def test_repair_rewrites_only_changed_partitions_and_is_resumable_and_idempotent(
    spark, lake, monkeypatch
):
    silver.load_lines(
        lake,
        lines(spark, {"fob": "1,5"}, {"fob": "USD 2"}, FEBRUARY).withColumn(
            "a.b", F.lit("x")
        ),
    )
    gold.build_gold(lake)
    other_columns_before = lake.silver.read().drop("valor_fob_usd_num").toArrow()
    february_mtimes = get_file_mtimes(lake.silver.month_path("202502"))

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(repair, "build_gold", interrupt)
        repair.repair_amounts(lake)
    changes_df = repair.repair_amounts(lake).select("line_id", "old_value", "new_value")
    assert_same_rows(changes_df, [(1, 15.0, 1.5), (2, None, 2.0)])
    assert_same_rows(lake.month_totals.read(), [("202501", 3.5), ("202502", 10.0)])
    assert_same_rows(
        lake.silver.read().drop("valor_fob_usd_num").toArrow(), other_columns_before
    )
    assert get_file_mtimes(lake.silver.month_path("202502")) == february_mtimes

    mtimes_before = get_file_mtimes(lake.root)
    assert (
        repair.repair_amounts(lake).count() == 2
        and get_file_mtimes(lake.root) == mtimes_before
    )
