"""Tests for file discovery, ingestion, conversion and end-to-end runs. All corrupt files are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from hashlib import sha256
from unittest.mock import Mock

import pytest

from tests.builders import (
    HEADER,
    make_delimited_text,
    get_file_mtimes,
    lines,
    to_local_path,
    parquet,
    put,
    make_raw_workbook,
    make_sheet,
    make_workbook,
)
from tests.comparison import assert_same_rows
from tradelake.jobs import bronze, conversion, deliveries, discovery, gold, run, silver
from tradelake.jobs.ingest import rejected_file_names_table
from tradelake.sources import workbooks
from tradelake.sources.folders import read_files

JANUARY = "1_Exportaciones_2025_Enero.xlsx"
JANUARY_TOO = "2_Exportaciones_2025_Enero.xlsx"
FEBRUARY_FILE = "3_Exportaciones_2025_Febrero.xlsx"


def test_discovery_treats_missing_landing_folder_and_index_as_empty(spark, lake):
    assert discovery.build_ingest_queue(
        spark, lake.landing, lake.file_index.read()
    ).isEmpty()
    assert run.run_lake(lake) == [] and not to_local_path(lake.root).exists()
    put(lake.landing, {"b.CSV": b"", "a.xlsx": b"x", "c.txt": b"x"})
    queue_df = discovery.build_ingest_queue(spark, lake.landing, lake.file_index.read())
    assert_same_rows(queue_df, [("a.xlsx", "xlsx", 1), ("b.CSV", "csv", 2)])


def test_checksum_index_tracks_new_and_changed_files(spark, lake):
    def admit_files():
        files_df = discovery.fingerprint_files(
            read_files(discovery.list_landing(spark, lake.landing))
        )
        return dict(
            discovery.admit_by_checksum(lake.file_index, files_df)
            .select("file_name", "verdict")
            .collect()
        )

    put(lake.landing, {"a.csv": b"1", "b.csv": b"1"})
    assert admit_files() == {"a.csv": "new", "b.csv": "copy"}
    assert admit_files() == {"a.csv": "known", "b.csv": "known"}
    put(lake.landing, {"a.csv": b"2"})
    assert admit_files() == {"a.csv": "changed", "b.csv": "known"}
    assert lake.file_index.read().count() == 2


def read_ingest_record(lake, file_name):
    return json.loads(
        (
            to_local_path(lake.ingest_records) / "202501" / f"{file_name}_metadata.json"
        ).read_text()
    )


def test_ingest_writes_and_overwrites_raw_file_and_metadata(lake, configure):
    configure("spark.sql.session.timeZone", "America/Bogota")
    put(
        lake.landing,
        {JANUARY: b"<html>", "notes.txt": b"", "1_Exportaciones_2025_Foo.xlsx": b""},
    )
    run.ingest(lake, lake.landing)
    assert (
        read_ingest_record(lake, JANUARY)["sheets"] == []
        and read_ingest_record(lake, JANUARY)["sheets_error"]
    )
    expected_rejects = [
        ("notes.txt", "bad_pattern"),
        ("1_Exportaciones_2025_Foo.xlsx", "unknown_month"),
    ]
    assert_same_rows(rejected_file_names_table(lake).read(), expected_rejects)

    content = make_workbook(make_sheet("1", "2"))
    put(lake.landing, {JANUARY: content})
    run.ingest(lake, f"{lake.landing}/{JANUARY}")
    record = read_ingest_record(lake, JANUARY)
    assert abs(
        datetime.fromisoformat(record.pop("ingest_ts")) - datetime.now(UTC)
    ) < timedelta(minutes=10)
    assert record == {
        "source_name": JANUARY,
        "source_path": f"{lake.landing}/{JANUARY}",
        "dest_path": f"{lake.bronze}/202501/{JANUARY}",
        "checksum_sha256": sha256(content).hexdigest(),
        "size_bytes": len(content),
        "year": "2025",
        "month": "01",
        "yyyymm": "202501",
        "friendly_label": "2025-01",
        "sheets": [{"sheet_name": "Hoja1", "sample_rows": 2, "sample_path": None}],
        "sheets_error": None,
    }
    assert [path.read_bytes() for path in get_file_mtimes(lake.bronze)] == [content]


def test_previews_are_written_per_sheet_outside_bronze(lake):
    sheet_names = ["x" * 30 + "a", "x" * 30 + "b"]
    put(
        lake.landing,
        {
            JANUARY: make_workbook(
                [["año", "b"], ["1,5", None], ["2", "2"]],
                [["c"], ['"']],
                names=sheet_names,
            )
        },
    )
    run.ingest(lake, lake.landing, keep_samples=True, sample_rows=1)
    preview_paths = [
        to_local_path(entry["sample_path"])
        for entry in read_ingest_record(lake, JANUARY)["sheets"]
    ]
    assert [path.read_text("utf-8") for path in preview_paths] == [
        'año,b\n"1,5",\n',
        'c\n""""\n',
    ]
    assert [path.name for path in get_file_mtimes(lake.bronze)] == [JANUARY]


def test_ingest_raises_on_missing_source(lake):
    with pytest.raises(FileNotFoundError):
        run.ingest(lake, f"{lake.landing}/{JANUARY}")


def test_conversion_skips_unchanged_workbooks(spark, lake):
    def convert():
        entries_df = conversion.convert_workbooks(
            lake, discovery.list_landing(spark, lake.landing)
        )
        return {entry.file_name: entry.error is None for entry in entries_df.collect()}

    put(
        lake.landing,
        {
            "a.xlsx": make_workbook([["h"], ["1"]]),
            "b.xlsx": make_workbook([["h"], ["2"]]),
            "c.xlsx": b"",
        },
    )
    assert convert() == {"a.xlsx": True, "b.xlsx": True, "c.xlsx": False}
    mtimes_before = get_file_mtimes(lake.root)
    assert convert() == {} and get_file_mtimes(lake.root) == mtimes_before
    put(lake.landing, {"b.xlsx": make_workbook([["h", "i"], ["a|b", 3]])})
    assert convert() == {"b.xlsx": True}
    assert (
        to_local_path(lake.converted) / "b.xlsx.csv"
    ).read_text() == 'h|i\n"a|b"|3\n'


def test_conversion_preserves_row_order_when_workbook_is_split_across_tasks(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(workbooks, "SMALLEST_PART_BYTES", 1000)
    amounts = list(map(str, range(3000)))
    put(
        lake.landing,
        {
            "a.xlsx": make_workbook(make_sheet(*amounts)),
            "b.xlsx": make_workbook(make_sheet("1")),
        },
    )
    assert (
        conversion.convert_workbooks(
            lake, discovery.list_landing(spark, lake.landing)
        ).count()
        == 2
    )
    assert (
        to_local_path(lake.converted) / "a.xlsx.csv"
    ).read_text() == make_delimited_text(*amounts)
    assert (
        to_local_path(lake.converted) / "b.xlsx.csv"
    ).read_text() == make_delimited_text("1")


def test_loads_all_sheets_with_required_columns(spark, lake):
    put(
        lake.landing,
        {
            "a.xlsx": make_workbook([["Notas"], ["x"]], make_sheet("1", "2")),
            "b.xlsx": b"",
        },
    )
    bronze.load_sheets(lake, discovery.list_landing(spark, lake.landing))
    loaded_df = (
        bronze.sheet_lines_table(lake)
        .read()
        .select("file_name", "sheet_no", "row_no", "valor_fob_usd")
    )
    assert_same_rows(loaded_df, [("a.xlsx", 2, 1, "1"), ("a.xlsx", 2, 2, "2")])
    assert_same_rows(
        bronze.unreadable_workbooks_table(lake).read().select("file_name"),
        [("b.xlsx",)],
    )


def test_first_run_writes_all_layers_and_later_runs_are_incremental(lake):
    put(
        lake.landing,
        {
            JANUARY: make_workbook(make_sheet("1", "2")),
            FEBRUARY_FILE: make_workbook([HEADER[:2]]),
            "x.csv": b"",
        },
    )
    assert run.run_lake(lake) == ["202501", "202502"]
    assert all(table.exists() for table in lake.gold_tables)
    assert lake.read_record("bronze_to_silver_202502")["rows_written"] == 0
    assert lake.read_record("quality_202501")["rows"] == 2
    rejected_df = (
        bronze.rejected_records_table(lake).read().select("file_path", "reason")
    )
    assert_same_rows(
        rejected_df, [(f"bronze/202502/{FEBRUARY_FILE}", "missing_columns")]
    )

    mtimes_before = get_file_mtimes(lake.root)
    assert run.run_lake(lake) == [] and get_file_mtimes(lake.root) == mtimes_before

    january_mtimes = get_file_mtimes(lake.silver.month_path("202501"))
    put(lake.landing, {JANUARY_TOO: make_workbook(make_sheet("4"))})
    assert run.run_lake(lake) == ["202501"]
    assert (
        january_mtimes.items()
        < get_file_mtimes(lake.silver.month_path("202501")).items()
    )
    assert_same_rows(lake.month_totals.read(), [("202501", 7.0)])


def test_checksum_run_skips_duplicate_files_and_reloads_changed_files(lake):
    content = make_workbook(make_sheet("1", "2"))
    put(lake.landing, {"0 copia.xlsx": content, JANUARY: content})
    assert run.run_lake(lake, by_checksum=True) == ["202501"]
    put(lake.landing, {JANUARY_TOO: content})
    assert run.run_lake(lake, by_checksum=True) == []
    put(lake.landing, {JANUARY: make_workbook(make_sheet("1", "5"))})
    assert run.run_lake(lake, by_checksum=True) == ["202501"]
    assert_same_rows(lake.month_totals.read(), [("202501", 6.0)])


@pytest.mark.parametrize(
    "step",
    ["land", "add_to_index", "append_bronze_files", "check_quality", "build_gold"],
)
def test_run_recovers_from_interruption_after_any_step(lake, monkeypatch, step):
    put(lake.landing, {JANUARY: make_workbook(make_sheet("1", "2"))})
    original_step = getattr(run, step)

    def interrupt_after_step(*args):
        original_step(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(run, step, interrupt_after_step)
        run.run_lake(lake)
    put(lake.landing, {JANUARY_TOO: make_workbook(make_sheet("4"))})
    run.run_lake(lake)
    assert_same_rows(lake.month_totals.read(), [("202501", 7.0)])
    assert lake.read_record("quality_202501")["rows"] == 3
    assert lake.file_index.read().count() == 2


def test_rerun_after_index_loss_does_not_duplicate_lines(lake):
    put(lake.landing, {JANUARY: make_workbook(make_sheet("1", "2"))})
    run.run_lake(lake)
    lake.file_index.rewrite(lake.file_index.read().limit(0))
    assert run.run_lake(lake) == ["202501"]
    assert_same_rows(lake.month_totals.read(), [("202501", 3.0)])


@pytest.mark.parametrize(
    "fault",
    [
        "<row><c>",
        '<row><c t="s"><v>99</v></c></row>',
        '<row><c r="ZZZ9"><v>1</v></c></row>',
    ],
    ids=["cut", "no such string", "no such column"],
)
def test_corruption_at_end_of_sheet_makes_workbook_unreadable_for_all_jobs(
    spark, lake, fault
):
    row_xml = "<row><c><v>1</v></c></row>"
    put(
        lake.landing,
        {
            JANUARY: make_raw_workbook(
                {"Sound": row_xml, "Broken": row_xml * 1800 + fault}
            )
        },
    )
    record = run.ingest(lake, lake.landing, keep_samples=True).first()
    assert (
        record.sheets == []
        and record.sheets_error
        and not get_file_mtimes(lake.previews)
    )
    for read_options in ({"max_rows": 50}, {"max_sheets": 1}, {}):
        blocks_df = workbooks.decode_sheet_blocks(
            discovery.list_landing(spark, lake.landing), **read_options
        )
        assert [block.error for block in blocks_df.collect()] == [record.sheets_error]


def get_total_and_reject_reasons(lake):
    """Return January's FOB total and the sorted reasons for all rejected files and records."""
    rejected_rows = bronze.rejected_records_table(lake).read().collect()
    return lake.month_totals.read().first().total_fob_usd, sorted(
        row.reason for row in rejected_rows
    )


def test_run_and_rebuild_preserve_lines_loaded_from_dataframes(spark, lake):
    silver.load_lines(lake, lines(spark, {"fob": "1"}, {"fob": "2"}, {"fob": "3"}))
    put(lake.landing, {JANUARY: make_workbook(make_sheet("100"))})
    run.run_lake(lake)
    assert get_total_and_reject_reasons(lake) == (106, [])
    put(lake.landing, {JANUARY: make_workbook(make_sheet("200"))})
    run.run_lake(lake, by_checksum=True)
    assert get_total_and_reject_reasons(lake) == (206, []) and lake.read_record(
        gold.SUMMARY_RECORD
    ) == {"rows_silver": 4}


def test_superseded_file_is_excluded_until_its_content_changes(spark, lake):
    put(lake.landing, {JANUARY: make_workbook(make_sheet("100"))})
    run.run_lake(lake)
    silver.load_lines(lake, lines(spark, {"fob": "1"}, {"fob": "2"}))
    run.run_stage(lake, run.SILVER)
    assert run.run_lake(lake) == ["202501"] and get_total_and_reject_reasons(lake) == (
        3,
        ["superseded"],
    )
    assert run.run_lake(lake) == []
    put(lake.landing, {JANUARY: make_workbook(make_sheet("200"))})
    run.run_lake(lake, by_checksum=True)
    assert get_total_and_reject_reasons(lake) == (203, [])


def test_retry_of_interrupted_delivery_excludes_superseded_files(
    spark, lake, monkeypatch
):
    put(f"{lake.bronze}/202501", {"a.csv": make_delimited_text("100")})
    silver.load_bronze_months(lake)
    delivery_df = lines(spark, {"fob": "1", "delivery_no": 1})
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(bronze, "supersede", Mock(side_effect=InterruptedError))
        deliveries.apply_deliveries(lake, delivery_df)
    deliveries.apply_deliveries(lake, delivery_df)
    assert silver.load_bronze_months(lake) == {"202501": 1}


JANUARY_CSV_FILE = JANUARY.replace("xlsx", "csv")
TEXT = {JANUARY_CSV_FILE: make_delimited_text("7")}
WORKBOOK = {JANUARY: make_workbook(make_sheet("8"))}
BROKEN = {JANUARY: b"<html>"}


@pytest.mark.parametrize(
    ("first", "second", "expected"),
    [
        (TEXT, WORKBOOK, (8, ["beside_workbook"])),
        (WORKBOOK, TEXT, (8, ["beside_workbook"])),
        (BROKEN | TEXT, {}, (7, ["unreadable_workbook"])),
        (TEXT, {JANUARY: make_workbook([["Notas"]])}, (7, ["missing_columns"])),
    ],
    ids=["text first", "workbook first", "broken workbook", "workbook without lines"],
)
def test_only_loaded_workbook_overrides_csv_regardless_of_arrival_order(
    lake, first, second, expected
):
    for files in (first, second):
        put(lake.landing, files)
        run.run_lake(lake)
    assert get_total_and_reject_reasons(lake) == expected


def test_run_detects_added_and_removed_files_in_processed_bronze_partition(lake):
    put(lake.landing, WORKBOOK)
    run.run_lake(lake)
    mtimes_before = get_file_mtimes(lake.silver.month_path("202501"))
    put(f"{lake.bronze}/202501", {"by hand.csv": make_delimited_text("7")})
    assert run.run_lake(lake) == ["202501"] and get_total_and_reject_reasons(lake) == (
        15,
        [],
    )
    assert (
        mtimes_before.items()
        < get_file_mtimes(lake.silver.month_path("202501")).items()
    )
    (to_local_path(lake.bronze) / "202501/by hand.csv").unlink()
    assert run.run_lake(lake) == ["202501"] and get_total_and_reject_reasons(lake) == (
        8,
        [],
    )
    assert run.run_lake(lake) == []


def test_parquet_files_with_mixed_column_types_are_loaded_atomically(lake):
    valid_bytes = parquet(
        *range(1, 4001), Peso=[0.5] * 4000, tags=[["a"]] * 4000, row_hash=["own"] * 4000
    )
    midpoint = len(valid_bytes) // 2
    corrupt_bytes = (
        valid_bytes[:midpoint] + bytes(9000) + valid_bytes[midpoint + 9000 :]
    )
    put(f"{lake.bronze}/202501", {"a.parquet": valid_bytes, "b.parquet": corrupt_bytes})
    silver.load_bronze_months(lake)
    loaded_df = lake.silver.read().select(
        "row_no", "valor_fob_usd", "peso", "tags", "row_hash_source"
    )
    assert_same_rows(
        loaded_df,
        [(row_no, str(row_no), "0.5", "['a']", "own") for row_no in range(1, 4001)],
    )
    assert_same_rows(
        bronze.rejected_records_table(lake).read().select("reason"),
        [("unreadable_parquet",)],
    )
