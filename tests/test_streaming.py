"""Tests for streaming jobs across interruptions, restarts and replayed micro-batches."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    START,
    get_file_mtimes,
    line_table,
    to_local_path,
    put,
    make_sheet,
    make_workbook,
)
from tests.comparison import assert_same_rows
from tradelake.jobs.bronze import rejected_records_table
from tradelake.jobs.ingest import rejected_file_names_table
from tradelake.jobs.silver import load_lines
from tradelake.schema import BRONZE_LINES_SCHEMA, DELIVERED_LINES_SCHEMA
from tradelake.streaming import files, lines, runner

FEBRUARY = {"month": "202502"}


class MicroBatchSource:
    """A streaming source folder in which each written file becomes one micro-batch."""

    def __init__(self, lake, folder, monkeypatch):
        self.lake = lake
        self.folder = folder
        self.monkeypatch = monkeypatch
        self.drops = 0
        folder.mkdir()

    def drop_table(self, table):
        self.drops += 1
        pq.write_table(table, self.folder / f"{self.drops}.parquet")

    def drop(self, *rows):
        self.drop_table(line_table(rows, first_id=100 * self.drops))

    def run(self, job, schema=BRONZE_LINES_SCHEMA):
        job(
            self.lake,
            runner.watch_folder(
                self.lake.spark, str(self.folder), schema, files_per_batch=1
            ),
        )

    def run_twice(self, job, schema=BRONZE_LINES_SCHEMA):
        """Fail after a batch is processed but before Spark commits it, then restart to replay it."""

        def failing_run_stream(lake, name, stream, process_batch, *options):
            def process_and_fail(batch):
                process_batch(batch)
                raise InterruptedError("stopped by the test")

            runner.run_stream(lake, name, stream, process_and_fail, *options)

        with self.monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patch.setattr(f"{job.__module__}.run_stream", failing_run_stream)
            self.run(job, schema)
        self.run(job, schema)


@pytest.fixture
def inbox(lake, tmp_path, monkeypatch):
    return MicroBatchSource(lake, tmp_path / "inbox", monkeypatch)


def test_lines_are_written_to_silver_exactly_once(lake, inbox):
    inbox.drop({}, {}, FEBRUARY)
    inbox.run(lines.keep_silver)
    inbox.drop({"fob": "N/D"}, {"month": "201001"})
    inbox.run_twice(lines.keep_silver)
    expected = [
        (0, "202501"),
        (1, "202501"),
        (2, "202502"),
        (100, "202501"),
        (101, "201001"),
    ]
    assert_same_rows(lake.silver.read().select("line_id", "ingest_month"), expected)

    mtimes_before = get_file_mtimes(lake.silver.path)
    inbox.run(lines.keep_silver)
    assert get_file_mtimes(lake.silver.path) == mtimes_before


def test_deduplicates_within_month_across_restarts(lake, inbox):
    inbox.drop({}, {})
    inbox.run(lines.keep_silver_unique)
    inbox.drop({}, FEBRUARY, {"name": None})
    inbox.run_twice(lines.keep_silver_unique)
    assert_same_rows(lake.silver.read().select("line_id"), [(0,), (101,), (102,)])


def test_keeps_latest_delivery_regardless_of_batching(lake, inbox):
    inbox.drop(
        {"fob": "1", "delivery_no": 1}, FEBRUARY | {"fob": "5", "delivery_no": 1}
    )
    inbox.run(lines.keep_newest_deliveries, DELIVERED_LINES_SCHEMA)
    february_mtimes = get_file_mtimes(lake.silver.month_path("202502"))
    inbox.drop({"fob": "30", "delivery_no": 3})
    inbox.run(lines.keep_newest_deliveries, DELIVERED_LINES_SCHEMA)
    inbox.drop({"fob": "2", "delivery_no": 2}, {"fob": "31", "delivery_no": 3})
    inbox.run_twice(lines.keep_newest_deliveries, DELIVERED_LINES_SCHEMA)
    assert_same_rows(lake.month_totals.read(), [("202501", 61.0), ("202502", 5.0)])
    assert get_file_mtimes(lake.silver.month_path("202502")) == february_mtimes


def test_checksum_index_persists_across_restarts(lake, inbox):
    for contents in ({"a.csv": b"", "b.txt": b"1"}, {"c.csv": b"", "a.csv": b"1"}):
        incoming_files = {
            "file_name": [*contents],
            "modified_at": [START] * 2,
            "content": [*contents.values()],
        }
        inbox.drop_table(pa.table(incoming_files))
        inbox.run_twice(
            files.keep_checksum_index,
            "file_name string, modified_at timestamp, content binary",
        )
    assert_same_rows(
        lake.file_index.read().select("source_name", "size_bytes"),
        [("a.csv", 0), ("a.csv", 1)],
    )


def test_watch_landing_ingests_old_and_empty_files_and_is_idempotent(lake):
    first, old, empty = (
        f"{file_no}_Exportaciones_2025_Enero.xlsx" for file_no in (1, 2, 3)
    )
    put(lake.landing, {first: make_workbook(make_sheet("1")), "año 100%.csv": b"x"})
    files.watch_landing(lake)
    put(lake.landing, {old: make_workbook(make_sheet("2")), empty: b""})
    os.utime(to_local_path(lake.landing) / old, (10**9, 10**9))
    files.watch_landing(lake)
    assert_same_rows(lake.month_totals.read(), [("202501", 3.0)])
    assert_same_rows(
        rejected_file_names_table(lake).read(), [("año 100%.csv", "bad_pattern")]
    )
    assert_same_rows(
        rejected_records_table(lake).read().select("file_path"),
        [(f"bronze/202501/{empty}",)],
    )

    def get_non_checkpoint_mtimes():
        return (
            get_file_mtimes(lake.root).items()
            - get_file_mtimes(lake.stream_checkpoints).items()
        )

    mtimes_before = get_non_checkpoint_mtimes()
    files.watch_landing(lake)
    assert get_non_checkpoint_mtimes() == mtimes_before


def test_glob_characters_in_file_name_do_not_duplicate_batch(lake):
    content = make_workbook(make_sheet("1"))
    put(
        lake.landing,
        {
            "1_Exportaciones_2025_Enero.xlsx": content,
            "1_Exportaciones_2025_Enero [1].xlsx": content,
        },
    )
    files.watch_landing(lake)
    assert_same_rows(lake.month_totals.read(), [("202501", 1.0)])
    assert (
        lake.file_index.read().count()
        == rejected_file_names_table(lake).read().count()
        == 1
    )


@pytest.mark.parametrize(
    "job", [lines.keep_silver, lines.keep_silver_unique, lines.keep_newest_deliveries]
)
def test_glob_characters_in_file_name_do_not_duplicate_silver_lines(
    lake, tmp_path, job
):
    (tmp_path / "inbox").mkdir()
    for file_no, name in enumerate(["a", "b", "f [1]"]):
        rows = line_table([{"fob": str(file_no), "delivery_no": 1}], first_id=file_no)
        pq.write_table(rows, tmp_path / f"inbox/{name}.parquet")
    job(
        lake,
        runner.watch_folder(lake.spark, f"{tmp_path}/inbox", DELIVERED_LINES_SCHEMA),
    )
    assert_same_rows(lake.silver.read().select("line_id"), [(0,), (1,), (2,)])


def test_watch_landing_ignores_subfolders_and_reports_hidden_files(lake):
    content = make_workbook(make_sheet("1"))
    names = [
        "old/1_Exportaciones_2025_Enero.xlsx",
        "1_Exportaciones_2025_Mayo.xlsx",
        "_draft.xlsx",
    ]
    put(f"{lake.root}/drop año", dict.fromkeys(names, content))
    files.watch_landing(lake, f"{lake.root}//./drop año")
    assert lake.bronze_months() == ["202505"]
    assert_same_rows(
        rejected_file_names_table(lake).read(), [("_draft.xlsx", "bad_pattern")]
    )


def test_single_row_batch_does_not_shuffle_existing_row_hashes(
    spark, lake, inbox, work
):
    load_lines(
        lake,
        spark.createDataFrame(
            line_table([{"fob": str(fob)} for fob in range(3000)], first_id=1000)
        ),
    )
    inbox.drop({"fob": "7"})
    with work() as metrics:
        inbox.run(lines.keep_silver_unique)
    assert metrics["shuffled"] < 100 and lake.silver.read().count() == 3000
