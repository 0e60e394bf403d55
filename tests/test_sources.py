"""Tests for file and table I/O. The corrupt files are synthetic."""

import random
import shutil

import pytest
from pyspark.sql import functions as F

from tests import brute_force as slow
from tests import odd_snapshot
from tests.builders import (
    get_file_mtimes,
    to_local_path,
    put,
    make_raw_workbook,
    make_sheet,
    make_workbook,
)
from tests.comparison import assert_same_rows
from tradelake.sources import folders, storage, workbooks
from tradelake.sources.delimited import read_text_blocks, parse_text_records
from tradelake.sources.folders import list_files, read_files, write_files
from tradelake.sources.tables import MonthlyTable, Table
from tradelake.sources.workbooks import (
    ROWS_PER_BLOCK,
    decode_sheet_blocks,
    explode_sheet_records,
)
from tradelake.sources.xlsx import Workbook

SCHEMA = "ingest_month string, key string, value int"


def test_listing_includes_empty_and_oddly_named_files_but_no_subfolders(spark, lake):
    files = {"empty": b"", "_a [1]*.csv ": b"x", ".año 12:30": b"\x00\xff"}
    put(lake.landing, files | {"below/skipped": b"x"})
    listing = list_files(spark, [lake.landing, f"{lake.root}/missing"])
    assert_same_rows(
        read_files(listing).select("file_name", "content"), list(files.items())
    )


def test_single_folder_listing_spans_multiple_partitions(spark, lake):
    put(lake.landing, dict.fromkeys(map(str, range(800)), b""))
    partition_sizes = (
        list_files(spark, [lake.landing])
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        max(row["count"] for row in partition_sizes) < 480
        and sum(row["count"] for row in partition_sizes) == 800
    )


def test_write_files_concatenates_consecutive_rows_across_arrow_batches(
    spark, lake, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    parts = spark.range(0, 5, numPartitions=1).select(
        F.lit(f"{lake.root}/a.gz"), F.col("id").cast("string")
    )
    write_files(parts.toDF("path", "content"))
    assert {
        path.name: path.read_text() for path in to_local_path(lake.root).iterdir()
    } == {"a.gz": "01234"}


def test_path_qualification_matches_spark(spark, tmp_path, monkeypatch):
    monkeypatch.chdir(tmp_path)
    assert storage.qualify_path(spark, "lake/") == f"file:{tmp_path}/lake"
    assert (
        storage.qualify_path(spark, "hdfs://namenode:8020/lake")
        == "hdfs://namenode:8020/lake"
    )


@pytest.mark.parametrize("block_bytes", [2, 7, 64, 10**6])
def test_splitting_files_into_blocks_preserves_records(spark, lake, block_bytes):
    rng = random.Random(block_bytes)
    fuzz = [
        "h|i\n"
        + "".join(rng.choices(["a", "ñ", "|", '"', '""', "\n", "\r\n", '|"'], k=120))
        for _ in range(25)
    ]
    texts = dict(enumerate([*odd_snapshot.bronze_files().values(), *fuzz]))
    put(lake.landing, {str(file_no): text for file_no, text in texts.items()})

    blocks = read_text_blocks(list_files(spark, [lake.landing]), block_bytes)
    cells = F.when(F.col("fault").isin("no_header", "unclosed_quote"), None).otherwise(
        F.col("cells")
    )
    expected = [
        (str(file_no), row_no, record)
        for file_no, text in texts.items()
        for row_no, record in enumerate(slow.records(text) or [None])
    ]
    assert_same_rows(
        parse_text_records(blocks).select("file_name", "row_no", cells), expected
    )


def test_large_file_is_parsed_by_multiple_tasks(spark, lake):
    long_name = "n" * 200_000
    put(
        lake.landing,
        {
            "large.csv": f"{long_name}|text\n"
            + "".join(f'{n}|"two\nlines"\n' for n in range(1, 50_001))
        },
    )
    records = parse_text_records(
        read_text_blocks(list_files(spark, [lake.landing]), 50_000)
    ).filter("row_no > 0")
    mismatch_count = F.count_if(F.col("cells")[0] != F.col("row_no"))
    is_parallel = F.count_distinct("task") > 1
    summary = records.withColumn("task", F.spark_partition_id()).agg(
        F.count("*"), mismatch_count, is_parallel
    )
    assert tuple(summary.first()) == (50_000, 0, True)


@pytest.mark.parametrize("block_bytes", [50, 10**6])
def test_invalid_utf8_byte_rejects_entire_file(spark, lake, block_bytes):
    put(
        lake.landing,
        {"latin.csv": ("a|b\n" * 100 + "ñ|b\n" + "a|b\n" * 100).encode("latin-1")},
    )
    records = parse_text_records(
        read_text_blocks(list_files(spark, [lake.landing]), block_bytes)
    )
    assert_same_rows(
        records.select("row_no", "fault", "detail"),
        [(0, "not_utf8", "byte 400 is not UTF-8")],
    )


def test_unclosed_quote_does_not_create_oversized_block(spark, lake):
    put(lake.landing, {"open.csv": 'a|b\n1|2\n3|"open\n' + "4|5\n" * 10_000})
    blocks = read_text_blocks(list_files(spark, [lake.landing]), 1000)
    assert blocks.agg(F.max(F.length("text"))).first()[0] < 1100
    assert_same_rows(
        parse_text_records(blocks).select("row_no", "fault"),
        [(0, None), (1, None), (2, "unclosed_quote")],
    )


def test_workbook_over_buffer_limit_is_streamed_with_same_rows(spark, monkeypatch):
    monkeypatch.setattr(folders, "HELD_BYTES", 100)
    rows = "<row><c><v>1</v></c></row>" * (2 * ROWS_PER_BLOCK + 1)
    contents = [
        ("sound", make_raw_workbook({"Datos": rows})),
        ("broken", make_raw_workbook({"Datos": f"{rows}<row>"})),
    ]
    records = explode_sheet_records(
        decode_sheet_blocks(
            spark.createDataFrame(contents, "name string, content binary")
        )
    )
    assert_same_rows(
        records.groupBy("name").count(),
        [("sound", 2 * ROWS_PER_BLOCK + 1), ("broken", 1)],
    )


def test_all_cell_types_are_read_as_stored():
    shared_strings = (
        "<si><r><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh></si><si><t/></si>"
    )
    rows = (
        '<row><c t="s"><v>1</v></c></row>'
        '<row><c t="s"><v>0</v></c><c><v>1.50</v></c><c r="AA2" t="str"><f>A1</f><v>007</v></c></row>'
        '<row><c r="B3"/><c t="inlineStr"><is><t>NA</t></is></c></row>'
    )
    workbook = Workbook(make_raw_workbook({"Datos": rows}, shared_strings))
    nulls = [None] * 24
    assert list(workbook.rows(workbook.sheets[0][1])) == [
        ["rich", "1.50", *nulls, "007"],
        [None, None, "NA", *nulls],
    ]


@pytest.mark.parametrize("count", [ROWS_PER_BLOCK - 1, 2 * ROWS_PER_BLOCK + 5])
def test_sheet_row_numbers_are_consecutive_across_blocks(spark, count):
    content = make_workbook(make_sheet(*map(str, range(1, count + 1))))
    files = spark.createDataFrame([("a", content)], "name string, content binary")
    records = explode_sheet_records(decode_sheet_blocks(files)).filter("row_no > 0")
    assert_same_rows(
        records.select("row_no", F.col("cells")[1]),
        [(n, str(n)) for n in range(1, count + 1)],
    )


def make_rows_xml(numbers):
    return "".join(
        f"<row><c><v>{number}</v></c><c><v>{'9' * 200}</v></c></row>"
        for number in numbers
    )


@pytest.mark.parametrize(
    ("sheets", "is_split"),
    [
        (
            {
                "Datos": make_rows_xml(range(3000)),
                "Vacía": "",
                "Notas": make_rows_xml([7]),
            },
            True,
        ),
        (
            {
                "Late header": "<row><c/></row>" * 9000
                + "<row><c><v>h</v></c></row>"
                + make_rows_xml(range(900))
            },
            True,
        ),
        (
            {
                "Commented": f"{make_rows_xml(range(9))}<!--{make_rows_xml(range(3000))}-->{make_rows_xml([9])}"
            },
            False,
        ),
        (
            {
                "Broken": make_rows_xml(range(3000))
                + '<row><c t="s"><v>99</v></c></row>'
            },
            False,
        ),
    ],
    ids=["several sheets", "late header", "rows in a comment", "broken at the end"],
)
def test_splitting_workbook_across_tasks_preserves_rows(
    spark, lake, monkeypatch, sheets, is_split
):
    monkeypatch.setattr(workbooks, "SMALLEST_PART_BYTES", 700)
    put(
        lake.landing,
        {
            "large.xlsx": make_raw_workbook(sheets),
            "small.xlsx": make_workbook(make_sheet("1")),
        },
    )
    listing = list_files(spark, [lake.landing])
    blocks = workbooks.read_sheets(listing)
    actual = explode_sheet_records(blocks)
    expected = explode_sheet_records(decode_sheet_blocks(listing))
    assert_same_rows(actual.select(*expected.columns), expected)
    block_partitions = blocks.select("file_name", F.spark_partition_id()).collect()
    partition_ids = {
        partition_id
        for file_name, partition_id in block_partitions
        if file_name == "large.xlsx"
    }
    assert (len(partition_ids) > 1) == is_split


def test_corruption_after_first_block_rejects_entire_workbook(spark):
    rows = (
        "<row><c><v>1</v></c></row>" * (ROWS_PER_BLOCK + 1)
        + '<row><c t="s"><v>99</v></c></row>'
    )
    files = spark.createDataFrame(
        [("a", make_raw_workbook({"Datos": rows}))], "name string, content binary"
    )
    assert_same_rows(
        explode_sheet_records(decode_sheet_blocks(files)).select("row_no", "fault"),
        [(0, "unreadable_workbook")],
    )


def test_corrupt_workbooks_do_not_fail_job(spark):
    rng = random.Random(0)
    original = make_workbook(make_sheet("1", "2"))
    offsets = [offset for offset in range(len(original)) for _ in range(3)]
    corrupted = [
        original[:offset] + bytes([rng.randrange(256)]) + original[offset + 1 :]
        for offset in offsets
    ]
    files = spark.createDataFrame(
        list(enumerate(corrupted)), "number int, content binary"
    )
    assert decode_sheet_blocks(files).select("number").distinct().count() == len(
        corrupted
    )


@pytest.fixture
def table(spark, lake):
    monthly_table = lake.monthly_table("table", SCHEMA)
    monthly_table.replace(
        spark.createDataFrame(
            [("000101", "a", 1), ("202502", None, 2), ("202502", "b", 3)], SCHEMA
        )
    )
    return monthly_table


def test_missing_table_reads_as_empty(lake):
    for missing_table in (lake.table("a", SCHEMA), lake.monthly_table("b", SCHEMA)):
        assert (
            missing_table.read().columns == ["ingest_month", "key", "value"]
            and missing_table.read().isEmpty()
        )


def test_replace_months_with_empty_input_clears_only_target_partitions(spark, table):
    mtimes_before = get_file_mtimes(table.month_path("000101"))
    table.replace_months(spark.createDataFrame([], SCHEMA), ["202502", "202503"])
    assert_same_rows(table.read(), [("000101", "a", 1)])
    assert table.latest_months(2) == ["000101"]
    assert get_file_mtimes(table.month_path("000101")) == mtimes_before


def test_upsert_matches_null_keys_and_leaves_no_staged_rows(spark, lake, table):
    table.upsert(
        spark.createDataFrame([("202502", None, 20), ("202503", "b", 4)], SCHEMA),
        ["key"],
    )
    assert_same_rows(
        table.read(),
        [
            ("000101", "a", 1),
            ("202502", None, 20),
            ("202502", "b", 3),
            ("202503", "b", 4),
        ],
    )
    assert not list(to_local_path(lake.root).glob("_staging/**/*.parquet"))


@pytest.mark.parametrize("kind", [Table, MonthlyTable])
def test_rewrite_interrupted_after_deleting_old_files_loses_no_data(
    spark, lake, monkeypatch, kind
):
    table = kind(spark, f"{lake.root}/table", SCHEMA)
    table.replace(spark.createDataFrame([("202501", "a", 1)], SCHEMA))

    def delete_table_and_fail(*_):
        shutil.rmtree(to_local_path(table.path))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(kind, "_publish", delete_table_and_fail)
        table.rewrite(table.read().withColumn("value", F.col("value") + 1))
    assert_same_rows(table.read(), [("202501", "a", 2)])

    table.append(spark.createDataFrame([("202501", "b", 3)], SCHEMA))
    assert_same_rows(
        spark.read.parquet(table.path).select("key", "value"), [("a", 2), ("b", 3)]
    )


def test_append_ignores_uncommitted_files_from_killed_append(spark, table):
    uncommitted_dir = (
        to_local_path(table.path)
        / "_temporary/0/task_202501010000000_0001_m_000000/ingest_month=202509"
    )
    shutil.copytree(to_local_path(table.month_path("202502")), uncommitted_dir)
    table.append(spark.createDataFrame([("202502", "c", 4)], SCHEMA))
    assert table.read().count() == 4
