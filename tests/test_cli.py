"""End-to-end CLI tests, from workbook ingestion to reporting."""

import json

import pyarrow.parquet as pq
import pytest

from tests.builders import line_table, put, make_sheet, make_workbook
from tests.comparison import assert_same_rows
from tradelake.cli import main

JANUARY_FILE = "1_Exportaciones_2025_Enero.xlsx"


@pytest.fixture
def tradelake(spark, tmp_path, monkeypatch, capsys):
    """Provide a function that runs a CLI command from the test lake's parent directory and returns its stdout."""
    monkeypatch.chdir(tmp_path)

    def run_cli(*args):
        main(list(map(str, args)))
        return capsys.readouterr().out

    return run_cli


def test_pipeline_stages_run_individually(tradelake, spark, lake, tmp_path):
    put(lake.landing, {JANUARY_FILE: make_workbook(make_sheet("1,000", "-1"))})
    assert JANUARY_FILE in tradelake("discover")
    assert "|new" in tradelake("checksums")
    assert "sample_Hoja1.csv" in tradelake(
        "ingest", f"lake/incoming/{JANUARY_FILE}", "--keep-samples", "--sample-rows", 1
    )
    assert json.loads(tradelake("silver", 202501)) == {"202501": 2}
    assert json.loads(tradelake("quality", 202501))["202501"]["negative_valorfob"] == 1
    assert json.loads(tradelake("gold")) == {"rows_silver": 2}
    assert "|ok" in tradelake("reconcile")
    assert json.loads(tradelake("resume")) == {}
    assert "sin_nombre" in tradelake("report")
    assert "|inserted" in tradelake("names")
    assert "|999.0" in tradelake("analyze", "top_company_shares")
    tradelake("sql", "SELECT * FROM total_fob_mes", "--output", tmp_path / "answer")
    assert_same_rows(spark.read.parquet(str(tmp_path / "answer")), [("202501", 999.0)])


def test_load_stream_compact_dedupe_and_gate_commands(tradelake, tmp_path):
    (tmp_path / "rows").mkdir()
    pq.write_table(line_table([{}, {}]), tmp_path / "rows/1.parquet")
    assert json.loads(tradelake("load", tmp_path / "rows")) == {"202501": 2}
    pq.write_table(line_table([{"fob": "x"}], first_id=3), tmp_path / "rows/2.parquet")
    tradelake("stream", "silver", tmp_path / "rows")
    assert json.loads(tradelake("compact")) == ["202501"]
    assert json.loads(tradelake("dedupe")) == {"rows_written": 2}
    assert "|true" in tradelake("gate", "--max-bad-share", 0.5)


def test_run_watch_convert_and_sheets_commands(tradelake, lake):
    put(lake.landing, {JANUARY_FILE: make_workbook(make_sheet("1"), make_sheet("2"))})
    assert json.loads(tradelake("run", "--by-checksum")) == ["202501"]
    put(lake.landing, {f"1{JANUARY_FILE}": make_workbook(make_sheet("4"))})
    tradelake("watch")
    assert_same_rows(lake.month_totals.read(), [("202501", 5.0)])
    assert f"{JANUARY_FILE}.csv" in tradelake("convert", "lake/incoming")
    assert "Hoja2" in tradelake("sheets", f"lake/incoming/{JANUARY_FILE}")


def test_merge_applies_delivery_and_redeliver_overwrites_month(
    tradelake, lake, tmp_path
):
    pq.write_table(line_table([{"delivery_no": 1}] * 2), tmp_path / "first.parquet")
    pq.write_table(
        line_table([{"delivery_no": 2, "fob": "7"}]), tmp_path / "second.parquet"
    )
    assert "|10.0" in tradelake("merge", tmp_path / "first.parquet")
    assert json.loads(tradelake("redeliver", tmp_path / "second.parquet")) == ["202501"]
    assert_same_rows(lake.month_totals.read(), [("202501", 7.0)])


@pytest.mark.parametrize(("month", "status"), [("2025-01", 2), ("202501", 1)])
def test_malformed_or_missing_month_exits_with_error(tradelake, capsys, month, status):
    with pytest.raises(SystemExit) as exc_info:
        tradelake("silver", month)
    assert exc_info.value.code == status and month in capsys.readouterr().err


def test_extra_column_is_preserved_through_load_repair_dedupe_and_sql(
    tradelake, spark, lake, tmp_path
):
    arrow_table = line_table([{"fob": "1,5"}] * 2).append_column(
        "Cód. Aduana", [["A7", "B8"]]
    )
    pq.write_table(arrow_table, tmp_path / "a.parquet")
    tradelake("load", tmp_path / "a.parquet")
    assert "|1.5" in tradelake("repair")
    tradelake("dedupe")
    assert_same_rows(
        spark.read.parquet(f"{lake.root}/silver_unique").select("`cód. aduana`"),
        [("A7",)],
    )
    assert "|B8" in tradelake("sql", "SELECT max(`cód. aduana`) FROM silver")
    assert "|cód. aduana" in tradelake("columns")
    assert "true" not in tradelake("freshness")
