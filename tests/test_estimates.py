"""Tests that sketches stay within their error bounds and models outperform naive baselines on held-out data."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tests.builders import lines
from tests.comparison import as_tuples, assert_same_rows
from tradelake.analytics.master_data import build_master_records, resolve_companies
from tradelake.jobs.silver import to_silver
from tradelake.models.anomalies import compute_anomaly_scores
from tradelake.models.forecast import backtest_chapters
from tradelake.models.prices import backtest_expected_values
from tradelake.models.segments import segment_exporters


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


def assert_counts_are_close(estimated, expected, key_length):
    estimates_by_key = {
        row[:key_length]: row[key_length:] for row in as_tuples(estimated)
    }
    assert len(estimates_by_key) == len(expected)
    for row in expected:
        assert estimates_by_key[row[:key_length]] == pytest.approx(
            row[key_length:], rel=0.05, abs=3
        )


def test_forecast_fits_trend_and_seasonality_per_chapter(spark):
    series_fns = {
        "01": lambda t: 100 + 2 * t + 30 * math.sin(t * math.pi / 6),
        "02": lambda t: 90 - t,
        "03": lambda t: -5,
    }
    rows = [
        {
            "month": f"{2022 + t // 12}{t % 12 + 1:02}",
            "code": code,
            "fob": str(series_fn(t)),
        }
        for code, series_fn in series_fns.items()
        for t in range(36)
        if t != 20
    ]
    for row in backtest_chapters(to_silver(lines(spark, *rows))).collect():
        assert row.forecast_fob == pytest.approx(max(row.actual_fob, 0), rel=0.01)


def test_expected_values_fall_back_from_product_to_chapter_to_global_price(spark):
    prices = [
        ("0101000000", "2"),
        ("0102000000", "4"),
        ("0103000000", "6"),
        ("0201000000", "50"),
        (None, "60"),
    ]
    training_rows = [
        {"month": "202401", "code": code, "fob": price} for code, price in prices
    ]
    codes = ["101000000.0", "0109000000", "9900000000", None]
    silver_df = to_silver(
        lines(
            spark,
            *({"code": code, "quantity": "10", "fob": None} for code in codes),
            *training_rows,
        )
    )
    predictions = [
        row.expected_fob
        for row in backtest_expected_values(silver_df, held_out=1)
        .sort("line_id")
        .collect()
    ]
    assert predictions == pytest.approx([20, 40, 60, 60], rel=0.001)


@pytest.mark.parametrize(
    "values", [["1"], ["1", "2", "3"], ["1", "1.01", "1.02", "1.03", "9e9"]]
)
def test_distinct_points_get_separate_segments_given_enough_clusters(spark, values):
    silver_df = to_silver(
        lines(
            spark,
            *({"nit": str(nit), "fob": fob} for nit, fob in enumerate(values * 2)),
        )
    )
    segments_df = segment_exporters(silver_df).select("positive_fob", "segment")
    assert_same_rows(
        segments_df, [(float(fob), segment) for segment, fob in enumerate(values)] * 2
    )


def test_injected_anomalies_score_highest_with_correct_reason(spark):
    rng = random.Random(0)

    def make_line(nit, price=1.0, volume=1.0, **overrides):
        quantity = 100 * volume * rng.lognormvariate(0, 0.3)
        defaults = {
            "nit": str(nit),
            "code": f"0{nit}01000000",
            "country": f"PAIS {nit}",
            "quantity": f"{quantity:.2f}",
        }
        return (
            defaults
            | {"fob": f"{quantity * price * rng.lognormvariate(0, 0.15):.2f}"}
            | overrides
        )

    anomalies = [
        make_line(1, price=100),
        make_line(2, volume=300),
        make_line(3, country="PAIS 4"),
        make_line(4, code="0101000000"),
    ]
    inliers = [
        make_line(1, country=" pais 1") | {"nit": "1.0"},
        make_line(2, code="201000000"),
        make_line(3, fob=None, quantity="x"),
    ]
    silver_df = to_silver(
        lines(
            spark,
            *anomalies,
            *inliers,
            *(make_line(nit) for nit in range(1, 5) for _ in range(300)),
        )
    )
    scores = compute_anomaly_scores(silver_df).sort(F.desc("anomaly_score")).collect()
    reasons = {row.line_id: row.main_reason for row in scores[:4]}
    assert reasons == {1: "price", 2: "volume", 3: "destination", 4: "product"}


def test_companies_are_resolved_by_id_first_and_then_by_name(spark):
    cases = [
        (("202501", "900", "Café Andino S.A."), ("900", "tax_id")),
        (("202501", " 9.0E2", "CAFÉ ANDINO S.A."), ("900", "tax_id")),
        (("202501", "900-4", None), ("900", "tax_id")),
        (("202502", "1,901", "CAFE ANDINO SA"), ("1901", "tax_id")),
        (("202502", None, "cafe andino s a"), ("1901", "name_and_month")),
        (("202503", "CAFÉ ANDINO S.A.", None), ("900", "name")),
        (("202503", "", "CAFE ANDINX SA"), ("900", "similar_name")),
        (("202503", None, "FLORES DEL SUR"), ("name:FLORESDELSUR", "name_only")),
        (("202503", "EXT-7", "FLORES DEL SURR"), ("name:FLORESDELSUR", "name_only")),
        (("202503", " ", ""), ("unidentified", "nothing")),
    ]
    silver_df = to_silver(
        lines(spark, *(dict(zip(("month", "nit", "name"), raw)) for raw, _ in cases))
    )
    crosswalk_df = resolve_companies(silver_df)
    assert_same_rows(
        [row[:5] for row in crosswalk_df.collect()],
        [(*raw, *resolved) for raw, resolved in cases],
    )
    master_record = (
        build_master_records(crosswalk_df).filter("master_id = '900'").first()
    )
    assert master_record.master_name == "CAFÉ ANDINO S.A."
    assert (
        master_record.line_count,
        master_record.recovered_lines,
        master_record.total_fob,
    ) == (5, 2, 50)


def test_renamed_company_has_one_master_record_with_both_names(spark):
    rows = (
        [{"month": "202401", "name": "Vieja"}] * 3
        + [{"name": "Nueva"}] * 2
        + [{"name": "Nuevx"}, {"name": None}]
    )
    master_df = build_master_records(resolve_companies(to_silver(lines(spark, *rows))))
    assert_same_rows(
        master_df.select("master_name", "latest_name", "line_count"),
        [("VIEJA", "NUEVA", 7)],
    )


def test_masked_ids_are_recovered_from_names(spark, data_root):
    lines_df = spark.read.parquet(f"{data_root}/sf0.01/export_lines.parquet")
    should_mask = F.col("nit_exportador").rlike(r"^[1-9]\d+$") & (
        F.pmod(F.hash("line_id"), F.lit(10)) == 0
    )
    masked_id = F.when(
        should_mask, F.concat(F.lit("was "), "nit_exportador")
    ).otherwise(F.col("nit_exportador"))
    crosswalk_df = resolve_companies(
        to_silver(lines_df.withColumn("nit_exportador", masked_id))
    )
    masked_df = crosswalk_df.filter("nit_exportador LIKE 'was %'")
    recovered_count = F.sum(
        F.when(
            F.col("nit_exportador") == F.concat(F.lit("was "), "master_id"),
            F.col("line_count"),
        )
    )
    assert masked_df.agg(recovered_count / F.sum("line_count")).first()[0] > 0.95
