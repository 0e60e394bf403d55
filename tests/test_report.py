"""Tests for the client report when gold tables are externally written or partly missing."""

import pytest

from tests.builders import lines
from tests.comparison import assert_same_rows
from tradelake.analytics.trends import compute_month_coverage
from tradelake.jobs.gold import build_gold
from tradelake.jobs.silver import load_lines, to_silver


def section(summary, name):
    return summary.filter(summary.section == name).select(
        "rank_no", "item", "total_fob"
    )


def test_missing_table_has_no_month_coverage(spark):
    df = spark.createDataFrame([(202501.0,), (None,)], "month double")
    assert_same_rows(
        compute_month_coverage(spark, {"here": df, "absent": None}),
        [("202501", 2025, 1, 1, 0, True)],
    )
