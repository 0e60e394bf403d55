"""Tests for column expressions using literal inputs. All malformed values are synthetic."""

import random
import re
from datetime import date
from decimal import Decimal
from hashlib import sha256
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute_force as slow
from tradelake.functions import (
    amounts,
    arithmetic,
    delimited,
    fingerprints,
    headers,
    identifiers,
    paths,
    periods,
)

few_examples_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def apply(spark):
    def evaluate(column_fn, values, value_type=pa.string()):
        df = spark.createDataFrame(
            pa.table({"value": pa.array(list(values), value_type)})
        )
        return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]

    return evaluate


@pytest.fixture(scope="module")
def check(apply):
    def assert_outputs(column_fn, expected):
        assert dict(zip(expected, apply(column_fn, expected))) == expected

    return assert_outputs


def generate_all_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_amount_strips_commas_and_accepts_only_finite_decimals(
    check, configure, ansi
):
    configure("spark.sql.ansi.enabled", ansi)
    valid = {
        "1,234.5": 1234.5,
        "1.234,56": 1.23456,
        "-3": -3.0,
        " +2.\t\n": 2.0,
        ".5e1": 5.0,
        "1e308": 1e308,
    }
    invalid = [
        None,
        "",
        " ",
        "abc",
        "NaN",
        "Infinity",
        "12d",
        "0x1p3",
        "1e999",
        "\xa05",
        "1 2",
        "٣",
        "5\x00",
        ".",
    ]
    check(amounts.parse_amount, valid | dict.fromkeys(invalid))


def test_parse_amount_and_format_id_match_python_reference(apply):
    texts = generate_all_strings("01.-e ,", 5)
    assert apply(amounts.parse_amount, texts) == list(map(slow.amount, texts))
    assert apply(identifiers.format_id, texts) == list(map(slow.formatted_id, texts))


@few_examples_settings
@given(st.lists(st.decimals(-(10**9), 10**9, places=2), min_size=30, max_size=60))
def test_exact_sum_of_formatted_amounts_matches_decimal_sum(spark, values):
    df = spark.createDataFrame(
        pa.table({"text": [f"{value:,}" for value in values]})
    ).repartition(3)
    assert df.agg(arithmetic.exact_sum(amounts.parse_amount(F.col("text")))).first()[
        0
    ] == float(sum(values))


@pytest.mark.parametrize(
    ("values", "total"),
    [
        ([0.1, 0.2], 0.3),
        ([0.1, 0.2, -0.3], 0.0),
        ([1e30, 5.0, -1e30], 5.0),
        ([1e-30, None], 1e-30),
        ([None], None),
    ],
)
def test_exact_sum_preserves_precision_across_magnitudes(apply, values, total):
    assert apply(arithmetic.exact_sum, values, pa.float64()) == [total]


def test_token_sum_adds_all_numeric_tokens(check):
    expected = {
        "1,234,567.89": pytest.approx(2.691),
        "1.5E7": 8.5,
        "10 20": 30.0,
        "10-4": 6.0,
        "abc": 0.0,
        None: 0.0,
    }
    check(amounts.token_sum, expected)


def test_numeric_tokenization_matches_python_regex(apply):
    texts = generate_all_strings("12.,- e", 5)
    token_lists = [
        re.findall(amounts.NUMBER_TOKEN_PATTERN, text.replace(",", "."))
        for text in texts
    ]
    assert apply(amounts.has_several_numbers, texts) == [
        len(tokens) > 1 for tokens in token_lists
    ]
    assert apply(amounts.token_sum, texts) == pytest.approx(
        [sum(map(float, tokens)) for tokens in token_lists]
    )


def test_parse_amount_lenient_handles_numeric_and_array_types(spark):
    df = spark.createDataFrame(
        [
            (1.5e7, Decimal("2.50"), [1, 2], ["1", "2.5"]),
            (float("nan"), None, None, ["1", "x"]),
        ],
        "number double, money decimal(9,2), numbers array<int>, texts array<string>",
    )
    parsed_df = df.select(
        *(
            amounts.parse_amount_lenient(df[field.name], field.dataType)
            for field in df.schema
        )
    )
    assert [tuple(row) for row in parsed_df.collect()] == [
        (1.5e7, 2.5, 3.0, 3.5),
        (0.0, 0.0, 0.0, 0.0),
    ]


def test_detects_decimal_commas(check):
    decimal_commas = {
        "1.234,56": True,
        "507,53": True,
        "1.5,000": True,
        "1,2345": True,
        "1,": True,
    }
    check(
        amounts.has_decimal_comma,
        decimal_commas | {"1,234,567.8": False, "1,234": False, "12": False},
    )


def test_parse_date_accepts_only_compact_and_iso_formats(check):
    invalid = [None, "", "20250230", "2025-1-2", "2025-0102", "01/02/2025", "00000101"]
    invalid += ["2025-01-02 00:00:00", " 20250102"]
    check(
        periods.parse_date,
        {"20250102": date(2025, 1, 2), "2024-02-29": date(2024, 2, 29)}
        | dict.fromkeys(invalid),
    )


def test_month_keys_are_normalized(check, apply):
    invalid = [
        None,
        "",
        "nan",
        "202513",
        "202500",
        "20250",
        "202501.",
        "202501.5",
        "202501\n",
        "incoming/202501",
    ]
    check(
        periods.month_key,
        dict.fromkeys(["202501", "202501.0", " 202501.00 "], "202501")
        | dict.fromkeys(invalid),
    )
    assert apply(periods.month_key, [202501.0], pa.float64()) == ["202501"]


def test_parse_file_period_returns_month_or_rejection_reason(check):
    expected = {
        "01_Exportaciones_2025_Enero.xlsx": "2025-01",
        "9_exportaciones_2024_SETIEMBRE.XLSX": "2024-09",
        "1_Exportaciones_2025_AÑO.xlsx": "unknown_month",
        "1_Exportaciones_2025_Enero.csv": "bad_pattern",
        "1_Exportaciones_2025_Enero.xlsx\n": "bad_pattern",
    }
    check(
        lambda name: F.coalesce(
            *map(periods.parse_file_period(name).get, ("friendly_label", "verdict"))
        ),
        expected,
    )


def test_format_id_normalizes_without_precision_loss(check):
    long_id = "1234567890" * 5 + "1"
    normalized = dict.fromkeys(
        ["5100.0", "5.1E3", " 5100", "005100", "+510000e-2"], "5100"
    )
    unchanged = {text: text for text in ["", " ", "5,100", "A-1", "Infinity"]}
    edge_cases = {
        None: "sin_nit",
        "12.50": "12.5",
        "-0.0": "0",
        "-5e-3": "-0.005",
        f"{long_id}.0": long_id,
    }
    check(identifiers.format_id, normalized | unchanged | edge_cases)


def test_format_id_expands_long_ids_or_raises_with_offending_id(check, apply):
    digits = "1234567891" * 31
    expanded = {
        "1E-1002": f"0.{'0' * 1001}1",
        "12E456": f"12{'0' * 456}",
        "0e99999999999": "0",
    }
    check(
        identifiers.format_id,
        expanded | dict.fromkeys([f"{digits}.0", f"0{digits}"], digits),
    )
    with pytest.raises(Exception, match="all digits of the id 1e-99999999999"):
        apply(identifiers.format_id, ["1e-99999999999"])


def test_parse_amount_returns_null_on_double_overflow(check):
    check(amounts.parse_amount, {"9" * 400: None, f"1{'0' * 305}": 1e305})


def test_amounts_are_repaired(check):
    with_commas = {
        "1.234,56": 1234.56,
        " 507,5\t": 507.5,
        "$ -1.000,25": -1000.25,
        "1,234": 1234.0,
        "1,2,34": 1234.0,
    }
    with_text = {
        "USD 1,234.56": 1234.56,
        "10 20": 30.0,
        "12d": 12.0,
        "1.5E7": 1.5e7,
        "1e999": 1000.0,
    }
    check(
        amounts.repair_amount,
        with_commas | with_text | dict.fromkeys([None, "", "N/D", "NaN", "9" * 400]),
    )


def test_dates_are_repaired(check):
    expected_date = date(2025, 1, 15)
    cases_by_layout = {
        "compact": {
            "20250115": expected_date,
            " 20250115.0\n": expected_date,
            "20250230": None,
            "00000000": None,
        },
        "iso": {
            "2025-1-15": expected_date,
            "2025-01-15T10:00\nZ": expected_date,
            "2025-01-15 00:00": expected_date,
            "0000-01-01": None,
        },
        "day_first": {
            "15/1/2025": expected_date,
            "01/15/2025": None,
            "02/01/2025": date(2025, 1, 2),
        },
        "day_number": {
            "45672": expected_date,
            "45672.75": expected_date,
            "00000": date(1899, 12, 30),
        },
        "missing": dict.fromkeys([None, "", " \t"]),
        "unknown": dict.fromkeys(
            ["4567", "45672.", "20250115.00", "2025/01/15", "2025-01-15x", "15/01/25"]
        ),
    }
    check(
        periods.date_layout,
        {text: layout for layout, cases in cases_by_layout.items() for text in cases},
    )
    check(
        periods.repair_date,
        {
            text: expected
            for cases in cases_by_layout.values()
            for text, expected in cases.items()
        },
    )


def test_tariff_codes_are_repaired(check):
    repaired = dict.fromkeys(
        ["0101000000", "101000000", " 101000000.0 ", "0101.00.00.00"], "0101000000"
    )
    check(
        identifiers.repair_tariff_code,
        repaired | dict.fromkeys([None, "", "S/C", "0101", "01010000000"]),
    )


def test_name_keys_ignore_case_accents_and_punctuation(check):
    spellings = [
        "Compañía S.A.",
        " COMPANIA  S A",
        "Compan\N{COMBINING TILDE}i\N{COMBINING ACUTE ACCENT}a sa",
    ]
    check(
        identifiers.name_key,
        dict.fromkeys(spellings, "COMPANIASA") | {" .": None, None: None},
    )


def test_only_row_hash_avoids_null_and_delimiter_collisions(apply):
    rows = list(product([None, "", "a", "-", "1:a", "a||a"], repeat=3))

    def compute_hashes(hash_fn):
        return apply(
            lambda row: hash_fn([row[0], row[1], row[2]]), rows, pa.list_(pa.string())
        )

    assert len(set(compute_hashes(fingerprints.row_hash))) == len(rows)
    concatenated = ("||".join(text for text in row if text is not None) for row in rows)
    assert compute_hashes(fingerprints.joined_hash) == [
        sha256(text.encode()).hexdigest() for text in concatenated
    ]


@pytest.mark.parametrize(
    ("header", "names"),
    [
        (["A ", " B", "b"], ["a", "b", "b_2"]),
        (["b", "b", "b_2", "B"], ["b", "b_2", "b_2_2", "b_3"]),
        (["", " ", "Cód. Aduana"], ["", "_2", "cód. aduana"]),
    ],
)
def test_duplicate_column_names_are_suffixed_in_headers_and_dataframes(
    spark, apply, header, names
):
    assert apply(headers.column_names, [header], pa.list_(pa.string())) == [names]
    assert (
        headers.normalize_columns(
            spark.range(1).select(*map(F.lit, header)).toDF(*header)
        ).columns
        == names
    )


def test_delimited_parsing_matches_python_reference(apply):
    def parse_record(record):
        return F.when(
            ~delimited.has_unclosed_quote(record), delimited.split_cells(record)
        )

    def parse_text(text):
        return F.transform(delimited.split_records(text), parse_record)

    texts = generate_all_strings('a|"\r\n', 6)
    assert apply(parse_text, texts) == list(map(slow.records, texts))


def test_delimited_round_trip_preserves_cells(apply):
    rng = random.Random(0)
    cells = [None, *generate_all_strings('a|" \r\n\\😀', 3)[1:], '"|\n' * 100_000]
    tables = [[[cell]] for cell in cells] + [
        [rng.choices(cells, k=3) for _ in range(3)] for _ in range(200)
    ]

    def round_trip(rows):
        return F.transform(
            delimited.split_records(delimited.join_records(rows, "|")),
            delimited.split_cells,
        )

    assert apply(round_trip, tables, pa.list_(pa.list_(pa.string()))) == tables


def test_file_names_are_sanitized_against_path_traversal(check):
    check(
        lambda name: paths.safe_join_path("/lake", name),
        {"../x": "/lake/.._x", "..": "/lake/_", "a b%": "/lake/a b%"},
    )
    check(
        lambda text: paths.unescape_file_name(paths.escape_file_name(text)),
        {text: text for text in ["a/b", "%2F", "%252F/"]},
    )
