"""A small snapshot of edge-case test data. All names, IDs and data corruption are synthetic."""

import random
from datetime import timedelta
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq

from tests import builders
from tests.builders import (
    HEADER,
    COLUMN_ALIASES,
    START,
    make_zip_archive,
    make_delimited_text,
    line_table,
    make_raw_workbook,
    make_sheet,
    make_workbook,
)

BOM = "\N{BYTE ORDER MARK}"
AMOUNTS = [
    *(
        "0.1",
        "0.2",
        "0.3",
        "100",
        "100.0",
        "1e2",
        "1,234.5",
        "1.234,56",
        "507,53",
        "-100",
        "0",
        "-0",
        "+7",
        ".5",
        "5.",
    ),
    *(
        " 12\t",
        "3\n",
        "1.5E7",
        "1,2345",
        "10 20",
        "10-4",
        "NaN",
        "Infinity",
        "12d",
        "0x1p3",
        "1e999",
    ),
    *("\xa05", "", " ", None),
]
DATES = [
    "20240229",
    "2024-02-29",
    "20230229",
    "2024-0229",
    "2024-2-9",
    "20240229\n",
    "00000101",
    "15821010",
]
NAMES = [
    "ACME",
    "acme ",
    "ACNE",
    "A  B",
    "A B",
    "ÑU",
    "N\N{COMBINING TILDE}U",
    "\N{FULLWIDTH TILDE}",
    "😀",
]
CHOICES = {
    "month": [
        "202312",
        "202401",
        "202402",
        "202404",
        "202405",
        "202411",
        "202412",
        "202501",
    ],
    "declaration": ["700", "701", "702", "", None],
    "serial": ["1", "2", "02", "2.0", "2.00", "7", "0", "1234567890", "3\n", "", None],
    "date": [*DATES, "", None],
    "nit": [
        "900",
        "900.0",
        "9E2",
        " 900",
        "00900",
        "12.50",
        "-0.50",
        "901",
        "902",
        "A-1",
        "9,00",
        " ",
        "",
        None,
    ],
    "name": [*NAMES, "", " ", None],
    "country": ["PERU", "Peru", "PERÚ", "😀", "\N{FULLWIDTH TILDE}", "", None],
    "code": [
        "0101000000",
        "101000000",
        "0101000000.0",
        "0101.00.00.00",
        " 0202000000",
        "0",
        "😀😀😀",
        "S/C",
        "",
        None,
    ],
    "quantity": AMOUNTS,
    "fob": AMOUNTS,
    "pesos": AMOUNTS,
    "text": ["a|b", 'say "x"', "two\nlines", "back\\slash", "", None],
}
ALL_NULL = dict.fromkeys(COLUMN_ALIASES.keys() - {"month"})


def _random_rows(rng: random.Random, count: int, **overrides: object) -> list[dict]:
    return [
        {key: rng.choice(values) for key, values in CHOICES.items()} | overrides
        for _ in range(count)
    ]


def _export_lines() -> list[dict]:
    rows = _random_rows(random.Random(1), 400)
    duplicates = [
        *rows[:20],
        *(row | {"month": "202412"} for row in rows[10:30]),
        ALL_NULL,
        ALL_NULL,
    ]
    concat_collisions = [
        ALL_NULL | {"nit": "a", "name": "b"},
        ALL_NULL | {"name": "a", "country": "b"},
        ALL_NULL | {"text": "a||b"},
    ]
    # These totals tie in exact arithmetic, but 0.1 + 0.2 > 0.3 in double precision.
    tied_rows = [
        {
            "month": "202502",
            "nit": nit,
            "name": f"TIED {nit}",
            "country": nit,
            "fob": fob,
        }
        for nit, fob in (("1", "0.3"), ("2", "0.1"), ("2", "0.2"), ("3", None))
    ]
    missing_amount_rows = [{"month": "202310", "fob": "N/D", "nit": None, "code": None}]
    zero_sum_rows = [
        {"month": "202311", "nit": fob, "fob": fob} for fob in ("0.1", "0.2", "-0.3")
    ]
    outlier_boundary_rows = [
        {"code": "7700000000", "fob": fob}
        for fob in ("0.1", "0.1", "0.2", "0.3", "0.6")
    ]
    peso_amounts = ("1", "1", "1", "1.1", "0.9", "2")
    rate_boundary_rows = [
        {"date": "20200101", "fob": "3", "pesos": pesos} for pesos in peso_amounts
    ]
    edge_cases = (
        concat_collisions
        + tied_rows
        + missing_amount_rows
        + zero_sum_rows
        + outlier_boundary_rows
        + rate_boundary_rows
    )
    rows += duplicates + edge_cases
    return [
        row | {"landed_at": START + timedelta(hours=9 * (index % 7))}
        for index, row in enumerate(rows)
    ]


def _resent_lines(export_lines: list[dict]) -> list[dict]:
    rng = random.Random(2)

    def redeliver_month(month: str, delivery_no: int) -> list[dict]:
        return [
            row | {"delivery_no": delivery_no}
            for row in export_lines
            if row.get("month") == month
        ]

    return [
        *redeliver_month("202412", 3)[5:],
        *redeliver_month("202412", 3)[5:8],
        *_random_rows(rng, 10, month="202412", delivery_no=3),
        *_random_rows(rng, 20, month="202412", delivery_no=1),
        *redeliver_month("202402", 1),
        *_random_rows(rng, 15, month="202403", delivery_no=1),
        *_random_rows(rng, 3, month="202503", delivery_no=2, fob=None, nit="777"),
    ]


def landing_files() -> dict[str, bytes]:
    """Return the contents of workbooks and other landing files, keyed by file name."""
    edge_case_row = [
        " a|b ",
        'say "x"',
        "two\r\nlines",
        f"{BOM}NA",
        "007",
        "beyond the header",
    ]
    base_workbook = make_workbook(make_sheet("1,000.5", "-2", "N/D", None))
    sheet_names = [
        "Líneas del mes de enero de 2025 a",
        "Líneas del mes de enero de 2025 b",
        "Vacía",
        "Sin filas",
    ]
    return {
        "1_Exportaciones_2025_Enero.xlsx": base_workbook,
        "1_Exportaciones_2025_Enero.XLSX": base_workbook,
        "2_exportaciones_2025_ENERO.xlsx": make_workbook(
            [
                [],
                [None, ""],
                *make_sheet("5"),
                [],
                edge_case_row,
                [900, 1.5e7, 2, 3, 20250101],
                [None] * 5 + ["x"],
            ],
            make_sheet(*map(str, range(60))),
            [],
            [HEADER],
            names=sheet_names,
        ),
        "3_Exportaciones_2024_Setiembre.xlsx": make_workbook(
            [[*HEADER, None, "Valor_Fob_Usd"], [None, "8", *"123", "x", "9"]]
        ),
        "4_Exportaciones_2024_Marzo.xlsx": make_workbook(
            [[f"{BOM}Notas"], ["una"], [None, "otra"]], make_sheet("7")
        ),
        "5_Exportaciones_2024_Abril.xlsx": b"",
        "6_Exportaciones_2025_Enero.xlsx": base_workbook[:200],
        "7_Exportaciones_2025_Enero.xlsx": b"<html><body>Not found</body></html>",
        "8_Exportaciones_2025_Enero.xlsx": make_zip_archive({"leame.txt": "nada"}),
        "9_Exportaciones_2025_Enero.xlsx": make_raw_workbook(
            {"Rota": "<row><c><v>1</v></c></row><row><c>"}
        ),
        "10_Exportaciones_2024_Mayo.xlsx": make_workbook(make_sheet("11")),
        "11_Exportaciones_2024_Mayo.xlsx": make_workbook(make_sheet("12")),
        "12_Exportaciones_2024_Márzo.xlsx": make_workbook(make_sheet("13")),
        "13_Exportaciones_2024_Mayo.xlsx ": base_workbook,
        "14_Exportaciones_2024_Mayo.xlsx\n": base_workbook,
        "1_Exportaciones_2025_Enero.csv": make_delimited_text("15").encode(),
        "6_Exportaciones_2025_Enero.CSV": (
            make_delimited_text("16", "x") + "too|short\n"
        ).encode(),
        "15_Exportaciones_2026_Enero.csv": make_delimited_text("17", "ñ").encode(
            "latin-1"
        ),
        "16_Exportaciones_2026_Febrero.parquet": builders.parquet("18", "", None),
        "17_Exportaciones_2025_Enero.Parquet": builders.parquet("19")[:-9],
        "~$1 [copia] 100%2F*?.xlsx": make_workbook(make_sheet("14")),
        "_oculto.xlsx": make_workbook([]),
        ".csv": b"",
        "datos 12:30.CSV": b"a|b\n",
        "datos.parquet": b"PAR1",
        "csv": b"a|b\n",
    }


def bronze_files() -> dict[str, str]:
    """Return the contents of delimited bronze files, keyed by path."""
    header = "|".join(HEADER)
    return {
        "bronze/202401/plain.csv": make_delimited_text("1,000.5", "", "12d", "12d"),
        "bronze/202401/quoted.csv": (
            f'{BOM}\r\n\n{header}|"Descripcion_Mercancia"\r\n\r\n'
            '""|5|1|1|20240101|"a|b ""c""\r\n\r\nd"\r\n'
            '9|6|1|1|2024-01-02|5" pipe\\\n'
            '9|7|1|1|20240103|"closed" and on\n'
            "9|8|1|1|20240104|lone\rreturn\n"
            " \n"
            "|||||\n"
            "||||||\n"
            '9|9|1|1|20240105|"cut ""off\n|'
        ),
        "bronze/202401/empty.csv": "",
        "bronze/202401/blank lines.txt": f"{BOM}\n\r\n",
        "bronze/202402/open header.csv": 'a|"b\nc|d\n',
        "bronze/202403/sample 100%2F.csv": 'valor_fob_usd,empresa\n"1,5",x\n',
        "bronze/202404/header only.csv": header,
        "elsewhere/collide.csv": (
            f"B|b_2| b ||Cód. Aduana||ingest_month|{header}|valor_fob_usd\n1|2|3|4|5|6|7|0012.0|1|1|1||2\n"
        ),
        "bronze/202404/named.csv": "nit_exportador|EMPRESA|razon_social|valor_fob_usd\n1|X|Y|1\n1|X||2\n1|X\n",
        "bronze/202404/nameless.csv": 'valor_fob_usd\n1\n""\nx\n',
    }
