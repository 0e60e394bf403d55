"""Column expressions for dates, ``YYYYMM`` month keys and reporting periods in file names."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# Exactly yyyyMMdd or yyyy-MM-dd, with no surrounding characters.
DATE_PATTERN = r"\A(?!0000)\d{4}(-?)\d\d\1\d\d\z"

# Repairable date formats, each as a regex and the replacement that rewrites it as year-month-day.
DATE_FORMAT_RULES = {
    "compact": (r"(\d{4})(\d\d)(\d\d)(?:\.0)?", "$1-$2-$3"),
    "iso": (r"(\d{4})-(\d\d?)-(\d\d?)(?:[ T].*)?", "$1-$2-$3"),
    "day_first": (r"(\d\d?)/(\d\d?)/(\d{4})", "$3-$2-$1"),
}

# Spreadsheets store a date as a serial number: days since the epoch below, with the time of day as a fraction.
SERIAL_DATE_PATTERN = r"(\d{5})(?:\.\d+)?"
SPREADSHEET_EPOCH = date(1899, 12, 30)

MONTH_KEY_PATTERN = r"[0-9]{4}(?:0[1-9]|1[0-2])"

# Matches a monthly file name, such as 17_Exportaciones_2024_Julio.xlsx, up to its extension. Groups: year, month name.
MONTHLY_FILE_PATTERN = r"(?i)\A\d+_Exportaciones_(\d{4})_([a-záéíóúñÁÉÍÓÚÑ]+)\."

# Spanish month names and their numbers.
SPANISH_MONTHS = {
    "enero": "01",
    "febrero": "02",
    "marzo": "03",
    "abril": "04",
    "mayo": "05",
    "junio": "06",
    "julio": "07",
    "agosto": "08",
    "septiembre": "09",
    "setiembre": "09",
    "octubre": "10",
    "noviembre": "11",
    "diciembre": "12",
}


def parse_date(text: Column) -> Column:
    """Strictly parse ``yyyyMMdd`` or ``yyyy-MM-dd``; return null for other formats and invalid dates."""
    digits = F.replace(text, F.lit("-"))
    iso = F.concat_ws(
        "-", digits.substr(1, 4), digits.substr(5, 2), digits.substr(7, 2)
    )
    return F.when(text.rlike(DATE_PATTERN), iso.try_cast("date"))


def _anchor_pattern(pattern: str) -> str:
    return rf"(?s)\A\s*+{pattern}\s*\z"


def date_layout(text: Column) -> Column:
    """Detect a date's format, ignoring outer whitespace: a ``DATE_FORMAT_RULES`` key, day_number, missing or unknown."""
    layout = F.when(text.isNull() | text.rlike(_anchor_pattern("")), "missing")
    for name, (pattern, _) in DATE_FORMAT_RULES.items():
        layout = layout.when(text.rlike(_anchor_pattern(pattern)), name)
    return layout.when(
        text.rlike(_anchor_pattern(SERIAL_DATE_PATTERN)), "day_number"
    ).otherwise("unknown")


def repair_date(text: Column) -> Column:
    """Parse a date in any format that ``date_layout`` recognizes, or return null. Day and month are never swapped."""
    serial_days = F.regexp_extract(
        text, _anchor_pattern(SERIAL_DATE_PATTERN), 1
    ).try_cast("int")
    rules = (
        (_anchor_pattern(pattern), repl) for pattern, repl in DATE_FORMAT_RULES.values()
    )
    iso = F.coalesce(
        *(
            F.when(text.rlike(pattern), F.regexp_replace(text, pattern, repl))
            for pattern, repl in rules
        )
    )
    calendar_date = F.regexp_replace(iso, r"\A0000.*", "").try_cast("date")
    return F.coalesce(
        calendar_date,
        F.date_add(F.lit(SPREADSHEET_EPOCH.isoformat()).cast("date"), serial_days),
    )


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def month_key(value: Column) -> Column:
    """Normalize a key that may be numeric, padded or end in ``.0`` to ``YYYYMM``; return null if it is invalid."""
    key = F.regexp_extract(
        value.cast("string"), rf"\A *({MONTH_KEY_PATTERN})(?:\.0+)? *\z", 1
    )
    return F.nullif(key, F.lit(""))


def extract_year(month: Column) -> Column:
    """Extract the year from a month key."""
    return month.substr(1, 4).cast("int")


def extract_month(month: Column) -> Column:
    """Extract the calendar month (1 to 12) from a month key."""
    return month.substr(5, 2).cast("int")


def month_ordinal(month: Column) -> Column:
    """Convert a month key to an ordinal that increases by one per calendar month."""
    return extract_year(month) * 12 + extract_month(month)


def parse_file_period(
    file_name: Column, extensions: Sequence[str] = ("xlsx",)
) -> dict[str, Column]:
    """Parse a file name into a status column (``verdict``) and reporting period columns, set only if it is ``ok``."""
    pattern = rf"{MONTHLY_FILE_PATTERN}(?:{'|'.join(extensions)})\z"
    month_numbers = F.map_from_arrays(
        F.lit(list(SPANISH_MONTHS)), F.lit(list(SPANISH_MONTHS.values()))
    )
    month = F.try_element_at(
        month_numbers, F.lower(F.regexp_extract(file_name, pattern, 2))
    )
    year = F.when(month.isNotNull(), F.regexp_extract(file_name, pattern, 1))
    status = F.when(month.isNotNull(), "ok").when(
        file_name.rlike(pattern), "unknown_month"
    )
    return {
        "verdict": status.otherwise("bad_pattern"),
        "year": year,
        "month": month,
        "yyyymm": F.concat(year, month),
        "friendly_label": F.concat(year, F.lit("-"), month),
    }
