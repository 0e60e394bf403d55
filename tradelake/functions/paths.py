"""Column expressions for file names and paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def extension(file_name: Column) -> Column:
    """Return the lowercase file extension, or an empty string if there is none."""
    return F.lower(F.regexp_extract(file_name, r"\.([^.]*)\z", 1))


def escape_file_name(text: Column) -> Column:
    """Percent-encode ``%`` and ``/`` to reversibly turn a string, such as a full path, into a single file name."""
    return F.replace(
        F.replace(text, F.lit("%"), F.lit("%25")), F.lit("/"), F.lit("%2F")
    )


def unescape_file_name(name: Column) -> Column:
    """Decode a name produced by ``escape_file_name``."""
    return F.replace(
        F.replace(name, F.lit("%2F"), F.lit("/")), F.lit("%25"), F.lit("%")
    )


def safe_join_path(folder: str, *segments: Column) -> Column:
    """Join ``segments`` under ``folder``, sanitizing each to a single level to prevent path traversal."""
    return F.concat_ws(
        "/",
        F.lit(folder),
        *(F.regexp_replace(segment, r"/|\A\.\.?\z", "_") for segment in segments)
    )
