"""SHA-256 fingerprints of lines and files. None depends on the current time, so all are stable across runs."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# These bytes never occur in valid UTF-8, so data cannot collide with the separator or the null sentinel.
FIELD_SEPARATOR = b"\xff"
NULL_SENTINEL = b"\xfe"


def _fill_null_sentinel(text: Column) -> Column:
    return F.coalesce(text, F.lit(NULL_SENTINEL).cast("string"))


def row_hash(texts: Iterable[Column], extras: Column | None = None) -> Column:
    """Compute a row hash that matches exactly when all string columns match under null-safe equality.

    ``extras`` is a map of additional fields. Entry order is ignored, and an empty map does not affect the hash.
    """
    parts = [_fill_null_sentinel(text) for text in texts]
    if extras is not None:
        entries = F.sort_array(F.map_entries(extras))
        parts += [entries["key"], F.transform(entries["value"], _fill_null_sentinel)]
    return F.sha2(
        F.call_function("concat_ws", F.lit(FIELD_SEPARATOR).cast("string"), *parts), 256
    )


def joined_hash(texts: Iterable[Column]) -> Column:
    """Compute the conventional hash of the non-null strings joined with ``||``.

    Lines that differ only in the position of a null or a ``||`` collide. Use it to match
    hashes from other systems, and use ``row_hash`` to distinguish lines.
    """
    return F.sha2(F.concat_ws("||", *texts), 256)


def file_fingerprint(content: Column) -> dict[str, Column]:
    """Return checksum and byte size columns for a file's content."""
    return {
        "checksum_sha256": F.sha2(content, 256),
        "size_bytes": F.octet_length(content).cast("bigint"),
    }
