"""Apply redelivered months to silver, by partition overwrite or insert-only merge."""

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.arithmetic import exact_sum
from tradelake.jobs.bronze import loaded_files, supersede
from tradelake.jobs.gold import build_gold
from tradelake.jobs.silver import (
    append_missing_lines,
    dedupe_by_line_id,
    load_lines,
    write_run_records,
    to_silver,
)
from tradelake.lake import Lake, validate_months
from tradelake.operators.joins import lookup_by_month
from tradelake.operators.lineage import materialize
from tradelake.operators.months import collect_months
from tradelake.operators.sieves import BloomFilter, find_duplicate_hashes
from tradelake.schema import FOB, MONTH, require_columns


def _get_latest_delivery_numbers(lines: DataFrame) -> dict[str, int]:
    return dict(
        lines.groupBy(MONTH).agg(F.coalesce(F.max("delivery_no"), F.lit(0))).collect()
    )


def _supersede_stale_files(lake: Lake, months: list[str]) -> None:
    """Supersede the files of months with no file-sourced lines left, in case an earlier run failed before that step."""
    if loaded_files(lake).exists():
        file_sourced_months = collect_months(
            lake.silver.read(months).filter(F.col("file_path").isNotNull())
        )
        if replaced_months := sorted(set(months).difference(file_sourced_months)):
            supersede(lake, replaced_months)


def apply_deliveries(lake: Lake, delivered: DataFrame) -> list[str]:
    """Update silver to each month's highest ``delivery_no``; return the months that may have changed.

    A higher number than the stored one overwrites the month, the same number appends any missing lines,
    and a lower one is ignored. Out-of-order, partial and duplicate deliveries are therefore safe.
    """
    incoming = _get_latest_delivery_numbers(delivered)
    existing = _get_latest_delivery_numbers(lake.silver.read(validate_months(incoming)))
    overwrite_months = [
        month
        for month, number in incoming.items()
        if month not in existing or number > existing[month]
    ]
    append_months = [
        month for month, number in incoming.items() if number == existing.get(month)
    ]
    latest_by_month = F.create_map(*map(F.lit, chain.from_iterable(incoming.items())))
    is_latest = F.col("delivery_no") == latest_by_month[F.col(MONTH)]
    if overwrite_months:
        load_lines(
            lake,
            dedupe_by_line_id(
                delivered.filter(is_latest & F.col(MONTH).isin(overwrite_months))
            ),
            overwrite_months,
        )
    if append_months:
        _supersede_stale_files(lake, append_months)
        append_missing_lines(
            lake, delivered.filter(is_latest & F.col(MONTH).isin(append_months))
        )
    return sorted(overwrite_months + append_months)


def redeliver(lake: Lake, delivered: DataFrame) -> list[str]:
    """Run ``apply_deliveries``, then refresh gold for the months it returns."""
    if months := apply_deliveries(lake, delivered):
        build_gold(lake, months)
    return months


def _short_hash() -> Column:
    return F.xxhash64(F.col(MONTH).cast("string"), "row_hash")


def _build_duplicate_hash_filter(
    offered: DataFrame, existing: DataFrame
) -> BloomFilter:
    """Build a Bloom filter of the incoming short hashes that repeat within the batch or already exist.

    Existing rows are prefiltered by the incoming hashes, so a small batch shuffles only a fraction of a large month.
    """
    incoming_filter = BloomFilter.of(offered.select(_short_hash()))
    existing_hashes = incoming_filter.caught(
        existing.select(_short_hash().alias("hash")), F.col("hash")
    )
    return BloomFilter.of(
        find_duplicate_hashes(incoming_filter.hashes.union(existing_hashes))
    )


def _select_lines_to_insert(offered: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the minimum ``line_id`` for each incoming ``row_hash`` that does not yet exist in its month."""
    keys = [MONTH, F.unhex("row_hash").alias("digest")]
    return (
        offered.select(*keys, "line_id")
        .unionByName(existing.select(*keys), allowMissingColumns=True)
        .groupBy(MONTH, "digest")
        .agg(
            F.min("line_id").alias("line_id"),
            (F.count("*") == F.count("line_id")).alias("_is_admitted"),
        )
        .filter("_is_admitted")
        .drop("digest")
    )


def merge_new_lines(lake: Lake, offered: DataFrame) -> dict[str, int]:
    """Deduplicate and insert incoming lines whose ``row_hash`` is new to their month; return row counts by month.

    Every incoming line must have a ``line_id``. A short hash rules out duplicates for most lines.
    The remaining candidates are resolved by their full ``row_hash`` and ``line_id``.
    """
    require_columns(offered := to_silver(offered), ["line_id"])
    months = validate_months(collect_months(offered))
    offered = dedupe_by_line_id(offered)
    existing = lake.silver.read(months)
    duplicate_filter = _build_duplicate_hash_filter(offered, existing)
    ids_to_insert = _select_lines_to_insert(
        duplicate_filter.caught(offered, _short_hash()),
        duplicate_filter.caught(existing, _short_hash()),
    )
    lines = lookup_by_month(
        duplicate_filter.mark(offered, _short_hash(), "_is_contested"),
        ids_to_insert,
        ["line_id"],
    )
    is_duplicate = (
        F.col("_is_contested")
        & F.col("_is_admitted").isNull()
        & F.col("line_id").isNotNull()
    )
    lake.silver.without_sort().append(
        lines.filter(~is_duplicate).drop("_is_contested", "_is_admitted")
    )
    return write_run_records(lake, months)


def merge_with_summary(lake: Lake, offered: DataFrame) -> DataFrame:
    """Run ``merge_new_lines``; return each month's initial, incoming, inserted and final line counts and FOB total."""
    initial_counts = materialize(
        lake.silver.read().groupBy(MONTH).agg(F.count("*").alias("lines_before"))
    )
    incoming_counts = offered.groupBy(MONTH).agg(F.count("*").alias("lines_offered"))
    merge_new_lines(lake, offered)
    return (
        lake.silver.read()
        .groupBy(MONTH)
        .agg(F.count("*").alias("lines_after"), exact_sum(FOB).alias("total_fob_usd"))
        .join(initial_counts, MONTH, "left")
        .join(incoming_counts, MONTH, "left")
        .fillna(0, ["lines_before", "lines_offered"])
        .withColumn("lines_inserted", F.col("lines_after") - F.col("lines_before"))
        .select(
            MONTH,
            "lines_before",
            "lines_offered",
            "lines_inserted",
            "lines_after",
            "total_fob_usd",
        )
    )
