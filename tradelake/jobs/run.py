"""Run the pipeline end to end: discovery, ingest, silver, quality and gold.

The run log determines which stages to run after ingest. An interrupted run is therefore
completed by the next one, and a run with no pending work writes nothing.
"""

import os
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.jobs.bronze import list_bronze, loaded_files, stem
from tradelake.jobs.discovery import (
    DATA_EXTENSIONS,
    add_to_index,
    list_landing,
    find_unprocessed_by_checksum,
    find_unprocessed_by_name,
)
from tradelake.jobs.gold import build_gold
from tradelake.jobs.ingest import SAMPLE_ROWS, accept_names, land, list_source
from tradelake.jobs.quality import check_quality
from tradelake.jobs.run_log import GOLD, INGEST, QUALITY, SILVER, STAGES, RunLog
from tradelake.jobs.silver import append_bronze_files, load_bronze_months, load_lines
from tradelake.lake import Lake, validate_months
from tradelake.operators.joins import never_broadcast
from tradelake.operators.lineage import materialize
from tradelake.operators.months import collect_months
from tradelake.schema import MONTH
from tradelake.session import run_concurrently

WORKBOOK_FORMATS = ("xlsx",)


def ingest(
    lake: Lake,
    source: str | os.PathLike,
    keep_samples: bool = False,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Ingest a workbook or a folder of workbooks, even if already processed, and return the ingest records.

    Downstream stages become stale for the affected months, so ``resume`` or the next run picks them up.
    """
    accepted_files, months = accept_names(
        lake, list_source(lake, source), WORKBOOK_FORMATS
    )
    with RunLog(lake).attempt(INGEST, months):
        records = land(lake, accepted_files, keep_samples, sample_rows)
    if months:
        _mark_processed(lake, records)
    return records


def _mark_processed(lake: Lake, records: DataFrame) -> None:
    """Add files to the processed-file index. This is the last ingest step, so an interrupted ingest is retried."""
    add_to_index(lake.file_index, records.withColumnRenamed("source_name", "file_name"))


def _execute_stage(
    lake: Lake, stage: str, months: Sequence[str] | None, lines: DataFrame | None = None
) -> dict:
    if stage == SILVER and lines is not None:
        return load_lines(lake, lines, months)
    return {SILVER: load_bronze_months, QUALITY: check_quality, GOLD: build_gold}[
        stage
    ](lake, months)


def run_stage(lake: Lake, stage: str, months: Sequence[str] | None = None) -> dict:
    """Run one post-ingest stage for the given months (default: all), and log it so ``resume`` can continue from it."""
    all_months = lake.bronze_months() if stage == SILVER else lake.silver.months()
    with RunLog(lake).attempt(
        stage, all_months if months is None else validate_months(months)
    ):
        return _execute_stage(lake, stage, months)


def resume(
    lake: Lake, lines: DataFrame | None = None, run_log: RunLog | None = None
) -> dict[str, str]:
    """Run each month's first stale stage and all downstream stages; return the stage each month resumed from.

    The bronze source is the ``lines`` DataFrame if given, otherwise the lake's bronze month folders.
    """
    run_log = run_log or RunLog(lake)
    first_stale_stages = run_log.unfinished(
        lake.bronze_months() if lines is None else collect_months(lines)
    )
    for stage in STAGES[1:]:
        if pending_months := [
            month
            for month, first_stale in first_stale_stages.items()
            if STAGES.index(first_stale) <= STAGES.index(stage)
        ]:
            with run_log.attempt(stage, pending_months):
                _execute_stage(lake, stage, pending_months, lines)
    return first_stale_stages


def _find_unloaded_files(
    lake: Lake, months: Sequence[str]
) -> tuple[DataFrame, list[str], list[str]]:
    """Compare bronze with ``loaded_files``; return the unloaded files, the changed months and the months to reload.

    A month needs a full reload when appending is not enough: a loaded file was modified or deleted, a new file is
    the source workbook or a conversion of a loaded one, or the month has no recorded loaded files.
    """
    file_state = F.struct("size_bytes", "modified_at")
    was_loaded = F.col("loaded").isNotNull()
    is_new = F.col("loaded").isNull()
    loaded = loaded_files(lake).read().filter(F.col(MONTH).isin(*months))
    loaded = never_broadcast(
        loaded.select(MONTH, "file_path", file_state.alias("loaded"))
    )
    files = list_bronze(lake, months).join(loaded, [MONTH, "file_path"], "full")
    has_changed = was_loaded & ~F.col("loaded").eqNullSafe(file_state)
    shares_loaded_stem = is_new & F.bool_or(was_loaded).over(Window.partitionBy(stem()))
    files = materialize(files.withColumn("unsettles", has_changed | shares_loaded_stem))
    month_statuses = (
        files.groupBy(MONTH)
        .agg(F.bool_or(is_new), F.bool_or("unsettles") | F.bool_and(is_new))
        .collect()
    )
    changed_months = [
        month
        for month, has_new_files, needs_reload in month_statuses
        if has_new_files or needs_reload
    ]
    reload_months = [month for month, _, needs_reload in month_statuses if needs_reload]
    return (
        files.filter(is_new).drop("loaded", "unsettles"),
        changed_months,
        reload_months,
    )


def process_new_files(
    lake: Lake,
    files: DataFrame,
    by_checksum: bool = False,
    formats: Sequence[str] = DATA_EXTENSIONS,
    watched: Sequence[str] = (),
) -> list[str]:
    """Process the new files in a listing through to gold, and return the updated months.

    Files are identified by name or, with ``by_checksum``, by content, which skips duplicates and picks up corrections.
    Files added directly to the bronze folders of the affected or ``watched`` months are also processed.

    Normally only new files are parsed and appended. If appending is not enough, or an interrupted run left silver
    stale, the month is fully reloaded from its folder. Either way, the result matches a full rebuild.
    """
    file_index = lake.file_index.read()
    existing_months = set(lake.bronze_months())
    new_files = (
        find_unprocessed_by_checksum(files, file_index, formats)
        if by_checksum
        else find_unprocessed_by_name(files, file_index)
    )
    validate_names = partial(accept_names, lake, new_files, formats)
    (accepted_files, months), run_log = run_concurrently(
        lake.spark, validate_names, lambda: RunLog(lake)
    )
    reload_months = {
        month
        for month, stage in run_log.unfinished(existing_months).items()
        if stage == SILVER
    }
    if months:
        with run_log.attempt(INGEST, months):
            records = land(lake, accepted_files)
        _mark_processed(lake, records)

    if existing_months.intersection(months_to_check := sorted({*months, *watched})):
        unloaded_files, changed_months, reload_candidates = _find_unloaded_files(
            lake, months_to_check
        )
        # If an ingested month looks unchanged, a file was overwritten within the modification time's resolution.
        reload_months |= existing_months.intersection(reload_candidates) | set(
            months
        ).difference(changed_months)
        # Log manual changes to bronze as an ingest so that downstream stages become stale.
        with run_log.attempt(INGEST, sorted(set(changed_months).difference(months))):
            months = changed_months
    elif months:
        unloaded_files = list_bronze(lake, months)
    if append_months := sorted(set(months) - reload_months):
        with run_log.attempt(SILVER, append_months):
            append_bronze_files(lake, unloaded_files, append_months)
    return sorted(resume(lake, run_log=run_log))


def run_lake(
    lake: Lake,
    landing: str | os.PathLike | None = None,
    by_checksum: bool = False,
    formats: Sequence[str] = DATA_EXTENSIONS,
) -> list[str]:
    """Run the pipeline once over ``landing`` (default: ``lake.landing``) and all of bronze; return the updated months."""
    files = list_landing(lake.spark, landing or lake.landing)
    return process_new_files(
        lake, files, by_checksum, formats, watched=lake.bronze_months()
    )
