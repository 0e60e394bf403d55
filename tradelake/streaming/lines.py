"""Stream bronze lines into the silver table.

Previously ingested lines are identified from silver itself. It therefore remains a regular table that batch
jobs can overwrite and compact, and no state store has to track every line ever seen.
"""

from functools import partial

from pyspark.sql import DataFrame

from tradelake.jobs.deliveries import merge_new_lines, redeliver
from tradelake.jobs.silver import append_missing_lines
from tradelake.lake import Lake
from tradelake.streaming.runner import run_stream


def keep_silver(lake: Lake, lines: DataFrame, every: str | None = None) -> None:
    """Clean incoming lines and append each to its silver month partition exactly once."""
    run_stream(lake, "silver", lines, partial(append_missing_lines, lake), every)


def keep_silver_unique(lake: Lake, lines: DataFrame, every: str | None = None) -> None:
    """Like ``keep_silver``, but deduplicate lines on their source columns within each month."""
    run_stream(lake, "silver_unique", lines, partial(merge_new_lines, lake), every)


def keep_newest_deliveries(
    lake: Lake, delivered: DataFrame, every: str | None = None
) -> None:
    """Apply full-month redeliveries as they arrive and refresh gold for the affected months."""
    run_stream(lake, "deliveries", delivered, partial(redeliver, lake), every)
