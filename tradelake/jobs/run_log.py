"""Track stage attempts per month and determine which stages still need to run."""

import secrets
import time
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tradelake.functions.periods import month_key
from tradelake.lake import Lake

INGEST, SILVER, QUALITY, GOLD = STAGES = (
    "ingest_bronze",
    "bronze_to_silver",
    "quality_checks",
    "silver_to_gold",
)


def _now_in_micros() -> int:
    return time.time_ns() // 1000


def _get_stage_status(stage_runs: DataFrame) -> DataFrame:
    """Return ``last_success`` (epoch microseconds) and the ``failed_tries`` since then, per month and stage."""
    succeeded = F.col("outcome") == "success"
    return (
        stage_runs.where(F.col("stage").isin(*STAGES))
        .groupBy(month_key(F.col("month_arg")).alias("month"), "stage")
        .agg(
            F.unix_micros(F.max(F.when(succeeded, F.col("ended_at")))).alias(
                "last_success"
            ),
            F.max_by(
                F.when(succeeded, 0).otherwise(F.col("try_number")), "started_at"
            ).alias("failed_tries"),
        )
    )


class RunLog:
    """One run's view of the lake's stage log, loaded at startup and updated as stages finish.

    Only one entry per month and stage is kept in memory, regardless of the log's size.
    """

    def __init__(self, lake: Lake):
        self._table = lake.stage_runs
        statuses = {
            (row.month, row.stage): row
            for row in _get_stage_status(self._table.read()).collect()
        }
        self._successes = {
            key: row.last_success
            for key, row in statuses.items()
            if row.last_success is not None
        }
        self._failed_tries = {key: row.failed_tries for key, row in statuses.items()}

    def unfinished(self, months: Iterable[str]) -> dict[str, str]:
        """Map each of ``months`` to its first stale stage, omitting months that are up to date.

        A post-ingest stage is stale if it has never succeeded or an upstream stage succeeded more recently.
        """
        stale_stages = {
            month: [stage for stage in STAGES[1:] if self._is_stale(month, stage)]
            for month in months
        }
        return {month: stages[0] for month, stages in stale_stages.items() if stages}

    @contextmanager
    def attempt(self, stage: str, months: Sequence[str]) -> Iterator[None]:
        """Log the ``with`` block and its outcome as an attempt at ``stage`` for each of ``months``."""
        started_at, outcome = _now_in_micros(), "failed"
        try:
            yield
            outcome = "success"
        finally:
            if months:
                self._add(stage, months, outcome, started_at)

    def _is_stale(self, month: str, stage: str) -> bool:
        last_success = self._successes.get((month, stage))
        upstream_stages = STAGES[: STAGES.index(stage)]
        return last_success is None or any(
            self._successes.get((month, upstream), last_success) > last_success
            for upstream in upstream_stages
        )

    def _add(
        self, stage: str, months: Sequence[str], outcome: str, started_at: int
    ) -> None:
        # Stages are ordered by end time, so keep it later than every logged success even under clock skew.
        ended_at = max(_now_in_micros(), max(self._successes.values(), default=0) + 1)
        try_numbers = {
            month: self._failed_tries.pop((month, stage), 0) + 1 for month in months
        }
        attempt = {
            "stage": stage,
            "outcome": outcome,
            "started_at": started_at,
            "ended_at": ended_at,
        }
        rows = [
            attempt
            | {
                "run_id": secrets.randbits(63),
                "month_arg": month,
                "try_number": try_number,
            }
            for month, try_number in try_numbers.items()
        ]
        entries = pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(self._table.schema))
        )
        self._table.append(self._table.spark.createDataFrame(entries).coalesce(1))
        if outcome == "success":
            self._successes |= {(month, stage): ended_at for month in months}
        else:
            self._failed_tries |= {
                (month, stage): try_number for month, try_number in try_numbers.items()
            }
