"""Shared pytest fixtures for the Spark session, lakes and snapshots."""

import os
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import pytest
from tradelake import Lake, build_session


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, tmp_path / "lake")


@pytest.fixture
def configure(spark):
    """Override Spark session options for one test and restore them afterwards."""
    original_conf = {}

    def set_option(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_option
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing and automatic broadcast joins so small inputs behave like large ones."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def work(spark):
    """Collect task metrics for a ``with`` block: input, shuffle and output records, shuffle bytes and peak memory."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()

    def run_marker_job() -> int:
        spark.range(1).collect()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().jobsList(None).head().jobId()

    @contextmanager
    def collect_metrics():
        metrics = Counter()
        first_job_id = run_marker_job() + 1
        yield metrics
        stage_ids = {
            stage_id
            for job_id in range(first_job_id, run_marker_job())
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
        for stage in map(
            context.statusStore().lastStageAttempt,
            filter(tracker.getStageInfo, stage_ids),
        ):
            metrics.update(
                read=stage.inputRecords(),
                shuffled=stage.shuffleWriteRecords(),
                written=stage.outputRecords(),
            )
            metrics.update(
                shuffled_bytes=stage.shuffleWriteBytes(),
                buffered_bytes=stage.peakExecutionMemory(),
            )

    return collect_metrics


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])
