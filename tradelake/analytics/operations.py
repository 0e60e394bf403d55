"""Reliability metrics for pipeline stages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.periods import month_key, to_utc_date


def summarize_stage_runs(stage_runs_df: DataFrame) -> DataFrame:
    """Summarize attempts, outcomes and successful run durations per stage and UTC start month.

    Duplicate log entries count once. ``bad_month_count`` counts attempts without a valid month argument.
    """
    succeeded = F.col("outcome") == "success"
    has_end_time = F.col("ended_at").isNotNull()
    duration_micros = F.when(
        succeeded, F.unix_micros("ended_at") - F.unix_micros("started_at")
    )
    return (
        stage_runs_df.distinct()
        .groupBy(
            "stage",
            F.trunc(to_utc_date(F.col("started_at")), "month").alias("run_month"),
        )
        .agg(
            F.count("*").alias("attempt_count"),
            F.count_if(F.col("outcome") == "failed").alias("failed_count"),
            F.count_if(~has_end_time).alias("unreported_count"),
            F.count_if(F.col("try_number") > 1).alias("retry_count"),
            F.count_if(month_key(F.col("month_arg")).isNull()).alias("bad_month_count"),
            (F.avg(duration_micros) / 1e6).alias("mean_seconds"),
            (F.max(duration_micros) / 1e6).alias("longest_seconds"),
        )
    )
