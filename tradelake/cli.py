"""Run the jobs of a bronze, silver and gold lake of monthly export declarations."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tradelake.jobs import (
    bronze,
    catalog,
    conversion,
    deliveries,
    discovery,
    gold,
    maintenance,
    quality,
    run,
    silver,
)
from tradelake.jobs.ingest import SAMPLE_ROWS, list_source
from tradelake.jobs.repair import repair_amounts
from tradelake.jobs.report import deliver_report, fact_freshness
from tradelake.jobs.run_log import GOLD, QUALITY, SILVER
from tradelake.lake import Lake, validate_months
from tradelake.plans.registry import get_analysis_queries, named_queries
from tradelake.schema import (
    BRONZE_LINES_SCHEMA,
    DELIVERED_LINES_SCHEMA,
    MissingColumnsError,
)
from tradelake.session import build_session
from tradelake.sources.folders import read_files
from tradelake.streaming import lines, totals
from tradelake.streaming.files import watch_landing
from tradelake.streaming.runner import watch_folder

MAX_DISPLAY_ROWS = 100

STREAMING_JOBS = {
    "silver": (lines.keep_silver, BRONZE_LINES_SCHEMA),
    "silver-unique": (lines.keep_silver_unique, BRONZE_LINES_SCHEMA),
    "deliveries": (lines.keep_newest_deliveries, DELIVERED_LINES_SCHEMA),
    "quality": (totals.keep_quality_records, BRONZE_LINES_SCHEMA),
    "companies": (totals.keep_company_totals, BRONZE_LINES_SCHEMA),
    "alerts": (totals.keep_concentration_alerts, BRONZE_LINES_SCHEMA),
}


def month(text: str) -> str:
    """Validate a ``YYYYMM`` argument."""
    return validate_months([text])[0]


ARGUMENTS = {
    "months": {
        "nargs": "*",
        "type": month,
        "metavar": "YYYYMM",
        "help": "default: all months",
    },
    "source": {"help": "a workbook or a folder of them"},
    "rows": {"help": "a Parquet table of lines"},
    "statement": {"help": "Spark SQL over silver and the gold tables"},
    "job": {"choices": STREAMING_JOBS},
    "name": {
        "choices": named_queries(),
        "metavar": "name",
        "help": "a named query; `queries` lists them",
    },
    "analysis": {
        "choices": get_analysis_queries(),
        "metavar": "analysis",
        "help": "one of: %(choices)s",
    },
    "data_dir": {"help": "the folder of a snapshot's Parquet tables"},
    "--landing": {"help": "the landing folder; default: `incoming` in the lake"},
    "--by-checksum": {
        "action": "store_true",
        "help": "know files by content: skip copies, take corrections",
    },
    "--every": {
        "help": "keep running at this interval, such as '1 minute'; default: stop when caught up"
    },
    "--keep-samples": {"action": "store_true", "help": "write a preview of each sheet"},
    "--sample-rows": {
        "type": int,
        "default": SAMPLE_ROWS,
        "help": "data rows to sample per sheet",
    },
    "--max-bad-share": {
        "type": float,
        "default": quality.MAX_INVALID_RATIO,
        "help": "faulty lines a month may have",
    },
    "--rows-per-file": {"type": int, "default": maintenance.ROWS_PER_FILE},
    "--lenient-products": {
        "action": "store_true",
        "help": "value products by all numbers in the raw amount",
    },
    "--output": {
        "help": "write the whole result to this new Parquet folder instead of showing its first rows"
    },
}

COMMANDS: dict[str, tuple[Callable, Sequence[str]]] = {}


def command(name: str, *arguments: str) -> Callable:
    """Register a subcommand handler that takes a lake and the given ``ARGUMENTS``; its docstring is the help text."""

    def register(handler: Callable) -> Callable:
        COMMANDS[name] = (handler, arguments)
        return handler

    return register


@command("run", "--landing", "--by-checksum")
def _run(lake: Lake, landing: str | None, by_checksum: bool) -> list[str]:
    """Process new landing files through the bronze, silver, quality and gold stages."""
    return run.run_lake(lake, landing, by_checksum)


@command("watch", "--landing", "--every")
def _watch(lake: Lake, landing: str | None, every: str | None) -> None:
    """Run the same pipeline as `run`, streaming from the landing folder."""
    watch_landing(lake, landing, every)


@command("resume")
def _resume(lake: Lake) -> dict[str, str]:
    """Resume the months left incomplete by an interrupted run."""
    return run.resume(lake)


@command("discover", "--landing", "--output")
def _discover(lake: Lake, landing: str | None) -> DataFrame:
    """List the landing files that have not been ingested."""
    return discovery.build_ingest_queue(
        lake.spark, landing or lake.landing, lake.file_index.read()
    ).sort("queue_no")


@command("checksums", "--landing", "--output")
def _checksums(lake: Lake, landing: str | None) -> DataFrame:
    """Classify landing files by checksum as known, copied, changed or new."""
    files_df = read_files(discovery.list_landing(lake.spark, landing or lake.landing))
    return discovery.classify_by_checksum(
        discovery.fingerprint_files(files_df), lake.file_index.read()
    )


@command("ingest", "source", "--keep-samples", "--sample-rows", "--output")
def _ingest(lake: Lake, source: str, keep_samples: bool, sample_rows: int) -> DataFrame:
    """Ingest workbooks into bronze."""
    return run.ingest(lake, source, keep_samples, sample_rows)


@command("convert", "source", "--output")
def _convert(lake: Lake, source: str) -> DataFrame:
    """Convert new and changed workbooks to pipe-delimited text."""
    return conversion.convert_workbooks(lake, list_source(lake, source))


@command("sheets", "source", "--output")
def _sheets(lake: Lake, source: str) -> DataFrame:
    """Load every sheet of the workbooks, not only the first, into a row table."""
    return bronze.load_sheets(lake, list_source(lake, source))


@command("silver", "months")
def _silver(lake: Lake, months: list[str]) -> dict[str, int]:
    """Rebuild monthly silver partitions from their bronze folders."""
    return run.run_stage(lake, SILVER, months or None)


@command("load", "rows", "months")
def _load(lake: Lake, rows: str, months: list[str]) -> dict[str, int]:
    """Rebuild monthly silver partitions from a table of bronze rows."""
    return silver.load_lines(lake, lake.spark.read.parquet(rows), months or None)


@command("redeliver", "rows")
def _redeliver(lake: Lake, rows: str) -> list[str]:
    """Overwrite redelivered months in silver and gold."""
    return deliveries.redeliver(lake, lake.spark.read.parquet(rows))


@command("merge", "rows", "--output")
def _merge(lake: Lake, rows: str) -> DataFrame:
    """Insert lines that are not yet in their monthly silver partition."""
    return deliveries.merge_with_summary(lake, lake.spark.read.parquet(rows))


@command("stream", "job", "rows", "--every")
def _stream(lake: Lake, job: str, rows: str, every: str | None) -> None:
    """Run a streaming job over the Parquet files of lines that arrive in a folder."""
    run_job, schema = STREAMING_JOBS[job]
    run_job(lake, watch_folder(lake.spark, rows, schema), every)


@command("quality", "months")
def _quality(lake: Lake, months: list[str]) -> dict[str, dict]:
    """Compute and write data quality metrics for monthly silver partitions."""
    return run.run_stage(lake, QUALITY, months or None)


@command("gate", "months", "--max-bad-share", "--output")
def _gate(lake: Lake, months: list[str], max_bad_share: float) -> DataFrame:
    """Quarantine invalid lines and publish totals for the months that pass the quality gate."""
    return quality.apply_quality_gate(
        lake, lake.silver.read(months or None), max_bad_share
    )


@command("gold", "months")
def _gold(lake: Lake, months: list[str]) -> dict:
    """Rebuild gold, or refresh only the given months."""
    return run.run_stage(lake, GOLD, months or None)


@command("reconcile", "--output")
def _reconcile(lake: Lake) -> DataFrame:
    """Find the months in which gold is missing or does not match silver."""
    return gold.reconcile_gold(lake)


@command("freshness", "--output")
def _freshness(lake: Lake) -> DataFrame:
    """Show the reporting month and which gold fact tables are stale."""
    return fact_freshness(lake)


@command("columns", "--output")
def _columns(lake: Lake) -> DataFrame:
    """Profile silver's extra source columns by month."""
    return catalog.profile_extra_columns(lake)


@command("repair", "--output")
def _repair(lake: Lake) -> DataFrame:
    """Correct silver's amounts for decimal commas and stray text, restate gold, and list the changes."""
    return repair_amounts(lake)


@command("dedupe")
def _dedupe(lake: Lake) -> dict[str, int]:
    """Write a deduplicated copy of silver."""
    return {"rows_written": maintenance.dedupe_lines(lake, lake.silver.read()).count()}


@command("names", "months", "--output")
def _names(lake: Lake, months: list[str]) -> DataFrame:
    """Upsert exporter names from monthly silver partitions into the latest-name dimension."""
    return maintenance.upsert_names(lake, lake.silver.read(months or None))


@command("compact", "months", "--rows-per-file")
def _compact(lake: Lake, months: list[str], rows_per_file: int) -> list[str]:
    """Compact small files in monthly silver partitions."""
    return maintenance.compact_silver(lake, months or None, rows_per_file)


@command("report", "--lenient-products", "--output")
def _report(lake: Lake, lenient_products: bool) -> DataFrame:
    """Write the client's report."""
    return deliver_report(lake, lenient_products).sort("section", "rank_no")


@command("sql", "statement", "--output")
def _sql(lake: Lake, statement: str) -> DataFrame:
    """Run a SQL statement against silver and gold."""
    return catalog.run_sql(lake, statement)


@command("analyze", "analysis", "--output")
def _analyze(lake: Lake, analysis: str) -> DataFrame:
    """Run a report, audit or model over the lake's silver and gold."""
    return get_analysis_queries()[analysis](lake.spark, lake)


@command("queries")
def _queries(_lake: Lake) -> dict[str, str]:
    """List the named queries."""
    return {name: query.__doc__ for name, query in named_queries().items()}


@command("query", "name", "data_dir", "--output")
def _query(lake: Lake, name: str, data_dir: str) -> DataFrame:
    """Run a named query on a snapshot of input tables without accessing the lake."""
    return named_queries()[name](lake.spark, data_dir)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tradelake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(function=handler)
        subparser.add_argument(
            "--lake",
            default="lake",
            help="the lake's root folder or URI; default: ./lake",
        )
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, reusing the active SparkSession if there is one."""
    parser = _parser()
    options = vars(parser.parse_args(argv))
    handler = options.pop("function")
    root = options.pop("lake")
    output = options.pop("output", None)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        result = handler(
            Lake(SparkSession.getActiveSession() or build_session(), root), **options
        )
    except (FileNotFoundError, MissingColumnsError) as error:
        parser.exit(1, f"tradelake: {error}\n")
    if isinstance(result, DataFrame) and output:
        result.write.parquet(output)
    elif isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    elif result is not None:
        print(json.dumps(result, indent=2, ensure_ascii=False))
