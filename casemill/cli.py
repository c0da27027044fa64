"""CLI entry point: `python -m casemill COMMAND`. Exits with 3 if an agency fails a quality gate or health check."""

import argparse
import inspect
import logging
import typing
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from casemill.catalog import discover_jobs
from casemill.plans.batch.layers import run_batch
from casemill.plans.bronze.county_lists import load_county_lists
from casemill.plans.bronze.ingest import ALL_FORMATS, decode_content, ingest_folder
from casemill.plans.cash_aid.enrollment import publish_cash_aid
from casemill.plans.cash_aid.sheets import ingest_cash_aid
from casemill.plans.gold.jobs import dim_county_upsert
from casemill.plans.gold.restatements import RestatedGold
from casemill.plans.gold.star import Sources
from casemill.plans.monitoring.jobs import monitoring_health_run
from casemill.plans.silver import warehouse
from casemill.plans.silver.publish import publish_silver
from casemill.schemas import SILVER
from casemill.session import build_session
from casemill.sources.feeds import Feed
from casemill.sources.landing import XLS, XLSX, is_ingestible_file, read_landing_folder
from casemill.sources.store import list_superseded_folders
from casemill.sources.tables import read_path, read_table, resolve_table_path
from casemill.streaming.alerts import FailureAlerts
from casemill.streaming.bronze import BronzeIngestion
from casemill.streaming.caseload import LatestCaseload
from casemill.streaming.consumers import run_consumer
from casemill.streaming.timeliness import TimelinessRates
from casemill.vocabulary import CASH_AID, COUNTY_LIST, FAIL, REPORT_DATASETS

EXIT_QUARANTINED = 3

STREAMS = {
    "bronze": BronzeIngestion,
    "caseload": LatestCaseload,
    "timeliness": TimelinessRates,
    "alerts": FailureAlerts,
}

ARGUMENTS = {
    "job": {
        "choices": discover_jobs(),
        "metavar": "JOB",
        "help": "a name from `casemill jobs`",
    },
    "dataset": {"choices": REPORT_DATASETS},
    "stream": {"choices": STREAMS},
    "output": {"help": "path of a stored table, report or release"},
    "--data": {"required": True, "help": "folder of the input tables"},
    "--out": {"required": True, "help": "folder to store tables and reports in"},
    "--landing": {
        "required": True,
        "help": "folder of delivered files, as <dataset>/<agency_id>/<file>",
    },
    "--bronze": {"required": True, "help": "path of the Bronze table"},
    "--silver": {"required": True, "help": "path of the Silver table"},
    "--report": {"required": True, "help": "path of the validation report"},
    "--feed": {"required": True, "help": "folder to which Parquet files are added"},
    "--month": {"required": True, "help": "the month to check, as YYYY-MM"},
    "--run-id": {
        "required": True,
        "type": int,
        "help": "repeat it to resume a stopped run",
    },
    "--program": {
        "default": "",
        "help": "the program's name, if sheet names, titles and headers carry it",
    },
    "--restore-months": {
        "action": "store_true",
        "help": "take missing months from file names",
    },
    "--county-edits": {
        "action": "store_true",
        "help": "apply county_changes, and keep county keys between builds",
    },
    "--files-per-batch": {"type": int, "help": "at most this many files in one batch"},
    "--every": {
        "help": "keep running, and look for new files this often, such as '5 minutes'"
    },
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a parameter of the job",
    },
    "--save": {
        "help": "write the result to this new Parquet folder instead of showing its first rows"
    },
}


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a job by name."""
    job = discover_jobs()[args.job]
    result_df = job(spark, args.data, **_parse_job_parameters(job, args.set))
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=40)


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest a landing folder of CSV and Excel files into Bronze."""
    result = ingest_folder(
        spark, args.dataset, args.landing, args.out, program=args.program
    )
    print(
        f"{result.rows.count()} rows ingested, {result.rejected.count()} files rejected"
    )


def counties(spark: SparkSession, args: Namespace) -> None:
    """Load the county lists from a landing folder."""
    files_df = read_landing_folder(
        spark, args.landing, COUNTY_LIST, is_ingestible_file(*ALL_FORMATS)
    )
    records_df = load_county_lists(decode_content(files_df), args.out)
    records_df.groupBy("status").count().show()


def silver(spark: SparkSession, args: Namespace) -> bool:
    """Validate Bronze data and publish it to Silver for agencies that pass the quality gate."""
    paths = (args.bronze, args.silver, args.report, args.data)
    result = publish_silver(
        spark, args.dataset, *paths, args.program, args.restore_months
    )
    return result.gate.warn_if_blocked() > 0


def stage(spark: SparkSession, args: Namespace) -> None:
    """Add a published Silver table to the staged history."""
    silver_df = read_path(spark, args.silver, SILVER[args.dataset])
    warehouse.stage(
        silver_df,
        args.dataset,
        resolve_table_path(spark, args.data, f"{args.dataset}_staged"),
    )


def gold(spark: SparkSession, args: Namespace) -> bool:
    """Rebuild the star schema from the latest staged loads and publish agencies that pass the quality gate."""
    sources = Sources.staged(spark, args.data)
    if args.county_edits:
        sources = sources._replace(
            counties=dim_county_upsert(spark, args.data, args.out)
        )
    return RestatedGold(spark, args.out).refresh(sources).gate.warn_if_blocked() > 0


def batch(spark: SparkSession, args: Namespace) -> bool:
    """Run the Bronze, Silver and Gold pipeline on a landing folder."""
    files_df = read_landing_folder(
        spark, args.landing, args.dataset, is_ingestible_file(*ALL_FORMATS)
    )
    result = run_batch(
        files_df,
        args.dataset,
        args.data,
        args.out,
        str(args.run_id),
        args.program,
        ALL_FORMATS,
    )
    print(
        f"{result.rejected_files} files rejected, {result.blocked_agencies} agencies blocked"
    )
    return result.blocked_agencies > 0


def monitor(spark: SparkSession, args: Namespace) -> bool:
    """Run the health checks for a month and record the results."""
    findings_df = monitoring_health_run(
        spark, args.data, args.out, args.month, args.run_id
    )
    findings_df.groupBy("check_name", "status").count().orderBy(
        "check_name", "status"
    ).show(50, truncate=False)
    return not findings_df.filter(col("status") == FAIL).isEmpty()


def stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a streaming table from its Parquet feed."""
    run_consumer(
        spark,
        STREAMS[args.stream],
        Feed(args.feed, args.files_per_batch),
        args.out,
        args.every,
    )


def cash_aid(spark: SparkSession, args: Namespace) -> None:
    """Ingest cash-aid workbooks from a landing folder and publish the county summary and monthly trend."""
    counties_df = read_table(spark, args.data, "county_reference")
    workbooks_df = read_landing_folder(
        spark, args.landing, CASH_AID, is_ingestible_file(XLS, XLSX)
    )
    result = ingest_cash_aid(workbooks_df, counties_df, args.out)
    publish_cash_aid(result.enrollment, counties_df, f"{args.out}/cash_aid_reports")
    print(
        f"{result.rejected.count()} files rejected, {result.left_out.count()} sheet rows left out"
    )


def superseded(spark: SparkSession, args: Namespace) -> None:
    """List the superseded folders of a stored output without deleting them."""
    for folder in list_superseded_folders(spark, args.output):
        print(folder)


COMMANDS = {
    run: ("job", "--data", "--set", "--save"),
    ingest: ("dataset", "--landing", "--out", "--program"),
    counties: ("--landing", "--out"),
    silver: (
        "dataset",
        "--bronze",
        "--silver",
        "--report",
        "--data",
        "--program",
        "--restore-months",
    ),
    stage: ("dataset", "--silver", "--data"),
    gold: ("--data", "--out", "--county-edits"),
    batch: ("dataset", "--landing", "--data", "--out", "--run-id", "--program"),
    monitor: ("--data", "--out", "--month", "--run-id"),
    stream: ("stream", "--feed", "--out", "--files-per-batch", "--every"),
    cash_aid: ("--landing", "--data", "--out"),
    superseded: ("output",),
}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in discover_jobs().items():
            print(
                f"{name}({', '.join(_get_optional_parameters(job))})\n    {job.__doc__.splitlines()[0]}"
            )
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("casemill").setLevel(logging.INFO)
    has_failures = args.handler(
        SparkSession.getActiveSession() or build_session(), args
    )
    return EXIT_QUARANTINED if has_failures else 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="casemill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="List all jobs with their parameters.")
    for handler, arguments in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def _get_optional_parameters(job: Callable) -> dict[str, type]:
    """Map each job parameter after the session and data folder to the type used to parse it."""
    parameters = list(inspect.signature(job).parameters.values())[2:]
    return {
        p.name: int if int in (p.annotation, *typing.get_args(p.annotation)) else str
        for p in parameters
    }


def _parse_job_parameters(job: Callable, settings: Sequence[str]) -> dict:
    param_types = _get_optional_parameters(job)
    raw_values = {
        name: value
        for name, _, value in (setting.partition("=") for setting in settings)
    }
    if unknown := raw_values.keys() - param_types.keys():
        raise SystemExit(
            f"{job.__name__} does not take {sorted(unknown)}; its parameters are {list(param_types)}"
        )
    return {name: param_types[name](value) for name, value in raw_values.items()}
