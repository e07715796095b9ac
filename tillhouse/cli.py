"""Load, check and query a sales warehouse from the command line."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.jobs import JOBS
from tillhouse.model import RAW_SALES
from tillhouse.operators.constraints import ConstraintViolation
from tillhouse.plans import daily, marts, quality, refresh, staging
from tillhouse.session import build_session
from tillhouse.sources.csv_folder import list_hidden_csv_files, read_lines, watch_lines
from tillhouse.sources.scratch import checkpoint_rows
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import read_published_warehouse
from tillhouse.streaming.loads import stage_files
from tillhouse.streaming.replay import run_available_now

_REPORT_INTERVAL_SECONDS = 60


def _show(rows: DataFrame, args: argparse.Namespace) -> None:
    rows.show(args.rows, truncate=False)


def audit(spark: SparkSession, args: argparse.Namespace) -> int:
    """Tell which files of a landing folder would load; the exit status is 1 if any is malformed."""
    files = checkpoint_rows(staging.audit_landing(read_lines(spark, args.landing)))
    files.groupBy("status").agg(F.count("*").alias("files")).orderBy("status").show()
    _show(files.orderBy(F.col("status") != "malformed", "file_name"), args)
    return 0 if files.filter("status = 'malformed'").isEmpty() else 1


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the raw table, the warehouse and the marts from a landing folder, in place of earlier ones."""
    store = TableStore(spark, args.warehouse)
    lines = read_lines(spark, args.landing)
    refresh.load_landing_folder(
        refresh.Load(store, args.load_id), lines, strict=args.strict
    )
    _show(store.read(quality.QUALITY_REPORT), args)


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring a loaded warehouse, its reports and its views up to date with new and corrected files."""
    store = TableStore(spark, args.warehouse)
    daily.merge_landing_folder(store, read_lines(spark, args.landing))
    _show(store.read(quality.QUALITY_REPORT), args)


def watch(spark: SparkSession, args: argparse.Namespace) -> int:
    """Append files to the raw table as they arrive; those whose names start with _ or . are only reported."""
    writer = stage_files(watch_lines(spark, args.landing), args.warehouse)
    reported = set()

    def report_hidden_files() -> None:
        for path in sorted(set(list_hidden_csv_files(spark, args.landing)) - reported):
            print(
                f"tillhouse: {path} is not staged; rename it, or use merge",
                file=sys.stderr,
            )
            reported.add(path)

    report_hidden_files()
    if args.once:
        run_available_now(writer)
    else:
        query = writer.trigger(processingTime=args.every).start()
        while not query.awaitTermination(_REPORT_INTERVAL_SECONDS):
            report_hidden_files()
    return 1 if reported else 0


def verify(spark: SparkSession, args: argparse.Namespace) -> int:
    """Print the size reports and quality checks of a warehouse; the exit status is 1 if a check fails."""
    store = TableStore(spark, args.warehouse)
    reports = quality.build_verification_reports(
        store.read(RAW_SALES.name), read_published_warehouse(store)
    )
    checks = reports[quality.QUALITY_REPORT] = checkpoint_rows(
        reports[quality.QUALITY_REPORT]
    )
    for report in reports.values():
        _show(report, args)
    return 0 if checks.filter("status = 'FAIL'").isEmpty() else 1


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query against a warehouse's raw, dw and mart namespaces."""
    marts.publish_views(TableStore(spark, args.warehouse, args.release))
    _show(spark.sql(args.query), args)


def unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that recent releases do not need. Run it while no load is in progress or waiting to resume."""
    for folder in TableStore(spark, args.warehouse).unused_folders(args.keep):
        print(folder)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the ready-made jobs on a data folder."""
    options = {"output_dir": args.output} if args.output else {}
    _show(JOBS[args.job](spark, args.data_dir, **options), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not give one"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows of a result to print"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(action, *arguments: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(action=action)
        for argument in arguments:
            added.add_argument(argument)
        return added

    command(audit, "landing")
    loading = command(load, "landing", "warehouse")
    loading.add_argument(
        "--strict",
        action="store_true",
        help="refuse the load instead of quarantining faults",
    )
    loading.add_argument(
        "--load-id",
        help="name the load, so that it resumes when run again on the same files",
    )
    command(merge, "landing", "warehouse")
    watching = command(watch, "landing", "warehouse")
    watching.add_argument(
        "--once",
        action="store_true",
        help="stop when all files that have arrived are staged",
    )
    watching.add_argument(
        "--every", default="1 minute", help="how often to look for new files"
    )
    command(verify, "warehouse")
    command(sql, "warehouse", "query").add_argument(
        "--release", type=int, help="query an earlier release"
    )
    command(unused, "warehouse").add_argument(
        "--keep", type=int, default=3, help="how many releases to keep"
    )
    command(run, "job", "data_dir").add_argument(
        "--output", help="where a job that writes tables puts them"
    )
    commands.add_parser("jobs", help="List the ready-made jobs.").set_defaults(
        action=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and give its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.action is None:
        for name, job in JOBS.items():
            print(f"{name:38} {job.__doc__}")
        return 0
    if args.action is run and args.job not in JOBS:
        parser.error(f"there is no job {args.job}; see 'tillhouse jobs'")
    if (
        args.action is run
        and args.output
        and "output_dir" not in inspect.signature(JOBS[args.job]).parameters
    ):
        parser.error(f"{args.job} writes no tables")
    if malformed := [setting for setting in args.conf if "=" not in setting]:
        parser.error(f"--conf needs KEY=VALUE, not {malformed[0]}")

    settings = dict(setting.split("=", 1) for setting in args.conf)
    spark = SparkSession.getActiveSession() or build_session(args.master, settings)
    try:
        return args.action(spark, args) or 0
    except (refresh.LoadRefused, ConstraintViolation) as refusal:
        print(f"tillhouse: {refusal}", file=sys.stderr)
        return 1
