"""Load, validate and analyse GTFS timetables with Spark."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from transitloom.catalog import Job, all_jobs
from transitloom.plans.loading.refresh import compact, refresh_publishers
from transitloom.plans.reports.adhoc import run_sql
from transitloom.session import build_session, local_settings
from transitloom.sources.opening import open_raw
from transitloom.storage.store import Store, publish, publish_table
from transitloom.streaming import calls, deliveries
from transitloom.timetable.tables import open_timetable

_STREAMING_JOBS = {
    "feed_etl": deliveries.start_feed_etl,
    "current_feeds": deliveries.start_current_feeds,
    "weekly_deliveries": deliveries.start_weekly_deliveries,
    "stop_hourly_calls": calls.start_stop_hourly_calls,
    "orphan_calls": calls.start_orphan_calls,
    "route_service_span": lambda store, inbox, interval: calls.start_route_service_span(
        store, open_timetable(store.spark, inbox), inbox, interval
    ),
}
# For each job that validates feeds, the SQL predicate that matches result rows of failed feeds.
_FAILURE_CONDITIONS = {
    "feed_etl": "status != 'published'",
    "feed_folder_etl": "status != 'published'",
    "stream_feed_etl": "status != 'published'",
    "merge_regional_feeds": "status != 'published'",
    "integrity_gate": "NOT accepted",
    "archive_audit": "NOT accepted",
    "store_verify": "NOT passed",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="transitloom", description=__doc__)
    parser.add_argument(
        "--cores", type=int, help="run on this machine, with settings to suit"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler, *positionals: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    add_command("list", _list)
    run_parser = add_command("run", _run, "job", "source")
    run_parser.add_argument(
        "options", nargs="*", metavar="name=value", help="parameters of the job"
    )
    run_parser.add_argument(
        "--save", metavar="STORE", help="publish the result under the job's name"
    )
    sql_parser = add_command("sql", _sql, "store")
    sql_parser.add_argument("file", help="SQL statements, or - for standard input")
    sql_parser.add_argument(
        "--save", metavar="STORE", help="publish the n-th result as result_<n>"
    )
    add_command("refresh", _refresh, "landing", "store")
    add_command("compact", _compact, "store")
    follow_parser = add_command("follow", _follow)
    follow_parser.add_argument("stream", choices=_STREAMING_JOBS)
    follow_parser.add_argument("inbox")
    follow_parser.add_argument("store")
    follow_parser.add_argument(
        "--interval", help="keep running and look for files this often: '1 minute'"
    )
    return parser


def _list(_: argparse.Namespace) -> None:
    """List the available jobs."""
    for name, job in all_jobs().items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    """Run a job and print its first result rows. Exit with an error if a feed fails validation."""
    job = all_jobs().get(arguments.job)
    if job is None:
        sys.exit(f"There is no job {arguments.job}. The command 'list' shows them all.")
    options = dict(_parse_option(job, option) for option in arguments.options)
    result = job(_create_session(arguments), arguments.source, **options)
    if arguments.save:
        result = publish_table(result, arguments.job, arguments.save)
    result.show(arguments.rows, truncate=False)
    if (
        arguments.job in _FAILURE_CONDITIONS
        and not result.filter(_FAILURE_CONDITIONS[arguments.job]).isEmpty()
    ):
        sys.exit(
            "Some feeds failed. The table 'violations' at the job's output says why."
        )


def _sql(arguments: argparse.Namespace) -> None:
    """Run SQL statements against a store and print the first rows of each result."""
    script = (
        sys.stdin.read()
        if arguments.file == "-"
        else Path(arguments.file).read_text("utf-8")
    )
    spark = _create_session(arguments)
    results = run_sql(Store(spark, arguments.store).snapshot(), script)
    if arguments.save:
        tables = {f"result_{i}": df for i, df in enumerate(results, 1) if df.columns}
        publish(Store(spark, arguments.save), **tables)
    for result in results:
        result.show(arguments.rows, truncate=False)


def _refresh(arguments: argparse.Namespace) -> None:
    """Update a store with each publisher's latest accepted feed from a landing folder."""
    spark = _create_session(arguments)
    refresh_publishers(
        Store(spark, arguments.store), open_raw(spark, arguments.landing)
    )


def _compact(arguments: argparse.Namespace) -> None:
    """Compact a store's feeds into a single run and print the unreferenced run folders."""
    store = Store(_create_session(arguments), arguments.store)
    compact(store)
    print(*store.unused_runs(), sep="\n")


def _follow(arguments: argparse.Namespace) -> None:
    """Run a streaming job that updates a store as files arrive in an inbox folder."""
    store = Store(_create_session(arguments), arguments.store)
    _STREAMING_JOBS[arguments.stream](
        store, arguments.inbox, arguments.interval
    ).awaitTermination()


def _create_session(arguments: argparse.Namespace) -> SparkSession:
    return build_session(local_settings(arguments.cores) if arguments.cores else None)


def _parse_option(job: Job, option: str) -> tuple[str, object]:
    """Parse ``name=value``, converting the value to the type of the job parameter's default."""
    name, _, value = option.partition("=")
    parameters = dict(list(inspect.signature(job).parameters.items())[2:])
    if name not in parameters:
        sys.exit(
            f"{job.__name__} has no parameter {name}. It takes: {', '.join(parameters)}"
        )
    default = parameters[name].default
    if isinstance(default, date):
        return name, type(default).fromisoformat(value)
    return name, type(default)(value) if isinstance(default, int | float) else value
