"""Load and query the warehouse, watch a folder, or run one job on an extract folder."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, date, datetime
from typing import get_args

from pyspark.sql import DataFrame

from wardledger.catalog import JOBS
from wardledger.config import load_sources_config
from wardledger.files import write_parquet
from wardledger.plans.intake.databases import land_hospitals
from wardledger.plans.warehouse.load import load_warehouse
from wardledger.plans.warehouse.model import Warehouse
from wardledger.plans.warehouse.reports import summarize_tables
from wardledger.session import build_session
from wardledger.sources.hospitals import get_claim_file_markers
from wardledger.streaming.claims import start_claims_intake
from wardledger.streaming.live import STREAMS, start_stream

Job = Callable[..., DataFrame]

_COMMON_OPTIONS = {
    "--sources": {"required": True, "help": "a TOML file that describes the sources"},
    "--location": {"required": True, "help": "the warehouse folder"},
    "--data": {"required": True, "help": "the folder of input tables"},
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the run date; by default today in UTC",
    },
    "--every": {
        "help": 'an interval such as "1 minute"; without it, catch up once and stop'
    },
    "--output": {
        "help": "a new folder for the result as Parquet; without it, the first rows are shown"
    },
}


def _load(arguments: argparse.Namespace) -> None:
    """Load the warehouse from the hospitals' systems."""
    sources = load_sources_config(arguments.sources)
    spark = build_session(arguments.master)
    load_warehouse(
        spark, sources, arguments.location, arguments.as_of or datetime.now(UTC).date()
    )
    summarize_tables(Warehouse(spark, arguments.location)).show(truncate=False)


def _land(arguments: argparse.Namespace) -> None:
    """Copy the hospitals' tables to Parquet."""
    hospitals = load_sources_config(arguments.sources).hospitals
    date_range = (arguments.first_day, arguments.last_day)
    land_hospitals(
        build_session(arguments.master), hospitals, arguments.folder, *date_range
    ).show(truncate=False)


def _query(arguments: argparse.Namespace) -> None:
    """Run Spark SQL on the tables of the star schema."""
    warehouse = _open_warehouse(arguments)
    warehouse.create_views()
    _write_or_show(warehouse.spark.sql(arguments.statement), arguments.output)


def _watch(arguments: argparse.Namespace) -> None:
    """Keep a table current from the Parquet files that arrive in a folder."""
    start_stream(
        arguments.table, arguments.folder, _open_warehouse(arguments), arguments.every
    ).awaitTermination()


def _watch_claims(arguments: argparse.Namespace) -> None:
    """Append the files that arrive in the claims folder to claim_records."""
    sources = load_sources_config(arguments.sources)
    options = {
        "markers": get_claim_file_markers(sources.hospitals),
        "multiline": sources.multiline_claims,
    }
    start_claims_intake(
        sources.claims_folder, _open_warehouse(arguments), arguments.every, **options
    ).awaitTermination()


def _run(arguments: argparse.Namespace) -> None:
    """Run one job on an extract folder."""
    job = arguments.job
    options = {
        option.name: getattr(arguments, option.name) for option in _get_job_options(job)
    }
    _write_or_show(
        job(build_session(arguments.master), arguments.data, **options),
        arguments.output,
    )


def _open_warehouse(arguments: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(arguments.master), arguments.location)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        write_parquet(df, output_path)
    else:
        df.show(truncate=40)


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading Spark session and input directory."""
    return list(inspect.signature(job).parameters.values())[2:]


def _add_command(
    subparsers: argparse._SubParsersAction, name: str, handler: Callable, *options: str
) -> argparse.ArgumentParser:
    """Add a subcommand with the given common options, using the handler's docstring as its help text."""
    description = inspect.getdoc(handler)
    summary = description.splitlines()[0].replace("%", "%%")
    parser = subparsers.add_parser(name, help=summary, description=description)
    parser.set_defaults(action=handler)
    for option in options:
        parser.add_argument(option, **_COMMON_OPTIONS[option])
    return parser


def _add_job(subparsers: argparse._SubParsersAction, job: Job) -> None:
    parser = _add_command(subparsers, job.__name__, job, "--data", "--output")
    parser.set_defaults(action=_run, job=job)
    for option in _get_job_options(job):
        option_type = (get_args(option.annotation) or [option.annotation])[0]
        kwargs_by_type = {
            bool: {"action": argparse.BooleanOptionalAction},
            date: {"type": date.fromisoformat},
        }
        parser.add_argument(
            f"--{option.name.replace('_', '-')}",
            default=option.default,
            help=f"default: {option.default}",
            **kwargs_by_type.get(option_type, {"type": option_type}),
        )


def _add_jobs(parser: argparse.ArgumentParser, jobs: Iterable[Job]) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        _add_job(subparsers, job)


def _create_base_parser(name: str, description: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=name, description=description)
    parser.add_argument(
        "--master",
        help="a Spark master such as local[*]; leave unset under spark-submit",
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = _create_base_parser("wardledger", __doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    _add_command(subparsers, "load", _load, "--sources", "--location", "--as-of")

    land = _add_command(subparsers, "land", _land, "--sources")
    land.add_argument("--folder", required=True, help="a new folder for the copies")
    land.add_argument(
        "--first-day",
        type=date.fromisoformat,
        help="leave out transactions served before this day",
    )
    land.add_argument(
        "--last-day",
        type=date.fromisoformat,
        help="leave out transactions served after this day",
    )

    query = _add_command(subparsers, "query", _query, "--location", "--output")
    query.add_argument(
        "statement", help="for example: SELECT sum(amount) FROM fact_transactions"
    )

    watch = _add_command(subparsers, "watch", _watch, "--location", "--every")
    watch.add_argument("table", choices=STREAMS)
    watch.add_argument("--folder", required=True, help="the folder to watch")

    _add_command(
        subparsers, "watch-claims", _watch_claims, "--sources", "--location", "--every"
    )

    _add_jobs(_add_command(subparsers, "run", _run), JOBS.values())
    return parser


def _execute(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardledger").setLevel(logging.INFO)
    arguments.action(arguments)


def run_jobs_cli(
    jobs: Iterable[Job],
    program: str,
    description: str,
    argv: Sequence[str] | None = None,
) -> None:
    """Run a CLI like `wardledger run` for jobs that are not in the catalog."""
    parser = _create_base_parser(program, description)
    _add_jobs(parser, jobs)
    _execute(parser, argv)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate, so the process exits with a non-zero status on failure."""
    _execute(_build_parser(), argv)
