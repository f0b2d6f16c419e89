"""Command-line interface with one subcommand per job, plus ``query`` for named queries."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from demandloom.jobs import foundation, mart, validation, workdays
from demandloom.plans.catalog import QUERIES
from demandloom.session import build_session
from demandloom.sources.landing import Month, read_landing
from demandloom.sources.mart_table import MartTable
from demandloom.sources.store import StorePaths
from demandloom.streaming.foundation import start_load
from demandloom.streaming.mart import start_refresh
from demandloom.streaming.runner import StreamConfig

_MART_LOADERS = {
    "pending": mart.load_pending_runs,
    "skipped": mart.load_skipped_runs,
    "missing": mart.load_missing_runs,
}
_PARAMETER_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    int: int,
    float: float,
}


def _parse_month(text: str) -> Month:
    first_day = date.fromisoformat(f"{text}-01")
    return Month(first_day.year, first_day.month)


_OPTIONS = {
    "landing": {
        "required": True,
        "action": "append",
        "help": "folder above etl_year=/...; batch jobs take several",
    },
    "day": {
        "type": date.fromisoformat,
        "action": "append",
        "help": "a delivery day; may be repeated (default: all)",
    },
    "month": {
        "type": _parse_month,
        "action": "append",
        "dest": "day",
        "metavar": "YYYY-MM",
        "help": "all days of a month",
    },
    "workdays": {
        "required": True,
        "help": "folder of the table of working days per mart run",
    },
    "store": {
        "required": True,
        "help": "folder of the carrier, run and quantity tables",
    },
    "mart": {"required": True, "help": "folder of the weekly mart"},
    "progress": {
        "help": "Parquet table of runs that count as loaded besides those in the mart"
    },
    "runs": {
        "choices": list(_MART_LOADERS),
        "default": "pending",
        "help": "which main runs to add (default: pending)",
    },
    "plant": {"help": "only this plant (default: all)"},
    "rebuild-stale": {
        "action": "store_true",
        "help": "also rebuild the loaded runs that the deliveries outdate",
    },
    "target": {
        "required": True,
        "help": "folder for the accepted and the quarantined records",
    },
    "calendar": {
        "required": True,
        "help": "fixed-width text file of the factory calendar",
    },
    "plant-reference": {
        "required": True,
        "help": "fixed-width text file that assigns calendars to plants",
    },
    "stocktakes": {"required": True, "help": "Parquet table of stocktake dates"},
    "as-of": {
        "type": date.fromisoformat,
        "help": "last day counted since the stocktake (default: today, UTC)",
    },
    "all-matches": {
        "action": "store_true",
        "help": "list an item once per period and usage of its plant's week",
    },
    "headers": {
        "required": True,
        "help": "folder in which files of run headers arrive and stay",
    },
    "checkpoint": {
        "required": True,
        "help": "shared folder in which the stream keeps its progress",
    },
    "interval": {
        "help": "keep running and look for files this often, such as '5 minutes' (default: catch up and end)"
    },
    "tables": {
        "required": True,
        "help": "a snapshot folder, or the store for a query that reads only its tables",
    },
    "output": {
        "help": "new folder for the whole result as Parquet (default: show the first rows)"
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and show or write its result."""
    options = _build_parser().parse_args(argv)
    result = options.run(build_session(f"demandloom {options.command}"), options)
    if getattr(options, "output", None):
        result.write.parquet(options.output)
    elif result is not None:
        result.show(truncate=False)


def _run_validate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Sort landed records into accepted and quarantined ones, and report each delivery's faults."""
    return validation.validate_feed(
        read_landing(spark, options.landing, options.day), options.target
    )


def _run_load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load deliveries into the carrier, run and quantity tables."""
    foundation.load_feed(
        spark, options.landing, StorePaths.under(options.store), options.day
    )


def _run_mart(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Add main runs to the weekly mart, and list them."""
    loader = _MART_LOADERS[options.runs]
    return loader(
        spark,
        StorePaths.under(options.store),
        options.mart,
        options.progress,
        options.plant,
    )


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load deliveries, bring the mart up to date, and list the runs that were built."""
    job_args = (
        spark,
        options.landing,
        StorePaths.under(options.store),
        options.mart,
        options.progress,
        options.day,
    )
    return mart.feed_to_mart(*job_args, rebuild_stale=options.rebuild_stale)


def _run_workdays(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Attach working days from the factory calendar to the mart's rows."""
    join_workdays = (
        workdays.list_workday_matches
        if options.all_matches
        else workdays.add_own_workdays
    )
    return join_workdays(
        MartTable(spark, options.mart).read(), *_get_calendar_args(options)
    )


def _run_daily(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load deliveries, bring the mart up to date, write the working days of the runs built, and list them."""
    table_paths = (
        options.landing,
        StorePaths.under(options.store),
        options.mart,
        options.workdays,
    )
    refresh_args = (options.progress, options.day, options.rebuild_stale)
    return workdays.feed_to_workdays(
        spark, *table_paths, *_get_calendar_args(options), *refresh_args
    )


def _get_calendar_args(
    options: argparse.Namespace,
) -> tuple[workdays.CalendarPaths, date]:
    paths = workdays.CalendarPaths(
        options.calendar, options.plant_reference, options.stocktakes
    )
    return paths, options.as_of or datetime.now(UTC).date()


def _run_stream_load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep the carrier, run and quantity tables current as feed files land."""
    if len(options.landing) > 1:
        raise SystemExit("A stream watches one landing folder.")
    stream_config = StreamConfig(options.checkpoint, options.interval)
    start_load(
        spark, options.landing[0], StorePaths.under(options.store), stream_config
    ).awaitTermination()


def _run_stream_mart(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep the weekly mart current as run headers arrive."""
    paths = StorePaths.under(options.store)
    stream_config = StreamConfig(options.checkpoint, options.interval)
    start_refresh(
        spark, options.headers, paths, options.mart, stream_config
    ).awaitTermination()


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a named query."""
    query = QUERIES[options.query]
    return query(
        spark,
        options.tables,
        **{p.name: getattr(options, p.name) for p in _get_query_parameters(query)},
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="demandloom", description="Material demand planning on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    feed_opts = ("landing", "day", "month")
    calendar_opts = ("calendar", "plant-reference", "stocktakes", "as-of")
    refresh_opts = (*feed_opts, "store", "mart", "progress", "rebuild-stale")
    _add_command(subparsers, "validate", _run_validate, *feed_opts, "target")
    _add_command(subparsers, "load", _run_load, *feed_opts, "store")
    _add_command(
        subparsers, "mart", _run_mart, "store", "mart", "progress", "runs", "plant"
    )
    _add_command(subparsers, "refresh", _run_refresh, *refresh_opts)
    _add_command(
        subparsers,
        "workdays",
        _run_workdays,
        "mart",
        *calendar_opts,
        "all-matches",
        "output",
    )
    _add_command(
        subparsers, "daily", _run_daily, *refresh_opts, *calendar_opts, "workdays"
    )
    _add_command(
        subparsers,
        "stream-load",
        _run_stream_load,
        "landing",
        "store",
        "checkpoint",
        "interval",
    )
    _add_command(
        subparsers,
        "stream-mart",
        _run_stream_mart,
        "headers",
        "store",
        "mart",
        "checkpoint",
        "interval",
    )

    query_parsers = _add_command(subparsers, "query", _run_query).add_subparsers(
        dest="query", required=True, metavar="NAME"
    )
    for name, query in QUERIES.items():
        subparser = _add_command(
            query_parsers, name, _run_query, "tables", "output", purpose=query.__doc__
        )
        for parameter in _get_query_parameters(query):
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_PARAMETER_PARSERS.get(parameter.annotation, str),
                default=parameter.default,
                help="default: %(default)s",
            )
    return parser


def _add_command(
    subparsers, name: str, handler: Callable, *options: str, purpose: str = ""
) -> argparse.ArgumentParser:
    subparser = subparsers.add_parser(
        name, help=purpose or handler.__doc__, description=purpose or handler.__doc__
    )
    for option in options:
        subparser.add_argument(f"--{option}", **_OPTIONS[option])
    subparser.set_defaults(run=handler)
    return subparser


def _get_query_parameters(query: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """Return a query's parameters, excluding the session and the input directory."""
    return list(inspect.signature(query).parameters.values())[2:]
