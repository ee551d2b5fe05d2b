"""Command-line interface: ``lowtide JOB --data FOLDER [--store FOLDER] ...``."""

import argparse
import inspect
import logging
import time
from collections.abc import Sequence
from dataclasses import fields
from datetime import date
from decimal import Decimal, InvalidOperation

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lowtide.catalog import discover_jobs
from lowtide.operators.constraints import ConstraintError
from lowtide.settings import DEFAULTS, Settings
from lowtide.sinks.store import Store

log = logging.getLogger(__name__)


def number(text: str) -> Decimal:
    """Parse a ``Decimal``, raising ``ValueError`` on invalid input so that argparse reports it."""
    try:
        return Decimal(text)
    except InvalidOperation as error:
        raise ValueError(text) from error


def edges(text: str) -> tuple[Decimal, ...]:
    """Parse a comma-separated list of strictly increasing numbers, one per pullback edge."""
    values = tuple(map(number, text.split(",")))
    if len(values) != len(DEFAULTS.pullback_edges) or list(values) != sorted(
        set(values)
    ):
        raise ValueError(text)
    return values


_SETTING_OPTIONS = {
    "start_date": (date.fromisoformat, "first day of price history"),
    "price_date": (date.fromisoformat, "trading day to screen"),
    "period_end": (date.fromisoformat, "end of the fiscal year to screen"),
    "min_price": (number, "a close at or below this marks a penny stock"),
    "max_rsi": (number, "highest RSI of a candidate"),
    "min_pullback_pct": (number, "least fall of a candidate from its 52-week high"),
    "pullback_edges": (
        edges,
        "four percentages, separated by commas, at which the pullback categories change",
    ),
    "banned_characters": (str, "symbols with one of these are kept out of the master"),
    "holdout_date": (
        date.fromisoformat,
        "first day that models score rather than learn from",
    ),
    "jdbc_url": (str, "database that database_publish reloads"),
    "jdbc_chunk_size": (int, "rows per round trip to that database"),
    "jdbc_connections": (int, "tasks that may write to that database at once"),
    "target_store_dir": (str, "second store that rekeyed_publish fills"),
    "stream_interval": (
        str,
        "keep a stream running and poll this often, such as '1 minute'",
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, plus ``read``, ``sql`` and ``status`` for inspecting a store."""
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--where",
        metavar="CONDITION",
        help="keep only result rows that meet this SQL condition",
    )
    output_parser.add_argument(
        "--output", metavar="FOLDER", help="write the whole result to this new folder"
    )
    output_parser.add_argument(
        "--format",
        choices=("parquet", "csv", "json"),
        default="parquet",
        help="of --output",
    )
    output_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print without --output",
    )

    job_parser = argparse.ArgumentParser(add_help=False)
    job_parser.add_argument(
        "--data", required=True, metavar="FOLDER", help="where the landed tables lie"
    )
    job_parser.add_argument(
        "--store", dest="store_dir", metavar="FOLDER", help="where tables are published"
    )
    for name, (parse, base_help) in _SETTING_OPTIONS.items():
        default = getattr(DEFAULTS, name)
        help_text = base_help if default is None else f"{base_help} (default {default})"
        job_parser.add_argument(
            f"--{name.replace('_', '-')}", type=parse, default=default, help=help_text
        )

    store_parser = argparse.ArgumentParser(add_help=False)
    store_parser.add_argument(
        "--store", required=True, metavar="FOLDER", help="where tables are published"
    )

    parser = argparse.ArgumentParser(
        prog="lowtide",
        description="Load market data and screen it for oversold stocks.",
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job).replace("``", "")
        command = commands.add_parser(
            name,
            parents=[job_parser, output_parser],
            help=doc.splitlines()[0],
            description=doc,
        )
        command.set_defaults(action=_run_job, job=job)
    read = commands.add_parser(
        "read",
        parents=[store_parser, output_parser],
        help="Show or export one published table.",
    )
    read.add_argument("table")
    read.set_defaults(action=_read_table)
    sql = commands.add_parser(
        "sql",
        parents=[store_parser, output_parser],
        help="Run a Spark SQL query on the published tables.",
    )
    sql.add_argument("query")
    sql.set_defaults(action=_run_sql)
    status = commands.add_parser(
        "status",
        parents=[store_parser],
        help="List a store's tables, counts and unused folders.",
    )
    status.set_defaults(action=_print_status)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in a Spark session configured by the environment."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lowtide").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"lowtide {options.command}").getOrCreate()
    try:
        options.action(spark, options)
    except (AnalysisException, ConstraintError) as error:
        raise SystemExit(f"{options.command} failed: {error}") from error


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    start_time = time.perf_counter()
    settings = Settings(
        **{setting.name: getattr(options, setting.name) for setting in fields(Settings)}
    )
    _write_or_show(options.job(spark, options.data, settings), options)
    log.info("%s took %.1f s", options.command, time.perf_counter() - start_time)


def _read_table(spark: SparkSession, options: argparse.Namespace) -> None:
    snapshot = Store(spark, options.store).snapshot()
    if options.table not in snapshot.manifest.tables:
        raise SystemExit(
            f"No table {options.table}; the store has {sorted(snapshot.manifest.tables)}"
        )
    _write_or_show(snapshot.read(snapshot.table(options.table)), options)


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    Store(spark, options.store).snapshot().create_views()
    _write_or_show(spark.sql(options.query), options)


def _print_status(spark: SparkSession, options: argparse.Namespace) -> None:
    store = Store(spark, options.store)
    snapshot = store.snapshot()
    print("version", snapshot.manifest.version)
    for name, count in snapshot.manifest.counts.items():
        print("count", name, count)
    for name in sorted(snapshot.manifest.tables):
        print("table", name, *snapshot.folders(snapshot.table(name)))
    for folder in store.unused_folders():
        print("unused", folder)


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.where:
        df = df.where(options.where)
    if options.output:
        df.write.save(options.output, format=options.format, header=True, escape='"')
    else:
        df.show(options.show, truncate=40)
