"""Command-line interface with one subcommand per job, intended for use by a scheduler."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ordermill.commands import COMMANDS
from ordermill.session import build_session
from ordermill.sinks.warehouse import Warehouse
from ordermill.sources.parquet import read_shop

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = (
    "ingest",
    "marts",
    "plans",
    "kpis",
    "changes",
    "quality",
    "streaming",
    "mining",
    "models",
    "devdata",
)

_MAX_DISPLAY_ROWS = 100


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    modules = [
        importlib.import_module(f"ordermill.{name}.queries") for name in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:30} {query.__doc__}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ordermill").setLevel(logging.INFO)
    spark = build_session(settings=dict(options.conf))
    if options.command == "query":
        result = discover_queries()[options.name](spark, options.data_dir)
    else:
        initial_snapshot = (
            read_shop(spark, options.opening) if options.opening else None
        )
        result = options.job(
            Warehouse(spark, options.warehouse, initial_snapshot), options
        )

    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--output", help="new folder for the whole result, as Parquet"
    )
    common_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        metavar="KEY=VALUE",
        help="a Spark setting, which wins over the recommended ones",
    )

    parser = argparse.ArgumentParser(prog="ordermill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for job, job_options in COMMANDS.items():
        job_parser = subparsers.add_parser(
            job.__name__, parents=[common_parser], help=job.__doc__
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument("warehouse", help="the warehouse's folder")
        job_parser.add_argument(
            "--opening", help="data folder that absent base tables start from"
        )
        for add_option in job_options:
            add_option(job_parser)

    subparsers.add_parser("list", help="List the named queries.")
    query_parser = subparsers.add_parser(
        "query", parents=[common_parser], help="Run a named query."
    )
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument(
        "data_dir", help="folder with shop_<entity> and raw_<entity> Parquet tables"
    )
    return parser


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value
