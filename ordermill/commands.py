"""CLI subcommands that operate on a warehouse. Each returns a report DataFrame for display."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable, Mapping
from contextlib import AbstractContextManager, nullcontext
from datetime import date

from pyspark.sql import DataFrame

from ordermill.changes.history import get_history_table, update_history
from ordermill.devdata.generator import SyntheticDataGenerator
from ordermill.devdata.sampling import write_customer_sample
from ordermill.functions.calendar import Period
from ordermill.ingest import load as loads
from ordermill.ingest import quarantine
from ordermill.ingest.audits import find_invalid_records
from ordermill.ingest.deliveries import touched_drops
from ordermill.marts.build import MARTS, build_in_sequence, compute_mart_totals
from ordermill.marts.running_revenue import load_and_restate
from ordermill.marts.star import update_star_schema
from ordermill.model import CUSTOMERS, ENTITIES, PRODUCTS, Entity, Shop
from ordermill.plans.daily_run import run_daily, build_run_report
from ordermill.plans.dashboard import publish_dashboard
from ordermill.plans.mirror import mirror_report, mirror_tables, open_without_orphans
from ordermill.plans.named_tables import publish_to_catalog, read_reporting_tables
from ordermill.plans.publish import append_shop, get_configured_bulk_load, publish_shop
from ordermill.plans.seed import build_seed_report, seed_warehouse
from ordermill.plans.status import get_table_status
from ordermill.quality.copies import (
    column_totals,
    content_totals,
    key_integrity,
    row_counts,
)
from ordermill.quality.rules import run_rule_checks
from ordermill.sinks.catalog import MissingTableError
from ordermill.sinks.database import Database
from ordermill.sinks.exports import Export
from ordermill.sinks.warehouse import Warehouse
from ordermill.sources.drop_folder import read_drop_folders
from ordermill.sources.parquet import Feeds, read_feeds, exclude_days
from ordermill.streaming.jobs import JOBS, run_jobs

Option = Callable[[ArgumentParser], object]
Job = Callable[[Warehouse, Namespace], DataFrame]

COMMANDS: dict[Job, tuple[Option, ...]] = {}


def command(*options: Option) -> Callable[[Job], Job]:
    """Register the decorated function as a subcommand with the same name."""

    def decorator(job: Job) -> Job:
        COMMANDS[job] = options
        return job

    return decorator


def option(name: str, **settings) -> Option:
    return lambda parser: parser.add_argument(name, **settings)


def day_option(name: str, **settings) -> Option:
    return option(name, type=date.fromisoformat, metavar="YYYY-MM-DD", **settings)


def daily_files(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--csv", help="folder with <entity>.csv or <entity>/.../*.csv"
    )
    source_group.add_argument("--feeds", help="folder with raw_<entity>.parquet")
    day_option("--drop-date", help="the day of CSV files whose paths have none")(parser)


REFRESH_OPTION = option(
    "--refresh", action="store_true", help="rebuild marts whose sources changed"
)
TARGET = option("--target", required=True, help="folder to write to")
URL_OPTION = option("--url", required=True, help="JDBC URL of the database")


@command(daily_files, REFRESH_OPTION)
def run(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Load new and changed daily files, then build the six marts."""
    with _open_feeds_to_load(warehouse, options) as feeds:
        run_daily(warehouse, feeds, options.refresh)
    return build_run_report(warehouse)


_LOADERS_BY_MODE = {
    "strict": loads.load_feeds,
    "quarantine": quarantine.load_good_records,
    "restate": load_and_restate,
}


@command(daily_files, option("--mode", choices=_LOADERS_BY_MODE, default="strict"))
def load(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Load new and changed files in strict, quarantine or daily revenue restatement mode."""
    with _open_feeds_to_load(warehouse, options) as feeds:
        _LOADERS_BY_MODE[options.mode](warehouse, feeds)
    return loads.build_load_report(warehouse)


@command(daily_files)
def audit(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """List invalid records in new, changed and rejected files without loading anything."""
    pending_feeds = loads.get_pending_files(
        warehouse, _read_feeds(warehouse, options), lambda v: v.accepted
    )
    return find_invalid_records(warehouse, pending_feeds)


@command(daily_files)
def retry(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Retry rejected files after they are corrected or their missing parent rows arrive."""
    loaded_days = {
        entity: results_by_day.keys() - loads.get_rejected_days(results_by_day)
        for entity, results_by_day in loads.read_all_validation_results(
            warehouse
        ).items()
    }
    results = loads.retry_rejected_files(
        warehouse, _read_feeds(warehouse, options, skip_days=loaded_days)
    )
    return loads.build_validation_report(warehouse.spark, results)


@command()
def release(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Load quarantined records whose parent rows now exist, and count the remaining records."""
    quarantine.release_records(warehouse)
    return (
        warehouse.table(quarantine.QUARANTINE)
        .read()
        .groupBy("entity", "reason")
        .count()
    )


@command(daily_files)
def history(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Update the customer and product history tables from new daily files."""
    feeds = _read_feeds(warehouse, options, [CUSTOMERS, PRODUCTS])
    for entity, feed in feeds.items():
        update_history(warehouse, feed, entity)
    return row_counts(
        warehouse, [get_history_table(warehouse, entity).name for entity in feeds]
    )


@command(
    REFRESH_OPTION, option("--only", nargs="+", choices=[mart.name for mart in MARTS])
)
def marts(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Build the selected marts (all six by default)."""
    selected_marts = [
        mart for mart in MARTS if not options.only or mart.name in options.only
    ]
    build_in_sequence(warehouse, selected_marts, options.refresh)
    return compute_mart_totals(warehouse, selected_marts)


@command()
def star(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Build or update the star schema of order items, customers, products and dates."""
    return row_counts(warehouse, update_star_schema(warehouse))


@command(
    day_option("--first-day", default=date.min),
    day_option("--last-day", default=date.max),
)
def dashboard(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Publish the dashboard tables for a date range."""
    table_names = publish_dashboard(
        warehouse, Period(options.first_day, options.last_day)
    )
    return row_counts(warehouse, table_names)


@command(
    option("jobs", nargs="+", choices=JOBS),
    option(
        "--source", required=True, help="data folder whose tables receive new files"
    ),
    option("--every", help="keep running at this interval, such as '1 minute'"),
)
def stream(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Run streaming jobs, resuming from their checkpoints."""
    tables = run_jobs(warehouse, options.source, options.jobs, options.every)
    return row_counts(warehouse, [table.name for table in tables if table.exists])


@command()
def check(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Check the base tables against the business rules."""
    return run_rule_checks(warehouse.shop())


@command()
def status(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """List tables, stale marts and unused directories."""
    return get_table_status(warehouse)


@command(option("statement"))
def sql(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Run Spark SQL against the warehouse tables."""
    warehouse.create_views()
    return warehouse.spark.sql(options.statement)


@command(
    TARGET,
    option("--customers", type=int, default=50),
    option("--products", type=int, default=20),
    option("--orders", type=int, default=100),
    option("--seed", type=int, default=0),
    day_option(
        "--today", default=date.today(), help="the day that dates count back from"
    ),
)
def seed(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Seed the warehouse with synthetic data and export it as files."""
    export = Export(warehouse.spark, options.target)
    generator = SyntheticDataGenerator(warehouse.spark, options.seed, options.today)
    sizes = (options.customers, options.products, options.orders)
    seed_warehouse(warehouse, export, generator, *sizes)
    return build_seed_report(warehouse, export)


@command(
    TARGET,
    option("--share", type=float, default=0.1),
    option("--seed", type=int, default=0),
)
def sample(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Copy a sample of customers and all their related rows into another warehouse."""
    target = Warehouse(warehouse.spark, options.target)
    write_customer_sample(warehouse.shop(), target, options.share, options.seed)
    return key_integrity(target.shop())


@command(TARGET)
def export(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Export the base tables, marts and dashboard tables to fixed paths as Parquet and CSV."""
    file_export = Export(warehouse.spark, options.target)
    file_export.write(warehouse.shop(), read_reporting_tables(warehouse))
    return content_totals(file_export.read("csv"))


@command(
    TARGET, option("--schema", required=True, help="the catalog schema to publish in")
)
def register(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Publish the marts and dashboard tables to the session catalog under their existing names."""
    tables = read_reporting_tables(warehouse)
    if not tables:
        raise MissingTableError(f"no mart or dashboard table in {warehouse.location}")
    return column_totals(
        publish_to_catalog(warehouse.spark, tables, options.schema, options.target)
    )


@command(URL_OPTION)
def mirror(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Upsert rows loaded since the last sync into a SQL database with foreign keys."""
    database = Database(warehouse.spark, options.url, foreign_keys=True)
    open_without_orphans(warehouse)
    mirror_tables(warehouse, database)
    return mirror_report(warehouse, database)


@command(URL_OPTION)
def append(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Append the base tables to a SQL database."""
    database = Database(warehouse.spark, options.url)
    append_shop(warehouse.shop(), database)
    return content_totals(Shop(database.read))


@command(URL_OPTION, TARGET)
def publish(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Replace the base tables in a SQL database by bulk loading staged files."""
    database = Database(warehouse.spark, options.url)
    return publish_shop(
        warehouse.shop(), options.target, database, get_configured_bulk_load(database)
    )


def _open_feeds_to_load(
    warehouse: Warehouse, options: Namespace
) -> AbstractContextManager[Feeds]:
    if options.feeds:
        return nullcontext(read_feeds(warehouse.spark, options.feeds))
    return touched_drops(warehouse, options.csv, options.drop_date)


def _read_feeds(
    warehouse: Warehouse,
    options: Namespace,
    entities: Iterable[Entity] = ENTITIES,
    skip_days: Mapping[Entity, Iterable[date]] | None = None,
) -> Feeds:
    if options.feeds:
        return exclude_days(
            read_feeds(warehouse.spark, options.feeds, entities), skip_days or {}
        )
    return read_drop_folders(
        warehouse.spark, options.csv, options.drop_date, entities, skip_days
    )
