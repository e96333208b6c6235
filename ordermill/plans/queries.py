"""Entry points that run the multi-step jobs on a data directory, writing to new scratch paths."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ordermill.devdata.generator import SyntheticDataGenerator
from ordermill.ingest.load import load_feeds
from ordermill.kpis.queries import REPORTING_PERIOD
from ordermill.model import Shop
from ordermill.operators.frames import union_all
from ordermill.plans.daily_run import build_due_marts, run_daily, build_run_report
from ordermill.plans.dashboard import publish_dashboard
from ordermill.plans.named_tables import publish_to_catalog, read_reporting_tables
from ordermill.plans.publish import append_shop, get_configured_bulk_load, publish_shop
from ordermill.plans.seed import build_seed_report, seed_warehouse
from ordermill.session import materialize_as_parquet, new_scratch_path
from ordermill.sinks.database import get_configured_database
from ordermill.sinks.exports import FORMATS, Export
from ordermill.sinks.warehouse import Warehouse, create_scratch_warehouse
from ordermill.sources.parquet import read_feeds, read_shop


def daily_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline and report row counts, rejected files and control totals per table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    run_daily(warehouse, read_feeds(spark, data_dir))
    return build_run_report(warehouse)


def seed_demo_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed synthetic data sized to match the source, and report key integrity in all three sinks."""
    source = read_shop(spark, data_dir)
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    export = Export(spark, new_scratch_path(spark, "export"))
    row_counts = [
        df.count() for df in (source.customers, source.products, source.orders)
    ]
    seed_warehouse(warehouse, export, SyntheticDataGenerator(spark), *row_counts)
    return build_seed_report(warehouse, export)


def publish_to_cloud_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the configured database and report staged file and loaded row counts per table."""
    database = get_configured_database(spark)
    staging_path = new_scratch_path(spark, "stage")
    return publish_shop(
        read_shop(spark, data_dir),
        staging_path,
        database,
        get_configured_bulk_load(database),
    )
