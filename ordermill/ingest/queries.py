"""Run loads and feed reports on a data directory. Each load writes to a new scratch warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ordermill.ingest import audits, quarantine
from ordermill.ingest.load import (
    load_feeds,
    retry_rejected_files,
    build_validation_report,
)
from ordermill.ingest.vetting import validate_feeds
from ordermill.model import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, Entity
from ordermill.operators.frames import union_all
from ordermill.session import new_scratch_path
from ordermill.sinks.warehouse import Warehouse, create_scratch_warehouse
from ordermill.sources.parquet import read_feed, read_feeds, read_shop


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily customer files and return the customers table."""
    return _load_entity_table(
        create_scratch_warehouse(spark, data_dir), data_dir, CUSTOMERS
    )


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily product files and return the products table."""
    return _load_entity_table(
        create_scratch_warehouse(spark, data_dir), data_dir, PRODUCTS
    )


def load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily customer and order files and return the orders table."""
    return _load_entity_table(
        create_scratch_warehouse(spark, data_dir), data_dir, ORDERS
    )


def load_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily files for all four feeds and return the order items table."""
    return _load_entity_table(
        create_scratch_warehouse(spark, data_dir), data_dir, ORDER_ITEMS
    )


def first_load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily product files into an empty warehouse and return the products table."""
    return _load_entity_table(
        Warehouse(spark, new_scratch_path(spark, "warehouse")), data_dir, PRODUCTS
    )


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid records, quarantine invalid ones, and return each record's outcome."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    feeds = read_feeds(spark, data_dir)
    quarantine.load_good_records(warehouse, feeds)
    return quarantine.get_record_outcomes(warehouse, feeds)


def release_quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all feeds, then retry the quarantined records and return their outcomes."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    quarantine.load_good_records(warehouse, read_feeds(spark, data_dir))
    quarantined_feeds = quarantine.read_quarantined_feeds(warehouse)
    quarantine.release_records(warehouse)
    return quarantine.get_record_outcomes(warehouse, quarantined_feeds)


def retry_refused_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all feeds, then retry the rejected files and return their new validation results."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    feeds = read_feeds(spark, data_dir)
    load_feeds(warehouse, feeds)
    return build_validation_report(spark, retry_rejected_files(warehouse, feeds))


def file_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the loads and report each file's acceptance status and error counts by type."""
    validated_feeds = validate_feeds(
        create_scratch_warehouse(spark, data_dir), read_feeds(spark, data_dir)
    )
    return build_validation_report(
        spark, {entity: feed.verdicts for entity, feed in validated_feeds.items()}
    )


def parse_customer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split customer records into string fields for staging."""
    return audits.get_staging_fields(read_feed(spark, data_dir, CUSTOMERS), CUSTOMERS)


def record_width_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with the wrong field count across all feeds."""
    return _union_feed_reports(spark, data_dir, audits.width_errors)


def typed_field_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid date, timestamp, integer and amount fields across all feeds."""
    return _union_feed_reports(spark, data_dir, audits.type_errors)


def repeated_file_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys within each daily file and whether their records differ."""
    return _union_feed_reports(spark, data_dir, audits.repeated_keys)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incoming orders and items that reference a parent before it arrives."""
    return audits.find_orphan_references(
        read_shop(spark, data_dir), read_feeds(spark, data_dir)
    )


def latest_item_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the order item feed to the latest record per key, ready for a merge."""
    return audits.get_latest_records(
        read_feed(spark, data_dir, ORDER_ITEMS), ORDER_ITEMS
    )


def _load_entity_table(
    warehouse: Warehouse, data_dir: str, entity: Entity
) -> DataFrame:
    load_feeds(
        warehouse, read_feeds(warehouse.spark, data_dir, entity.with_ancestors())
    )
    return warehouse.shop()[entity]


def _union_feed_reports(
    spark: SparkSession,
    data_dir: str,
    build_report: Callable[[DataFrame, Entity], DataFrame],
) -> DataFrame:
    return union_all(
        build_report(feed, entity).selectExpr(f"'{entity.name}' AS entity", "*")
        for entity, feed in read_feeds(spark, data_dir).items()
    )
