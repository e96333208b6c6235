"""Entry points that run the change reports against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.changes import orders, prices
from ordermill.changes.history import update_history
from ordermill.ingest.records import parse_valid_records
from ordermill.ingest.vetting import validate_feed, validate_feeds
from ordermill.model import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from ordermill.sinks.warehouse import create_scratch_warehouse
from ordermill.sources.parquet import read_feed, read_feeds, read_shop


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 customer history with validity dates."""
    feed = read_feed(spark, data_dir, CUSTOMERS)
    return update_history(create_scratch_warehouse(spark, data_dir), feed, CUSTOMERS)


def product_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net inserts and updates from each accepted product file."""
    validated = validate_feed(read_feed(spark, data_dir, PRODUCTS), PRODUCTS)
    return prices.get_product_changes(
        read_shop(spark, data_dir).products, validated.accepted
    )


def price_at_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines whose unit price differs from the list price on the order date."""
    feeds = read_feeds(spark, data_dir, [PRODUCTS, ORDERS, ORDER_ITEMS])
    return prices.find_mispriced_lines(read_shop(spark, data_dir), feeds)


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean order age for each status transition in the feed."""
    records = parse_valid_records(read_feed(spark, data_dir, ORDERS), ORDERS)
    return orders.summarize_status_transitions(
        read_shop(spark, data_dir).orders, records
    )


def order_status_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by status after each daily load."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    validated = validate_feeds(
        warehouse, read_feeds(spark, data_dir, ORDERS.with_ancestors())
    )[ORDERS]
    return orders.compute_status_backlog(
        warehouse.opening.orders, validated.accepted, validated.verdicts
    )


def late_order_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival delays for new orders, which determine the refresh lookback window."""
    records = parse_valid_records(read_feed(spark, data_dir, ORDERS), ORDERS)
    return orders.summarize_late_arrivals(read_shop(spark, data_dir).orders, records)
