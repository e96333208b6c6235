"""Run each streaming job over all input in a data folder, writing to a new scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.model import ORDERS
from ordermill.sinks.warehouse import create_scratch_warehouse
from ordermill.streaming.jobs import run_jobs
from ordermill.streaming.orders import filter_bursts


def stream_order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders table after upserting the order feed."""
    return _run_job_and_read_table(spark, data_dir, "order_upsert").select(
        *ORDERS.columns
    )


def stream_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales mart incrementally from the order item stream."""
    return _run_job_and_read_table(spark, data_dir, "sales_summary")


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily revenue and line counts from the order item stream."""
    return _run_job_and_read_table(spark, data_dir, "daily_revenue")


def stream_order_item_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join item records to their order records with drop dates at most two days apart."""
    return _run_job_and_read_table(spark, data_dir, "order_item_match")


def stream_product_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line and unit totals per product, using the latest version of each item."""
    return _run_job_and_read_table(spark, data_dir, "product_units").where(
        "line_count > 0"
    )


def stream_hourly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and cancelled or refunded order counts per hour and payment method."""
    return _run_job_and_read_table(spark, data_dir, "hourly_orders")


def stream_order_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's multi-order runs with at most 30 minutes between orders."""
    return filter_bursts(_run_job_and_read_table(spark, data_dir, "order_bursts"))


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate item records that were resent unchanged."""
    return _run_job_and_read_table(spark, data_dir, "drop_resends")


def _run_job_and_read_table(
    spark: SparkSession, data_dir: str, job_name: str
) -> DataFrame:
    (table,) = run_jobs(create_scratch_warehouse(spark, data_dir), data_dir, [job_name])
    return table.read()
