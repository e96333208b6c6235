"""Mart queries. Each builds its marts from a data directory in a new scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.ingest.load import load_feeds
from ordermill.marts import build, definitions, star
from ordermill.marts.build import build_mart
from ordermill.marts.drift import customer_activity_drift
from ordermill.marts.running_revenue import RESTATEMENTS, load_and_restate
from ordermill.sinks.warehouse import create_scratch_warehouse
from ordermill.sources.parquet import read_feeds


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order item with its order, customer, product and line value."""
    return build_mart(create_scratch_warehouse(spark, data_dir), build.SALES_SUMMARY)


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count, total spend and average line value per customer, including non-buyers."""
    return build_mart(
        create_scratch_warehouse(spark, data_dir), build.CUSTOMER_ACTIVITY
    )


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold, revenue and average discount per product, including unsold products."""
    return build_mart(
        create_scratch_warehouse(spark, data_dir), build.PRODUCT_PERFORMANCE
    )


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per calendar day, aggregated from the stored sales mart."""
    return build_mart(create_scratch_warehouse(spark, data_dir), build.DAILY_REVENUE)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers in the stored sales mart by total spend."""
    return build_mart(create_scratch_warehouse(spark, data_dir), build.TOP_CUSTOMERS)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products in the stored sales mart by units sold."""
    return build_mart(create_scratch_warehouse(spark, data_dir), build.TOP_PRODUCTS)


def build_analytics_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales, customer and product marts in sequence; return row counts and totals."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    build.build_in_sequence(warehouse, build.ANALYTICS_MARTS)
    return build.compute_mart_totals(warehouse, build.ANALYTICS_MARTS)


def refresh_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales mart, run the daily loads and return the refreshed mart."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    warehouse.store_opening()
    build_mart(warehouse, build.SALES_SUMMARY)
    load_feeds(warehouse, read_feeds(spark, data_dir))
    return build_mart(warehouse, build.SALES_SUMMARY, refresh=True)


def stale_mart_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers whose rows in the customer mart are stale after the daily loads."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    stale_mart = build_mart(warehouse, build.CUSTOMER_ACTIVITY)
    load_feeds(warehouse, read_feeds(spark, data_dir))
    return customer_activity_drift(
        stale_mart, definitions.customer_activity(warehouse.shop())
    )


def incremental_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days restated by each daily load, with their old and new revenue."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    load_and_restate(warehouse, read_feeds(spark, data_dir))
    return warehouse.table(RESTATEMENTS).read()


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, update it after the daily loads and return the order item facts."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    star.update_star_schema(warehouse)
    load_feeds(warehouse, read_feeds(spark, data_dir))
    star.update_star_schema(warehouse)
    return star.read_denormalized_items(warehouse)
