"""Entry points that sample a shop dataset or generate synthetic data of the same size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.devdata.generator import SyntheticDataGenerator
from ordermill.devdata.sampling import (
    summarize_customer_activity,
    write_customer_sample,
)
from ordermill.session import new_scratch_path
from ordermill.sinks.warehouse import Warehouse
from ordermill.sources.parquet import read_shop


def generate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic customers, matching the source table's row count."""
    return SyntheticDataGenerator(spark).customers(
        read_shop(spark, data_dir).customers.count()
    )


def generate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic products, matching the source table's row count."""
    return SyntheticDataGenerator(spark).products(
        read_shop(spark, data_dir).products.count()
    )


def generate_orders_with_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate orders with items, using the source's order count, customers and products."""
    shop = read_shop(spark, data_dir)
    generator = SyntheticDataGenerator(spark)
    orders = generator.orders(shop.orders.count(), shop.customers)
    return generator.with_items(orders, shop.products)


def consistent_customer_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a 10 percent customer sample and return order, item and product counts per customer."""
    sample_warehouse = Warehouse(spark, new_scratch_path(spark, "sample"))
    write_customer_sample(read_shop(spark, data_dir), sample_warehouse)
    return summarize_customer_activity(sample_warehouse.shop())
