"""Data mining queries over the typed tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.kpis.facts import sale_lines
from ordermill.mining import baskets, customers
from ordermill.sources.parquet import read_shop


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs bought together at least three times, with confidence and lift."""
    return baskets.compute_pair_affinity(read_shop(spark, data_dir).order_items)


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return itemsets of two to four products ordered together at least ten times."""
    return baskets.find_frequent_bundles(read_shop(spark, data_dir).order_items)


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's centrality in the co-purchase graph."""
    return baskets.compute_centrality(read_shop(spark, data_dir).order_items)


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of customers who bought similar sets of products."""
    return customers.find_similar_customers(sale_lines(read_shop(spark, data_dir)))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that belong to the same person."""
    return customers.resolve_identities(read_shop(spark, data_dir).customers)
