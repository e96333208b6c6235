"""Entry points that run the data quality checks on the typed tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.model import ENTITIES
from ordermill.operators.frames import union_all
from ordermill.quality import rules
from ordermill.quality.profile import profile_columns
from ordermill.sources.parquet import read_shop


def warehouse_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column for nulls, empty strings, cardinality, skew and maximum length."""
    shop = read_shop(spark, data_dir)
    return union_all(
        profile_columns(shop[entity]).selectExpr(
            f"'shop_{entity.name}' AS table_name", "*"
        )
        for entity in ENTITIES
    )


def warehouse_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each referential integrity and business rule that affects the marts."""
    return rules.run_rule_checks(read_shop(spark, data_dir))


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the totals of the three marts by showing which order lines each one includes."""
    return rules.mart_reconciliation(read_shop(spark, data_dir))
