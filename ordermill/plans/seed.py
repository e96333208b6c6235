"""Seed a warehouse with synthetic shop data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ordermill.devdata.generator import SyntheticDataGenerator
from ordermill.operators.frames import union_all
from ordermill.quality.copies import key_integrity
from ordermill.session import run_in_parallel
from ordermill.sinks.exports import FORMATS, Export
from ordermill.sinks.warehouse import Warehouse


def seed_warehouse(
    warehouse: Warehouse,
    export: Export,
    generator: SyntheticDataGenerator,
    num_customers: int,
    num_products: int,
    num_orders: int,
) -> None:
    """Append synthetic shop data of the given size to the warehouse, and export it as files.

    Keys are deterministic for a given random seed, so a second run with the same seed fails on
    duplicate keys and inserts nothing.
    """
    shop = generator.shop(num_customers, num_products, num_orders)
    warehouse.insert(shop)
    export.write(shop)


def build_seed_report(warehouse: Warehouse, export: Export) -> DataFrame:
    """Report each table's size and key integrity in the warehouse and in each export format."""
    shops_by_sink = {
        "table": warehouse.shop(),
        **{fmt: export.read(fmt) for fmt in FORMATS},
    }
    reports = run_in_parallel(
        warehouse.spark, lambda sink: key_integrity(shops_by_sink[sink]), shops_by_sink
    )
    return union_all(
        report_df.selectExpr("table_name", f"'{sink}' AS sink", "* EXCEPT (table_name)")
        for sink, report_df in reports.items()
    )
