"""Publish marts and dashboard tables to the Spark catalog so SQL tools can query them by name."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ordermill.marts.build import MARTS, read_mart
from ordermill.plans.dashboard import DASHBOARD_TABLES
from ordermill.session import TABLE_CODEC
from ordermill.sinks.files import Folder
from ordermill.sinks.outlet import StagedOutput
from ordermill.sinks.warehouse import Warehouse


def read_reporting_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the marts and dashboard tables that exist in the warehouse, keyed by name."""
    snapshots = warehouse.snapshots()
    marts = {
        mart.name: read_mart(warehouse, mart)
        for mart in MARTS
        if mart.name in snapshots
    }
    return marts | {
        n: warehouse.table(n).read() for n in DASHBOARD_TABLES if n in snapshots
    }


def publish_to_catalog(
    spark: SparkSession, tables: Mapping[str, DataFrame], schema: str, location: str
) -> dict[str, DataFrame]:
    """Write each table as Parquet to `<location>/<name>` and register it as `<schema>.<name>`.

    Returns the tables as read back from the catalog. Republishing overwrites the data at the same
    location. If an existing table was published to another location, was not created by this
    function or has a different schema, an error is raised before anything is changed.
    """
    root = Folder(spark, location).uri
    ownership_marker = f"published by ordermill in {root}"
    catalog = spark.catalog
    qualified_names = {name: f"{schema}.{name}" for name in tables}
    for name, qualified_name in qualified_names.items():
        if catalog.tableExists(qualified_name):
            if catalog.getTable(qualified_name).description != ownership_marker:
                raise FileExistsError(f"{qualified_name} was not published in {root}")
            if spark.table(qualified_name).dtypes != tables[name].dtypes:
                raise ValueError(
                    f"{qualified_name} has other columns; drop it to publish these"
                )

    writers = {
        name: df.write.format("parquet").option("compression", TABLE_CODEC)
        for name, df in tables.items()
    }
    StagedOutput(spark, root).replace(writers)
    spark.sql(
        "CREATE SCHEMA IF NOT EXISTS IDENTIFIER({name}) LOCATION {at}",
        name=schema,
        at=root,
    )
    for name, qualified_name in qualified_names.items():
        if not catalog.tableExists(qualified_name):
            catalog.createTable(
                qualified_name,
                f"{root}/{name}",
                "parquet",
                tables[name].schema,
                ownership_marker,
            )
        catalog.refreshTable(qualified_name)
    return {
        name: spark.table(qualified_name)
        for name, qualified_name in qualified_names.items()
    }
