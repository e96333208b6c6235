"""Warehouse table status, derived from commit metadata and folder sizes without reading data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, LongType

from ordermill.marts.build import MARTS, is_current
from ordermill.model import INTEGER, TEXT, build_schema
from ordermill.session import create_small_dataframe
from ordermill.sinks.warehouse import Warehouse

_STATUS_SCHEMA = build_schema(
    table_name=TEXT,
    version=INTEGER,
    bytes=LongType(),
    is_current=BooleanType(),
    unused_folders=ArrayType(TEXT),
)


def get_table_status(warehouse: Warehouse) -> DataFrame:
    """Return each table's version, size and unused folders, and whether each mart is up to date."""
    is_current_by_mart = {mart.name: is_current(warehouse, mart) for mart in MARTS}
    unused_folders = warehouse.unused_folders()
    rows = (
        (
            name,
            snapshot.version,
            sum(warehouse.table(name).folder_sizes()),
            is_current_by_mart.get(name),
            [path for path in unused_folders if path.split("/")[-2] == name],
        )
        for name, snapshot in warehouse.snapshots().items()
    )
    return create_small_dataframe(warehouse.spark, rows, _STATUS_SCHEMA)
