"""Parquet and CSV table exports for use outside the warehouse."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ordermill.model import ENTITIES, Entity, Shop
from ordermill.sinks.outlet import StagedOutput

# Spark's defaults would escape with backslashes, drop a NUL character next to a quote, trim
# whitespace and truncate timestamps to milliseconds.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

FORMATS = {"parquet": {}, "csv": _CSV_OPTIONS}


class Export:
    """File export that stores each table at the fixed path `<location>/<format>/<table>`."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._outlet = StagedOutput(spark, location)

    def write(
        self, shop: Shop, extra_tables: Mapping[str, DataFrame] | None = None
    ) -> None:
        """Export the four base tables and any `extra_tables`, replacing their previous exports."""
        tables = {entity.name: shop[entity] for entity in ENTITIES} | dict(
            extra_tables or {}
        )
        self._outlet.replace(
            {
                f"{file_format}/{name}": df.write.format(file_format).options(**options)
                for name, df in tables.items()
                for file_format, options in FORMATS.items()
            }
        )

    def path(self, entity: Entity, file_format: str) -> str:
        return self._outlet.path(f"{file_format}/{entity.name}")

    def read(self, file_format: str) -> Shop:
        """Read the base tables exported as `file_format`. CSV reads empty strings back as null."""

        def read_table(entity: Entity) -> DataFrame:
            path = self.path(entity, file_format)
            return self.spark.read.load(
                path, file_format, entity.schema, **FORMATS[file_format]
            )

        return Shop(read_table)
