"""Eight-byte surrogate keys that replace long IDs to reduce shuffle size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from ordermill.session import materialize


def build_unique_code(df: DataFrame, column: str) -> Column:
    """Return an expression that maps each value of `column` to a unique code.

    Uses the value's hash after checking for collisions, and falls back to the original column if
    there are any. The values must not be null.
    """
    hash_counts = df.select(column).distinct().groupBy(_hash(column)).count()
    return _hash(column) if hash_counts.where("count > 1").isEmpty() else col(column)


class CodeBook:
    """A column's `build_unique_code` expression and the lookup table for decoding it."""

    def __init__(self, df: DataFrame, column: str):
        distinct_values = materialize(df.select(column).distinct())
        self.code = build_unique_code(distinct_values, column)
        self._entries = distinct_values.select(self.code, column)

    def decode(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the codes in `columns` with their original values."""
        decoded = df
        for name in columns:
            decoded = decoded.join(self._entries.toDF(name, "_value"), name)
            decoded = decoded.withColumn(name, col("_value")).select(*df.columns)
        return decoded


def _hash(column: str) -> Column:
    return xxhash64(column)
