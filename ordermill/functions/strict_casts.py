"""Strict casts from CSV strings that reject ambiguous or lossy conversions.

Spark's built-in casts accept `2025-11` as a date and round `7.125` to `7.13`, so the format is
validated first. Leading and trailing spaces are allowed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType

from ordermill.model import DATE, INTEGER, MONEY, TIMESTAMP

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_PATTERNS_BY_TYPE = {
    DATE: _DATE_PATTERN,
    TIMESTAMP: _DATE_PATTERN + r" (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?",
    INTEGER: r"[+-]?\d+",
    MONEY: r"[+-]?\d{1,16}(?:\.\d{1,2})?",
}


def strict_cast(text_col: str, data_type: DataType) -> Column:
    """Cast `text_col` to `data_type`, returning null for invalid values."""
    return expr(
        rf"CASE WHEN {text_col} RLIKE r'\A *+{_PATTERNS_BY_TYPE[data_type]} *+\z'"
        f" THEN try_cast(trim({text_col}) AS {data_type.simpleString()}) END"
    )
