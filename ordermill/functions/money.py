"""Exact money arithmetic. Amounts stay decimal; only ratios become doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide

TOTAL_TYPE = "decimal(38,2)"


def line_value() -> Column:
    """Return an order line's net amount. The discount is an amount per line, not a rate."""
    return expr("quantity * unit_price - discount")


def sum_or_zero(column: str | Column) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def safe_divide(numerator: str | Column, denominator: str | Column) -> Column:
    """Divide without rounding, returning null when the denominator is null or 0."""
    return try_divide(_to_double(numerator), _to_double(denominator))


def _to_double(column: str | Column) -> Column:
    return (col(column) if isinstance(column, str) else column).cast("double")
