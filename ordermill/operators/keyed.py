"""Deduplication, upsert and SCD Type 2 operators for versioned records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, max_by, struct

from ordermill.operators.frames import union_all
from ordermill.operators.key_filter import split_by_keys


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by `order_by`, plus any aggregates over all the key's rows.

    Uses an aggregation rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = max_by(struct(*value_cols), struct(*order_by)).alias("_last")
    extra_aggs = [expr.alias(name) for name, expr in aggregates.items()]
    return (
        df.groupBy(*keys)
        .agg(latest_row, *extra_aggs)
        .select(*keys, "_last.*", *aggregates)
    )


def upsert(
    target_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert `changes_df` into `target_df`, matching on `keys` with null-safe equality."""
    changed_keys_df = changes_df.selectExpr(
        *(f"{key} AS _changed_{key}" for key in keys)
    )
    join_condition = F.expr(" AND ".join(f"{key} <=> _changed_{key}" for key in keys))
    return target_df.join(changed_keys_df, join_condition, "left_anti").unionByName(
        changes_df
    )


def build_scd2_history(
    initial_df: DataFrame, changes_df: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Build an SCD Type 2 history, with `valid_from` inclusive and `valid_to` exclusive.

    `changes_df` must have the columns of `initial_df` plus `date_col`, and at most one row per key
    and day, so the number of days bounds each window partition. A null bound is open-ended. The
    initial snapshot is usually much larger, so it bypasses the window, and only its rows that may
    have changed are joined to their first change.
    """
    next_change_date = lead(date_col).over(Window.partitionBy(key).orderBy(date_col))
    versions_df = changes_df.select(
        *initial_df.columns,
        col(date_col).alias("valid_from"),
        next_change_date.alias("valid_to"),
    )
    first_changes_df = changes_df.groupBy(key).agg(F.min(date_col).alias("valid_to"))
    candidates_df, unchanged_df = split_by_keys(initial_df, changes_df, [key])
    return union_all(
        [versions_df, candidates_df.join(first_changes_df, key, "left"), unchanged_df]
    )


def is_valid_on(date_expr: str) -> Column:
    """Return a predicate for the `build_scd2_history` rows that are valid as of `date_expr`."""
    return F.expr(
        f"(valid_from IS NULL OR valid_from <= {date_expr}) AND (valid_to IS NULL OR {date_expr} < valid_to)"
    )
