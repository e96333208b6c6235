"""Ranks, running totals and lags that scale to groups of any size, including a whole table.

A window function processes each group in a single task. These operators instead range-partition
the rows into slices of roughly equal size, apply the window within each slice, and adjust the
result with carry-over values from earlier slices. The carry-over has at most one row per shuffle
partition, so it is safe to broadcast. Group keys must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lag,
    last,
    lit,
    max_by,
    min_by,
    rank,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from ordermill.session import materialize

SortOrder = Sequence[str | Column]

_SLICE_COLUMN = "_slice"


class _RangeSlices:
    """A range-partitioned DataFrame with each row's partition ID in the `_slice` column."""

    def __init__(self, df: DataFrame, order_by: SortOrder):
        # Range bounds are sampled, so materialize to give every consumer the same partitioning.
        sliced_df = df.repartitionByRange(*order_by).withColumn(
            _SLICE_COLUMN, spark_partition_id()
        )
        self.stored = materialize(sliced_df)
        self.count = max(self.stored.rdd.getNumPartitions(), 1)
        self.partitioned = self.stored.repartitionById(self.count, _SLICE_COLUMN)


def _preceding(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_exclusive_running_sum(
    df: DataFrame,
    value_col: str | Column,
    order_by: SortOrder,
    output_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of `value_col` over the preceding rows in each group, or 0 for the first row.

    `order_by` must have no ties within a group.
    """
    slices = _RangeSlices(df, [*keys, *order_by])
    preceding_rows = _preceding(
        Window.partitionBy(_SLICE_COLUMN, *keys).orderBy(*order_by)
    )
    local_df = slices.partitioned.withColumn(
        output_col, zeroifnull(F.sum(value_col).over(preceding_rows))
    )
    if slices.count == 1:
        return local_df.drop(_SLICE_COLUMN)

    preceding_slices = _preceding(Window.partitionBy(*keys).orderBy(_SLICE_COLUMN))
    carry_df = (
        slices.stored.groupBy(_SLICE_COLUMN, *keys)
        .agg(F.sum(value_col).alias("_total"))
        .select(
            _SLICE_COLUMN, *keys, F.sum("_total").over(preceding_slices).alias("_carry")
        )
        .where("_carry IS NOT NULL")
    )
    return (
        local_df.join(broadcast(carry_df), [_SLICE_COLUMN, *keys], "left")
        .withColumn(output_col, col(output_col) + zeroifnull("_carry"))
        .select(*df.columns, output_col)
    )


def with_row_index(
    df: DataFrame, order_by: SortOrder, output_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based row index per group. `order_by` must have no ties within a group."""
    return with_exclusive_running_sum(df, lit(1), order_by, output_col, keys)


def with_rank(
    df: DataFrame, value_col: str, sort_expr: Column, key: str, output_col: str
) -> DataFrame:
    """Add a global rank with SQL `RANK` semantics, and return the rows in rank order.

    `sort_expr` must sort by `value_col`. The unique `key` lets a large group of ties spread across
    several slices.
    """
    slices = _RangeSlices(df, [sort_expr, key])
    local_rank = (
        rank().over(Window.partitionBy(_SLICE_COLUMN).orderBy(sort_expr)).cast("long")
    )
    local_df = slices.partitioned.withColumn(output_col, local_rank)
    if slices.count == 1:
        return local_df.drop(_SLICE_COLUMN)

    global_rank = expr(f"IF({output_col} = 1, _first_rank, _offset + {output_col})")
    carry_df = _compute_rank_offsets(local_df, value_col, output_col)
    return local_df.join(broadcast(carry_df), _SLICE_COLUMN).select(
        *df.columns, global_rank.alias(output_col)
    )


def _compute_rank_offsets(
    local_df: DataFrame, value_col: str, local_rank_col: str
) -> DataFrame:
    """Return each slice's row offset and the global rank of its first value.

    The first value may be tied with rows in earlier slices, in which case it shares their rank.
    """
    slice_order = Window.orderBy(_SLICE_COLUMN)
    bounds_df = local_df.groupBy(_SLICE_COLUMN).agg(
        count("*").alias("size"),
        min_by(struct(value_col), local_rank_col).alias("first_value"),
        max_by(struct(value_col), local_rank_col).alias("last_value"),
        F.max(local_rank_col).alias("last_local_rank"),
    )
    offsets_df = bounds_df.withColumns(
        {
            "_offset": zeroifnull(F.sum("size").over(_preceding(slice_order))),
            "continues": col("first_value").eqNullSafe(
                lag("last_value").over(slice_order)
            ),
        }
    )
    last_rank_if_new = expr(
        "IF(continues AND last_local_rank = 1, NULL, _offset + last_local_rank)"
    )
    carried_rank = last(last_rank_if_new, ignorenulls=True).over(
        _preceding(slice_order)
    )
    first_rank = when(col("continues"), carried_rank).otherwise(col("_offset") + 1)
    return offsets_df.select(_SLICE_COLUMN, "_offset", first_rank.alias("_first_rank"))


def with_lag(
    df: DataFrame,
    columns: Sequence[str],
    key: str,
    order_by: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add `columns` from the key's previous row as a struct, or null for the key's first row."""
    slices = _RangeSlices(df, [key, *order_by])
    values = struct(*columns)
    local_window = Window.partitionBy(_SLICE_COLUMN, key).orderBy(*order_by)
    local_df = slices.partitioned.withColumn(output_col, lag(values).over(local_window))
    if slices.count == 1:
        return local_df.drop(_SLICE_COLUMN)

    last_row = max_by(struct(key, values.alias("_carry")), struct(key, *order_by))
    carry_df = (
        slices.stored.groupBy(_SLICE_COLUMN)
        .agg(last_row.alias("last"))
        .select(
            _SLICE_COLUMN,
            lag("last").over(Window.orderBy(_SLICE_COLUMN)).alias("before"),
        )
        .select(_SLICE_COLUMN, "before.*")
    )
    return local_df.join(broadcast(carry_df), [_SLICE_COLUMN, key], "left").select(
        *df.columns, coalesce(output_col, "_carry").alias(output_col)
    )


def top_k(
    df: DataFrame, order_by: SortOrder, k: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` rows of each group, numbered from 1 in the `place` column.

    Spark pushes the `row_number` filter down as a window group limit, so each task keeps only its
    own top `k` rows per group before the shuffle.
    """
    if not keys:
        df = df.orderBy(*order_by).limit(k)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(f"place <= {k}")
