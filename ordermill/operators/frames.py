"""General-purpose DataFrame helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    inline,
    lead,
    lit,
    sequence,
    struct,
    zeroifnull,
)

from ordermill.session import materialize


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like `withColumns`, for expressions that are too expensive to evaluate twice.

    Catalyst pushes a filter below a projection by copying the projected expressions into it.
    It does not do so below a generator, so the columns are produced by a one-row `inline`.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_cols, inline(array(values)))


def skew_join_aggregate(
    df: DataFrame, aggregated_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to one that was just aggregated by the join key.

    Adaptive query execution splits a skewed join only when both sides come directly from a shuffle,
    which an aggregate on the join key does not. Rebalancing adds that shuffle and provides runtime
    size statistics, so the aggregate is broadcast if it turns out to be small.
    """
    return df.join(aggregated_df.hint("rebalance"), on, how)


def with_grand_total(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Add the sum of `column` over all rows, avoiding a single-partition window."""
    df = materialize(df)
    return df.withColumn(output_col, df.select(F.sum(column)).scalar())


def fill_gaps(
    df: DataFrame, period_col: str, keys: Sequence[str] = (), until: str | None = None
) -> DataFrame:
    """Add a zero-filled row for every integer missing from `period_col` in each group of `keys`.

    `period_col` is a day or month index that is unique per group, so the calendar bounds the window
    size. A group ends at its last period or, if given, at its `until` column, which is dropped.
    """
    next_period = lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col))
    spans = df.withColumn("_end", coalesce(next_period - 1, until or period_col))
    filled = spans.withColumn("_step", explode(sequence(period_col, "_end")))
    measures = [name for name in df.columns if name not in (*keys, period_col, until)]
    return filled.selectExpr(
        *keys,
        f"_step AS {period_col}",
        *(f"IF(_step = {period_col}, {name}, 0) AS {name}" for name in measures),
    )


def expand_grouping_sets(
    df: DataFrame, level_col: str, grouping_sets: Mapping[object, Sequence[str]]
) -> DataFrame:
    """Repeat each row per grouping set, labelled in `level_col`, with unused keys set to null."""
    keys = list(
        dict.fromkeys(
            key for group_keys in grouping_sets.values() for key in group_keys
        )
    )
    level_structs = [
        struct(
            lit(level).alias(level_col),
            *(key if key in group_keys else lit(None).alias(key) for key in keys),
        )
        for level, group_keys in grouping_sets.items()
    ]
    return df.select(
        inline(array(*level_structs)), *(c for c in df.columns if c not in keys)
    )


def compute_subtotals(
    df: DataFrame,
    level_col: str,
    grouping_sets: Mapping[object, Sequence[str]],
    measures: Sequence[str],
) -> DataFrame:
    """Sum `measures` for every grouping set.

    Unlike with `rollup`, `level_col` distinguishes a subtotal from a group with a null key, and an
    empty grouping set yields a row of zeros even when the input is empty.
    """
    placeholder_dfs = [
        df.sparkSession.range(1, numPartitions=1).select(lit(level).alias(level_col))
        for level, group_keys in grouping_sets.items()
        if not group_keys
    ]
    expanded = union_all(
        [expand_grouping_sets(df, level_col, grouping_sets), *placeholder_dfs]
    )
    sums = [zeroifnull(F.sum(name)).alias(name) for name in measures]
    return expanded.groupBy(*(c for c in expanded.columns if c not in measures)).agg(
        *sums
    )
