"""Approximate KPIs from fixed-size sketches, where exact results would shuffle every key."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from ordermill.functions.calendar import month_start
from ordermill.kpis.products import GRAINS
from ordermill.operators.frames import expand_grouping_sets
from ordermill.session import materialize

# 2**13 HyperLogLog registers: about 4 KB per sketch, with a standard error of 1.15%.
_HLL_PRECISION = 13

_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Amounts of up to 15 digits, including cents, round-trip through a double without precision loss.
_LARGEST_EXACT_DOUBLE = 10**13

# A frequent-items sketch with m counters has a count error of at most 3.5 / m of all rows.
_FREQUENT_ITEMS_ERROR = 3.5

# Pre-merge the per-task sketches in this many groups so that no single task merges them all.
_MERGE_GROUPS = 256


def buyer_summaries(order_categories: DataFrame) -> DataFrame:
    """Return the line count and a HyperLogLog sketch of buyers per month and category."""
    return (
        order_categories.where("day IS NOT NULL")
        .groupBy(month_start("day").alias("month_start"), "category")
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_agg("customer_id", _HLL_PRECISION).alias("buyers"),
        )
    )


def estimate_distinct_buyers(summaries: DataFrame) -> DataFrame:
    """Estimate distinct buyers at each of the `GRAINS` from any subset of `buyer_summaries`."""
    return (
        expand_grouping_sets(summaries, "grain", GRAINS)
        .groupBy("grain", "month_start", "category")
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers"),
        )
    )


def estimate_ticket_quantiles(
    tickets: DataFrame, rank_error: float = 0.0001
) -> DataFrame:
    """Estimate the monthly 50th, 90th and 99th percentiles of order value.

    Each estimate is an actual order value ranked within `rank_error` of its percentile.
    """
    dated_tickets = tickets.where("day IS NOT NULL").select(
        month_start("day").alias("month_start"), "revenue"
    )
    sketch = percentile_approx(
        "revenue", list(_PERCENTILES.values()), math.ceil(1 / rank_error)
    )
    estimates = materialize(
        dated_tickets.groupBy("month_start")
        .agg(count("*").alias("order_count"), sketch.alias("q"))
        .selectExpr(
            "month_start",
            "order_count",
            *(f"q[{i}] AS {p}" for i, p in enumerate(_PERCENTILES)),
        )
    )
    if estimates.where(f"greatest(-p50, p99) >= {_LARGEST_EXACT_DOUBLE}").isEmpty():
        return estimates
    # The sketch stores doubles, which lose precision at this size; use the nearest actual value.
    return (
        dated_tickets.join(broadcast(estimates), "month_start")
        .groupBy("month_start", "order_count")
        .agg(
            *(expr(f"min_by(revenue, abs(revenue - {p})) AS {p}") for p in _PERCENTILES)
        )
    )


def find_frequent_products(
    items: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find products on at least `min_share` of all order lines, in one pass with bounded memory.

    Counts are off by less than `error` of all lines, and no product below `min_share` - `error`
    is reported.
    """
    num_counters = math.ceil(2 * _FREQUENT_ITEMS_ERROR / error)
    top_k = math.ceil(1 / (min_share - error))
    merged_sketch = f"approx_top_k_combine(sketch, {num_counters})"
    return (
        items.where("products_id IS NOT NULL")
        .selectExpr(
            "products_id", f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group"
        )
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(products_id, {num_counters}) AS sketch"),
            count("*").alias("lines"),
        )
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_estimate({merged_sketch}, {top_k}) AS leaders"),
            F.sum("lines").alias("total_lines"),
        )
        .selectExpr("inline(leaders) AS (products_id, approx_lines)", "total_lines")
        .where(f"approx_lines >= {min_share - error / 2}D * total_lines")
    )
