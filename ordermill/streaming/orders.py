"""Monitoring aggregations over a stream of typed orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, floor, lit

from ordermill.functions.calendar import epoch_minute, hour_start
from ordermill.session import materialize
from ordermill.sinks.catalog import Snapshot, Table
from ordermill.streaming.runner import StreamRunner


def follow_hourly_orders(streams: StreamRunner, orders: DataFrame) -> Table:
    """Maintain total and cancelled or refunded order counts per clock hour and payment method."""
    table = streams.warehouse.table("hourly_orders", ["hour_start", "payment_method"])
    counts = (
        orders.where("order_date IS NOT NULL")
        .groupBy(hour_start("order_date").alias("hour_start"), "payment_method")
        .agg(
            count("*").alias("order_count"),
            expr("count_if(status IN ('cancelled', 'refunded')) AS lost_orders"),
        )
    )
    streams.start(table.name, counts, lambda batch: [table.stage(batch)], mode="update")
    return table


def follow_order_runs(
    streams: StreamRunner, orders: DataFrame, gap_minutes: int = 30
) -> Table:
    """Sessionize each customer's orders into runs with at most `gap_minutes` between orders.

    Single-order runs are also stored, since a late order may extend one run or merge two. Orders in
    the same `gap_minutes` time bucket always share a run, so they are pre-aggregated. This bounds a
    customer's row count by the number of time buckets, regardless of order volume.
    """
    runs = streams.warehouse.table("order_runs", ["customer_id"])
    time_bucket = floor(epoch_minute("order_date") / gap_minutes)
    single_order_runs = orders.dropna(subset=["customer_id", "order_date"]).select(
        "customer_id",
        time_bucket.alias("run"),
        col("order_date").alias("first_order_date"),
        col("order_date").alias("last_order_date"),
        lit(1).alias("order_count"),
    )

    def update_runs(batch: DataFrame) -> list[Snapshot]:
        incoming = materialize(_combine_runs(batch))
        return [
            runs.stage(
                _merge_close_runs(incoming.union(runs.look_up(incoming)), gap_minutes)
            )
        ]

    streams.start(runs.name, single_order_runs, update_runs)
    return runs


def filter_bursts(runs: DataFrame) -> DataFrame:
    """Return runs with two or more orders, such as duplicate submissions."""
    return runs.where("order_count > 1")


def _merge_close_runs(runs: DataFrame, gap_minutes: int) -> DataFrame:
    window = Window.partitionBy("customer_id").orderBy("first_order_date")
    prev_end = F.max("last_order_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = col("first_order_date") > prev_end + expr(
        f"INTERVAL {gap_minutes} MINUTES"
    )
    numbered = runs.withColumn("after_pause", exceeds_gap).withColumn(
        "run", count_if("after_pause").over(window)
    )
    return _combine_runs(numbered)


def _combine_runs(partial_runs: DataFrame) -> DataFrame:
    return (
        partial_runs.groupBy("customer_id", "run")
        .agg(
            F.min("first_order_date").alias("first_order_date"),
            F.max("last_order_date").alias("last_order_date"),
            F.sum("order_count").alias("order_count"),
        )
        .drop("run")
    )
