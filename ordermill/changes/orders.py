"""Reports on order status transitions, backlog and late arrivals."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit, struct

from ordermill.functions.money import safe_divide
from ordermill.ingest.records import POSITION_COLUMNS, get_latest_daily_records
from ordermill.model import ORDERS
from ordermill.operators.frames import union_all
from ordermill.operators.keyed import is_valid_on, build_scd2_history
from ordermill.operators.ordered import with_lag
from ordermill.session import materialize

_DAYS_SINCE_ORDER = "datediff(drop_date, CAST(order_date AS DATE))"


def summarize_status_transitions(orders: DataFrame, records: DataFrame) -> DataFrame:
    """Return the count and mean order age in days for each status transition.

    An order's history is its stored row followed by its feed records. Records per order are
    unbounded, so the previous status is found without a window over the order's entire history.
    """
    updates = materialize(
        records.selectExpr(
            "order_id", *POSITION_COLUMNS, "status", f"{_DAYS_SINCE_ORDER} AS age"
        )
    )
    feed_order_ids = updates.select("order_id").distinct()
    existing = orders.select("order_id", "status").join(feed_order_ids, "order_id")
    states = with_lag(
        union_all([updates, existing]),
        ["status"],
        "order_id",
        POSITION_COLUMNS,
        "before",
    )
    transitions_per_order = (
        states.where("before IS NOT NULL AND NOT before.status <=> status")
        .selectExpr(
            "before.status AS from_status", "status AS to_status", "order_id", "age"
        )
        .groupBy("from_status", "to_status", "order_id")
        .agg(count("*").alias("moves"), F.sum("age").alias("age"))
    )
    return transitions_per_order.groupBy("from_status", "to_status").agg(
        F.sum("moves").alias("transitions"),
        count("*").alias("order_count"),
        safe_divide(F.sum("age"), F.sum("moves")).alias("mean_age_days"),
    )


def compute_status_backlog(
    orders: DataFrame, accepted: DataFrame, days: Iterable[date]
) -> DataFrame:
    """Count orders by status as of the end of the load on each of `days`.

    Order versions are pre-aggregated by validity period, and only those counts are exploded by
    day, which avoids rebuilding a snapshot for each day.
    """
    columns = ["order_id", "status", "order_date"]
    changes = get_latest_daily_records(
        accepted.select(*columns, *POSITION_COLUMNS), ORDERS
    )
    history = build_scd2_history(
        orders.select(*columns), changes, "order_id", "drop_date"
    )
    snapshot_dates = lit([str(day) for day in days]).cast("array<date>")
    return (
        history.groupBy("status", "valid_from", "valid_to")
        .agg(count("*").alias("orders"), F.min("order_date").alias("oldest"))
        .withColumn("drop_date", explode(snapshot_dates))
        .where(is_valid_on("drop_date"))
        .groupBy("drop_date", "status")
        .agg(
            F.sum("orders").alias("order_count"),
            F.min("oldest").alias("oldest_order_date"),
        )
    )


def summarize_late_arrivals(orders: DataFrame, records: DataFrame) -> DataFrame:
    """Summarize, per file, the delay in days from order date to first arrival for new orders."""
    first_records = (
        records.withColumn("delay", expr(_DAYS_SINCE_ORDER))
        .groupBy("order_id")
        .agg(F.min(struct(*POSITION_COLUMNS, "delay")).alias("first"))
        .join(orders, "order_id", "left_anti")
    )
    file_window = Window.partitionBy("drop_date")
    delay_histogram = (
        first_records.groupBy("first.drop_date", "first.delay")
        .agg(count("*").alias("orders"))
        .withColumn("so_far", F.sum("orders").over(file_window.orderBy("delay")))
        .withColumn("in_file", F.sum("orders").over(file_window))
    )
    return delay_histogram.groupBy("drop_date").agg(
        F.sum("orders").alias("new_orders"),
        expr("sum(IF(delay > 0, orders, 0)) AS late_orders"),
        expr("count_if(delay > 0) AS days_reopened"),
        F.max("delay").alias("max_delay_days"),
        expr(
            "min(delay) FILTER (WHERE 100 * so_far >= 95 * in_file) AS p95_delay_days"
        ),
    )
