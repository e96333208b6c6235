"""Revenue KPIs: totals, trends and breakdowns. `tickets` refers to `facts.tickets`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_from_unix_date,
    expr,
    floor,
    lag,
    lead,
    least,
    unix_date,
    zeroifnull,
)

from ordermill.functions.calendar import month_from_number, month_number
from ordermill.functions.money import TOTAL_TYPE, safe_divide, sum_or_zero
from ordermill.operators.frames import fill_gaps, compute_subtotals


def compute_overview(tickets: DataFrame) -> DataFrame:
    """Return the headline KPIs as exactly one row. Average ticket is per order, not per line."""
    return tickets.agg(
        sum_or_zero("revenue").alias("total_revenue"),
        count("*").alias("order_count"),
        count_distinct("customer_id").alias("buyers"),
        sum_or_zero("units").alias("items_sold"),
    ).withColumn("average_ticket", safe_divide("total_revenue", "order_count"))


def monthly_growth(tickets: DataFrame) -> DataFrame:
    """Compute month-over-month revenue growth from the first sale to the last."""
    return _compute_growth(tickets, months=1, label="month_start")


def quarterly_growth(tickets: DataFrame) -> DataFrame:
    """Compute quarter-over-quarter revenue growth from the first sale to the last."""
    return _compute_growth(tickets, months=3, label="quarter_start")


def _compute_growth(tickets: DataFrame, months: int, label: str) -> DataFrame:
    period_revenue = (
        tickets.where("day IS NOT NULL")
        .groupBy(floor(month_number("day") / months).cast("int").alias("period"))
        .agg(F.sum("revenue").alias("revenue"))
    )
    return (
        fill_gaps(period_revenue, "period")
        .select(
            month_from_number(col("period") * months).alias(label),
            "revenue",
            lag("revenue").over(Window.orderBy("period")).alias("previous_revenue"),
        )
        .withColumn(
            "growth",
            safe_divide(expr("revenue - previous_revenue"), "previous_revenue"),
        )
    )


def rolling_trend(
    tickets: DataFrame, short_days: int = 7, long_days: int = 28
) -> DataFrame:
    """Compute daily revenue, rolling sums, and exact distinct buyers over the longer window.

    A buyer is counted from a purchase until it leaves the window or their next purchase replaces
    it. Each customer-day emits one +1 and one -1 delta regardless of window length, and the
    running sum of the deltas is the distinct count.
    """
    customer_days = (
        tickets.where("day IS NOT NULL")
        .groupBy("customer_id", unix_date("day").alias("enters"))
        .agg(F.sum("revenue").alias("spent"))
    )
    next_purchase = lead("enters").over(
        Window.partitionBy("customer_id").orderBy("enters")
    )
    daily_totals = (
        customer_days.withColumn(
            "leaves", least(col("enters") + long_days, next_purchase)
        )
        .selectExpr(
            "stack(2, enters, spent, 1, leaves, NULL, -1) AS (day_no, spent, step)"
        )
        .groupBy("day_no")
        .agg(
            sum_or_zero("spent").alias("revenue"),
            count("spent").alias("visits"),
            F.sum("step").alias("steps"),
        )
    )
    day_window = Window.orderBy("day_no")

    def trailing_revenue(window_days: int) -> Column:
        total = F.sum("revenue").over(day_window.rowsBetween(1 - window_days, 0))
        return total.alias(f"revenue_{window_days}d")

    return (
        fill_gaps(daily_totals, "day_no")
        .select(
            date_from_unix_date("day_no").alias("day"),
            "revenue",
            trailing_revenue(short_days),
            trailing_revenue(long_days),
            F.sum("steps").over(day_window).alias(f"buyers_{long_days}d"),
            expr(
                "day_no > max(IF(visits > 0, day_no, NULL)) OVER () AS after_last_sale"
            ),
        )
        .where("NOT after_last_sale")
        .drop("after_last_sale")
    )


def aggregate_by_status_and_payment(tickets: DataFrame) -> DataFrame:
    """Aggregate revenue by status and payment method.

    The `status_revenue` of the `paid` status is the amount actually collected.
    """
    return (
        tickets.groupBy("status", "payment_method")
        .agg(count("*").alias("order_count"), F.sum("revenue").alias("revenue"))
        .withColumn(
            "status_revenue", F.sum("revenue").over(Window.partitionBy("status"))
        )
    )


def aggregate_by_geography(tickets: DataFrame, customers: DataFrame) -> DataFrame:
    """Roll up customers, buyers and revenue by country, state and city; `depth` is the level."""
    customer_revenue = tickets.groupBy("customer_id").agg(
        F.sum("revenue").alias("revenue")
    )
    city_totals = (
        customers.join(customer_revenue, "customer_id", "left")
        .groupBy("country", "state", "city")
        .agg(
            count("*").alias("customers"),
            count("revenue").alias("buyers"),
            sum_or_zero("revenue").alias("revenue"),
        )
    )
    levels = {depth: ["country", "state", "city"][:depth] for depth in range(4)}
    return compute_subtotals(
        city_totals, "depth", levels, ["customers", "buyers", "revenue"]
    )


def compute_order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute line counts, units and amounts for every order.

    Amounts exclude lines with a null quantity, unit price or discount.
    """
    non_null_filter = "FILTER (WHERE quantity * unit_price - discount IS NOT NULL)"
    metrics = {
        "line_count": "count(*)",
        "product_count": "count(DISTINCT products_id)",
        "units": "sum(quantity)",
        "gross_amount": f"sum(quantity * unit_price) {non_null_filter}",
        "discount_amount": f"CAST(sum(discount) {non_null_filter} AS {TOTAL_TYPE})",
    }
    totals = items.groupBy("order_id").agg(
        *(expr(f"{v} AS {k}") for k, v in metrics.items())
    )
    return (
        orders.select("order_id", "customer_id", "order_date")
        .join(totals, "order_id", "left")
        .withColumns({name: zeroifnull(name) for name in metrics})
        .withColumn("net_amount", expr("gross_amount - discount_amount"))
    )
