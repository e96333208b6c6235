"""Customer acquisition, retention and value KPIs. `tickets` is the output of `facts.tickets`.

Window functions run only after orders are aggregated to one row per customer and day or month, so
window size is bounded by the date range regardless of a customer's order volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    call_function,
    col,
    count,
    datediff,
    desc,
    expr,
    first,
    lag,
    lead,
    lit,
    percentile,
)

from ordermill.functions.calendar import month_from_number, month_number, month_start
from ordermill.functions.money import safe_divide
from ordermill.operators.frames import fill_gaps, with_grand_total
from ordermill.operators.ordered import top_k, with_row_index, with_rank
from ordermill.session import materialize


def buyers(tickets: DataFrame) -> DataFrame:
    """Return each buyer's revenue, order count, and first and last purchase dates."""
    return tickets.groupBy("customer_id").agg(
        F.sum("revenue").alias("revenue"),
        count("*").alias("order_count"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def value_bands(tickets: DataFrame, num_bands: int = 4) -> DataFrame:
    """Split buyers into equal-sized bands by revenue, like `ntile`; band 1 spends the most."""
    ranked = with_row_index(
        buyers(tickets), [desc("revenue"), "customer_id"], "position"
    )
    band_size, num_larger_bands = divmod(ranked.count(), num_bands)
    band_expr = f"""1 + IF(
        position < {num_larger_bands * (band_size + 1)},
        position DIV {band_size + 1},
        (position - {num_larger_bands}) DIV {max(band_size, 1)}
    )"""
    return ranked.select(
        "*",
        safe_divide("revenue", "order_count").alias("average_ticket"),
        expr(band_expr).cast("int").alias("value_band"),
    ).drop("position")


def biggest_spenders(
    tickets: DataFrame, customers: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` buyers by spend, with their share of total revenue."""
    spend = tickets.groupBy("customer_id").agg(F.sum("revenue").alias("total_spent"))
    sort_order = [desc("total_spent"), "customer_id"]
    top_buyers = top_k(
        with_grand_total(spend, "total_spent", "all_revenue"), sort_order, k
    )
    return customers.join(broadcast(top_buyers), "customer_id").select(
        "place",
        "customer_id",
        col("name").alias("customer_name"),
        "total_spent",
        safe_divide("total_spent", "all_revenue").alias("revenue_share"),
    )


def compute_rfm_metrics(tickets: DataFrame) -> DataFrame:
    """Return each buyer's recency, order count and revenue, ignoring undated orders.

    Recency is the number of days from the buyer's last purchase to the latest purchase overall.
    """
    totals = materialize(buyers(tickets.where("day IS NOT NULL")))
    recency = datediff(totals.select(F.max("last_day")).scalar(), "last_day")
    return totals.select(
        "customer_id", recency.alias("recency_days"), "order_count", "revenue"
    )


def compute_rfm_scores(tickets: DataFrame, max_score: int = 5) -> DataFrame:
    """Score each buyer from 1 to `max_score` on recency, frequency and spend.

    Scores are based on the share of buyers who rank strictly lower, so ties get the same score.
    """
    metrics = compute_rfm_metrics(tickets)
    buyer_count = max(metrics.count(), 1)

    def score(num_below: Column) -> Column:
        return (1 + call_function("div", max_score * num_below, lit(buyer_count))).cast(
            "int"
        )

    def build_score_lookup(
        metric: str, worst_first: Column, score_col: str
    ) -> DataFrame:
        # Cardinality is low: one value per calendar day, or at most sqrt(2 * total orders).
        running_count = F.sum("count").over(Window.orderBy(worst_first))
        counts = metrics.groupBy(metric).count()
        return broadcast(
            counts.select(metric, score(running_count - col("count")).alias(score_col))
        )

    return (
        with_rank(metrics, "revenue", asc("revenue"), "customer_id", "spend_rank")
        .join(
            build_score_lookup("recency_days", desc("recency_days"), "recency_score"),
            "recency_days",
        )
        .join(
            build_score_lookup("order_count", asc("order_count"), "frequency_score"),
            "order_count",
        )
        .select(
            *metrics.columns,
            "recency_score",
            "frequency_score",
            score(col("spend_rank") - 1).alias("spend_score"),
        )
    )


def acquisition(tickets: DataFrame, customers: DataFrame) -> DataFrame:
    """Count customers acquired per month, by first purchase and by signup."""
    first_purchases = tickets.groupBy("customer_id").agg(
        F.min("day").alias("first_day")
    )
    return (
        customers.join(first_purchases, "customer_id", "left")
        .selectExpr(
            "first_day",
            "stack(2, first_day, false, signup_date, true) AS (day, signup)",
        )
        .where("day IS NOT NULL")
        .groupBy(month_start("day").alias("month_start"))
        .agg(
            expr("count_if(NOT signup) AS first_buyers"),
            expr("count_if(signup) AS signups"),
            expr("count_if(signup AND first_day IS NOT NULL) AS signups_who_bought"),
        )
    )


def split_new_vs_returning(tickets: DataFrame) -> DataFrame:
    """Split monthly buyers and revenue into new (first purchase month) and returning."""
    return (
        _get_purchase_months(tickets)
        .groupBy(month_from_number("month").alias("month_start"))
        .agg(
            expr("count_if(month = cohort) AS new_buyers"),
            expr("count_if(month > cohort) AS returning_buyers"),
            expr("sum(IF(month = cohort, revenue, 0)) AS new_revenue"),
            expr("sum(IF(month > cohort, revenue, 0)) AS returning_revenue"),
        )
    )


def monthly_churn(tickets: DataFrame) -> DataFrame:
    """Count each month's buyers who do not buy in the next; the last month is flagged as open."""
    return (
        _get_purchase_months(tickets)
        .groupBy("month")
        .agg(
            count("*").alias("active"),
            expr("count_if(next_month = month + 1) AS retained"),
        )
        .withColumn("churned", expr("active - retained"))
        .select(
            month_from_number("month").alias("month_start"),
            "active",
            "retained",
            "churned",
            safe_divide("churned", "active").alias("churn_rate"),
            expr("month = max(month) OVER () AS is_open"),
        )
    )


def cohort_retention(tickets: DataFrame) -> DataFrame:
    """Return the monthly retention rate of each first-purchase cohort."""
    retention = safe_divide("active_customers", "cohort_size")
    return (
        _aggregate_cohort_months(tickets)
        .drop("revenue")
        .withColumn("retention", retention)
    )


def compute_cohort_lifetime_value(tickets: DataFrame) -> DataFrame:
    """Return each cohort's cumulative revenue per customer by months since first purchase."""
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        _aggregate_cohort_months(tickets)
        .drop("active_customers")
        .withColumn("cumulative_revenue", F.sum("revenue").over(cohort_window))
        .withColumn(
            "value_per_customer", safe_divide("cumulative_revenue", "cohort_size")
        )
    )


def _get_purchase_months(tickets: DataFrame) -> DataFrame:
    """Return one row per customer and purchase month, with their first and next purchase months."""
    window = Window.partitionBy("customer_id").orderBy("month")
    return (
        tickets.where("day IS NOT NULL")
        .groupBy("customer_id", month_number("day").alias("month"))
        .agg(F.sum("revenue").alias("revenue"))
        .withColumns(
            {
                "cohort": F.min("month").over(window),
                "next_month": lead("month").over(window),
            }
        )
    )


def _aggregate_cohort_months(tickets: DataFrame) -> DataFrame:
    """Aggregate buyers and revenue per cohort for every month up to the last one with a sale."""
    activity = (
        _get_purchase_months(tickets)
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
        .selectExpr("*", "max(month) OVER () AS last_month")
    )
    cohort_window = Window.partitionBy("cohort").orderBy("month")
    return fill_gaps(activity, "month", keys=["cohort"], until="last_month").select(
        month_from_number("cohort").alias("cohort_month"),
        expr("month - cohort AS months_since"),
        first("active_customers").over(cohort_window).alias("cohort_size"),
        "active_customers",
        "revenue",
    )


def compute_repurchase_intervals(orders: DataFrame) -> DataFrame:
    """Summarize the calendar days between consecutive orders for each repeat customer.

    Additional orders on the same day are 0-day gaps, so they are counted rather than sorted.
    """
    window = Window.partitionBy("customer_id").orderBy("day")
    daily_orders = (
        orders.dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id", col("order_date").cast("date").alias("day"))
        .count()
        .withColumn("wait", datediff("day", lag("day").over(window)))
    )
    gaps = daily_orders.selectExpr(
        "customer_id", "day", "stack(2, wait, 1L, 0, count - 1) AS (gap, times)"
    ).where("gap IS NOT NULL AND times > 0")
    return gaps.groupBy("customer_id").agg(
        expr("sum(times) + 1 AS order_count"),
        expr("min_by(gap, struct(day, -gap)) AS first_gap_days"),
        F.max("gap").alias("longest_gap_days"),
        safe_divide(F.sum("gap"), F.sum("times")).alias("mean_gap_days"),
        percentile("gap", 0.5, col("times")).alias("median_gap_days"),
    )
