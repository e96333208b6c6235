"""Order anomaly detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lit,
    sqrt,
    struct,
    zeroifnull,
)

from ordermill.model import Shop
from ordermill.models.regression import standardize_features
from ordermill.operators.frames import skew_join_aggregate
from ordermill.session import materialize

# Prior strength, in orders, for smoothing a customer's statistics towards the shop-wide ones.
_PRIOR_ORDERS = 10

# Anomaly features, each transformed to a scale on which differences are comparable.
_FEATURES = {
    "lines": "log1p(zeroifnull(line_count))",
    "units": "log1p(zeroifnull(unit_count))",
    "amount": "log1p(zeroifnull(gross))",
    "prices": "zeroifnull(price_gap)",
    "discount": "log1p(zeroifnull(try_divide(rebate, gross)))",
    "time_of_day": "zeroifnull(cos(radians(15 * (hour(order_date) - 4))))",
    "same_day_orders": "ln(coalesce(orders_that_day, 1))",
    "before_signup": "double(coalesce(day < signup_date, false))",
}


def score_order_anomalies(shop: Shop) -> DataFrame:
    """Score every order by how far it deviates from the same customer's other orders.

    Each feature gets a z-score against the customer's mean and standard deviation. Both are
    smoothed towards the shop-wide values, which are the fallback for new or unknown customers.
    `score` is the L2 norm of the z-scores and `main_reason` is the feature that contributes most.
    """
    features_df = materialize(_build_order_features(shop))
    standardized = features_df.withColumns(standardize_features(features_df, _FEATURES))
    customer_stats = standardized.groupBy("customer_id").agg(
        count("*").alias("orders"),
        *(F.sum(feature).alias(f"{feature}_sum") for feature in _FEATURES),
        *(
            F.sum(col(feature) ** 2).alias(f"{feature}_squares")
            for feature in _FEATURES
        ),
    )
    scored = skew_join_aggregate(
        standardized, customer_stats, "customer_id", "left"
    ).withColumns(
        {f"{feature}_z": _leave_one_out_z_score(feature) for feature in _FEATURES}
    )
    z_scores = {feature: col(f"{feature}_z") for feature in _FEATURES}
    magnitudes = (
        struct(F.abs(z), lit(feature).alias("trait")) for feature, z in z_scores.items()
    )
    return scored.select(
        "order_id",
        "customer_id",
        sqrt(sum(z * z for z in z_scores.values())).alias("score"),
        greatest(*magnitudes)["trait"].alias("main_reason"),
        *z_scores.values(),
    )


def _leave_one_out_z_score(feature: str) -> Column:
    """Return a z-score against the customer's other orders, with a prior of mean 0, variance 1."""
    value = col(feature)
    effective_count = zeroifnull(col("orders") - 1) + _PRIOR_ORDERS
    mean = zeroifnull(col(f"{feature}_sum") - value) / effective_count
    mean_square = (
        zeroifnull(col(f"{feature}_squares") - value * value) + _PRIOR_ORDERS
    ) / effective_count
    return (value - mean) / sqrt(mean_square - mean * mean)


def _build_order_features(shop: Shop) -> DataFrame:
    order_stats = (
        shop.order_items.join(shop.products, "products_id", "left")
        .groupBy("order_id")
        .agg(
            count("*").alias("line_count"),
            expr("sum(abs(bigint(quantity))) AS unit_count"),
            expr("double(sum(abs(quantity * unit_price))) AS gross"),
            expr("double(sum(abs(discount))) AS rebate"),
            expr("max(abs(log1p(abs(unit_price)) - log1p(abs(price)))) AS price_gap"),
        )
    )
    orders = shop.orders.withColumn("day", col("order_date").cast("date"))
    daily_counts = orders.groupBy("customer_id", "day").agg(
        count("*").alias("orders_that_day")
    )
    return (
        skew_join_aggregate(
            orders,
            daily_counts.where("orders_that_day > 1"),
            ["customer_id", "day"],
            "left",
        )
        .join(order_stats, "order_id", "left")
        .join(shop.customers, "customer_id", "left")
        .selectExpr(
            "order_id",
            "customer_id",
            *(f"{sql} AS {name}" for name, sql in _FEATURES.items()),
        )
    )
