"""Customer churn prediction, spend forecasting and segmentation."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expm1, expr, greatest, lit

from ordermill.kpis.customers import compute_rfm_metrics
from ordermill.models.regression import (
    fit_logistic_regression,
    fit_linear_regression,
    standardize_features,
)
from ordermill.session import materialize

# Training snapshots are taken at every whole horizon back to the start of the history, and at these
# fractions of a horizon, so that a history shorter than one horizon still yields examples.
_PARTIAL_HORIZON_FRACTIONS = (1 / 8, 1 / 4, 1 / 2, 3 / 4)

# Weight each example by the fraction of a horizon it covers, with a half-life of one horizon.
_SAMPLE_WEIGHT = "covered * pow(0.5, horizons_back)"

_BEHAVIOUR_FEATURES = (
    "log1p(idle_days)",
    "log1p(tenure_days)",
    "log1p(buying_days)",
    "log1p(recent_buying_days)",
    "log1p(yearly_buying_days)",
    "log1p(idle_days * buying_days / tenure_days)",
    # Ever fewer of the remaining customers return as the label window grows, so this term plateaus.
    "pow(covered, -0.7)",
)


def _log_spend(amount: str) -> str:
    return f"log1p(greatest({amount}, 0))"


def churn(orders: DataFrame, cutoff: date, horizon_days: int) -> DataFrame:
    """Predict each customer's probability of not ordering in the `horizon_days` from `cutoff`."""
    purchases = orders.selectExpr(
        "customer_id", "CAST(order_date AS DATE) AS day", "0 AS revenue"
    )
    train_df, scoring_df = _build_customer_snapshots(purchases, cutoff, horizon_days)
    churn_label = "coming_buying_days = 0"
    return scoring_df.select(
        "customer_id",
        "idle_days",
        expr(churn_label).alias("churned"),
        fit_logistic_regression(
            train_df, _BEHAVIOUR_FEATURES, churn_label, _SAMPLE_WEIGHT
        ).alias("churn_probability"),
    )


def forecast_spend(tickets: DataFrame, cutoff: date, horizon_days: int) -> DataFrame:
    """Forecast each customer's typical spend in the `horizon_days` from `cutoff`.

    Uses a two-part model on a log scale: predicted log spend is the probability of any spend
    times the expected log spend given that the customer spends.
    """
    train_df, scoring_df = _build_customer_snapshots(tickets, cutoff, horizon_days)
    features = [
        *_BEHAVIOUR_FEATURES,
        _log_spend("recent_spend"),
        _log_spend("lifetime_spend / buying_days"),
    ]
    has_spend = "coming_spend > 0"
    conditional_log_spend = fit_linear_regression(
        train_df.where(has_spend), features, _log_spend("coming_spend"), _SAMPLE_WEIGHT
    )
    expected_log_spend = (
        fit_logistic_regression(train_df, features, has_spend, _SAMPLE_WEIGHT)
        * conditional_log_spend
    )
    return scoring_df.select(
        "customer_id",
        col("recent_spend").alias("previous_spend"),
        col("coming_spend").alias("actual_spend"),
        expm1(greatest(expected_log_spend, lit(0.0))).alias("predicted_spend"),
    )


def _build_customer_snapshots(
    purchases: DataFrame, cutoff: date, horizon_days: int
) -> tuple[DataFrame, DataFrame]:
    """Return customer features and labels at earlier cutoffs (training) and at `cutoff` (scoring).

    The training set excludes all data from `cutoff` onwards, so its label windows may be truncated:
    `covered` is the fraction of the horizon that was observed.
    """
    age_expr = f"datediff(DATE '{cutoff}', day)"
    partial_offsets = ", ".join(
        str(math.ceil(fraction * horizon_days))
        for fraction in _PARTIAL_HORIZON_FRACTIONS
    )
    full_offsets = f"sequence(0, greatest(age, 0) + {horizon_days}, {horizon_days})"
    history_filter = "FILTER (WHERE ago > 0)"
    label_filter = "FILTER (WHERE ago <= 0)"
    recent_filter = f"FILTER (WHERE ago BETWEEN 1 AND {horizon_days})"
    snapshots = materialize(
        purchases.dropna(subset=["customer_id", "day"])
        .groupBy("customer_id", "day")
        .agg(F.sum("revenue").alias("spend"))
        .selectExpr("*", f"{age_expr} AS age")
        .selectExpr(
            "*",
            f"explode(array_union({full_offsets}, array({partial_offsets}))) AS days_back",
        )
        .selectExpr(
            "*",
            "age - days_back AS ago",
            f"days_back / {horizon_days} AS horizons_back",
        )
        .where(f"ago > -{horizon_days} AND (age > 0 OR days_back = 0)")
        .groupBy("customer_id", "horizons_back")
        .agg(
            expr(f"min(ago) {history_filter} AS idle_days"),
            expr(f"max(ago) {history_filter} AS tenure_days"),
            expr(f"count(*) {history_filter} AS buying_days"),
            expr(f"sum(spend) {history_filter} AS lifetime_spend"),
            expr("count_if(ago BETWEEN 1 AND 365) AS yearly_buying_days"),
            expr(f"count(*) {recent_filter} AS recent_buying_days"),
            expr(f"zeroifnull(sum(spend) {recent_filter}) AS recent_spend"),
            expr(f"count(*) {label_filter} AS coming_buying_days"),
            expr(f"zeroifnull(sum(spend) {label_filter}) AS coming_spend"),
        )
        .where("buying_days > 0")
        .withColumn(
            "covered", expr("IF(horizons_back = 0, 1, least(horizons_back, 1))")
        )
    )
    return snapshots.where("horizons_back > 0"), snapshots.where("horizons_back = 0")


def segments(tickets: DataFrame, num_segments: int = 5, seed: int = 0) -> DataFrame:
    """Cluster customers with k-means on standardised log recency, order count and revenue."""
    rfm_metrics = materialize(compute_rfm_metrics(tickets))
    if rfm_metrics.isEmpty():
        return rfm_metrics.withColumn("segment", lit(0))

    features = ["log1p(recency_days)", "log1p(order_count)", _log_spend("revenue")]
    feature_array = array(*standardize_features(rfm_metrics, features).values())
    features_df = rfm_metrics.withColumn("features", array_to_vector(feature_array))
    model = KMeans(
        k=num_segments, seed=seed, maxIter=60, tol=0.01, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
