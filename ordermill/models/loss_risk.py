"""Order cancellation and refund risk prediction."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from ordermill.functions.calendar import Period
from ordermill.models.regression import fit_logistic_regression
from ordermill.session import materialize, materialize_as_parquet

# Prior strength, in orders, for smoothing a group's loss rate towards the overall rate.
_METHOD_PRIOR_ORDERS = 20
_CUSTOMER_PRIOR_ORDERS = 10

_FEATURES = (
    "ln(method_rate / (1 - method_rate))",
    f"zeroifnull(excess_losses / (past_orders + {_CUSTOMER_PRIOR_ORDERS}))",
)


def predict_loss_risk(orders: DataFrame, cutoff: date) -> DataFrame:
    """Predict the cancellation or refund probability of each settled order from `cutoff` onwards.

    The features are the payment method's loss rate and the customer's past losses in excess of
    those expected from their payment methods. Customer statistics are leave-one-out in training,
    so that a training order is treated like an unseen one.
    """
    settled = orders.where(col("status").isin("paid", "cancelled", "refunded"))
    settled = settled.withColumn("lost", col("status") != "paid")
    history = materialize(
        settled.where(Period.before(cutoff).contains("order_date"))
        .groupBy("customer_id", "payment_method", "lost")
        .agg(count("*").alias("orders"))
    )
    overall_rate, method_rates = _compute_loss_rates(history)

    def with_method_rate(df: DataFrame) -> DataFrame:
        joined = df.join(method_rates, "payment_method", "left")
        return joined.fillna({"method_rate": overall_rate})

    history = with_method_rate(history)
    residual = col("lost").cast("int") - col("method_rate")
    customer_stats = materialize(
        history.groupBy("customer_id").agg(
            F.sum("orders").alias("past_orders"),
            F.sum(col("orders") * residual).alias("excess_losses"),
        )
    )
    train_df = (
        history.join(customer_stats, "customer_id", "left")
        .withColumn("past_orders", col("past_orders") - 1)
        .withColumn("excess_losses", col("excess_losses") - residual)
    )
    probability = fit_logistic_regression(train_df, _FEATURES, "lost", weight="orders")
    return (
        with_method_rate(settled.where(Period(first_day=cutoff).contains("order_date")))
        .join(customer_stats, "customer_id", "left")
        .select("order_id", "lost", probability.alias("loss_probability"))
    )


def _compute_loss_rates(history: DataFrame) -> tuple[float, DataFrame]:
    """Return the overall and per-payment-method loss rates, smoothed so that none is 0 or 1."""
    order_count = zeroifnull(F.sum("orders"))
    loss_count = zeroifnull(F.sum(when(col("lost"), col("orders"))))
    (overall_rate,) = history.select((loss_count + 1) / (order_count + 2)).first()
    smoothed_rate = (loss_count + _METHOD_PRIOR_ORDERS * overall_rate) / (
        order_count + _METHOD_PRIOR_ORDERS
    )
    method_rates = history.groupBy("payment_method").agg(
        smoothed_rate.alias("method_rate")
    )
    return overall_rate, materialize_as_parquet(method_rates)
