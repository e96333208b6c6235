"""Entry points that run the models on a data directory, with a time-based holdout for testing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.calendar import Period
from ordermill.kpis import facts
from ordermill.models import customers
from ordermill.models.categories import suggest_categories
from ordermill.models.forecasts import forecast_revenue
from ordermill.models.loss_risk import predict_loss_risk
from ordermill.models.recommendations import recommend
from ordermill.models.unusual_orders import score_order_anomalies
from ordermill.sources.parquet import read_shop

HOLDOUT_PERIOD = Period(date(2025, 10, 1), date(2025, 12, 31))
CUTOFF = HOLDOUT_PERIOD.first_day


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's churn probability and actual outcome for the holdout quarter."""
    return customers.churn(
        read_shop(spark, data_dir).orders, CUTOFF, HOLDOUT_PERIOD.days
    )


def customer_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted and actual spend for the holdout quarter."""
    tickets = facts.tickets(read_shop(spark, data_dir))
    return customers.forecast_spend(tickets, CUTOFF, HOLDOUT_PERIOD.days)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend."""
    return customers.segments(facts.tickets(read_shop(spark, data_dir)))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per customer that they had not purchased before the cutoff."""
    return recommend(
        facts.sale_lines(read_shop(spark, data_dir).within(Period.before(CUTOFF)))
    )


def category_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four weeks of forecast and actual daily revenue for every category."""
    return forecast_revenue(facts.order_categories(read_shop(spark, data_dir)), CUTOFF)


def order_loss_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cancellation or refund probability and outcome of orders from the cutoff on."""
    return predict_loss_risk(read_shop(spark, data_dir).orders, CUTOFF)


def product_category_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for every product from its name, without using its own label."""
    return suggest_categories(read_shop(spark, data_dir).products)


def unusual_order_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each order's size, prices, discounts and timing are for its customer."""
    return score_order_anomalies(read_shop(spark, data_dir))
