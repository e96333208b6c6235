"""Each model must roughly match or outperform a simple baseline on held-out data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from ordermill.functions.calendar import Period
from ordermill.kpis import facts
from ordermill.kpis.sql import SALE_LINES
from ordermill.models import customers, queries
from ordermill.sources.parquet import read_shop
from tests.support import run_sql

CUTOFF = pd.Timestamp(queries.CUTOFF)


@pytest.fixture(params=["medium_data", "large_data"])
def real_data(request):
    return request.getfixturevalue(request.param)


def dated_lines(data_dir: str) -> pd.DataFrame:
    return run_sql(f"WITH {SALE_LINES} FROM dated_lines", data_dir).df()


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_churn_is_calibrated_and_matches_idle_days_baseline_auc(spark, real_data):
    result = queries.churn_prediction(spark, real_data).toPandas()
    baseline_auc = area_under_curve(result.idle_days, result.churned)
    assert (
        area_under_curve(result.churn_probability, result.churned)
        >= baseline_auc - 0.01
    )
    assert result.churn_probability.mean() == pytest.approx(
        result.churned.mean(), abs=0.07
    )


def test_spend_forecast_beats_previous_quarter_baseline(spark, real_data):
    result = (
        queries.customer_spend_forecast(spark, real_data)
        .toPandas()
        .set_index("customer_id")
    )
    log_spend = np.log1p(result.astype(float).clip(lower=0))
    msle = log_spend.sub(log_spend.actual_spend, axis=0).pow(2).mean()
    assert msle.predicted_spend < msle.previous_spend


def test_churn_and_spend_meet_baselines_when_trained_on_one_quarter(spark, large_data):
    shop = read_shop(spark, large_data).within(Period(first_day=date(2025, 7, 1)))
    churn = customers.churn(shop.orders, queries.CUTOFF, 92).toPandas()
    baseline_auc = area_under_curve(churn.idle_days, churn.churned)
    assert (
        area_under_curve(churn.churn_probability, churn.churned) >= baseline_auc - 0.01
    )
    assert churn.churn_probability.mean() == pytest.approx(
        churn.churned.mean(), abs=0.07
    )

    spend = customers.forecast_spend(facts.tickets(shop), queries.CUTOFF, 92).toPandas()
    log_spend = np.log1p(spend.set_index("customer_id").astype(float).clip(lower=0))
    msle = log_spend.sub(log_spend.actual_spend, axis=0).pow(2).mean()
    assert msle.predicted_spend < msle.previous_spend


def test_segments_converge_with_low_within_cluster_variance(spark, real_data):
    result = queries.customer_segments(spark, real_data).toPandas()
    log_rfm = np.log1p(
        result[["recency_days", "order_count", "revenue"]].astype(float).clip(lower=0)
    )
    features = (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)
    centroids = features.groupby(result.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.98
    assert (
        distances[result.index, result.segment].sum()
        <= 0.35 * (features**2).sum().sum()
    )


def test_recommendation_hit_rate_meets_popularity_baseline(spark, real_data):
    lines = dated_lines(real_data)
    train = lines[lines.day < CUTOFF]
    holdout = lines[lines.day >= CUTOFF]
    purchased = train.groupby("customer_id").products_id.agg(set)
    relevant = holdout.groupby("customer_id").products_id.agg(set)
    popular = list(
        train.groupby("products_id").customer_id.nunique().nlargest(500).index
    )
    result = queries.product_recommendations(spark, real_data).toPandas()
    recommended = result.groupby("customer_id").products_id.agg(set)

    returning_ids = purchased.index.intersection(relevant.index)
    hits = sum(bool(recommended[c] & relevant[c]) for c in returning_ids)
    baseline_hits = sum(
        not relevant[c].isdisjoint([p for p in popular if p not in purchased[c]][:10])
        for c in returning_ids
    )
    assert hits >= baseline_hits


def test_revenue_forecast_beats_seasonal_naive_baseline(spark, real_data):
    lines = dated_lines(real_data).fillna({"category": "none"})
    last_week = lines[
        lines.day.between(CUTOFF - pd.Timedelta(days=7), CUTOFF, inclusive="left")
    ]
    weekday_revenue = last_week.groupby(
        ["category", last_week.day.dt.weekday]
    ).value.sum()
    model_error = baseline_error = 0
    for category, day, actual, forecast in queries.category_revenue_forecast(
        spark, real_data
    ).collect():
        baseline = weekday_revenue.get(
            ("none" if category is None else category, day.weekday()), 0
        )
        model_error += abs(forecast - float(actual))
        baseline_error += abs(baseline - float(actual))
    assert model_error < baseline_error


def test_loss_risk_is_calibrated_and_matches_payment_method_baseline_auc(
    spark, real_data
):
    settled_sql = "FROM shop_orders WHERE status IN ('paid', 'cancelled', 'refunded')"
    orders = (
        run_sql(settled_sql, real_data)
        .df()
        .assign(was_lost=lambda df: df.status != "paid")
    )
    train = orders[orders.order_date < CUTOFF]
    result = (
        queries.order_loss_risk(spark, real_data)
        .toPandas()
        .merge(orders, on="order_id")
    )
    method_loss_rate = result.payment_method.map(
        train.groupby("payment_method").was_lost.mean()
    )
    baseline_auc = area_under_curve(
        method_loss_rate.fillna(train.was_lost.mean()), result.lost
    )
    assert area_under_curve(result.loss_probability, result.lost) >= baseline_auc - 0.01
    assert result.loss_probability.mean() == pytest.approx(result.lost.mean(), abs=0.04)


def test_category_suggestions_meet_accuracy_threshold(spark, real_data):
    labelled_df = queries.product_category_suggestions(spark, real_data).where(
        "category <> ''"
    )
    result = labelled_df.toPandas()
    assert (result.suggested_category == result.category).mean() >= 0.75
