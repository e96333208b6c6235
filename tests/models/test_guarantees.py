"""Model invariants that hold for any dataset: output row coverage and no data leakage."""

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import desc, expr

from ordermill.kpis import facts
from ordermill.kpis.sql import SALE_LINES
from ordermill.model import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from ordermill.models import categories, customers, queries, sql
from ordermill.models.forecasts import forecast_revenue
from ordermill.models.loss_risk import predict_loss_risk
from ordermill.models.queries import CUTOFF
from ordermill.models.unusual_orders import score_order_anomalies
from ordermill.sources.parquet import read_shop
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_shop,
    make_table,
    collect_sorted_rows,
    run_sql,
)


@pytest.mark.parametrize(
    ("query", "observed", "prediction", "low", "high"),
    [
        (queries.churn_prediction, sql.OBSERVED_CHURN, "churn_probability", 0, 1),
        (
            queries.customer_spend_forecast,
            sql.OBSERVED_SPEND,
            "predicted_spend",
            0,
            math.inf,
        ),
        (queries.customer_segments, sql.RECENCY_FREQUENCY_SPEND, "segment", 0, 4),
        (queries.order_loss_risk, sql.OBSERVED_LOSSES, "loss_probability", 0, 1),
        (
            queries.category_revenue_forecast,
            sql.OBSERVED_CATEGORY_REVENUE,
            "forecast_revenue",
            -math.inf,
            math.inf,
        ),
    ],
    ids=["churn", "spend", "segments", "losses", "revenue"],
)
def test_every_row_has_finite_prediction_in_range(
    spark, data_dir, query, observed, prediction, low, high
):
    result = query(spark, data_dir)
    assert_matches_sql(result.drop(prediction), observed, data_dir)
    for (value,) in result.select(prediction).collect():
        assert math.isfinite(value) and low <= value <= high


@pytest.mark.parametrize(
    "predict",
    [
        lambda shop: customers.churn(shop.orders, CUTOFF, 92).drop("churned"),
        lambda shop: customers.forecast_spend(facts.tickets(shop), CUTOFF, 92).drop(
            "actual_spend"
        ),
        lambda shop: forecast_revenue(facts.order_categories(shop), CUTOFF).drop(
            "actual_revenue"
        ),
    ],
    ids=["churn", "spend", "revenue"],
)
def test_holdout_orders_do_not_leak_into_predictions(spark, medium_data, predict):
    shop = read_shop(spark, medium_data)
    pre_cutoff_shop = shop.replacing(
        ORDERS, shop.orders.where(f"order_date < DATE '{CUTOFF}'")
    )
    assert_same_rows(predict(shop).collect(), predict(pre_cutoff_shop).collect())


def test_revenue_forecast_is_robust_to_single_day_outlier(spark):
    def forecast(peak: int):
        daily_df = spark.range(1, 200).selectExpr(
            "'Home' AS category",
            f"date_sub(DATE '{CUTOFF}', int(id)) AS day",
            f"IF(id = 21, {peak}, 100 + 10 * (id % 7)) AS line_count",
            "CAST(line_count AS DECIMAL(18, 2)) AS revenue",
        )
        return [
            row.forecast_revenue
            for row in sorted(forecast_revenue(daily_df, CUTOFF).collect())
        ]

    assert forecast(peak=1_000_000) == pytest.approx(forecast(peak=100), rel=0.01)


def test_revenue_forecast_equals_mean_for_intermittent_demand(spark):
    sparse_sales_df = spark.range(3, 700, 5).selectExpr(
        "'Sea' AS category",
        f"date_sub(DATE '{CUTOFF}', int(id)) AS day",
        "1 AS line_count",
        "CAST(500 AS DECIMAL(18, 2)) AS revenue",
    )
    forecast = [
        row.forecast_revenue
        for row in forecast_revenue(sparse_sales_df, CUTOFF).collect()
    ]
    assert forecast == pytest.approx([100] * 28, rel=0.01)


def test_holdout_labels_do_not_leak_into_loss_probability(spark, medium_data):
    orders_df = read_shop(spark, medium_data).orders
    flipped_status = expr(
        f"IF(order_date >= DATE '{CUTOFF}' AND status = 'paid', 'refunded', status)"
    )
    original, relabelled = (
        predict_loss_risk(df, CUTOFF).drop("lost").collect()
        for df in (orders_df, orders_df.withColumn("status", flipped_status))
    )
    assert_same_rows(original, relabelled)


def test_recommends_up_to_ten_unpurchased_products_per_customer(spark, data_dir):
    purchases_sql = f"""
        WITH {SALE_LINES}
        SELECT customer_id, list(products_id) FROM dated_lines WHERE day < '{CUTOFF}' GROUP BY 1"""
    purchased = {
        customer: set(items)
        for customer, items in run_sql(purchases_sql, data_dir).fetchall()
    }
    sold_products = set().union(*purchased.values())
    recommendations = {customer: [] for customer in purchased}
    for row in sorted(queries.product_recommendations(spark, data_dir).collect()):
        recommendations[row.customer_id].append(row)
    for customer, rows in recommendations.items():
        candidates = sold_products - purchased[customer]
        assert [row.place for row in rows] == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len({row.products_id for row in rows} & candidates) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )


def collect_suggestions(spark, labelled_names):
    rows = [
        (f"p{i}", "", name, label, "1")
        for i, (name, label) in enumerate(labelled_names)
    ]
    suggestions_df = categories.suggest_categories(make_table(spark, PRODUCTS, rows))
    return [row[2:] for row in collect_sorted_rows(suggestions_df)]


def test_suggestion_ignores_own_label_and_is_case_insensitive(spark):
    other_products = [
        ("red mug", "Home"),
        ("blue mug", "Home"),
        ("red ball", "Sport"),
        (None, ""),
    ]
    suggestions = [
        collect_suggestions(spark, [(name, label), *other_products])[0]
        for name, label in [
            ("red mug", "Home"),
            ("RED Mug", "Sport"),
            ("red mug", "Unique"),
        ]
    ]
    assert suggestions[0][0] == "Home"
    assert suggestions == [suggestions[0]] * 3


def test_suggestion_is_null_only_when_no_other_product_is_labelled(spark):
    assert collect_suggestions(spark, [("mug", "Home"), (None, None)]) == [
        (None, None),
        ("Home", 1.0),
    ]
    assert (
        collect_suggestions(spark, [("mug", ""), ("mug", None)]) == [(None, None)] * 2
    )


def test_every_order_has_finite_anomaly_score(spark, data_dir):
    result = queries.unusual_order_scores(spark, data_dir).collect()
    expected = run_sql(
        "SELECT order_id, customer_id FROM shop_orders", data_dir
    ).fetchall()
    assert_same_rows([row[:2] for row in result], expected)
    assert all(math.isfinite(row.score) and row.main_reason for row in result)


def test_anomaly_scores_are_relative_to_customer_history(spark):
    def make_order(n, customer, hour=14, quantity=1, price=10, discount=0):
        placed_at = datetime(2025, 1, 1, hour) + timedelta(days=n)
        return (n, customer, placed_at, "paid", "pix"), (
            n,
            n,
            "p",
            quantity,
            price,
            discount,
        )

    retail = [make_order(n, f"home{n % 3}", quantity=1 + n % 2) for n in range(120)]
    wholesale = [make_order(n, "trader", quantity=200 + n % 7) for n in range(120, 160)]
    anomalies = {
        "units": make_order(200, "home0", quantity=200),
        "prices": make_order(201, "home1", price=5),
        "discount": make_order(202, "home2", discount=9),
        "time_of_day": make_order(203, "home0", hour=3),
    }
    orders, items = zip(*retail, *wholesale, *anomalies.values())
    tables = {
        CUSTOMERS: [],
        PRODUCTS: [("p", "", "", "", 10)],
        ORDERS: orders,
        ORDER_ITEMS: items,
    }
    top_rows = (
        score_order_anomalies(make_shop(spark, tables)).orderBy(desc("score")).take(4)
    )
    reasons = {
        row.order_id: row.main_reason.replace("amount", "units") for row in top_rows
    }
    assert reasons == {
        str(order[0]): reason for reason, (order, _) in anomalies.items()
    }
