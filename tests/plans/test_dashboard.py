from datetime import date

import pytest

from ordermill.functions.calendar import Period
from ordermill.ingest.load import load_feeds
from ordermill.kpis import sql
from ordermill.kpis.queries import REPORTING_PERIOD
from ordermill.marts.build import SALES_SUMMARY, build_mart, is_current
from ordermill.plans.dashboard import publish_dashboard
from ordermill.sinks.warehouse import create_scratch_warehouse
from ordermill.sources.parquet import read_feeds
from tests.support import (
    Stopped,
    assert_matches_sql,
    collect_sorted_rows,
    stopping_after,
)


def test_dashboard_tables_are_replaced_atomically(spark, awkward_data):
    warehouse = create_scratch_warehouse(spark, awkward_data)

    def assert_table_matches(name, expected_sql):
        assert_matches_sql(
            warehouse.table(f"dashboard_{name}").read(), expected_sql, awkward_data
        )

    table_names = publish_dashboard(warehouse, REPORTING_PERIOD)
    published = warehouse.snapshots()
    assert list(published) == table_names
    with pytest.raises(Stopped), stopping_after(warehouse, commits=0):
        publish_dashboard(warehouse, Period())
    assert warehouse.snapshots() == published
    period_filter = "month_start BETWEEN '2025-09-01' AND '2025-12-31'"
    assert_table_matches("revenue_overview", sql.REVENUE_OVERVIEW)
    assert_table_matches(
        "monthly_growth", f"FROM ({sql.MONTHLY_GROWTH}) WHERE {period_filter}"
    )
    cohorts_df = (
        warehouse.table("dashboard_cohort_retention").read().where("months_since = 0")
    )
    assert [row.cohort_size for row in cohorts_df.collect()] == [1, 1, 1]

    with stopping_after(warehouse, commits=1):
        publish_dashboard(warehouse, Period())
    assert_table_matches("monthly_growth", sql.MONTHLY_GROWTH)
    assert_table_matches("cohort_retention", sql.COHORT_RETENTION)
    assert_table_matches("category_by_month", sql.CATEGORY_REVENUE_BY_MONTH)


def test_kpis_are_identical_with_stale_and_current_sales_mart(spark, awkward_data):
    warehouse = create_scratch_warehouse(spark, awkward_data)

    def publish_and_collect_kpis():
        table_names = publish_dashboard(warehouse, REPORTING_PERIOD)
        return {
            name: collect_sorted_rows(warehouse.table(name).read())
            for name in table_names
        }

    build_mart(warehouse, SALES_SUMMARY)
    load_feeds(warehouse, read_feeds(spark, awkward_data))
    assert not is_current(warehouse, SALES_SUMMARY)
    base_table_kpis = publish_and_collect_kpis()

    build_mart(warehouse, SALES_SUMMARY, refresh=True)
    assert is_current(warehouse, SALES_SUMMARY)
    assert publish_and_collect_kpis() == base_table_kpis


def test_every_dashboard_table_matches_reference_sql(spark, tiny_data):
    expected = {
        "revenue_overview": sql.REVENUE_OVERVIEW,
        "monthly_growth": sql.MONTHLY_GROWTH,
        "quarterly_growth": sql.QUARTERLY_GROWTH,
        "rolling_trend": sql.ROLLING_REVENUE_AND_BUYERS,
        "revenue_by_status": sql.REVENUE_BY_STATUS_PAYMENT,
        "revenue_by_geography": sql.REVENUE_BY_GEOGRAPHY,
        "category_performance": sql.CATEGORY_PERFORMANCE,
        "acquisition": sql.CUSTOMER_ACQUISITION,
        "cohort_retention": sql.COHORT_RETENTION,
        "monthly_churn": sql.MONTHLY_CHURN,
        "value_bands": sql.CUSTOMER_VALUE_BANDS,
        "biggest_spenders": sql.BIGGEST_SPENDERS,
        "abc_classes": sql.ABC_CLASSIFICATION,
        "top_products": sql.TOP_PRODUCTS_BY_REVENUE,
        "category_by_month": sql.CATEGORY_REVENUE_BY_MONTH,
        "items_sold": sql.ITEMS_SOLD_ROLLUP,
    }
    warehouse = create_scratch_warehouse(spark, tiny_data)
    table_names = publish_dashboard(warehouse, Period())
    assert table_names == [f"dashboard_{name}" for name in expected]
    for name, expected_sql in zip(table_names, expected.values()):
        assert_matches_sql(warehouse.table(name).read(), expected_sql, tiny_data)


def test_historical_churn_accounts_for_customers_returning_after_period(
    spark, tiny_data
):
    warehouse = create_scratch_warehouse(spark, tiny_data)
    september = date(2025, 9, 1)
    publish_dashboard(warehouse, Period.starting(september, days=30))
    churn_df = warehouse.table("dashboard_monthly_churn").read()
    assert collect_sorted_rows(churn_df) == [(september, 2, 1, 1, 0.5, False)]
    assert collect_sorted_rows(
        warehouse.table("dashboard_revenue_overview").read()
    ) == [(81, 2, 2, 4, 40.5)]
