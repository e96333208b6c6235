"""Dashboard KPI queries, each computed directly from the typed tables in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.calendar import Period
from ordermill.kpis import customers, facts, products, revenue, sketches
from ordermill.sinks.warehouse import create_scratch_warehouse
from ordermill.sources.parquet import read_shop

REPORTING_PERIOD = Period(date(2025, 9, 1), date(2025, 12, 31))


def revenue_overview(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return revenue, orders, buyers, items sold and average order value for the period."""
    return revenue.compute_overview(
        facts.tickets(read_shop(spark, data_dir).within(period))
    )


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and growth, including months with no sales."""
    return revenue.monthly_growth(facts.tickets(read_shop(spark, data_dir)))


def quarterly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly revenue and growth, including quarters with no sales."""
    return revenue.quarterly_growth(facts.tickets(read_shop(spark, data_dir)))


def rolling_revenue_and_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue with trailing 7-day and 28-day sums and 28-day distinct buyers."""
    return revenue.rolling_trend(facts.tickets(read_shop(spark, data_dir)))


def revenue_by_status_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by order status and payment method."""
    return revenue.aggregate_by_status_and_payment(
        facts.tickets(read_shop(spark, data_dir))
    )


def revenue_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers, buyers and revenue by country, state and city, with subtotals."""
    shop = read_shop(spark, data_dir)
    return revenue.aggregate_by_geography(facts.tickets(shop), shop.customers)


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count, units, gross amount, discount and net value of each order."""
    shop = read_shop(spark, data_dir)
    return revenue.compute_order_totals(shop.orders, shop.order_items)


def new_vs_returning_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly buyers and revenue, split between new and returning customers."""
    return customers.split_new_vs_returning(facts.tickets(read_shop(spark, data_dir)))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly retention rate of each first-purchase cohort."""
    return customers.cohort_retention(facts.tickets(read_shop(spark, data_dir)))


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative revenue per customer for each first-purchase cohort."""
    return customers.compute_cohort_lifetime_value(
        facts.tickets(read_shop(spark, data_dir))
    )


def customer_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers acquired per month, by first purchase and by signup."""
    shop = read_shop(spark, data_dir)
    return customers.acquisition(facts.tickets(shop), shop.customers)


def customer_value_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's revenue, orders, purchase date range, average order value and quartile."""
    return customers.value_bands(facts.tickets(read_shop(spark, data_dir)))


def biggest_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by spend, with their share of total revenue."""
    shop = read_shop(spark, data_dir)
    return customers.biggest_spenders(facts.tickets(shop), shop.customers)


def monthly_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's buyers who do not buy in the following month."""
    return customers.monthly_churn(facts.tickets(read_shop(spark, data_dir)))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend."""
    return customers.compute_rfm_scores(facts.tickets(read_shop(spark, data_dir)))


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the days between consecutive orders for each repeat customer."""
    return customers.compute_repurchase_intervals(read_shop(spark, data_dir).orders)


def abc_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share."""
    return products.abc_classes(facts.product_totals(read_shop(spark, data_dir)))


def abc_class_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count product transitions between ABC classes from each quarter to the next."""
    return products.compute_abc_migration(
        facts.product_months(read_shop(spark, data_dir))
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose monthly revenue change into started and stopped products, volume and price."""
    return products.revenue_bridge(facts.product_months(read_shop(spark, data_dir)))


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue."""
    return products.get_top_products_by_revenue(
        facts.product_totals(read_shop(spark, data_dir))
    )


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, units, orders and revenue share per category."""
    return products.category_performance(
        facts.order_categories(read_shop(spark, data_dir))
    )


def category_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's monthly revenue and its share of the month's total."""
    return products.category_revenue_by_month(
        facts.product_months(read_shop(spark, data_dir))
    )


def category_month_pivot(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Pivot category revenue to one column per month of the reporting period."""
    product_months = facts.product_months(read_shop(spark, data_dir).within(period))
    return products.pivot_category_revenue_by_month(product_months, period)


def items_sold_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items sold in total, by month, by category and by both."""
    return products.items_sold(facts.product_months(read_shop(spark, data_dir)))


def monthly_category_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by revenue for each category and month."""
    return products.get_monthly_category_leaders(
        facts.product_months(read_shop(spark, data_dir))
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers by month and category from stored, mergeable sketches."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    sketch_table = warehouse.table("buyer_summaries")
    sketch_table.replace(
        sketches.buyer_summaries(facts.order_categories(warehouse.shop()))
    )
    return sketches.estimate_distinct_buyers(sketch_table.read())


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per month."""
    return sketches.estimate_ticket_quantiles(facts.tickets(read_shop(spark, data_dir)))


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent products in order lines (heavy hitters), with estimated counts."""
    return sketches.find_frequent_products(read_shop(spark, data_dir).order_items)
