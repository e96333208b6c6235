"""Sales fact tables at the grains the KPIs are computed from.

A sale line is an order item whose order, customer and product all exist, regardless of order
status. Here a line with a null quantity, price or discount has a revenue of 0. Each fact
pre-aggregates items before joining on its grouping key, so best sellers and very large orders do
not skew that join. To report on a period, build the facts from `shop.within(period)`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from ordermill.functions.calendar import month_start
from ordermill.functions.money import line_value, sum_or_zero
from ordermill.model import Shop


def sale_lines(shop: Shop) -> DataFrame:
    """Return one row per sale line."""
    return (
        _get_items_with_category(shop)
        .join(_get_customer_orders(shop), "order_id")
        .select(
            "order_id",
            "customer_id",
            "day",
            "products_id",
            "category",
            zeroifnull(line_value()).alias("revenue"),
        )
    )


def tickets(shop: Shop) -> DataFrame:
    """Return one row per order with a sale line."""
    items = shop.order_items.join(shop.products, "products_id", "left_semi")
    return _get_customer_orders(shop).join(
        items.groupBy("order_id").agg(*_sales_aggregates()), "order_id"
    )


def order_categories(shop: Shop) -> DataFrame:
    """Return one row per order and category with a sale line."""
    totals = (
        _get_items_with_category(shop)
        .groupBy("order_id", "category")
        .agg(*_sales_aggregates())
    )
    return totals.join(
        _get_customer_orders(shop).select("order_id", "customer_id", "day"), "order_id"
    )


def product_months(shop: Shop) -> DataFrame:
    """Return one row per product and month with a sale line; undated lines have a null month."""
    return _aggregate_product_sales(shop, month_start("day").alias("month_start"))


def product_totals(shop: Shop) -> DataFrame:
    """Return one row per product with a sale line."""
    return _aggregate_product_sales(shop)


def roll_up_product_months(monthly_sales: DataFrame) -> DataFrame:
    """Roll up an existing `product_months` fact to `product_totals` without another join."""
    sums = [F.sum(name).alias(name) for name in ("revenue", "units", "line_count")]
    return monthly_sales.groupBy("products_id", "product_name", "category").agg(*sums)


def tickets_from_mart(sales: DataFrame) -> DataFrame:
    """Build `tickets` from the sales mart without joins. It has no status or payment method."""
    return (
        _with_day(sales)
        .groupBy("order_id", "customer_id", "day")
        .agg(*_sales_aggregates())
    )


def order_categories_from_mart(sales: DataFrame) -> DataFrame:
    """Build `order_categories` from the sales mart without joins."""
    return (
        _with_day(sales)
        .groupBy("order_id", "category", "customer_id", "day")
        .agg(*_sales_aggregates())
    )


def product_months_from_mart(sales: DataFrame) -> DataFrame:
    """Build `product_months` from the sales mart without joins."""
    product_cols = ("products_id", "product_name", "category")
    month = month_start("day")
    return (
        _with_day(sales)
        .groupBy(*product_cols, month.alias("month_start"))
        .agg(*_sales_aggregates())
    )


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", col("order_date").cast("date"))


def _aggregate_product_sales(shop: Shop, *group_cols: Column) -> DataFrame:
    products = shop.products.selectExpr(
        "products_id", "name AS product_name", "category"
    )
    items = shop.order_items.join(_get_customer_orders(shop), "order_id")
    return products.join(
        items.groupBy("products_id", *group_cols).agg(*_sales_aggregates()),
        "products_id",
    )


def _get_customer_orders(shop: Shop) -> DataFrame:
    return shop.orders.join(shop.customers, "customer_id", "left_semi").selectExpr(
        "order_id",
        "customer_id",
        "CAST(order_date AS DATE) AS day",
        "status",
        "payment_method",
    )


def _get_items_with_category(shop: Shop) -> DataFrame:
    return shop.order_items.join(
        shop.products.select("products_id", "category"), "products_id"
    )


def _sales_aggregates() -> list[Column]:
    return [
        sum_or_zero(line_value()).alias("revenue"),
        sum_or_zero("quantity").alias("units"),
        count("*").alias("line_count"),
    ]
