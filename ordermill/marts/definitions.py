"""Mart queries. Orders of every status are included, even cancelled and refunded ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_first, expr, zeroifnull

from ordermill.functions.money import line_value, safe_divide
from ordermill.model import Shop
from ordermill.operators.ordered import with_rank


def itemised_sales(shop: Shop) -> DataFrame:
    """Inner-join order items to their order, customer and product, and add the line value.

    Orders are joined to customers first, so the largest table (order items) is shuffled at most
    twice, and not at all when Spark finds the other sides small enough to broadcast.
    """
    customers = shop.customers.selectExpr("customer_id", "name AS customer_name")
    products = shop.products.selectExpr(
        "products_id", "name AS product_name", "category"
    )
    orders = shop.orders.join(customers, "customer_id")
    return (
        shop.order_items.join(products, "products_id")
        .join(orders, "order_id")
        .select(
            "order_item_id",
            "order_id",
            "order_date",
            "customer_id",
            "customer_name",
            "products_id",
            "product_name",
            "category",
            "quantity",
            "unit_price",
            "discount",
            line_value().alias("total_value"),
        )
    )


def sales_summary(shop: Shop) -> DataFrame:
    """Return line-level sales. There is no primary key: items differing only by id give duplicates."""
    return itemised_sales(shop).drop("order_item_id")


def customer_activity(shop: Shop) -> DataFrame:
    """Aggregate activity for every customer. Amounts are null, not 0, if no line has a value.

    Despite their names, `total_orders` counts lines (an order with no lines counts once) and
    `avg_order_value` is the mean per line. See `kpis.customers` for order-level metrics.
    """
    value = line_value()
    per_order = shop.order_items.groupBy("order_id").agg(
        count("*").alias("lines"),
        F.sum(value).alias("spent"),
        count(value).alias("valued"),
    )
    per_customer = (
        shop.orders.join(per_order, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            expr("sum(coalesce(lines, 1)) AS lines"),
            F.sum("spent").alias("total_spent"),
            F.sum("valued").alias("valued"),
        )
    )
    return shop.customers.join(per_customer, "customer_id", "left").select(
        "customer_id",
        "name",
        zeroifnull("lines").alias("total_orders"),
        "total_spent",
        safe_divide("total_spent", "valued").alias("avg_order_value"),
    )


def product_performance(shop: Shop) -> DataFrame:
    """Aggregate sales per product, including orphaned order items. Unsold products get nulls."""
    per_product = shop.order_items.groupBy("products_id").agg(
        F.sum("quantity").alias("total_quantity_sold"),
        F.sum(line_value()).alias("total_revenue"),
        safe_divide(F.sum("discount"), count("discount")).alias("avg_discount"),
    )
    return shop.products.select("products_id", "name", "category").join(
        per_product, "products_id", "left"
    )


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Sum revenue for each day with sales. Lines without a date are grouped under a null day."""
    day = col("order_date").cast("date").alias("day")
    return sales.groupBy(day).agg(F.sum("total_value").alias("revenue"))


def top_customers(sales: DataFrame) -> DataFrame:
    """Rank all customers with sales by total spend."""
    totals = sales.groupBy("customer_id", "customer_name").agg(
        F.sum("total_value").alias("total_spent")
    )
    return _rank_by_total(totals, "customer_id", "total_spent", "spend_rank")


def top_products(sales: DataFrame) -> DataFrame:
    """Rank all products with sales by units sold."""
    totals = sales.groupBy("products_id", "product_name").agg(
        F.sum("quantity").alias("total_sold")
    )
    return _rank_by_total(totals, "products_id", "total_sold", "sold_rank")


def _rank_by_total(
    totals: DataFrame, key_col: str, total_col: str, rank_col: str
) -> DataFrame:
    """Rank by descending total, nulls first. The rank column preserves the order once stored."""
    return with_rank(totals, total_col, desc_nulls_first(total_col), key_col, rank_col)
