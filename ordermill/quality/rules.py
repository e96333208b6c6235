"""Business rule checks on the stored tables, and reconciliation of mart totals."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, inline, lit, struct

from ordermill.functions.money import line_value, sum_or_zero
from ordermill.model import Shop
from ordermill.operators.frames import union_all


def run_rule_checks(shop: Shop) -> DataFrame:
    """Return the checked row count, violation count and smallest violating key for each rule.

    A comparison with null is not a violation, so null foreign keys pass.
    """
    return union_all(
        [
            _check_order_rules(shop),
            _check_item_rules(shop),
            _check_duplicate_products(shop.order_items),
        ]
    )


def _check_order_rules(shop: Shop) -> DataFrame:
    customers_df = shop.customers.selectExpr(
        "customer_id", "signup_date", "true AS customer_found"
    )
    has_items_df = (
        shop.order_items.select("order_id")
        .distinct()
        .selectExpr("*", "true AS has_items")
    )
    orders_df = shop.orders.join(has_items_df, "order_id", "left").join(
        customers_df, "customer_id", "left"
    )
    rules = {
        "order_unknown_customer": "customer_id IS NOT NULL AND customer_found IS NULL",
        "order_without_items": "has_items IS NULL",
        "order_before_signup": "CAST(order_date AS DATE) < signup_date",
    }
    return _count_violations(orders_df, "order_id", rules)


def _check_item_rules(shop: Shop) -> DataFrame:
    items_df = (
        shop.order_items.withColumn("value", line_value())
        .join(
            shop.orders.selectExpr("order_id", "true AS order_found"),
            "order_id",
            "left",
        )
        .join(_product_lookup(shop), "products_id", "left")
    )
    rules = {
        "item_unknown_order": "order_id IS NOT NULL AND order_found IS NULL",
        "item_unknown_product": "products_id IS NOT NULL AND product_found IS NULL",
        "item_negative_value": "value < 0",
    }
    return _count_violations(items_df, "order_item_id", rules)


def _check_duplicate_products(items_df: DataFrame) -> DataFrame:
    line_counts_df = items_df.groupBy("order_id", "products_id").agg(
        count("*").alias("lines"), F.min("order_item_id").alias("order_item_id")
    )
    rules = {
        "item_product_repeated": "lines > 1 AND order_id IS NOT NULL AND products_id IS NOT NULL"
    }
    return _count_violations(line_counts_df, "order_item_id", rules, weight="lines")


def _count_violations(
    df: DataFrame, key: str, rules: Mapping[str, str], weight: str = "1L"
) -> DataFrame:
    """Evaluate all `rules` in a single pass, counting each row of `df` as `weight` source rows."""
    rule_results = [
        struct(
            lit(name).alias("rule_name"),
            expr(f"zeroifnull(sum({weight})) AS checked_rows"),
            expr(
                f"zeroifnull(sum({weight}) FILTER (WHERE {violation_expr})) AS violations"
            ),
            expr(f"min({key}) FILTER (WHERE {violation_expr}) AS first_id"),
        )
        for name, violation_expr in rules.items()
    ]
    return df.agg(array(*rule_results).alias("results")).select(inline("results"))


def mart_reconciliation(shop: Shop) -> DataFrame:
    """Group order lines by which of the three marts include them, to reconcile the mart totals."""
    customer_orders_df = shop.orders.join(shop.customers, "customer_id", "left_semi")
    return (
        shop.order_items.select("order_id", "products_id", line_value().alias("value"))
        .join(
            customer_orders_df.selectExpr("order_id", "true AS order_found"),
            "order_id",
            "left",
        )
        .join(_product_lookup(shop), "products_id", "left")
        .groupBy(
            expr("order_found IS NOT NULL AS in_customer_activity"),
            expr("product_found IS NOT NULL AS in_product_performance"),
            expr("(order_found AND product_found) IS NOT NULL AS in_sales_summary"),
        )
        .agg(
            count("*").alias("line_count"),
            expr("count_if(value IS NULL) AS unvalued_lines"),
            sum_or_zero("value").alias("amount"),
        )
    )


def _product_lookup(shop: Shop) -> DataFrame:
    return shop.products.selectExpr("products_id", "true AS product_found")
