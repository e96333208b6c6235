"""Customer-level sampling that retains all related rows for each sampled customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct

from ordermill.functions.draws import RowRandomizer
from ordermill.model import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, Entity, Shop
from ordermill.sinks.warehouse import Warehouse, with_empty_lineage


def write_customer_sample(
    shop: Shop, target: Warehouse, share: float = 0.1, seed: int = 0
) -> None:
    """Write a fraction of customers with all their orders, order items and referenced products.

    Selection depends only on the seed and customer ID, so sampled customers stay in the sample
    as the source data grows.
    """

    def write_table(entity: Entity, df: DataFrame) -> DataFrame:
        table = target.base_table(entity)
        table.replace(with_empty_lineage(df.select(*entity.columns)))
        return table.read()

    is_sampled = RowRandomizer(seed, "customer_id").fraction("sample") < share
    customers = write_table(CUSTOMERS, shop.customers.where(is_sampled))
    orders = write_table(
        ORDERS,
        shop.orders.where(is_sampled).join(customers, "customer_id", "left_semi"),
    )
    items = write_table(
        ORDER_ITEMS, shop.order_items.join(orders, "order_id", "left_semi")
    )
    product_ids = items.select("products_id").distinct()
    write_table(PRODUCTS, shop.products.join(product_ids, "products_id", "left_semi"))


def summarize_customer_activity(shop: Shop) -> DataFrame:
    """Count orders, items and distinct products per customer, counting only products that exist."""
    existing_products = shop.products.selectExpr(
        "products_id", "products_id AS existing_product"
    )
    item_counts = (
        shop.order_items.join(existing_products, "products_id", "left")
        .join(shop.orders, "order_id")
        .groupBy("customer_id")
        .agg(
            count("*").alias("items"),
            count_distinct("existing_product").alias("products"),
        )
    )
    order_counts = shop.orders.groupBy("customer_id").agg(count("*").alias("orders"))
    return (
        shop.customers.join(order_counts, "customer_id", "left")
        .join(item_counts, "customer_id", "left")
        .selectExpr(
            "customer_id",
            "zeroifnull(orders) AS order_count",
            "zeroifnull(items) AS item_count",
            "zeroifnull(products) AS product_count",
        )
    )
