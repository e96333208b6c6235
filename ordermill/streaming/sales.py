"""Marts that join a stream of order items to static order, customer and product tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.marts.definitions import itemised_sales
from ordermill.model import Shop
from ordermill.operators.key_filter import prefilter_by_keys
from ordermill.session import TABLE_CODEC, materialize_as_parquet
from ordermill.sinks.catalog import Snapshot, Table
from ordermill.streaming.runner import StreamRunner


def follow_sales(streams: StreamRunner, items: DataFrame) -> Table:
    """Enrich incoming items with order, customer and product data and append to a sales mart."""
    warehouse = streams.warehouse
    mart = warehouse.table("live_sales_summary")
    streams.start(
        mart.name,
        items,
        lambda batch: [mart.stage(build_batch_sales(batch, warehouse.shop()))],
    )
    return mart


def follow_daily_revenue(streams: StreamRunner, items: DataFrame) -> Table:
    """Maintain revenue and line counts per order date, including arbitrarily late items.

    Running totals are stored in the output table. This keeps the query stateless, which lets
    adaptive query execution split joins skewed by a best-selling product or a very large order.
    """
    mart = streams.warehouse.table("live_daily_revenue")

    def update_totals(batch: DataFrame) -> list[Snapshot]:
        lines = build_batch_sales(batch, streams.warehouse.shop()).selectExpr(
            "CAST(order_date AS DATE) AS day",
            "total_value AS revenue",
            "1L AS line_count",
        )
        totals = (
            lines.union(mart.read(default=lines.limit(0)))
            .groupBy("day")
            .agg(
                F.sum("revenue").alias("revenue"),
                F.sum("line_count").alias("line_count"),
            )
        )
        return [mart.stage_replacement(totals)]

    streams.start(mart.name, items, update_totals)
    return mart


def build_batch_sales(batch: DataFrame, shop: Shop) -> DataFrame:
    """Build the sales lines for a batch of order items.

    The other tables are prefiltered at scan time to approximately the batch's join keys, so they
    are shuffled only by the join itself.
    """
    items = materialize_as_parquet(batch, TABLE_CODEC)
    orders = prefilter_by_keys(shop.orders, items, ["order_id"])
    customers = prefilter_by_keys(shop.customers, orders, ["customer_id"])
    products = prefilter_by_keys(shop.products, items, ["products_id"])
    return itemised_sales(
        Shop.of(
            customers=customers, products=products, orders=orders, order_items=items
        )
    )
