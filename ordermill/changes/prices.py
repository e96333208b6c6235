"""Product change data capture and an audit of charged prices against list prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, lag, last, lit, struct

from ordermill.functions.money import TOTAL_TYPE
from ordermill.ingest.records import (
    POSITION_COLUMNS,
    get_latest_daily_records,
    parse_valid_records,
)
from ordermill.model import ORDER_ITEMS, ORDERS, PRODUCTS, Entity, Shop
from ordermill.operators.frames import skew_join_aggregate, union_all
from ordermill.operators.keyed import get_latest_per_key, upsert
from ordermill.session import run_in_parallel, materialize, materialize_as_parquet
from ordermill.sources.parquet import Feeds


def get_product_changes(products: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the net inserts and updates per accepted file, using `products` as the baseline.

    Rows that are redelivered unchanged, or changed and reverted within one file, are omitted.
    """
    attributes = struct(*PRODUCTS.attributes)
    previous_attributes = lag(attributes).over(
        Window.partitionBy("products_id").orderBy("drop_date")
    )
    changed_columns_sql = ", ".join(
        f"IF(before IS NOT NULL AND before.{name} <=> {name}, NULL, '{name}')"
        for name in PRODUCTS.attributes
    )
    return (
        get_latest_daily_records(accepted, PRODUCTS)
        .join(
            products.select("products_id", attributes.alias("stored")),
            "products_id",
            "left",
        )
        .withColumn("before", coalesce(previous_attributes, "stored"))
        .selectExpr(
            "drop_date",
            "products_id",
            "IF(before IS NULL, 'insert', 'update') AS change_type",
            f"array_compact(array({changed_columns_sql})) AS changed_columns",
            "before.price AS old_price",
            "price AS new_price",
        )
        .where("size(changed_columns) > 0")
    )


def find_mispriced_lines(shop: Shop, feeds: Feeds) -> DataFrame:
    """Return current order lines whose unit price differs from the list price on the order date.

    All well-formed records are used, even from files that would be rejected. Prices are resolved
    once per product and order date, so each line joins to one row regardless of history length.
    """
    required_columns = {
        PRODUCTS: ["products_id", "price"],
        ORDERS: ["order_id", "order_date"],
        ORDER_ITEMS: ["order_item_id", "order_id", "products_id", "unit_price"],
    }

    def read_changes(entity: Entity) -> DataFrame:
        records = parse_valid_records(feeds[entity], entity).select(
            *required_columns[entity], *POSITION_COLUMNS
        )
        if entity is PRODUCTS:
            return materialize(get_latest_daily_records(records, entity))
        return materialize(
            get_latest_per_key(records, [entity.key], POSITION_COLUMNS).drop(
                *POSITION_COLUMNS
            )
        )

    changes = run_in_parallel(
        shop.products.sparkSession, read_changes, required_columns
    )
    orders, items = (
        upsert(
            shop[entity].select(*required_columns[entity]),
            changes[entity],
            [entity.key],
        )
        for entity in (ORDERS, ORDER_ITEMS)
    )
    order_dates = orders.selectExpr(
        "order_id", "CAST(order_date AS DATE) AS order_day"
    ).dropna()
    order_lines = materialize_as_parquet(
        items.join(order_dates, "order_id").drop("order_id")
    )
    prices = get_effective_prices(order_lines, shop.products, changes[PRODUCTS])
    return (
        skew_join_aggregate(order_lines, prices, ["products_id", "order_day"])
        .where("unit_price <> price")
        .selectExpr(
            "order_item_id",
            "products_id",
            "order_day",
            "unit_price",
            "price AS list_price",
            f"CAST(unit_price - price AS {TOTAL_TYPE}) AS price_gap",
        )
    )


def get_effective_prices(
    order_lines: DataFrame, products: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the as-of `price` for each distinct product and `order_day` in `order_lines`.

    `changes` has at most one price per product and `drop_date`, so the day count bounds window size.
    """
    events = [
        products.select("products_id", "price"),
        changes.selectExpr("products_id", "price", "drop_date AS order_day"),
        order_lines.select("products_id", "order_day")
        .distinct()
        .withColumn("is_asked", lit(True)),
    ]
    as_of_window = Window.partitionBy("products_id").orderBy("order_day", "is_asked")
    return (
        union_all(events)
        .withColumn("price", last("price", ignorenulls=True).over(as_of_window))
        .where("is_asked")
        .drop("is_asked")
    )
