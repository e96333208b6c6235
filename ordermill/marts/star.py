"""A star schema for self-service dashboards: an order item fact table with three dimensions.

Customers and products are SCD Type 1 dimensions with stable, positive surrogate keys. Date keys
are yyyyMMdd integers. Key 0 is each dimension's unknown member.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnull,
    month,
    quarter,
    sequence,
    year,
    zeroifnull,
)

from ordermill.functions.money import line_value
from ordermill.model import CUSTOMERS, PRODUCTS, Entity, Shop
from ordermill.operators.frames import union_all
from ordermill.operators.key_filter import semi_join_by_keys, prefilter_by_keys
from ordermill.operators.ordered import with_row_index
from ordermill.session import TABLE_CODEC, run_in_parallel, materialize_as_parquet
from ordermill.sinks.catalog import Snapshot, Table
from ordermill.sinks.warehouse import Warehouse

FACT, DATES = "fact_order_items", "dim_dates"

_SURROGATE_KEYS = {CUSTOMERS: "customer_key", PRODUCTS: "product_key"}


def get_dimension_table(warehouse: Warehouse, entity: Entity) -> Table:
    return warehouse.table(f"dim_{entity.name}", [_SURROGATE_KEYS[entity]])


def update_star_schema(warehouse: Warehouse) -> list[str]:
    """Update the fact and dimension tables in one commit and return their names.

    Only the customers, products and items affected by writes since the last update are upserted.
    """
    warehouse.store_opening()
    fact = warehouse.table(FACT, ["order_item_id"])
    dates = warehouse.table(DATES)
    dimensions = {
        entity: get_dimension_table(warehouse, entity) for entity in _SURROGATE_KEYS
    }
    folders = warehouse.base_folders()
    previous_folders = fact.notes.get("base_folders", {})
    if folders != previous_folders:
        spark = warehouse.spark
        shop = warehouse.shop()
        updates = warehouse.rows_since(previous_folders)
        members = run_in_parallel(
            spark,
            lambda e: _assign_surrogate_keys(dimensions[e], updates[e], e),
            dimensions,
        )
        new_members = {entity: df.where("is_new") for entity, df in members.items()}
        key_lookups = {
            e: union_all([table.read(new_members[e].limit(0)), new_members[e]])
            for e, table in dimensions.items()
        }
        items, orders = shop.order_items, shop.orders
        if fact.exists:
            items = materialize_as_parquet(
                _find_affected_items(shop, updates, new_members), TABLE_CODEC
            )
            orders = prefilter_by_keys(orders, items, ["order_id"])
        changes = {
            table: members[entity].drop("is_new")
            for entity, table in dimensions.items()
        }
        changes[fact] = _build_fact_rows(items, orders, key_lookups)

        def stage_table(table: Table) -> Snapshot:
            if table is dates:
                return dates.stage_replacement(_build_date_dimension(shop.orders))
            return table.stage(changes[table], base_folders=folders)

        warehouse.commit(
            *run_in_parallel(spark, stage_table, [*changes, dates]).values()
        )
    return [table.name for table in (fact, *dimensions.values(), dates)]


def read_denormalized_items(warehouse: Warehouse) -> DataFrame:
    """Read the fact table, joining in each item's customer id, city, product id and category."""
    customers, products = (
        get_dimension_table(warehouse, entity).read() for entity in _SURROGATE_KEYS
    )
    fact = warehouse.table(FACT).read()
    return (
        fact.join(customers, "customer_key")
        .join(products, "product_key")
        .select(*fact.columns, "customer_id", "city", "products_id", "category")
    )


def _assign_surrogate_keys(table: Table, df: DataFrame, entity: Entity) -> DataFrame:
    """Look up existing surrogate keys; give new rows the next unused keys and flag `is_new`."""
    key = _SURROGATE_KEYS[entity]
    unknown_member = union_all(
        [_build_unknown_member(df.sparkSession, key, "long"), df.limit(0)]
    )
    stored = table.read(default=unknown_member)
    (max_key,) = stored.select(F.max(key)).first()
    joined = materialize_as_parquet(
        df.join(stored.select(entity.key, key), entity.key, "left")
    )
    new_members = with_row_index(joined.where(isnull(key)), [entity.key], "position")
    parts = [
        joined.dropna(subset=key),
        new_members.withColumn(key, col("position") + max_key + 1),
    ]
    members = union_all(parts if table.exists else [*parts, unknown_member])
    return materialize_as_parquet(
        members.selectExpr(*stored.columns, f"{key} > {max_key} AS is_new")
    )


def _find_affected_items(
    shop: Shop, updates: Shop, new_members: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Return upserted items, items of upserted orders, and items with a new customer or product."""
    new_customer_orders = semi_join_by_keys(
        shop.orders, new_members[CUSTOMERS], ["customer_id"]
    )
    order_ids = updates.orders.select("order_id").union(
        materialize_as_parquet(new_customer_orders.select("order_id"))
    )
    affected_dfs = [
        updates.order_items,
        semi_join_by_keys(shop.order_items, order_ids, ["order_id"]),
        semi_join_by_keys(shop.order_items, new_members[PRODUCTS], ["products_id"]),
    ]
    return union_all(affected_dfs).distinct()


def _build_fact_rows(
    items: DataFrame, orders: DataFrame, key_lookups: Mapping[Entity, DataFrame]
) -> DataFrame:
    customers, products = (
        key_lookups[e].select(e.key, key) for e, key in _SURROGATE_KEYS.items()
    )
    return (
        items.join(products, "products_id", "left")
        .join(orders.join(customers, "customer_id", "left"), "order_id", "left")
        .select(
            "order_item_id",
            zeroifnull("customer_key").alias("customer_key"),
            zeroifnull("product_key").alias("product_key"),
            zeroifnull(_date_key(col("order_date").cast("date"))).alias("date_key"),
            "quantity",
            line_value().alias("total_value"),
        )
    )


def _build_date_dimension(orders: DataFrame) -> DataFrame:
    order_date = col("order_date").cast("date")
    date_range = orders.select(
        sequence(F.min(order_date), F.max(order_date)).alias("days")
    )
    dates = date_range.select(explode("days").alias("day")).select(
        _date_key(col("day")).alias("date_key"),
        "day",
        month("day").alias("month"),
        quarter("day").alias("quarter"),
        year("day").alias("year"),
    )
    return union_all(
        [dates, _build_unknown_member(orders.sparkSession, "date_key", "int")]
    )


def _date_key(day: Column) -> Column:
    return 10_000 * year(day) + 100 * month(day) + F.day(day)


def _build_unknown_member(spark: SparkSession, key: str, key_type: str) -> DataFrame:
    return spark.range(1, numPartitions=1).select(col("id").cast(key_type).alias(key))
