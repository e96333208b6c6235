"""Incrementally maintained daily revenue table, with a log of the days each load restates.

A sale line is valid from the load that completes its joins until the load that supersedes its item
or order. A single join over these validity intervals yields the deltas for all pending drop dates,
so the job does not replay the loads day by day.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, zeroifnull

from ordermill.functions.money import line_value
from ordermill.ingest.load import (
    needs_load,
    log_rejected_files,
    get_pending_files,
    stage_loads,
)
from ordermill.ingest.records import get_latest_daily_records
from ordermill.ingest.vetting import ValidatedFeed, validate_feeds
from ordermill.model import (
    CUSTOMERS,
    ENTITIES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Entity,
    Shop,
)
from ordermill.operators.frames import union_all
from ordermill.operators.keyed import build_scd2_history
from ordermill.session import (
    JobPool,
    run_in_parallel,
    materialize,
    materialize_as_parquet,
    create_small_dataframe,
)
from ordermill.sinks.warehouse import Warehouse
from ordermill.sources.parquet import FEED_SCHEMA, Feeds

RUNNING_REVENUE = "running_daily_revenue"
RESTATEMENTS = "revenue_restatements"

# For orders and items, the latest record per key and `drop_date`. For customers and products, only
# the new keys and their first `drop_date`, since their attributes do not affect revenue.
EntityChanges = Mapping[Entity, DataFrame]


def load_and_restate(warehouse: Warehouse, feeds: Feeds) -> None:
    """Load the new files in `feeds`, update the revenue table and append to the restatement log.

    All writes are committed atomically, so a restart never applies a file twice. If another job has
    changed the base tables since the last run, the revenue is first recomputed from them.
    """
    revenue_table = warehouse.table(RUNNING_REVENUE)
    versions = warehouse.rows_versions(entity.name for entity in ENTITIES)
    is_in_sync = revenue_table.notes.get("built_from") == versions
    empty_feeds = dict.fromkeys(
        ENTITIES, create_small_dataframe(warehouse.spark, [], FEED_SCHEMA)
    )
    validated_feeds = validate_feeds(
        warehouse, get_pending_files(warehouse, empty_feeds | feeds)
    )
    for feed in validated_feeds.values():
        log_rejected_files(feed)
    if is_in_sync and not any(
        needs_load(warehouse, feed) for feed in validated_feeds.values()
    ):
        return

    with JobPool(warehouse.spark) as pool:
        deltas_future = pool.submit(
            _compute_load_deltas, warehouse, validated_feeds, is_in_sync
        )
        staged_loads = [
            staged for _, staged in stage_loads(warehouse, validated_feeds.values())
        ]
    deltas = deltas_future.result()

    revenue = deltas.groupBy("day").agg(F.sum("movement").alias("revenue"))
    versions |= {load.name: load.rows_version for load in staged_loads}
    warehouse.commit(
        *staged_loads,
        revenue_table.stage_replacement(revenue, built_from=versions),
        warehouse.table(RESTATEMENTS).stage(compute_restatements(deltas)),
    )


def _compute_load_deltas(
    warehouse: Warehouse, vetted: Mapping[Entity, ValidatedFeed], in_step: bool
) -> DataFrame:
    """Compute revenue deltas, joining only the affected orders if the revenue table is in sync."""
    shop = warehouse.shop()
    changes = run_in_parallel(
        warehouse.spark,
        lambda e: materialize_as_parquet(_get_entity_changes(warehouse, vetted[e])),
        ENTITIES,
    )
    if not in_step:
        return materialize(compute_revenue_deltas(shop, changes))
    deltas = compute_revenue_deltas(
        _filter_to_affected_orders(shop, changes), changes
    ).where("drop_date IS NOT NULL")
    baseline = (
        warehouse.table(RUNNING_REVENUE).read().withColumnRenamed("revenue", "movement")
    )
    return materialize(union_all([deltas, baseline]))


def compute_revenue_deltas(shop: Shop, changes: EntityChanges) -> DataFrame:
    """Return the revenue delta per `drop_date` and day; a null `drop_date` marks the baseline."""

    def build_history(entity: Entity, prefix: str) -> DataFrame:
        history = build_scd2_history(
            shop[entity], changes[entity], entity.key, "drop_date"
        )
        return history.withColumnsRenamed(
            {"valid_from": f"{prefix}_from", "valid_to": f"{prefix}_to"}
        )

    def get_arrival_dates(entity: Entity, prefix: str) -> DataFrame:
        all_keys = union_all([shop[entity].select(entity.key), changes[entity]])
        return all_keys.withColumnRenamed("drop_date", f"{prefix}_from")

    items = build_history(ORDER_ITEMS, "item").join(
        get_arrival_dates(PRODUCTS, "product"), "products_id"
    )
    orders = build_history(ORDERS, "order").join(
        get_arrival_dates(CUSTOMERS, "customer"), "customer_id"
    )
    lines = items.join(orders, "order_id").select(
        col("order_date").cast("date").alias("day"),
        zeroifnull(line_value()).alias("value"),
        greatest("item_from", "product_from", "order_from", "customer_from").alias(
            "starts"
        ),
        least("item_to", "order_to").alias("ends"),
    )
    return (
        lines.where("starts IS NULL OR ends IS NULL OR starts < ends")
        .selectExpr(
            "day", "value", "stack(2, starts, 1, ends, -1) AS (drop_date, sign)"
        )
        .where("sign = 1 OR drop_date IS NOT NULL")
        .groupBy("drop_date", "day")
        .agg(expr("sum(IF(sign = 1, value, -value)) AS movement"))
    )


def compute_restatements(deltas: DataFrame) -> DataFrame:
    """Return each day's revenue before and after every `drop_date` that changed it."""
    running_total = F.sum("movement").over(
        Window.partitionBy("day").orderBy("drop_date")
    )
    return (
        deltas.withColumn("new_revenue", running_total)
        .where("drop_date IS NOT NULL AND movement <> 0")
        .selectExpr(
            "drop_date", "day", "new_revenue - movement AS old_revenue", "new_revenue"
        )
    )


def _get_entity_changes(warehouse: Warehouse, feed: ValidatedFeed) -> DataFrame:
    """Return one entity's changes, excluding those superseded by a stored row from a later file."""
    entity, key = feed.entity, feed.entity.key
    if not entity.parents:
        first_seen = feed.accepted.groupBy(key).agg(
            F.min("drop_date").alias("drop_date")
        )
        return first_seen.join(warehouse.known_keys(entity), key, "left_anti")

    versions = get_latest_daily_records(feed.accepted, entity)
    table = warehouse.base_table(entity)
    if not table.exists:
        return versions
    stored = table.read_with_replaced().selectExpr(
        f"{key} AS stored_key", "drop_date AS loaded_on"
    )
    is_superseded = expr(f"{key} = stored_key AND loaded_on > drop_date")
    return versions.join(stored, is_superseded, "left_anti")


def _filter_to_affected_orders(shop: Shop, changes: EntityChanges) -> Shop:
    """Filter the shop to the orders, and their items, whose revenue the changes can affect."""
    items = shop.order_items
    affected_dfs = [
        changes[ORDERS],
        changes[ORDER_ITEMS],
        items.join(changes[ORDER_ITEMS], "order_item_id", "left_semi"),
        items.join(changes[PRODUCTS], "products_id", "left_semi"),
        shop.orders.join(changes[CUSTOMERS], "customer_id", "left_semi"),
    ]
    order_ids = materialize(
        union_all(df.select("order_id") for df in affected_dfs).distinct()
    )
    for entity in (ORDERS, ORDER_ITEMS):
        shop = shop.replacing(
            entity, shop[entity].join(order_ids, "order_id", "left_semi")
        )
    return shop
