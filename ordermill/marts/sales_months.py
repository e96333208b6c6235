"""Sales mart partitioned by order month, with incremental refresh of stale partitions.

Besides the mart's own columns, the table stores `order_month` and a hash of each line's item id.
The hash locates a corrected item's previous partition, at a quarter of the size of the id.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, xxhash64

from ordermill.functions.calendar import Period, is_in_days, month_start
from ordermill.marts.definitions import daily_revenue, itemised_sales
from ordermill.model import ORDER_ITEMS, ORDERS, Shop
from ordermill.operators.frames import union_all
from ordermill.operators.key_filter import semi_join_by_keys, prefilter_by_keys
from ordermill.session import run_in_parallel, materialize_as_parquet
from ordermill.sinks.catalog import Snapshot, Table
from ordermill.sinks.warehouse import Warehouse

MONTH, ITEM_HASH = STORAGE_COLUMNS = ("order_month", "item_hash")


def stage_sales(warehouse: Warehouse, table: Table, **metadata) -> Snapshot:
    """Stage the partitions affected by changes since the last build, or fall back to all."""
    shop = warehouse.shop()
    folders = warehouse.base_folders()
    months = None
    previous_folders = table.notes.get("base_folders")
    if previous_folders and all(previous_folders.values()):
        months = _find_stale_months(table, shop, warehouse.rows_since(previous_folders))
    if months is not None:
        if not months:
            return table.stage_notes(base_folders=folders, **metadata)
        shop = shop.replacing(
            ORDERS, _filter_by_months(shop.orders, "order_date", months)
        )
    # Replace the id with its hash before the joins to avoid shuffling the full id.
    shop = shop.replacing(
        ORDER_ITEMS, shop.order_items.withColumn("order_item_id", _item_hash())
    )
    sales = itemised_sales(shop).withColumns(
        {ITEM_HASH: col("order_item_id"), MONTH: _truncate_to_month()}
    )
    sales = sales.drop("order_item_id")
    return table.stage_partitions(
        sales, MONTH, months, base_folders=folders, **metadata
    )


def stage_daily_revenue(sales: Table, table: Table, **metadata) -> Snapshot:
    """Stage the revenue for all days, recording its source partitions in the table metadata."""
    revenue = current_daily_revenue(sales, table)
    return table.stage_replacement(
        revenue, sales_folders=sales.snapshot().folders, **metadata
    )


def current_daily_revenue(sales: Table, table: Table) -> DataFrame:
    """Return daily revenue, reusing stored totals for unchanged months and recomputing the rest."""
    aggregated_folders = table.notes.get("sales_folders", [])
    recomputed = daily_revenue(sales.read_beyond(aggregated_folders))
    unchanged_months = [
        month and date.fromisoformat(month)
        for folder, month in sales.partitions().items()
        if folder in aggregated_folders
    ]
    return (
        recomputed.unionByName(_filter_by_months(table.read(), "day", unchanged_months))
        if unchanged_months
        else recomputed
    )


def read_sales_for_period(table: Table, period: Period) -> DataFrame:
    """Read the sale lines in `period`, using partition pruning to skip other months."""
    first_month = period.first_day.replace(day=1)
    month_filter = f"{MONTH} BETWEEN DATE '{first_month}' AND DATE '{period.last_day}'"
    return (
        table.read()
        .where(month_filter)
        .where(period.contains("order_date"))
        .drop(*STORAGE_COLUMNS)
    )


def _truncate_to_month(column: str = "order_date") -> Column:
    return month_start(col(column).cast("date"))


def _filter_by_months(
    df: DataFrame, column: str, months: list[date | None]
) -> DataFrame:
    month_filter = is_in_days(MONTH, filter(None, months)) | isnull(MONTH) & lit(
        None in months
    )
    return (
        df.withColumn(MONTH, _truncate_to_month(column)).where(month_filter).drop(MONTH)
    )


def _item_hash() -> Column:
    return xxhash64("order_item_id")


def _find_stale_months(
    table: Table, shop: Shop, updates: Shop
) -> list[date | None] | None:
    """Return the old and new month partitions of the sale lines affected by `updates`.

    Changes to columns that are not in the mart, such as status, are ignored. Exits early with None
    (full refresh) if order and item changes already affect every stored month.
    """
    updates_by_key = {
        "customer_id": updates.customers.selectExpr(
            "customer_id", "name AS customer_name"
        ),
        "products_id": updates.products.selectExpr(
            "products_id", "name product_name", "category"
        ),
        "order_id": updates.orders.select("order_id", "order_date", "customer_id"),
        ITEM_HASH: updates.order_items.withColumn(ITEM_HASH, _item_hash()).drop(
            "order_item_id"
        ),
    }
    mart = table.read()

    def detect_changes(*keys: str) -> list[DataFrame]:
        changes = run_in_parallel(
            mart.sparkSession,
            lambda key: _find_changed_rows(mart, updates_by_key[key], key),
            keys,
        )
        return list(changes.values())

    orders, items = detect_changes("order_id", ITEM_HASH)
    stale_months = _collect_affected_months(orders, items)
    if len(stale_months) == len(set(table.partitions().values())) > 0:
        return None
    customers, products = detect_changes("customer_id", "products_id")

    # A customer or product with no lines yet may be the late-arriving parent of orphaned rows.
    is_unmatched = f"{MONTH} IS NULL"
    affected_dfs = [
        orders,
        items,
        semi_join_by_keys(shop.orders, customers.where(is_unmatched), ["customer_id"]),
        semi_join_by_keys(
            shop.order_items, products.where(is_unmatched), ["products_id"]
        ),
    ]
    order_ids = materialize_as_parquet(
        union_all(df.select("order_id") for df in affected_dfs)
    )
    new_months = (
        semi_join_by_keys(shop.orders, order_ids, ["order_id"])
        .select(_truncate_to_month())
        .distinct()
    )
    stale_months |= {month for (month,) in new_months.collect()}
    return list(stale_months | _collect_affected_months(customers, products))


def _collect_affected_months(*changed_dfs: DataFrame) -> set[date | None]:
    months = union_all(df.where("has_lines").select(MONTH) for df in changed_dfs)
    return {month for (month,) in months.distinct().collect()}


def _find_changed_rows(mart: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Find the updates that are missing from or differ from the mart, with each stale month."""
    values = struct(*updates.columns)
    lines = prefilter_by_keys(mart, updates, [key])
    stored = lines.select(key, MONTH, values.alias("stored")).distinct()
    output_key = "order_id" if "order_id" in updates.columns else key
    return materialize_as_parquet(
        updates.join(stored, key, "left")
        .where(~values.eqNullSafe(col("stored")))
        .select(output_key, MONTH, isnotnull("stored").alias("has_lines"))
    )
