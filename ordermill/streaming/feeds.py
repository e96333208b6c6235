"""Streaming jobs over raw feeds. They do not reject whole files or validate foreign keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, date_sub, expr, lit, pmod, struct

from ordermill.functions.money import line_value, sum_or_zero
from ordermill.ingest.load import stage_upsert
from ordermill.ingest.records import (
    POSITION_COLUMNS,
    select_valid_records,
    parse_records,
    rejected,
    parse_valid_records,
)
from ordermill.model import ORDER_ITEMS, ORDERS, Entity
from ordermill.operators.frames import union_all
from ordermill.operators.keyed import get_latest_per_key
from ordermill.operators.tiles import tiled_join
from ordermill.session import run_in_parallel, materialize, materialize_as_parquet
from ordermill.sinks.catalog import Snapshot, Table
from ordermill.streaming.runner import StreamRunner

# Number of hash buckets used to cluster the item state table by item ID.
_ITEM_BUCKETS = 4096


def follow_table(streams: StreamRunner, feed: DataFrame, entity: Entity) -> Table:
    """Upsert a feed into its base table, and append malformed records to `<entity>_quarantine`.

    Conflicts are resolved by feed position, so a late-arriving record never overwrites a newer row,
    whether that row was written by this stream or by a batch load.
    """
    warehouse = streams.warehouse
    table = warehouse.base_table(entity)
    quarantine = warehouse.table(f"{entity.name}_quarantine")
    if not table.exists:
        table.replace(warehouse.rows_with_lineage(entity))

    def upsert_batch(batch: DataFrame) -> list[Snapshot]:
        parsed = materialize(batch)
        upsert_snapshot = stage_upsert(
            warehouse, entity, select_valid_records(parsed, entity)
        )
        return [upsert_snapshot, quarantine.stage(rejected(parsed, entity))]

    streams.start(table.name, parse_records(feed, entity), upsert_batch)
    return table


def archive_distinct(streams: StreamRunner, feed: DataFrame, entity: Entity) -> Table:
    """Append valid records to `<entity>_archive`, deduplicating within and across batches.

    The archive serves as the deduplication state. It is filtered to the batch's records before any
    shuffle, and duplicates within the batch are combined map-side before their shuffle.
    """
    archive = streams.warehouse.table(f"{entity.name}_archive")

    def append_new_records(batch: DataFrame) -> list[Snapshot]:
        if not archive.exists:
            return [archive.stage(batch.distinct())]
        incoming = materialize_as_parquet(batch.distinct())
        existing = archive.read().join(incoming, entity.columns, "left_semi")
        return [archive.stage(incoming.join(existing, entity.columns, "left_anti"))]

    streams.start(
        archive.name,
        parse_valid_records(feed, entity).drop(*POSITION_COLUMNS),
        append_new_records,
    )
    return archive


def follow_product_units(streams: StreamRunner, feed: DataFrame) -> Table:
    """Maintain line and unit totals per product, retracting the old values of updated items.

    The job stores the item versions it has aggregated in its own state table, so later changes to
    the base table cannot affect the totals. The state is clustered by a hash of the item ID, so a
    small batch reads only the Parquet pages for its buckets. A product with no remaining items
    stays in the table with a line count of zero.
    """
    warehouse = streams.warehouse
    totals = warehouse.table("product_units", ["products_id"])
    item_state = warehouse.table("product_units_items", ["order_item_id"])
    columns = ["order_item_id", "products_id", "quantity", *POSITION_COLUMNS]
    if not totals.exists:
        items = warehouse.rows_with_lineage(ORDER_ITEMS).select(*columns)
        initial_data = {
            totals: _sum_units(_signed_unit_deltas(items, sign=1)),
            item_state: _cluster_by_bucket(items),
        }
        warehouse.commit(*_stage_all(initial_data))

    def update_totals(batch: DataFrame) -> list[Snapshot]:
        incoming = materialize_as_parquet(
            get_latest_per_key(batch, ["order_item_id"], POSITION_COLUMNS)
        )
        changes = materialize(
            _build_change_images(get_previous_versions(item_state, incoming), incoming)
        )
        before = changes.select("before.*")
        after = changes.select("after.*")
        deltas = materialize_as_parquet(
            _sum_units(
                _signed_unit_deltas(before, sign=-1).union(
                    _signed_unit_deltas(after, sign=1)
                )
            )
        )
        updated_totals = _sum_units(deltas.union(totals.look_up(deltas)))
        return _stage_all(
            {totals: updated_totals, item_state: _cluster_by_bucket(after)}
        )

    streams.start(
        totals.name,
        parse_valid_records(feed, ORDER_ITEMS).select(*columns),
        update_totals,
    )
    return totals


def get_previous_versions(item_state: Table, incoming: DataFrame) -> DataFrame:
    """Look up the stored versions of a batch's items, collecting only bucket IDs to the driver."""
    buckets = [
        bucket for (bucket,) in incoming.select(_item_bucket()).distinct().collect()
    ]
    bucket_filter = expr(f"bucket IN ({', '.join(map(str, [-1, *buckets]))})")
    return item_state.look_up(incoming, within=bucket_filter)


def _item_bucket() -> Column:
    return pmod(F.hash("order_item_id"), lit(_ITEM_BUCKETS)).alias("bucket")


def _cluster_by_bucket(items: DataFrame) -> DataFrame:
    bucketed = items.select("*", _item_bucket())
    return bucketed.hint("rebalance", "bucket").sortWithinPartitions("bucket")


def _build_change_images(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return `before` and `after` images for items that are new or supersede a stored version."""
    item_struct = struct(*incoming.columns)
    return (
        incoming.select("order_item_id", item_struct.alias("after"))
        .join(
            existing.select("order_item_id", item_struct.alias("before")),
            "order_item_id",
            "left",
        )
        .where("(after.drop_date, after.line_no) > (before.drop_date, before.line_no)")
    )


def _signed_unit_deltas(items: DataFrame, sign: int) -> DataFrame:
    return items.where("products_id IS NOT NULL").selectExpr(
        "products_id", f"{sign}L AS line_count", f"{sign}L * quantity AS total_sold"
    )


def _sum_units(units: DataFrame) -> DataFrame:
    return units.groupBy("products_id").agg(
        F.sum("line_count").alias("line_count"),
        sum_or_zero("total_sold").alias("total_sold"),
    )


def match_items_to_orders(
    streams: StreamRunner,
    item_feed: DataFrame,
    order_feed: DataFrame,
    max_days_apart: int = 2,
) -> Table:
    """Append each matching item and order record pair with drop dates within `max_days_apart`.

    A stream-stream join without a watermark would keep all records of an order in one state
    partition indefinitely. Instead, both sides are stored as Parquet and each batch reads only
    nearby dates. A tiled join spreads the skew from frequently resent orders across tasks.
    """
    warehouse = streams.warehouse
    pairs = warehouse.table("order_item_pairs")
    join_state = warehouse.table("order_item_pairs_records")
    items = parse_valid_records(item_feed, ORDER_ITEMS).select(
        *POSITION_COLUMNS, "order_id", "order_item_id", line_value().alias("line_value")
    )
    orders = parse_valid_records(order_feed, ORDERS).select(
        *POSITION_COLUMNS, "order_id", "customer_id", "status"
    )

    def join_batch(batch: DataFrame) -> list[Snapshot]:
        incoming = materialize(batch)
        min_date, max_date = incoming.agg(
            F.min("drop_date"), F.max("drop_date")
        ).first()
        in_date_range = col("drop_date").between(
            date_sub(lit(min_date), max_days_apart),
            date_add(lit(max_date), max_days_apart),
        )
        existing = join_state.read(default=incoming.limit(0)).where(in_date_range)
        new_pairs = join_items_to_orders(
            incoming, incoming.union(existing), max_days_apart
        ).union(join_items_to_orders(existing, incoming, max_days_apart))
        return _stage_all({pairs: new_pairs, join_state: incoming})

    streams.start(pairs.name, union_all([items, orders]), join_batch)
    return pairs


def join_items_to_orders(
    item_source: DataFrame, order_source: DataFrame, reach: int
) -> DataFrame:
    """Join item records to their order records with drop dates at most `reach` days apart.

    The join key includes a date bucket, so records of a frequently resent order are not compared
    with those from distant dates.
    """

    def date_bucket_expr(offset_days: int) -> str:
        return f"floor((unix_date(drop_date) + {offset_days}) / {2 * reach + 1})"

    items = item_source.where("order_item_id IS NOT NULL").selectExpr(
        "drop_date AS item_drop_date",
        "line_no AS item_line_no",
        f"{date_bucket_expr(0)} AS span",
        "order_id",
        "order_item_id",
        "line_value",
    )
    orders = order_source.where("order_item_id IS NULL").selectExpr(
        "drop_date AS order_drop_date",
        "line_no AS order_line_no",
        f"explode(sequence({date_bucket_expr(-reach)}, {date_bucket_expr(reach)})) AS span",
        "order_id",
        "customer_id",
        "status",
    )
    return (
        tiled_join(items, orders, ["order_id", "span"])
        .where(f"abs(datediff(item_drop_date, order_drop_date)) <= {reach}")
        .select(
            "item_drop_date",
            "item_line_no",
            "order_drop_date",
            "order_line_no",
            "order_id",
            "order_item_id",
            "customer_id",
            "status",
            "line_value",
        )
    )


def _stage_all(changes: dict[Table, DataFrame]) -> list[Snapshot]:
    spark = next(iter(changes)).catalog.spark
    return list(
        run_in_parallel(
            spark, lambda table: table.stage(changes[table]), changes
        ).values()
    )
