"""Registry of named streaming jobs and their source tables in a data folder."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ordermill.model import ORDER_ITEMS, ORDERS, Entity
from ordermill.sinks.catalog import Table
from ordermill.sinks.warehouse import Warehouse
from ordermill.sources.parquet import FEED_SCHEMA, feed_path, table_path
from ordermill.streaming import feeds, orders, sales
from ordermill.streaming.runner import StreamRunner, read_stream


@dataclass(frozen=True)
class StreamSources:
    """Streaming readers for the tables and feeds in a data folder."""

    spark: SparkSession
    data_dir: str

    def rows(self, entity: Entity) -> DataFrame:
        return read_stream(self.spark, table_path(self.data_dir, entity), entity.schema)

    def feed(self, entity: Entity) -> DataFrame:
        return read_stream(self.spark, feed_path(self.data_dir, entity), FEED_SCHEMA)


JOBS: dict[str, Callable[[StreamRunner, StreamSources], Table]] = {
    "order_upsert": lambda streams, sources: feeds.follow_table(
        streams, sources.feed(ORDERS), ORDERS
    ),
    "drop_resends": lambda streams, sources: feeds.archive_distinct(
        streams, sources.feed(ORDER_ITEMS), ORDER_ITEMS
    ),
    "product_units": lambda streams, sources: feeds.follow_product_units(
        streams, sources.feed(ORDER_ITEMS)
    ),
    "order_item_match": lambda streams, sources: feeds.match_items_to_orders(
        streams, sources.feed(ORDER_ITEMS), sources.feed(ORDERS)
    ),
    "sales_summary": lambda streams, sources: sales.follow_sales(
        streams, sources.rows(ORDER_ITEMS)
    ),
    "daily_revenue": lambda streams, sources: sales.follow_daily_revenue(
        streams, sources.rows(ORDER_ITEMS)
    ),
    "hourly_orders": lambda streams, sources: orders.follow_hourly_orders(
        streams, sources.rows(ORDERS)
    ),
    "order_bursts": lambda streams, sources: orders.follow_order_runs(
        streams, sources.rows(ORDERS)
    ),
}


def run_jobs(
    warehouse: Warehouse,
    data_dir: str,
    job_names: Iterable[str],
    every: str | None = None,
) -> list[Table]:
    """Run jobs concurrently until they terminate, and return each job's output table."""
    streams = StreamRunner(warehouse, every)
    sources = StreamSources(warehouse.spark, data_dir)
    tables = [JOBS[name](streams, sources) for name in job_names]
    streams.wait()
    return tables
