"""Read a data folder's typed tables (`shop_<entity>.parquet`) and feeds (`raw_<entity>.parquet`).

A feed holds the daily CSV files of one entity, with one row per record: the file's drop date, the
record's position in the file (1 is the header) and its text.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType

from ordermill.functions.calendar import is_in_days
from ordermill.model import DATE, ENTITIES, TEXT, Entity, Shop, build_schema

FEED_SCHEMA = build_schema(drop_date=DATE, line_no=LongType(), csv_text=TEXT)

Feeds = dict[Entity, DataFrame]


def table_path(data_dir: str, entity: Entity) -> str:
    return f"{data_dir}/shop_{entity.name}.parquet"


def feed_path(data_dir: str, entity: Entity) -> str:
    return f"{data_dir}/raw_{entity.name}.parquet"


def read_shop(spark: SparkSession, data_dir: str) -> Shop:
    def read_table(entity: Entity) -> DataFrame:
        return spark.read.schema(entity.schema).parquet(table_path(data_dir, entity))

    return Shop(read_table)


def read_feed(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    return spark.read.schema(FEED_SCHEMA).parquet(feed_path(data_dir, entity))


def read_feeds(
    spark: SparkSession, data_dir: str, entities: Iterable[Entity] = ENTITIES
) -> Feeds:
    return {entity: read_feed(spark, data_dir, entity) for entity in entities}


def exclude_days(
    feeds: Feeds, days_by_entity: Mapping[Entity, Iterable[date]]
) -> Feeds:
    return {
        entity: feed.where(~is_in_days("drop_date", days_by_entity.get(entity, ())))
        for entity, feed in feeds.items()
    }
