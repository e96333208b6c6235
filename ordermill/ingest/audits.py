"""Read-only, record-level data quality reports for feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, isnull, lit, struct

from ordermill.functions.strict_casts import strict_cast
from ordermill.ingest.parents import get_parent_arrivals, orphans
from ordermill.ingest.records import (
    IS_RECORD,
    POSITION_COLUMNS,
    rejected,
    split_lines,
    parse_valid_records,
)
from ordermill.ingest.vetting import validate_feeds
from ordermill.model import Entity, Shop
from ordermill.operators.frames import union_all
from ordermill.operators.keyed import get_latest_per_key
from ordermill.session import run_in_parallel, materialize, materialize_as_parquet
from ordermill.sinks.warehouse import Warehouse, with_empty_lineage
from ordermill.sources.parquet import Feeds


def find_invalid_records(warehouse: Warehouse, feeds: Feeds) -> DataFrame:
    """Return the records that would cause a file to be rejected, with raw text and reason."""

    def get_rejected_with_text(validated_df: DataFrame, entity: Entity) -> DataFrame:
        errors_df = materialize_as_parquet(
            validated_df.select(*POSITION_COLUMNS, "fault").dropna()
        )
        return rejected(feeds[entity].join(errors_df, list(POSITION_COLUMNS)), entity)

    validated_feeds = validate_feeds(warehouse, feeds)
    return union_all(
        get_rejected_with_text(feed.checked, entity)
        for entity, feed in validated_feeds.items()
    )


def get_staging_fields(feed: DataFrame, entity: Entity) -> DataFrame:
    """Return each record's position, field count and raw string fields."""
    return split_lines(feed.where(IS_RECORD), entity).drop("csv_text")


def width_errors(feed: DataFrame, entity: Entity) -> DataFrame:
    """Return the records with too few or too many fields."""
    expected_fields = len(entity.columns)
    return (
        get_staging_fields(feed, entity)
        .where(f"field_count <> {expected_fields}")
        .selectExpr(
            *POSITION_COLUMNS,
            f"{expected_fields} AS expected_fields",
            "field_count AS found_fields",
        )
    )


def type_errors(feed: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per field that fails its cast, among records with the expected field count."""
    type_checks = [
        struct(
            lit(field.name).alias("column_name"),
            col(field.name).alias("field_text"),
            isnull(strict_cast(field.name, field.dataType)).alias("invalid"),
        )
        for field in entity.typed_fields
    ]
    return (
        get_staging_fields(feed, entity)
        .where(f"field_count = {len(entity.columns)}")
        .select(*POSITION_COLUMNS, inline(array(*type_checks)))
        .where("invalid")
        .drop("invalid")
    )


def repeated_keys(feed: DataFrame, entity: Entity) -> DataFrame:
    """Return duplicate keys within each file; multiple versions indicate conflicting values."""
    versions_df = (
        parse_valid_records(feed, entity)
        .groupBy("drop_date", *entity.columns)
        .agg(count("*").alias("records"), F.max("line_no").alias("line_no"))
    )
    return (
        versions_df.groupBy("drop_date", col(entity.key).alias("record_key"))
        .agg(
            F.sum("records").alias("records"),
            count("*").alias("versions"),
            F.max("line_no").alias("winning_line_no"),
        )
        .where("records > 1")
    )


def get_latest_records(feed: DataFrame, entity: Entity) -> DataFrame:
    """Return the latest well-formed record per key, with the count of such records for that key."""
    return get_latest_per_key(
        parse_valid_records(feed, entity),
        [entity.key],
        POSITION_COLUMNS,
        records=count("*"),
    )


def find_orphan_references(shop: Shop, feeds: Feeds) -> DataFrame:
    """Return one row per foreign key orphaned as of its drop date, with the parent's arrival date.

    A parent counts as delivered if it has a well-formed record, even if its file would be rejected.
    """
    spark = next(iter(feeds.values())).sparkSession
    keys_by_entity = run_in_parallel(
        spark, lambda entity: materialize(_select_keys(feeds[entity], entity)), feeds
    )

    def check_foreign_key(child: Entity, parent: Entity) -> DataFrame:
        arrivals_df = get_parent_arrivals(
            with_empty_lineage(shop[parent]), keys_by_entity[parent], parent
        )
        return orphans(keys_by_entity[child], arrivals_df, parent).selectExpr(
            f"'{child.name}' AS entity",
            *POSITION_COLUMNS,
            f"'{parent.key}' AS column_name",
            f"{parent.key} AS missing_id",
            "arrives_on",
        )

    return union_all(
        check_foreign_key(child, parent) for child in feeds for parent in child.parents
    )


def _select_keys(feed: DataFrame, entity: Entity) -> DataFrame:
    foreign_keys = [parent.key for parent in entity.parents]
    return parse_valid_records(feed, entity).select(
        entity.key, *foreign_keys, *POSITION_COLUMNS
    )
