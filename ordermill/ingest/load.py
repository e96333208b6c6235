"""Load daily files into the base tables, atomically per file, keeping the latest record per key.

Each table commit records the accepted and rejected files with their content fingerprints.
Rerunning a load, whether after an interruption or on a feed that has grown, processes only new
or changed files and those rejected solely for missing parents.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import asdict
from datetime import date
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType

from ordermill.functions.calendar import is_in_days
from ordermill.ingest.records import POSITION_COLUMNS
from ordermill.ingest.vetting import (
    STRICT_POLICY,
    FileValidationResult,
    ValidationPolicy,
    ValidatedFeed,
    fingerprints,
    validate_in_dependency_order,
)
from ordermill.model import DATE, ENTITIES, TEXT, Entity, build_schema
from ordermill.operators.key_filter import split_by_keys
from ordermill.operators.keyed import get_latest_per_key
from ordermill.session import (
    TABLE_CODEC,
    JobPool,
    run_in_parallel,
    materialize_as_parquet,
    create_small_dataframe,
)
from ordermill.sinks.catalog import Snapshot
from ordermill.sinks.warehouse import Warehouse
from ordermill.sources.parquet import Feeds, exclude_days

log = logging.getLogger(__name__)

ValidationResults = Mapping[date, FileValidationResult]

_REPORT_SCHEMA = build_schema(
    entity=TEXT,
    drop_date=DATE,
    records=LongType(),
    wrong_width=LongType(),
    bad_type=LongType(),
    orphans=LongType(),
    accepted=BooleanType(),
)


class ArrivalOrder(Enum):
    """Ordering of incoming records relative to stored rows; values are SQL update conditions."""

    AFTER_ALL_FILES = "new.drop_date IS NOT NULL"
    # A stored row with the same drop date comes from an earlier delivery of the file.
    AS_WHOLE_FILES = "new.drop_date >= coalesce(old.drop_date, new.drop_date)"
    ONE_BY_ONE = "(new.drop_date, new.line_no) > (old.drop_date, old.line_no)"


def load_feeds(warehouse: Warehouse, feeds: Feeds) -> dict[Entity, ValidationResults]:
    """Upsert the pending files in `feeds`, parents first, and return their validation results.

    A corrected or completed file overwrites rows from its earlier delivery, but never rows from
    a later day. If it is rejected, the earlier rows are retained. Missing tables are created even
    if no records are loaded.
    """
    return _load(warehouse, get_pending_files(warehouse, feeds), STRICT_POLICY)


def retry_rejected_files(
    warehouse: Warehouse, feeds: Feeds
) -> dict[Entity, ValidationResults]:
    """Revalidate rejected files using their current content in `feeds` and load those that pass.

    Use this for corrected files or late-arriving parents. Records keep their original position
    in the load order, so they never overwrite records from later files.
    """
    rejected_feeds = {
        entity: feed.where(
            is_in_days(
                "drop_date",
                get_rejected_days(read_validation_results(warehouse, entity)),
            )
        )
        for entity, feed in feeds.items()
    }
    return _load(warehouse, rejected_feeds, ValidationPolicy(parents_on_time=False))


def _load(
    warehouse: Warehouse, feeds: Feeds, policy: ValidationPolicy
) -> dict[Entity, ValidationResults]:
    results_by_entity = {}

    def record_results(feed: ValidatedFeed) -> ValidatedFeed:
        log_rejected_files(feed)
        results_by_entity[feed.entity] = feed.verdicts
        return feed

    validated_feeds = map(
        record_results, validate_in_dependency_order(warehouse, feeds, policy)
    )
    for _, snapshot in stage_loads(warehouse, validated_feeds):
        warehouse.commit(snapshot)
    return {entity: results for entity, results in results_by_entity.items() if results}


def get_pending_files(
    warehouse: Warehouse,
    feeds: Feeds,
    is_settled: Callable[[FileValidationResult], bool] = lambda result: result.is_final,
) -> Feeds:
    """Filter out files with unchanged content whose validation result satisfies `is_settled`."""

    def get_unchanged_days(entity: Entity) -> list[date]:
        final_results = {
            day: r
            for day, r in read_validation_results(warehouse, entity).items()
            if is_settled(r)
        }
        hashes = (
            fingerprints(feeds[entity].where(is_in_days("drop_date", final_results)))
            if final_results
            else {}
        )
        return [day for day in hashes if hashes[day] == final_results[day].fingerprint]

    return exclude_days(
        feeds, run_in_parallel(warehouse.spark, get_unchanged_days, feeds)
    )


def read_validation_results(
    warehouse: Warehouse, entity: Entity
) -> dict[date, FileValidationResult]:
    stored_results = warehouse.base_table(entity).notes.get("files", {})
    return {
        date.fromisoformat(day): FileValidationResult(**fields)
        for day, fields in stored_results.items()
    }


def read_all_validation_results(
    warehouse: Warehouse,
) -> dict[Entity, ValidationResults]:
    return {entity: read_validation_results(warehouse, entity) for entity in ENTITIES}


def get_rejected_days(results: ValidationResults) -> list[date]:
    return [day for day, result in results.items() if not result.accepted]


def needs_load(warehouse: Warehouse, feed: ValidatedFeed) -> bool:
    """Check whether the table is missing or has not recorded the feed's results and fingerprints."""
    table = warehouse.base_table(feed.entity)
    stored_results = table.notes.get("files", {})
    return (
        not table.exists
        or stored_results | _serialize_results(feed.verdicts) != stored_results
    )


def _serialize_results(results: ValidationResults) -> dict[str, dict]:
    return {str(day): asdict(result) for day, result in results.items()}


def stage_loads(
    warehouse: Warehouse, validated_feeds: Iterable[ValidatedFeed]
) -> Iterator[tuple[ValidatedFeed, Snapshot]]:
    """Stage a new table snapshot for each feed where `needs_load` is true.

    Writes run concurrently, and results are yielded in the order of `validated_feeds`.
    """

    def stage_feed(feed: ValidatedFeed) -> Snapshot:
        table = warehouse.base_table(feed.entity)
        stored_results = read_validation_results(warehouse, feed.entity)
        file_metadata = _serialize_results(stored_results | feed.verdicts)
        if table.exists and not feed.loading_days:
            return table.stage_notes(files=file_metadata)
        is_in_order = bool(stored_results) and max(stored_results) < min(
            feed.loading_days
        )
        arrival_order = (
            ArrivalOrder.AFTER_ALL_FILES if is_in_order else ArrivalOrder.AS_WHOLE_FILES
        )
        return stage_upsert(
            warehouse, feed.entity, feed.accepted, arrival_order, files=file_metadata
        )

    with JobPool(warehouse.spark) as pool:
        futures = {
            feed: pool.submit(stage_feed, feed)
            for feed in validated_feeds
            if needs_load(warehouse, feed)
        }
        for feed, future in futures.items():
            yield feed, future.result()


def stage_upsert(
    warehouse: Warehouse,
    entity: Entity,
    records_df: DataFrame,
    arrival_order: ArrivalOrder = ArrivalOrder.ONE_BY_ONE,
    **notes,
) -> Snapshot:
    """Stage an upsert into a base table, writing only affected rows, or all rows for a new table.

    `records_df` must include the position columns. If the records follow all stored rows, the
    largest table is not read: it has no child tables, so it need not track when a key first arrived.
    """
    table = warehouse.base_table(entity)
    upsert_df = get_latest_per_key(
        records_df, [entity.key], POSITION_COLUMNS, known_since=F.min("drop_date")
    )
    if not table.exists:
        initial_df = warehouse.rows_with_lineage(entity)
        affected_df, unaffected_df = split_by_keys(initial_df, records_df, [entity.key])
        upsert_df = _resolve_latest_version(
            affected_df, upsert_df, entity, arrival_order
        )
        upsert_df = upsert_df.union(unaffected_df.select(*upsert_df.columns))
    elif entity.is_parent or arrival_order is not ArrivalOrder.AFTER_ALL_FILES:
        upsert_df = materialize_as_parquet(upsert_df, TABLE_CODEC)
        upsert_df = _resolve_latest_version(
            table.look_up(upsert_df), upsert_df, entity, arrival_order
        )
    return table.stage(upsert_df, **notes)


def _resolve_latest_version(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    entity: Entity,
    arrival_order: ArrivalOrder,
) -> DataFrame:
    """Merge stored and incoming rows by position, so late files never overwrite newer data."""
    columns = (*entity.attributes, *POSITION_COLUMNS)
    merge_exprs = (
        f"IF({arrival_order.value}, new.{name}, old.{name}) AS {name}"
        for name in columns
    )
    return (
        stored_df.alias("old")
        .join(incoming_df.alias("new"), entity.key, "full")
        .selectExpr(
            entity.key,
            *merge_exprs,
            "least(old.known_since, new.known_since) AS known_since",
        )
    )


def log_rejected_files(feed: ValidatedFeed) -> None:
    for day in get_rejected_days(feed.verdicts):
        log.warning(
            "refused the %s file of %s: %s", feed.entity.name, day, feed.verdicts[day]
        )


def build_validation_report(
    spark: SparkSession, results_by_entity: Mapping[Entity, ValidationResults]
) -> DataFrame:
    """Return one row per file with its error counts by type."""
    rows = (
        (entity.name, day, *result.counts, result.accepted)
        for entity, results in results_by_entity.items()
        for day, result in results.items()
    )
    return create_small_dataframe(spark, rows, _REPORT_SCHEMA)


def build_load_report(warehouse: Warehouse) -> DataFrame:
    """Build the validation report for every file with a result recorded in the warehouse."""
    return build_validation_report(
        warehouse.spark, read_all_validation_results(warehouse)
    )
