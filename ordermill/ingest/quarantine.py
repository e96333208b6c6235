"""Lenient loading: quarantine invalid records with a reason and load the rest of each file."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ordermill.functions.calendar import is_in_days
from ordermill.ingest.load import (
    read_validation_results,
    get_pending_files,
    stage_loads,
    stage_upsert,
)
from ordermill.ingest.records import IS_RECORD, POSITION_COLUMNS, rejected
from ordermill.ingest.vetting import (
    ValidationPolicy,
    ValidatedFeed,
    validate_in_dependency_order,
)
from ordermill.model import ENTITIES, Entity
from ordermill.operators.frames import union_all
from ordermill.session import run_in_parallel
from ordermill.sinks.catalog import Snapshot
from ordermill.sinks.warehouse import Warehouse
from ordermill.sources.parquet import Feeds

QUARANTINE = "quarantine"

_LENIENT_POLICY = ValidationPolicy(whole_files=False)
_RETRY_POLICY = ValidationPolicy(whole_files=False, parents_on_time=False)


def load_good_records(warehouse: Warehouse, feeds: Feeds) -> None:
    """Upsert valid records from new files and append invalid ones to the quarantine table.

    The base tables and quarantine are committed together, so reruns are idempotent. A changed
    file is reloaded, and its previously quarantined records are removed.
    """
    pending_feeds = get_pending_files(warehouse, feeds, is_settled=lambda _: True)
    snapshots = dict(
        stage_loads(
            warehouse,
            validate_in_dependency_order(warehouse, pending_feeds, _LENIENT_POLICY),
        )
    )
    if snapshots:
        warehouse.commit(
            *snapshots.values(), _stage_quarantine(warehouse, list(snapshots))
        )


def _stage_quarantine(
    warehouse: Warehouse, validated_feeds: list[ValidatedFeed]
) -> Snapshot:
    table = warehouse.table(QUARANTINE)
    rejected_df = _union_rejected_records(validated_feeds)
    redelivered_days = {
        f.entity: f.verdicts.keys() & read_validation_results(warehouse, f.entity)
        for f in validated_feeds
    }
    if not (table.exists and any(redelivered_days.values())):
        return table.stage(rejected_df)
    quarantined_df = table.read()
    for entity, days in redelivered_days.items():
        quarantined_df = quarantined_df.where(
            (col("entity") != entity.name) | ~is_in_days("drop_date", days)
        )
    return table.stage_replacement(quarantined_df.union(rejected_df))


def read_quarantined_feeds(warehouse: Warehouse) -> Feeds:
    """Read the currently quarantined records as feeds."""
    quarantined_df = warehouse.table(QUARANTINE).read()
    return {
        entity: quarantined_df.where(col("entity") == entity.name).select(
            *POSITION_COLUMNS, "csv_text"
        )
        for entity in ENTITIES
    }


def release_records(warehouse: Warehouse) -> None:
    """Load quarantined records whose parents have since arrived and remove them from quarantine.

    Releasing an order also releases its items in the same run. Records keep their original
    position in the load order, so they never overwrite a version delivered in the meantime.
    """

    def stage_feed(feed: ValidatedFeed) -> Snapshot:
        return stage_upsert(warehouse, feed.entity, feed.accepted)

    validated_feeds = list(
        validate_in_dependency_order(
            warehouse, read_quarantined_feeds(warehouse), _RETRY_POLICY
        )
    )
    snapshots = run_in_parallel(
        warehouse.spark,
        stage_feed,
        (feed for feed in validated_feeds if feed.loading_days),
    )
    if snapshots:
        quarantine_snapshot = warehouse.table(QUARANTINE).stage_replacement(
            _union_rejected_records(validated_feeds)
        )
        warehouse.commit(*snapshots.values(), quarantine_snapshot)


def get_record_outcomes(warehouse: Warehouse, feeds: Feeds) -> DataFrame:
    """Return the outcome of each record in feeds already loaded by `load_good_records`.

    Outcomes are derived from the stored tables: the rejection reason if the record is quarantined,
    `applied` if it is the current version of a row, and `superseded` otherwise.
    """

    def select_positions(df: DataFrame, entity: Entity) -> DataFrame:
        return df.where(IS_RECORD).select(
            lit(entity.name).alias("entity"), *POSITION_COLUMNS
        )

    records_df = union_all(
        select_positions(feed, entity) for entity, feed in feeds.items()
    )
    applied_df = union_all(
        select_positions(warehouse.rows_with_lineage(entity), entity)
        for entity in feeds
    )
    quarantined_df = warehouse.table(QUARANTINE).read().drop("csv_text")
    outcomes_df = quarantined_df.unionByName(
        applied_df.withColumn("reason", lit("applied"))
    )
    return records_df.join(outcomes_df, records_df.columns, "left").selectExpr(
        *records_df.columns, "coalesce(reason, 'superseded') AS outcome"
    )


def _union_rejected_records(validated_feeds: Iterable[ValidatedFeed]) -> DataFrame:
    return union_all(rejected(feed.checked, feed.entity) for feed in validated_feeds)
