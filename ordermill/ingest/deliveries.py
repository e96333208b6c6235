"""Lightweight change detection and change reporting for redelivered files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnull, lit, struct, when, zeroifnull

from ordermill.functions.calendar import is_in_days
from ordermill.ingest.load import read_validation_results, load_feeds, get_rejected_days
from ordermill.model import Entity
from ordermill.operators.frames import union_all
from ordermill.operators.key_filter import prefilter_by_keys
from ordermill.sinks.warehouse import Warehouse
from ordermill.sources.drop_folder import fingerprint_drop_folders, read_drop_folders
from ordermill.sources.parquet import Feeds


@contextmanager
def touched_drops(
    warehouse: Warehouse, root: str, drop_date: date | None
) -> Iterator[Feeds]:
    """Yield the feeds in `root`, skipping days with a final result and an unchanged file listing.

    Listings are captured before the load and committed after it, so an interruption or concurrent
    file change cannot mark a day as loaded. Days reread needlessly are still skipped by fingerprint.
    """
    listings = fingerprint_drop_folders(warehouse.spark, root, drop_date)

    def get_stored_listing(entity: Entity) -> dict[str, str]:
        return warehouse.base_table(entity).notes.get("listing", {})

    unchanged_days = {
        entity: [
            day
            for day, result in read_validation_results(warehouse, entity).items()
            if result.is_final
            and listing.get(str(day)) == get_stored_listing(entity).get(str(day))
        ]
        for entity, listing in listings.items()
    }
    yield read_drop_folders(warehouse.spark, root, drop_date, skip_days=unchanged_days)
    snapshots = [
        warehouse.base_table(entity).stage_notes(
            listing=get_stored_listing(entity) | listing
        )
        for entity, listing in listings.items()
        if not listing.items() <= get_stored_listing(entity).items()
    ]
    if snapshots:
        warehouse.commit(*snapshots)


def load_and_report(warehouse: Warehouse, feeds: Feeds) -> DataFrame:
    """Run `load_feeds` and report each file's `outcome`: `skipped`, `loaded` or `refused`.

    Among a loaded file's rows that remain in the table, `inserted` counts those with a new key and
    `updated` counts those whose values changed.
    """
    tables_before_load = {entity: warehouse.shop()[entity] for entity in feeds}
    results_by_entity = load_feeds(warehouse, feeds)

    def build_entity_report(entity: Entity) -> DataFrame:
        is_rejected = is_in_days(
            "drop_date", get_rejected_days(read_validation_results(warehouse, entity))
        )
        is_loaded = (
            is_in_days("drop_date", results_by_entity.get(entity, ())) & ~is_rejected
        )
        outcome = (
            when(is_rejected, "refused").when(is_loaded, "loaded").otherwise("skipped")
        )
        loaded_df = warehouse.rows_with_lineage(entity).where(is_loaded)
        files_df = feeds[entity].select("drop_date").distinct()
        return files_df.join(
            _count_changes(tables_before_load[entity], loaded_df, entity),
            "drop_date",
            "left",
        ).select(
            lit(entity.name).alias("entity"),
            "drop_date",
            outcome.alias("outcome"),
            zeroifnull("inserted").alias("inserted"),
            zeroifnull("updated").alias("updated"),
        )

    return union_all(map(build_entity_report, feeds))


def _count_changes(
    previous_df: DataFrame, loaded_df: DataFrame, entity: Entity
) -> DataFrame:
    attributes = struct(*entity.attributes)
    candidates_df = prefilter_by_keys(previous_df, loaded_df, [entity.key])
    return (
        loaded_df.join(
            candidates_df.select(entity.key, attributes.alias("old")),
            entity.key,
            "left",
        )
        .groupBy("drop_date")
        .agg(
            count_if(isnull("old")).alias("inserted"),
            count_if(col("old") != attributes).alias("updated"),
        )
    )
