"""SCD Type 2 history tables that store every row version with its validity period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import lag, lead, row_number, struct

from ordermill.functions.calendar import is_in_days
from ordermill.ingest.records import get_latest_daily_records
from ordermill.ingest.vetting import fingerprints, validate_feed
from ordermill.model import Entity
from ordermill.operators.frames import union_all
from ordermill.operators.keyed import upsert
from ordermill.sinks.catalog import Table
from ordermill.sinks.warehouse import Warehouse


def versions(states: DataFrame, entity: Entity) -> DataFrame:
    """Build numbered SCD Type 2 versions, collapsing consecutive identical states.

    `states` has at most one row per key and `valid_from`, so each window has at most one per day.
    """
    key_window = Window.partitionBy(entity.key).orderBy("valid_from")
    attributes = struct(*entity.attributes)
    valid_to = lead("valid_from").over(key_window)
    return (
        states.withColumn(
            "unchanged", attributes.eqNullSafe(lag(attributes).over(key_window))
        )
        .where("NOT unchanged")
        .select(
            entity.key,
            row_number().over(key_window).alias("version_no"),
            *entity.attributes,
            "valid_from",
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )


def get_history_table(warehouse: Warehouse, entity: Entity) -> Table:
    return warehouse.table(f"{entity.name}_history", [entity.key])


def update_history(warehouse: Warehouse, feed: DataFrame, entity: Entity) -> DataFrame:
    """Merge new files into the customer or product history table and return its contents.

    As in the loads, a rejected file is applied once corrected, and a changed file overwrites its
    earlier delivery. Only keys present in the new files are rewritten. A late-arriving file (older
    than one already applied) triggers a full rebuild, so `feed` must then include all applied files.
    """
    table = get_history_table(warehouse, entity)
    applied = table.notes.get("fingerprints", {})
    available = (
        {str(day): fingerprint for day, fingerprint in fingerprints(feed).items()}
        if applied
        else {}
    )
    unchanged_days = [day for day in applied if available.get(day) == applied[day]]
    validated = validate_feed(
        feed.where(~is_in_days("drop_date", unchanged_days)), entity
    )
    pending = {
        str(day): v.fingerprint for day, v in validated.verdicts.items() if v.accepted
    }

    def build_history(existing: DataFrame, records: DataFrame) -> DataFrame:
        incoming = get_latest_daily_records(records, entity).withColumnRenamed(
            "drop_date", "valid_from"
        )
        if not table.exists:
            return versions(union_all([existing, incoming]), entity)
        states = existing.select(*incoming.columns)
        return versions(upsert(states, incoming, [entity.key, "valid_from"]), entity)

    if not table.exists:
        baseline = _get_baseline_rows(warehouse, entity)
        table.replace(build_history(baseline, validated.accepted), fingerprints=pending)
    elif pending and applied and min(pending) < max(applied):
        if missing_days := sorted(applied.keys() - available.keys()):
            raise ValueError(
                f"a late {entity.name} file also needs the files of {missing_days}"
            )
        all_accepted = validate_feed(feed, entity).accepted
        table.replace(
            build_history(table.read(), all_accepted), fingerprints=applied | pending
        )
    elif pending:
        affected_rows = table.look_up(validated.accepted.select(entity.key).distinct())
        table.add(
            build_history(affected_rows, validated.accepted),
            fingerprints=applied | pending,
        )
    return table.read()


def _get_baseline_rows(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Return the initial snapshot, upserted with rows inserted directly rather than from a feed."""
    table = warehouse.base_table(entity)
    if not table.exists:
        return warehouse.opening[entity]
    inserted = (
        table.read_with_replaced().where("drop_date IS NULL").select(*entity.columns)
    )
    return upsert(warehouse.opening[entity], inserted, [entity.key])
