"""Foreign key checks: a record's parent must arrive on or before the record's drop date."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ordermill.ingest.records import ORPHAN
from ordermill.model import Entity
from ordermill.operators.frames import skew_join_aggregate, union_all


def get_parent_arrivals(
    stored_df: DataFrame, records_df: DataFrame, parent: Entity
) -> DataFrame:
    """Union stored and incoming parent keys, with their arrival dates as `known_since`."""
    incoming_df = records_df.selectExpr(parent.key, "drop_date AS known_since")
    return stored_df.select(parent.key, "known_since").union(incoming_df)


def find_late_parents(
    records_df: DataFrame, arrivals_df: DataFrame, parent: Entity
) -> DataFrame:
    """Return parent keys referenced before they arrive, with `arrives_on` (null if they never do).

    A single aggregation over both inputs avoids skew from frequently referenced keys. The result
    is normally small, so joining it back to the records is cheap.
    """
    references_df = records_df.selectExpr(parent.key, "drop_date AS named_on")
    return (
        union_all([references_df, arrivals_df])
        .groupBy(parent.key)
        .agg(
            F.min("named_on").alias("named_on"),
            F.min("known_since").alias("arrives_on"),
        )
        .where("named_on IS NOT NULL AND (arrives_on IS NULL OR arrives_on > named_on)")
        .drop("named_on")
    )


_PARENT_NOT_ARRIVED = "(arrives_on IS NULL OR arrives_on > drop_date)"


def orphans(records_df: DataFrame, arrivals_df: DataFrame, parent: Entity) -> DataFrame:
    """Return the records whose `parent` had not arrived by their drop date, with `arrives_on`."""
    late_parents_df = find_late_parents(records_df, arrivals_df, parent)
    return skew_join_aggregate(records_df, late_parents_df, parent.key).where(
        _PARENT_NOT_ARRIVED
    )


def flag_orphans(
    parsed_df: DataFrame, arrivals_by_parent: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Set `fault` to `ORPHAN` on otherwise valid records with a missing or late parent."""
    flagged_df = parsed_df
    for parent, arrivals_df in arrivals_by_parent.items():
        late_parents_df = find_late_parents(
            parsed_df.where("fault IS NULL"), arrivals_df, parent
        )
        marked_parents_df = late_parents_df.selectExpr("*", "true AS overdue")
        error_type = expr(
            f"coalesce(fault, IF(overdue AND {_PARENT_NOT_ARRIVED}, '{ORPHAN}', NULL))"
        )
        flagged_df = (
            skew_join_aggregate(flagged_df, marked_parents_df, parent.key, "left")
            .withColumn("fault", error_type)
            .select(*parsed_df.columns)
        )
    return flagged_df
