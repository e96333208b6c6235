"""Validate feeds before anything is written.

All pending files of a feed are validated in one batch, so backfilling a year of files takes as many
Spark jobs as loading one day. Only per-file aggregates are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ordermill.functions.calendar import is_in_days
from ordermill.ingest.parents import get_parent_arrivals, flag_orphans
from ordermill.ingest.records import (
    ERROR_TYPES,
    IS_RECORD,
    select_valid_records,
    parse_lines,
)
from ordermill.model import ENTITIES, Entity
from ordermill.session import JobPool, materialize
from ordermill.sinks.warehouse import DEFAULT_KNOWN_SINCE_EXPR, Warehouse
from ordermill.sources.parquet import Feeds


@dataclass(frozen=True)
class ValidationPolicy:
    """Options that control how strictly records are validated.

    If `whole_files` is set, one invalid record rejects its entire file; otherwise only that record
    is rejected. If `parents_on_time` is set, a parent must have arrived by the record's drop date;
    otherwise late-arriving parents are accepted too.
    """

    whole_files: bool = True
    parents_on_time: bool = True


STRICT_POLICY = ValidationPolicy()

# Line numbers are unique within a file, so hashes of duplicate lines do not cancel out under XOR.
_LINE_DIGEST = "xxhash64(CAST(line_no AS BIGINT), csv_text)"
_FINGERPRINT = "concat_ws('-', count(*), hex(bit_xor({})))"


@dataclass(frozen=True)
class FileValidationResult:
    """A file's record count, error counts by type, and content fingerprint."""

    records: int
    wrong_width: int
    bad_type: int
    orphans: int
    fingerprint: str = field(default="", compare=False, repr=False)

    @property
    def counts(self) -> tuple[int, int, int, int]:
        return self.records, self.wrong_width, self.bad_type, self.orphans

    @property
    def good_records(self) -> int:
        return self.records - self.wrong_width - self.bad_type - self.orphans

    @property
    def accepted(self) -> bool:
        return self.good_records == self.records

    @property
    def is_final(self) -> bool:
        """Whether the same content would always be accepted, or always be rejected, on retry."""
        return self.accepted or bool(self.wrong_width or self.bad_type)


@dataclass(frozen=True, eq=False)
class ValidatedFeed:
    """A feed's results by drop date, all its lines with their `fault`, and its accepted records."""

    entity: Entity
    verdicts: dict[date, FileValidationResult]
    checked: DataFrame
    accepted: DataFrame
    loading_days: list[date]


def fingerprints(feed: DataFrame) -> dict[date, str]:
    """Compute each file's `FileValidationResult.fingerprint` without parsing the file."""
    per_file = feed.groupBy("drop_date").agg(expr(_FINGERPRINT.format(_LINE_DIGEST)))
    return dict(per_file.collect())


def validate_feed(feed: DataFrame, entity: Entity) -> ValidatedFeed:
    """Validate the files of an entity that has no parents."""
    return _validate_parsed_feed(
        _parse_once(feed, entity, STRICT_POLICY), {}, entity, STRICT_POLICY
    )


def validate_feeds(
    warehouse: Warehouse, feeds: Feeds, policy: ValidationPolicy = STRICT_POLICY
) -> dict[Entity, ValidatedFeed]:
    """Validate feeds against a warehouse. A rejected parent file can orphan child records."""
    return {
        feed.entity: feed
        for feed in validate_in_dependency_order(warehouse, feeds, policy)
    }


def validate_in_dependency_order(
    warehouse: Warehouse, feeds: Feeds, policy: ValidationPolicy
) -> Iterator[ValidatedFeed]:
    """Like `validate_feeds`, but yield each feed while its children are still being validated."""
    futures: dict[Entity, Future[ValidatedFeed]] = {}

    def get_parent_keys(parent: Entity) -> DataFrame:
        keys = warehouse.known_keys(parent)
        if parent in futures:
            keys = get_parent_arrivals(keys, futures[parent].result().accepted, parent)
        return (
            keys
            if policy.parents_on_time
            else keys.selectExpr(parent.key, DEFAULT_KNOWN_SINCE_EXPR)
        )

    def validate_entity(entity: Entity) -> ValidatedFeed:
        parsed = _parse_once(feeds[entity], entity, policy)
        parents = entity.parents if entity.parents and not parsed.isEmpty() else ()
        return _validate_parsed_feed(
            parsed,
            {parent: get_parent_keys(parent) for parent in parents},
            entity,
            policy,
        )

    with JobPool(warehouse.spark) as pool:
        for entity in ENTITIES:
            if entity in feeds:
                futures[entity] = pool.submit(validate_entity, entity)
        for future in futures.values():
            yield future.result()


def _parse_once(feed: DataFrame, entity: Entity, policy: ValidationPolicy) -> DataFrame:
    """Parse and materialize a feed.

    Header rows are kept so that empty files are still detected. The raw text is kept only when it
    is needed to quarantine records.
    """
    parsed = parse_lines(feed.withColumn("digest", expr(_LINE_DIGEST)), entity)
    return materialize(parsed.drop("csv_text") if policy.whole_files else parsed)


def _validate_parsed_feed(
    parsed: DataFrame,
    parent_keys: dict[Entity, DataFrame],
    entity: Entity,
    policy: ValidationPolicy,
) -> ValidatedFeed:
    checked = flag_orphans(parsed, parent_keys)
    if parent_keys and not policy.whole_files:
        checked = materialize(checked)
    results = _collect_file_results(checked)
    days = [
        day
        for day, result in results.items()
        if result.accepted or not policy.whole_files
    ]
    # Accepted files have no orphans, so read from `parsed` to avoid repeating the orphan check.
    candidates = (
        parsed.where(is_in_days("drop_date", days)) if policy.whole_files else checked
    )
    loading_days = [day for day in days if results[day].good_records]
    return ValidatedFeed(
        entity, results, checked, select_valid_records(candidates, entity), loading_days
    )


def _collect_file_results(checked: DataFrame) -> dict[date, FileValidationResult]:
    per_file = checked.groupBy("drop_date").agg(
        expr(f"count_if({IS_RECORD})"),
        *(
            expr(f"count_if({IS_RECORD} AND fault = '{error}')")
            for error in ERROR_TYPES
        ),
        expr(_FINGERPRINT.format("digest")),
    )
    return {
        day: FileValidationResult(*stats) for day, *stats in sorted(per_file.collect())
    }
