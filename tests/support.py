"""Helpers for building test inputs and comparing Spark results against DuckDB."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.model import ENTITIES, Entity, Shop
from ordermill.sinks.catalog import Catalog
from ordermill.sources.parquet import FEED_SCHEMA, Feeds, feed_path, table_path

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table cast to `schema`. Dates, timestamps and decimals may be strings."""
    rows = list(rows)
    string_columns = {
        name: pa.array(
            [None if row[i] is None else str(row[i]) for row in rows], pa.string()
        )
        for i, name in enumerate(schema.fieldNames())
    }
    return pa.table(string_columns).cast(to_arrow_schema(schema))


def feed_rows(records_by_day: Mapping[int, Sequence[str]]) -> list[tuple]:
    """Build feed rows from CSV records keyed by day of January 2026, adding a header per day."""
    return [
        (date(2026, 1, day), line_no, text)
        for day, records in records_by_day.items()
        for line_no, text in enumerate(["a,header", *records], start=1)
    ]


def make_table(
    spark: SparkSession, entity: Entity, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(entity.schema, rows), entity.schema)


def make_feed(
    spark: SparkSession, records_by_day: Mapping[int, Sequence[str]]
) -> DataFrame:
    return spark.createDataFrame(
        arrow_table(FEED_SCHEMA, feed_rows(records_by_day)), FEED_SCHEMA
    )


def make_shop(spark: SparkSession, tables: Mapping[Entity, Sequence]) -> Shop:
    return Shop(lambda entity: make_table(spark, entity, tables.get(entity, [])))


def write_data_folder(
    data_dir: Path, tables: Mapping | None = None, files: Mapping | None = None
):
    for entity in ENTITIES:
        rows = (tables or {}).get(entity, [])
        pq.write_table(arrow_table(entity.schema, rows), table_path(data_dir, entity))
        # Write in reverse to catch any dependence on physical row order.
        lines = feed_rows((files or {}).get(entity, {}))[::-1]
        pq.write_table(arrow_table(FEED_SCHEMA, lines), feed_path(data_dir, entity))
    return str(data_dir)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def filter_feeds_through_day(feeds: Feeds, day: int) -> Feeds:
    """Filter each feed to records delivered on or before the given day of January 2026."""
    return {
        e: feed.where(f"drop_date <= DATE '2026-01-{day:02d}'")
        for e, feed in feeds.items()
    }


class Stopped(Exception):
    """Raised to simulate the job process being killed."""


@contextmanager
def stopping_after(catalog: Catalog, commits: int):
    """Allow the given number of commits, then raise `Stopped` on the next one."""
    allowed_commits = iter([catalog.commit] * commits)

    def crash(*_):
        raise Stopped

    with mock.patch.object(
        catalog, "commit", lambda *staged: next(allowed_commits, crash)(*staged)
    ):
        yield


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for entity in ENTITIES:
        for path in (table_path(data_dir, entity), feed_path(data_dir, entity)):
            connection.read_parquet(path).create_view(Path(path).stem)
    return connection.sql(sql)


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def non_float_sort_key(row: tuple) -> list:
        return [repr(value) for value in row if not isinstance(value, float)]

    return sorted(map(tuple, rows), key=non_float_sort_key)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, sorted so that their order does not depend on the query plan."""
    return _sort_rows(df.collect())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert list(actual_row) == approx_row
    assert len(actual) == len(expected)


def spark_type(duckdb_type) -> str:
    return _SPARK_TYPES.get(str(duckdb_type), str(duckdb_type).lower())


def get_query_plan(df: DataFrame, capsys, mode: str = "simple") -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        df.explain(mode=mode)
    return capsys.readouterr().out


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the DuckDB result of `sql` over `data_dir`."""
    expected = run_sql(sql, data_dir)
    assert actual_df.dtypes == list(
        zip(expected.columns, map(spark_type, expected.types))
    )
    assert_same_rows(actual_df.collect(), expected.fetchall())


def make_sql_test_cases(query_module, sql_module) -> list:
    """Pair each function in `query_module` with its uppercase constant in `sql_module`, if any."""
    return [
        pytest.param(query, getattr(sql_module, name.upper()), id=name)
        for name, query in vars(query_module).items()
        if getattr(query, "__module__", None) == query_module.__name__
        and hasattr(sql_module, name.upper())
    ]
