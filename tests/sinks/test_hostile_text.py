"""Round-trip tests for characters that CSV writers, readers and databases treat specially."""

import csv
from datetime import date
from itertools import product
from pathlib import Path

import pytest

from ordermill.ingest.records import parse_valid_records
from ordermill.model import CUSTOMERS
from ordermill.plans.publish import DERBY_IMPORT, publish_shop
from ordermill.sinks.database import get_configured_database
from ordermill.sinks.exports import Export
from ordermill.sources.drop_folder import read_drop_folder
from tests.support import assert_same_rows, make_shop

SPECIAL_CHARS = "\"',\n\r\\ \t#\0\N{ZERO WIDTH NO-BREAK SPACE}\N{LINE SEPARATOR}😀a"
TEXTS = [
    "".join(text)
    for length in (1, 2, 3)
    for text in product(SPECIAL_CHARS, repeat=length)
]
ROWS = [(f"{t}{i}", t, "e", date(2025, 1, 1), "c", "s", t) for i, t in enumerate(TEXTS)]


@pytest.fixture
def shop(spark):
    return make_shop(spark, {CUSTOMERS: ROWS})


@pytest.fixture
def export(spark, shop, tmp_path):
    shop_export = Export(spark, str(tmp_path))
    shop_export.write(shop)
    return shop_export


def test_csv_export_round_trips(export):
    assert_same_rows(export.read("csv").customers.collect(), ROWS)


def test_csv_export_loads_as_daily_feed(spark, export):
    feed = read_drop_folder(spark, export.path(CUSTOMERS, "csv"), date(2026, 1, 1))
    assert_same_rows(
        parse_valid_records(feed, CUSTOMERS).select(*CUSTOMERS.columns).collect(), ROWS
    )


def test_csv_export_round_trips_through_stdlib_reader(export):
    records = []
    for path in Path(export.path(CUSTOMERS, "csv")).glob("part-*"):
        with path.open(newline="", encoding="utf-8") as file:
            records += list(csv.reader(file, strict=True))[1:]
    assert_same_rows(records, [map(str, row) for row in ROWS])


def test_database_append_and_bulk_load_preserve_special_characters(
    spark, shop, tmp_path
):
    database = get_configured_database(spark)
    database.append(CUSTOMERS, shop.customers)
    assert_same_rows(database.read(CUSTOMERS).collect(), ROWS)
    publish_shop(shop, str(tmp_path), database, DERBY_IMPORT)
    assert_same_rows(database.read(CUSTOMERS).collect(), ROWS)
