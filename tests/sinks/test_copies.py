import csv
from pathlib import Path

import pytest

from ordermill.model import CUSTOMERS, ENTITIES, PRODUCTS, DuplicateKeyError
from ordermill.plans.publish import DERBY_IMPORT, BulkLoad, append_shop, publish_shop
from ordermill.sinks.database import Database, get_configured_database
from ordermill.sinks.exports import Export
from tests.awkward_shop import EDGE_CASE_TABLES
from tests.support import (
    assert_same_rows,
    make_shop,
    make_table,
    collect_sorted_rows,
    settings,
)

NEW_PRODUCT = ("it's new", "S-9", "Lamp", "Home", "1.00")


@pytest.fixture
def shop(spark):
    return make_shop(spark, EDGE_CASE_TABLES)


def test_export_round_trips_and_overwrites_on_rerun(spark, shop, tmp_path):
    export = Export(spark, str(tmp_path))
    export.write(make_shop(spark, {PRODUCTS: [NEW_PRODUCT]}))
    Export(spark, str(tmp_path)).write(shop)
    for entity in ENTITIES:
        original = collect_sorted_rows(shop[entity])
        assert collect_sorted_rows(export.read("parquet")[entity]) == original
        empty_as_null = [
            [None if value == "" else value for value in row] for row in original
        ]
        assert_same_rows(export.read("csv")[entity].collect(), empty_as_null)


def test_direct_read_of_export_path_returns_last_successful_export(
    spark, shop, tmp_path
):
    for df in (spark.range(3), spark.range(7, 8)):
        Export(spark, str(tmp_path)).write(shop, {"numbers": df})
    with pytest.raises(Exception, match="is not true"):
        failing_df = spark.range(2).where("assert_true(id = 0) IS NULL")
        Export(spark, str(tmp_path)).write(
            make_shop(spark, {}), {"numbers": failing_df}
        )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/parquet/numbers")) == [
        (7,)
    ]
    assert collect_sorted_rows(
        spark.read.csv(f"{tmp_path}/csv/numbers", header=True)
    ) == [("7",)]
    assert spark.read.parquet(f"{tmp_path}/parquet/products").count() == len(
        EDGE_CASE_TABLES[PRODUCTS]
    )


def test_export_rejects_folder_with_unrelated_contents(spark, shop, tmp_path):
    (tmp_path / "csv").mkdir()
    with pytest.raises(FileExistsError):
        Export(spark, str(tmp_path)).write(shop)
    assert [path.name for path in tmp_path.rglob("*")] == ["csv"]


def test_text_exceeding_column_length_is_rejected_before_upload(spark, shop):
    with settings(spark, {"spark.ordermill.jdbc.textType": "VARCHAR(100)"}):
        database = get_configured_database(spark)
    database.append(PRODUCTS, shop.products)
    with pytest.raises(ValueError, match="customers.name has text of 40000 bytes"):
        database.append(CUSTOMERS, shop.customers)


def test_csv_export_round_trips_through_stdlib_reader(spark, shop, tmp_path):
    export = Export(spark, str(tmp_path))
    export.write(shop)
    records = []
    for path in Path(export.path(CUSTOMERS, "csv")).glob("part-*"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *data_rows = csv.reader(file, strict=True)
        assert header == CUSTOMERS.columns
        records += data_rows
    assert_same_rows(
        records, [[value or "" for value in row] for row in EDGE_CASE_TABLES[CUSTOMERS]]
    )


def test_append_round_trips_and_rejects_batch_with_existing_key(spark, shop):
    database = get_configured_database(spark)
    append_shop(shop, database)
    with pytest.raises(DuplicateKeyError):
        database.append(
            PRODUCTS,
            make_table(spark, PRODUCTS, [NEW_PRODUCT, EDGE_CASE_TABLES[PRODUCTS][0]]),
        )
    for entity in ENTITIES:
        assert collect_sorted_rows(database.read(entity)) == collect_sorted_rows(
            shop[entity]
        )

    database.append(PRODUCTS, make_table(spark, PRODUCTS, [NEW_PRODUCT]))
    assert database.read(PRODUCTS).count() == len(EDGE_CASE_TABLES[PRODUCTS]) + 1


def test_upload_is_rerun_when_task_retry_duplicates_rows(spark, shop, monkeypatch):
    database = get_configured_database(spark)
    duplicate_counts = iter([3])
    monkeypatch.setattr(
        database,
        "count",
        lambda table: Database.count(database, table) + next(duplicate_counts, 0),
    )
    database.append(PRODUCTS, shop.products)
    assert collect_sorted_rows(database.read(PRODUCTS)) == collect_sorted_rows(
        shop.products
    )


def test_publish_replaces_all_tables_atomically(spark, shop, tmp_path):
    database = get_configured_database(spark)
    staging_dir = str(tmp_path)
    database.append(PRODUCTS, make_table(spark, PRODUCTS, [NEW_PRODUCT]))

    empty_load = BulkLoad("DELETE FROM {table}")
    with pytest.raises(RuntimeError, match="but 0 loaded"):
        publish_shop(shop, staging_dir, database, empty_load)
    assert database.count(PRODUCTS.name) == 1

    report = publish_shop(shop, staging_dir, database, DERBY_IMPORT)
    assert {r.table_name: r.loaded_rows for r in report.collect()} == {
        entity.name: len(rows) for entity, rows in EDGE_CASE_TABLES.items()
    }
    for entity in ENTITIES:
        assert collect_sorted_rows(database.read(entity)) == collect_sorted_rows(
            shop[entity]
        )
