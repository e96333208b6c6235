"""Tests for loads across multiple runs. All records are synthetic, some deliberately corrupted."""

from datetime import date
from decimal import Decimal
from unittest import mock

import pytest

from ordermill.ingest import sql
from ordermill.ingest.deliveries import load_and_report
from ordermill.ingest.load import load_feeds, build_load_report, retry_rejected_files
from ordermill.ingest.quarantine import (
    QUARANTINE,
    load_good_records,
    get_record_outcomes,
    release_records,
)
from ordermill.model import CUSTOMERS, ENTITIES, ORDER_ITEMS, ORDERS, PRODUCTS
from ordermill.sinks.catalog import Table
from ordermill.sinks.warehouse import Warehouse, create_scratch_warehouse
from ordermill.sources.parquet import read_feeds
from tests.support import (
    Stopped,
    assert_matches_sql,
    make_feed,
    collect_sorted_rows,
    stopping_after,
    filter_feeds_through_day,
)


def assert_fully_loaded(warehouse, data_dir):
    for entity in ENTITIES:
        expected_sql = getattr(sql, f"LOAD_{entity.name.upper()}")
        assert_matches_sql(warehouse.shop()[entity], expected_sql, data_dir)
    assert_matches_sql(build_load_report(warehouse), sql.FILE_LOAD_AUDIT, data_dir)


def test_incremental_load_matches_full_load(spark, awkward_data):
    warehouse = create_scratch_warehouse(spark, awkward_data)
    feeds = read_feeds(spark, awkward_data)
    for day in (1, 3, 31):
        load_feeds(warehouse, filter_feeds_through_day(feeds, day))
    assert_fully_loaded(warehouse, awkward_data)

    snapshots_before_rerun = warehouse.snapshots()
    load_feeds(warehouse, feeds)
    assert warehouse.snapshots() == snapshots_before_rerun


def test_resumed_load_validates_foreign_keys_as_of_file_date(spark, awkward_data):
    warehouse = create_scratch_warehouse(spark, awkward_data)
    feeds = read_feeds(spark, awkward_data)
    with pytest.raises(Stopped), stopping_after(warehouse, commits=2):
        load_feeds(warehouse, feeds)
    assert list(warehouse.snapshots()) == ["customers", "products"]
    load_feeds(warehouse, feeds)
    assert_fully_loaded(warehouse, awkward_data)


def test_late_arriving_file_does_not_overwrite_newer_records(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    load_feeds(warehouse, {PRODUCTS: make_feed(spark, {5: ["p1,S,Mug,Home,5"]})})
    load_feeds(
        warehouse,
        {PRODUCTS: make_feed(spark, {4: ["p1,S,Mug,Home,4", "p2,S,Cup,Home,4"]})},
    )
    prices_df = warehouse.shop().products.select("products_id", "price")
    assert collect_sorted_rows(prices_df) == [("p1", Decimal(5)), ("p2", Decimal(4))]


def test_items_are_looked_up_only_for_late_arriving_files(spark, awkward_data):
    warehouse = create_scratch_warehouse(spark, awkward_data)

    def load_and_get_quantity(day: int) -> int:
        load_feeds(
            warehouse, {ORDER_ITEMS: make_feed(spark, {day: [f"i1,o1,p1,{day},1,0"]})}
        )
        return (
            warehouse.shop().order_items.where("order_item_id = 'i1'").first().quantity
        )

    with mock.patch.object(Table, "look_up", side_effect=AssertionError):
        assert [load_and_get_quantity(1), load_and_get_quantity(5)] == [1, 5]
    assert load_and_get_quantity(4) == 5


def test_parent_key_is_valid_from_its_earliest_file_date(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    for day in (5, 4):
        load_feeds(
            warehouse, {CUSTOMERS: make_feed(spark, {day: ["c1,,,2026-01-01,,,"]})}
        )
    load_feeds(
        warehouse,
        {ORDERS: make_feed(spark, {4: ["o1,c1,2026-01-04 10:00:00,paid,pix"]})},
    )
    assert warehouse.shop().orders.count() == 1


def test_rejected_file_is_reported_and_typed_table_is_still_created(
    spark, tmp_path, caplog
):
    warehouse = Warehouse(spark, str(tmp_path))
    load_feeds(
        warehouse,
        {PRODUCTS: make_feed(spark, {1: ["p1,S,Mug,Home,5", "p2,S,Cup,Home,"]})},
    )
    assert "refused the products file of 2026-01-01" in caplog.text
    assert collect_sorted_rows(build_load_report(warehouse)) == [
        ("products", date(2026, 1, 1), 2, 0, 1, 0, False)
    ]
    stored_df = warehouse.base_table(PRODUCTS).read().select(*PRODUCTS.columns)
    assert (stored_df.schema, stored_df.count()) == (PRODUCTS.schema, 0)


def test_quarantine_stores_each_invalid_record_once_with_raw_text(spark, awkward_data):
    warehouse = create_scratch_warehouse(spark, awkward_data)
    feeds = read_feeds(spark, awkward_data)
    for day in (2, 31, 31):
        load_good_records(warehouse, filter_feeds_through_day(feeds, day))
    assert_matches_sql(
        get_record_outcomes(warehouse, feeds), sql.LOAD_WITH_QUARANTINE, awkward_data
    )
    for entity in ENTITIES:
        expected_sql = f"WITH {sql.LENIENT_LOADS} FROM loaded_{entity.name}"
        assert_matches_sql(warehouse.shop()[entity], expected_sql, awkward_data)
    quarantined_rows = collect_sorted_rows(warehouse.table(QUARANTINE).read())
    invalid_scale_row = (
        "products",
        date(2026, 1, 3),
        2,
        "p21,S,Rounded,Home,7.125",
        "bad_type",
    )
    assert quarantined_rows.count(invalid_scale_row) == 1


def test_retry_loads_corrected_file_without_overwriting_newer_records(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    newer_files = {2: ["p1,S,Mug,Home,2"]}
    invalid_files = {1: ["p1,S,Mug,Home,1", "p2,S,Cup,Home,1.005"]}
    corrected_feeds = {
        PRODUCTS: make_feed(
            spark, {1: ["p1,S,Mug,Home,1", "p2,S,Cup,Home,1"], **newer_files}
        )
    }
    load_feeds(warehouse, {PRODUCTS: make_feed(spark, invalid_files | newer_files)})
    assert (
        load_feeds(warehouse, {PRODUCTS: make_feed(spark, invalid_files | newer_files)})
        == {}
    )

    assert list(retry_rejected_files(warehouse, corrected_feeds)[PRODUCTS]) == [
        date(2026, 1, 1)
    ]
    prices_df = warehouse.shop().products.select("products_id", "price")
    assert collect_sorted_rows(prices_df) == [("p1", Decimal(2)), ("p2", Decimal(1))]
    assert build_load_report(warehouse).where("NOT accepted").isEmpty()
    assert retry_rejected_files(warehouse, corrected_feeds) == {}


def test_late_arriving_customer_releases_quarantined_order_and_item(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    files_by_entity = {
        CUSTOMERS: {2: ["c1,,,2026-01-01,,,"]},
        PRODUCTS: {1: ["p1,S,Mug,Home,1"]},
        ORDERS: {
            1: [
                "o1,c1,2026-01-01 10:00:00,paid,pix",
                "o2,c2,2026-01-01 10:00:00,paid,pix",
            ]
        },
        ORDER_ITEMS: {1: ["i1,o1,p1,1,1,0", "i2,o2,p1,1,1,0", "i3,o1,p1,one,1,0"]},
    }
    load_good_records(
        warehouse,
        {entity: make_feed(spark, files) for entity, files in files_by_entity.items()},
    )
    release_records(warehouse)
    assert collect_sorted_rows(
        warehouse.shop().order_items.select("order_item_id")
    ) == [("i1",)]
    assert collect_sorted_rows(
        warehouse.table(QUARANTINE).read().select("entity", "line_no", "reason")
    ) == [
        ("order_items", 3, "orphan"),
        ("order_items", 4, "bad_type"),
        ("orders", 3, "orphan"),
    ]

    snapshots_before_rerun = warehouse.snapshots()
    release_records(warehouse)
    assert warehouse.snapshots() == snapshots_before_rerun


def test_changed_file_is_reloaded_without_overwriting_newer_records(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))

    def load_delivery(*first_day_records: str):
        files = {
            1: [f"{record[:2]},S,Mug,Home,{record[3:]}" for record in first_day_records]
        }
        feed = make_feed(spark, files | {2: ["p1,S,Mug,Home,20"]})
        report = sorted(load_and_report(warehouse, {PRODUCTS: feed}).collect())
        prices = dict(
            warehouse.shop().products.select("products_id", "price").collect()
        )
        return [row[2:] for row in report], prices

    skipped = ("skipped", 0, 0)
    load_delivery("p1 1", "p2 2", "p3 3")
    expected_prices = {"p1": 20, "p2": 2, "p3": 30, "p4": 4}
    assert load_delivery("p3 30", "p1 10", "p4 4") == (
        [("loaded", 1, 1), skipped],
        expected_prices,
    )
    snapshots_before_rerun = warehouse.snapshots()
    assert load_delivery("p3 30", "p1 10", "p4 4") == (
        [skipped, skipped],
        expected_prices,
    )
    assert warehouse.snapshots() == snapshots_before_rerun
    assert load_delivery("p3 31", "p4 four") == (
        [("refused", 0, 0), skipped],
        expected_prices,
    )


def test_unchanged_child_file_loads_after_parent_file_is_corrected(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    orders = make_feed(spark, {1: ["o1,c1,2026-01-01 10:00:00,paid,pix"]})
    for signup_date, expected_count in [("yesterday", 0), ("2026-01-01", 1)]:
        customers = make_feed(spark, {1: [f"c1,,,{signup_date},,,"]})
        load_feeds(warehouse, {CUSTOMERS: customers, ORDERS: orders})
        assert warehouse.shop().orders.count() == expected_count


def test_corrected_file_removes_its_records_from_quarantine(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    for price in ("one", "1"):
        feed = make_feed(spark, {1: [f"p1,S,Mug,Home,{price}"], 2: ["too,short"]})
        load_good_records(warehouse, {PRODUCTS: feed})
    assert collect_sorted_rows(
        warehouse.table(QUARANTINE).read().select("csv_text")
    ) == [("too,short",)]
    assert warehouse.shop().products.count() == 1
