import pytest

from ordermill.changes.history import update_history
from ordermill.changes.sql import CUSTOMER_HISTORY
from ordermill.ingest.load import load_feeds
from ordermill.model import CUSTOMERS
from ordermill.sinks.warehouse import Warehouse, create_scratch_warehouse
from ordermill.sources.parquet import read_feed
from tests.support import assert_matches_sql, make_feed, make_shop, collect_sorted_rows


@pytest.mark.parametrize("first_run", ["day(drop_date) <= 3", "day(drop_date) <> 3"])
def test_history_update_is_order_independent_and_idempotent(
    spark, awkward_data, first_run
):
    warehouse = create_scratch_warehouse(spark, awkward_data)
    feed = read_feed(spark, awkward_data, CUSTOMERS)
    update_history(warehouse, feed.where(first_run), CUSTOMERS)
    assert_matches_sql(
        update_history(warehouse, feed, CUSTOMERS), CUSTOMER_HISTORY, awkward_data
    )

    snapshots_before_rerun = warehouse.snapshots()
    update_history(warehouse, feed, CUSTOMERS)
    assert warehouse.snapshots() == snapshots_before_rerun


def test_late_file_preserves_existing_versions(spark, awkward_data):
    warehouse = create_scratch_warehouse(spark, awkward_data)
    feed = read_feed(spark, awkward_data, CUSTOMERS)
    update_history(warehouse, feed.where("day(drop_date) <> 3"), CUSTOMERS)

    unseeded_warehouse = Warehouse(spark, warehouse.location)
    with pytest.raises(ValueError, match="2026-01-01"):
        update_history(unseeded_warehouse, feed.where("day(drop_date) = 3"), CUSTOMERS)
    history = update_history(unseeded_warehouse, feed, CUSTOMERS)
    assert_matches_sql(history, CUSTOMER_HISTORY, awkward_data)


def names_by_version(warehouse, files):
    """Load `files`, check current history rows against the base table and return names by version.

    The records are synthetic; a record without a date is deliberately malformed.
    """
    feed = make_feed(warehouse.spark, files)
    load_feeds(warehouse, {CUSTOMERS: feed})
    history = update_history(warehouse, feed, CUSTOMERS)
    current = history.where("is_current").select(*CUSTOMERS.columns)
    assert collect_sorted_rows(current) == collect_sorted_rows(
        warehouse.shop().customers
    )
    return collect_sorted_rows(history.select("customer_id", "version_no", "name"))


def test_inserted_rows_become_initial_versions(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    seed_rows = [(key, "Ana", "", "2026-01-01", "", "", "") for key in ("c1", "c2")]
    warehouse.insert(make_shop(spark, {CUSTOMERS: seed_rows}))
    actual = names_by_version(warehouse, {1: ["c1,Anna,,2026-01-01,,,"]})
    assert actual == [("c1", 1, "Ana"), ("c1", 2, "Anna"), ("c2", 1, "Ana")]


def test_history_reflects_repeated_corrections_to_rejected_file(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    base_files = {1: ["c1,Ana,,2026-01-01,,,"]}
    assert names_by_version(warehouse, base_files | {2: ["c1,Anna,,,,,"]}) == [
        ("c1", 1, "Ana")
    ]
    for name in ("Anna", "Anne"):
        actual = names_by_version(
            warehouse, base_files | {2: [f"c1,{name},,2026-01-01,,,"]}
        )
        assert actual == [("c1", 1, "Ana"), ("c1", 2, name)]
