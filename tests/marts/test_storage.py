from dataclasses import replace

import pytest

from ordermill.ingest.load import load_feeds
from ordermill.ingest.sql import LOAD_ORDER_ITEMS
from ordermill.marts import build, definitions, sql
from ordermill.marts.build import build_in_sequence, build_mart, compute_mart_totals
from ordermill.marts.running_revenue import (
    RESTATEMENTS,
    RUNNING_REVENUE,
    load_and_restate,
)
from ordermill.sinks.warehouse import create_scratch_warehouse
from ordermill.sources.parquet import read_feeds
from tests.support import (
    Stopped,
    assert_matches_sql,
    collect_sorted_rows,
    stopping_after,
    filter_feeds_through_day,
)


@pytest.fixture
def warehouse(spark, awkward_data):
    return create_scratch_warehouse(spark, awkward_data)


@pytest.fixture
def feeds(spark, awkward_data):
    return read_feeds(spark, awkward_data)


def test_mart_is_unchanged_until_refreshed(warehouse, feeds, awkward_data):
    build_mart(warehouse, build.DAILY_REVENUE)
    load_feeds(warehouse, feeds)
    assert_matches_sql(
        build_mart(warehouse, build.DAILY_REVENUE), sql.DAILY_REVENUE, awkward_data
    )

    refreshed_df = build_mart(warehouse, build.DAILY_REVENUE, refresh=True)
    expected_sql = f"WITH {sql.LOADED_MARTS} FROM loaded_daily_revenue"
    assert_matches_sql(refreshed_df, expected_sql, awkward_data)
    snapshots_before_rerun = warehouse.snapshots()
    build_mart(warehouse, build.DAILY_REVENUE, refresh=True)
    assert warehouse.snapshots() == snapshots_before_rerun


def test_build_stops_on_failure_and_restart_skips_completed_marts(
    warehouse, awkward_data
):
    def define_failing_mart(shop):
        return definitions.customer_activity(shop).where(
            "assert_true(total_orders > 0) IS NULL"
        )

    sales_mart, customers_mart, products_mart = build.ANALYTICS_MARTS
    failing_mart = replace(customers_mart, define=define_failing_mart)
    with pytest.raises(Exception, match="is not true"):
        build_in_sequence(warehouse, [sales_mart, failing_mart, products_mart])
    (committed_snapshot,) = warehouse.snapshots().values()

    build_in_sequence(warehouse, build.ANALYTICS_MARTS)
    assert warehouse.table(sales_mart.name).snapshot() == committed_snapshot
    totals_df = compute_mart_totals(warehouse, build.ANALYTICS_MARTS)
    assert_matches_sql(totals_df, sql.BUILD_ANALYTICS_MARTS, awkward_data)


def assert_revenue_consistent(warehouse):
    recomputed_df = definitions.daily_revenue(
        definitions.sales_summary(warehouse.shop())
    )
    stored_df = warehouse.table(RUNNING_REVENUE).read()
    assert collect_sorted_rows(stored_df.where("revenue <> 0")) == collect_sorted_rows(
        recomputed_df.where("revenue <> 0")
    )


def test_incremental_revenue_recovers_from_crash_and_is_idempotent(
    warehouse, feeds, awkward_data
):
    load_and_restate(warehouse, filter_feeds_through_day(feeds, 1))
    with pytest.raises(Stopped), stopping_after(warehouse, commits=0):
        load_and_restate(warehouse, filter_feeds_through_day(feeds, 2))
    load_and_restate(warehouse, feeds)
    snapshots_before_rerun = warehouse.snapshots()
    load_and_restate(warehouse, feeds)
    assert warehouse.snapshots() == snapshots_before_rerun
    restatements_df = warehouse.table(RESTATEMENTS).read()
    assert_matches_sql(restatements_df, sql.INCREMENTAL_DAILY_REVENUE, awkward_data)
    assert_revenue_consistent(warehouse)


def test_incremental_revenue_includes_external_loads_and_late_arriving_files(
    warehouse, feeds
):
    def filter_feeds_by_day(*days):
        return {
            entity: feed.where(f"day(drop_date) IN {(0, *days)}")
            for entity, feed in feeds.items()
        }

    load_and_restate(warehouse, filter_feeds_by_day(2))
    load_feeds(warehouse, filter_feeds_by_day(3, 5))
    load_and_restate(warehouse, filter_feeds_by_day(6))
    load_and_restate(warehouse, feeds)
    assert_revenue_consistent(warehouse)


def test_incremental_revenue_handles_repeated_updates_to_same_keys(spark, random_data):
    warehouse = create_scratch_warehouse(spark, random_data)
    feeds = read_feeds(spark, random_data)
    for day in (3, 6, 9):
        load_and_restate(warehouse, filter_feeds_through_day(feeds, day))
    assert_matches_sql(warehouse.shop().order_items, LOAD_ORDER_ITEMS, random_data)
    restatements_df = warehouse.table(RESTATEMENTS).read()
    assert_matches_sql(restatements_df, sql.INCREMENTAL_DAILY_REVENUE, random_data)
