"""Test that an incremental refresh rewrites only changed month partitions. All data is synthetic."""

import re
from collections import Counter
from datetime import date

from ordermill.functions.calendar import Period
from ordermill.ingest.load import load_feeds
from ordermill.marts import definitions
from ordermill.marts.build import DAILY_REVENUE, SALES_SUMMARY, build_mart
from ordermill.marts.sales_months import current_daily_revenue, read_sales_for_period
from ordermill.model import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from ordermill.sinks.warehouse import create_scratch_warehouse
from ordermill.sources.parquet import read_feeds
from tests.support import (
    make_feed,
    get_query_plan,
    collect_sorted_rows,
    filter_feeds_through_day,
)


def make_warehouse_with_mart(spark, data_dir):
    warehouse = create_scratch_warehouse(spark, data_dir)
    warehouse.store_opening()
    build_mart(warehouse, DAILY_REVENUE)
    return warehouse


def refresh_and_compare(warehouse) -> None:
    sales_df = build_mart(warehouse, SALES_SUMMARY, refresh=True)
    assert collect_sorted_rows(sales_df) == collect_sorted_rows(
        definitions.sales_summary(warehouse.shop())
    )
    revenue_df = build_mart(warehouse, DAILY_REVENUE, refresh=True)
    assert collect_sorted_rows(revenue_df) == collect_sorted_rows(
        definitions.daily_revenue(sales_df)
    )


def test_refresh_rewrites_only_affected_month_partitions(spark, tiny_data):
    warehouse = make_warehouse_with_mart(spark, tiny_data)
    mart = warehouse.table(SALES_SUMMARY.name)
    irrelevant_updates = {
        ORDERS: "o1,c1,2025-09-10 10:00:00,refunded,card",
        PRODUCTS: "p2,S-2,Lamp,Home,99",
    }
    daily_cases = [
        (irrelevant_updates, set()),
        ({CUSTOMERS: "c1,Anna,,2025-08-15,,,"}, {"09", "10"}),
        ({ORDER_ITEMS: "i3,o4,p3,2,5,1"}, {"10", "12"}),
        ({ORDERS: "o4,c2,2025-11-30 00:00:00,paid,card"}, {"11", "12"}),
    ]
    for day, (records, expected_months) in enumerate(daily_cases, start=1):
        folders_before = set(mart.snapshot().folders)
        load_feeds(
            warehouse,
            {
                entity: make_feed(spark, {day: [line]})
                for entity, line in records.items()
            },
        )
        refresh_and_compare(warehouse)
        assert {
            name[-5:-3] for name in folders_before ^ set(mart.snapshot().folders)
        } == expected_months

    unused_paths = warehouse.unused_folders()
    active_paths = [
        f"{warehouse.folder.uri}/{name}" for name in mart.snapshot().folders
    ]
    unused_counts_by_table = Counter(
        re.search(r"(\w+)/v\d+-", path)[1] for path in unused_paths
    )
    assert unused_counts_by_table == {SALES_SUMMARY.name: 3, DAILY_REVENUE.name: 3}
    assert not any(path.startswith(tuple(unused_paths)) for path in active_paths)


def test_refresh_handles_late_arriving_parents_undated_orders_and_compaction(
    spark, awkward_data
):
    warehouse = make_warehouse_with_mart(spark, awkward_data)
    feeds = read_feeds(spark, awkward_data)
    load_feeds(warehouse, {CUSTOMERS: feeds[CUSTOMERS], PRODUCTS: feeds[PRODUCTS]})
    refresh_and_compare(warehouse)
    load_feeds(warehouse, {ORDER_ITEMS: make_feed(spark, {20: ["i30,o10,p2,1,1,0"]})})
    refresh_and_compare(warehouse)
    load_feeds(warehouse, filter_feeds_through_day(feeds, 19))
    warehouse.base_table(ORDER_ITEMS).compact()
    refresh_and_compare(warehouse)


def test_daily_revenue_reads_only_rewritten_partitions(spark, tiny_data):
    warehouse = make_warehouse_with_mart(spark, tiny_data)
    load_feeds(
        warehouse, {CUSTOMERS: make_feed(spark, {1: ["c1,Anna,,2025-08-15,,,"]})}
    )
    build_mart(warehouse, SALES_SUMMARY, refresh=True)
    sales_table, revenue_table = (
        warehouse.table(mart.name) for mart in (SALES_SUMMARY, DAILY_REVENUE)
    )
    input_files = " ".join(
        current_daily_revenue(sales_table, revenue_table).inputFiles()
    )
    months_read = set(re.findall(r"order_month=([^/]+)", input_files))
    assert (
        months_read
        == {"2025-09-01", "2025-10-01"}
        < set(sales_table.partitions().values())
    )


def test_read_sales_for_period_prunes_partitions(spark, tiny_data, capsys):
    mart = make_warehouse_with_mart(spark, tiny_data).table(SALES_SUMMARY.name)
    october_df = read_sales_for_period(
        mart, Period(date(2025, 10, 3), date(2025, 10, 31))
    )
    plan = get_query_plan(october_df, capsys)
    assert re.search(r"PartitionFilters: \[.*order_month#\d+ >= 2025-10-01", plan)
    assert collect_sorted_rows(october_df.select("order_id")) == [("o2",)]
