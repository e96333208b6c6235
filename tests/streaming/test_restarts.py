"""Streaming results must not depend on micro-batch boundaries, arrival order or restarts."""

import random
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ordermill.ingest.load import load_feeds
from ordermill.model import ORDER_ITEMS, ORDERS
from ordermill.sinks.warehouse import Warehouse, create_scratch_warehouse
from ordermill.sources.parquet import FEED_SCHEMA, feed_path, table_path
from ordermill.streaming import feeds, orders, sales, sql
from ordermill.streaming.runner import StreamRunner, read_stream
from tests.support import (
    Stopped,
    arrow_table,
    assert_matches_sql,
    feed_rows,
    make_feed,
    make_shop,
    collect_sorted_rows,
)

NUM_BATCHES = 3


def run_with_restarts(spark, data_dir, tmp_path, paths, job, *job_args):
    """Run a job on randomized input batches, restarting between batches and crashing once.

    The crash occurs after the table commit but before the checkpoint commit, forcing a replay.
    """
    warehouse = create_scratch_warehouse(spark, data_dir)
    original_commit = warehouse.commit

    def commit_and_crash(*staged):
        original_commit(*staged)
        raise Stopped

    def run_job():
        runner = StreamRunner(warehouse)
        input_streams = [
            read_stream(
                spark, str(tmp_path / Path(path).stem), spark.read.parquet(path).schema
            )
            for path in paths
        ]
        table = job(runner, *input_streams, *job_args)
        runner.wait()
        return table

    for batch_id in range(NUM_BATCHES):
        for path in paths:
            rows = pq.read_table(path)
            indices = random.Random(path[-20:]).sample(range(len(rows)), len(rows))
            (input_dir := tmp_path / Path(path).stem).mkdir(exist_ok=True)
            pq.write_table(
                rows.take(indices[batch_id::NUM_BATCHES]),
                input_dir / f"{batch_id}.parquet",
            )
        if batch_id == 1:
            with mock.patch.object(warehouse, "commit", commit_and_crash):
                with pytest.raises(StreamingQueryException):
                    run_job()
        else:
            table = run_job()
    return table


def test_order_upsert(spark, medium_data, tmp_path):
    paths = [feed_path(medium_data, ORDERS)]
    table = run_with_restarts(
        spark, medium_data, tmp_path, paths, feeds.follow_table, ORDERS
    )
    assert_matches_sql(
        table.read().select(*ORDERS.columns), sql.STREAM_ORDER_UPSERT, medium_data
    )
    malformed_sql = f"""
        WITH {sql.FEEDS}
        SELECT 'orders' AS entity, drop_date, line_no, csv_text, fault AS reason
        FROM orders_records JOIN raw_orders USING (drop_date, line_no) WHERE fault IS NOT NULL"""
    assert_matches_sql(
        table.catalog.table("orders_quarantine").read(), malformed_sql, medium_data
    )


def test_streamed_record_does_not_overwrite_newer_batch_load(
    spark, tiny_data, tmp_path
):
    def make_files(day: int, status: str, *order_ids: str):
        return {
            day: [
                f"{order_id},c1,2025-09-10 10:00:00,{status},card"
                for order_id in order_ids
            ]
        }

    warehouse = create_scratch_warehouse(spark, tiny_data)
    load_feeds(
        warehouse, {ORDERS: make_feed(spark, make_files(5, "loaded", "o8", "o9"))}
    )
    stream_rows = feed_rows(make_files(1, "older", "o8") | make_files(6, "newer", "o9"))
    pq.write_table(arrow_table(FEED_SCHEMA, stream_rows), tmp_path / "part.parquet")
    runner = StreamRunner(warehouse)
    table = feeds.follow_table(
        runner, read_stream(spark, str(tmp_path), FEED_SCHEMA), ORDERS
    )
    runner.wait()
    actual_df = (
        table.read().where("order_id > 'o7'").selectExpr("status", "day(known_since)")
    )
    assert collect_sorted_rows(actual_df) == [("loaded", 1), ("newer", 5)]


def test_deduplicates_resent_records(spark, medium_data, tmp_path):
    paths = [feed_path(medium_data, ORDER_ITEMS)]
    table = run_with_restarts(
        spark, medium_data, tmp_path, paths, feeds.archive_distinct, ORDER_ITEMS
    )
    assert_matches_sql(table.read(), sql.STREAM_DROP_RESENDS, medium_data)


def test_product_units(spark, medium_data, tmp_path):
    paths = [feed_path(medium_data, ORDER_ITEMS)]
    table = run_with_restarts(
        spark, medium_data, tmp_path, paths, feeds.follow_product_units
    )
    assert_matches_sql(
        table.read().where("line_count > 0"), sql.STREAM_PRODUCT_UNITS, medium_data
    )


def test_product_units_retracts_previous_counts_despite_base_table_changes(
    spark, tmp_path
):
    (input_dir := tmp_path / "inbox").mkdir()

    def run_batch(day: int, record: str, stored_quantity: int):
        pq.write_table(
            arrow_table(FEED_SCHEMA, feed_rows({day: [record]})), input_dir / str(day)
        )
        shop = make_shop(
            spark, {ORDER_ITEMS: [("i1", "o1", "p1", stored_quantity, 1, 0)]}
        )
        runner = StreamRunner(Warehouse(spark, str(tmp_path / "warehouse"), shop))
        table = feeds.follow_product_units(
            runner, read_stream(spark, str(input_dir), FEED_SCHEMA)
        )
        runner.wait()
        return collect_sorted_rows(table.read())

    assert run_batch(1, "i2,o1,p1,1,1,0", stored_quantity=5) == [("p1", 2, 6)]
    assert run_batch(2, "i1,o1,p1,7,1,0", stored_quantity=7) == [("p1", 2, 8)]


def test_joins_items_to_orders(spark, medium_data, tmp_path):
    paths = [feed_path(medium_data, ORDER_ITEMS), feed_path(medium_data, ORDERS)]
    table = run_with_restarts(
        spark, medium_data, tmp_path, paths, feeds.match_items_to_orders
    )
    assert_matches_sql(table.read(), sql.STREAM_ORDER_ITEM_MATCH, medium_data)


def test_order_bursts(spark, medium_data, tmp_path):
    paths = [table_path(medium_data, ORDERS)]
    table = run_with_restarts(
        spark, medium_data, tmp_path, paths, orders.follow_order_runs
    )
    assert_matches_sql(
        orders.filter_bursts(table.read()), sql.STREAM_ORDER_BURSTS, medium_data
    )


@pytest.mark.parametrize(
    ("job", "entity", "expected"),
    [
        pytest.param(
            sales.follow_sales, ORDER_ITEMS, sql.STREAM_SALES_SUMMARY, id="sales"
        ),
        pytest.param(
            sales.follow_daily_revenue, ORDER_ITEMS, sql.STREAM_DAILY_REVENUE, id="days"
        ),
        pytest.param(
            orders.follow_hourly_orders, ORDERS, sql.STREAM_HOURLY_ORDERS, id="hours"
        ),
    ],
)
def test_typed_streams_match_sql(spark, medium_data, tmp_path, job, entity, expected):
    table = run_with_restarts(
        spark, medium_data, tmp_path, [table_path(medium_data, entity)], job
    )
    assert_matches_sql(table.read(), expected, medium_data)


def test_starting_stream_preserves_session_config(spark, awkward_data):
    original_conf = spark.conf.getAll
    runner = StreamRunner(create_scratch_warehouse(spark, awkward_data))
    orders_stream = read_stream(spark, table_path(awkward_data, ORDERS), ORDERS.schema)
    orders.follow_hourly_orders(runner, orders_stream)
    runner.wait()
    assert spark.conf.getAll == original_conf
    assert (
        "rocksdbGetCount"
        in runner.queries[0].lastProgress.stateOperators[0].customMetrics
    )
