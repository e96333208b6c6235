"""Test the query plan properties that let jobs scale to large, skewed tables."""

import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id, struct, to_json

from ordermill.changes.prices import get_effective_prices
from ordermill.ingest.load import load_feeds
from ordermill.kpis import facts, queries
from ordermill.marts import definitions
from ordermill.model import ORDER_ITEMS, Shop
from ordermill.operators.similarity import find_signature_matches, rank_items_by_rarity
from ordermill.plans import daily_run
from ordermill.session import materialize_as_parquet
from ordermill.sinks.warehouse import create_scratch_warehouse
from ordermill.sources.parquet import read_feeds, read_shop
from ordermill.streaming import feeds, sales
from ordermill.streaming.jobs import run_jobs
from tests.support import get_query_plan, settings, filter_feeds_through_day

NUM_ITEMS = 240_000


def max_shuffle_rows(df, capsys) -> int:
    """Execute `df` and return the largest row count of any shuffle or broadcast stage."""
    df.collect()
    counts = re.findall(
        r"QueryStage .*rowCount=([\d.E+]+)", get_query_plan(df, capsys, "formatted")
    )
    return max(int(float(count)) for count in counts)


def largest_task_share(df) -> float:
    """Return the largest partition's share of rows, counting full rows to avoid column pruning."""
    counts_df = df.groupBy(spark_partition_id()).agg(F.count(to_json(struct("*"))))
    partition_sizes = [size for _, size in counts_df.collect()]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def hot_shop(spark):
    """Build a skewed shop where each foreign key has one hot value in a third of the rows."""

    def generate_table(num_rows: int, *column_exprs: str):
        return spark.range(num_rows, numPartitions=16).selectExpr(*column_exprs)

    def key_expr(id_expr: str, alias: str) -> str:
        return f"md5(string({id_expr})) AS {alias}"

    return Shop.of(
        customers=generate_table(
            NUM_ITEMS // 12, key_expr("id", "customer_id"), "'Ana' AS name"
        ),
        products=generate_table(
            NUM_ITEMS // 24,
            key_expr("id", "products_id"),
            "'Mug' AS name",
            "'' AS category",
        ),
        orders=generate_table(
            NUM_ITEMS // 2,
            key_expr("id", "order_id"),
            key_expr(f"IF(id % 3 = 1, 0, id % {NUM_ITEMS // 12})", "customer_id"),
            "TIMESTAMP_NTZ '2025-01-01' AS order_date",
            "'paid' AS status",
            "'pix' AS payment_method",
        ),
        order_items=generate_table(
            NUM_ITEMS,
            key_expr("id", "order_item_id"),
            key_expr("IF(id % 3 = 0, 0, id DIV 2)", "order_id"),
            key_expr(f"IF(id % 3 = 1, 0, id % {NUM_ITEMS // 24})", "products_id"),
            "pmod(hash(id), 1000) AS quantity",
            "CAST(hash(id, 1) / 100 AS DECIMAL(18, 2)) AS unit_price",
            "CAST(0 AS DECIMAL(18, 2)) AS discount",
        ),
    )


@pytest.fixture(params=[200, 2500])
def like_a_cluster(spark, request):
    """Scale Spark's size thresholds to the test data, with low and high partition counts."""
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": str(request.param),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512k",
        },
    ):
        yield


@pytest.mark.parametrize("job", [definitions.sales_summary, facts.sale_lines])
def test_hot_keys_are_distributed_across_tasks(hot_shop, like_a_cluster, job):
    assert largest_task_share(job(hot_shop)) < 0.1


def test_ranking_tied_totals_is_distributed_across_tasks(spark, many_partitions):
    sales_df = spark.range(20_000).selectExpr(
        "id products_id", "'' product_name", "1 quantity"
    )
    assert largest_task_share(definitions.top_products(sales_df)) < 0.2


def test_date_filter_is_pushed_down_to_orders_scan(spark, small_data, capsys):
    plan = get_query_plan(queries.revenue_overview(spark, small_data), capsys)
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(order_date,2025-09-01", plan
    )


def test_mart_prunes_unused_columns(spark, small_data, capsys):
    plan = get_query_plan(
        definitions.customer_activity(read_shop(spark, small_data)), capsys
    )
    scanned_columns = [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]
    assert sorted(scanned_columns) == [
        ["customer_id", "name"],
        ["order_id", "customer_id"],
        ["order_id", "quantity", "unit_price", "discount"],
    ]


def test_join_on_frequently_resent_order_is_distributed_across_tasks(
    spark, many_partitions
):
    records_df = spark.range(4000).selectExpr(
        "DATE '2026-01-01' AS drop_date",
        "id AS line_no",
        "'o1' AS order_id",
        "IF(id % 2 = 0, string(id), NULL) AS order_item_id",
        *(f"'' AS {name}" for name in ("line_value", "customer_id", "status")),
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        joined_df = feeds.join_items_to_orders(records_df, records_df, reach=2).select(
            "item_line_no"
        )
        assert largest_task_share(joined_df) < 0.1


@pytest.mark.parametrize("days", [3, 300])
def test_one_effective_price_per_product_day_regardless_of_history_length(spark, days):
    def make_dated_prices(num_rows: int, offset_expr: str, date_column: str):
        date_expr = f"date_add(DATE '2026-01-01', int({offset_expr})) AS {date_column}"
        return spark.range(num_rows).selectExpr(
            "'p1' AS products_id", "id AS price", date_expr
        )

    lines_df = make_dated_prices(900, "id % 3", "order_day")
    changes_df = make_dated_prices(days, "id + 1", "drop_date")
    prices_df = get_effective_prices(
        lines_df, changes_df.limit(1).withColumn("price", lit(-1)), changes_df
    )
    assert [row.price for row in prices_df.orderBy("order_day").collect()] == [-1, 0, 1]


def test_popular_products_do_not_cause_all_pairs_similarity_join(spark):
    """Use 2,000 buyers, each with 3 shared products and 4 of 500 others; one buyer has them all."""
    other_items_expr = (
        "transform(sequence(0, 3), n -> 125 * n + pmod(xxhash64(id, n), 125))"
    )
    items_expr = (
        f"array(-1L, -2L, -3L) || IF(id = 0, sequence(0L, 499L), {other_items_expr})"
    )
    members_df = spark.range(2000).selectExpr(
        "id AS set_id", f"explode({items_expr}) AS item"
    )
    all_pairs_count = 2000**2
    assert (
        find_signature_matches(
            rank_items_by_rarity(members_df, 7), Fraction("0.3"), 7
        ).count()
        < all_pairs_count / 20
    )


def test_small_item_batch_shuffles_only_matching_orders(spark, large_data, capsys):
    shop = read_shop(spark, large_data)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        assert (
            max_shuffle_rows(
                sales.build_batch_sales(shop.order_items.limit(20), shop), capsys
            )
            <= 20
        )


def test_small_batch_shuffles_only_matching_previous_versions(
    spark, medium_data, capsys
):
    warehouse = create_scratch_warehouse(spark, medium_data)
    run_jobs(warehouse, medium_data, ["product_units"])
    batch_df = materialize_as_parquet(warehouse.shop().order_items.limit(5))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        previous_df = feeds.get_previous_versions(
            warehouse.table("product_units_items"), batch_df
        )
        assert re.search(
            r"PushedFilters: \[.*In\(bucket", get_query_plan(previous_df, capsys)
        )
        assert previous_df.count() == 5 and max_shuffle_rows(previous_df, capsys) <= 10


def test_small_daily_load_does_not_rewrite_large_base_directory(
    spark, medium_data, monkeypatch
):
    monkeypatch.setitem(daily_run._COMPACTION_THRESHOLDS, "min_bytes", 0)
    warehouse = create_scratch_warehouse(spark, medium_data)
    warehouse.store_opening()
    (base_dir,) = warehouse.base_table(ORDER_ITEMS).snapshot().folders
    load_feeds(warehouse, filter_feeds_through_day(read_feeds(spark, medium_data), 2))
    daily_run.build_due_marts(warehouse, refresh=True)
    assert warehouse.base_table(ORDER_ITEMS).snapshot().folders[:-1] == [base_dir]
