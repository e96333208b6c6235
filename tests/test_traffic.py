"""Test shuffle volume with automatic broadcast joins disabled. All records are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, length, lit, spark_partition_id, xxhash64

from ordermill.ingest.deliveries import load_and_report
from ordermill.ingest.load import load_feeds
from ordermill.marts.build import SALES_SUMMARY, build_mart
from ordermill.marts.star import update_star_schema
from ordermill.mining import baskets, customers
from ordermill.model import CUSTOMERS, ORDERS, ORDER_ITEMS, PRODUCTS, Shop
from ordermill.models import recommendations
from ordermill.operators import codes, key_filter
from ordermill.operators.keyed import build_scd2_history
from ordermill.session import materialize_as_parquet
from ordermill.sinks.warehouse import Warehouse
from ordermill.streaming.sales import build_batch_sales
from tests.support import make_feed, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")

NUM_ITEMS = 20_000
ID_LENGTH = 128

# Size in bytes of one ID column across all order items.
ID_COLUMN_BYTES = NUM_ITEMS * ID_LENGTH


def long_id_expr(id_expr: str, alias: str) -> str:
    return f"sha2('{alias}' || string({id_expr}), 512) AS {alias}"


@pytest.fixture(scope="module")
def shop(spark):
    """Build a shop with two items per order and IDs long enough to dominate shuffle size."""
    table_specs = {
        CUSTOMERS: (500, [long_id_expr("id", "customer_id")]),
        PRODUCTS: (500, [long_id_expr("id", "products_id")]),
        ORDERS: (
            NUM_ITEMS // 2,
            [
                long_id_expr("id", "order_id"),
                long_id_expr("id % 500", "customer_id"),
                "make_timestamp_ntz(2025, int(id % 3) + 1, 1, 0, 0, 0) AS order_date",
            ],
        ),
        ORDER_ITEMS: (
            NUM_ITEMS,
            [
                long_id_expr("id", "order_item_id"),
                long_id_expr("id DIV 2", "order_id"),
                long_id_expr("pmod(hash(id), 500)", "products_id"),
            ],
        ),
    }

    def generate_table(entity):
        num_rows, column_exprs = table_specs[entity]
        df = spark.range(num_rows, numPartitions=2).selectExpr(*column_exprs)
        null_columns = {
            f.name: lit(None).cast(f.dataType)
            for f in entity.schema[len(column_exprs) :]
        }
        return materialize_as_parquet(df.withColumns(null_columns))

    return Shop(generate_table)


@pytest.fixture
def warehouse(spark, shop, tmp_path):
    return Warehouse(spark, str(tmp_path), shop)


@pytest.fixture
def small_day(spark, shop):
    """Build daily feeds that update one order's status and one item's quantity."""
    order = shop.orders.first()
    item = shop.order_items.first()
    return {
        ORDERS: make_feed(
            spark, {1: [",".join([*map(str, order[:3]), "refunded", "card"])]}
        ),
        ORDER_ITEMS: make_feed(spark, {1: [",".join([*item[:3], "2", "5", "0"])]}),
    }


def shuffled_bytes(spark, job) -> int:
    def list_shuffle_files() -> set[Path]:
        return set(Path(spark.conf.get("spark.local.dir")).glob("*/*/shuffle_*.data"))

    def get_file_size(path: Path) -> int:
        try:
            return path.stat().st_size
        except FileNotFoundError:
            return 0

    existing_files = list_shuffle_files()
    job()
    return sum(map(get_file_size, list_shuffle_files() - existing_files))


@pytest.mark.parametrize(
    ("blocks", "key_type"), [(1, "long"), (2**18, "long"), (2**18, "int")]
)
def test_key_filter_preserves_rows_without_false_negatives(
    spark, monkeypatch, blocks, key_type
):
    monkeypatch.setattr(key_filter, "_BLOCKS", blocks)
    df = spark.range(2000).selectExpr("id", "nullif(id % 1000, 0) AS key")
    keys_df = df.where("id < 100").select(col("key").cast(key_type))
    splits = key_filter.split_by_keys(df, keys_df, ["key"])
    candidate_ids, unmatched_ids = (
        [row.id for row in split_df.collect()] for split_df in splits
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(2000))
    assert {*range(100), *range(1000, 1100)} <= set(candidate_ids)


def test_small_load_and_read_avoid_shuffling_stored_rows(spark, warehouse, small_day):
    warehouse.store_opening()
    item_feeds = {ORDER_ITEMS: small_day[ORDER_ITEMS]}
    assert (
        shuffled_bytes(spark, lambda: load_feeds(warehouse, item_feeds))
        < ID_COLUMN_BYTES
    )
    assert (
        shuffled_bytes(spark, warehouse.shop().order_items.collect)
        < ID_COLUMN_BYTES / 10
    )


def test_sales_mart_does_not_shuffle_item_ids_or_output_rows(spark, warehouse):
    assert (
        shuffled_bytes(spark, lambda: build_mart(warehouse, SALES_SUMMARY))
        < 5 * ID_COLUMN_BYTES
    )


def test_stale_month_detection_does_not_shuffle_mart(spark, warehouse, small_day):
    warehouse.store_opening()
    build_mart(warehouse, SALES_SUMMARY)
    load_feeds(warehouse, {ORDERS: small_day[ORDERS]})
    shuffle_size = shuffled_bytes(
        spark, lambda: build_mart(warehouse, SALES_SUMMARY, refresh=True)
    )
    assert shuffle_size < ID_COLUMN_BYTES / 10


def test_star_schema_update_shuffles_only_affected_items(spark, warehouse, small_day):
    update_star_schema(warehouse)
    load_feeds(warehouse, small_day)
    assert (
        shuffled_bytes(spark, lambda: update_star_schema(warehouse))
        < ID_COLUMN_BYTES / 4
    )


@pytest.mark.parametrize(
    ("digest", "code_type"), [(xxhash64, "bigint"), (length, "string")]
)
def test_id_encoding_round_trips_despite_hash_collisions(
    spark, monkeypatch, digest, code_type
):
    monkeypatch.setattr(codes, "_hash", digest)
    df = spark.range(50).selectExpr("id", "string(id % 20) AS name")
    codebook = codes.CodeBook(df, "name")
    encoded_df = df.withColumn("name", codebook.code)
    assert dict(encoded_df.dtypes)["name"] == code_type
    assert collect_sorted_rows(
        codebook.decode(encoded_df, "name")
    ) == collect_sorted_rows(df)


def test_scoring_parallelism_scales_with_vote_count(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "_VOTES_PER_TASK", 1000)
    purchases_df = spark.range(500).selectExpr("id AS customer_id", "0L AS product")
    rules_df = spark.range(1, 61).selectExpr(
        "0L AS product", "id AS related", "1L AS votes"
    )
    popularity_df = spark.range(61).selectExpr("id AS product", "1L AS votes")
    scores_df = recommendations._score_candidates(
        purchases_df, rules_df, popularity_df, k=10
    )
    partition_sizes = [
        size for _, size in scores_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 500 * 60 and max(partition_sizes) <= 1000


def test_frequent_bundles_shuffle_each_id_about_once(spark, shop):
    shuffle_size = shuffled_bytes(
        spark, lambda: baskets.find_frequent_bundles(shop.order_items, 2).collect()
    )
    assert shuffle_size < 2 * ID_COLUMN_BYTES


def test_pair_affinity_shuffles_each_id_about_once(spark, shop):
    shuffle_size = shuffled_bytes(
        spark, lambda: baskets.compute_pair_affinity(shop.order_items, 2).collect()
    )
    assert shuffle_size < 2 * ID_COLUMN_BYTES


def test_initial_load_writes_unchanged_rows_without_shuffle(
    spark, warehouse, small_day
):
    assert (
        shuffled_bytes(spark, lambda: load_feeds(warehouse, small_day))
        < ID_COLUMN_BYTES
    )
    totals_df = warehouse.shop().order_items.selectExpr("count(*)", "sum(quantity)")
    assert collect_sorted_rows(totals_df) == [(NUM_ITEMS, 2)]


def test_customer_similarity_avoids_repeatedly_shuffling_ids(spark):
    """Use pairs of customers who share ten products that no other customer bought."""
    id_exprs = long_id_expr("id DIV 10", "customer_id"), long_id_expr(
        "id DIV 20 * 10 + id % 10", "products_id"
    )
    lines_df = spark.range(NUM_ITEMS, numPartitions=2).selectExpr(*id_exprs)
    pairs = []
    shuffle_size = shuffled_bytes(
        spark,
        lambda: pairs.extend(customers.find_similar_customers(lines_df, 0.9).collect()),
    )
    assert len(pairs) == NUM_ITEMS // 20 and all(a < b for a, b, *_ in pairs)
    assert shuffle_size < 4 * ID_COLUMN_BYTES


def test_scd2_history_does_not_shuffle_unchanged_rows(spark, shop):
    changes_df = materialize_as_parquet(
        shop.order_items.limit(5).withColumn("day", lit(1))
    )
    history_df = build_scd2_history(
        shop.order_items, changes_df, "order_item_id", "day"
    )
    assert shuffled_bytes(spark, history_df.collect) < ID_COLUMN_BYTES / 10
    assert collect_sorted_rows(
        history_df.selectExpr("count(*)", "count(valid_to)")
    ) == [(NUM_ITEMS + 5, 5)]


def test_load_report_compares_only_accepted_rows(spark, warehouse, small_day):
    report_df = load_and_report(warehouse, small_day).select(
        "outcome", "inserted", "updated"
    )
    assert shuffled_bytes(spark, report_df.collect) < ID_COLUMN_BYTES / 10
    assert collect_sorted_rows(report_df) == [("loaded", 0, 1)] * 2


def test_batch_too_large_to_broadcast_shuffles_only_matching_orders(spark, shop):
    batch_df = shop.order_items.where("order_id LIKE '00%'")
    assert (
        shuffled_bytes(spark, lambda: build_batch_sales(batch_df, shop).collect())
        < ID_COLUMN_BYTES / 10
    )


def test_batch_join_does_not_materialize_orders(shop):
    sales_df = build_batch_sales(shop.order_items, shop)
    assert set(shop.orders.inputFiles()) <= set(sales_df.inputFiles())
