import re
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from ordermill.devdata import generator, queries
from ordermill.devdata.generator import SyntheticDataGenerator
from ordermill.model import ENTITIES
from ordermill.sources.parquet import read_shop
from tests.support import collect_sorted_rows, settings

UUID = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")


def assert_uniform_distribution(values, expected_values, tolerance=0.03):
    counts = Counter(values)
    frequencies = {value: count / counts.total() for value, count in counts.items()}
    assert frequencies == pytest.approx(
        dict.fromkeys(expected_values, 1 / len(expected_values)), abs=tolerance
    )


def assert_distinct_uuids(keys):
    assert len(set(keys)) == len(keys)
    assert all(map(UUID.fullmatch, keys))


def test_generate_customers(spark, large_data):
    rows = queries.generate_customers(spark, large_data).collect()
    customer_count = read_shop(spark, large_data).customers.count()
    assert [(r.name, r.email) for r in rows] == [
        (f"Cliente {i}", f"cliente{i}@example.com") for i in range(customer_count)
    ]
    assert_distinct_uuids([r.customer_id for r in rows])
    assert_uniform_distribution(
        [(date(2025, 12, 31) - r.signup_date).days for r in rows], range(366), 0.003
    )
    locations = [
        ("Brasil", state, city)
        for state in generator.STATES
        for city in generator.CITIES
    ]
    assert_uniform_distribution(
        [(r.country, r.state, r.city) for r in rows], locations, 0.01
    )


def test_generate_products(spark, large_data):
    rows = queries.generate_products(spark, large_data).collect()
    assert len(rows) == read_shop(spark, large_data).products.count()
    assert (rows[7].sku, rows[7].name) == ("SKU-00007", "Produto 7")
    assert (
        SyntheticDataGenerator(spark).products(123_457).tail(1)[0].sku == "SKU-123456"
    )
    assert_distinct_uuids([r.products_id for r in rows])
    assert_uniform_distribution([r.category for r in rows], generator.CATEGORIES)
    assert all(20 <= r.price <= 1500 for r in rows)
    assert_uniform_distribution([min((r.price - 20) // 370, 3) for r in rows], range(4))


def test_generate_orders_with_items(spark, medium_data):
    shop = read_shop(spark, medium_data)
    items = queries.generate_orders_with_items(spark, medium_data).collect()
    items_per_order = Counter(item[1:6] for item in items)
    order_ids, customer_ids, timestamps, statuses, payment_methods = zip(
        *items_per_order
    )
    assert len(order_ids) == shop.orders.count()
    assert_distinct_uuids([*order_ids, *(item.order_item_id for item in items)])
    assert set(customer_ids) <= {row.customer_id for row in shop.customers.collect()}
    assert set(timestamps) == {
        datetime(2025, 12, 31, 12) - timedelta(days) for days in range(91)
    }
    assert_uniform_distribution(statuses, generator.STATUSES)
    assert_uniform_distribution(payment_methods, generator.PAYMENT_METHODS)
    assert_uniform_distribution(items_per_order.values(), [1, 2, 3])
    assert_uniform_distribution([item.quantity for item in items], [1, 2, 3, 4, 5])

    prices = {row.products_id: row.price for row in shop.products.collect()}
    for item in items:
        assert item.unit_price == prices[item.products_id]
        assert item.discount in (
            0,
            (item.unit_price / 20).quantize(Decimal("0.01"), ROUND_HALF_UP),
        )
    assert sum(item.discount > 0 for item in items) / len(items) == pytest.approx(
        0.25, abs=0.02
    )


def test_output_depends_on_seed_but_not_partitioning(spark):
    def generate_tables(seed):
        shop = SyntheticDataGenerator(spark, seed).shop(40, 30, 200)
        return [collect_sorted_rows(shop[entity]) for entity in ENTITIES]

    partitioning_overrides = {
        "spark.sql.leafNodeDefaultParallelism": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    baseline = generate_tables(seed=1)
    with settings(spark, partitioning_overrides):
        assert generate_tables(seed=1) == baseline
    assert all(
        not set(rows) & set(other_rows)
        for rows, other_rows in zip(baseline, generate_tables(seed=2))
    )


@pytest.mark.parametrize(("customers", "products"), [(0, 5), (5, 0)])
def test_generates_no_orders_without_customers_or_products(spark, customers, products):
    shop = SyntheticDataGenerator(spark).shop(customers, products, 10)
    assert shop.orders.count() == shop.order_items.count() == 0
