import math

from ordermill.devdata.queries import consistent_customer_sample
from ordermill.devdata.sampling import write_customer_sample
from ordermill.model import CUSTOMERS, ENTITIES
from ordermill.sinks.warehouse import Warehouse
from ordermill.sources.parquet import read_shop
from tests.support import collect_sorted_rows, run_sql

CUSTOMER_COUNTS_SQL = """
SELECT customer_id, count(DISTINCT order_id), count(order_item_id), count(DISTINCT p.products_id)
FROM shop_customers
LEFT JOIN shop_orders USING (customer_id)
LEFT JOIN shop_order_items i USING (order_id)
LEFT JOIN shop_products p ON p.products_id = i.products_id
GROUP BY customer_id
"""


def test_samples_ten_percent_of_customers_with_all_related_rows(spark, data_dir):
    population = set(run_sql(CUSTOMER_COUNTS_SQL, data_dir).fetchall())
    sampled = collect_sorted_rows(consistent_customer_sample(spark, data_dir))
    assert set(sampled) <= population
    assert (
        abs(len(sampled) - len(population) / 10) <= 1.5 * math.sqrt(len(population)) + 1
    )


def test_sample_contains_exactly_the_rows_related_to_sampled_customers(
    spark, awkward_data, tmp_path
):
    shop = read_shop(spark, awkward_data)
    target = Warehouse(spark, str(tmp_path))
    write_customer_sample(shop, target, share=0.6)
    customers, products, orders, items = (
        collect_sorted_rows(target.shop()[entity]) for entity in ENTITIES
    )
    assert set() < set(customers) < set(collect_sorted_rows(shop.customers))
    assert orders == [
        row
        for row in collect_sorted_rows(shop.orders)
        if row[1] in {c[0] for c in customers}
    ]
    assert items == [
        row
        for row in collect_sorted_rows(shop.order_items)
        if row[1] in {o[0] for o in orders}
    ]
    assert products == [
        row
        for row in collect_sorted_rows(shop.products)
        if row[0] in {i[2] for i in items}
    ]

    customer_subset_df = shop.customers.where("customer_id > 'c2'").repartition(3)
    write_customer_sample(
        shop.replacing(CUSTOMERS, customer_subset_df), target, share=0.6
    )
    assert collect_sorted_rows(target.shop().customers) == [
        row for row in customers if row[0] > "c2"
    ]
