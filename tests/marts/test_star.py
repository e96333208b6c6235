from datetime import date

from ordermill.ingest.load import load_feeds
from ordermill.marts import queries, star
from ordermill.marts.sql import STAR_ITEMS_WITHOUT_SURROGATES
from ordermill.model import CUSTOMERS
from ordermill.sinks.warehouse import create_scratch_warehouse
from ordermill.sources.parquet import read_feeds
from tests.support import assert_matches_sql, collect_sorted_rows


def test_fact_table_joins_to_current_dimension_values(spark, data_dir):
    items_df = queries.build_star_schema(spark, data_dir)
    attributes_df = items_df.drop("customer_key", "product_key")
    assert_matches_sql(attributes_df, STAR_ITEMS_WITHOUT_SURROGATES, data_dir)
    assert items_df.where(
        "(customer_key = 0) <> (customer_id IS NULL) OR customer_key < 0"
    ).isEmpty()


def test_surrogate_keys_are_stable_and_update_is_idempotent(spark, awkward_data):
    warehouse = create_scratch_warehouse(spark, awkward_data)

    def update_and_collect_keys() -> list[tuple]:
        star.update_star_schema(warehouse)
        dimension_df = star.get_dimension_table(warehouse, CUSTOMERS).read()
        return collect_sorted_rows(dimension_df.select("customer_id", "customer_key"))

    before = update_and_collect_keys()
    load_feeds(warehouse, read_feeds(spark, awkward_data))
    after = update_and_collect_keys()
    assert (None, 0) in before and set(before) < set(after)
    assert sorted(key for _, key in after) == list(
        range(warehouse.shop().customers.count() + 1)
    )

    snapshots_before_rerun = warehouse.snapshots()
    star.update_star_schema(warehouse)
    assert warehouse.snapshots() == snapshots_before_rerun


def test_date_dimension_covers_full_order_date_range(spark, tiny_data):
    warehouse = create_scratch_warehouse(spark, tiny_data)
    star.update_star_schema(warehouse)
    unknown_member, first_day, *middle_days, last_day = sorted(
        warehouse.table(star.DATES).read().collect()
    )
    assert (unknown_member, len(middle_days)) == ((0, None, None, None, None), 81)
    assert first_day == (20250910, date(2025, 9, 10), 9, 3, 2025)
    assert last_day == (20251201, date(2025, 12, 1), 12, 4, 2025)
