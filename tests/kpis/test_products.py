from datetime import date

from ordermill.kpis import products, queries
from tests.support import collect_sorted_rows


def product_months(spark, values_sql: str):
    return spark.sql(
        f"""SELECT products_id, '' AS product_name, make_date(2025, month, 1) AS month_start,
            CAST(revenue AS DECIMAL(38, 2)) AS revenue, units
        FROM VALUES {values_sql} AS sales(products_id, month, revenue, units)"""
    )


def test_revenue_bridge_separates_volume_price_and_assortment_effects(spark):
    sales_df = product_months(
        spark,
        """('more', 1, 100, 10), ('more', 2, 150, 15), ('dearer', 1, 40, 4), ('dearer', 2, 48, 4),
        ('gone', 1, 7, 1), ('new', 2, 20, 1)""",
    )
    assert collect_sorted_rows(products.revenue_bridge(sales_df)) == [
        (date(2025, 1, 1), 0, 147, 0, 0, 0, 147),
        (date(2025, 2, 1), 147, 20, -7, 50, 8, 218),
    ]


def test_share_exactly_on_threshold_gets_lower_abc_class(spark):
    sales_df = product_months(
        spark, "('a', 1, 0.80, 1), ('b', 1, 0.15, 1), ('c', 1, 0.05, 1)"
    )
    classes_df = products.abc_classes(sales_df).select("products_id", "abc_class")
    assert collect_sorted_rows(classes_df) == [("a", "A"), ("b", "B"), ("c", "C")]


def test_abc_migration_tracks_reclassified_new_and_dropped_products(
    spark, many_partitions
):
    sales_df = product_months(
        spark, "('a', 1, 90, 1), ('b', 3, 10, 1), ('b', 4, 99, 1), ('c', 6, 1, 1)"
    )
    migration_df = products.compute_abc_migration(sales_df).where(
        "quarter_start = '2025-04-01'"
    )
    assert collect_sorted_rows(
        migration_df.select("from_class", "to_class", "products", "revenue")
    ) == [
        ("A", None, 1, 0),
        ("B", "A", 1, 99),
        (None, "C", 1, 1),
    ]


def test_revenue_bridge_matches_monthly_growth_revenue(spark, medium_data):
    bridge, growth = (
        sorted(query(spark, medium_data).select("month_start", "revenue").collect())
        for query in (queries.revenue_bridge, queries.monthly_growth)
    )
    assert bridge == growth
