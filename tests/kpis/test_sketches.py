from bisect import bisect_left, bisect_right

from ordermill.kpis import queries, sketches, sql
from tests.support import run_sql


def test_approx_distinct_buyers_is_within_tolerance(spark, data_dir):
    exact = {
        row[:4]: row[4]
        for row in run_sql(sql.EXACT_DISTINCT_BUYERS, data_dir).fetchall()
    }
    estimates = {
        row[:4]: row[4]
        for row in queries.approx_distinct_buyers(spark, data_dir).collect()
    }
    assert estimates.keys() == exact.keys()
    assert all(
        abs(estimates[group] - n) <= max(0.05 * n, 2) for group, n in exact.items()
    )


def test_high_cardinality_buyer_sketches_are_compact_and_mergeable(spark):
    sales_df = spark.range(600_000).selectExpr(
        "string(id % 400000) AS customer_id",
        "date_add(DATE '2025-01-01', int(id DIV 10000)) AS day",
        "string(id % 3) AS category",
        "1 AS line_count",
    )
    sketches_df = sketches.buyer_summaries(sales_df)
    assert max(len(row.buyers) for row in sketches_df.collect()) < 10_000
    total = (
        sketches.estimate_distinct_buyers(sketches_df).where("grain = 'total'").first()
    )
    assert abs(total.approx_buyers - 400_000) < 0.05 * 400_000


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    tickets_by_month = dict(run_sql(sql.SORTED_MONTHLY_TICKETS, data_dir).fetchall())
    actual = queries.approx_ticket_quantiles(spark, data_dir).collect()
    assert {r.month_start: r.order_count for r in actual} == {
        m: len(t) for m, t in tickets_by_month.items()
    }
    for month, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            tickets = tickets_by_month[month]
            ranks = range(
                bisect_left(tickets, estimate) + 1, bisect_right(tickets, estimate) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.001 * count + 1 for rank in ranks
            )


def assert_heavy_hitters_found(actual, exact_counts):
    total = sum(exact_counts.values())
    assert {p for p, n in exact_counts.items() if n >= 0.005 * total} <= {
        r.products_id for r in actual
    }
    for product_id, estimate, total_lines in actual:
        assert total_lines == total
        assert exact_counts[product_id] >= 0.004 * total
        assert abs(estimate - exact_counts[product_id]) <= 0.001 * total


def test_finds_heavy_hitter_products(spark, data_dir):
    line_counts_sql = """
        SELECT products_id, count(*) FROM shop_order_items
        WHERE products_id IS NOT NULL GROUP BY products_id"""
    exact_counts = dict(run_sql(line_counts_sql, data_dir).fetchall())
    actual = queries.approx_heavy_products(spark, data_dir).collect()
    assert_heavy_hitters_found(actual, exact_counts)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(spark):
    items_df = spark.range(400_000, numPartitions=4).selectExpr("""CASE
            WHEN id % 1000 < 300 THEN 'best seller'
            WHEN id % 1000 < 305 THEN 'on the threshold'
            WHEN id % 1000 < 309 AND id > 1000 THEN 'just too rare'
            ELSE string(id)
        END AS products_id""")
    exact_counts = dict(items_df.groupBy("products_id").count().collect())
    assert_heavy_hitters_found(
        sketches.find_frequent_products(items_df).collect(), exact_counts
    )
