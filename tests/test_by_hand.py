"""Check marts and KPIs on the tiny shop dataset against manually calculated results."""

from datetime import date, datetime

import pytest

from ordermill.cli import discover_queries
from tests.support import assert_same_rows

JUL, AUG, SEP, OCT, NOV, DEC = (date(2025, month, 1) for month in range(7, 13))
SEP_10 = date(2025, 9, 10)
OCT_5 = date(2025, 10, 5)
O1 = ("o1", datetime(2025, 9, 10, 10), "c1", "Ana")

EXPECTED = {
    # The discount is subtracted from the line total. Cancelled orders are included.
    "sales_summary": [
        (*O1, "p1", "Mug", "Home", 2, 10, 1, 19),
        (*O1, "p2", "Lamp", "Home", 1, 50, 0, 50),
        ("o2", datetime(2025, 10, 5), "c1", "Ana", "p3", "Ball", "Sport", 2, 5, 1, 9),
        (
            "o3",
            datetime(2025, 9, 10, 23, 59, 59),
            "c2",
            "Bo",
            "p1",
            "Mug",
            "Home",
            1,
            12,
            0,
            12,
        ),
        ("o4", datetime(2025, 12, 1), "c2", "Bo", "p2", "Lamp", "Home", 2, 60, 10, 110),
    ],
    # An order counts once per line item, or once if it has none. No sales yields null, not 0.
    "customer_activity": [
        ("c1", "Ana", 3, 78, 26),
        ("c2", "Bo", 2, 122, 61),
        ("c3", "Cy", 1, None, None),
        ("c4", "Di", 0, None, None),
    ],
    "product_performance": [
        ("p1", "Mug", "Home", 3, 31, 0.5),
        ("p2", "Lamp", "Home", 3, 160, 5),
        ("p3", "Ball", "Sport", 2, 9, 1),
        ("p4", "Net", "Sport", None, None, None),
    ],
    "daily_revenue": [(SEP_10, 81), (OCT_5, 9), (DEC, 110)],
    "top_customers": [("c2", "Bo", 122, 1), ("c1", "Ana", 78, 2)],
    # Ranked by units sold, not revenue. Ties share the same rank.
    "top_products": [("p1", "Mug", 3, 1), ("p2", "Lamp", 3, 1), ("p3", "Ball", 2, 3)],
    "revenue_overview": [(200, 4, 2, 8, 50)],
    "monthly_growth": [
        (SEP, 81, None, None),
        (OCT, 9, 81, -72 / 81),
        (NOV, 0, 9, -1),
        (DEC, 110, 0, None),
    ],
    "quarterly_growth": [(JUL, 81, None, None), (OCT, 119, 81, 38 / 81)],
    "category_performance": [("Home", 191, 6, 3, 0.955), ("Sport", 9, 2, 1, 0.045)],
    "cohort_retention": [
        (SEP, 0, 2, 2, 1),
        (SEP, 1, 2, 1, 0.5),
        (SEP, 2, 2, 0, 0),
        (SEP, 3, 2, 1, 0.5),
    ],
    "customer_acquisition": [(AUG, 0, 1, 1), (SEP, 2, 2, 1), (OCT, 0, 1, 0)],
    "customer_value_bands": [
        ("c2", 122, 2, SEP_10, DEC, 61, 1),
        ("c1", 78, 2, SEP_10, OCT_5, 39, 2),
    ],
    "biggest_spenders": [(1, "c2", "Bo", 122, 0.61), (2, "c1", "Ana", 78, 0.39)],
    "monthly_churn": [
        (SEP, 2, 1, 1, 0.5, False),
        (OCT, 1, 0, 1, 1, False),
        (DEC, 1, 0, 1, 1, True),
    ],
    # Boundary case: the cumulative revenue share before the mug is exactly 80%.
    "abc_classification": [
        ("p2", "Lamp", 160, 0, 0, "A"),
        ("p1", "Mug", 31, 160, 0.8, "B"),
        ("p3", "Ball", 9, 191, 0.955, "C"),
    ],
    "top_products_by_revenue": [
        (1, "p2", "Lamp", "Home", 160, 3),
        (2, "p1", "Mug", "Home", 31, 3),
        (3, "p3", "Ball", "Sport", 9, 2),
    ],
    "category_revenue_by_month": [
        ("Home", SEP, 81, 1),
        ("Sport", OCT, 9, 1),
        ("Home", DEC, 110, 1),
    ],
    "items_sold_rollup": [
        ("month_category", SEP, "Home", 4, 3),
        ("month_category", OCT, "Sport", 2, 1),
        ("month_category", DEC, "Home", 2, 1),
        ("month", SEP, None, 4, 3),
        ("month", OCT, None, 2, 1),
        ("month", DEC, None, 2, 1),
        ("category", None, "Home", 6, 4),
        ("category", None, "Sport", 2, 1),
        ("total", None, None, 8, 5),
    ],
    "revenue_by_status_payment": [
        ("paid", "card", 2, 179, 191),
        ("paid", "pix", 1, 12, 191),
        ("cancelled", "pix", 1, 9, 9),
    ],
    "revenue_bridge": [
        (SEP, 0, 81, 0, 0, 0, 81),
        (OCT, 81, 9, -81, 0, 0, 9),
        (NOV, 9, 0, -9, 0, 0, 0),
        (DEC, 0, 110, 0, 0, 0, 110),
    ],
}


def normalize_numbers(rows) -> list[list]:
    """Format all numeric values as strings with six decimal places, regardless of type."""
    return [[f"{v:.6f}" if hasattr(v, "real") else v for v in row] for row in rows]


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_manually_calculated_results(spark, tiny_data, name):
    actual_rows = discover_queries()[name](spark, tiny_data).collect()
    assert_same_rows(normalize_numbers(actual_rows), normalize_numbers(EXPECTED[name]))
