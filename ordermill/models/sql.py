"""DuckDB reference queries for testing the observed columns returned with each prediction."""

from ordermill.kpis.sql import RFM_SCORES, SALE_LINES

OBSERVED_CHURN = """
SELECT customer_id,
    (DATE '2025-10-01' - max(day) FILTER (day < '2025-10-01'))::INTEGER AS idle_days,
    count(*) FILTER (day BETWEEN '2025-10-01' AND '2025-12-31') = 0 AS churned
FROM (SELECT customer_id, CAST(order_date AS DATE) AS day FROM shop_orders)
WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING idle_days IS NOT NULL
"""

OBSERVED_SPEND = f"""
WITH {SALE_LINES}
SELECT customer_id,
    coalesce(sum(value) FILTER (day BETWEEN '2025-07-01' AND '2025-09-30'), 0) AS previous_spend,
    coalesce(sum(value) FILTER (day BETWEEN '2025-10-01' AND '2025-12-31'), 0) AS actual_spend
FROM dated_lines WHERE cohort_month < '2025-10-01' GROUP BY customer_id
"""

RECENCY_FREQUENCY_SPEND = f"""
SELECT customer_id, recency_days, order_count, revenue FROM ({RFM_SCORES})
"""

OBSERVED_LOSSES = """
SELECT order_id, status <> 'paid' AS lost FROM shop_orders
WHERE order_date >= '2025-10-01' AND status IN ('paid', 'cancelled', 'refunded')
"""

OBSERVED_CATEGORY_REVENUE = f"""
WITH {SALE_LINES},
grid AS (
    SELECT category,
        unnest(range(DATE '2025-10-01', DATE '2025-10-29', INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT category FROM dated_lines WHERE day < '2025-10-01')
)
SELECT grid.category, grid.day, coalesce(sum(value), 0) AS actual_revenue
FROM grid
LEFT JOIN dated_lines l ON l.day = grid.day AND l.category IS NOT DISTINCT FROM grid.category
GROUP BY ALL
"""
