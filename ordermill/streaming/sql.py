"""DuckDB reference queries that the tests use to verify each streaming job's final output."""

from ordermill.ingest.sql import FEEDS
from ordermill.marts.sql import SHOP_MARTS

_LAST_FIRST = "ORDER BY drop_date DESC NULLS LAST, line_no DESC"

STREAM_ORDER_UPSERT = f"""
WITH {FEEDS}
SELECT order_id, customer_id, order_date, status, payment_method
FROM (FROM shop_orders UNION ALL BY NAME FROM orders_good)
QUALIFY row_number() OVER (PARTITION BY order_id {_LAST_FIRST}) = 1
"""

STREAM_SALES_SUMMARY = f"""
WITH {SHOP_MARTS}
SELECT order_item_id, order_id, order_date, customer_id, buyer.name AS customer_name, products_id,
    product.name AS product_name, category, quantity, unit_price, discount,
    value::DECIMAL(30, 2) AS total_value
FROM shop_valued_items
JOIN shop_products product USING (products_id)
JOIN shop_orders USING (order_id)
JOIN shop_customers buyer USING (customer_id)
"""

STREAM_DAILY_REVENUE = f"""
WITH {SHOP_MARTS}
SELECT CAST(order_date AS DATE) AS day, sum(total_value) AS revenue, count(*) AS line_count
FROM shop_sales_summary GROUP BY ALL
"""

STREAM_ORDER_ITEM_MATCH = f"""
WITH {FEEDS}
SELECT i.drop_date AS item_drop_date, i.line_no AS item_line_no, o.drop_date AS order_drop_date,
    o.line_no AS order_line_no, order_id, order_item_id, customer_id, status,
    (quantity * unit_price::DECIMAL(28, 2) - discount)::DECIMAL(30, 2) AS line_value
FROM order_items_good i JOIN orders_good o USING (order_id)
WHERE abs(i.drop_date - o.drop_date) <= 2
"""

STREAM_PRODUCT_UNITS = f"""
WITH {FEEDS},
current_items AS (
    FROM (FROM shop_order_items UNION ALL BY NAME FROM order_items_good)
    QUALIFY row_number() OVER (PARTITION BY order_item_id {_LAST_FIRST}) = 1
)
SELECT products_id, count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS total_sold
FROM current_items WHERE products_id IS NOT NULL GROUP BY products_id
"""

STREAM_HOURLY_ORDERS = """
SELECT date_trunc('hour', order_date) AS hour_start, payment_method, count(*) AS order_count,
    count(*) FILTER (status IN ('cancelled', 'refunded')) AS lost_orders
FROM shop_orders WHERE order_date IS NOT NULL GROUP BY ALL
"""

STREAM_ORDER_BURSTS = """
WITH marked AS (
    SELECT customer_id, order_date,
        order_date > lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date)
            + INTERVAL 30 MINUTE AS after_pause
    FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
numbered AS (
    SELECT *,
        count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY order_date) AS burst
    FROM marked
)
SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    count(*) AS order_count
FROM numbered GROUP BY customer_id, burst HAVING count(*) > 1
"""

STREAM_DROP_RESENDS = f"""
WITH {FEEDS}
SELECT DISTINCT * EXCLUDE (drop_date, line_no) FROM order_items_good
"""
