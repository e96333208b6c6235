"""What the change reports return, in DuckDB SQL. The tests compare the jobs with it."""

from ordermill.ingest.sql import FEEDS, LOADS

CUSTOMER_HISTORY = f"""
WITH {LOADS},
daily AS (
    SELECT * EXCLUDE (drop_date, line_no), drop_date AS valid_from FROM customers_accepted
    QUALIFY line_no = max(line_no) OVER (PARTITION BY customer_id, drop_date)
),
changed AS (
    SELECT *, (name, email, signup_date, country, state, city) AS content
    FROM (FROM shop_customers UNION ALL BY NAME FROM daily)
    QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
)
SELECT customer_id, (row_number() OVER w)::INTEGER AS version_no,
    name, email, signup_date, country, state, city,
    valid_from, lead(valid_from) OVER w AS valid_to, valid_to IS NULL AS is_current
FROM changed WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
"""

PRODUCT_CHANGE_FEED = f"""
WITH {LOADS},
daily AS (
    FROM products_accepted QUALIFY line_no = max(line_no) OVER (PARTITION BY products_id, drop_date)
),
compared AS (
    SELECT drop_date, products_id, if(row_number() OVER w = 1, 'insert', 'update') AS change_type,
        list_filter([
            if(sku IS DISTINCT FROM lag(sku) OVER w, 'sku', NULL),
            if(name IS DISTINCT FROM lag(name) OVER w, 'name', NULL),
            if(category IS DISTINCT FROM lag(category) OVER w, 'category', NULL),
            if(price IS DISTINCT FROM lag(price) OVER w, 'price', NULL)
        ], lambda c: c IS NOT NULL) AS changed_columns,
        lag(price) OVER w AS old_price, price AS new_price
    FROM (FROM shop_products UNION ALL BY NAME FROM daily)
    WINDOW w AS (PARTITION BY products_id ORDER BY drop_date NULLS FIRST)
)
FROM compared WHERE drop_date IS NOT NULL AND len(changed_columns) > 0
"""

_LAST_FIRST = "ORDER BY drop_date DESC NULLS LAST, line_no DESC"

PRICE_AT_ORDER_AUDIT = f"""
WITH {FEEDS},
current_orders AS (
    SELECT order_id, CAST(order_date AS DATE) AS order_day
    FROM (FROM shop_orders UNION ALL BY NAME FROM orders_good)
    QUALIFY row_number() OVER (PARTITION BY order_id {_LAST_FIRST}) = 1
),
current_items AS (
    SELECT order_item_id, order_id, products_id, unit_price
    FROM (FROM shop_order_items UNION ALL BY NAME FROM order_items_good)
    QUALIFY row_number() OVER (PARTITION BY order_item_id {_LAST_FIRST}) = 1
),
priced AS (
    SELECT order_item_id, products_id, order_day, unit_price, price AS list_price
    FROM current_items
    JOIN current_orders USING (order_id)
    JOIN (FROM shop_products UNION ALL BY NAME FROM products_good) USING (products_id)
    WHERE coalesce(drop_date, order_day) <= order_day
    QUALIFY row_number() OVER (PARTITION BY order_item_id {_LAST_FIRST}) = 1
)
SELECT *, unit_price::DECIMAL(38, 2) - list_price AS price_gap
FROM priced WHERE unit_price <> list_price
"""

ORDER_STATUS_TRANSITIONS = f"""
WITH {FEEDS},
moves AS (
    SELECT order_id, lag(status) OVER w AS from_status, status AS to_status,
        drop_date - CAST(order_date AS DATE) AS age
    FROM (FROM shop_orders UNION ALL BY NAME FROM orders_good)
    WINDOW w AS (PARTITION BY order_id ORDER BY drop_date NULLS FIRST, line_no)
    QUALIFY row_number() OVER w > 1 AND from_status IS DISTINCT FROM to_status
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS order_count,
    avg(age) AS mean_age_days
FROM moves GROUP BY ALL
"""

ORDER_STATUS_BACKLOG = f"""
WITH {LOADS},
standing AS (
    SELECT as_of, status, order_date
    FROM (SELECT DISTINCT drop_date AS as_of FROM raw_orders)
    JOIN (FROM shop_orders UNION ALL BY NAME FROM orders_accepted)
        ON drop_date IS NULL OR drop_date <= as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, order_id {_LAST_FIRST}) = 1
)
SELECT as_of AS drop_date, status, count(*) AS order_count, min(order_date) AS oldest_order_date
FROM standing GROUP BY ALL
"""

LATE_ORDER_ARRIVALS = f"""
WITH {FEEDS},
arrivals AS (
    SELECT drop_date, CAST(order_date AS DATE) AS day, (drop_date - day)::INTEGER AS delay
    FROM orders_good ANTI JOIN shop_orders USING (order_id)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY drop_date, line_no) = 1
)
SELECT drop_date, count(*) AS new_orders, count(*) FILTER (delay > 0) AS late_orders,
    count(DISTINCT day) FILTER (delay > 0) AS days_reopened, max(delay) AS max_delay_days,
    list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_delay_days
FROM arrivals GROUP BY drop_date
"""
