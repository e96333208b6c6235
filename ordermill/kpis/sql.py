"""DuckDB reference queries for the exact KPIs, used by the tests to validate the jobs."""

SALE_LINES = """
sale_lines AS (
    SELECT order_id, customer_id, buyer.name AS customer_name, status, payment_method,
        CAST(order_date AS DATE) AS day, date_trunc('month', order_date)::DATE AS month_start,
        products_id, product.name AS product_name, category, coalesce(quantity, 0) AS units,
        coalesce(quantity * unit_price::DECIMAL(28, 2) - discount, 0) AS value
    FROM shop_order_items
    JOIN shop_products product USING (products_id)
    JOIN shop_orders USING (order_id)
    JOIN shop_customers buyer USING (customer_id)
),
dated_lines AS (
    SELECT *, min(month_start) OVER (PARTITION BY customer_id) AS cohort_month
    FROM sale_lines WHERE day IS NOT NULL
)"""

_IN_REPORTING_PERIOD = "day BETWEEN DATE '2025-09-01' AND DATE '2025-12-31'"

REVENUE_OVERVIEW = f"""
WITH {SALE_LINES}
SELECT coalesce(sum(value), 0) AS total_revenue, count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_id) AS buyers, coalesce(sum(units), 0)::BIGINT AS items_sold,
    total_revenue::DOUBLE / nullif(order_count, 0) AS average_ticket
FROM sale_lines WHERE {_IN_REPORTING_PERIOD}
"""

_GROWTH_TEMPLATE = f"""
WITH {SALE_LINES},
sold AS (SELECT date_trunc('{{unit}}', day) AS start, value FROM dated_lines),
periods AS (
    SELECT unnest(generate_series(min(start), max(start), INTERVAL 1 {{unit}})) AS start FROM sold
),
totals AS (
    SELECT start, coalesce(sum(value), 0) AS revenue
    FROM periods LEFT JOIN sold USING (start) GROUP BY start
)
SELECT start::DATE AS {{unit}}_start, revenue,
    lag(revenue) OVER (ORDER BY start) AS previous_revenue,
    (revenue - previous_revenue)::DOUBLE / nullif(previous_revenue, 0) AS growth
FROM totals
"""
MONTHLY_GROWTH = _GROWTH_TEMPLATE.format(unit="month")
QUARTERLY_GROWTH = _GROWTH_TEMPLATE.format(unit="quarter")

ROLLING_REVENUE_AND_BUYERS = f"""
WITH {SALE_LINES},
days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS today
    FROM dated_lines
)
SELECT today AS day, coalesce(sum(value) FILTER (l.day = today), 0) AS revenue,
    coalesce(sum(value) FILTER (l.day > today - 7), 0) AS revenue_7d,
    coalesce(sum(value), 0) AS revenue_28d, count(DISTINCT customer_id) AS buyers_28d
FROM days LEFT JOIN dated_lines l ON l.day BETWEEN today - 27 AND today
GROUP BY today
"""

REVENUE_BY_STATUS_PAYMENT = f"""
WITH {SALE_LINES}
SELECT status, payment_method, count(DISTINCT order_id) AS order_count, sum(value) AS revenue,
    sum(sum(value)) OVER (PARTITION BY status) AS status_revenue
FROM sale_lines GROUP BY status, payment_method
"""

REVENUE_BY_GEOGRAPHY = f"""
WITH {SALE_LINES}
SELECT (3 - bit_count(grouping(country, state, city)))::INTEGER AS depth, country, state, city,
    count(DISTINCT c.customer_id) AS customers, count(DISTINCT l.customer_id) AS buyers,
    coalesce(sum(value), 0) AS revenue
FROM shop_customers c LEFT JOIN sale_lines l ON l.customer_id = c.customer_id
GROUP BY ROLLUP (country, state, city)
"""

ORDER_TOTALS = """
SELECT order_id, customer_id, order_date, count(order_item_id) AS line_count,
    count(DISTINCT products_id) AS product_count, coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(gross) FILTER (discount IS NOT NULL), 0) AS gross_amount,
    coalesce(sum(discount) FILTER (gross IS NOT NULL), 0) AS discount_amount,
    coalesce(sum(gross - discount), 0) AS net_amount
FROM shop_orders
LEFT JOIN (SELECT *, quantity * unit_price::DECIMAL(28, 2) AS gross FROM shop_order_items)
    USING (order_id)
GROUP BY ALL
"""

NEW_VS_RETURNING_REVENUE = f"""
WITH {SALE_LINES}
SELECT month_start,
    count(DISTINCT customer_id) FILTER (month_start = cohort_month) AS new_buyers,
    count(DISTINCT customer_id) FILTER (month_start > cohort_month) AS returning_buyers,
    coalesce(sum(value) FILTER (month_start = cohort_month), 0) AS new_revenue,
    coalesce(sum(value) FILTER (month_start > cohort_month), 0) AS returning_revenue
FROM dated_lines GROUP BY month_start
"""

_COHORT_MONTHS = f"""{SALE_LINES},
cohort_grid AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
        unnest(generate_series(
            cohort_month, (SELECT max(month_start) FROM dated_lines), INTERVAL 1 MONTH
        ))::DATE AS month_start
    FROM dated_lines GROUP BY cohort_month
),
cohort_months AS (
    SELECT cohort_month, date_diff('month', cohort_month, month_start)::INTEGER AS months_since,
        cohort_size, count(DISTINCT customer_id) AS active_customers,
        coalesce(sum(value), 0) AS revenue
    FROM cohort_grid LEFT JOIN dated_lines USING (cohort_month, month_start) GROUP BY ALL
)"""

COHORT_RETENTION = f"""
WITH {_COHORT_MONTHS}
SELECT * EXCLUDE (revenue), active_customers / cohort_size AS retention FROM cohort_months
"""

COHORT_LIFETIME_VALUE = f"""
WITH {_COHORT_MONTHS}
SELECT * EXCLUDE (active_customers),
    sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since) AS cumulative_revenue,
    cumulative_revenue::DOUBLE / cohort_size AS value_per_customer
FROM cohort_months
"""

CUSTOMER_ACQUISITION = f"""
WITH {SALE_LINES},
by_purchase AS (
    SELECT cohort_month AS month_start, count(DISTINCT customer_id) AS won
    FROM dated_lines GROUP BY cohort_month
),
by_signup AS (
    SELECT date_trunc('month', signup_date)::DATE AS month_start, count(*) AS signed,
        count(*) FILTER (customer_id IN (SELECT customer_id FROM dated_lines)) AS bought
    FROM shop_customers WHERE signup_date IS NOT NULL GROUP BY 1
)
SELECT month_start, coalesce(won, 0) AS first_buyers, coalesce(signed, 0) AS signups,
    coalesce(bought, 0) AS signups_who_bought
FROM by_purchase FULL JOIN by_signup USING (month_start)
"""

CUSTOMER_VALUE_BANDS = f"""
WITH {SALE_LINES}
SELECT customer_id, sum(value) AS revenue, count(DISTINCT order_id) AS order_count,
    min(day) AS first_day, max(day) AS last_day, revenue::DOUBLE / order_count AS average_ticket,
    (ntile(4) OVER (ORDER BY revenue DESC, customer_id))::INTEGER AS value_band
FROM sale_lines GROUP BY customer_id
"""

BIGGEST_SPENDERS = f"""
WITH {SALE_LINES}
SELECT (row_number() OVER (ORDER BY sum(value) DESC, customer_id))::INTEGER AS place,
    customer_id, customer_name, sum(value) AS total_spent,
    total_spent::DOUBLE / nullif(sum(total_spent) OVER (), 0) AS revenue_share
FROM sale_lines GROUP BY customer_id, customer_name QUALIFY place <= 10
"""

MONTHLY_CHURN = f"""
WITH {SALE_LINES},
visits AS (SELECT DISTINCT customer_id, month_start FROM dated_lines)
SELECT v.month_start, count(*) AS active, count(n.customer_id) AS retained,
    active - retained AS churned, churned / active AS churn_rate,
    v.month_start = (SELECT max(month_start) FROM visits) AS is_open
FROM visits v
LEFT JOIN visits n
    ON n.customer_id = v.customer_id AND n.month_start = v.month_start + INTERVAL 1 MONTH
GROUP BY v.month_start
"""

RFM_SCORES = f"""
WITH {SALE_LINES},
figures AS (
    SELECT customer_id, (max(max(day)) OVER () - max(day))::INTEGER AS recency_days,
        count(DISTINCT order_id) AS order_count, sum(value) AS revenue, count(*) OVER () AS n
    FROM dated_lines GROUP BY customer_id
)
SELECT * EXCLUDE (n),
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // n)::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // n)::INTEGER AS spend_score
FROM figures
"""

REPURCHASE_INTERVALS = """
WITH gaps AS (
    SELECT customer_id, row_number() OVER w AS nth,
        date_diff('day', lag(order_date::DATE) OVER w, order_date::DATE)::INTEGER AS gap
    FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id)
)
SELECT customer_id, max(nth) AS order_count, arg_min(gap, nth) AS first_gap_days,
    max(gap) AS longest_gap_days, avg(gap) AS mean_gap_days, median(gap) AS median_gap_days
FROM gaps WHERE nth > 1 GROUP BY customer_id
"""

ABC_CLASSIFICATION = f"""
WITH {SALE_LINES},
ranked AS (
    SELECT products_id, product_name, sum(value) AS revenue,
        sum(revenue) OVER (ORDER BY revenue DESC, products_id) - revenue AS revenue_before,
        sum(revenue) OVER () AS total
    FROM sale_lines GROUP BY products_id, product_name
)
SELECT * EXCLUDE (total), if(total > 0, revenue_before::DOUBLE / total, NULL) AS share_before,
    CASE
        WHEN total > 0 AND 100 * revenue_before < 80 * total THEN 'A'
        WHEN total > 0 AND 100 * revenue_before < 95 * total THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
"""

ABC_CLASS_MIGRATION = f"""
WITH {SALE_LINES},
sold AS (
    SELECT date_trunc('quarter', day)::DATE AS quarter_start, products_id, sum(value) AS revenue
    FROM dated_lines GROUP BY ALL
),
classed AS (
    SELECT *, sum(revenue) OVER (PARTITION BY quarter_start) AS total,
        sum(revenue) OVER (PARTITION BY quarter_start ORDER BY revenue DESC, products_id) - revenue
            AS ahead,
        CASE WHEN total <= 0 THEN 'C' WHEN 100 * ahead < 80 * total THEN 'A'
            WHEN 100 * ahead < 95 * total THEN 'B' ELSE 'C' END AS to_class
    FROM sold
),
earlier AS (
    SELECT (quarter_start + INTERVAL 3 MONTH)::DATE AS quarter_start, products_id,
        to_class AS from_class
    FROM classed
)
SELECT quarter_start, from_class, to_class, count(*) AS products,
    coalesce(sum(revenue), 0) AS revenue
FROM classed FULL JOIN earlier USING (quarter_start, products_id)
WHERE quarter_start <= (SELECT max(quarter_start) FROM sold)
GROUP BY ALL
"""

REVENUE_BRIDGE = f"""
WITH {SALE_LINES},
sold AS (
    SELECT month_start, products_id, sum(value) AS earned, sum(units) AS units
    FROM dated_lines GROUP BY ALL
),
earlier AS (
    SELECT (month_start + INTERVAL 1 MONTH)::DATE AS month_start, products_id,
        earned AS old_earned, units AS old_units, earned::DOUBLE / nullif(units, 0) AS old_price
    FROM sold
),
compared AS (
    SELECT *, (earned - old_earned)::DOUBLE AS change,
        coalesce((units - old_units) * old_price, change) AS volume
    FROM sold FULL JOIN earlier USING (month_start, products_id)
)
SELECT month_start, coalesce(sum(old_earned), 0) AS previous_revenue,
    coalesce(sum(earned) FILTER (old_earned IS NULL), 0) AS started,
    coalesce(sum(-old_earned) FILTER (earned IS NULL), 0) AS stopped,
    coalesce(sum(volume), 0) AS volume_effect, coalesce(sum(change - volume), 0) AS price_effect,
    coalesce(sum(earned), 0) AS revenue
FROM (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
    FROM sold
) months (month_start)
LEFT JOIN compared USING (month_start)
GROUP BY month_start
"""

TOP_PRODUCTS_BY_REVENUE = f"""
WITH {SALE_LINES}
SELECT (row_number() OVER (ORDER BY sum(value) DESC, products_id))::INTEGER AS place,
    products_id, product_name, category, sum(value) AS revenue, sum(units)::BIGINT AS units
FROM sale_lines GROUP BY products_id, product_name, category QUALIFY place <= 10
"""

CATEGORY_PERFORMANCE = f"""
WITH {SALE_LINES}
SELECT category, sum(value) AS revenue, sum(units)::BIGINT AS units,
    count(DISTINCT order_id) AS order_count,
    revenue::DOUBLE / nullif(sum(revenue) OVER (), 0) AS revenue_share
FROM sale_lines GROUP BY category
"""

CATEGORY_REVENUE_BY_MONTH = f"""
WITH {SALE_LINES}
SELECT category, month_start, sum(value) AS revenue,
    revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY month_start), 0) AS month_share
FROM dated_lines GROUP BY category, month_start
"""

CATEGORY_MONTH_PIVOT = f"""
WITH {SALE_LINES}
SELECT category,
    coalesce(sum(value) FILTER (month(day) = 9), 0) AS revenue_2025_09,
    coalesce(sum(value) FILTER (month(day) = 10), 0) AS revenue_2025_10,
    coalesce(sum(value) FILTER (month(day) = 11), 0) AS revenue_2025_11,
    coalesce(sum(value) FILTER (month(day) = 12), 0) AS revenue_2025_12,
    sum(value) AS revenue_total
FROM sale_lines WHERE {_IN_REPORTING_PERIOD} GROUP BY category
"""

_GRAIN = """
['month_category', 'month', 'category', 'total'][1 + grouping(month_start, category)] AS grain"""

ITEMS_SOLD_ROLLUP = f"""
WITH {SALE_LINES}
SELECT {_GRAIN}, month_start, category, coalesce(sum(units), 0)::BIGINT AS items_sold,
    count(*) AS line_count
FROM sale_lines GROUP BY CUBE (month_start, category)
"""

MONTHLY_CATEGORY_LEADERS = f"""
WITH {SALE_LINES}
SELECT category, month_start,
    (row_number() OVER (
        PARTITION BY category, month_start ORDER BY sum(value) DESC, products_id
    ))::INTEGER AS place,
    products_id, product_name, sum(value) AS revenue
FROM dated_lines GROUP BY category, month_start, products_id, product_name QUALIFY place <= 3
"""

# Ground truth for the sketch-based estimates.

EXACT_DISTINCT_BUYERS = f"""
WITH {SALE_LINES}
SELECT {_GRAIN}, month_start, category, count(*) AS line_count,
    count(DISTINCT customer_id) AS buyers
FROM dated_lines GROUP BY CUBE (month_start, category) HAVING count(*) > 0
"""

SORTED_MONTHLY_TICKETS = f"""
WITH {SALE_LINES}
SELECT month_start, list(ticket ORDER BY ticket) AS tickets
FROM (SELECT month_start, order_id, sum(value) AS ticket FROM dated_lines GROUP BY ALL)
GROUP BY month_start
"""
