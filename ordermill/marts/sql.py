"""What the marts hold, in DuckDB SQL. The tests compare the jobs with it."""

from __future__ import annotations

from ordermill.ingest.sql import LOADS
from ordermill.model import ENTITIES


def build_mart_ctes(prefix: str) -> str:
    """Defines the six marts as `<prefix>_<mart>`, over the base tables with the same prefix."""
    return f"""
{prefix}_sales_summary AS (
    SELECT order_id, order_date, customer_id, buyer.name AS customer_name, products_id,
        product.name AS product_name, category, quantity, unit_price, discount,
        (quantity * unit_price::DECIMAL(28, 2) - discount)::DECIMAL(30, 2) AS total_value
    FROM {prefix}_order_items
    JOIN {prefix}_products product USING (products_id)
    JOIN {prefix}_orders USING (order_id)
    JOIN {prefix}_customers buyer USING (customer_id)
),
{prefix}_valued_items AS (
    SELECT *, quantity * unit_price::DECIMAL(28, 2) - discount AS value FROM {prefix}_order_items
),
{prefix}_customer_activity AS (
    SELECT customer_id, name, count(order_id) AS total_orders, sum(value) AS total_spent,
        avg(value) AS avg_order_value
    FROM {prefix}_customers
    LEFT JOIN {prefix}_orders USING (customer_id)
    LEFT JOIN {prefix}_valued_items USING (order_id)
    GROUP BY ALL
),
{prefix}_product_performance AS (
    SELECT products_id, name, category, sum(quantity)::BIGINT AS total_quantity_sold,
        sum(value) AS total_revenue, avg(discount) AS avg_discount
    FROM {prefix}_products LEFT JOIN {prefix}_valued_items USING (products_id)
    GROUP BY ALL
),
{prefix}_daily_revenue AS (
    SELECT CAST(order_date AS DATE) AS day, sum(total_value) AS revenue
    FROM {prefix}_sales_summary GROUP BY ALL
),
{prefix}_top_customers AS (
    SELECT *, rank() OVER (ORDER BY total_spent DESC NULLS FIRST) AS spend_rank
    FROM (
        SELECT customer_id, any_value(customer_name) AS customer_name,
            sum(total_value) AS total_spent
        FROM {prefix}_sales_summary GROUP BY ALL
    )
),
{prefix}_top_products AS (
    SELECT *, rank() OVER (ORDER BY total_sold DESC NULLS FIRST) AS sold_rank
    FROM (
        SELECT products_id, any_value(product_name) AS product_name,
            sum(quantity)::BIGINT AS total_sold
        FROM {prefix}_sales_summary GROUP BY ALL
    )
)"""


SHOP_MARTS = build_mart_ctes("shop")
LOADED_MARTS = f"{LOADS}, {build_mart_ctes('loaded')}"

SALES_SUMMARY = f"WITH {SHOP_MARTS} FROM shop_sales_summary"
CUSTOMER_ACTIVITY = f"WITH {SHOP_MARTS} FROM shop_customer_activity"
PRODUCT_PERFORMANCE = f"WITH {SHOP_MARTS} FROM shop_product_performance"
DAILY_REVENUE = f"WITH {SHOP_MARTS} FROM shop_daily_revenue"
TOP_CUSTOMERS = f"WITH {SHOP_MARTS} FROM shop_top_customers"
TOP_PRODUCTS = f"WITH {SHOP_MARTS} FROM shop_top_products"
REFRESH_SALES_SUMMARY = f"WITH {LOADED_MARTS} FROM loaded_sales_summary"

BUILD_ANALYTICS_MARTS = f"""
WITH {SHOP_MARTS}
SELECT 'sales_summary' AS mart, count(*) AS row_count, sum(total_value) AS total_amount
FROM shop_sales_summary
UNION ALL SELECT 'customer_activity', count(*), sum(total_spent) FROM shop_customer_activity
UNION ALL SELECT 'product_performance', count(*), sum(total_revenue) FROM shop_product_performance
"""

STALE_MART_REPORT = f"""
WITH {SHOP_MARTS}, {LOADED_MARTS}
SELECT f.customer_id, if(s.customer_id IS NULL, 'missing', 'changed') AS drift,
    s.total_orders AS stored_orders, f.total_orders AS fresh_orders,
    s.total_spent AS stored_spent, f.total_spent AS fresh_spent
FROM loaded_customer_activity f LEFT JOIN shop_customer_activity s ON s.customer_id = f.customer_id
WHERE s.total_orders IS DISTINCT FROM f.total_orders OR s.total_spent IS DISTINCT FROM f.total_spent
"""

_TABLES_AS_OF = ",".join(f"""
{entity.name}_as_of AS (
    SELECT as_of, {", ".join(entity.columns)}
    FROM moments
    JOIN (FROM shop_{entity.name} UNION ALL BY NAME FROM {entity.name}_accepted)
        ON drop_date IS NULL OR drop_date <= as_of
    QUALIFY row_number() OVER (
        PARTITION BY as_of, {entity.key} ORDER BY drop_date DESC NULLS LAST, line_no DESC
    ) = 1
)""" for entity in ENTITIES)

INCREMENTAL_DAILY_REVENUE = f"""
WITH {LOADS},
drops AS ({" UNION ".join(f"SELECT drop_date FROM raw_{entity.name}" for entity in ENTITIES)}),
moments AS (SELECT drop_date AS as_of FROM drops UNION SELECT drop_date - 1 FROM drops),
{_TABLES_AS_OF},
revenue_as_of AS (
    SELECT as_of, CAST(order_date AS DATE) AS day,
        sum(quantity * unit_price::DECIMAL(28, 2) - discount) AS revenue
    FROM order_items_as_of
    JOIN products_as_of USING (as_of, products_id)
    JOIN orders_as_of USING (as_of, order_id)
    JOIN customers_as_of USING (as_of, customer_id)
    GROUP BY ALL
)
SELECT drop_date, day,
    coalesce(sum(revenue) FILTER (as_of < drop_date), 0) AS old_revenue,
    coalesce(sum(revenue) FILTER (as_of = drop_date), 0) AS new_revenue
FROM drops JOIN revenue_as_of ON as_of IN (drop_date - 1, drop_date)
GROUP BY drop_date, day HAVING old_revenue <> new_revenue
"""

STAR_ITEMS_WITHOUT_SURROGATES = f"""
WITH {LOADS}
SELECT order_item_id, coalesce(strftime(order_date, '%Y%m%d')::INTEGER, 0) AS date_key, quantity,
    (quantity * unit_price::DECIMAL(28, 2) - discount)::DECIMAL(30, 2) AS total_value,
    buyer.customer_id, city, product.products_id, category
FROM loaded_order_items item
LEFT JOIN loaded_orders head USING (order_id)
LEFT JOIN loaded_customers buyer ON buyer.customer_id = head.customer_id
LEFT JOIN loaded_products product ON product.products_id = item.products_id
"""
