"""DuckDB reference queries for the data quality checks, used by tests to verify job output."""

from ordermill.model import ENTITIES

WAREHOUSE_COLUMN_PROFILE = "UNION ALL".join(f"""
    SELECT 'shop_{entity.name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count(value) AS null_count,
        count(*) FILTER (value::VARCHAR = '') AS empty_count,
        count(DISTINCT value) AS distinct_count, coalesce(max(copies), 0) AS top_value_count,
        max(if(typeof(value) = 'VARCHAR', length(value::VARCHAR), NULL))::INTEGER AS max_length
    FROM (
        SELECT {column} AS value, count({column}) OVER (PARTITION BY {column}) AS copies
        FROM shop_{entity.name}
    )
    """ for entity in ENTITIES for column in entity.columns)

_RULES = {
    ("shop_orders", "order_id"): {
        "order_unknown_customer": """customer_id IS NOT NULL
            AND customer_id NOT IN (SELECT customer_id FROM shop_customers)""",
        "order_without_items": "NOT EXISTS (FROM shop_order_items WHERE order_id = r.order_id)",
        "order_before_signup": """CAST(order_date AS DATE)
            < (SELECT signup_date FROM shop_customers WHERE customer_id = r.customer_id)""",
    },
    ("shop_order_items", "order_item_id"): {
        "item_unknown_order": """order_id IS NOT NULL
            AND order_id NOT IN (SELECT order_id FROM shop_orders)""",
        "item_unknown_product": """products_id IS NOT NULL
            AND products_id NOT IN (SELECT products_id FROM shop_products)""",
        "item_negative_value": "quantity * unit_price::DECIMAL(28, 2) < discount",
        "item_product_repeated": """EXISTS (
            FROM shop_order_items
            WHERE order_id = r.order_id AND products_id = r.products_id
                AND order_item_id <> r.order_item_id
        )""",
    },
}

WAREHOUSE_RULE_CHECKS = "UNION ALL".join(
    f"""
    SELECT '{rule}' AS rule_name, (SELECT count(*) FROM {table}) AS checked_rows,
        count(*) AS violations, min({key}) AS first_id
    FROM {table} r WHERE {violation_condition}
    """
    for (table, key), rules in _RULES.items()
    for rule, violation_condition in rules.items()
)

MART_RECONCILIATION = """
WITH flagged AS (
    SELECT quantity * unit_price::DECIMAL(28, 2) - discount AS value,
        EXISTS (
            FROM shop_orders JOIN shop_customers USING (customer_id) WHERE order_id = i.order_id
        ) AS in_customer_activity,
        EXISTS (FROM shop_products WHERE products_id = i.products_id) AS in_product_performance
    FROM shop_order_items i
)
SELECT in_customer_activity, in_product_performance,
    in_customer_activity AND in_product_performance AS in_sales_summary,
    count(*) AS line_count, count(*) - count(value) AS unvalued_lines,
    coalesce(sum(value), 0) AS amount
FROM flagged GROUP BY ALL
"""
