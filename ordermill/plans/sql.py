"""DuckDB reference queries that the tests use to verify the job reports."""

from __future__ import annotations

from ordermill.marts.sql import LOADED_MARTS
from ordermill.model import ENTITIES, MONEY, ORDERS, TEXT, Entity

DAILY_WAREHOUSE_RUN = f"""
WITH {LOADED_MARTS},
faults AS (
    SELECT 'customers' AS table_name, drop_date, fault FROM customers_checked
    UNION ALL SELECT 'products', drop_date, fault FROM products_checked
    UNION ALL SELECT 'orders', drop_date, fault FROM orders_checked
    UNION ALL SELECT 'order_items', drop_date, fault FROM order_items_checked
),
totals (table_name, is_loaded, row_count, total) AS (
    SELECT 'customers', true, count(*), NULL::DECIMAL(38, 2) FROM loaded_customers
    UNION ALL SELECT 'products', true, count(*), sum(price) FROM loaded_products
    UNION ALL SELECT 'orders', true, count(*), NULL FROM loaded_orders
    UNION ALL SELECT 'order_items', true, count(*), sum(quantity)::BIGINT FROM loaded_order_items
    UNION ALL SELECT 'sales_summary', false, count(*), sum(total_value) FROM loaded_sales_summary
    UNION ALL SELECT 'customer_activity', false, count(*), sum(total_spent)
        FROM loaded_customer_activity
    UNION ALL SELECT 'product_performance', false, count(*), sum(total_revenue)
        FROM loaded_product_performance
    UNION ALL SELECT 'daily_revenue', false, count(*), sum(revenue) FROM loaded_daily_revenue
    UNION ALL SELECT 'top_customers', false, count(*), sum(total_spent) FROM loaded_top_customers
    UNION ALL SELECT 'top_products', false, count(*), sum(total_sold)::BIGINT
        FROM loaded_top_products
)
SELECT table_name, row_count,
    CASE WHEN is_loaded THEN (
        SELECT count(DISTINCT drop_date) FROM faults
        WHERE faults.table_name = totals.table_name AND fault IS NOT NULL
    ) END AS refused_files,
    total::DECIMAL(38, 2) AS control_total
FROM totals
"""


def _total(template: str, columns: list[str]) -> str:
    """Return SQL that sums the `template` expression over all rows and `columns`, or 0 if empty."""
    return " + ".join(
        ["0", *(f"coalesce(sum({template.format(name)}), 0)" for name in columns)]
    )


def _content_totals(entity: Entity) -> str:
    return f"""
        ({_total("length({})", entity.columns_of(TEXT))})::BIGINT AS text_chars,
        ({_total("{}", entity.columns_of(MONEY))})::DECIMAL(38, 2) AS money_total"""


_IS_BLANK = "(coalesce({}::VARCHAR, '') = '')::INTEGER"

EXPORT_TABLES = "UNION ALL".join(f"""
    SELECT '{entity.name}' AS table_name, unnest(['parquet', 'csv']) AS file_format,
        count(*) AS row_count,
        ({_total(_IS_BLANK, entity.columns)})::BIGINT AS blank_cells,
        {_content_totals(entity)},
        {"max(order_date)" if entity is ORDERS else "NULL::TIMESTAMP"} AS latest_time
    FROM shop_{entity.name}
    """ for entity in ENTITIES)

APPEND_TO_DATABASE = "UNION ALL".join(f"""
    SELECT '{entity.name}' AS table_name, count(*) AS row_count,
        ({_total("({} IS NULL)::INTEGER", entity.columns)})::BIGINT AS null_cells,
        {_content_totals(entity)}
    FROM shop_{entity.name}
    """ for entity in ENTITIES)
