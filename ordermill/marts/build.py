"""Materialise marts in the warehouse.

By default a mart is built once and not updated when its sources change. With `refresh`, stale marts
are rebuilt; the sales and daily revenue marts are rebuilt incrementally, for the affected months
only. Updates are atomic: readers see either the old or the new version of a mart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ordermill.functions.money import TOTAL_TYPE
from ordermill.marts import definitions
from ordermill.marts.sales_months import (
    STORAGE_COLUMNS,
    stage_daily_revenue,
    stage_sales,
)
from ordermill.model import (
    CUSTOMERS,
    ENTITIES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Entity,
    Shop,
)
from ordermill.operators.frames import union_all
from ordermill.sinks.warehouse import Warehouse


@dataclass(frozen=True)
class Mart:
    """A materialised query over base tables or over an `upstream` mart.

    `control_column` is summed to give the control total used to validate a build.
    """

    name: str
    define: Callable[[Shop], DataFrame] | Callable[[DataFrame], DataFrame]
    control_column: str
    base_tables: tuple[Entity, ...] = ()
    upstream: Mart | None = None


SALES_SUMMARY = Mart(
    "sales_summary", definitions.sales_summary, "total_value", ENTITIES
)
CUSTOMER_ACTIVITY = Mart(
    "customer_activity",
    definitions.customer_activity,
    "total_spent",
    (CUSTOMERS, ORDERS, ORDER_ITEMS),
)
PRODUCT_PERFORMANCE = Mart(
    "product_performance",
    definitions.product_performance,
    "total_revenue",
    (PRODUCTS, ORDER_ITEMS),
)
DAILY_REVENUE = Mart(
    "daily_revenue", definitions.daily_revenue, "revenue", upstream=SALES_SUMMARY
)
TOP_CUSTOMERS = Mart(
    "top_customers", definitions.top_customers, "total_spent", upstream=SALES_SUMMARY
)
TOP_PRODUCTS = Mart(
    "top_products", definitions.top_products, "total_sold", upstream=SALES_SUMMARY
)

ANALYTICS_MARTS = (SALES_SUMMARY, CUSTOMER_ACTIVITY, PRODUCT_PERFORMANCE)
MARTS = (*ANALYTICS_MARTS, DAILY_REVENUE, TOP_CUSTOMERS, TOP_PRODUCTS)


def build_mart(warehouse: Warehouse, mart: Mart, refresh: bool = False) -> DataFrame:
    """Materialise `mart` if needed, building its upstream mart first, and return its rows."""
    table = warehouse.table(mart.name)
    if table.exists and not refresh:
        return read_mart(warehouse, mart)

    source = (
        build_mart(warehouse, mart.upstream, refresh)
        if mart.upstream
        else warehouse.shop()
    )
    if not is_current(warehouse, mart):
        versions = _get_source_versions(warehouse, mart)
        if mart is SALES_SUMMARY:
            warehouse.commit(stage_sales(warehouse, table, built_from=versions))
        elif mart is DAILY_REVENUE:
            sales = warehouse.table(SALES_SUMMARY.name)
            warehouse.commit(stage_daily_revenue(sales, table, built_from=versions))
        else:
            table.replace(mart.define(source), built_from=versions)
    return read_mart(warehouse, mart)


def read_mart(warehouse: Warehouse, mart: Mart) -> DataFrame:
    """Read a materialised mart, dropping its internal storage columns."""
    return warehouse.table(mart.name).read().drop(*STORAGE_COLUMNS)


def is_current(warehouse: Warehouse, mart: Mart) -> bool:
    """Return whether the mart exists and its base tables are unchanged since it was built.

    Seed rows are unversioned, so a mart built from them is never considered current.
    """
    if mart.upstream and not is_current(warehouse, mart.upstream):
        return False
    versions = _get_source_versions(warehouse, mart)
    return (
        all(versions.values())
        and warehouse.table(mart.name).notes.get("built_from") == versions
    )


def _get_source_versions(warehouse: Warehouse, mart: Mart) -> dict[str, int]:
    return warehouse.rows_versions(
        source.name for source in mart.base_tables or [mart.upstream]
    )


def build_in_sequence(
    warehouse: Warehouse, marts: Iterable[Mart], refresh: bool = False
) -> None:
    """Build marts sequentially, stopping at the first failure. A rerun keeps completed marts."""
    for mart in marts:
        build_mart(warehouse, mart, refresh)


def compute_control_totals(df: DataFrame, column: str | None) -> DataFrame:
    """Return one row with the row count and the sum of `column` (null if no column is given)."""
    total_expr = f"sum({column})" if column else "NULL"
    return df.selectExpr(
        "count(*) AS row_count", f"CAST({total_expr} AS {TOTAL_TYPE}) AS control_total"
    )


def compute_mart_totals(warehouse: Warehouse, marts: Iterable[Mart]) -> DataFrame:
    """Return the row count and control total of each materialised mart."""
    return union_all(
        compute_control_totals(
            warehouse.table(mart.name).read(), mart.control_column
        ).selectExpr(
            f"'{mart.name}' AS mart", "row_count", "control_total AS total_amount"
        )
        for mart in marts
    )
