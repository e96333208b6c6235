"""The tables behind the three dashboard pages: revenue, customers and products."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, trunc

from ordermill.functions.calendar import Period
from ordermill.kpis import customers, facts, products, revenue
from ordermill.marts.build import SALES_SUMMARY, is_current
from ordermill.marts.sales_months import read_sales_for_period
from ordermill.model import Shop
from ordermill.session import run_in_parallel, materialize
from ordermill.sinks.catalog import Snapshot
from ordermill.sinks.warehouse import Warehouse


@dataclass(frozen=True)
class _SalesFacts:
    """Fact tables for a reporting period. `all_tickets` also includes dated orders outside it."""

    period: Period
    shop: Shop
    all_tickets: DataFrame
    order_categories: DataFrame
    product_months: DataFrame

    @classmethod
    def of(cls, warehouse: Warehouse, period: Period) -> _SalesFacts:
        """Build the facts from the sales mart if it is up to date, or else from the base tables."""
        shop = warehouse.shop()
        if is_current(warehouse, SALES_SUMMARY):
            mart = warehouse.table(SALES_SUMMARY.name)
            period_sales_df = read_sales_for_period(mart, period)
            fact_dfs = {
                "all_tickets": facts.tickets_from_mart(
                    read_sales_for_period(mart, Period())
                ),
                "order_categories": facts.order_categories_from_mart(period_sales_df),
                "product_months": facts.product_months_from_mart(period_sales_df),
            }
        else:
            tickets_df = facts.tickets(shop.within(Period()))
            fact_dfs = {
                "all_tickets": tickets_df.drop("status", "payment_method"),
                "order_categories": facts.order_categories(shop.within(period)),
                "product_months": facts.product_months(shop.within(period)),
            }
        materialized = run_in_parallel(
            warehouse.spark, lambda name: materialize(fact_dfs[name]), fact_dfs
        )
        return cls(period, shop.within(period), **materialized)

    @property
    def history(self) -> DataFrame:
        """Order-level facts up to the end of the period."""
        return self.all_tickets.where(f"day <= DATE '{self.period.last_day}'")

    @property
    def tickets(self) -> DataFrame:
        return self.shown(self.history, "day")

    @property
    def product_totals(self) -> DataFrame:
        return facts.roll_up_product_months(self.product_months)

    def shown(
        self, df: DataFrame, start_col: str, unit: str | None = None
    ) -> DataFrame:
        """Filter to rows whose day, month or quarter starting on `start_col` overlaps the period."""
        first_day = lit(str(self.period.first_day)).cast("date")
        last_day = lit(str(self.period.last_day)).cast("date")
        lower_bound = trunc(first_day, unit) if unit else first_day
        return df.where(col(start_col).between(lower_bound, last_day))


_METRIC_BUILDERS: dict[str, Callable[[_SalesFacts], DataFrame]] = {
    "revenue_overview": lambda s: revenue.compute_overview(s.tickets),
    "monthly_growth": lambda s: s.shown(
        revenue.monthly_growth(s.history), "month_start", "month"
    ),
    "quarterly_growth": lambda s: s.shown(
        revenue.quarterly_growth(s.history), "quarter_start", "quarter"
    ),
    "rolling_trend": lambda s: s.shown(revenue.rolling_trend(s.history), "day"),
    "revenue_by_status": lambda s: revenue.aggregate_by_status_and_payment(
        s.tickets.join(s.shop.orders, "order_id")
    ),
    "revenue_by_geography": lambda s: revenue.aggregate_by_geography(
        s.tickets, s.shop.customers
    ),
    "category_performance": lambda s: products.category_performance(s.order_categories),
    "acquisition": lambda s: s.shown(
        customers.acquisition(s.history, s.shop.customers), "month_start", "month"
    ),
    "cohort_retention": lambda s: s.shown(
        customers.cohort_retention(s.history), "cohort_month", "month"
    ),
    "monthly_churn": lambda s: s.shown(
        customers.monthly_churn(s.all_tickets), "month_start", "month"
    ),
    "value_bands": lambda s: customers.value_bands(s.tickets),
    "biggest_spenders": lambda s: customers.biggest_spenders(
        s.tickets, s.shop.customers
    ),
    "abc_classes": lambda s: products.abc_classes(s.product_totals),
    "top_products": lambda s: products.get_top_products_by_revenue(s.product_totals),
    "category_by_month": lambda s: products.category_revenue_by_month(s.product_months),
    "items_sold": lambda s: products.items_sold(s.product_months),
}

DASHBOARD_TABLES = {
    f"dashboard_{name}": builder for name, builder in _METRIC_BUILDERS.items()
}


def publish_dashboard(warehouse: Warehouse, period: Period) -> list[str]:
    """Overwrite every dashboard table with its metrics for `period`, and return the table names.

    Sales are aggregated once per grain and reused by all metrics. Growth, acquisition and cohort
    metrics also use sales before the period, and churn uses later sales to detect returning
    customers. The tables are committed atomically, so no page mixes results from different runs.
    """
    sales_facts = _SalesFacts.of(warehouse, period)
    date_range = [str(period.first_day), str(period.last_day)]

    def stage_table(name: str) -> Snapshot:
        return warehouse.table(name).stage_replacement(
            DASHBOARD_TABLES[name](sales_facts), period=date_range
        )

    snapshots = run_in_parallel(warehouse.spark, stage_table, DASHBOARD_TABLES).values()
    warehouse.commit(*snapshots)
    return [snapshot.name for snapshot in snapshots]
