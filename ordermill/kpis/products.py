"""Product and category KPIs. Arguments are named after the fact table in `facts` they expect."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    isnull,
    lit,
    struct,
    trunc,
    when,
)

from ordermill.functions.calendar import (
    Period,
    is_in_days,
    month_from_number,
    month_number,
)
from ordermill.functions.money import safe_divide, sum_or_zero
from ordermill.operators.frames import fill_gaps, compute_subtotals, with_grand_total
from ordermill.operators.ordered import top_k, with_exclusive_running_sum

# Grouping sets for metrics by month and category.
GRAINS = {
    "month_category": ["month_start", "category"],
    "month": ["month_start"],
    "category": ["category"],
    "total": [],
}


def abc_classes(
    product_totals: DataFrame, a_share: float = 0.8, b_share: float = 0.95
) -> DataFrame:
    """Classify each product by the cumulative revenue share of the products ranked above it.

    The class is A if that share is below `a_share`, B if below `b_share`, and C otherwise. The
    comparison uses decimal arithmetic, so a share exactly on a threshold is not below it.
    """
    products = product_totals.select("products_id", "product_name", "revenue")
    ranked = with_exclusive_running_sum(
        products, "revenue", _revenue_sort_order(), "revenue_before"
    )
    return ranked.withColumn("total", ranked.select(F.sum("revenue")).scalar()).select(
        *ranked.columns,
        when(col("total") > 0, safe_divide("revenue_before", "total")).alias(
            "share_before"
        ),
        _abc_class(a_share, b_share).alias("abc_class"),
    )


def compute_abc_migration(
    product_months: DataFrame, a_share: float = 0.8, b_share: float = 0.95
) -> DataFrame:
    """Count product transitions between ABC classes from each quarter to the next.

    Each quarter is classified independently. A null class means the product had no sales in that
    quarter.
    """
    quarterly_revenue = (
        product_months.where("month_start IS NOT NULL")
        .groupBy("products_id", trunc("month_start", "quarter").alias("quarter_start"))
        .agg(F.sum("revenue").alias("revenue"))
    )
    ranked = with_exclusive_running_sum(
        quarterly_revenue,
        "revenue",
        _revenue_sort_order(),
        "revenue_before",
        keys=["quarter_start"],
    )
    quarter_totals = ranked.groupBy("quarter_start").agg(
        F.sum("revenue").alias("total")
    )
    classified = ranked.join(broadcast(quarter_totals), "quarter_start").select(
        "products_id",
        "quarter_start",
        "revenue",
        _abc_class(a_share, b_share).alias("abc_class"),
    )
    transitions = (
        _with_previous_period(classified, "quarter_start", months=3)
        .groupBy(
            "quarter_start",
            col("before.abc_class").alias("from_class"),
            col("now.abc_class").alias("to_class"),
        )
        .agg(count("*").alias("products"), sum_or_zero("now.revenue").alias("revenue"))
    )
    return _drop_last_period(transitions, "quarter_start")


def revenue_bridge(product_months: DataFrame) -> DataFrame:
    """Decompose the month-over-month revenue change into four additive components.

    Products that sold in only one of the two months are `started` or `stopped`. For the others,
    `volume_effect` is the change in units at the previous month's net price, and `price_effect` is
    the remainder. A product whose previous units sum to 0 has no price, so its entire change is
    attributed to volume. Every month from the first sale to the last has a row.
    """
    revenue_delta = (col("now.revenue") - col("before.revenue")).cast("double")
    units_delta = col("now.units") - col("before.units")
    volume_effect = coalesce(
        units_delta * safe_divide("before.revenue", "before.units"), revenue_delta
    )
    dated_sales = product_months.select(
        "products_id", "month_start", "revenue", "units"
    ).dropna()
    bridge = (
        _with_previous_period(dated_sales, "month_start", months=1)
        .groupBy(month_number("month_start").alias("month"))
        .agg(
            sum_or_zero("before.revenue").alias("previous_revenue"),
            sum_or_zero(when(isnull("before"), col("now.revenue"))).alias("started"),
            sum_or_zero(when(isnull("now"), -col("before.revenue"))).alias("stopped"),
            sum_or_zero(volume_effect).alias("volume_effect"),
            sum_or_zero(revenue_delta - volume_effect).alias("price_effect"),
            sum_or_zero("now.revenue").alias("revenue"),
        )
    )
    gap_filled = _drop_last_period(fill_gaps(bridge, "month"), "month")
    return gap_filled.select(
        month_from_number("month").alias("month_start"), *bridge.columns[1:]
    )


def get_top_products_by_revenue(product_totals: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` products by revenue."""
    top_products = top_k(product_totals, _revenue_sort_order(), k)
    return top_products.select(
        "place", "products_id", "product_name", "category", "revenue", "units"
    )


def category_performance(order_categories: DataFrame) -> DataFrame:
    """Return revenue, units and orders per category; an order counts in each of its categories."""
    categories = order_categories.groupBy("category").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("units").alias("units"),
        count("*").alias("order_count"),
    )
    return with_grand_total(categories, "revenue", "total").select(
        *categories.columns, safe_divide("revenue", "total").alias("revenue_share")
    )


def category_revenue_by_month(product_months: DataFrame) -> DataFrame:
    """Return each category's monthly revenue and its share of the month's total."""
    month_total = F.sum("revenue").over(Window.partitionBy("month_start"))
    return (
        product_months.where("month_start IS NOT NULL")
        .groupBy("category", "month_start")
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn("month_share", safe_divide("revenue", month_total))
    )


def pivot_category_revenue_by_month(
    product_months: DataFrame, period: Period
) -> DataFrame:
    """Pivot category revenue to one column per month of `period`, including months with no sales."""
    months = period.month_starts()
    month_cols = [
        expr(
            f"sum(IF(month_start = DATE '{month}', revenue, 0)) AS revenue_{month:%Y_%m}"
        )
        for month in months
    ]
    return (
        product_months.where(is_in_days("month_start", months))
        .groupBy("category")
        .agg(*month_cols, F.sum("revenue").alias("revenue_total"))
    )


def items_sold(product_months: DataFrame) -> DataFrame:
    """Return units sold and line counts at each of the `GRAINS`."""
    totals = product_months.groupBy("month_start", "category").agg(
        F.sum("units").alias("items_sold"), F.sum("line_count").alias("line_count")
    )
    return compute_subtotals(totals, "grain", GRAINS, ["items_sold", "line_count"])


def get_monthly_category_leaders(product_months: DataFrame, k: int = 3) -> DataFrame:
    """Return the top `k` products by revenue for each category and month."""
    dated_sales = product_months.where("month_start IS NOT NULL")
    top_products = top_k(
        dated_sales, _revenue_sort_order(), k, keys=["category", "month_start"]
    )
    return top_products.select(
        "category", "month_start", "place", "products_id", "product_name", "revenue"
    )


def _revenue_sort_order() -> list[Column]:
    return [desc("revenue"), asc("products_id")]


def _abc_class(a_share: float, b_share: float) -> Column:
    def is_below(threshold: float) -> Column:
        numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
        return expr(
            f"total > 0 AND revenue_before * {denominator} < total * {numerator}"
        )

    return when(is_below(a_share), "A").when(is_below(b_share), "B").otherwise("C")


def _with_previous_period(sales: DataFrame, period_col: str, months: int) -> DataFrame:
    """Pair each product's current (`now`) and previous (`before`) metrics; either may be null."""
    metrics = struct(
        *(name for name in sales.columns if name not in ("products_id", period_col))
    )
    is_previous = col("shift") > 0
    return (
        sales.withColumn("shift", explode(lit([0, months])))
        .groupBy("products_id", add_months(period_col, "shift").alias(period_col))
        .agg(
            F.max(when(is_previous, metrics)).alias("before"),
            F.max(when(~is_previous, metrics)).alias("now"),
        )
    )


def _drop_last_period(df: DataFrame, period_col: str) -> DataFrame:
    """Drop the period after the last sale.

    The input has only a few rows per period, so the unpartitioned window is cheap.
    """
    return (
        df.withColumn("is_last", expr(f"{period_col} = max({period_col}) OVER ()"))
        .where("NOT is_last")
        .drop("is_last")
    )
