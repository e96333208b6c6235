"""Daily revenue forecasts by category."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    expr,
    get,
    greatest,
    lit,
    map_from_entries,
    percentile,
    sequence,
    sort_array,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from ordermill.session import materialize

# The full history is used, with weights that decay exponentially at these half-lives.
_LEVEL_HALF_LIFE_DAYS = 28
_SEASONALITY_HALF_LIFE_DAYS = 182

# Daily revenue is clipped between zero and this quantile of the category's days with sales.
_CAP_QUANTILE = 0.8

# Additive smoothing for each weekday's line count, so that sparse history gives flat seasonality.
_PRIOR_LINES = 0.4


def forecast_revenue(
    order_categories: DataFrame, cutoff: date, horizon_days: int = 28
) -> DataFrame:
    """Return forecast and actual daily revenue per category for the `horizon_days` from `cutoff`.

    The forecast is the category's level times the shop-wide weekly seasonality. The level is the
    exponentially weighted mean of deseasonalised daily revenue, including days without sales, so a
    category that rarely sells gets a small non-zero forecast. Both factors are robust to an
    outlier day.
    """
    day_offset = datediff("day", lit(cutoff))
    daily_sales = materialize(
        order_categories.groupBy("category", "day").agg(
            F.sum("revenue").alias("revenue"), F.sum("line_count").alias("lines")
        )
    )
    seasonality = _weekly_seasonality(daily_sales.where(day_offset < 0), day_offset)

    # Both collected lists are bounded: they hold at most one entry per calendar day.
    deseasonalized = when(
        day_offset < 0, greatest(col("revenue") / seasonality, lit(0.0))
    )
    decay_weight = F.pow(0.5, -day_offset / _LEVEL_HALF_LIFE_DAYS)
    history_entry = when(
        day_offset < 0,
        struct("day", deseasonalized.alias("revenue"), decay_weight.alias("weight")),
    )
    actual_entry = when(
        day_offset.between(0, horizon_days - 1), struct("day", "revenue")
    )
    revenue_cap = _decay_weighted_quantile(
        deseasonalized, _CAP_QUANTILE, day_offset, _LEVEL_HALF_LIFE_DAYS
    )
    weighted_sum = "aggregate(past, 0D, (total, day) -> total + day.weight * least(day.revenue, ceiling))"
    daily_decay = 0.5 ** (1 / _LEVEL_HALF_LIFE_DAYS)
    total_weight = (
        daily_decay * (1 - F.pow(daily_decay, -col("first_sale"))) / (1 - daily_decay)
    )
    category_levels = (
        daily_sales.groupBy("category")
        .agg(
            F.min(day_offset).alias("first_sale"),
            sort_array(collect_list(history_entry)).alias("past"),
            revenue_cap.alias("ceiling"),
            map_from_entries(collect_list(actual_entry)).alias("actual"),
        )
        .where("first_sale < 0")
        .withColumn("level", expr(weighted_sum) / total_weight)
    )
    forecast_offsets = sequence(lit(0), lit(horizon_days - 1))
    return (
        category_levels.withColumn("step", explode(forecast_offsets))
        .withColumn("day", date_add(lit(cutoff), "step"))
        .select(
            "category",
            "day",
            zeroifnull(try_element_at("actual", "day")).alias("actual_revenue"),
            (col("level") * seasonality).alias("forecast_revenue"),
        )
    )


def _decay_weighted_quantile(
    value: Column, quantile: float, day_offset: Column, half_life: int
) -> Column:
    """Return a quantile of `value` with exponentially decaying weights.

    Spark requires integer weights; they are rounded up so that no day gets zero weight.
    """
    weight = ceil(1e6 * F.pow(0.5, F.abs(day_offset) / half_life))
    return percentile(value, lit(quantile), zeroifnull(weight))


def _weekly_seasonality(daily_sales: DataFrame, day_offset: Column) -> Column:
    """Return the seasonal index of `day`: its weekday's median line count relative to average."""
    daily_lines = daily_sales.groupBy("day").agg(F.sum("lines").alias("lines"))
    lines_by_weekday = (
        when(F.weekday("day") == weekday, col("lines")) for weekday in range(7)
    )
    medians = (
        _decay_weighted_quantile(lines, 0.5, day_offset, _SEASONALITY_HALF_LIFE_DAYS)
        for lines in lines_by_weekday
    )
    smoothed_medians = [
        (n or 0) + _PRIOR_LINES for n in daily_lines.select(*medians).first()
    ]
    return get(
        lit([7 * n / sum(smoothed_medians) for n in smoothed_medians]), F.weekday("day")
    )
