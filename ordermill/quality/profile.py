"""Exact column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    get,
    length,
    lit,
    posexplode,
    when,
)

from ordermill.model import TEXT
from ordermill.operators.frames import union_all


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null, empty and distinct counts, top value count and max string length.

    All columns are counted in one scan and one shuffle. The result has one row per column, even if
    `df` is empty.
    """
    column_names = lit(df.columns)
    is_text = lit([field.dataType == TEXT for field in df.schema])
    string_values = array(*(col(name).cast("string") for name in df.columns))
    unpivoted_df = df.select(posexplode(string_values).alias("position", "value"))
    placeholder_df = df.sparkSession.range(len(df.columns), numPartitions=1).selectExpr(
        "CAST(id AS INT) AS position", "0L AS count"
    )
    return (
        union_all([unpivoted_df.groupBy("position", "value").count(), placeholder_df])
        .withColumn("length", when(get(is_text, "position"), length("value")))
        .groupBy(get(column_names, "position").alias("column_name"))
        .agg(
            F.sum("count").alias("row_count"),
            expr("sum(IF(value IS NULL, count, 0)) AS null_count"),
            expr("sum(IF(value = '', count, 0)) AS empty_count"),
            count("value").alias("distinct_count"),
            expr("max(IF(value IS NULL, 0, count)) AS top_value_count"),
            F.max("length").alias("max_length"),
        )
    )
