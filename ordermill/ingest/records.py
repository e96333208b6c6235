"""Parse feed lines. Fields are mapped by position, regardless of the file header.

Parsing requires no shuffle and also supports streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ordermill.functions.csv_text import split_record, unquote
from ordermill.functions.strict_casts import strict_cast
from ordermill.model import Entity
from ordermill.operators.frames import with_columns_no_pushdown
from ordermill.operators.keyed import get_latest_per_key

# A record's position in its feed, which determines the load order.
POSITION_COLUMNS = ("drop_date", "line_no")

# The first line of every file is its header.
IS_RECORD = "line_no <> 1"

# Validation error types, in the order they are checked.
WRONG_WIDTH = "wrong_width"
BAD_TYPE = "bad_type"
ORPHAN = "orphan"
ERROR_TYPES = (WRONG_WIDTH, BAD_TYPE, ORPHAN)


def split_lines(lines_df: DataFrame, entity: Entity) -> DataFrame:
    """Add `field_count` and the entity's columns as strings (null if the field count is wrong)."""
    expected_fields = len(entity.columns)
    split_df = with_columns_no_pushdown(lines_df, {"_fields": split_record("csv_text")})
    counted_df = split_df.selectExpr(
        *lines_df.columns,
        "size(_fields) AS field_count",
        f"IF(size(_fields) = {expected_fields}, _fields, NULL) AS _fields",
    )
    string_cols = [
        unquote(f"_fields[{i}]").alias(name) for i, name in enumerate(entity.columns)
    ]
    return counted_df.select(*lines_df.columns, "field_count", *string_cols)


def parse_lines(lines_df: DataFrame, entity: Entity) -> DataFrame:
    """Add the entity's typed columns and `fault`, which is null for a well-formed record."""
    casts = {
        field.name: strict_cast(field.name, field.dataType)
        for field in entity.typed_fields
    }
    any_invalid = " OR ".join(f"{name} IS NULL" for name in casts)
    return with_columns_no_pushdown(split_lines(lines_df, entity), casts).selectExpr(
        *lines_df.columns,
        *entity.columns,
        f"""CASE
            WHEN field_count <> {len(entity.columns)} THEN '{WRONG_WIDTH}'
            WHEN {any_invalid} THEN '{BAD_TYPE}'
        END AS fault""",
    )


def parse_records(feed: DataFrame, entity: Entity) -> DataFrame:
    """Apply `parse_lines` to all non-header lines."""
    return parse_lines(feed.where(IS_RECORD), entity)


def select_valid_records(parsed_df: DataFrame, entity: Entity) -> DataFrame:
    """Select the typed columns and position of records with no validation error."""
    return parsed_df.where(f"{IS_RECORD} AND fault IS NULL").select(
        *entity.columns, *POSITION_COLUMNS
    )


def parse_valid_records(feed: DataFrame, entity: Entity) -> DataFrame:
    """Parse a feed and return the records that pass field count and type validation."""
    return select_valid_records(parse_records(feed, entity), entity)


def number_valid_records(feed: DataFrame, entity: Entity) -> DataFrame:
    """Return well-formed records with a 1-based `record_no` per file; assumes no `line_no` gaps."""
    select_exprs = ["drop_date", "line_no - 1 AS record_no", *entity.columns]
    return parse_valid_records(feed, entity).selectExpr(*select_exprs)


def rejected(parsed_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the records that failed validation, in the quarantine table's schema."""
    return parsed_df.where(f"{IS_RECORD} AND fault IS NOT NULL").select(
        lit(entity.name).alias("entity"),
        *POSITION_COLUMNS,
        "csv_text",
        col("fault").alias("reason"),
    )


def get_latest_daily_records(records_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the latest record per key within each daily file."""
    return get_latest_per_key(records_df, [entity.key, "drop_date"], ["line_no"]).drop(
        "line_no"
    )
