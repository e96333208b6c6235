"""Column expressions for parsing and serializing records in the daily files' CSV dialect.

Fields are comma-delimited. A field that starts with a quote ends at its closing quote and may
contain commas, line breaks and escaped (doubled) quotes; elsewhere a quote is a literal character.
`from_csv` cannot validate this dialect: it repairs malformed quoting and hides the field count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, expr, lit, when
from pyspark.sql.types import StringType, StructType

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_OPEN_FIELD = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_OPEN_FIELD}"|(?!")[^,]*+)'


def split_record(text_col: str) -> Column:
    """Split a record into fields, keeping quotes. Empty, misquoted or non-UTF-8 text yields []."""
    return expr(rf"""CASE
            WHEN {text_col} = '' OR NOT is_valid_utf8({text_col}) THEN array()
            WHEN NOT contains({text_col}, '"') THEN split({text_col}, ',', -1)
            WHEN {text_col} RLIKE r'\A{_FIELD}(?:,{_FIELD})*+\z'
                THEN regexp_extract_all({text_col} || ',', r'\G({_FIELD}),', 1)
            ELSE array()
        END""")


def unquote(field_expr: str) -> Column:
    """Unquote and unescape a field from `split_record`, given as a SQL expression."""
    return expr(f"""IF(
            startswith({field_expr}, '"'),
            replace(substr({field_expr}, 2, length({field_expr}) - 2), '""', '"'),
            {field_expr}
        )""")


def ends_inside_quotes(line_col: str, starts_inside: bool) -> Column:
    """Check whether a quoted field is still open at the end of a physical line."""
    text = concat(lit('"'), line_col) if starts_inside else col(line_col)
    has_unclosed_quote = text.rlike(rf"\A(?:{_FIELD},)*+{_OPEN_FIELD}\z")
    return when(col(line_col).contains('"'), has_unclosed_quote).otherwise(
        starts_inside
    )


def render_record(schema: StructType) -> Column:
    """Serialize a row as a CSV record, quoting all strings so only nulls become empty fields."""
    field_exprs = (
        (
            f"""'"' || replace({field.name}, '"', '""') || '"' """
            if field.dataType == StringType()
            else f"string({field.name})"
        )
        for field in schema
    )
    return expr(f"array_join(array({', '.join(field_exprs)}), ',', '')")
