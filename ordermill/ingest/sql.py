"""Reference DuckDB SQL for the load jobs and feed reports, used as expected results in tests."""

from __future__ import annotations

from ordermill.model import DATE, ENTITIES, INTEGER, MONEY, TIMESTAMP, Entity

_FIELD = '("(?:[^"]|"")*"|[^",][^,]*|)'
_DAY = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPES = {
    DATE: ("DATE", _DAY),
    TIMESTAMP: (
        "TIMESTAMP",
        _DAY + " ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]{1,6})?",
    ),
    INTEGER: ("INTEGER", "[+-]?[0-9]+"),
    MONEY: ("DECIMAL(18, 2)", "[+-]?[0-9]{1,16}([.][0-9]{1,2})?"),
}


def _build_feed_ctes(entity: Entity) -> str:
    """Build the `<entity>_fields`, `_records` (typed, with `fault`) and `_good` (valid) CTEs."""
    name, columns = entity.name, []
    for position, field in enumerate(entity.schema, start=1):
        value_expr = f"fields[{position}]"
        if field.dataType in _TYPES:
            sql_type, pattern = _TYPES[field.dataType]
            trimmed = f"trim({value_expr}, ' ')"
            is_valid = f"regexp_full_match({trimmed}, '{pattern}') AND {trimmed} NOT LIKE '0000-%'"
            value_expr = (
                f"CASE WHEN {is_valid} THEN try_cast({trimmed} AS {sql_type}) END"
            )
        columns.append(f"{value_expr} AS {field.name}")
    has_type_error = " OR ".join(
        f"{field.name} IS NULL" for field in entity.typed_fields
    )
    return f"""
{name}_fields AS (
    SELECT drop_date, line_no,
        CASE WHEN csv_text <> '' AND regexp_full_match(csv_text, '{_FIELD}(,{_FIELD})*')
            THEN [
                CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
                FOR f IN regexp_extract_all(csv_text || ',', '{_FIELD},', 1)
            ]
            ELSE []
        END AS fields
    FROM raw_{name} WHERE line_no <> 1
),
{name}_records AS (
    SELECT drop_date, line_no, {", ".join(columns)},
        CASE WHEN len(fields) <> {len(columns)} THEN 'wrong_width' WHEN {has_type_error} THEN 'bad_type'
        END AS fault
    FROM {name}_fields
),
{name}_good AS (SELECT * EXCLUDE (fault) FROM {name}_records WHERE fault IS NULL)"""


def _build_load_ctes(entity: Entity, accept_clause: str) -> str:
    """Build the `<entity>_checked` (orphans flagged), `_accepted` and `loaded_<entity>` CTEs."""
    name = entity.name
    columns = ", ".join(entity.columns)
    orphan_conditions = [
        f"""NOT EXISTS (SELECT 1 FROM shop_{parent.name} p WHERE p.{parent.key} = r.{parent.key})
        AND NOT EXISTS (
            SELECT 1 FROM {parent.name}_accepted p
            WHERE p.{parent.key} = r.{parent.key} AND p.drop_date <= r.drop_date
        )"""
        for parent in entity.parents
    ]
    return f"""
{name}_checked AS (
    SELECT * REPLACE (
        coalesce(fault, CASE WHEN {" OR ".join(orphan_conditions) or "false"} THEN 'orphan' END)
        AS fault
    )
    FROM {name}_records r
),
{name}_accepted AS (SELECT * EXCLUDE (fault) FROM {name}_checked {accept_clause}),
loaded_{name} AS (
    SELECT {columns} FROM (FROM shop_{name} UNION ALL BY NAME FROM {name}_accepted)
    QUALIFY row_number() OVER (
        PARTITION BY {entity.key} ORDER BY drop_date DESC NULLS LAST, line_no DESC
    ) = 1
)"""


def _build_retry_ctes(entity: Entity, accept_clause: str) -> str:
    """Build the `<entity>_rechecked` (rejected records, revalidated) and `_in_the_end` CTEs."""
    name = entity.name
    orphan_conditions = [
        f"{parent.key} NOT IN ("
        f"SELECT {parent.key} FROM shop_{parent.name} "
        f"UNION SELECT {parent.key} FROM {parent.name}_in_the_end)"
        for parent in entity.parents
    ]
    return f"""
{name}_rechecked AS (
    SELECT * REPLACE (
        coalesce(fault, CASE WHEN {" OR ".join(orphan_conditions) or "false"} THEN 'orphan' END)
        AS fault
    )
    FROM {name}_records ANTI JOIN {name}_accepted USING (drop_date, line_no)
),
{name}_in_the_end AS (
    FROM {name}_accepted UNION ALL (SELECT * EXCLUDE (fault) FROM {name}_rechecked {accept_clause})
)"""


def _union_over_feeds(template: str) -> str:
    """Format `template` with each feed's name, key, width and columns, and union the results."""
    return "\nUNION ALL\n".join(
        template.format(
            name=e.name, key=e.key, width=len(e.columns), columns=", ".join(e.columns)
        )
        for e in ENTITIES
    )


_FILE_IS_CLEAN = "QUALIFY count(fault) OVER (PARTITION BY drop_date) = 0"
_RECORD_IS_CLEAN = "WHERE fault IS NULL"

FEEDS = ",".join(_build_feed_ctes(entity) for entity in ENTITIES)
LOADS = ",".join(
    [FEEDS, *(_build_load_ctes(entity, _FILE_IS_CLEAN) for entity in ENTITIES)]
)
LENIENT_LOADS = ",".join(
    [FEEDS, *(_build_load_ctes(e, _RECORD_IS_CLEAN) for e in ENTITIES)]
)
_RETRIES = ",".join([LOADS, *(_build_retry_ctes(e, _FILE_IS_CLEAN) for e in ENTITIES)])
_RELEASES = ",".join(
    [LENIENT_LOADS, *(_build_retry_ctes(e, _RECORD_IS_CLEAN) for e in ENTITIES)]
)

_VERDICT = """count(line_no) AS records,
    count(*) FILTER (fault = 'wrong_width') AS wrong_width,
    count(*) FILTER (fault = 'bad_type') AS bad_type,
    count(*) FILTER (fault = 'orphan') AS orphans,
    count(fault) = 0 AS accepted"""

LOAD_CUSTOMERS = f"WITH {LOADS} FROM loaded_customers"
LOAD_PRODUCTS = f"WITH {LOADS} FROM loaded_products"
LOAD_ORDERS = f"WITH {LOADS} FROM loaded_orders"
LOAD_ORDER_ITEMS = f"WITH {LOADS} FROM loaded_order_items"

FIRST_LOAD_PRODUCTS = f"""
WITH {LOADS}
SELECT products_id, sku, name, category, price FROM products_accepted
QUALIFY row_number() OVER (PARTITION BY products_id ORDER BY drop_date DESC, line_no DESC) = 1
"""

LOAD_WITH_QUARANTINE = f"WITH {LENIENT_LOADS}" + _union_over_feeds("""
SELECT '{name}' AS entity, drop_date, line_no,
    coalesce(fault, if(
        row_number() OVER (PARTITION BY {key}, fault ORDER BY drop_date DESC, line_no DESC) = 1,
        'applied',
        'superseded'
    )) AS outcome
FROM {name}_checked""")

RELEASE_QUARANTINED_RECORDS = f"WITH {_RELEASES}" + _union_over_feeds("""
SELECT '{name}' AS entity, drop_date, line_no,
    coalesce(fault, if(is_last, 'applied', 'superseded')) AS outcome
FROM {name}_rechecked LEFT JOIN (
    SELECT drop_date, line_no,
        row_number() OVER (PARTITION BY {key} ORDER BY drop_date DESC, line_no DESC) = 1 AS is_last
    FROM {name}_in_the_end
) USING (drop_date, line_no)""")

FILE_LOAD_AUDIT = f"WITH {LOADS}" + _union_over_feeds(f"""
SELECT '{{name}}' AS entity, drop_date, {_VERDICT}
FROM (SELECT DISTINCT drop_date FROM raw_{{name}}) LEFT JOIN {{name}}_checked USING (drop_date)
GROUP BY drop_date""")

RETRY_REFUSED_FILES = f"WITH {_RETRIES}" + _union_over_feeds(
    f"""
SELECT '{{name}}' AS entity, drop_date, {_VERDICT} FROM {{name}}_rechecked GROUP BY drop_date"""
)

PARSE_CUSTOMER_FILES = f"""
WITH {FEEDS}
SELECT drop_date, line_no, len(fields)::INTEGER AS field_count, f[1] AS customer_id, f[2] AS name,
    f[3] AS email, f[4] AS signup_date, f[5] AS country, f[6] AS state, f[7] AS city
FROM (SELECT *, CASE WHEN len(fields) = 7 THEN fields END AS f FROM customers_fields)
"""

RECORD_WIDTH_ERRORS = f"WITH {FEEDS}" + _union_over_feeds("""
SELECT '{name}' AS entity, drop_date, line_no, {width} AS expected_fields,
    len(fields)::INTEGER AS found_fields
FROM {name}_fields WHERE len(fields) <> {width}""")

TYPED_FIELD_ERRORS = f"WITH {FEEDS}" + "UNION ALL".join(f"""
    SELECT '{entity.name}' AS entity, drop_date, line_no, '{field.name}' AS column_name,
        fields[{entity.columns.index(field.name) + 1}] AS field_text
    FROM {entity.name}_fields JOIN {entity.name}_records USING (drop_date, line_no)
    WHERE fault = 'bad_type' AND {field.name} IS NULL
    """ for entity in ENTITIES for field in entity.typed_fields)

REPEATED_FILE_KEYS = f"WITH {FEEDS}" + _union_over_feeds("""
SELECT '{name}' AS entity, drop_date, {key} AS record_key, count(*) AS records,
    count(DISTINCT ({columns})) AS versions, max(line_no) AS winning_line_no
FROM {name}_good GROUP BY drop_date, {key} HAVING count(*) > 1""")

ORPHAN_REFERENCES = f"WITH {FEEDS}" + "UNION ALL".join(f"""
    SELECT '{child.name}' AS entity, drop_date, line_no, '{parent.key}' AS column_name,
        {parent.key} AS missing_id,
        (SELECT min(drop_date) FROM {parent.name}_good WHERE {parent.key} = r.{parent.key})
            AS arrives_on
    FROM {child.name}_good r ANTI JOIN shop_{parent.name} USING ({parent.key})
    WHERE arrives_on IS NULL OR arrives_on > drop_date
    """ for child in ENTITIES for parent in child.parents)

LATEST_ITEM_RECORDS = f"""
WITH {FEEDS}
SELECT order_item_id, order_id, products_id, quantity, unit_price, discount, drop_date, line_no,
    count(*) OVER (PARTITION BY order_item_id) AS records
FROM order_items_good
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY drop_date DESC, line_no DESC) = 1
"""
