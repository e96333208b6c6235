"""Small random shop datasets with frequent key collisions. All rows and errors are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from ordermill.model import DATE, ENTITIES, INTEGER, MONEY, TIMESTAMP, Entity

_KEY_CARDINALITIES = {
    "customer_id": 12,
    "products_id": 14,
    "order_id": 60,
    "order_item_id": 400,
}
_WORDS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "paid",
    "cancelled",
    "refunded",
    'x,"y"\n',
    "é",
    "😀",
    "￮",
]
_AMOUNTS = ["0", "1.5", "10.00", "-3.25", "99.99"]
_DAYS = [
    datetime(2025, month, day) for month in (1, 6, 9, 10, 12) for day in (1, 2, 30)
]
_DAYS += [datetime(2026, 1, day) for day in (1, 3, 5)]


def random_shop(seed: int) -> tuple[dict, dict]:
    """Generate a shop's tables and daily files in the format `write_data_folder` expects."""
    rng = random.Random(seed)
    tables = {entity: _random_table_rows(rng, entity) for entity in ENTITIES}
    files = {
        entity: {
            day: [_random_csv_record(rng, entity) for _ in range(rng.randrange(9))]
            for day in rng.sample(range(1, 10), 7)
        }
        for entity in ENTITIES
    }
    return tables, files


def _random_table_rows(rng: random.Random, entity: Entity) -> list[list]:
    """Generate rows for most keys, leaving a few new or unmatched. Other columns may be null."""
    value_fields = entity.schema.fields[1:]
    return [
        [
            f"k{i}",
            *(
                _value(rng, field) if rng.random() < 0.93 else None
                for field in value_fields
            ),
        ]
        for i in range(_KEY_CARDINALITIES[entity.key])
        if rng.random() < 0.85
    ]


def _random_csv_record(rng: random.Random, entity: Entity) -> str:
    """Generate a possibly malformed CSV record. Low key cardinality makes duplicate keys common."""
    values = [
        f"k{rng.randrange(12)}",
        *(_value(rng, field) for field in entity.schema.fields[1:]),
    ]
    record = ",".join('"' + value.replace('"', '""') + '"' for value in values)
    malformed = [record[:-1], record + ",", record.replace("0", "o")]
    return record if rng.random() < 0.95 else rng.choice(malformed)


def _value(rng: random.Random, field) -> str:
    if field.name in _KEY_CARDINALITIES:
        return f"k{int(_KEY_CARDINALITIES[field.name] * rng.random() ** 2)}"
    if field.dataType == TIMESTAMP:
        return str(rng.choice(_DAYS) + timedelta(minutes=30 * rng.randrange(4)))
    if field.dataType == DATE:
        return str(rng.choice(_DAYS).date())
    if field.dataType == INTEGER:
        return str(rng.randint(-1, 3))
    return rng.choice(_AMOUNTS if field.dataType == MONEY else _WORDS)
