"""CSV parsing and strict cast tests. All records are synthetic and deliberately corrupted."""

import itertools
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import posexplode

from ordermill.functions.csv_text import split_record, unquote
from ordermill.functions.strict_casts import strict_cast
from ordermill.model import DATE, INTEGER, MONEY, TIMESTAMP


def reference_split(record: str) -> list[str]:
    fields, state = [""], "start"
    for char in record:
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += char.strip('"')
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif state == "closed" and char != '"':
            return []
        elif state == "start" and char == '"':
            state = "quoted"
        else:
            state = "quoted" if state == "closed" else "plain"
            fields[-1] += char
    return fields if record and state != "quoted" else []


def split_in_spark(spark, records: list[str]) -> dict[str, list[str]]:
    fields_df = (
        spark.createDataFrame(pa.table({"n": range(len(records)), "text": records}))
        .select("n", posexplode(split_record("text")).alias("position", "field"))
        .select("n", "position", unquote("field"))
    )
    fields_by_record = {record: [] for record in records}
    for record_index, _, field in sorted(fields_df.collect()):
        fields_by_record[records[record_index]].append(field)
    return fields_by_record


def test_split_matches_reference_parser_for_all_short_records(spark):
    records = [
        "".join(chars)
        for n in range(7)
        for chars in itertools.product('a,"\n\\', repeat=n)
    ]
    assert split_in_spark(spark, records) == {
        record: reference_split(record) for record in records
    }


def test_split_handles_very_long_fields_and_records(spark):
    records = ['"' + 'x""' * 200_000 + '",end', '"q",' * 50_000]
    assert split_in_spark(spark, records) == {
        record: reference_split(record) for record in records
    }


@pytest.mark.parametrize(
    ("data_type", "valid", "invalid"),
    [
        (
            DATE,
            {
                " 2024-02-29 ": date(2024, 2, 29),
                "0001-01-01": date.min,
                "9999-12-31": date.max,
            },
            [
                "",
                "2025-02-29",
                "2025-11",
                "2025-1-01",
                "0000-01-01",
                "\t2025-01-01",
                "2025-01-01\n",
            ],
        ),
        (
            TIMESTAMP,
            {
                "2025-09-07 00:30:00": datetime(2025, 9, 7, 0, 30),
                "2025-01-01 23:59:59.5": datetime(2025, 1, 1, 23, 59, 59, 500_000),
            },
            [
                "2025-01-01",
                "2025-01-01 23:59:60",
                "2025-01-01 10:00:00.",
                "2025-01-01 10:00:00Z",
            ],
        ),
        (
            INTEGER,
            {"+0007": 7, "-2147483648": -(2**31), "0" * 30 + "1": 1},
            ["", "2.0", "2147483648", "1e3", "- 1", "٣"],
        ),
        (
            MONEY,
            {"-0.5": Decimal("-0.50"), "9" * 16 + ".99": Decimal("9" * 16 + ".99")},
            ["", "7.125", "12,50", ".5", "5.", "1" * 17, "NaN", "1e2"],
        ),
    ],
)
def test_strict_cast_accepts_only_exact_formats(spark, data_type, valid, invalid):
    texts_df = spark.createDataFrame(pa.table({"text": [*valid, *invalid]}))
    actual = dict(texts_df.select("text", strict_cast("text", data_type)).collect())
    assert actual == valid | dict.fromkeys(invalid)
