"""Drop folder reader tests. All input files are synthetic, and some are deliberately corrupted."""

import gzip
import random
from datetime import date

import pytest

from ordermill.ingest.vetting import FileValidationResult, validate_feed
from ordermill.model import CUSTOMERS
from ordermill.sources import drop_folder
from ordermill.sources.drop_folder import read_drop_folder
from tests.support import assert_same_rows, settings

DAY = date(2026, 1, 5)

FIELDS = [
    "plain",
    "",
    '15" screen',
    '"a,b"',
    '"two\nlines"',
    '"\n\n""\n,"',
    '"\r\n"',
    "é😀\\",
]


def random_records(count: int) -> list[str]:
    rng = random.Random(count)
    records = [",".join(rng.choices(FIELDS, k=rng.randint(1, 4))) for _ in range(count)]
    return [
        "a,header",
        *records,
        '"' + "one field over many splits\n" * 60 + '"',
        "last",
    ]


@pytest.mark.parametrize("split_bytes", ["128m", "257"])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_records_and_line_numbers_are_independent_of_split_size(
    spark, tmp_path, split_bytes, line_end
):
    records = random_records(400)
    (tmp_path / f"orders-{DAY}.csv").write_bytes(
        (line_end.join(records) + line_end).encode()
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        result = read_drop_folder(spark, str(tmp_path)).collect()
    assert_same_rows(
        result, [(DAY, n, text) for n, text in enumerate(records, start=1)]
    )


def test_part_files_for_same_day_are_read_as_one_file(spark, tmp_path):
    for day in ("2026-01-05", "2026-01-06"):
        (tmp_path / "2020-01-01" / day).mkdir(parents=True)
        (tmp_path / "2020-01-01" / day / "part-1.csv").write_text("header\na\nb\n")
        (tmp_path / "2020-01-01" / day / "part-2.csv").write_text("header only")
        (tmp_path / "2020-01-01" / day / "part-3.csv.gz").write_bytes(
            gzip.compress(b'"h\nh"\nc')
        )
    expected = [
        (date(2026, 1, day), n, text)
        for day in (5, 6)
        for n, text in enumerate(["header", "a", "b", "c"], start=1)
    ]
    assert_same_rows(read_drop_folder(spark, str(tmp_path)).collect(), expected)


def test_undated_path_requires_explicit_date(spark, tmp_path):
    (tmp_path / "orders.csv").write_text('header\n"never closed\nrest')
    result = read_drop_folder(spark, str(tmp_path / "orders.csv"), DAY).collect()
    assert_same_rows(result, [(DAY, 1, "header"), (DAY, 2, '"never closed\nrest')])
    with pytest.raises(Exception, match="no date in the path"):
        read_drop_folder(spark, str(tmp_path)).collect()


def test_open_quote_past_max_record_size_rejects_only_affected_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(drop_folder, "MAX_RECORD_BYTES", 1000)
    valid_record = "c1,,,2026-01-05,,,\n"
    padding = "a,b,c\n" * 1000
    files = [
        f'header\n{valid_record}"open\n{padding}',
        f'header\nc2,"closed much later\n{padding}",,2026-01-05,,,\n{valid_record}',
        f'"header\n{padding}',
        f"header\n{valid_record}",
    ]
    for day, text in enumerate(files, start=1):
        (tmp_path / f"2026-01-0{day}.csv").write_text(text)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        results = validate_feed(
            read_drop_folder(spark, str(tmp_path)), CUSTOMERS
        ).verdicts
    assert [result.counts[:2] for result in results.values()] == [
        (2, 1),
        (2, 1),
        (1, 1),
        (1, 0),
    ]


@pytest.mark.parametrize("record", ["{},plain", '{},"two\nlines"'])
def test_no_records_are_lost_when_split_size_changes_mid_read(spark, tmp_path, record):
    """Spark sizes splits by the number of cores, which changes when an executor is lost."""
    records = [record.format(i) for i in range(200)]
    (tmp_path / "2026-01-01.csv").write_text("\n".join(records))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        feed = read_drop_folder(spark, str(tmp_path))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        result = feed.select("line_no", "csv_text").collect()
    assert sorted(result) == list(enumerate(records, start=1))


def test_files_for_skipped_days_are_not_read(spark, tmp_path):
    (tmp_path / "2026-01-04.csv.gz").write_text("not gzip, so reading it would fail")
    (tmp_path / "2026-01-05-a.csv").write_text("header\na\n")
    (tmp_path / "2026-01-05-b.csv").write_text("header\nb\nc\n")
    result = read_drop_folder(
        spark, str(tmp_path), skip_days=[date(2026, 1, 4)]
    ).collect()
    assert_same_rows(
        result, [(DAY, n, text) for n, text in enumerate(["header", *"abc"], start=1)]
    )
    assert read_drop_folder(spark, str(tmp_path), DAY, skip_days=[DAY]).isEmpty()


@pytest.mark.parametrize(("encoding", "unreadable"), [("utf-8-sig", 0), ("latin-1", 2)])
def test_non_utf8_text_is_rejected_instead_of_corrupted(
    spark, tmp_path, encoding, unreadable
):
    records = ["header", 'c1,"João\n",,2026-01-05,,,', "c2,,,2026-01-05,,,Maringá", ""]
    (tmp_path / "customers.csv").write_bytes("\r\n".join(records).encode(encoding))
    results = validate_feed(
        read_drop_folder(spark, str(tmp_path), DAY), CUSTOMERS
    ).verdicts
    assert results == {
        DAY: FileValidationResult(
            records=2, wrong_width=unreadable, bad_type=0, orphans=0
        )
    }
