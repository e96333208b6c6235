"""End-to-end CLI tests. All input files are synthetic, and some are deliberately malformed."""

import uuid
from decimal import Decimal

import pytest

from ordermill.cli import main, discover_queries
from ordermill.model import CUSTOMERS, ENTITIES
from ordermill.sinks.database import get_configured_database
from ordermill.sinks.exports import Export
from ordermill.sinks.warehouse import Warehouse
from tests.support import collect_sorted_rows

FIRST_DAY = {
    "customers": 'c1,"Ana, Ltd",ana@shop.example,2025-01-01,Verde,KA,Porto',
    "products": "p1,S-1,Mug,Home,10",
    "orders": "o1,c1,2026-01-01 10:00:00,paid,pix",
    "order_items": "i1,o1,p1,2,10,0.5",
}
ORDER_ITEM_RECORD = "i1,o1,p1,3,10,0"


@pytest.fixture
def ordermill(spark, tmp_path):
    """Provide a function that runs a CLI command and returns its report rows."""

    def run_command(*args):
        report_path = str(tmp_path / uuid.uuid4().hex)
        main([*map(str, args), "--output", report_path])
        return spark.read.parquet(report_path).collect()

    return run_command


def drop(input_dir, **records: str):
    input_dir.mkdir(exist_ok=True)
    for entity, text in records.items():
        (input_dir / f"{entity}.csv").write_text(f"any,header\n{text}\n")


def test_daily_runs_load_files_redelivered_to_same_paths(ordermill, tmp_path):
    warehouse = tmp_path / "warehouse"
    raw_dir = tmp_path / "raw"

    def run_and_get_revenue(day, *options):
        report = ordermill(
            "run", warehouse, "--csv", raw_dir, "--drop-date", day, *options
        )
        return {row.table_name: row.control_total for row in report}["daily_revenue"]

    def get_status():
        rows = ordermill("status", warehouse)
        return {
            row.table_name: (row.is_current, len(row.unused_folders)) for row in rows
        }

    drop(raw_dir, **FIRST_DAY)
    assert run_and_get_revenue("2026-01-01") == Decimal("19.50")
    drop(raw_dir, order_items=ORDER_ITEM_RECORD)
    assert run_and_get_revenue("2026-01-02") == Decimal("19.50")
    assert get_status()["daily_revenue"] == (False, 0)
    assert run_and_get_revenue("2026-01-02", "--refresh") == Decimal(30)
    assert get_status()["daily_revenue"] == (True, 1)

    top_customers_sql = (
        "SELECT name, total_spent FROM top_customers JOIN customers USING (customer_id)"
    )
    assert ordermill("sql", warehouse, top_customers_sql) == [("Ana, Ltd", Decimal(30))]


def test_load_applies_late_and_corrected_part_files_and_unchanged_rerun_is_noop(
    ordermill, tmp_path
):
    warehouse = tmp_path / "warehouse"
    day_dir = tmp_path / "raw" / "products" / "2026-01-01"
    day_dir.mkdir(parents=True)

    def load_and_get_prices(**part_files: str):
        for name, record in part_files.items():
            (day_dir / f"{name}.csv").write_text(f"header\n{record}\n")
        ordermill("load", warehouse, "--csv", tmp_path / "raw")
        return dict(
            ordermill("sql", warehouse, "SELECT products_id, price FROM products")
        )

    assert load_and_get_prices(a="p1,S,Mug,Home,10") == {"p1": 10}
    assert load_and_get_prices(a="p1,S,Mug,Home,11", b="p2,S,Cup,Home,2") == {
        "p1": 11,
        "p2": 2,
    }
    paths_before_rerun = sorted(warehouse.rglob("*"))
    assert load_and_get_prices() == {"p1": 11, "p2": 2}
    assert sorted(warehouse.rglob("*")) == paths_before_rerun


def test_single_file_delivery_restates_revenue(ordermill, tmp_path):
    warehouse = tmp_path / "warehouse"
    for day, files in {
        "2026-01-01": FIRST_DAY,
        "2026-01-02": {"order_items": ORDER_ITEM_RECORD},
    }.items():
        drop(tmp_path / day, **files)
        ordermill("load", warehouse, "--csv", tmp_path / day, "--mode", "restate")
    restatements = ordermill(
        "sql", warehouse, "SELECT old_revenue, new_revenue FROM revenue_restatements"
    )
    assert sorted(restatements) == [(0, Decimal("19.50")), (Decimal("19.50"), 30)]


def test_retry_accepts_rejected_file_after_correction(ordermill, tmp_path):
    args = (
        tmp_path / "warehouse",
        "--csv",
        tmp_path / "raw",
        "--drop-date",
        "2026-01-01",
    )
    drop(tmp_path / "raw", products="p1,S,Mug,Home,ten")
    assert [row.accepted for row in ordermill("load", *args)] == [False]
    (bad_row,) = ordermill("audit", *args)
    assert (bad_row.line_no, bad_row.csv_text, bad_row.reason) == (
        2,
        "p1,S,Mug,Home,ten",
        "bad_type",
    )
    drop(tmp_path / "raw", products=FIRST_DAY["products"])
    assert [row.accepted for row in ordermill("retry", *args)] == [True]
    assert ordermill("history", *args) == [("products_history", 1)]


def test_orphan_order_is_quarantined_until_customer_is_loaded(ordermill, tmp_path):
    warehouse = tmp_path / "warehouse"

    def load_entity(day, entity):
        drop(tmp_path / day, **{entity: FIRST_DAY[entity]})
        ordermill("load", warehouse, "--csv", tmp_path / day, "--mode", "quarantine")

    load_entity("2026-01-01", "orders")
    assert ordermill("release", warehouse) == [("orders", "orphan", 1)]
    load_entity("2026-01-02", "customers")
    assert ordermill("release", warehouse) == []


def test_seeded_shop_round_trips_through_csv_export(spark, ordermill, tmp_path):
    seeded_dir, loaded_dir, export_dir = (
        str(tmp_path / name) for name in ("seeded", "loaded", "files")
    )
    report = ordermill("seed", seeded_dir, "--target", export_dir)
    assert len(report) == 12
    assert {(row.repeated_keys, row.orphan_rows) for row in report} == {(0, 0)}

    csv_dir = (
        Export(spark, export_dir).path(CUSTOMERS, "csv").removesuffix(CUSTOMERS.name)
    )
    ordermill("load", loaded_dir, "--csv", csv_dir, "--drop-date", "2026-01-01")
    original = Warehouse(spark, seeded_dir).shop()
    reloaded = Warehouse(spark, loaded_dir).shop()
    for entity in ENTITIES:
        assert collect_sorted_rows(reloaded[entity]) == collect_sorted_rows(
            original[entity]
        )


def test_commands_that_read_base_tables(spark, ordermill, small_data, tmp_path):
    def run_command(command, *options):
        return ordermill(
            command, tmp_path / "warehouse", *options, "--opening", small_data
        )

    def get_row_counts(rows):
        return {row.table_name: row.row_count for row in rows}

    export_counts = get_row_counts(
        run_command("export", "--target", tmp_path / "files")
    )
    url = get_configured_database(spark).url
    assert get_row_counts(run_command("append", "--url", url)) == export_counts
    publish_report = run_command(
        "publish", "--url", url, "--target", tmp_path / "stage"
    )
    assert {row.table_name: row.loaded_rows for row in publish_report} == export_counts

    sample_counts = get_row_counts(
        run_command("sample", "--target", tmp_path / "sample", "--share", 0.5)
    )
    assert all(0 < sample_counts[name] < count for name, count in export_counts.items())
    assert len(run_command("check")) == 7
    assert [row.mart for row in run_command("marts", "--only", "top_products")] == [
        "top_products"
    ]
    register_report = run_command(
        "register", "--schema", "cli_marts", "--target", tmp_path / "named"
    )
    assert set(get_row_counts(register_report)) == {"sales_summary", "top_products"}
    run_command("export", "--target", tmp_path / "files")
    assert (tmp_path / "files" / "csv" / "top_products").is_dir()
    assert (
        get_row_counts(
            run_command("mirror", "--url", get_configured_database(spark).url)
        )
        == export_counts
    )
    assert (
        get_row_counts(run_command("star"))["fact_order_items"]
        == export_counts["order_items"]
    )
    stream_report = run_command(
        "stream", "hourly_orders", "daily_revenue", "--source", small_data
    )
    assert set(get_row_counts(stream_report)) == {"hourly_orders", "live_daily_revenue"}


def test_lists_query_descriptions_and_runs_query_by_name(ordermill, small_data, capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions == {
        name: query.__doc__ for name, query in discover_queries().items()
    }
    assert len(ordermill("query", "biggest_spenders", small_data)) == 10
