import pytest

from ordermill.marts.build import MARTS, is_current
from ordermill.model import PRODUCTS
from ordermill.plans import sql
from ordermill.plans.daily_run import run_daily, build_run_report
from ordermill.sinks.warehouse import Warehouse, create_scratch_warehouse
from ordermill.sources.parquet import read_feeds
from tests.support import (
    Stopped,
    assert_matches_sql,
    make_feed,
    stopping_after,
    filter_feeds_through_day,
)


def test_run_resumes_from_last_commit_after_repeated_crashes(spark, awkward_data):
    original = create_scratch_warehouse(spark, awkward_data)
    feeds = read_feeds(spark, awkward_data)
    committed = {}
    for commits in (3, 2, 3):
        warehouse = Warehouse(spark, original.location, original.opening)
        with pytest.raises(Stopped), stopping_after(warehouse, commits):
            run_daily(warehouse, feeds)
        snapshots = warehouse.snapshots()
        assert len(snapshots) == len(committed) + commits
        assert all(snapshots[name] == snapshot for name, snapshot in committed.items())
        committed = snapshots

    run_daily(original, feeds)
    assert_matches_sql(
        build_run_report(original), sql.DAILY_WAREHOUSE_RUN, awkward_data
    )


def test_rejected_file_and_compaction_do_not_invalidate_marts(spark, awkward_data):
    warehouse = create_scratch_warehouse(spark, awkward_data)
    feeds = read_feeds(spark, awkward_data)

    def get_table_folders():
        return {
            name: snapshot.folders for name, snapshot in warehouse.snapshots().items()
        }

    for day in (1, 31):
        run_daily(warehouse, filter_feeds_through_day(feeds, day), refresh=True)
    assert_matches_sql(
        build_run_report(warehouse), sql.DAILY_WAREHOUSE_RUN, awkward_data
    )
    assert len(get_table_folders()["products"]) == 2
    warehouse.base_table(PRODUCTS).compact()
    compacted_folders = get_table_folders()

    # This synthetic record is deliberately malformed so that the file is rejected.
    run_daily(
        warehouse, {PRODUCTS: make_feed(spark, {20: ["too,short"]})}, refresh=True
    )
    assert get_table_folders() == compacted_folders
    assert all(is_current(warehouse, mart) for mart in MARTS)
