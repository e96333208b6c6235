import pytest

from ordermill.sinks import catalog as catalog_module
from ordermill.sinks.catalog import Catalog, MissingTableError
from ordermill.sinks.files import ConcurrentWriteError
from tests.support import collect_sorted_rows


@pytest.fixture
def catalog(spark, tmp_path):
    return Catalog(spark, str(tmp_path))


def make_keyed_rows(spark, keys: range, value: int):
    return spark.range(keys.start, keys.stop, numPartitions=1).selectExpr(
        "id", f"{value} AS value"
    )


def test_failed_write_leaves_table_unchanged(spark, catalog):
    table = catalog.table("t")
    failing_df = spark.range(4, numPartitions=4).where("assert_true(id < 3) IS NULL")
    with pytest.raises(Exception, match="is not true"):
        table.replace(failing_df)
    with pytest.raises(MissingTableError):
        table.read()

    table.replace(spark.range(2))
    with pytest.raises(Exception, match="is not true"):
        table.add(failing_df)
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_reads_have_snapshot_isolation(spark, catalog):
    table = catalog.table("t")
    table.replace(spark.range(1))
    snapshot_df = table.read()
    table.replace(spark.range(5, 6))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [(0,)],
        [(5,)],
    )
    assert [path.split("/")[-1][:3] for path in catalog.unused_folders()] == ["v1-"]


def test_multi_table_commit_is_atomic_and_includes_metadata(spark, catalog):
    staged = [catalog.table(name).stage(spark.range(1), step=name) for name in "ab"]
    reader_catalog = Catalog(spark, catalog.location)
    assert reader_catalog.snapshots() == {}
    catalog.commit(*staged)
    assert [reader_catalog.table(name).notes for name in "ab"] == [
        {"step": "a"},
        {"step": "b"},
    ]


def test_commit_fails_after_concurrent_write(spark, catalog):
    stale_write = catalog.table("t").stage(spark.range(1))
    Catalog(spark, catalog.location).table("t").add(spark.range(7, 8))
    with pytest.raises(ConcurrentWriteError):
        catalog.commit(stale_write)
    assert collect_sorted_rows(catalog.table("t").read()) == [(7,)]


def test_upserts_are_compacted_without_rewriting_large_base_folder(
    spark, catalog, monkeypatch
):
    monkeypatch.setattr(catalog_module, "MAX_FOLDERS", 4)
    table = catalog.table("t", ["id"])
    table.add(
        make_keyed_rows(spark, range(2), 1),
        opening=make_keyed_rows(spark, range(20_000), 0),
    )
    base_folder = table.snapshot().folders[0]
    expected = dict.fromkeys(range(20_000), 0) | dict.fromkeys(range(2), 1)
    for step in range(2, 10):
        table.add(make_keyed_rows(spark, range(-step, 10 - step), step))
        expected |= dict.fromkeys(range(-step, 10 - step), step)

    assert len(table.snapshot().folders) <= 4
    assert table.snapshot().folders[0] == base_folder
    assert dict(catalog.table("t").read().collect()) == expected
    table.compact()
    assert len(table.snapshot().folders) == 1
    assert sorted(table.read().collect()) == sorted(expected.items())


def test_lookup_returns_latest_rows_for_requested_keys(spark, catalog):
    table = catalog.table("t", ["id"])
    keys_df = make_keyed_rows(spark, range(1, 9), -1)
    assert collect_sorted_rows(table.look_up(keys_df)) == []
    for value, keys in enumerate([range(4), range(2, 4), range(3, 5)]):
        table.add(make_keyed_rows(spark, keys, value))
    assert collect_sorted_rows(table.look_up(keys_df)) == [
        (1, 0),
        (2, 1),
        (3, 2),
        (4, 2),
    ]
    assert table.read_with_replaced().count() == 8
