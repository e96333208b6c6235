import pyarrow.parquet as pq
import pytest
from ordermill.marts.sql import LOADED_MARTS
from ordermill.plans import queries
from ordermill.plans.named_tables import publish_to_catalog
from tests.support import collect_sorted_rows


def test_reads_by_table_name_and_path_return_only_latest_rows(spark, tmp_path):
    for df in (spark.range(3), spark.range(7, 8)):
        publish_to_catalog(spark, {"numbers": df}, "latest_rows", str(tmp_path))
    assert collect_sorted_rows(spark.sql("SELECT * FROM latest_rows.numbers")) == [(7,)]
    assert pq.read_table(tmp_path).to_pydict() == {"id": [7]}


def test_name_conflict_raises_and_preserves_existing_table(spark, tmp_path):
    publish_to_catalog(
        spark, {"numbers": spark.range(1)}, "taken", str(tmp_path / "first")
    )
    with pytest.raises(FileExistsError):
        publish_to_catalog(
            spark, {"numbers": spark.range(5)}, "taken", str(tmp_path / "second")
        )
    assert spark.table("taken.numbers").count() == 1
