from types import SimpleNamespace

import pytest

from ordermill.session import (
    SHARED_DIR_SETTING,
    run_in_parallel,
    new_scratch_path,
    get_shared_dir,
)
from tests.support import settings


def test_scratch_paths_are_unique_and_under_configured_shared_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {SHARED_DIR_SETTING: str(tmp_path)}):
            first_path = new_scratch_path(spark, "job")
            second_path = new_scratch_path(spark, "job")
    assert first_path != second_path
    assert first_path.startswith(str(tmp_path))


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_without_shared_dir_raises(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_DIR_SETTING):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_parallel_jobs_preserve_order_and_propagate_errors(spark):
    counts = run_in_parallel(spark, lambda n: spark.range(n).count(), [3, 1, 2])
    assert list(counts.items()) == [(3, 3), (1, 1), (2, 2)]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda n: 1 / n, [1, 0])
