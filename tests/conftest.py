from __future__ import annotations

import os

import pytest

from ordermill.session import SHARED_DIR_SETTING, build_session
from tests import awkward_shop, tiny_shop
from tests.random_shop import random_shop
from tests.support import settings, write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.local.dir": str(tmp_path_factory.mktemp("local")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a time zone with DST to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Santiago",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(SHARED_DIR_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark):
    """Disable partition coalescing and auto-broadcast to plan small inputs like large ones."""
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        message = "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        pytest.fail(message, pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"),
        awkward_shop.EDGE_CASE_TABLES,
        awkward_shop.EDGE_CASE_FILES,
    )


@pytest.fixture(scope="session")
def tiny_data(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("tiny"), tiny_shop.TABLES)


@pytest.fixture(scope="session")
def random_data(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("random"), *random_shop(seed=2))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["medium_data", "awkward_data", "empty_data"])
def data_dir(request):
    """Parametrize a test over the medium, edge-case and empty data directories."""
    return request.getfixturevalue(request.param)
