import os
import shutil
from pathlib import Path

import pytest

from starwright import Settings, build_session
from starwright.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_extracts
from tests.shop import SHOP_TABLES
from tests.support import new_session, write_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def spread_out(spark):
    """Return a session that simulates cluster-scale plans on small tables: no broadcast joins, many partitions.

    Its time zone observes daylight saving time, which must not affect any result.
    """
    return new_session(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "5",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.starwright.hotGroupMinRows": "1",
        },
    )


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_extracts(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_extracts()
    )


@pytest.fixture(scope="session")
def shop_dir(tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("shop"), **SHOP_TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def settings(tmp_path):
    return Settings(warehouse_dir=str(tmp_path / "warehouse"))


@pytest.fixture
def warehouse(spark, settings):
    return Warehouse(spark, settings.warehouse_dir)
