import os
from pathlib import Path

import pytest

from shiftlake.session import build_session
from shiftlake.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_tables
from tests.building import TINY_PARTITIONS_CONF, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone that observes DST, to expose time zone bugs."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def tiny_partitions(spark):
    """Disable partition coalescing and automatic broadcast joins so that, even on small inputs,
    keys span partitions and joins shuffle."""
    with settings(spark, TINY_PARTITIONS_CONF):
        yield
