from __future__ import annotations

import os
from pathlib import Path

import pytest

from tailrace.session import build_session
from tailrace.sinks.warehouse import Warehouse
from tests.support.awkward import EdgeCaseTables
from tests.support.small_log import SmallLog
from tests.support.stored import StoredTables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a non-UTC time zone to catch time-zone-dependent results."""
    temp_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tailrace-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_tables(test_data) -> StoredTables:
    return StoredTables(test_data / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(spark, sample_tables, tmp_path_factory) -> StoredTables:
    data_dir = tmp_path_factory.mktemp("awkward")
    EdgeCaseTables(sample_tables.rows("schema_registry")).write(data_dir)
    return StoredTables(data_dir)


@pytest.fixture(params=["awkward_tables", "sample_tables"])
def tables(request) -> StoredTables:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.for_new_run(spark)


@pytest.fixture
def source(spark, tmp_path) -> SmallLog:
    return SmallLog(spark, tmp_path)


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so small shuffles span multiple tasks, as large ones do."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)
