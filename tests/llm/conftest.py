from __future__ import annotations

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def stored(corpus_dir):
    """Return a function that reads a sample corpus table as a list of dicts."""
    return lambda table: pq.read_table(f"{corpus_dir}/{table}.parquet").to_pylist()


@pytest.fixture
def without_broadcasts(spark, uncoalesced):
    """Force shuffle joins to simulate a corpus whose join inputs are too large to broadcast."""
    settings = {
        "spark.tailrace.limit.broadcastRows": "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
