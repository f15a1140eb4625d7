"""Spark session utilities and shared storage for intermediate job data."""

from __future__ import annotations

import logging
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

Result = TypeVar("Result")

CONCURRENT_JOBS = 8
_LIMIT_CONF_PREFIX = "spark.tailrace.limit"

logger = logging.getLogger("tailrace")

_settings_lock = threading.RLock()


def build_session(
    app_name: str = "tailrace",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session in UTC. Configure resources and credentials through ``spark-submit``."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Each stream has its own session. Let them share compiled code and Python workers.
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.ui.enabled", "false")
        .config(map=dict(conf or {}))
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. Streams started in the block keep them."""
    with _settings_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tailrace-"))
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession) -> str:
    """Return a unique run path under the shared folder."""
    return f"{get_shared_folder(spark)}/tailrace/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared folder as Parquet and read it back.

    This truncates the lineage in a way that tolerates executor loss, and gives the
    optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = new_run_folder(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class LimitExceeded(ValueError):
    """Raised when the metadata a job holds in memory exceeds the configured limit."""

    def __init__(self, limit_name: str, limit: int):
        super().__init__(
            f"found more than {limit} {limit_name}; raise {_LIMIT_CONF_PREFIX}.{limit_name} to allow that"
        )


def get_limit(spark: SparkSession, limit_name: str, default: int) -> int:
    """Return the limit set by ``spark.tailrace.limit.<limit_name>``, or ``default`` if unset."""
    return int(spark.conf.get(f"{_LIMIT_CONF_PREFIX}.{limit_name}", str(default)))


def collect_bounded(df: DataFrame, default_limit: int, limit_name: str) -> list[Row]:
    """Collect a small metadata DataFrame, raising ``LimitExceeded`` if it has too many rows."""
    limit = get_limit(df.sparkSession, limit_name, default_limit)
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise LimitExceeded(limit_name, limit)
    return rows


def broadcast_if_small(df: DataFrame, limit: int = 500_000) -> DataFrame:
    """Mark a narrow DataFrame for a broadcast join if it has at most ``limit`` rows.

    ``spark.tailrace.limit.broadcastRows`` overrides the limit. Only the join strategy is affected.
    """
    limit = get_limit(df.sparkSession, "broadcastRows", limit)
    head = df.limit(limit + 1).toArrow()
    if head.num_rows > limit:
        return df
    return df.sparkSession.createDataFrame(head, df.schema).hint("broadcast")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs don't leave the cluster idle.

    The threads inherit the caller's job group: stopping a streaming query cancels them too.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
