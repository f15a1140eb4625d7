"""Streaming jobs on the raw message log: throughput metrics and message deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tailrace.functions.times import utc_date
from tailrace.operators.days import AffectedDays
from tailrace.sinks.commits import Commit
from tailrace.sinks.warehouse import Warehouse
from tailrace.sources.tables import LOG_SCHEMA, stream_table
from tailrace.streaming.runner import DRAIN, start_foreach_batch
from tailrace.streaming.state_tables import KeyedTable


class ThroughputAggregator:
    """Counts messages, tombstones and bytes by topic and sliding window in ``<namespace>.throughput``.

    Each batch increments the stored counts, so a message is counted in the correct windows no
    matter how late it arrives.
    """

    _MEASURES = ("messages", "tombstones", "value_bytes")

    def __init__(
        self,
        warehouse: Warehouse,
        namespace: str = "metrics",
        window_minutes: int = 60,
        slide_minutes: int = 15,
    ):
        self._window = f"{window_minutes} minutes"
        self._slide = f"{slide_minutes} minutes"
        self.metrics = KeyedTable(
            warehouse,
            f"{namespace}.throughput",
            """topic string, window_start timestamp, window_end timestamp, messages bigint,
               tombstones bigint, value_bytes bigint""",
            key=["window_start", "window_end", "topic"],
            totals=self._MEASURES,
        )

    def start(
        self, log: DataFrame, checkpoint: str, interval: str = "60 seconds"
    ) -> StreamingQuery:
        windowed_df = log.withColumn(
            "window", F.window("log_time", self._window, self._slide)
        )
        increments_df = windowed_df.selectExpr(
            "topic",
            "window.start AS window_start",
            "window.end AS window_end",
            "1 AS messages",
            "int(record_value IS NULL) AS tombstones",
            "nvl(length(record_value), 0) AS value_bytes",
        )
        return self.metrics.follow(increments_df, checkpoint, interval)


class MessageDeduplicator:
    """Appends each distinct message once to ``<namespace>.distinct_messages``.

    Messages equal in topic, time, key and value are deliveries of one message, however far apart
    they arrive. The output itself is the record of what has been seen: a redelivery has the same
    time as the original, so a batch is checked only against the digests stored for its own days.
    """

    _IDENTITY = ("topic", "log_date", "log_time", "digest")

    def __init__(self, warehouse: Warehouse, namespace: str = "bronze"):
        self.messages = warehouse.table(f"{namespace}.distinct_messages")
        self.messages.evolve(f"{LOG_SCHEMA}, log_date date, digest binary")

    def start(
        self, log: DataFrame, checkpoint: str, interval: str = "60 seconds"
    ) -> StreamingQuery:
        content_expr = (
            "nvl(hex(record_key), '-') || ':' || nvl(sha2(record_value, 256), '-')"
        )
        digest_expr = f"unhex(sha2({content_expr}, 256))"
        hashed_df = log.withColumns(
            {"log_date": utc_date("log_time"), "digest": F.expr(digest_expr)}
        )
        return start_foreach_batch(hashed_df, self._update, checkpoint, interval)

    def _update(self, batch: DataFrame, commit: Commit) -> None:
        days = AffectedDays.of(batch, "log_date")
        key_schema = batch.select(*self._IDENTITY).schema
        existing_df = self.messages.read_days(days, key_schema).filter(
            days.overlap("log_date")
        )
        message = F.struct("log_offset", "log_partition", "record_key", "record_value")
        deduplicated_df = batch.groupBy(*self._IDENTITY).agg(
            F.min(message).alias("first")
        )
        new_df = deduplicated_df.join(existing_df, list(self._IDENTITY), "left_anti")
        self.messages.append_by_day(
            new_df.select(*self._IDENTITY, "first.*"), "log_date", commit
        )


def topic_throughput_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and return per-topic throughput in one-hour windows sliding by 15 minutes."""
    warehouse = Warehouse.for_new_run(spark)
    job = ThroughputAggregator(warehouse)
    log = stream_table(spark, data_dir, "topic_log")
    job.start(log, warehouse.checkpoint("throughput"), DRAIN).awaitTermination()
    return job.metrics.read()


THROUGHPUT_SQL = """
SELECT topic,
       time_bucket(INTERVAL 15 MINUTES, log_time) - to_minutes(15 * back) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end, count(*) AS messages,
       count(*) - count(record_value) AS tombstones,
       coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes
FROM (SELECT *, unnest(range(4)) AS back FROM topic_log)
GROUP BY topic, window_start
"""

FIRST_DELIVERIES_SQL = """
SELECT topic, log_time, hex(record_key) AS key_hex, sha256(record_value) AS value_sha256,
       log_partition, log_offset
FROM topic_log
QUALIFY row_number() OVER (
    PARTITION BY topic, log_time, record_key, record_value ORDER BY log_offset, log_partition) = 1
"""
