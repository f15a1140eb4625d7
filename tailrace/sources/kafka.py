"""A Kafka-backed message log. Requires ``spark-sql-kafka-0-10`` on the classpath."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tailrace.files import StoragePath, VersionedDocument
from tailrace.session import get_shared_folder
from tailrace.sinks.commits import Commit
from tailrace.sources.logs import LOG_COLUMNS, Backlog, Subscription

# A backlog is processed in micro-batches of about this many messages per core.
BATCH_MESSAGES_PER_CORE = 1_000_000

_KAFKA_COLUMNS = ("topic", "partition", "offset", "timestamp", "key", "value")


class KafkaLog:
    """A log on one Kafka cluster. ``options``, including security settings, go to the connector.

    The ``progress`` folder tracks each writer's last completed commit. It defaults to the
    session's shared folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        options: Mapping[str, str] | None = None,
        progress: str | None = None,
    ):
        self.spark = spark
        self._cluster = hashlib.sha256(bootstrap_servers.encode()).hexdigest()[:16]
        self._progress = progress
        self._options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            **(options or {}),
        }

    def read(self, subscription: Subscription) -> DataFrame:
        reader = self.spark.read.format("kafka").options(
            **self._read_options(subscription)
        )
        return reader.load().select(*_KAFKA_COLUMNS).toDF(*LOG_COLUMNS)

    def backlogs(
        self, subscription: Subscription, checkpoint: str
    ) -> Iterator[Backlog]:
        """Return no backlogs, as the connector reads new partitions from the earliest offset."""
        return iter(())

    def stream(self, subscription: Subscription, checkpoint: str) -> DataFrame:
        """Stream the subscribed topics. The connector checkpoints the starting offsets itself."""
        num_cores = self.spark.sparkContext.defaultParallelism
        options = {"maxOffsetsPerTrigger": BATCH_MESSAGES_PER_CORE * num_cores}
        if isinstance(subscription.start, datetime):
            options["startingTimestamp"] = round(subscription.start.timestamp() * 1_000)
            options["startingOffsetsByTimestampStrategy"] = "latest"
        else:
            options["startingOffsets"] = subscription.start
        options |= self._read_options(subscription)
        reader = self.spark.readStream.format("kafka").options(**options)
        return reader.load().select(*_KAFKA_COLUMNS).toDF(*LOG_COLUMNS)

    def publish(self, df: DataFrame, commit: Commit) -> None:
        """Publish with at-least-once delivery: skip completed commits and resend interrupted ones.

        The producer partitions by key. Messages with an ``origin`` are first sorted by it, so that
        one task sends each key in order, even if several tasks read its source partition.
        """
        progress_dir = StoragePath(
            self.spark, self._progress or get_shared_folder(self.spark)
        )
        commit_log = VersionedDocument(
            progress_dir / f"kafka-{self._cluster}/{commit.writer}"
        )
        if (
            last_committed := commit_log.latest()
        ) is not None and commit.number <= last_committed:
            return
        if "origin" in df.columns:
            shuffle_key = "nvl(record_key, binary(string(origin.log_offset))) AS sender"
            partitioned_df = df.selectExpr("*", shuffle_key).repartition(
                "topic", "sender"
            )
            df = partitioned_df.sortWithinPartitions("origin")
        records_df = df.selectExpr(
            "topic", "record_key AS key", "record_value AS value"
        )
        records_df.write.format("kafka").options(**self._options).mode("append").save()
        commit_log.add(commit.number)

    def _read_options(self, subscription: Subscription) -> dict:
        if subscription.topics:
            topic_options = {"subscribe": ",".join(subscription.topics)}
        else:
            prefix_pattern = "|".join(
                re.escape(prefix) + ".*" for prefix in subscription.prefixes
            )
            topic_options = {"subscribePattern": subscription.pattern or prefix_pattern}
        # Without a limit, a single task would read an entire hot partition.
        return {
            "maxRecordsPerPartition": BATCH_MESSAGES_PER_CORE,
            **topic_options,
            **self._options,
        }
