"""Message logs: partitioned topics that jobs subscribe to and publish to.

A log is read as rows of ``topic, log_partition, log_offset, log_time, record_key, record_value``.
``FileLog`` stores these rows in Parquet; ``tailrace.sources.kafka.KafkaLog`` implements the same
interface on Kafka.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from itertools import pairwise
from operator import or_
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tailrace.files import StoragePath, VersionedDocument
from tailrace.functions.text import literal_prefix, full_match
from tailrace.operators.schemas import conform_to_schema
from tailrace.session import broadcast_if_small, materialize, new_run_folder
from tailrace.sinks.commits import Commit, commit_rows
from tailrace.sources.tables import LOG_SCHEMA, read_files, stream_files, table_path

POSITION_COLUMNS = ("topic", "log_partition", "log_offset")
LOG_COLUMNS = (*POSITION_COLUMNS, "log_time", "record_key", "record_value")

_PUBLISHED_SCHEMA = f"""
    {LOG_SCHEMA}, origin struct<topic string, log_partition int, log_offset bigint>
"""

Backlog = tuple[DataFrame, str]


def parse_topics(topics: str | Iterable[str]) -> tuple[str, ...]:
    """Trim and deduplicate topics from a list or comma-separated string. Raise if none remain."""
    names = topics.split(",") if isinstance(topics, str) else topics
    unique_topics = tuple(dict.fromkeys(name.strip() for name in names if name.strip()))
    if not unique_topics:
        raise ValueError("no topics are configured")
    return unique_topics


@dataclass(frozen=True)
class Subscription:
    """The topics to read, selected by name, prefix or full-match regex, and a starting position.

    ``start`` is ``earliest``, ``latest``, or a timestamp to start from the log's end offsets as of
    that time. It applies only the first time a checkpoint is used.
    """

    topics: tuple[str, ...] = ()
    prefixes: tuple[str, ...] = ()
    pattern: str | None = None
    start: str | datetime = "earliest"

    def __post_init__(self):
        if sum(map(bool, (self.topics, self.prefixes, self.pattern))) != 1:
            raise ValueError("subscribe either to topics, to prefixes or to a pattern")
        if not isinstance(self.start, datetime) and self.start not in (
            "earliest",
            "latest",
        ):
            raise ValueError(
                f"start must be earliest, latest or an instant, not {self.start!r}"
            )

    def selection(self) -> dict:
        """Return the topic selection as a JSON-serializable dict, independent of input order."""
        selectors = {"topics": sorted(self.topics), "prefixes": sorted(self.prefixes)}
        return {**selectors, "pattern": self.pattern}

    def condition(self) -> Column:
        """Return a topic filter that supports Parquet predicate pushdown."""
        topic = F.col("topic")
        if self.pattern:
            prefix = literal_prefix(self.pattern)
            return topic.startswith(prefix) & full_match(topic, self.pattern)
        if self.prefixes:
            return reduce(or_, map(topic.startswith, self.prefixes))
        return topic.isin(*self.topics)


class MessageLog(Protocol):
    """The interface that jobs use to consume and publish messages."""

    spark: SparkSession

    def read(self, subscription: Subscription) -> DataFrame:
        """Return all messages of the subscribed topics as a batch, without saving offsets."""

    def backlogs(
        self, subscription: Subscription, checkpoint: str
    ) -> Iterator[Backlog]:
        """Yield the backlogs that ``stream`` would miss because the checkpoint's topics changed.

        Each backlog is a stream with its own checkpoint. It is marked complete when the iterator
        advances.
        """

    def stream(self, subscription: Subscription, checkpoint: str) -> DataFrame:
        """Return the subscribed messages as a stream, for a query using the given checkpoint."""

    def publish(self, df: DataFrame, commit: Commit) -> None:
        """Append messages. ``df`` must have every log column except ``log_offset``."""


class FileLog:
    """A log backed by a Parquet file, or by a folder with a single writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = StoragePath(spark, path)
        self._next_offset = VersionedDocument(self._folder / "_next_offset")

    @classmethod
    def stored(cls, spark: SparkSession, data_dir: str) -> FileLog:
        """Open the ``topic_log`` table in ``data_dir``."""
        return cls(spark, table_path(data_dir, "topic_log"))

    @classmethod
    def create(cls, spark: SparkSession, path: str) -> FileLog:
        """Open a log folder, creating it if needed so that consumers can start before producers."""
        log = cls(spark, path)
        log._folder.make_folder()
        return log

    @classmethod
    def for_new_run(cls, spark: SparkSession) -> FileLog:
        """Return an empty log in the shared folder."""
        return cls.create(spark, new_run_folder(spark))

    def read(self, subscription: Subscription | None = None) -> DataFrame:
        df = read_files(self.spark, str(self._folder), LOG_SCHEMA)
        return df.filter(subscription.condition()) if subscription else df

    def read_published(self) -> DataFrame:
        """Return all messages with ``origin``, the log position of their source message."""
        return read_files(self.spark, str(self._folder), _PUBLISHED_SCHEMA)

    def backlogs(
        self, subscription: Subscription, checkpoint: str
    ) -> Iterator[Backlog]:
        """Yield backfill streams that reread files processed before a subscription change.

        This is needed because Spark checkpoints track files, not topics. Each subscription is
        stored in the checkpoint with the ID of the first batch it applied to.
        """
        checkpoint_dir = StoragePath(self.spark, checkpoint)
        history = VersionedDocument(checkpoint_dir / "subscriptions")
        periods = history.latest() or []
        if not periods or periods[-1]["topics"] != subscription.selection():
            first_batch = _get_next_batch_id(checkpoint_dir) if periods else 0
            period = {
                "topics": subscription.selection(),
                "first_batch": first_batch,
                "done": first_batch == 0,
            }
            history.add(periods := [*periods, period])
        for index, period in enumerate(periods):
            if not period["done"]:
                needs_backfill = F.col("batchId") < period["first_batch"]
                for prev_period, next_period in pairwise(periods[: index + 1]):
                    before_change = F.col("batchId") < next_period["first_batch"]
                    needs_backfill &= ~(
                        before_change
                        & Subscription(**prev_period["topics"]).condition()
                    )
                files_df = broadcast_if_small(
                    _read_file_source_log(self.spark, checkpoint_dir)
                )
                df = (
                    self._stream(subscription, checkpoint_dir)
                    .join(files_df, "file")
                    .filter(needs_backfill)
                )
                df = df.filter(Subscription(**period["topics"]).condition())
                yield df.select(*LOG_COLUMNS), str(checkpoint_dir / f"backlog-{index}")
                period["done"] = True
                history.add(periods)

    def stream(self, subscription: Subscription, checkpoint: str) -> DataFrame:
        checkpoint_dir = StoragePath(self.spark, checkpoint)
        periods = VersionedDocument(checkpoint_dir / "subscriptions").latest() or []
        if periods and periods[-1]["topics"] != subscription.selection():
            raise RuntimeError(
                "the topics have changed: work off the log's backlogs first"
            )
        df = self._stream(subscription, checkpoint_dir)
        # A batch that failed before a subscription change is retried with its original topics.
        for prev_period, next_period in pairwise(periods):
            last_batch = next_period["first_batch"] - 1
            if last_batch >= prev_period[
                "first_batch"
            ] and last_batch >= _get_next_batch_id(checkpoint_dir, "commits"):
                retry_files_df = _read_file_source_log(
                    self.spark, checkpoint_dir
                ).filter(F.col("batchId") == last_batch)
                df = df.join(broadcast_if_small(retry_files_df), "file", "left")
                prev_topic_filter = Subscription(**prev_period["topics"]).condition()
                df = df.filter(F.isnull("batchId") | prev_topic_filter)
        return df.select(*LOG_COLUMNS)

    def _stream(self, subscription: Subscription, checkpoint: StoragePath) -> DataFrame:
        """Stream the subscribed messages after the starting offsets, adding a ``file`` column."""
        df = stream_files(self.spark, str(self._folder), LOG_SCHEMA)
        df = df.withColumn("file", _normalize_file_uri("_metadata.file_path"))
        df = df.filter(subscription.condition())
        end_offsets_df = self._saved_ends(subscription, checkpoint)
        if end_offsets_df is None:
            return df
        df = df.join(
            broadcast_if_small(end_offsets_df), ["topic", "log_partition"], "left"
        )
        return df.filter("end_offset IS NULL OR log_offset > end_offset")

    def _saved_ends(
        self, subscription: Subscription, checkpoint: StoragePath
    ) -> DataFrame | None:
        """Return each partition's last skipped offset, saved when the checkpoint is first used."""
        offsets_dir = checkpoint / "starting_offsets"
        if subscription.start != "earliest" and not (checkpoint / "metadata").exists():
            skipped_df = self.read(subscription)
            if isinstance(subscription.start, datetime):
                skipped_df = skipped_df.filter(F.col("log_time") < subscription.start)
            by_partition = skipped_df.groupBy("topic", "log_partition")
            commit_rows(
                by_partition.agg(F.max("log_offset").alias("end_offset")),
                offsets_dir,
                Commit("start"),
            )
        if not offsets_dir.names():
            return None
        return read_files(
            self.spark,
            str(offsets_dir),
            "topic string, log_partition int, end_offset bigint",
        )

    def publish(self, df: DataFrame, commit: Commit) -> None:
        """Append messages with offsets above all existing ones. Idempotent for each commit.

        Offsets have gaps, because consecutive numbering would force each log partition through a
        single task. Messages with an ``origin`` keep their source order; others keep their order
        within each DataFrame partition. Message payloads are never shuffled.
        """
        if (self._folder / commit.name).exists():
            return
        base_offset = self._first_free_offset()
        if "origin" in df.columns:
            sequenced_df = _assign_sequence_by_origin(df)
        else:
            sequenced_df = df.withColumn("sequence", F.monotonically_increasing_id())
        with_offsets_df = sequenced_df.withColumn(
            "log_offset", base_offset + F.col("sequence")
        )
        observation = Observation()
        output_df = conform_to_schema(with_offsets_df, _PUBLISHED_SCHEMA).observe(
            observation, F.max("log_offset").alias("last")
        )
        with self._folder.staging_area() as staging_dir:
            output_df.write.parquet(str(staging_dir))
            if observation.get["last"] is not None:
                self._next_offset.add(observation.get["last"] + 1)
            staging_dir.move_to(self._folder / commit.name)

    def _first_free_offset(self) -> int:
        saved_offset = self._next_offset.latest()
        if saved_offset is not None or not self._folder.names():
            return saved_offset or 0
        return self.read().agg(F.max("log_offset") + 1).first()[0] or 0


def _get_next_batch_id(checkpoint: StoragePath, log_dir: str = "sources/0") -> int:
    """Return the next batch ID for a checkpoint log, by default the log of planned batches."""
    batch_ids = (int(name.partition(".")[0]) for name in (checkpoint / log_dir).names())
    return max(batch_ids, default=-1) + 1


def _read_file_source_log(spark: SparkSession, checkpoint: StoragePath) -> DataFrame:
    """Read ``file, batchId`` from Spark's file source metadata log, stored as JSON Lines."""
    entries_df = spark.read.json(
        str(checkpoint / "sources/0"), "path string, batchId bigint"
    )
    files_df = entries_df.dropna().select(
        _normalize_file_uri("path").alias("file"), "batchId"
    )
    # Materialize now, because the running stream compacts and deletes these entries.
    return materialize(files_df.distinct())


def _normalize_file_uri(uri_col: str) -> Column:
    return F.replace(uri_col, F.lit(":///"), F.lit(":/"))


def _assign_sequence_by_origin(df: DataFrame) -> DataFrame:
    """Bucket the origin offsets and assign each bucket its own ``sequence`` range, in order.

    Empty buckets get no range, so even very large offset gaps cannot exhaust the sequence.
    """
    bucket_keys = ["topic", "log_partition", "from_topic", "from_partition", "stretch"]
    bucketed_df = df.selectExpr(
        "*",
        "origin.topic AS from_topic",
        "origin.log_partition AS from_partition",
        "shiftright(origin.log_offset, 16) AS stretch",
    )
    bounds_df = bucketed_df.groupBy(*bucket_keys).agg(
        F.min("origin.log_offset").alias("low"),
        F.max("origin.log_offset").alias("high"),
    )
    cumulative_window = Window.partitionBy(*bucket_keys[:2]).orderBy(*bucket_keys[2:])
    last_sequence = F.sum(F.expr("high - low + 1")).over(cumulative_window) - 1
    ranges_df = bounds_df.select(
        *bucket_keys, "high", last_sequence.alias("last_number")
    )
    joined_df = bucketed_df.join(broadcast_if_small(ranges_df), bucket_keys)
    return joined_df.withColumn(
        "sequence", F.expr("last_number - (high - origin.log_offset)")
    )
