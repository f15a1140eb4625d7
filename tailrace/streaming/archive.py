"""Archive raw, undecoded messages with their log metadata, in one table per topic."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from tailrace.deployment import (
    ARCHIVED_TOPICS_PATTERN,
    BANK_TABLES,
    SILVER_TOPICS_PATTERN,
)
from tailrace.functions.naming import archive_table_name
from tailrace.session import get_limit
from tailrace.sinks.commits import Commit
from tailrace.sinks.user_catalog import CatalogTable, UserCatalog
from tailrace.sinks.warehouse import Table, Warehouse
from tailrace.sources.logs import FileLog, MessageLog, Subscription
from tailrace.streaming.runner import (
    DRAIN,
    BatchReport,
    BatchReporter,
    log_report,
    start_consumer,
)

ARCHIVE_SCHEMA = (
    StructType()
    .add("kafka_topic", "string")
    .add("kafka_partition", "integer")
    .add("kafka_offset", "long")
    .add("kafka_timestamp", "timestamp")
    .add("ingested_at", "timestamp")
    .add("kafka_key", "binary")
    .add("payload", "binary")
)
ARCHIVE_POSITION_COLUMNS = ("kafka_topic", "kafka_partition", "kafka_offset")

# Default limit on topics listed in a batch report. The rest are counted under OTHER_TOPICS.
MAX_REPORTED_TOPICS = 100_000
OTHER_TOPICS = "(other topics)"


@dataclass(frozen=True)
class ArchiveSettings:
    """Topic pattern and starting position. ``expected_tables`` are created even if empty."""

    pattern: str = SILVER_TOPICS_PATTERN
    start: str | datetime = "earliest"
    expected_tables: tuple[str, ...] = BANK_TABLES
    namespace: str = "silver"


def to_archive_rows(log: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Convert messages to the archive schema. Tombstones are dropped; empty values are kept."""
    ingest_ts = F.current_timestamp() if ingested_at is None else ingested_at
    columns = [
        "topic",
        "log_partition",
        "log_offset",
        "log_time",
        ingest_ts,
        "record_key",
        "record_value",
    ]
    return (
        log.filter("record_value IS NOT NULL")
        .select(*columns)
        .toDF(*ARCHIVE_SCHEMA.names)
    )


def to_log_rows(archive: DataFrame) -> DataFrame:
    """Convert archived rows back to the log schema so that any decoder can read them."""
    return archive.selectExpr(
        "kafka_topic AS topic",
        "kafka_partition AS log_partition",
        "kafka_offset AS log_offset",
        "kafka_timestamp AS log_time",
        "kafka_key AS record_key",
        "payload AS record_value",
    )


def start_archive(
    source: MessageLog,
    warehouse: Warehouse | UserCatalog,
    settings: ArchiveSettings,
    checkpoint: str,
    interval: str = "10 seconds",
    report: BatchReporter = log_report,
) -> StreamingQuery:
    """Append every matching message to its topic's table, creating tables as needed.

    Each batch is read and written once, regardless of its topic count: it is staged partitioned
    by table, and each partition is then appended to its table under the current date's directory.
    To backfill, restart with a new checkpoint.
    """
    warehouse.create_namespace(settings.namespace)

    def get_or_create_table(name: str) -> Table | CatalogTable:
        table = warehouse.table(f"{settings.namespace}.{name}")
        table.evolve(ARCHIVE_SCHEMA, fixed=True)
        return table

    for name in settings.expected_tables:
        get_or_create_table(name)
    # A topic with nothing after its first dot would produce an empty, invalid table name.
    table_name = F.coalesce(
        F.nullif(archive_table_name(F.col("kafka_topic")), F.lit("")), F.lit("_")
    )

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        rows = to_archive_rows(batch).withColumn("table", table_name)
        with warehouse.root.staging_area() as staging_dir:
            rows.write.partitionBy("table").parquet(str(staging_dir))
            topics = batch.sparkSession.read.schema("kafka_topic string").parquet(
                str(staging_dir)
            )
            counts = _count_rows_by_topic(topics)
            today = datetime.now(UTC).date()
            for partition_dir in staging_dir.names():
                table = get_or_create_table(partition_dir.removeprefix("table="))
                table.append_files(
                    staging_dir / partition_dir, ARCHIVE_SCHEMA, commit, today
                )
        report(BatchReport(commit.number, counts))

    subscription = Subscription(pattern=settings.pattern, start=settings.start)
    return start_consumer(source, subscription, process_batch, checkpoint, interval)


def _count_rows_by_topic(df: DataFrame) -> dict[str, int]:
    limit = get_limit(df.sparkSession, "reportedTopics", MAX_REPORTED_TOPICS)
    counts = dict(sorted(df.groupBy("kafka_topic").count().take(limit)))
    if len(counts) == limit and (other_count := df.count() - sum(counts.values())):
        counts[OTHER_TOPICS] = other_count
    return counts


def is_archive(table: Table) -> bool:
    return table.schema.names == ARCHIVE_SCHEMA.names


def read_archive(warehouse: Warehouse) -> DataFrame:
    """Return the union of all archive tables in a warehouse, with a ``table_name`` column."""
    names = [
        name for name in warehouse.table_names() if is_archive(warehouse.table(name))
    ]
    df = warehouse.read_together(names, ARCHIVE_SCHEMA)
    return df.withColumn("table_name", F.substring_index("table_name", ".", -1))


def archive_topics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the silver topics of both source databases, and return all archived rows."""
    warehouse = Warehouse.for_new_run(spark)
    log = FileLog.stored(spark, data_dir)
    settings = ArchiveSettings(ARCHIVED_TOPICS_PATTERN)
    start_archive(
        log, warehouse, settings, warehouse.checkpoint("archive"), DRAIN
    ).awaitTermination()
    return read_archive(warehouse).selectExpr(
        *ARCHIVE_POSITION_COLUMNS,
        "table_name",
        "kafka_timestamp",
        "hex(kafka_key) AS key_hex",
        "hex(payload) AS payload_hex",
    )


def archive_from_latest(
    spark: SparkSession,
    data_dir: str,
    started_at: datetime = datetime(2025, 4, 1, tzinfo=UTC),
) -> DataFrame:
    """Archive silver topics, simulating a first start from the latest offsets at ``started_at``.

    Each partition's earlier backlog is skipped. Partitions that appear later are archived in full.
    """
    warehouse = Warehouse.for_new_run(spark)
    log = FileLog.stored(spark, data_dir)
    settings = ArchiveSettings(start=started_at)
    start_archive(
        log, warehouse, settings, warehouse.checkpoint("archive"), DRAIN
    ).awaitTermination()
    return read_archive(warehouse).selectExpr(
        *ARCHIVE_POSITION_COLUMNS, "kafka_timestamp", "length(payload) AS payload_bytes"
    )


ARCHIVED_MESSAGES_SQL = r"""
SELECT topic AS kafka_topic, log_partition AS kafka_partition, log_offset AS kafka_offset,
       lower(regexp_replace(replace(topic[8:], '.', '_'), '[^A-Za-z0-9_]+', '_', 'g'))
           AS table_name,
       log_time AS kafka_timestamp, hex(record_key) AS key_hex, hex(record_value) AS payload_hex
FROM topic_log
WHERE record_value IS NOT NULL AND regexp_full_match(
    topic, 'silver\.(accounts|banks|branches|customers|transactions|oracle_esw\..*)')
"""

MESSAGES_AFTER_START_SQL = """
SELECT topic AS kafka_topic, log_partition AS kafka_partition, log_offset AS kafka_offset,
       log_time AS kafka_timestamp, octet_length(record_value)::INT AS payload_bytes
FROM topic_log
WHERE starts_with(topic, 'silver.')
QUALIFY record_value IS NOT NULL AND coalesce(
    log_offset > max(log_offset) FILTER (log_time < TIMESTAMPTZ '2025-04-01 00:00:00+00')
                 OVER (PARTITION BY topic, log_partition), true)
"""
