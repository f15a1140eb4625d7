"""Merge the agency feeds into one event stream with a common schema."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tailrace.avro.schema import to_spark_type
from tailrace.deployment import UNIFIED_TOPIC
from tailrace.files import StoragePath
from tailrace.functions.avro import to_framed_avro, struct_projection
from tailrace.functions.times import from_epoch_millis, null_if_out_of_range
from tailrace.operators.decoding import decode_as, decode_by_probing
from tailrace.operators.events import (
    FEEDS,
    Feed,
    build_event_by_topic,
    union_feeds,
    with_report_column_names,
)
from tailrace.operators.schemas import merge_schemas
from tailrace.session import run_concurrently
from tailrace.sinks.commits import Commit, commit_rows
from tailrace.sinks.landing import quarantine
from tailrace.sinks.warehouse import Warehouse
from tailrace.sources.logs import POSITION_COLUMNS, FileLog, MessageLog, Subscription
from tailrace.sources.registry import SchemaRegistry
from tailrace.sources.tables import (
    SCHEMAS,
    read_files,
    stream_files,
    stream_table,
    table_path,
)
from tailrace.streaming.runner import (
    DRAIN,
    BatchReport,
    BatchReporter,
    cache_batch,
    log_report,
    start_foreach_batch,
    start_consumer,
)
from tailrace.streaming.state_tables import KeyedTable

EVENT_SCHEMA = """
    sourceSystem string, eventType string, eventTime timestamp, key string, payload string,
    record_key string, log_offset bigint
"""


def start_unify(
    spark: SparkSession,
    input_paths: Mapping[Feed, str],
    output_dir: str,
    checkpoint: str,
    interval: str = "5 seconds",
    output_name: str = UNIFIED_TOPIC,
) -> StreamingQuery:
    """Stream decoded feeds from their Parquet paths to ``output_dir/output_name``.

    The checkpoint tracks an offset for each feed. Late events are never dropped.
    """
    streams = {
        feed: stream_files(spark, path, SCHEMAS[feed.name])
        for feed, path in input_paths.items()
    }
    # Checkpoints identify sources by position, so sort them to be independent of the input order.
    sorted_streams = dict(sorted(streams.items(), key=lambda entry: entry[0].name))
    output_path = StoragePath(spark, output_dir) / output_name
    output_path.make_folder()

    def process_batch(events: DataFrame, commit: Commit) -> None:
        commit_rows(events, output_path, commit)

    return start_foreach_batch(
        union_feeds(sorted_streams), process_batch, checkpoint, interval
    )


def read_events(
    spark: SparkSession, output_dir: str, output_name: str = UNIFIED_TOPIC
) -> DataFrame:
    """Read the events written by ``start_unify``."""
    return read_files(spark, f"{output_dir}/{output_name}", EVENT_SCHEMA)


def start_unify_topics(
    source: MessageLog,
    registry: SchemaRegistry,
    target: MessageLog,
    warehouse: Warehouse,
    checkpoint: str,
    interval: str = "5 seconds",
    feeds: tuple[Feed, ...] = FEEDS,
    output_topic: str = UNIFIED_TOPIC,
    report: BatchReporter = log_report,
) -> StreamingQuery:
    """Decode the feed topics, regardless of header format, and publish unified events as framed Avro.

    Record keys are preserved. Tombstones are dropped, and undecodable values are quarantined in
    the warehouse.
    """
    output_schema = registry.latest(f"{output_topic}-value")
    event = build_event_by_topic(feeds, F.col("record"))
    encoded_event = to_framed_avro(
        event, output_schema.schema_id, output_schema.schema_json
    )

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        registry.refresh()
        schemas = {feed.topic: registry.latest(f"{feed.topic}-value") for feed in feeds}
        merged_schema = merge_schemas(
            to_spark_type(entry.parsed) for entry in schemas.values()
        )
        non_null_df = batch.filter("record_value IS NOT NULL")
        with cache_batch(
            decode_by_probing(non_null_df, schemas, struct_projection(merged_schema))
        ) as decoded_df:
            messages = decoded_df.filter("record IS NOT NULL").select(
                F.lit(output_topic).alias("topic"),
                "log_partition",
                "log_time",
                "record_key",
                encoded_event.alias("record_value"),
                F.struct(*POSITION_COLUMNS).alias("origin"),
            )
            rejected = dict(decoded_df.groupBy("reason").count().collect())
            written = {output_topic: rejected.pop(None, 0)}
            actions = [partial(target.publish, messages, commit)]
            if rejected:
                actions.append(partial(quarantine, decoded_df, warehouse, commit))
            run_concurrently(batch.sparkSession, actions)
        report(BatchReport(commit.number, written, rejected))

    subscription = Subscription(tuple(feed.topic for feed in feeds))
    return start_consumer(source, subscription, process_batch, checkpoint, interval)


class LatestEvents:
    """Maintains the last published event for each business key in ``<namespace>.latest_events``.

    The event with the highest offset is kept, even if its event time is earlier. ``versions`` is
    the number of events for the key.
    """

    def __init__(self, warehouse: Warehouse, namespace: str = "gold"):
        self.events = KeyedTable(
            warehouse,
            f"{namespace}.latest_events",
            f"{EVENT_SCHEMA}, versions bigint",
            key=["sourceSystem", "key"],
            order=["log_offset"],
            totals=["versions"],
        )

    def start(
        self, events: DataFrame, checkpoint: str, interval: str = "60 seconds"
    ) -> StreamingQuery:
        changes = events.withColumn("versions", F.lit(1))
        return self.events.follow(changes, checkpoint, interval)


def unify_feeds_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the five stored feeds into one output and return its events."""
    warehouse = Warehouse.for_new_run(spark)
    input_paths = {feed: table_path(data_dir, feed.name) for feed in FEEDS}
    output_dir = str(warehouse.root)
    start_unify(
        spark, input_paths, output_dir, warehouse.checkpoint("unify"), DRAIN
    ).awaitTermination()
    return with_report_column_names(read_events(spark, output_dir))


def unify_feeds_from_wire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log's five feed topics, then decode and return the published events."""
    warehouse = Warehouse.for_new_run(spark)
    registry = SchemaRegistry.stored(spark, data_dir)
    source = FileLog.stored(spark, data_dir)
    target = FileLog.for_new_run(spark)
    checkpoint = warehouse.checkpoint("unify")
    start_unify_topics(
        source, registry, target, warehouse, checkpoint, DRAIN
    ).awaitTermination()
    schema = registry.latest(f"{UNIFIED_TOPIC}-value")
    return decode_as(target.read_published(), registry, schema).select(
        "origin.*",
        F.col("record.sourceSystem").alias("source_system"),
        F.col("record.eventType").alias("event_type"),
        null_if_out_of_range(from_epoch_millis("record.eventTime")).alias("event_time"),
        F.col("record.key").alias("event_key"),
        "record.payload",
    )


def unified_latest_per_key_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the five feeds as unified events and return the latest event per business key."""
    warehouse = Warehouse.for_new_run(spark)
    job = LatestEvents(warehouse)
    events = union_feeds(
        {feed: stream_table(spark, data_dir, feed.name) for feed in FEEDS}
    )
    job.start(events, warehouse.checkpoint("latest"), DRAIN).awaitTermination()
    return job.events.read().selectExpr(
        "sourceSystem AS source_system",
        "key AS event_key",
        "log_offset",
        "eventTime AS event_time",
        "record_key",
        "versions",
    )


EVENT_KEYS_SQL = """
SELECT 'MoR' AS source_system, log_offset, payment_id AS event_key, paid_at AS event_time,
       record_key
FROM tax_payments
UNION ALL SELECT 'ECC', log_offset, permit_id, issued_at, record_key FROM trade_permits
UNION ALL SELECT 'MoTRI', log_offset, permit_no, valid_until, record_key FROM transport_permits
UNION ALL SELECT 'NBE', log_offset, pair, as_of, record_key FROM fx_rates
UNION ALL SELECT 'MoE', log_offset, school_id, reported_at, record_key FROM education_stats
"""

LATEST_EVENTS_SQL = f"""
SELECT source_system, event_key, log_offset, event_time, record_key,
       count(*) OVER (PARTITION BY source_system, event_key) AS versions
FROM ({EVENT_KEYS_SQL})
QUALIFY log_offset = max(log_offset) OVER (PARTITION BY source_system, event_key)
"""
