"""Decode previously archived messages into typed tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tailrace.deployment import QUARANTINE_NAMESPACE, ROUTE_FIELD
from tailrace.functions.records import with_real_times
from tailrace.functions.times import utc_date
from tailrace.operators.days import AffectedDays
from tailrace.operators.routing import SingleTable
from tailrace.sinks.commits import Commit
from tailrace.sinks.warehouse import Warehouse
from tailrace.sources.logs import POSITION_COLUMNS, FileLog
from tailrace.sources.registry import SchemaRegistry
from tailrace.sources.tables import ACCOUNT_COLUMNS, LOG_SCHEMA, stream_files
from tailrace.streaming.archive import (
    ARCHIVE_SCHEMA,
    ArchiveSettings,
    start_archive,
    to_log_rows,
)
from tailrace.streaming.runner import DRAIN, start_foreach_batch
from tailrace.streaming.table_sink import TableSink


def curate_archive(
    warehouse: Warehouse,
    archive_table: str,
    target_table: str,
    registry: SchemaRegistry,
    transform: Callable[[DataFrame], DataFrame] = with_real_times,
) -> None:
    """Decode an archive table into a typed table, preserving each row's log position.

    Undecodable payloads go to the target's own quarantine table. Each run reads only unprocessed
    archive files and skips positions that are already stored, so reruns, backfills and archive
    compaction do not create duplicates. Each position has a single timestamp, so the duplicate
    check scans only the target's daily partitions that the batch touches.
    """
    column_mapping = dict(zip((*POSITION_COLUMNS, "log_time"), ARCHIVE_SCHEMA.names))
    sink = TableSink(
        registry,
        warehouse,
        SingleTable(target_table),
        keep=list(column_mapping),
        by_day=utc_date("kafka_timestamp"),
        quarantine_table=f"{QUARANTINE_NAMESPACE}.{target_table.replace('.', '_')}",
        transform=lambda df: transform(
            df.withColumnsRenamed(column_mapping).drop(ROUTE_FIELD)
        ),
    )

    def process_batch(messages: DataFrame, commit: Commit) -> None:
        days = AffectedDays.of(messages, utc_date("log_time"))
        curated = warehouse.table(target_table).read_days(
            days, ARCHIVE_SCHEMA[: len(POSITION_COLUMNS)]
        )
        quarantined = (
            warehouse.table(sink.quarantine_table)
            .read(LOG_SCHEMA)
            .select(*POSITION_COLUMNS)
        )
        deduplicated = messages.dropDuplicates(list(POSITION_COLUMNS))
        sink.write(
            deduplicated.join(
                quarantined.union(curated), list(POSITION_COLUMNS), "left_anti"
            ),
            commit,
        )

    archive_stream = stream_files(
        warehouse.spark, warehouse.table(archive_table).location, ARCHIVE_SCHEMA
    )
    checkpoint = warehouse.checkpoint(f"curate-{archive_table}-{target_table}")
    start_foreach_batch(
        to_log_rows(archive_stream), process_batch, checkpoint, DRAIN
    ).awaitTermination()


def archive_curate_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the silver accounts topic without decoding, curate it and return the typed table."""
    warehouse = Warehouse.for_new_run(spark)
    log = FileLog.stored(spark, data_dir)
    settings = ArchiveSettings(r"silver\.accounts", expected_tables=("accounts",))
    start_archive(
        log, warehouse, settings, warehouse.checkpoint("archive"), DRAIN
    ).awaitTermination()
    registry = SchemaRegistry.stored(spark, data_dir)
    curate_archive(warehouse, "silver.accounts", "curated.accounts", registry)
    account_ddl = ACCOUNT_COLUMNS.replace("opened_date int", "opened_date date")
    position_ddl = "kafka_partition int, kafka_offset bigint, kafka_timestamp timestamp"
    return warehouse.table("curated.accounts").read(f"{position_ddl}, {account_ddl}")
