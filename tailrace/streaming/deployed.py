"""Silver flow and table sink jobs configured for the permit and bank databases."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tailrace.deployment import (
    BANK_PREFIX,
    BANK_TABLES,
    PERMIT_SILVER_PREFIX,
    PERMIT_SILVER_TOPICS_PATTERN,
    PERMIT_TABLES,
    RAW_PREFIX,
    ROUTE_FIELD,
    SILVER_TOPICS_PATTERN,
)
from tailrace.functions.avro import struct_projection
from tailrace.functions.frames import frame_body, frame_schema_id
from tailrace.functions.naming import archive_table_name
from tailrace.functions.records import with_real_times
from tailrace.functions.text import lookup, quote_identifier, quote_literal
from tailrace.operators.decoding import decode
from tailrace.operators.groups import with_group_aggregates
from tailrace.operators.routing import DynamicRouting, StaticRouting
from tailrace.operators.schemas import conform_to_schema
from tailrace.sinks.landing import QUARANTINE_TABLE
from tailrace.sinks.warehouse import Warehouse
from tailrace.sources.logs import FileLog, Subscription
from tailrace.sources.registry import SchemaRegistry
from tailrace.sources.tables import LOG_SCHEMA, PERMIT_COLUMNS, SCHEMAS
from tailrace.streaming.archive import ArchiveSettings, read_archive, start_archive
from tailrace.streaming.runner import DRAIN
from tailrace.streaming.silver import (
    SilverFlow,
    SilverSettings,
    SourceTask,
    preview_routes,
    list_routes,
)
from tailrace.streaming.table_sink import TableSink

PERMIT_TASK = SourceTask(
    "permits", {RAW_PREFIX + table: table for table in PERMIT_TABLES}
)
BANK_TASK = SourceTask(
    "bank", {BANK_PREFIX + name: name for name in BANK_TABLES}, with_real_times
)

PROPOSED_PERMIT_FLOW = SilverSettings(
    topics=PERMIT_TASK.tables,
    tasks=(PERMIT_TASK,),
    topic_prefix=PERMIT_SILVER_PREFIX,
    strip_prefix=RAW_PREFIX,
    record_namespace="silver.oracle_esw",
    schema_group="oracle-esw-silver",
)
PERMIT_FLOW = replace(PROPOSED_PERMIT_FLOW, approved=True)
BANK_FLOW = SilverSettings(
    topics=BANK_TASK.tables,
    tasks=(BANK_TASK,),
    approved=True,
    name_style="last-segment",
    schema_group="pg1-silver",
)

PERMIT_HISTORY_TABLES = tuple(f"silver.{table.lower()}" for table in PERMIT_TABLES)
PERMIT_HISTORY_COLUMNS = f"{ROUTE_FIELD} string, {PERMIT_COLUMNS.lower()}"
PERMIT_SILVER_TOPICS = Subscription(pattern=PERMIT_SILVER_TOPICS_PATTERN)

# Maps each bank transaction table to a regex matching the channels routed to it.
CHANNEL_TABLES = {
    "silver.txn_remote": "MOBILE|INTERNET",
    "silver.txn_self_service": "MOBILE|ATM|POS",
    "silver.txn_counter": "BRANCH",
}

# Audit columns shared by all permit tables.
AUDIT_COLUMNS = """
    del_yn string, frst_regst_id string, frst_rgsr_dttm bigint, last_modfr_id string,
    last_mod_dttm bigint
"""


def _create_flow(
    spark: SparkSession, data_dir: str, settings: SilverSettings
) -> SilverFlow:
    warehouse = Warehouse.for_new_run(spark)
    registry = SchemaRegistry.stored(spark, data_dir, str(warehouse.root / "schemas"))
    return SilverFlow(FileLog.stored(spark, data_dir), registry, warehouse, settings)


def land_change_topics(
    spark: SparkSession, data_dir: str, settings: SilverSettings
) -> Warehouse:
    """Load the stored log's CDC topics into history tables in a new warehouse."""
    flow = _create_flow(spark, data_dir, settings)
    flow.start_tables(
        flow.warehouse.checkpoint("typed_tables"), DRAIN
    ).awaitTermination()
    return flow.warehouse


def _publish_silver_topics(flow: SilverFlow) -> FileLog:
    silver = FileLog.for_new_run(flow.warehouse.spark)
    flow.start_topics(
        silver, flow.warehouse.checkpoint("silver_topics"), DRAIN
    ).awaitTermination()
    return silver


def _drain(sink: TableSink, log: FileLog, subscription: Subscription) -> None:
    sink.start(
        log, subscription, sink.warehouse.checkpoint("table_sink"), DRAIN
    ).awaitTermination()


def approval_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each permit topic's destination and pending message count before approval."""
    return preview_routes(FileLog.stored(spark, data_dir), PROPOSED_PERMIT_FLOW)


def cdc_to_typed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the eight permit CDC topics into history tables, and return the permit history."""
    permits = land_change_topics(spark, data_dir, PERMIT_FLOW).table(
        "silver.tb_cb_lpco"
    )
    return permits.read(PERMIT_HISTORY_COLUMNS)


def bank_source_task_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five bank topics with temporal type conversion, and return the transactions."""
    transactions = land_change_topics(spark, data_dir, BANK_FLOW).table(
        "silver.transactions"
    )
    return transactions.read(f"{ROUTE_FIELD} string, {SCHEMAS['bank_txns']}")


def bronze_to_silver_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish permit after images to silver topics, and return the published messages."""
    flow = _create_flow(spark, data_dir, PERMIT_FLOW)
    silver = _publish_silver_topics(flow)
    columns_by_id = {
        entry.schema_id: ",".join(field.name for field in entry.parsed.fields)
        for table in PERMIT_TABLES
        for entry in flow.registry.versions(f"{PERMIT_SILVER_PREFIX}{table}-value")
    }
    return silver.read_published().select(
        "origin.*",
        F.col("topic").alias("silver_topic"),
        F.hex("record_key").alias("key_hex"),
        lookup(frame_schema_id("record_value"), columns_by_id)
        .cast("string")
        .alias("column_names"),
        F.hex(frame_body("record_value")).alias("body_hex"),
    )


def silver_table_sink_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route silver permit records to their eight tables, and return each row's audit columns.

    ``filled_columns`` counts the row's non-null values across all columns of its table.
    """
    warehouse = Warehouse.for_new_run(spark)
    routing = StaticRouting.by_name(PERMIT_HISTORY_TABLES)
    sink = TableSink(SchemaRegistry.stored(spark, data_dir), warehouse, routing)
    _drain(sink, FileLog.stored(spark, data_dir), PERMIT_SILVER_TOPICS)
    output_schema = StructType.fromDDL(
        f"table_name string, {AUDIT_COLUMNS}, filled_columns int"
    )

    def read_audit_rows(name: str) -> DataFrame:
        table = warehouse.table(name)
        if not table.exists():
            return table.read(output_schema)
        non_null_count = " + ".join(
            f"int({quote_identifier(col)} IS NOT NULL)" for col in table.schema.names
        )
        extra_exprs = (
            f"{quote_literal(name)} AS table_name",
            f"{non_null_count} AS filled_columns",
        )
        return conform_to_schema(
            table.read().selectExpr("*", *extra_exprs), output_schema
        )

    return reduce(DataFrame.union, map(read_audit_rows, PERMIT_HISTORY_TABLES))


def dynamic_table_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route silver records by their route field; count written and rejected records per route."""
    warehouse = Warehouse.for_new_run(spark)
    registry = SchemaRegistry.stored(spark, data_dir)
    sink = TableSink(registry, warehouse, DynamicRouting())
    _drain(
        sink,
        FileLog.stored(spark, data_dir),
        Subscription(pattern=SILVER_TOPICS_PATTERN),
    )

    tables = set(warehouse.table_names()) - {QUARANTINE_TABLE}
    written_counts = (
        warehouse.read_together(tables, f"{ROUTE_FIELD} string")
        .groupBy(
            F.col(ROUTE_FIELD).alias("route"), F.lower(ROUTE_FIELD).alias("table_name")
        )
        .agg(F.count("*").alias("records"))
    )
    quarantined = warehouse.table(QUARANTINE_TABLE).read(f"{LOG_SCHEMA}, reason string")
    rejected_messages = quarantined.filter("reason = 'refused_route'")
    rejected_counts = (
        decode(rejected_messages, registry, struct_projection(f"{ROUTE_FIELD} string"))
        .groupBy(F.expr(f"nvl(record.{ROUTE_FIELD}, '') AS route"))
        .agg(F.count("*").alias("records"))
        .selectExpr("route", "NULL AS table_name", "records", "0L AS table_rows")
    )
    with_totals = with_group_aggregates(
        written_counts, ["table_name"], ["route"], sums={"table_rows": "records"}
    )
    return with_totals.select(*rejected_counts.columns).union(rejected_counts)


def route_by_patterns_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out silver transactions to three tables by channel, and return all written rows."""
    warehouse = Warehouse.for_new_run(spark)
    routing = StaticRouting(CHANNEL_TABLES)
    sink = TableSink(
        SchemaRegistry.stored(spark, data_dir), warehouse, routing, "channel"
    )
    _drain(
        sink, FileLog.stored(spark, data_dir), Subscription(("silver.transactions",))
    )
    schema = SCHEMAS["bank_txns"].replace("txn_date timestamp", "txn_date bigint")
    return warehouse.read_together(CHANNEL_TABLES, schema)


def silver_dual_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the permit pipeline end to end, and return each stage's row count by source table.

    Raw topics are transformed into silver topics, which two independent jobs write to typed tables
    and raw archives. The silver message, typed row and archive row counts must match.
    """
    flow = _create_flow(spark, data_dir, PERMIT_FLOW)
    silver = _publish_silver_topics(flow)
    warehouse = flow.warehouse
    sink = TableSink(
        flow.registry, warehouse, StaticRouting.by_name(PERMIT_HISTORY_TABLES)
    )
    settings = ArchiveSettings(PERMIT_SILVER_TOPICS_PATTERN, expected_tables=())
    query = start_archive(
        silver, warehouse, settings, warehouse.checkpoint("archive"), DRAIN
    )
    try:
        _drain(sink, silver, PERMIT_SILVER_TOPICS)
    finally:
        query.awaitTermination()

    raw = flow.source.read(Subscription(PERMIT_FLOW.topics))
    typed_rows = warehouse.read_together(PERMIT_HISTORY_TABLES, f"{ROUTE_FIELD} string")
    archived = read_archive(warehouse)
    stages = {
        "raw_messages": raw.selectExpr("topic AS input_topic"),
        "silver_messages": silver.read().selectExpr("topic AS silver_topic"),
        "typed_rows": typed_rows.selectExpr("table_name AS typed_table"),
        "archive_rows": archived.selectExpr("'silver.' || table_name AS archive_table"),
    }
    archive_table = F.concat(
        F.lit("silver."), archive_table_name(F.col("silver_topic"))
    )
    report = list_routes(spark, PERMIT_FLOW).withColumns(
        {"typed_table": F.col("target_table"), "archive_table": archive_table}
    )
    for metric, stage_df in stages.items():
        counts = stage_df.groupBy(stage_df.columns).agg(F.count("*").alias(metric))
        report = report.join(counts, stage_df.columns, "left")
    return report.select(
        "source_table", "typed_table", "archive_table", *stages
    ).fillna(0)
