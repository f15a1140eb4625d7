"""Reports for silver table approval: name mappings, proposed columns and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailrace.deployment import (
    PERMIT_SILVER_PREFIX,
    RAW_PREFIX,
    ROUTE_FIELD,
    SCHEMA_CHANGE_TOPIC,
)
from tailrace.functions.avro import describe_envelope, struct_projection
from tailrace.functions.frames import frame_schema_id
from tailrace.functions.naming import (
    archive_table_name,
    silver_topic_name,
    source_table_name,
    target_table_name,
)
from tailrace.functions.times import from_epoch_millis
from tailrace.operators.decoding import decode
from tailrace.session import collect_bounded, logger, materialize
from tailrace.sources.logs import FileLog, Subscription
from tailrace.sources.registry import MAX_SCHEMAS, SchemaRegistry, read_registry
from tailrace.sources.tables import table_path

_SCHEMA_CHANGE_FIELDS = """
    ts_ms bigint,
    tableChanges array<struct<
        type string,
        id string,
        table struct<
            primaryKeyColumnNames array<string>,
            columns array<struct<
                name string, typeName string, length int, scale int, optional boolean
            >>
        >
    >>
"""


def describe_schemas_in_use(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Describe the registered schemas referenced in message frames; see ``describe_envelope``."""
    schema_ids = messages.select(
        frame_schema_id("record_value").alias("schema_id")
    ).distinct()
    descriptions = registry.join(schema_ids, "schema_id").withColumn(
        "described", describe_envelope("schema_json")
    )
    return descriptions.select("schema_id", "artifact_id", "described.*")


def column_proposal(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the proposed silver topic, table and columns for each schema in use on ``raw-TB_*``.

    Schemas whose row record isn't directly under ``before`` or ``after`` are logged and skipped.
    """
    messages = (
        FileLog.stored(spark, data_dir)
        .read()
        .filter(F.col("topic").startswith("raw-TB_"))
    )
    registry = read_registry(spark, table_path(data_dir, "schema_registry"))
    schemas_in_use = materialize(describe_schemas_in_use(messages, registry))
    unsupported_schemas = schemas_in_use.filter("NOT row_at_top").select(
        "schema_id", "artifact_id"
    )
    for schema in collect_bounded(unsupported_schemas, MAX_SCHEMAS, "schemas"):
        logger.warning("schema %d of %s is in use but has no row record", *schema)

    source_table = F.substring_index("namespace", ".", -1)
    columns = F.posexplode(F.array_prepend("columns.name", ROUTE_FIELD)).alias(
        "index", "column_name"
    )
    return (
        schemas_in_use.filter("row_at_top")
        .select("*", columns)
        .select(
            "schema_id",
            F.expr("index + 1 AS ordinal"),
            source_table.alias("source_table"),
            F.concat(F.lit(RAW_PREFIX), source_table).alias("bronze_topic"),
            silver_topic_name(source_table, PERMIT_SILVER_PREFIX).alias("silver_topic"),
            target_table_name(source_table).alias("target_table"),
            "column_name",
        )
    )


def schema_version_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List added, dropped and retyped columns and message counts per raw permit schema version."""
    registry = read_registry(spark, table_path(data_dir, "schema_registry"))
    column_types = F.map_from_entries(describe_envelope("schema_json")["columns"])
    version_window = Window.partitionBy("artifact_id").orderBy("artifact_version")
    drift = (
        registry.filter("group_id = 'oracle-esw' AND startswith(artifact_id, 'raw-')")
        .withColumn("new", column_types)
        .withColumn("old", F.lag("new").over(version_window))
        .selectExpr(
            "*", "explode(array_union(map_keys(old), map_keys(new))) AS column_name"
        )
        .selectExpr("*", "old[column_name] AS old_type", "new[column_name] AS new_type")
        .filter("old_type IS DISTINCT FROM new_type")
    )
    usage = (
        FileLog.stored(spark, data_dir)
        .read()
        .groupBy(frame_schema_id("record_value").alias("schema_id"))
        .agg(F.count("*").alias("messages"), F.min("log_time").alias("first_seen"))
    )
    return drift.join(usage, "schema_id", "left").selectExpr(
        "artifact_id",
        "artifact_version",
        "column_name",
        """CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'dropped'
                ELSE 'retyped' END AS drift""",
        "old_type",
        "new_type",
        "nvl(messages, 0) AS messages",
        "first_seen",
    )


def schema_change_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the database's schema-change events to one row per changed table and column.

    A change without columns, such as a dropped table, produces one row with ordinal 0.
    """
    messages = FileLog.stored(spark, data_dir).read(
        Subscription((SCHEMA_CHANGE_TOPIC,))
    )
    events = decode(
        messages,
        SchemaRegistry.stored(spark, data_dir),
        struct_projection(_SCHEMA_CHANGE_FIELDS),
    )
    changes = events.selectExpr(
        "log_partition",
        "log_offset",
        "record.ts_ms",
        "posexplode(record.tableChanges) AS (i, change)",
    )
    columns = changes.selectExpr(
        "*", "posexplode_outer(change.table.columns) AS (j, column)"
    )
    return columns.withColumn("changed_at", from_epoch_millis("ts_ms")).selectExpr(
        "log_partition",
        "log_offset",
        "i + 1 AS change_no",
        "nvl(j + 1, 0) AS ordinal",
        "changed_at",
        "change.type AS change_type",
        "change.id AS table_id",
        "column.name AS column_name",
        "column.typeName AS type_name",
        "column.length AS column_length",
        "column.scale AS column_scale",
        "column.optional AS is_optional",
        "array_contains(nvl(change.table.primaryKeyColumnNames, array()), column.name) AS is_key",
    )


def topic_name_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every naming rule to each topic and count the topics that share its archive table."""
    topic = F.col("topic")
    source_table = source_table_name(topic, RAW_PREFIX)
    name_columns = {
        "full_style_topic": silver_topic_name(topic, PERMIT_SILVER_PREFIX, RAW_PREFIX),
        "last_segment_topic": silver_topic_name(topic, style="last-segment"),
        "source_table": source_table,
        "target_table": target_table_name(source_table),
        "archive_table": archive_table_name(topic),
    }
    topics = (
        FileLog.stored(spark, data_dir)
        .read()
        .groupBy("topic")
        .agg(F.count("*").alias("messages"))
    )
    topics_per_table = F.count("*").over(Window.partitionBy("archive_table"))
    return topics.withColumns(name_columns).withColumn(
        "topics_sharing", topics_per_table
    )


TOPIC_NAMES_SQL = r"""
WITH named AS (
    SELECT topic, count(*) AS messages,
           'silver.oracle_esw.' || regexp_replace(topic, '^raw-', '') AS full_style_topic,
           'silver.' || regexp_replace(topic, '^.*\.([^.]+)$', '\1') AS last_segment_topic,
           regexp_replace(topic, '^(raw-){1,2}', '') AS source_table,
           'silver.' || lower(source_table) AS target_table,
           lower(regexp_replace(replace(regexp_replace(topic, '^[^.]*\.', ''), '.', '_'),
                                '[^A-Za-z0-9_]+', '_', 'g')) AS archive_table
    FROM topic_log GROUP BY topic
)
SELECT *, count(*) OVER (PARTITION BY archive_table) AS topics_sharing FROM named
"""
