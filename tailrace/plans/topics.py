"""Batch jobs that scan, decode, encode and copy topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailrace.avro.schema import to_spark_type
from tailrace.deployment import BANK_PREFIX, BANK_TABLES, SILVER_TOPICS_PATTERN
from tailrace.functions.avro import to_framed_avro, struct_projection
from tailrace.functions.frames import frame_body, frame_kind, frame_schema_id
from tailrace.functions.json_text import KEEP_NULLS_OPTIONS
from tailrace.functions.naming import rerouted_topic
from tailrace.functions.times import from_epoch_millis
from tailrace.operators.decoding import decode, decode_as, decode_by_probing
from tailrace.operators.envelopes import with_readable_image
from tailrace.operators.schemas import merge_schemas
from tailrace.plans.capture import CAPTURE_RULES
from tailrace.sinks.commits import Commit
from tailrace.sources.logs import POSITION_COLUMNS, FileLog, MessageLog, Subscription
from tailrace.sources.registry import SchemaRegistry
from tailrace.sources.tables import read_table


def read_records(log: MessageLog, registry: SchemaRegistry, topic: str) -> DataFrame:
    """Decode a topic into a ``record`` column that has the fields of all its schema versions."""
    artifact_id = registry.latest(f"{topic}-value").artifact_id
    schema = merge_schemas(
        to_spark_type(version.parsed) for version in registry.versions(artifact_id)
    )
    return decode(log.read(Subscription((topic,))), registry, struct_projection(schema))


def reroute(
    source: MessageLog, target: MessageLog, pattern: str, replacement: str
) -> None:
    """Copy topics matching ``pattern`` to renamed topics, preserving keys, values and order."""
    routing_columns = {
        "origin": F.struct(*POSITION_COLUMNS),
        "topic": rerouted_topic(F.col("topic"), pattern, replacement),
    }
    target.publish(
        source.read(Subscription(pattern=pattern)).withColumns(routing_columns),
        Commit.once(),
    )


def _hex_encode_messages(messages: DataFrame) -> DataFrame:
    return messages.selectExpr(
        *POSITION_COLUMNS,
        "log_time",
        "hex(record_key) AS key_hex",
        "hex(record_value) AS value_hex",
    )


def topic_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw messages from the bank's five CDC topics."""
    subscription = Subscription(tuple(BANK_PREFIX + table for table in BANK_TABLES))
    return _hex_encode_messages(FileLog.stored(spark, data_dir).read(subscription))


def topic_pattern_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw messages from topics whose names fully match the silver pattern."""
    return _hex_encode_messages(
        FileLog.stored(spark, data_dir).read(
            Subscription(pattern=SILVER_TOPICS_PATTERN)
        )
    )


def topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message count, tombstone count and time range of each topic."""
    return (
        read_table(spark, data_dir, "topic_log")
        .groupBy("topic")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.isnull("record_value")).alias("tombstones"),
            F.min("log_time").alias("first_time"),
            F.max("log_time").alias("last_time"),
        )
    )


def wire_unframe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each value into its schema id and body; both are null unless the value is framed."""
    schema_id = frame_schema_id("record_value")
    return read_table(spark, data_dir, "topic_log").select(
        *POSITION_COLUMNS,
        frame_kind("record_value").alias("frame"),
        schema_id.alias("schema_id"),
        F.when(schema_id.isNotNull(), F.hex(frame_body("record_value"))).alias(
            "body_hex"
        ),
    )


def avro_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the permit comments, written in three schema versions, into one merged schema.

    Delete events use the before image.
    """
    log = FileLog.stored(spark, data_dir)
    registry = SchemaRegistry.stored(spark, data_dir)
    changes = read_records(log, registry, "raw-TB_CB_LPCO_CMNT").filter(
        "record IS NOT NULL"
    )
    images = changes.withColumn("image", F.coalesce("record.after", "record.before"))
    flattened = images.select(*POSITION_COLUMNS, "schema_id", "record.op", "image.*")
    return flattened.toDF(*map(str.lower, flattened.columns))


def avro_probe_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the FX rates topic into typed quotes, probing for each producer's header length."""
    topic = "nbe.fx.rates"
    schema = SchemaRegistry.stored(spark, data_dir).latest(f"{topic}-value")
    messages = FileLog.stored(spark, data_dir).read(Subscription((topic,)))
    quotes = decode_by_probing(
        messages, {topic: schema}, struct_projection(to_spark_type(schema.parsed))
    )
    as_of = from_epoch_millis("record.asOf").alias("as_of")
    return quotes.select(
        *POSITION_COLUMNS, "header_length", as_of, "record.pair", "record.rate"
    )


def avro_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each stored tax payment as a framed Avro message using its topic's latest schema."""
    schema = SchemaRegistry.stored(spark, data_dir).latest("mor.tax.payments-value")
    record = F.expr(
        "struct(payment_id AS paymentId, tin, amount, currency, unix_millis(paid_at) AS paidAt)"
    )
    value = to_framed_avro(record, schema.schema_id, schema.schema_json)
    return read_table(spark, data_dir, "tax_payments").select(
        "log_offset", F.hex(value).alias("value_hex")
    )


def coerce_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each permit rule change's before and after images as JSON, with exact decimals."""
    topic = "raw-TB_CB_LPCO_MPNG"
    registry = SchemaRegistry.stored(spark, data_dir)
    messages = FileLog.stored(spark, data_dir).read(Subscription((topic,)))
    changes = decode_as(
        messages, registry, registry.latest(f"{topic}-value"), ["before", "after"]
    )
    images = with_readable_image(
        changes.filter("record IS NOT NULL"), "record", "envelope"
    )
    return images.select(
        *POSITION_COLUMNS, F.to_json("image", KEEP_NULLS_OPTIONS).alias("images_json")
    )


def topic_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish unrouted permit CDC topics under their ``raw-`` names."""
    target = FileLog.for_new_run(spark)
    reroute(FileLog.stored(spark, data_dir), target, *CAPTURE_RULES.route)
    return target.read_published().selectExpr(
        "origin.*",
        "topic AS routed_topic",
        "hex(record_key) AS key_hex",
        "hex(record_value) AS value_hex",
    )


_MESSAGES_SQL = """
SELECT topic, log_partition, log_offset, log_time, hex(record_key) AS key_hex,
       hex(record_value) AS value_hex
FROM topic_log
"""

BANK_MESSAGES_SQL = f"""
{_MESSAGES_SQL} WHERE topic IN ('pg1.nbe_mock.accounts', 'pg1.nbe_mock.banks', 'pg1.nbe_mock.branches',
                            'pg1.nbe_mock.customers', 'pg1.nbe_mock.transactions')
"""

SILVER_MESSAGES_SQL = f"{_MESSAGES_SQL} WHERE starts_with(topic, 'silver.')"

TOPIC_COUNTS_SQL = """
SELECT topic, count(*) AS messages, count(*) - count(record_value) AS tombstones,
       min(log_time) AS first_time, max(log_time) AS last_time
FROM topic_log GROUP BY topic
"""

UNFRAMED_VALUES_SQL = """
SELECT topic, log_partition, log_offset,
       CASE WHEN record_value IS NULL THEN 'null_value'
            WHEN octet_length(record_value) < 5 THEN 'too_short'
            WHEN hex(record_value)[:2] != '00' THEN 'bad_magic' ELSE 'framed' END AS frame,
       IF(frame = 'framed', ('0x' || hex(record_value)[3:10])::BIGINT, NULL) AS schema_id,
       IF(frame = 'framed', hex(record_value)[11:], NULL) AS body_hex
FROM topic_log
"""

REROUTED_MESSAGES_SQL = """
SELECT topic, log_partition, log_offset, 'raw-' || topic[16:] AS routed_topic,
       hex(record_key) AS key_hex, hex(record_value) AS value_hex
FROM topic_log WHERE starts_with(topic, 'oracle_esw.ESW.')
"""
