"""Decode Avro message values from a log and attach a rejection reason to failures."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tailrace.avro.schema import AvroType, to_spark_type
from tailrace.functions.avro import (
    Projection,
    per_schema_projection,
    from_avro,
    struct_projection,
)
from tailrace.functions.frames import (
    FRAME_LENGTH,
    KNOWN_HEADER_LENGTHS,
    frame_kind,
    frame_schema_id,
)
from tailrace.functions.text import lookup
from tailrace.sources.logs import LOG_COLUMNS
from tailrace.sources.registry import RegisteredSchema, SchemaRegistry

# Rejection reason codes and their error messages.
REJECTION_REASONS = {
    "too_short": "the value is shorter than the five-byte frame",
    "bad_magic": "the value's first byte is not zero",
    "unknown_schema": "the frame's schema id is not registered",
    "unsupported_schema": "the frame's schema is recursive, or has a union of several types",
    "oversized_decimal": "a decimal has more digits than declared, and is null in the stored row",
    "bad_body": "the body is not exactly one Avro record of the frame's schema",
    "unknown_framing": "no known header length leaves exactly one record of the topic's schema",
    "refused_route": "the record names no table that it may be written to",
}


def decode(
    log: DataFrame, registry: SchemaRegistry, projection: Projection
) -> DataFrame:
    """Decode framed values in one pass, using the schema id in each value's header.

    Adds ``schema_id``, ``record`` and ``reason``. A valid value is a zero magic byte, a registered
    schema id and exactly one Avro record of that schema. Any other value gets a null ``record``
    and a rejection ``reason``, except for tombstones (null values), where both are null.
    """
    return _decode(log, registry, registry.texts(), projection).drop("oversized")


def decode_by_schema(
    log: DataFrame,
    registry: SchemaRegistry,
    select_fields: Callable[[AvroType], StructType],
) -> tuple[DataFrame, dict[int, StructType]]:
    """Like ``decode``, but select each record's fields from its own writer schema.

    Returns the decoded rows, with records at ``record_sql(schema_id)``, and the fields by schema
    id. Headers are scanned first so the plan includes only the schemas in use. Schemas with no
    column mapping are rejected. ``oversized`` flags records with a decimal precision overflow.
    """
    supported = registry.texts(with_columns=True)
    schema_id = frame_schema_id("record_value")
    used_ids = (
        log.select(schema_id.alias("schema_id"))
        .filter(_schema_id_in(supported))
        .distinct()
        .collect()
    )
    types = {
        id_: select_fields(registry[id_].parsed.as_record())
        for (id_,) in sorted(used_ids)
    }
    decoded = _decode(
        log,
        registry,
        {id_: supported[id_] for id_ in types},
        per_schema_projection(types),
    )
    return decoded.select("*", "record.*").drop("record"), types


def record_sql(schema_id: int) -> str:
    """Return SQL selecting a schema's record from ``decode_by_schema``, null for other schemas."""
    return f"schema_{schema_id}[0]"


def _decode(
    log: DataFrame,
    registry: SchemaRegistry,
    schemas: Mapping[int, str],
    projection: Projection,
) -> DataFrame:
    decoded = from_avro(
        "record_value", "schema_id", schemas, projection, (FRAME_LENGTH,)
    )
    reason = (
        F.when(F.expr("record_value IS NULL OR record IS NOT NULL"), None)
        .when(F.isnull("schema_id"), frame_kind("record_value"))
        .when(_schema_id_in(schemas), "bad_body")
        .when(_schema_id_in(registry.ids()), "unsupported_schema")
        .otherwise("unknown_schema")
    )
    return (
        log.withColumn("schema_id", frame_schema_id("record_value"))
        .withColumn("record", decoded)
        .withColumns(
            {name: F.col(f"record.{name}") for name in ("record", "oversized")}
        )
        .withColumn("reason", reason)
    )


def _schema_id_in(ids: Iterable[int]) -> Column:
    return F.expr(f"schema_id IN ({', '.join(map(str, ids)) or 'NULL'})")


def with_oversized_rejects(decoded: DataFrame) -> DataFrame:
    """Add a rejected copy of each ``oversized`` message to preserve the original decimal value."""
    reasons_sql = (
        "explode(IF(oversized, array(NULL, 'oversized_decimal'), array(reason)))"
    )
    return decoded.withColumn("reason", F.expr(reasons_sql)).drop("oversized")


def validate(log: DataFrame, registry: SchemaRegistry) -> DataFrame:
    """Add ``schema_id`` and ``reason`` like ``decode``, without materializing any fields."""
    return decode(log, registry, struct_projection(StructType())).drop("record")


def decode_as(
    log: DataFrame,
    registry: SchemaRegistry,
    schema: RegisteredSchema,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Like ``decode``, but project ``record`` to a registered schema or a subset of its fields."""
    record_type = to_spark_type(schema.parsed)
    return decode(
        log,
        registry,
        struct_projection(
            StructType([record_type[name] for name in fields or record_type.names])
        ),
    )


def decode_by_probing(
    log: DataFrame,
    topic_schemas: Mapping[str, RegisteredSchema],
    projection: Projection,
    header_lengths: Sequence[int] = KNOWN_HEADER_LENGTHS,
) -> DataFrame:
    """Decode values with unknown framing by trying each header length with the topic's schema.

    Adds ``header_length``, ``record`` and ``reason``. Header contents are ignored. A length
    matches only if there are no missing or trailing bytes, so a header is not misread as a record.
    """
    schema_id = lookup(
        "topic", {topic: entry.schema_id for topic, entry in topic_schemas.items()}
    )
    schemas = {entry.schema_id: entry.schema_json for entry in topic_schemas.values()}
    decoded = from_avro(
        "record_value", schema_id.cast("bigint"), schemas, projection, header_lengths
    )
    return log.withColumn("decoded", decoded).select(
        *log.columns,
        "decoded.header_length",
        "decoded.record",
        F.expr(
            "IF(record_value IS NOT NULL AND decoded IS NULL, 'unknown_framing', NULL) AS reason"
        ),
    )


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return the raw rejected messages with their ``reason`` code and ``error_text``."""
    error_text = lookup("reason", REJECTION_REASONS).alias("error_text")
    return decoded.filter("reason IS NOT NULL").select(
        *LOG_COLUMNS, "reason", error_text
    )
