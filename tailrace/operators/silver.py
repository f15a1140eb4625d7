"""Convert encoded CDC envelopes to encoded silver records without re-encoding their rows.

A silver record is the routing field followed by the after image's fields. Avro encodes a record
by concatenating its fields, so the body is the encoded route plus the image's original bytes.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tailrace.avro.schema import AvroField, AvroType, to_spark_type
from tailrace.avro.writer import write_batch
from tailrace.deployment import ROUTE_FIELD
from tailrace.functions.avro import struct_projection
from tailrace.functions.frames import frame_header
from tailrace.functions.text import lookup
from tailrace.operators.decoding import (
    decode,
    decode_by_schema,
    record_sql,
    with_oversized_rejects,
)
from tailrace.operators.schemas import lower_case_names
from tailrace.sources.logs import POSITION_COLUMNS
from tailrace.sources.registry import RegisteredSchema, SchemaRegistry


class ImageKind(NamedTuple):
    """Grouping key for images that share a schema and destination."""

    topic: str
    schema_id: int
    wrapped: bool


@dataclass(frozen=True)
class SilverLayout:
    """The destination topic, target table and silver schema for one ``ImageKind``."""

    silver_topic: str
    target_table: str
    schema: RegisteredSchema

    @property
    def prefix(self) -> bytes:
        """The bytes prepended to the image: the frame header and the encoded routing field."""
        route = write_batch(pa.array([self.target_table]), AvroType("string"))[
            0
        ].as_py()
        return frame_header(self.schema.schema_id) + route


def get_image_schema(envelope: AvroType, wrapped: bool) -> AvroType | None:
    """Return the record type of an envelope's after image, if it has one."""
    parent = envelope.child_record("payload") if wrapped else envelope
    return parent and parent.child_record("after")


def derive_silver_schema(image_schema: AvroType, full_name: str) -> AvroType:
    """Derive a silver record type, preserving field types, defaults, docs and tags."""
    fields = (AvroField(ROUTE_FIELD, AvroType("string")), *image_schema.fields)
    names = lower_case_names(field.name for field in fields)
    renamed_fields = tuple(
        replace(field, name=name) for field, name in zip(fields, names)
    )
    attributes = {"connect.name": full_name, "connect.version": 1}
    return AvroType("record", full_name, renamed_fields, attributes=attributes)


def extract_images(log: DataFrame, registry: SchemaRegistry) -> DataFrame:
    """Validate each envelope and extract its encoded after image.

    Tombstones, deletes and other messages without an image are dropped. For an undecodable message,
    ``reason`` is set and ``record_value`` is unchanged. Otherwise ``record_value`` holds the image
    bytes, ``schema_id`` identifies the envelope schema, and ``wrapped`` indicates whether the image
    was nested under ``payload``.
    """
    decoded = decode(
        log, registry, struct_projection("after binary, payload struct<after binary>")
    )
    return decoded.selectExpr(
        *POSITION_COLUMNS,
        "log_time",
        "record_key",
        """CASE WHEN reason IS NOT NULL THEN record_value
                WHEN record.payload IS NOT NULL THEN record.payload.after
                ELSE record.after END AS record_value""",
        "reason",
        "IF(reason IS NULL, schema_id, NULL) AS schema_id",
        "record.payload IS NOT NULL AS wrapped",
    ).filter("record_value IS NOT NULL")


def decode_images(log: DataFrame, registry: SchemaRegistry) -> DataFrame:
    """Like ``extract_images``, but decode the images for table writes.

    Use ``get_image_expr`` to select a decoded image from the result.
    """

    def project_images(envelope: AvroType) -> StructType:
        projection = StructType()
        if image_schema := envelope.child_record("after"):
            projection.add("after", to_spark_type(image_schema))
        if payload_schema := envelope.child_record("payload"):
            projection.add("payload", project_images(payload_schema))
        return projection

    decoded, schemas_by_id = decode_by_schema(log, registry, project_images)
    wrapped_conditions = ["false"]
    filters = ["reason IS NOT NULL"]
    for schema_id, schema in schemas_by_id.items():
        if "payload" in schema.names:
            wrapped_conditions.append(f"{record_sql(schema_id)}.payload IS NOT NULL")
        for wrapped in (False, True):
            if get_image_schema(registry[schema_id].parsed, wrapped):
                filters.append(
                    f"wrapped = {wrapped} AND {get_image_expr(schema_id, wrapped)} IS NOT NULL"
                )
    columns = {
        "wrapped": F.expr(" OR ".join(wrapped_conditions)),
        "schema_id": F.expr("IF(reason IS NULL, schema_id, NULL)"),
        "record_value": F.expr("IF(reason IS NULL, NULL, record_value)"),
    }
    return (
        with_oversized_rejects(decoded)
        .withColumns(columns)
        .filter(" OR ".join(filters))
    )


def get_image_expr(schema_id: int, wrapped: bool) -> str:
    """Return the SQL expression that selects an after image from ``decode_images`` output."""
    return record_sql(schema_id) + (".payload.after" if wrapped else ".after")


def to_silver_messages(
    images: DataFrame, layouts: Mapping[ImageKind, SilverLayout]
) -> DataFrame:
    """Build silver messages for images whose kind has a layout, preserving keys and partitions."""
    lookup_key = F.expr(
        "concat_ws(' ', topic, string(schema_id), string(int(wrapped)))"
    )
    topics, prefixes = {}, {}
    for kind, layout in layouts.items():
        layout_key = f"{kind.topic} {kind.schema_id} {kind.wrapped:d}"
        topics[layout_key] = layout.silver_topic
        prefixes[layout_key] = layout.prefix
    messages = images.select(
        lookup(lookup_key, topics).alias("topic"),
        "log_partition",
        "log_time",
        "record_key",
        F.concat(lookup(lookup_key, prefixes), "record_value").alias("record_value"),
        F.struct(*POSITION_COLUMNS).alias("origin"),
    )
    return messages.filter("topic IS NOT NULL")
