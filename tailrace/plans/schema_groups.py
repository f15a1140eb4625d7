"""Measure how much of each topic a consumer can decode with a registry group's latest schema."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tailrace.functions.avro import from_avro, struct_projection
from tailrace.functions.frames import KNOWN_HEADER_LENGTHS
from tailrace.sources.logs import MessageLog, Subscription
from tailrace.sources.registry import SchemaRegistry

_VALUE_SUFFIX = "-value"


def count_decodable_by_group(
    log: MessageLog,
    registry: SchemaRegistry,
    groups: Sequence[str] = (),
    topics: Sequence[str] = (),
) -> DataFrame:
    """Count decodable and undecodable values per group and topic, using the group's latest schema.

    Decoding is attempted with every known header length. ``groups`` defaults to all groups, and
    ``topics`` to all topics with a schema in a group. An explicitly listed topic must have a schema
    in every selected group.
    """
    groups = groups or sorted({group for group, _ in registry.artifacts()})
    artifacts = [
        (group, artifact) for group, artifact in registry.artifacts() if group in groups
    ]
    if topics:
        artifacts = set(product(groups, (topic + _VALUE_SUFFIX for topic in topics)))
    latest = [
        registry.latest(name, group)
        for group, name in artifacts
        if name.endswith(_VALUE_SUFFIX)
    ]
    lookup_rows = [
        (
            entry.group_id,
            entry.artifact_id.removesuffix(_VALUE_SUFFIX),
            entry.artifact_version,
            entry.schema_id,
        )
        for entry in latest
    ]
    lookup_schema = (
        "group_id string, topic string, artifact_version int, schema_id bigint"
    )
    lookup = log.spark.createDataFrame(lookup_rows, lookup_schema)

    schemas = {
        entry.schema_id: entry.schema_json for entry in latest if entry.is_decodable
    }
    empty_projection = struct_projection(StructType())
    decoded = from_avro(
        "record_value", "schema_id", schemas, empty_projection, KNOWN_HEADER_LENGTHS
    )
    messages = log.read(Subscription(tuple({row[1] for row in lookup_rows}) or ("",)))
    # Safe to broadcast: the lookup has at most one row per artifact, and the registry is bounded.
    return (
        messages.join(F.broadcast(lookup), "topic")
        .withColumn("fits", decoded.isNotNull())
        .groupBy(*lookup.columns)
        .agg(
            F.expr("count_if(fits) AS decoded"),
            F.expr("count_if(NOT fits AND record_value IS NOT NULL) AS undecodable"),
            F.expr("count_if(record_value IS NULL) AS tombstones"),
        )
    )
