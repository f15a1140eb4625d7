"""A minimal fake source system that lets tests add schemas and messages while a job runs."""

from __future__ import annotations

import json
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

from tailrace.sources.logs import FileLog
from tailrace.sources.registry import SchemaRegistry
from tests.support import plain_avro
from tests.support.awkward import write_table

ROUTED = {
    "type": "record",
    "name": "Routed",
    "fields": [
        {"name": "__iceberg_table", "type": "string"},
        {"name": "id", "type": "int"},
    ],
}


def make_envelope_schema(*fields: dict) -> dict:
    image_schema = {"type": "record", "name": "Value", "fields": list(fields)}
    envelope_fields = [
        {"name": "before", "type": ["null", image_schema]},
        {"name": "after", "type": ["null", "Value"]},
    ]
    return {
        "type": "record",
        "name": "Envelope",
        "namespace": "db",
        "fields": envelope_fields,
    }


class SmallLog:
    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.schemas = {}
        self.log = FileLog.create(spark, str(folder / "log"))
        self._offsets, self._files = count(), count()
        self.add_schema(1, make_envelope_schema({"name": "ID", "type": "int"}))

    def registry(self) -> SchemaRegistry:
        return SchemaRegistry.stored(
            self.spark, str(self.folder), str(self.folder / "added")
        )

    def add_schema(self, schema_id: int, schema: dict) -> None:
        self.schemas[schema_id] = schema
        entries = [
            (str(n), "g", "raw-A-value", n, json.dumps(s))
            for n, s in self.schemas.items()
        ]
        write_table(self.folder, "schema_registry", entries)

    def encode(self, schema_id: int, record: dict) -> bytes:
        schema = plain_avro.expand_schema(self.schemas[schema_id])
        return plain_avro.frame_message(schema_id, plain_avro.encode(schema, record))

    def insert(self, record_id: int) -> bytes:
        return self.encode(1, {"after": {"ID": record_id}})

    def send(self, *messages: tuple[str, bytes | None]) -> None:
        """Atomically append ``(topic, value)`` messages to the log."""
        timestamp = datetime(2025, 1, 1, tzinfo=UTC)
        staging_dir = self.folder / f"delivery-{next(self._files)}"
        staging_dir.mkdir()
        rows = [
            (topic, 0, next(self._offsets), timestamp, b"key", value)
            for topic, value in messages
        ]
        write_table(staging_dir, "topic_log", rows)
        staging_dir.rename(self.folder / "log" / staging_dir.name)
