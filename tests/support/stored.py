"""Read a directory of input tables as Python rows or DuckDB views."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tailrace.sources.tables import SCHEMAS
from tests.support import plain_avro
from tests.support.compare import to_epoch_micros


@dataclass
class Message:
    """A topic log row. ``record`` and ``schema`` are set if its value can be decoded."""

    topic: str
    partition: int
    offset: int
    time: int
    key: bytes | None
    value: bytes | None
    schema_id: int | None = None
    schema: dict | None = None
    record: dict | None = None
    reason: str | None = None

    @property
    def position(self):
        return self.topic, self.partition, self.offset

    @property
    def wrapped(self):
        return isinstance((self.record or {}).get("payload"), dict)

    @property
    def envelope(self):
        return self.record["payload"] if self.wrapped else self.record or {}

    @property
    def after(self):
        return self.envelope.get("after")

    @property
    def after_schema(self):
        envelope_schema = (
            plain_avro.get_field_type(self.schema, "payload")
            if self.wrapped
            else self.schema
        )
        return plain_avro.get_field_type(envelope_schema, "after")


class StoredTables:
    def __init__(self, folder):
        self.folder = str(folder)

    def rows(self, table: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()

    def sql(self, statement: str) -> pa.Table:
        with duckdb.connect() as connection:
            connection.sql("SET TimeZone = 'UTC'")
            for table in SCHEMAS:
                connection.read_parquet(f"{self.folder}/{table}.parquet").create_view(
                    table
                )
            return connection.sql(statement).to_arrow_table()

    @cached_property
    def schemas(self) -> dict[int, dict]:
        entries = self.rows("schema_registry")
        return {
            int(e["content_id"]): plain_avro.load(e["schema_json"]) for e in entries
        }

    def latest_schema(self, topic: str) -> dict:
        versions = [
            e
            for e in self.rows("schema_registry")
            if e["artifact_id"] == f"{topic}-value"
        ]
        return plain_avro.load(
            max(versions, key=lambda e: e["artifact_version"])["schema_json"]
        )

    @cached_property
    def log(self) -> list[Message]:
        return [self._message(*row.values()) for row in self.rows("topic_log")]

    def starting_with(self, *prefixes: str) -> list[Message]:
        return [message for message in self.log if message.topic.startswith(prefixes)]

    def readable(self, *topics: str) -> list[Message]:
        return [m for m in self.log if m.topic in topics and m.record is not None]

    def _message(self, topic, partition, offset, timestamp, key, value) -> Message:
        message = Message(
            topic, partition, offset, to_epoch_micros(timestamp), key, value
        )
        if value is None:
            return message
        if len(value) < 5 or value[0]:
            message.reason = "too_short" if len(value) < 5 else "bad_magic"
            return message
        message.schema_id = int.from_bytes(value[1:5], "big")
        if message.schema_id not in self.schemas:
            message.reason = "unknown_schema"
            return message
        try:
            message.record = plain_avro.decode(
                self.schemas[message.schema_id], value[5:]
            )
            message.schema = self.schemas[message.schema_id]
        except plain_avro.DecodeError:
            message.reason = "bad_body"
        return message
