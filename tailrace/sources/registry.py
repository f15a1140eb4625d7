"""A registry of the Avro schemas that messages reference by ID."""

from __future__ import annotations

import zlib
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailrace.avro.schema import AvroType, parse_schema, schema_to_json, to_spark_type
from tailrace.files import StoragePath
from tailrace.session import LimitExceeded, collect_bounded, get_limit
from tailrace.sources.tables import SCHEMAS, read_files, table_path

# Schemas are copied to every decoding task, so the registry size is capped; see ``get_limit``.
MAX_SCHEMAS = 20_000
MAX_TOTAL_CHARACTERS = 64 * 1024 * 1024

# Locally assigned IDs range from 2^30 to 2^31, far above a registry server's sequential IDs.
_LOCAL_SCHEMA_ID_BASE = 1 << 30


@dataclass(frozen=True)
class RegisteredSchema:
    """One version of an artifact, which is usually named ``<topic>-value``."""

    schema_id: int
    group_id: str
    artifact_id: str
    artifact_version: int
    schema_json: str

    @cached_property
    def parsed(self) -> AvroType:
        return parse_schema(self.schema_json)

    @cached_property
    def is_decodable(self) -> bool:
        """Whether the schema can be parsed. Recursive schemas are unsupported."""
        return _succeeds(lambda: self.parsed)

    @cached_property
    def has_columns(self) -> bool:
        """Whether every field maps to a Spark type. Multi-type unions do not."""
        return _succeeds(lambda: to_spark_type(self.parsed))


def _succeeds(func: Callable[[], object]) -> bool:
    try:
        func()
    except ValueError:
        return False
    return True


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read a registry table, casting ``content_id`` to a numeric ``schema_id``."""
    df = read_files(spark, path, SCHEMAS["schema_registry"])
    schema_id = F.col("content_id").try_cast("bigint").alias("schema_id")
    return df.select(
        schema_id, "group_id", "artifact_id", "artifact_version", "schema_json"
    )


class SchemaRegistry:
    """A read-only table of schemas, plus any schemas registered by jobs.

    Registered schemas are persisted as JSON files in the ``additions`` folder, where other jobs
    can load them. Without that folder, they are held only in this instance's memory.
    """

    def __init__(self, spark: SparkSession, table: str, additions: str | None = None):
        self._spark = spark
        self._table = StoragePath(spark, table)
        self._additions = additions and StoragePath(spark, additions)
        self._table_state = None
        self._schemas: dict[int, RegisteredSchema] = {}
        # One schema may be listed under several artifacts and groups.
        self._listed: dict[tuple[str, str, int], RegisteredSchema] = {}
        self.refresh()

    @classmethod
    def stored(
        cls, spark: SparkSession, data_dir: str, additions: str | None = None
    ) -> SchemaRegistry:
        """Open the ``schema_registry`` table in ``data_dir``."""
        return cls(spark, table_path(data_dir, "schema_registry"), additions)

    def __getitem__(self, schema_id: int) -> RegisteredSchema:
        return self._schemas[schema_id]

    def refresh(self) -> None:
        """Load schemas added since the last call. The table is read only if it has changed."""
        table_state = (self._table.size(), self._table.modified_at())
        if table_state != self._table_state:
            registry_df = read_registry(self._spark, str(self._table)).dropna(
                subset=["schema_id"]
            )
            rows = collect_bounded(registry_df, MAX_SCHEMAS, "schemas")
            limit = get_limit(self._spark, "schemaCharacters", MAX_TOTAL_CHARACTERS)
            if sum(len(row.schema_json) for row in rows) > limit:
                raise LimitExceeded("schemaCharacters", limit)
            for row in rows:
                self._add(RegisteredSchema(*row))
            self._table_state = table_state
        for name in self._additions.names() if self._additions else ():
            if int(name.removesuffix(".json")) not in self._schemas:
                self._add(RegisteredSchema(**(self._additions / name).read_json()))

    def ids(self) -> list[int]:
        return list(self._schemas)

    def artifacts(self) -> list[tuple[str, str]]:
        """List the distinct ``(group_id, artifact_id)`` pairs."""
        return sorted({key[:2] for key in self._listed})

    def texts(self, with_columns: bool = False) -> dict[int, str]:
        """Map IDs to JSON for decodable schemas; ``with_columns`` also requires a Spark type."""
        return {
            schema_id: entry.schema_json
            for schema_id, entry in self._schemas.items()
            if (entry.has_columns if with_columns else entry.is_decodable)
        }

    def versions(
        self, artifact_id: str, group_id: str | None = None
    ) -> list[RegisteredSchema]:
        """List an artifact's versions, oldest first, optionally filtered by group."""
        matches = [
            entry
            for entry in self._listed.values()
            if entry.artifact_id == artifact_id and group_id in (None, entry.group_id)
        ]
        return sorted(
            matches, key=lambda entry: (entry.artifact_version, entry.schema_id)
        )

    def latest(self, artifact_id: str, group_id: str | None = None) -> RegisteredSchema:
        """Return an artifact's latest version."""
        versions = self.versions(artifact_id, group_id)
        if not versions:
            raise LookupError(
                f"artifact {artifact_id} is not in {_describe_registry_scope(group_id)}"
            )
        return versions[-1]

    def version(
        self, artifact_id: str, version: int, group_id: str | None = None
    ) -> RegisteredSchema:
        """Return a specific version of an artifact."""
        for entry in self.versions(artifact_id, group_id):
            if entry.artifact_version == version:
                return entry
        raise LookupError(
            f"version {version} of {artifact_id} is not in {_describe_registry_scope(group_id)}"
        )

    def register(
        self, group_id: str, artifact_id: str, schema: AvroType
    ) -> RegisteredSchema:
        """Register a record schema as an artifact's next version, or return an existing match."""
        versions = self.versions(artifact_id, group_id)
        for existing in versions:
            if (existing.parsed.name, existing.parsed.fields) == (
                schema.name,
                schema.fields,
            ):
                return existing
        schema_json = schema_to_json(schema)
        schema_id = (
            _LOCAL_SCHEMA_ID_BASE
            + zlib.crc32(schema_json.encode()) % _LOCAL_SCHEMA_ID_BASE
        )
        while schema_id in self._schemas:
            schema_id += 1
        version = versions[-1].artifact_version + 1 if versions else 1
        entry = RegisteredSchema(schema_id, group_id, artifact_id, version, schema_json)
        if self._additions:
            self._additions.create_json(f"{schema_id}.json", asdict(entry))
        self._add(entry)
        return entry

    def _add(self, entry: RegisteredSchema) -> None:
        self._schemas[entry.schema_id] = entry
        self._listed[entry.group_id, entry.artifact_id, entry.artifact_version] = entry


def _describe_registry_scope(group_id: str | None) -> str:
    return (
        "the schema registry"
        if group_id is None
        else f"group {group_id} of the schema registry"
    )
