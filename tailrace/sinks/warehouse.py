"""Parquet tables with catalog registration, schema evolution and idempotent commits.

A table's folder holds its data, one subfolder per commit, and a few small version files that
record its schema and current data folder. The catalog entry is derived from those files, so a
new session can discover the tables with or without a metastore.
"""

from __future__ import annotations

import re
import threading
import uuid
import zlib
from collections.abc import Callable, Container, Iterable, Iterator
from dataclasses import asdict, dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tailrace.files import StoragePath, VersionedDocument
from tailrace.functions.text import quote_identifier, quote_literal
from tailrace.operators.schemas import (
    SchemaConflict,
    as_struct,
    conform_to_schema,
    merge_schemas,
)
from tailrace.session import new_run_folder
from tailrace.sinks.catalog import define_external_table
from tailrace.sinks.commits import (
    DAY_PARTITION_PREFIX,
    Commit,
    commit_by_day,
    commit_rows,
    list_commits,
    read_days,
)
from tailrace.sources.tables import read_files

_TABLE_NAME = re.compile(r"(\w+)\.(\w+)", re.ASCII)

# The current namespace is session-wide state, so threads must hold this lock to switch it.
_CURRENT_NAMESPACE_LOCK = threading.Lock()


class Warehouse:
    """A collection of tables named ``namespace.table`` under one root folder.

    ``catalog_prefix`` is prepended to each namespace in the catalog, so that several warehouses
    can share one catalog without name collisions.
    """

    def __init__(self, spark: SparkSession, root: str, catalog_prefix: str = ""):
        self.spark = spark
        self.root = StoragePath(spark, root)
        self.catalog_prefix = catalog_prefix
        self._tables: dict[str, Table] = {}
        self._namespaces: set[str] = set()

    @classmethod
    def for_new_run(cls, spark: SparkSession) -> Warehouse:
        """Return an empty warehouse in the shared folder, with a unique catalog prefix."""
        return cls(spark, new_run_folder(spark), f"run_{uuid.uuid4().hex[:12]}_")

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location for a job that writes to this warehouse."""
        return str(self.root / f"checkpoints/{job_name}")

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which need not exist yet."""
        if not _TABLE_NAME.fullmatch(name):
            raise ValueError(
                f"{name!r} is not a table name of the form namespace.table"
            )
        return self._tables.setdefault(name.lower(), Table(self, name.lower()))

    def table_names(self) -> list[str]:
        """List the stored tables, whether or not they are registered in this session."""
        names = (
            folder.removeprefix("table-") for folder in (self.root / "tables").names()
        )
        return [name for name in names if self.table(name).exists()]

    def read_together(
        self, names: Iterable[str], schema: StructType | str
    ) -> DataFrame:
        """Read the same columns from several tables in one scan, adding a ``table_name`` column.

        Missing columns are filled with nulls, and tables that don't exist are skipped.
        """
        paths = [table.location for table in map(self.table, names) if table.exists()]
        df = self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
        path_suffix = F.substring_index("_metadata.file_path", "/tables/table-", -1)
        return df.select(
            F.substring_index(path_suffix, "/", 1).alias("table_name"), "*"
        )

    def sql_name(self, name: str) -> str:
        """Return the quoted catalog name of a namespace or a table."""
        return ".".join(map(quote_identifier, (self.catalog_prefix + name).split(".")))

    def create_namespace(self, namespace: str) -> None:
        if namespace not in self._namespaces:
            name = self.sql_name(namespace)
            location = self.root / f"namespaces/{namespace}"
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {quote_literal(str(location))}"
            )
            self._namespaces.add(namespace)

    def define_view(
        self,
        name: str,
        checkpoint: str,
        columns: str,
        query: str,
        variable: str | None = None,
    ) -> None:
        """Persist a state store view across sessions. ``query`` reads the store as ``state``."""
        definition = {"checkpoint": checkpoint, "columns": columns, "query": query}
        if variable:
            definition["variable"] = variable
        versions = VersionedDocument(self.root / f"views/view-{name}")
        if versions.latest() != definition:
            versions.add(definition)

    def view(self, name: str) -> DataFrame:
        """Register a view and return its rows. It is empty until its stream commits a batch."""
        definition = VersionedDocument(self.root / f"views/view-{name}").latest()
        if definition is None:
            raise LookupError(f"view {name} does not exist")
        self.create_namespace(name.partition(".")[0])
        checkpoint = StoragePath(self.spark, definition["checkpoint"])
        query = (
            f"SELECT inline(CAST(array() AS array<struct<{definition['columns']}>>))"
        )
        if (checkpoint / "commits").names():
            state_table = self.sql_name(
                f"{name}_state_{zlib.crc32(str(checkpoint).encode()):08x}"
            )
            options = f"path {quote_literal(str(checkpoint))}"
            if "variable" in definition:
                options += f", stateVarName {quote_literal(definition['variable'])}"
            using_clause = f"USING statestore OPTIONS ({options})"
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {state_table} {using_clause}")
            query = f"WITH state AS (SELECT * FROM {state_table}) {definition['query']}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.sql_name(name)} AS {query}")
        return self.spark.table(self.sql_name(name))

    def sql(self, statement: str, namespace: str = "silver") -> DataFrame:
        """Run Spark SQL against the latest table versions, with a default namespace.

        Only tables named in the statement are registered, except that ``SHOW`` registers them all.
        """
        self.create_namespace(namespace)
        tokens = set(re.findall(r"\w+", statement.lower()))

        def find_referenced_names(kind: str) -> Iterator[str]:
            names = (
                entry.removeprefix(f"{kind}-")
                for entry in (self.root / f"{kind}s").names()
            )
            return (
                name
                for name in names
                if tokens & {"show", name.lower().partition(".")[2]}
            )

        for table in map(self.table, find_referenced_names("table")):
            if table.exists():
                table.register()
        for name in find_referenced_names("view"):
            self.view(name)
        catalog = self.spark.catalog
        with _CURRENT_NAMESPACE_LOCK:
            previous_namespace = catalog.currentDatabase()
            catalog.setCurrentDatabase(self.sql_name(namespace))
            try:
                return self.spark.sql(statement)
            finally:
                catalog.setCurrentDatabase(previous_namespace)


@dataclass(frozen=True)
class _TableVersion:
    """Table metadata: the schema, data folder and each writer's last commit before a rewrite."""

    columns: dict
    fixed: bool = False
    data: str = "data-0"
    absorbed: dict[str, int] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.columns)


class Table:
    """A warehouse table. Jobs may append concurrently, but not during a rewrite."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.name = name
        self.sql_name = warehouse.sql_name(name)
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._folder = warehouse.root / f"tables/table-{name}"
        self._versions = VersionedDocument(self._folder / "versions")
        self._registered: _TableVersion | None = None
        self._own_commits: list[StoragePath] = []
        self._lock = threading.RLock()

    @property
    def schema(self) -> StructType:
        return self._current().schema

    @property
    def location(self) -> str:
        """The path of the current data folder."""
        return str(self._data())

    def exists(self) -> bool:
        return self._latest() is not None

    def has(self, commit: Commit) -> bool:
        """Return whether a commit was applied, even if its files have since been rewritten."""
        version = self._latest()
        if version is None:
            return False
        is_rewritten = commit.number <= version.absorbed.get(commit.writer, -1)
        data_dir = self._folder / version.data
        return is_rewritten or data_dir.holds(
            f"{{{commit.name},{DAY_PARTITION_PREFIX}*/{commit.name}}}"
        )

    def superseded_folders(self) -> list[str]:
        """List the folders replaced by rewrites, which can be deleted once no query reads them."""
        stale_names = sorted(
            set(self._folder.names()) - {"versions", self._current().data}
        )
        return [
            str(self._folder / name)
            for name in stale_names
            if (self._folder / name).names()
        ]

    def remove_own_superseded_files(self) -> None:
        """Delete the superseded commit folders that this instance wrote."""
        current_prefix = f"{self.location}/"
        for commit_dir in self._own_commits:
            if not str(commit_dir).startswith(current_prefix):
                commit_dir.remove()

    def read_days(self, days: Container[int], schema: StructType | str) -> DataFrame:
        """Read the given columns, pruning partitions of other epoch days without listing them."""
        if not self.exists():
            return self.read(schema)
        return read_days(self._spark, self._data(), schema, days)

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read all committed data.

        If a schema is given, the result conforms to it and is empty if the table doesn't exist.
        """
        if schema is None:
            version = self._current()
            return read_files(
                self._spark, str(self._folder / version.data), version.schema
            )
        return conform_to_schema(
            self.read() if self.exists() else self._spark.range(0).select(), schema
        )

    def evolve(self, schema: StructType | str, fixed: bool = False) -> StructType:
        """Create the table, or add columns and widen types to accommodate ``schema``.

        The column list of a ``fixed`` table cannot change. This prevents a job from mixing its
        rows into another job's table of the same name.
        """
        incoming_schema = merge_schemas([as_struct(schema)])
        with self._lock:
            latest = self._latest()
            version = latest or _TableVersion(incoming_schema.jsonValue(), fixed)
            stored_schema = version.schema
            if (
                fixed or version.fixed
            ) and stored_schema.names != incoming_schema.names:
                raise SchemaConflict(
                    f"{self.name} has the columns {', '.join(stored_schema.names)}"
                )
            merged_schema = merge_schemas([stored_schema, incoming_schema])
            if latest is None or merged_schema != stored_schema:
                (self._folder / version.data).make_folder()
                try:
                    self._publish(replace(version, columns=merged_schema.jsonValue()))
                except FileExistsError:
                    # Another job updated the table concurrently; retry against its version.
                    return self.evolve(schema, fixed)
        return merged_schema

    def append(self, df: DataFrame, commit: Commit) -> None:
        """Append rows by column name, evolving the schema first. Idempotent for each commit."""
        if not self.has(commit):
            schema = self.evolve(df.schema)
            commit_rows(conform_to_schema(df, schema), data_dir := self._data(), commit)
            self._own_commits.append(data_dir / commit.name)
        self.register()

    def append_by_day(
        self, df: DataFrame, date_col: Column | str, commit: Commit
    ) -> None:
        """Append rows partitioned by date; see ``commit_by_day``.

        A rewrite doesn't track which partitions had the commit, so pass only rows not yet stored.
        """
        commit_by_day(
            conform_to_schema(df, self.evolve(df.schema)),
            date_col,
            self._data(),
            commit,
        )
        self.register()

    def append_files(
        self,
        staging_dir: StoragePath,
        schema: StructType,
        commit: Commit,
        day: date | None = None,
    ) -> None:
        """Append staged Parquet files by moving them into the table or a day partition."""
        if not self.has(commit):
            self.evolve(schema)
            staging_dir.move_to(
                (self._day_folder(day) if day else self._data()) / commit.name
            )
        self.register()

    def replace(self, df: DataFrame, folder_per: str | None = None) -> None:
        """Atomically overwrite the table, optionally partitioning by the ``folder_per`` column.

        The rows are written to a new folder, then a version pointing to it is published. Readers
        see the old data until then, and continue to see it if the write fails.
        """
        data_dir_name = self._write_new_data(df, Commit.once(), folder_per)
        columns = merge_schemas([df.schema]).jsonValue()
        with self._lock:
            self._publish(
                replace(
                    self._latest() or _TableVersion(columns),
                    columns=columns,
                    data=data_dir_name,
                )
            )

    def rewrite(
        self, transform: Callable[[DataFrame], DataFrame], commit: Commit
    ) -> None:
        """Rewrite the table with ``transform`` applied, recording the commits it contained."""
        old_data_dir = self._data()
        commits = list_commits(old_data_dir)
        df = transform(self.read())
        data_dir_name = self._write_new_data(
            conform_to_schema(df, self.evolve(df.schema)), commit
        )
        with self._lock:
            self._publish(
                replace(self._absorbing(commits, old_data_dir), data=data_dir_name)
            )

    def rewrite_day(
        self, day: date, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite one day partition. Other partitions may be appended to concurrently.

        The folders are swapped with two renames. If the process crashes between them, the
        partition's files remain intact in one of the ``superseded_folders``.
        """
        day_dir = self._day_folder(day)
        backup_dir = self._folder / f"{day}-{uuid.uuid4().hex}"
        commits = list_commits(day_dir)
        df = conform_to_schema(transform(self.read_day(day)), self.schema)
        with self._folder.staging_area() as staging_dir:
            df.write.parquet(str(staging_dir / Commit.once().name))
            self._publish(self._absorbing(commits, day_dir))
            day_dir.move_to(backup_dir)
            try:
                staging_dir.move_to(day_dir)
            except OSError:
                backup_dir.move_to(day_dir)
                raise
        self.register()

    def read_day(self, day: date) -> DataFrame:
        """Read one day partition."""
        return read_files(self._spark, str(self._day_folder(day)), self.schema)

    def register(self) -> None:
        """Sync the catalog entry with the stored table."""
        with self._lock:
            version = self._current()
            if version == self._registered:
                self._spark.catalog.refreshTable(self.sql_name)
                return
            self._warehouse.create_namespace(self.name.partition(".")[0])
            location = str(self._folder / version.data)
            description = f"Stored in {self._folder}"
            define_external_table(
                self._spark, self.sql_name, version.schema, location, description
            )
            self._registered = version

    def _latest(self) -> _TableVersion | None:
        with self._lock:
            metadata = self._versions.latest()
        return metadata and _TableVersion(**metadata)

    def _current(self) -> _TableVersion:
        version = self._latest()
        if version is None:
            raise LookupError(f"table {self.name} does not exist")
        return version

    def _data(self) -> StoragePath:
        return self._folder / self._current().data

    def _day_folder(self, day: date) -> StoragePath:
        return self._data() / f"{DAY_PARTITION_PREFIX}{(day - date(1970, 1, 1)).days}"

    def _absorbing(self, commits: list[Commit], folder: StoragePath) -> _TableVersion:
        """Return a version recording a rewritten folder's commits. Raise on a concurrent write."""
        version = self._current()
        if (
            not f"{folder}/".startswith(f"{self.location}/")
            or list_commits(folder) != commits
        ):
            raise RuntimeError(
                f"{self.name} was written to during its rewrite; run it again"
            )
        last_commits = dict(version.absorbed)
        for commit in commits:
            last_commits[commit.writer] = max(
                commit.number, last_commits.get(commit.writer, -1)
            )
        return replace(version, absorbed=last_commits)

    def _publish(self, version: _TableVersion) -> None:
        self._versions.add(asdict(version))
        self.register()

    def _write_new_data(
        self, df: DataFrame, commit: Commit, folder_per: str | None = None
    ) -> str:
        writer = df.write
        data_dir_name = f"data-{uuid.uuid4().hex}"
        if folder_per:
            writer = df.withColumn("folder", F.col(folder_per)).write.partitionBy(
                "folder"
            )
        with self._folder.staging_area() as staging_dir:
            writer.parquet(str(staging_dir / commit.name))
            staging_dir.move_to(self._folder / data_dir_name)
        self._own_commits.append(self._folder / data_dir_name / commit.name)
        return data_dir_name
