"""Write to regular tables in a user-provided catalog instead of a ``Warehouse``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tailrace.files import StoragePath, VersionedDocument
from tailrace.functions.text import quote_identifier
from tailrace.operators.schemas import SchemaConflict, conform_to_schema
from tailrace.sinks.commits import Commit
from tailrace.sources.tables import read_files


class UserCatalog:
    """Access to a Spark catalog's tables by ``namespace.table``, using the catalog's table format.

    ``root`` is a working folder for staged batches and the commit log.
    """

    def __init__(self, spark: SparkSession, catalog: str, root: str):
        self.spark, self._catalog = spark, catalog
        self.root = StoragePath(spark, root)

    def sql_name(self, name: str) -> str:
        return ".".join(map(quote_identifier, (self._catalog, *name.split("."))))

    def create_namespace(self, namespace: str) -> None:
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.sql_name(namespace)}")

    def table(self, name: str) -> CatalogTable:
        return CatalogTable(
            self,
            name,
            VersionedDocument(self.root / f"appended/{self._catalog}.{name}"),
        )


class CatalogTable:
    """An append-only table that is created if missing and whose definition is never altered."""

    def __init__(self, catalog: UserCatalog, name: str, commit_log: VersionedDocument):
        self._catalog = catalog
        self._finished = commit_log
        self.name = name
        self.sql_name = catalog.sql_name(name)

    def evolve(self, schema: StructType, fixed: bool = True) -> StructType:
        """Create the table or validate that it has these columns. Its schema is always fixed."""
        spark = self._catalog.spark
        if not spark.catalog.tableExists(self.sql_name):
            self._catalog.create_namespace(self.name.rpartition(".")[0])
            schema_ddl = schema.toNullable().toDDL()
            spark.sql(f"CREATE TABLE IF NOT EXISTS {self.sql_name} ({schema_ddl})")
        table_schema = spark.table(self.sql_name).schema
        if missing := set(map(str.lower, schema.names)) - set(
            map(str.lower, table_schema.names)
        ):
            raise SchemaConflict(
                f"{self.name} lacks the columns {', '.join(sorted(missing))}"
            )
        return table_schema

    def append(self, df: DataFrame, commit: Commit) -> None:
        """Append by column name with at-least-once semantics, skipping only completed commits."""
        last_commits = self._finished.latest() or {}
        if commit.number > last_commits.get(commit.writer, -1):
            conform_to_schema(df, self.evolve(df.schema)).write.insertInto(
                self.sql_name
            )
            self._finished.add(last_commits | {commit.writer: commit.number})
            self._catalog.spark.catalog.refreshTable(self.sql_name)

    def append_files(
        self,
        staging_dir: StoragePath,
        schema: StructType,
        commit: Commit,
        day: date | None = None,
    ) -> None:
        """Append rows from staged Parquet files, using the table's own partitioning."""
        self.append(read_files(self._catalog.spark, str(staging_dir), schema), commit)
