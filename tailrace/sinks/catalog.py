"""Register external tables in the Spark catalog."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tailrace.functions.text import quote_literal


def define_external_table(
    spark: SparkSession, name: str, schema: StructType, location: str, description: str
) -> None:
    """Create an external Parquet table, or update its schema and location.

    The description acts as an ownership marker: an existing table is modified only if it matches.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).description != description:
            raise ValueError(f"the catalog already holds another table named {name}")
        existing_schema = spark.table(name).schema
        leading_fields = schema[: len(existing_schema)]
        new_fields = schema[len(existing_schema) :]
        if leading_fields.simpleString() == existing_schema.simpleString():
            if new_fields:
                spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({new_fields.toDDL()})")
            spark.sql(f"ALTER TABLE {name} SET LOCATION {quote_literal(location)}")
            return
        # Spark cannot change a Parquet column's type. Dropping an external table keeps its files.
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(
        name, location, "parquet", schema, description, recursiveFileLookup="true"
    )
