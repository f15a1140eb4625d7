"""Jobs on bronze JSON files: cleanse customers, quarantine rejects and profile the schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tailrace.deployment import QUARANTINE_NAMESPACE
from tailrace.functions.json_text import mask_values, extract_typed_paths
from tailrace.operators.customer_lines import (
    cleanse_customers,
    rejected_lines,
    with_document,
)
from tailrace.session import logger
from tailrace.sinks.commits import Commit
from tailrace.sinks.user_catalog import UserCatalog
from tailrace.sinks.warehouse import Warehouse
from tailrace.sources.bronze import read_lines
from tailrace.sources.tables import read_table


def append_cleansed_customers(
    bronze_dir: str,
    warehouse: Warehouse | UserCatalog,
    table_name: str = "silver.customers",
) -> int:
    """Append cleansed customers from a bronze directory to a table and return the row count.

    Rows are counted during the write, so the files are read only once.
    """
    customers = cleanse_customers(read_lines(warehouse.spark, bronze_dir))
    observation = Observation()
    target = warehouse.table(table_name)
    target.evolve(customers.schema, fixed=True)
    target.append(
        customers.observe(observation, F.count("*").alias("rows")), Commit.once()
    )
    logger.info("wrote %d rows to %s", observation.get["rows"], table_name)
    return observation.get["rows"]


def profile_json_lines(lines: DataFrame) -> DataFrame:
    """Count lines per field path and JSON type, recursing into nested objects.

    Lines are first grouped by structure, with values masked, so each structure is traversed once.
    """
    structures = (
        with_document(lines)
        .filter("document IS NOT NULL")
        .groupBy(mask_values("document").alias("shape"))
        .agg(
            F.count("*").alias("lines"),
            F.min("file_path").alias("first_file"),
            F.max("file_path").alias("last_file"),
        )
    )
    typed_paths = F.inline(extract_typed_paths(F.col("shape"))).alias(
        "field_path", "json_type"
    )
    return (
        structures.select("lines", "first_file", "last_file", typed_paths)
        .groupBy("field_path", "json_type")
        .agg(
            F.sum("lines").alias("lines"),
            F.min("first_file").alias("first_file"),
            F.max("last_file").alias("last_file"),
        )
    )


def bronze_json_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the bronze customer lines: field paths, JSON types, and first and last files seen."""
    return profile_json_lines(read_table(spark, data_dir, "bronze_customer_lines"))


def bronze_json_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the bronze lines rejected by customer cleansing and return them with reasons."""
    table = Warehouse.for_new_run(spark).table(f"{QUARANTINE_NAMESPACE}.customer_lines")
    table.append(
        rejected_lines(read_table(spark, data_dir, "bronze_customer_lines")),
        Commit.once(),
    )
    return table.read().select("file_path", "line_no", "reason", "line_text")


REJECTED_LINES_SQL = """
WITH parsed AS (
    SELECT *, IF(json_valid(line_text), line_text, NULL) AS doc FROM bronze_customer_lines
)
SELECT file_path, line_no,
       CASE WHEN trim(line_text, ' ' || chr(9)) = '' THEN 'blank'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN json_type(doc, '$.after') = 'OBJECT' THEN 'null_id'
            WHEN json_type(doc, '$.payload') = 'OBJECT' THEN 'wrapped'
            ELSE 'no_after' END AS reason,
       line_text
FROM parsed WHERE json_extract_string(doc, '$.after.id') IS NULL
"""

JSON_PROFILE_SQL = """
WITH RECURSIVE members(file_path, field_path, doc) AS (
    SELECT file_path, '', IF(json_valid(line_text), line_text, NULL)::JSON
    FROM bronze_customer_lines
    UNION ALL
    SELECT file_path, field_path || '.' || name, json_extract(doc, '/' || name)
    FROM (SELECT *, unnest(json_keys(doc)) AS name FROM members)
)
SELECT field_path[2:] AS field_path,
       CASE WHEN json_type(doc) = 'VARCHAR' THEN 'string'
            WHEN json_type(doc) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(doc)) END AS json_type,
       count(*) AS lines, min(file_path) AS first_file, max(file_path) AS last_file
FROM members WHERE field_path != '' GROUP BY 1, 2
"""
