"""SQL queries on silver tables for load validation and ad hoc analysis."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tailrace.deployment import PERMIT_SILVER_PREFIX, PERMIT_TABLES, ROUTE_FIELD
from tailrace.functions.text import quote_identifier
from tailrace.operators.routing import TopicRouting
from tailrace.operators.schemas import as_struct
from tailrace.session import collect_bounded
from tailrace.sinks.warehouse import Warehouse
from tailrace.sources.logs import FileLog, Subscription
from tailrace.sources.registry import SchemaRegistry
from tailrace.streaming.deployed import (
    AUDIT_COLUMNS,
    PERMIT_FLOW,
    PERMIT_HISTORY_COLUMNS,
    PERMIT_HISTORY_TABLES,
    land_change_topics,
)
from tailrace.streaming.runner import DRAIN
from tailrace.streaming.table_sink import TableSink

MAX_TABLES = 10_000

_ALL_EDITS_SQL = " UNION ALL ".join(
    f"SELECT {ROUTE_FIELD}, del_yn, last_modfr_id, last_mod_dttm FROM {table}"
    for table in PERMIT_TABLES
)

# A typical dashboard query: edit counts per table and month.
_MONTHLY_EDITS_SQL = f"""
WITH edits AS ({_ALL_EDITS_SQL})
SELECT {ROUTE_FIELD} AS table_name,
       CASE WHEN last_mod_dttm BETWEEN 0 AND 253402300799999999
            THEN trunc(date_from_unix_date(last_mod_dttm div 86400000000), 'month')
       END AS edit_month,
       count(*) AS row_versions,
       count(DISTINCT last_modfr_id) AS editors,
       count_if(del_yn = 'Y') AS soft_deletes
FROM edits
GROUP BY ALL
"""

_GOODS_BY_AGENCY_SQL = """
WITH permits AS (
    SELECT lpco_no, lpco_sn,
           max_by(struct(isagc_cd, del_yn), struct(log_time, log_partition, log_offset)) AS permit
    FROM tb_cb_lpco
    GROUP BY lpco_no, lpco_sn
), goods AS (
    SELECT lpco_no, lpco_sn,
           max_by(struct(um_tp_cd, apv_unit_val, rjct_unit_val, del_yn),
                  struct(log_time, log_partition, log_offset)) AS line
    FROM tb_cb_lpco_cmdt
    WHERE lpco_cmdt_sn IS NOT NULL
    GROUP BY lpco_no, lpco_sn, lpco_cmdt_sn
), goods_per_permit AS (
    -- Totalling before the join leaves one row per permit and unit, however many lines it has.
    SELECT lpco_no, lpco_sn, line.um_tp_cd AS unit, count(*) AS lines,
           sum(line.apv_unit_val) AS approved, sum(line.rjct_unit_val) AS rejected
    FROM goods
    WHERE line.del_yn IS DISTINCT FROM 'Y'
    GROUP BY ALL
)
SELECT permit.isagc_cd AS agency, unit, count(*) AS permits, sum(lines) AS lines,
       CAST(nvl(sum(approved), 0) AS decimal(38,10)) AS approved,
       CAST(nvl(sum(rejected), 0) AS decimal(38,10)) AS rejected
FROM goods_per_permit JOIN permits USING (lpco_no, lpco_sn)
WHERE permit.del_yn IS DISTINCT FROM 'Y'
GROUP BY ALL
"""


def describe_tables(warehouse: Warehouse, namespace: str = "silver") -> DataFrame:
    """Return the catalog columns, data types and row count of each table in a namespace."""
    spark, tables = warehouse.spark, warehouse.sql("SHOW TABLES", namespace)
    tables = collect_bounded(tables.filter("NOT isTemporary"), MAX_TABLES, "tables")
    names = sorted(
        {f"{namespace}.{row.tableName}" for row in tables} & {*warehouse.table_names()}
    )
    column_metadata = [
        (name, row.col_name, row.data_type)
        for name in names
        for row in spark.sql(f"DESCRIBE TABLE {warehouse.sql_name(name)}").collect()
    ]
    columns = spark.createDataFrame(
        column_metadata, "table_name string, column_name string, data_type string"
    )
    row_counts = (
        warehouse.read_together(names, f"{ROUTE_FIELD} string")
        .groupBy("table_name")
        .count()
    )
    return columns.join(row_counts, "table_name", "left").selectExpr(
        "substring_index(table_name, '.', -1) AS table_name",
        "column_name",
        "data_type",
        "nvl(count, 0) AS table_rows",
    )


def sample_table(warehouse: Warehouse, name: str, limit: int = 10) -> DataFrame:
    """Query up to ``limit`` rows of ``namespace.table`` to verify that it is readable with SQL."""
    namespace, table = name.split(".")
    return warehouse.sql(
        f"SELECT * FROM {quote_identifier(table)} LIMIT {limit:d}", namespace
    )


def silver_catalog_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the permit topics and return each table's columns and row count to verify the load."""
    return describe_tables(land_change_topics(spark, data_dir, PERMIT_FLOW))


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the permit topic and preview ten rows of its history table with SQL."""
    warehouse = land_change_topics(
        spark, data_dir, replace(PERMIT_FLOW, topics="raw-TB_CB_LPCO")
    )
    warehouse.table("silver.tb_cb_lpco").evolve(PERMIT_HISTORY_COLUMNS)
    return sample_table(warehouse, "silver.tb_cb_lpco")


def silver_adhoc_sql(
    spark: SparkSession, data_dir: str, statement: str = _MONTHLY_EDITS_SQL
) -> DataFrame:
    """Load the permit topics and run a Spark SQL statement over the eight silver tables.

    By default the statement counts row versions, editors and soft deletes per table and month.
    """
    warehouse = land_change_topics(spark, data_dir, PERMIT_FLOW)
    for name in PERMIT_HISTORY_TABLES:
        warehouse.table(name).evolve(f"{ROUTE_FIELD} string, {AUDIT_COLUMNS}")
    return warehouse.sql(statement)


def permit_goods_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum approved and rejected quantities per agency and unit from two history tables.

    The tables store each row's log position so that the query can select its latest version.
    """
    warehouse = Warehouse.for_new_run(spark)
    position_ddl = "log_time timestamp, log_partition int, log_offset bigint"
    required_columns = {
        "TB_CB_LPCO": "isagc_cd string",
        "TB_CB_LPCO_CMDT": """lpco_cmdt_sn bigint, um_tp_cd string, apv_unit_val decimal(18,10),
                              rjct_unit_val decimal(18,10)""",
    }
    for table, columns in required_columns.items():
        schema_ddl = (
            f"{position_ddl}, lpco_no string, lpco_sn bigint, del_yn string, {columns}"
        )
        warehouse.table(f"silver.{table}").evolve(schema_ddl)
    topic_to_table = {
        PERMIT_SILVER_PREFIX + table: f"silver.{table.lower()}"
        for table in required_columns
    }
    registry = SchemaRegistry.stored(spark, data_dir)
    position_columns = as_struct(position_ddl).names
    sink = TableSink(
        registry, warehouse, TopicRouting(topic_to_table), keep=position_columns
    )
    log = FileLog.stored(spark, data_dir)
    checkpoint = warehouse.checkpoint("table_sink")
    sink.start(
        log, Subscription(tuple(topic_to_table)), checkpoint, DRAIN
    ).awaitTermination()
    return warehouse.sql(_GOODS_BY_AGENCY_SQL)
