"""Schemas and readers for the input tables, stored at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType
from pyspark.sql.streaming import DataStreamReader

# Approximate input limit per core, so that batches can be cached even when processing a backlog.
BATCH_BYTES_PER_CORE = 256 * 1024 * 1024

LOG_SCHEMA = """
    topic string, log_partition int, log_offset bigint, log_time timestamp,
    record_key binary, record_value binary
"""

_FEED_POSITION_DDL = "log_offset bigint, log_time timestamp, record_key string"

ACCOUNT_COLUMNS = """
    account_id bigint, account_no string, customer_id bigint, branch_id int, account_type string,
    currency string, opened_date int, status string, balance decimal(18,2)
"""

PERMIT_COLUMNS = """
    LPCO_NO string, LPCO_SN bigint, APFM_REFNO string, APFM_REFNO_SN int, LPCO_ID string,
    LPCO_CD string, RST_TP_CD string, LPCO_ISSU_DT string, LPCO_EXDT string, ISAGC_CD string,
    ORGINL_PRT_CNT int, COPY_PRT_CNT int, CDRELS_RQST_DT string, CDRELS_RQST_YN string,
    CDRELS_APRVL_YN string, CDRELS_PERM_ISSU_DT string, CDRELS_PERM_NO string, DEL_YN string,
    FRST_REGST_ID string, FRST_RGSR_DTTM bigint, LAST_MODFR_ID string, LAST_MOD_DTTM bigint,
    AMDT_RSN_TP_CD string, AMDT_RSN_CN string, AMDT_DT string, LPCO_AMDT_RST_CD string,
    CNCL_RSN_TP_CD string, CNCL_RSN_CN string, CNCL_DT string, LPCO_CNCL_RST_CD string,
    USE_YN string
"""

_PERMIT_ENVELOPE = f"""
    before struct<{PERMIT_COLUMNS}>, after struct<{PERMIT_COLUMNS}>,
    source struct<
        connector string, name string, ts_ms bigint, snapshot string, db string, schema string,
        table string, txId string, scn string, user_name string
    >,
    op string, ts_ms bigint
"""

SCHEMAS = {
    "topic_log": LOG_SCHEMA,
    "schema_registry": """
        content_id string, group_id string, artifact_id string, artifact_version int,
        schema_json string
    """,
    "bronze_customer_lines": "file_path string, line_no bigint, line_text string",
    "tax_payments": f"""
        {_FEED_POSITION_DDL}, payment_id string, tin string, amount double, currency string,
        paid_at timestamp
    """,
    "trade_permits": f"""
        {_FEED_POSITION_DDL}, permit_id string, company_name string, commodity string,
        value_usd double, issued_at timestamp
    """,
    "transport_permits": f"""
        {_FEED_POSITION_DDL}, permit_no string, vehicle_plate string, route string,
        valid_until timestamp
    """,
    "fx_rates": f"{_FEED_POSITION_DDL}, as_of timestamp, pair string, rate double",
    "education_stats": f"""
        {_FEED_POSITION_DDL}, school_id string, region string, students int, teachers int,
        reported_at timestamp
    """,
    "account_changes": f"""
        account_id bigint, log_offset bigint,
        before struct<{ACCOUNT_COLUMNS}>, after struct<{ACCOUNT_COLUMNS}>,
        source struct<
            connector string, name string, ts_ms bigint, snapshot string, db string,
            schema string, table string, txId bigint, lsn bigint
        >,
        op string, ts_ms bigint
    """,
    "permit_changes": f"""
        log_offset bigint, record_key string, {_PERMIT_ENVELOPE}, payload struct<{_PERMIT_ENVELOPE}>
    """,
    "bank_txns": """
        txn_id bigint, txn_date timestamp, account_id bigint, txn_type string, channel string,
        counterparty string, amount decimal(18,2), currency string, amount_etb decimal(18,2),
        status string
    """,
    "customer_extracts": """
        customer_id bigint, extract_date date, customer_no string, full_name string,
        customer_type string, tin string, city string, created_at timestamp
    """,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return read_files(spark, table_path(data_dir, name), SCHEMAS[name])


def read_changes(
    spark: SparkSession, data_dir: str, name: str, fields: Sequence[str]
) -> DataFrame:
    """Read a table of CDC envelopes, pruning the before and after images to ``fields``.

    Catalyst cannot do this pruning itself, because a null check on a struct reads all its fields.
    """
    selected_fields = {field.lower() for field in fields}

    def prune_field(field: StructField) -> StructField:
        dtype = field.dataType
        if field.name in ("before", "after"):
            dtype = StructType([f for f in dtype if f.name.lower() in selected_fields])
        elif field.name == "payload":
            dtype = StructType(list(map(prune_field, dtype)))
        return StructField(field.name, dtype)

    schema = StructType(list(map(prune_field, StructType.fromDDL(SCHEMAS[name]))))
    return read_files(spark, table_path(data_dir, name), schema)


def read_latest_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the latest snapshot of the bank's customer table."""
    extracts = read_table(spark, data_dir, "customer_extracts")
    (latest_date,) = extracts.selectExpr("max(extract_date)").first()
    return extracts.filter(extracts.extract_date == latest_date)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream with its declared schema."""
    return stream_files(spark, table_path(data_dir, name), SCHEMAS[name])


def read_files(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read Parquet files recursively from a path."""
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


def stream_files(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Stream existing and new Parquet files recursively from a path."""
    return file_stream(spark).schema(schema).parquet(path)


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a recursive file stream reader with batches sized by ``spark.tailrace.batchBytes``."""
    default_batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxBytesPerTrigger=spark.conf.get(
            "spark.tailrace.batchBytes", str(default_batch_bytes)
        ),
        # By default Spark ignores a file that is a week older than the newest one it has seen.
        maxFileAge="36500d",
    )
