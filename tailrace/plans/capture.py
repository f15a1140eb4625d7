"""Change data capture (CDC) from snapshots of source tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailrace.deployment import BANK_TABLES, ROUTE_FIELD
from tailrace.functions.times import MICROS_PER_DAY, utc_date
from tailrace.operators.capture import (
    CaptureRules,
    SourceTable,
    change_envelopes,
    filter_and_route,
    snapshot_envelopes,
    to_messages,
)
from tailrace.operators.decoding import decode_as
from tailrace.operators.envelopes import decode_envelopes
from tailrace.operators.routing import StaticRouting
from tailrace.session import collect_bounded, new_run_folder
from tailrace.sinks.bronze import write_dated_json
from tailrace.sinks.commits import Commit
from tailrace.sinks.warehouse import Warehouse
from tailrace.sources.bronze import read_json
from tailrace.sources.logs import POSITION_COLUMNS, FileLog, MessageLog, Subscription
from tailrace.sources.registry import SchemaRegistry
from tailrace.sources.tables import read_table
from tailrace.streaming.runner import DRAIN
from tailrace.streaming.silver import SilverFlow, SilverSettings, SourceTask
from tailrace.streaming.table_sink import TableSink

TRANSACTIONS = SourceTable("pg1", "nbe_mock", "transactions", key=("txn_id",))
CUSTOMERS = SourceTable("pg1", "nbe_mock", "customers", key=("customer_id",))

# Schema of the customer table's CDC row image.
CUSTOMER_IMAGE = """
    customer_id bigint, customer_no string, full_name string, customer_type string, tin string,
    city string, created_at bigint
"""

# Include the five bank tables and every permit table except the goods lines.
CAPTURE_RULES = CaptureRules(
    schemas=("ESW", "nbe_mock"),
    tables=tuple(f"nbe_mock.{table}" for table in BANK_TABLES),
    table_patterns=(r"(?s)ESW\.TB_CB_LPCO(_(?!CMDT\z).*)?",),
    route=(r"(?s)oracle_esw\.ESW\.(.*)", "raw-$1"),
)

MAX_EXTRACTS = 10_000


def publish_snapshot(
    df: DataFrame,
    table: SourceTable,
    log: MessageLog,
    registry: SchemaRegistry | None = None,
    snapshot_ms: int | None = None,
) -> None:
    """Publish one snapshot envelope per row, as Avro if a registry is given and JSON otherwise.

    Rows are validated against the topic's registered schema before anything is written. On a
    file log this is idempotent: rerunning after a completed run publishes nothing.
    """
    schema = registry and registry.latest(f"{table.topic}-value")
    messages = to_messages(snapshot_envelopes(df, table, snapshot_ms), table, schema)
    log.publish(messages, Commit(f"snapshot-{table.topic}"))


def publish_changes(
    snapshots: DataFrame,
    snapshot_times_ms: Sequence[int],
    table: SourceTable,
    log: MessageLog,
    registry: SchemaRegistry | None = None,
) -> None:
    """Publish the changes between consecutive snapshots of a table; see ``change_envelopes``."""
    if len(snapshot_times_ms) > 1:
        schema = registry and registry.latest(f"{table.topic}-value")
        messages = to_messages(
            change_envelopes(snapshots, table, snapshot_times_ms), table, schema
        )
        log.publish(messages, Commit(f"changes-{table.topic}", max(snapshot_times_ms)))


def _with_snapshot_time(extracts: DataFrame) -> DataFrame:
    """Replace ``extract_date`` with ``taken_ms``. Extracts are taken at midnight UTC."""
    snapshot_ms = F.unix_date("extract_date").cast("bigint") * (MICROS_PER_DAY // 1_000)
    return extracts.withColumn("taken_ms", snapshot_ms).drop("extract_date")


def _collect_snapshot_times(snapshots: DataFrame) -> list[int]:
    rows = collect_bounded(
        snapshots.select("taken_ms").distinct(), MAX_EXTRACTS, "extracts"
    )
    return sorted(snapshot_ms for (snapshot_ms,) in rows)


def capture_initial_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the bank transactions as snapshot envelopes and return the decoded messages."""
    log = FileLog.for_new_run(spark)
    registry = SchemaRegistry.stored(spark, data_dir)
    publish_snapshot(
        read_table(spark, data_dir, "bank_txns"), TRANSACTIONS, log, registry
    )
    schema = registry.latest(f"{TRANSACTIONS.topic}-value")
    published = decode_as(
        log.read(), registry, schema, ["before", "after", "op"]
    ).selectExpr(
        *POSITION_COLUMNS,
        "string(record_key) AS record_key",
        "schema_id",
        "record.op",
        "record.before IS NOT NULL AS has_before",
        "record.after.*",
    )
    return published.select("txn_id", *published.drop("txn_id").columns)


def capture_table_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the changes between consecutive customer extracts and return them flattened."""
    log = FileLog.for_new_run(spark)
    snapshots = _with_snapshot_time(read_table(spark, data_dir, "customer_extracts"))
    publish_changes(snapshots, _collect_snapshot_times(snapshots), CUSTOMERS, log)

    string_columns = ("customer_no", "full_name", "customer_type", "tin", "city")
    image_columns = []
    for prefix in ("before", "after"):
        image_columns += [
            F.col(f"{prefix}.{name}").alias(f"{prefix}_{name}")
            for name in string_columns
        ]
        image_columns.append(
            F.timestamp_micros(f"{prefix}.created_at").alias(f"{prefix}_created_at")
        )
    image_ddl = f"struct<{CUSTOMER_IMAGE}>"
    envelope_ddl = (
        f"before {image_ddl}, after {image_ddl}, source struct<ts_ms bigint>, op string"
    )
    envelope = F.from_json(F.col("record_value").cast("string"), envelope_ddl)
    published = (
        log.read().withColumn("envelope", envelope).select("record_key", "envelope.*")
    )
    return published.select(
        utc_date(F.timestamp_millis("source.ts_ms")).alias("extract_date"),
        F.coalesce("after.customer_id", "before.customer_id").alias("customer_id"),
        "op",
        F.col("record_key").cast("string"),
        *image_columns,
    )


def capture_snapshot_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a transactions snapshot as date-partitioned JSON envelopes and read it back.

    Decimals are serialized as strings so that JSON readers do not lose precision.
    """
    output_dir = new_run_folder(spark)
    txns = read_table(spark, data_dir, "bank_txns")
    envelopes = snapshot_envelopes(txns, TRANSACTIONS, decimals_as_text=True)
    write_dated_json(
        envelopes, utc_date(F.timestamp_micros("after.txn_date")), output_dir
    )
    partition_path = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -4), "/", 3
    )
    after_columns = [f"after.{name}" for name in txns.columns if name != "txn_id"]
    json_df = read_json(spark, output_dir, envelopes.schema)
    return json_df.select(
        "after.txn_id", partition_path.alias("folder"), "op", *after_columns
    )


def capture_filter_and_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CDC messages that match the include lists, with their destination topics."""
    messages = FileLog.stored(spark, data_dir).read(
        Subscription(prefixes=("oracle_esw.", "pg1."))
    )
    registry = SchemaRegistry.stored(spark, data_dir)
    envelopes = decode_envelopes(
        messages, registry, "source struct<schema string, table string>"
    )
    return filter_and_route(envelopes, CAPTURE_RULES).selectExpr(
        *POSITION_COLUMNS,
        "source.schema AS source_schema",
        "source.table AS source_table",
        "routed_topic",
    )


def source_to_table_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the customer extracts through the full pipeline and query the history table with SQL.

    The first extract is published as a snapshot and each later one as changes. After each, the
    silver job and the table sink resume from their checkpoints and process only new messages.
    """
    warehouse = Warehouse.for_new_run(spark)
    table_name = "silver.customers"
    registry = SchemaRegistry.stored(spark, data_dir, str(warehouse.root / "schemas"))
    raw_log = FileLog.for_new_run(spark)
    silver_log = FileLog.for_new_run(spark)
    task = SourceTask("bank", {CUSTOMERS.topic: CUSTOMERS.table})
    settings = SilverSettings(
        task.tables,
        (task,),
        approved=True,
        name_style="last-segment",
        schema_group="pg1-silver",
    )
    flow = SilverFlow(raw_log, registry, warehouse, settings)
    sink = TableSink(registry, warehouse, StaticRouting.by_name([table_name]))
    silver_checkpoint = warehouse.checkpoint("silver_topics")
    sink_checkpoint = warehouse.checkpoint("table_sink")

    extracts = read_table(spark, data_dir, "customer_extracts")
    snapshot_times_ms = _collect_snapshot_times(_with_snapshot_time(extracts))
    for index, snapshot_ms in enumerate(snapshot_times_ms):
        diff_times_ms = snapshot_times_ms[max(index - 1, 0) : index + 1]
        dates = [utc_date(F.timestamp_millis(F.lit(ts_ms))) for ts_ms in diff_times_ms]
        snapshots = _with_snapshot_time(
            extracts.filter(F.col("extract_date").isin(*dates))
        )
        if index == 0:
            publish_snapshot(
                snapshots.drop("taken_ms"), CUSTOMERS, raw_log, registry, snapshot_ms
            )
        else:
            publish_changes(snapshots, diff_times_ms, CUSTOMERS, raw_log, registry)
        flow.start_topics(silver_log, silver_checkpoint, DRAIN).awaitTermination()
        sink.start(
            silver_log, Subscription((table_name,)), sink_checkpoint, DRAIN
        ).awaitTermination()

    warehouse.table(table_name).evolve(f"{ROUTE_FIELD} string, {CUSTOMER_IMAGE}")
    return warehouse.sql("SELECT * FROM customers")


_CUSTOMER_DIFF_SQL = """
WITH steps AS (
    SELECT extract_date AS later, lag(extract_date) OVER (ORDER BY extract_date) AS earlier
    FROM (SELECT DISTINCT extract_date FROM customer_extracts)
), images AS (
    SELECT customer_id, extract_date,
           struct_pack(customer_no, full_name, customer_type, tin, city, created_at) AS image
    FROM customer_extracts
), differences AS (
    SELECT customer_id, later, b.image AS b, a.image AS a
    FROM (SELECT customer_id, later, image FROM images JOIN steps ON extract_date = earlier) b
    FULL JOIN (SELECT customer_id, extract_date AS later, image FROM images) a
        USING (customer_id, later)
    WHERE b.image IS DISTINCT FROM a.image
)
"""

CUSTOMER_CHANGES_SQL = f"""
{_CUSTOMER_DIFF_SQL}
SELECT later AS extract_date, customer_id,
       CASE WHEN b IS NULL THEN 'c' WHEN a IS NULL THEN 'd' ELSE 'u' END AS op,
       json_object('customer_id', customer_id)::TEXT AS record_key,
       b.customer_no AS before_customer_no, b.full_name AS before_full_name,
       b.customer_type AS before_customer_type, b.tin AS before_tin, b.city AS before_city,
       b.created_at AS before_created_at,
       a.customer_no AS after_customer_no, a.full_name AS after_full_name,
       a.customer_type AS after_customer_type, a.tin AS after_tin, a.city AS after_city,
       a.created_at AS after_created_at
FROM differences WHERE later > (SELECT min(later) FROM steps)
"""

CUSTOMER_HISTORY_SQL = f"""
{_CUSTOMER_DIFF_SQL}
SELECT 'silver.customers' AS __iceberg_table, customer_id, a.customer_no, a.full_name,
       a.customer_type, a.tin, a.city, epoch_us(a.created_at) AS created_at
FROM differences WHERE a IS NOT NULL
"""

SNAPSHOT_LINES_SQL = """
SELECT txn_id, strftime(txn_date, '%Y/%m/%d') AS folder, 'r' AS op,
       epoch_us(txn_date) AS txn_date, account_id, txn_type, channel, counterparty,
       amount::TEXT AS amount, currency, amount_etb::TEXT AS amount_etb, status
FROM bank_txns
"""
