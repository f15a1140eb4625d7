"""Replay encoded CDC topics into current state for reconciliation and reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailrace.deployment import BANK_PREFIX
from tailrace.functions.times import MICROS_PER_DAY
from tailrace.operators.capture import row_image
from tailrace.operators.envelopes import decode_envelopes
from tailrace.operators.groups import latest_per_key
from tailrace.sources.logs import FileLog, MessageLog, Subscription
from tailrace.sources.registry import SchemaRegistry
from tailrace.sources.tables import read_table

PERMIT_TOPIC = "raw-TB_CB_LPCO"
PERMIT_CHILD_TOPICS = tuple(
    PERMIT_TOPIC + suffix
    for suffix in ("_CMDT", "_CSTMS", "_AMDT_ATTCH_DOC", "_CNCL_ATTCH_DOC")
)


def get_latest_changes(
    log: MessageLog,
    registry: SchemaRegistry,
    topic: str,
    key: str,
    columns: str,
    committed_before_ms: int | None = None,
) -> DataFrame:
    """Return each key in a CDC topic as ``id``, with the ``after`` image of its latest change.

    ``columns`` is the DDL of the image fields to read. Only decodable changes are considered,
    ordered by the database's log sequence number (LSN).
    """
    image_type = f"struct<{columns}>"
    fields = f"before struct<{key} bigint>, after {image_type}, source struct<lsn bigint, ts_ms bigint>"
    envelopes = decode_envelopes(log.read(Subscription((topic,))), registry, fields)
    if committed_before_ms is not None:
        envelopes = envelopes.filter(F.col("source.ts_ms") < committed_before_ms)
    order_by = ("lsn", "log_partition", "log_offset")
    changes = envelopes.selectExpr(
        f"nvl(after.{key}, before.{key}) AS id", "after", "source.lsn", *order_by[1:]
    )
    return latest_per_key(changes.filter("id IS NOT NULL"), ["id"], order_by).select(
        "id", "after"
    )


def exclude_deleted_rows(changes: DataFrame) -> DataFrame:
    """Filter deletes out of ``get_latest_changes`` output and flatten the ``after`` images."""
    return changes.filter("after IS NOT NULL").select("after.*")


def reconcile(source: DataFrame, replica: DataFrame, key: str) -> DataFrame:
    """List missing, extra and mismatched keys between two tables, with any differing columns.

    Both tables must have the same columns.
    """
    source_rows = source.select(key, F.struct("*").alias("source"))
    replica_rows = replica.select(key, F.struct("*").alias("replica"))
    value_columns = sorted(set(source.columns) - {key})
    differing_columns = F.concat_ws(
        ",",
        *(
            F.when(~F.col("source")[c].eqNullSafe(F.col("replica")[c]), c)
            for c in value_columns
        ),
    )
    mismatch_type = (
        F.when(F.isnull("replica"), "missing_in_replica")
        .when(F.isnull("source"), "extra_in_replica")
        .when(F.col("differing") != "", "different")
    )
    return (
        source_rows.join(replica_rows, key, "full")
        .withColumn("differing", differing_columns)
        .withColumn("problem", mismatch_type)
        .filter("problem IS NOT NULL")
        .selectExpr(
            key,
            "problem",
            "IF(problem = 'different', differing, NULL) AS differing_columns",
        )
    )


def customers_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest customer extract with the CDC topic, replayed up to the extract date."""
    extracts = read_table(spark, data_dir, "customer_extracts")
    max_date_expr = F.max("extract_date")
    latest_date, epoch_day = extracts.select(
        max_date_expr, F.unix_date(max_date_expr)
    ).first()
    customers = extracts.filter(extracts.extract_date == latest_date).drop(
        "extract_date"
    )
    source = customers.select(row_image(customers.schema).alias("image")).select(
        "image.*"
    )
    replica = get_latest_changes(
        FileLog.stored(spark, data_dir),
        SchemaRegistry.stored(spark, data_dir),
        f"{BANK_PREFIX}customers",
        key="customer_id",
        columns=source.schema.toDDL(),
        committed_before_ms=(epoch_day or 0) * MICROS_PER_DAY // 1_000,
    )
    return reconcile(source, exclude_deleted_rows(replica), "customer_id")


def deposits_by_bank_and_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum current account balances by branch and currency, directly from three CDC topics.

    Accounts are aggregated before the joins, so large branches don't cause join skew.
    """
    log = FileLog.stored(spark, data_dir)
    registry = SchemaRegistry.stored(spark, data_dir)

    def replay_table(table: str, key: str, columns: str) -> DataFrame:
        return exclude_deleted_rows(
            get_latest_changes(log, registry, BANK_PREFIX + table, key, columns)
        )

    account_columns = (
        "account_id bigint, branch_id int, currency string, balance decimal(18,2)"
    )
    accounts = replay_table("accounts", "account_id", account_columns)
    branches = replay_table(
        "branches", "branch_id", "branch_id int, branch_name string, bank_id int"
    )
    banks = replay_table("banks", "bank_id", "bank_id int, bank_name string")
    totals = accounts.groupBy("branch_id", "currency").agg(
        F.count("*").alias("accounts"),
        F.sum("balance").cast("decimal(38,2)").alias("total_balance"),
    )
    enriched = totals.join(branches, "branch_id", "left").join(banks, "bank_id", "left")
    return enriched.select(
        "branch_id",
        "currency",
        "branch_name",
        "bank_id",
        "bank_name",
        "accounts",
        "total_balance",
    )


def permit_orphan_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned child rows (parent never seen or deleted) per topic and permit.

    Parent and child topics are decoded in one pass and aggregated to one row per permit and topic.
    """
    messages = FileLog.stored(spark, data_dir).read(
        Subscription((PERMIT_TOPIC, *PERMIT_CHILD_TOPICS))
    )
    key_type = "struct<lpco_no string, lpco_sn bigint>"
    registry = SchemaRegistry.stored(spark, data_dir)
    is_parent = f"topic = '{PERMIT_TOPIC}'"
    permit_references = (
        decode_envelopes(messages, registry, f"before {key_type}, after {key_type}")
        .withColumn("permit", F.expr(f"IF({is_parent}, nvl(after, before), after)"))
        .filter("permit.lpco_no IS NOT NULL AND permit.lpco_sn IS NOT NULL")
        .groupBy("topic", "permit.lpco_no", "permit.lpco_sn")
        .agg(
            F.expr("count(*) AS child_rows"),
            F.expr(
                "max_by(after IS NULL, struct(log_time, log_partition, log_offset)) AS deleted"
            ),
        )
    )
    permit_window = Window.partitionBy("lpco_no", "lpco_sn")
    parent_deleted = F.max(F.when(F.expr(is_parent), F.col("deleted"))).over(
        permit_window
    )
    return (
        permit_references.withColumn("deleted", parent_deleted)
        .filter(f"NOT {is_parent} AND deleted IS NOT FALSE")
        .withColumn("problem", F.expr("IF(deleted, 'deleted', 'never_seen')"))
        .select("topic", "lpco_no", "lpco_sn", "problem", "child_rows")
    )
