"""Propagate source deletes to a history table by erasing every version of each deleted record."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from tailrace.plans.capture import CUSTOMER_IMAGE, CUSTOMERS
from tailrace.plans.replicas import get_latest_changes
from tailrace.session import broadcast_if_small, logger, materialize
from tailrace.sinks.commits import Commit
from tailrace.sinks.warehouse import Table
from tailrace.sources.logs import FileLog, MessageLog
from tailrace.sources.registry import SchemaRegistry
from tailrace.streaming.deployed import BANK_FLOW, land_change_topics
from tailrace.streaming.silver import SourceTask


@dataclass(frozen=True)
class ErasureReport:
    """Erased key and row counts. ``leftover_folders`` hold superseded files from other runs."""

    keys: int
    rows: int
    leftover_folders: tuple[str, ...]


def get_deleted_keys(
    log: MessageLog, registry: SchemaRegistry, topic: str, key_column: str
) -> DataFrame:
    """Return the keys in a CDC topic whose latest decodable change has no after image."""
    latest_changes = get_latest_changes(
        log, registry, topic, key_column, f"{key_column} bigint"
    )
    return latest_changes.filter("after IS NULL").select(
        latest_changes["id"].alias(key_column)
    )


def erase(table: Table, keys_df: DataFrame) -> ErasureReport:
    """Rewrite a table without the rows matching ``keys_df``. Nothing is written if none match.

    If the rewrite fails, the table is unchanged. On success, superseded files written through this
    ``table`` instance are deleted; any others are reported and must be deleted by the caller.
    """
    keys_df = broadcast_if_small(materialize(keys_df))
    match_counts = (
        table.read()
        .join(keys_df, keys_df.columns, "left_semi")
        .groupBy(keys_df.columns)
        .count()
    )
    erased_keys, erased_rows = match_counts.selectExpr(
        "count(*)", "nvl(sum(count), 0)"
    ).first()
    if erased_rows:
        table.rewrite(
            lambda df: df.join(keys_df, keys_df.columns, "left_anti"), Commit.once()
        )
        table.remove_own_superseded_files()
    report = ErasureReport(erased_keys, erased_rows, tuple(table.superseded_folders()))
    logger.info("erased from %s: %s", table.name, report)
    return report


def erase_deleted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bank customer history, erase customers deleted at the source and return the rest."""
    task = SourceTask("bank", {CUSTOMERS.topic: CUSTOMERS.table})
    flow = replace(BANK_FLOW, topics=task.tables, tasks=(task,))
    table = land_change_topics(spark, data_dir, flow).table("silver.customers")
    table.evolve(CUSTOMER_IMAGE)
    log = FileLog.stored(spark, data_dir)
    registry = SchemaRegistry.stored(spark, data_dir)
    erase(table, get_deleted_keys(log, registry, CUSTOMERS.topic, "customer_id"))
    return table.read(CUSTOMER_IMAGE)
