"""History tables and audits built from the account CDC log.

An account's changes are ordered by ``lsn``, the database's log sequence number, and then by
``log_offset``. The log contains duplicates, and changes may be out of order or missing.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailrace.functions.times import from_epoch_millis, utc_date
from tailrace.operators.envelopes import to_silver_rows
from tailrace.operators.groups import first_per_key, latest_per_key
from tailrace.operators.timeline import Timeline, next_row, previous_row, running_sum
from tailrace.sinks.warehouse import Warehouse
from tailrace.sources.tables import read_changes, read_table

CHANGE_ORDER = ("lsn", "log_offset")

DEFAULT_MONTH_ENDS = tuple(
    date(2025, month + 1, 1) - timedelta(days=1) for month in range(1, 7)
)


def read_account_changes(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Read the change log, adding ``lsn`` and the commit time ``changed_at`` as top-level columns.

    If ``fields`` are given, the row images are pruned to those fields.
    """
    metadata = {
        "lsn": F.col("source.lsn"),
        "changed_at": from_epoch_millis("source.ts_ms"),
    }
    if fields:
        return read_changes(spark, data_dir, "account_changes", fields).withColumns(
            metadata
        )
    return read_table(spark, data_dir, "account_changes").withColumns(metadata)


def _deduplicate_changes(changes: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate changes by ``account_id`` and ``lsn``, keeping the first delivery."""
    projected = changes.selectExpr("account_id", *CHANGE_ORDER, *columns)
    return first_per_key(projected, ["account_id", "lsn"], ["log_offset"])


def build_version_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with a version number and validity interval per image change."""
    timeline = Timeline(changes, ["account_id"], CHANGE_ORDER)
    deduped = changes.select(
        "account_id", *CHANGE_ORDER, "changed_at", "after"
    ).distinct()
    effective_changes = timeline.scan(deduped, previous=previous_row("after")).filter(
        "after IS DISTINCT FROM previous.after"
    )
    versions = timeline.scan(
        effective_changes,
        following=next_row("changed_at"),
        version_no=running_sum(F.expr("int(after IS NOT NULL)")),
    )
    return versions.filter("after IS NOT NULL").selectExpr(
        "account_id",
        "version_no",
        "changed_at AS valid_from",
        "following.changed_at AS valid_to",
        "following IS NULL AS is_current",
        "after.branch_id",
        "after.status",
        "after.balance",
    )


def build_snapshots(changes: DataFrame, snapshot_dates: Sequence[date]) -> DataFrame:
    """Build end-of-day account snapshots for a small number of UTC dates, in one shuffle."""
    state = F.expr(
        "IF(after IS NULL, NULL, struct(after.currency, after.status, after.balance, changed_at))"
    )
    dated_changes = changes.select(
        "account_id",
        state.alias("state"),
        F.struct(*CHANGE_ORDER).alias("position"),
        utc_date("changed_at").alias("change_date"),
    )
    map_entries = ", ".join(
        f"DATE '{day}', max_by(state, position) FILTER (WHERE change_date <= DATE '{day}')"
        for day in snapshot_dates
    )
    return (
        dated_changes.groupBy("account_id")
        .agg(F.expr(f"map({map_entries}) AS states"))
        .selectExpr("explode(states) AS (snapshot_date, state)", "account_id")
        .filter("state IS NOT NULL")
        .select("snapshot_date", "account_id", "state.*")
    )


def to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the silver account rows in batch: the routing field followed by the after image."""
    return to_silver_rows(
        read_table(spark, data_dir, "account_changes"), "silver.accounts"
    )


def accounts_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the account version table, ignoring duplicates and no-op updates."""
    table = Warehouse.for_new_run(spark).table("gold.account_versions")
    table.replace(build_version_history(read_account_changes(spark, data_dir)))
    return table.read()


def accounts_month_end_balances(
    spark: SparkSession, data_dir: str, month_ends: Sequence[date] = DEFAULT_MONTH_ENDS
) -> DataFrame:
    """Write and return one snapshot of the accounts per month end."""
    changes = read_account_changes(spark, data_dir, "currency", "status", "balance")
    snapshots = build_snapshots(changes, month_ends)
    table = Warehouse.for_new_run(spark).table("gold.month_end_accounts")
    table.replace(
        snapshots.withColumnRenamed("snapshot_date", "month_end"),
        folder_per="month_end",
    )
    return table.read()


def accounts_daily_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact each account's changes to at most one net insert, update or delete per UTC day.

    Changes are reduced to end-of-day images first, so an account's window has one row per day.
    """
    changes = read_account_changes(spark, data_dir).filter("changed_at IS NOT NULL")
    dated_changes = changes.select(
        "account_id",
        utc_date("changed_at").alias("change_date"),
        *CHANGE_ORDER,
        "after",
    )
    closing = latest_per_key(dated_changes, ["account_id", "change_date"], CHANGE_ORDER)
    opening = F.lag("after").over(
        Window.partitionBy("account_id").orderBy("change_date")
    )
    net_changes = closing.withColumn("opening", opening).filter(
        "opening IS DISTINCT FROM after"
    )
    return net_changes.selectExpr(
        "account_id",
        "change_date",
        "CASE WHEN opening IS NULL THEN 'c' WHEN after IS NULL THEN 'd' ELSE 'u' END AS net_op",
        "opening.status AS old_status",
        "opening.balance AS old_balance",
        "after.status AS new_status",
        "after.balance AS new_balance",
    )


def change_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps in the CDC log: changes inconsistent with the same account's previous change."""
    changes = read_account_changes(spark, data_dir)
    deduped = _deduplicate_changes(changes, "op", "before", "after")
    lagged = Timeline(changes, ["account_id"], ["lsn"]).scan(
        deduped, previous=previous_row("after")
    )
    problem_expr = """
        CASE WHEN op IN ('u', 'd') AND previous IS NULL THEN 'missing_start'
             WHEN op IN ('u', 'd') AND previous.after IS NULL THEN 'missing_insert'
             WHEN op = 'c' AND previous.after IS NOT NULL THEN 'missing_delete'
             WHEN before != previous.after THEN 'image_mismatch'
        END AS problem
    """
    checked = lagged.selectExpr("account_id", "log_offset", "lsn", "op", problem_expr)
    return checked.filter("problem IS NOT NULL")


def source_transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate changes by source transaction, with operation counts and net ETB balance change."""
    balance_delta = """
        CASE WHEN nvl(after.currency, before.currency) = 'ETB' THEN
            CASE op WHEN 'c' THEN after.balance
                    WHEN 'u' THEN after.balance - before.balance
                    WHEN 'd' THEN -before.balance END
        END AS effect
    """
    changes = read_account_changes(spark, data_dir)
    deduped = _deduplicate_changes(
        changes, "op", "source.txId AS tx_id", "changed_at", balance_delta
    )
    return (
        deduped.filter("op IN ('c', 'u', 'd') AND tx_id IS NOT NULL")
        .groupBy("tx_id")
        .agg(
            F.expr("count_if(op = 'c') AS inserts"),
            F.expr("count_if(op = 'u') AS updates"),
            F.expr("count_if(op = 'd') AS deletes"),
            F.expr("count(DISTINCT account_id) AS accounts"),
            F.expr("max(changed_at) AS committed_at"),
            F.expr("CAST(nvl(sum(effect), 0) AS decimal(38,2)) AS balance_change"),
        )
    )


SILVER_ACCOUNTS_SQL = """
SELECT 'silver.accounts' AS __iceberg_table, after.* FROM account_changes WHERE after IS NOT NULL
"""

ACCOUNT_VERSIONS_SQL = """
WITH effective AS (
    SELECT * FROM account_changes
    WINDOW history AS (PARTITION BY account_id ORDER BY source.lsn NULLS FIRST, log_offset)
    QUALIFY after IS DISTINCT FROM lag(after) OVER history
)
SELECT account_id, count(after) OVER history AS version_no,
       epoch_ms(source.ts_ms) AS valid_from,
       epoch_ms(lead(source.ts_ms) OVER history) AS valid_to,
       lead(log_offset) OVER history IS NULL AS is_current,
       after.branch_id, after.status, after.balance
FROM effective
WINDOW history AS (PARTITION BY account_id ORDER BY source.lsn NULLS FIRST, log_offset)
QUALIFY after IS NOT NULL
"""

MONTH_END_BALANCES_SQL = """
SELECT month_end, account_id, after.currency, after.status, after.balance,
       epoch_ms(source.ts_ms) AS changed_at
FROM (SELECT *, last_day(make_date(2025, unnest(range(1, 7)), 1)) AS month_end FROM account_changes)
WHERE changed_at::DATE <= month_end
QUALIFY after IS NOT NULL AND row_number() OVER (
    PARTITION BY month_end, account_id ORDER BY source.lsn DESC NULLS LAST, log_offset DESC) = 1
"""

DAILY_NET_CHANGES_SQL = """
WITH closing AS (
    SELECT account_id, epoch_ms(source.ts_ms)::DATE AS change_date, after
    FROM account_changes WHERE source.ts_ms IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, change_date
                               ORDER BY source.lsn DESC NULLS LAST, log_offset DESC) = 1
), days AS (
    SELECT *, lag(after) OVER (PARTITION BY account_id ORDER BY change_date) AS opening FROM closing
)
SELECT account_id, change_date,
       CASE WHEN opening IS NULL THEN 'c' WHEN after IS NULL THEN 'd' ELSE 'u' END AS net_op,
       opening.status AS old_status, opening.balance AS old_balance,
       after.status AS new_status, after.balance AS new_balance
FROM days WHERE opening IS DISTINCT FROM after
"""

_DISTINCT_CHANGES_SQL = """
    SELECT * FROM account_changes
    QUALIFY row_number() OVER (PARTITION BY account_id, source.lsn ORDER BY log_offset) = 1
"""

CHAIN_BREAKS_SQL = f"""
WITH chained AS (
    SELECT *, row_number() OVER history AS place, lag(after) OVER history AS previous
    FROM ({_DISTINCT_CHANGES_SQL})
    WINDOW history AS (PARTITION BY account_id ORDER BY source.lsn NULLS FIRST)
)
SELECT account_id, log_offset, source.lsn, op,
       CASE WHEN op IN ('u', 'd') AND place = 1 THEN 'missing_start'
            WHEN op IN ('u', 'd') AND previous IS NULL THEN 'missing_insert'
            WHEN op = 'c' AND previous IS NOT NULL THEN 'missing_delete'
            WHEN before IS NOT NULL AND previous IS NOT NULL AND before IS DISTINCT FROM previous
                THEN 'image_mismatch' END AS problem
FROM chained WHERE problem IS NOT NULL
"""

SOURCE_TRANSACTIONS_SQL = f"""
SELECT source.txId AS tx_id, count(*) FILTER (op = 'c') AS inserts,
       count(*) FILTER (op = 'u') AS updates, count(*) FILTER (op = 'd') AS deletes,
       count(DISTINCT account_id) AS accounts, epoch_ms(max(source.ts_ms)) AS committed_at,
       coalesce(sum(IF(op = 'd', 0, after.balance) - IF(op = 'c', 0, before.balance))
                FILTER (coalesce(after.currency, before.currency) = 'ETB'), 0) AS balance_change
FROM ({_DISTINCT_CHANGES_SQL})
WHERE op IN ('c', 'u', 'd') AND source.txId IS NOT NULL GROUP BY 1
"""
