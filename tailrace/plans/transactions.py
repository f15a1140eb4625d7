"""Supervisory reports on the bank's transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailrace.functions.text import normalize_code
from tailrace.functions.times import MICROS_PER_DAY, utc_month
from tailrace.operators.asof import asof_join
from tailrace.operators.groups import cube_with_distinct_count, latest_per_key
from tailrace.operators.timeline import Timeline, running_sum
from tailrace.plans.accounts import CHANGE_ORDER, read_account_changes
from tailrace.plans.agencies import (
    VALID_PAYMENTS_SQL,
    LOCAL_CURRENCY,
    read_valid_payments,
)
from tailrace.sinks.warehouse import Warehouse
from tailrace.sources.tables import read_latest_extract, read_table


def txn_account_state_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to its point-in-time account state: present, deleted or unknown."""
    txns = read_table(spark, data_dir, "bank_txns").select(
        "txn_id", "account_id", "txn_date"
    )
    changes = read_account_changes(spark, data_dir, "status", "branch_id", "balance")
    joined = asof_join(
        txns,
        changes.withColumn("deleted", F.isnull("after")),
        key=["account_id"],
        event_time=F.unix_millis("txn_date"),
        event_id="txn_id",
        state_time=F.col("source.ts_ms"),
        state_order=CHANGE_ORDER,
        values=["deleted", "after.status", "after.branch_id", "after.balance"],
    )
    return joined.selectExpr(
        *txns.columns,
        """CASE WHEN state IS NULL THEN 'unknown' WHEN state.deleted THEN 'deleted'
                ELSE 'present' END AS account_state""",
        "state.status AS account_status",
        "state.branch_id",
        "state.balance",
    )


def txn_rolling_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the account's rolling 24-hour count and total amount for each posted transaction.

    A sliding window frame would be re-aggregated for every transaction. Instead, each transaction
    emits three events: one adds it to a running total, one subtracts it 24 hours later, and one
    reads the total after all updates at its timestamp. The work stays linear even for hot keys.
    """
    posted_txns = read_table(spark, data_dir, "bank_txns").filter("status = 'POSTED'")
    events = posted_txns.withColumn("at", F.unix_micros("txn_date")).selectExpr(
        "txn_id",
        "account_id",
        f"""stack(3,
            at, 0, 1, amount_etb,
            at + {MICROS_PER_DAY}, 0, -1, -amount_etb,
            at, 1, 0, NULL
        ) AS (instant, reads, txns, amount)""",
    )
    timeline = Timeline(events, ["account_id"], ["instant", "reads", "txn_id"])
    totals = timeline.scan(
        events, txns_24h=running_sum("txns"), total=running_sum("amount")
    )
    return totals.filter("reads = 1").selectExpr(
        "txn_id",
        "account_id",
        "timestamp_micros(instant) AS txn_date",
        "txns_24h",
        "CAST(total AS decimal(38,2)) AS total_etb_24h",
    )


def txn_volume_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a cube of transaction volume and failures by month, type and channel."""
    txns = read_table(spark, data_dir, "bank_txns").select(
        "account_id",
        utc_month("txn_date").alias("txn_month"),
        normalize_code("txn_type").alias("txn_type"),
        normalize_code("channel").alias("channel"),
        F.expr("1 AS txns"),
        F.expr("int(status = 'FAILED') AS failed"),
        F.expr("IF(status = 'POSTED', amount_etb, 0) AS posted_etb"),
    )
    dimensions = ["txn_month", "txn_type", "channel"]
    measures = ["txns", "failed", "posted_etb"]
    cube = cube_with_distinct_count(
        txns, dimensions, "account_id", measures
    ).selectExpr(
        "date_format(txn_month, 'yyyy-MM') AS txn_month",
        "txn_type",
        "channel",
        "txns",
        "members AS accounts",
        "failed",
        "posted_etb",
    )
    warehouse = Warehouse.for_new_run(spark)
    warehouse.table("gold.txn_volume").replace(cube)
    return warehouse.sql("SELECT * FROM txn_volume", "gold")


def taxpayer_bank_inflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare bank deposits with local-currency tax payments for each taxpayer ID (TIN).

    Deposits are aggregated before each join, so every join is one-to-one.
    """

    def sum_deposits_by(df: DataFrame, key) -> DataFrame:
        return df.groupBy(key).agg(
            *(F.sum(name).alias(name) for name in ("deposits", "deposit_etb"))
        )

    txns = read_table(spark, data_dir, "bank_txns").filter(
        "txn_type = 'DEPOSIT' AND status = 'POSTED'"
    )
    after_images = read_account_changes(spark, data_dir, "customer_id").filter(
        "after IS NOT NULL"
    )
    account_holders = latest_per_key(
        after_images.select("account_id", "after.customer_id", *CHANGE_ORDER),
        ["account_id"],
        CHANGE_ORDER,
    )
    tin = F.trim("tin").alias("tin")
    deposits = txns.selectExpr(
        "account_id", "1 AS deposits", "amount_etb AS deposit_etb"
    )
    customer_totals = sum_deposits_by(
        sum_deposits_by(deposits, "account_id").join(account_holders, "account_id"),
        "customer_id",
    )
    inflows = sum_deposits_by(
        customer_totals.join(read_latest_extract(spark, data_dir), "customer_id"), tin
    )
    taxes = (
        read_valid_payments(spark, data_dir)
        .filter(F.col("currency") == LOCAL_CURRENCY)
        .groupBy(tin)
        .agg(F.count("*").alias("payments"), F.sum("amount").alias("tax_etb"))
    )
    return (
        inflows.join(taxes, "tin", "full")
        .filter("tin != ''")
        .selectExpr(
            "tin",
            "nvl(deposits, 0) AS deposits",
            "nvl(deposit_etb, 0) AS deposit_etb",
            "nvl(payments, 0) AS payments",
            "nvl(tax_etb, 0) AS tax_etb",
            "IF(deposit_etb > 0, nvl(tax_etb, 0) / deposit_etb, NULL) AS tax_ratio",
        )
    )


ACCOUNT_STATES_SQL = """
WITH states AS (
    SELECT account_id, source.ts_ms * 1000 AS since, after FROM account_changes
    WHERE source.ts_ms IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, since
                               ORDER BY source.lsn DESC NULLS LAST, log_offset DESC) = 1
)
SELECT txn_id, t.account_id, txn_date,
       CASE WHEN since IS NULL THEN 'unknown' WHEN after IS NULL THEN 'deleted' ELSE 'present' END
           AS account_state,
       after.status AS account_status, after.branch_id, after.balance
FROM bank_txns t
ASOF LEFT JOIN states s ON s.account_id = t.account_id AND epoch_us(txn_date) >= since
"""

ROLLING_ACTIVITY_SQL = """
SELECT txn_id, account_id, txn_date, count(*) OVER last_day AS txns_24h,
       sum(amount_etb) OVER last_day AS total_etb_24h
FROM bank_txns WHERE status = 'POSTED'
WINDOW last_day AS (PARTITION BY account_id ORDER BY epoch_us(txn_date)
                    RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
"""

VOLUME_CUBE_SQL = """
SELECT txn_month, txn_type, channel, count(*) AS txns, count(DISTINCT account_id) AS accounts,
       count(*) FILTER (status = 'FAILED') AS failed,
       coalesce(sum(amount_etb) FILTER (status = 'POSTED'), 0) AS posted_etb
FROM (
    SELECT strftime(txn_date, '%Y-%m') AS txn_month, upper(trim(txn_type, ' ')) AS txn_type,
           upper(trim(channel, ' ')) AS channel, account_id, status, amount_etb
    FROM bank_txns
)
GROUP BY CUBE (txn_month, txn_type, channel) HAVING count(*) > 0
"""

TAXPAYER_INFLOWS_SQL = f"""
WITH holders AS (
    SELECT account_id, after.customer_id FROM account_changes WHERE after IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_id ORDER BY source.lsn DESC NULLS LAST, log_offset DESC) = 1
), flows AS (
    SELECT tin, amount_etb AS deposit, NULL AS tax
    FROM bank_txns JOIN holders USING (account_id) JOIN customer_extracts USING (customer_id)
    WHERE txn_type = 'DEPOSIT' AND status = 'POSTED'
      AND extract_date = (SELECT max(extract_date) FROM customer_extracts)
    UNION ALL
    SELECT tin, NULL, amount FROM ({VALID_PAYMENTS_SQL}) WHERE currency = 'ETB'
)
SELECT trim(tin, ' ') AS tin, count(deposit) AS deposits, coalesce(sum(deposit), 0) AS deposit_etb,
       count(tax) AS payments, coalesce(sum(tax), 0) AS tax_etb,
       IF(deposit_etb > 0, tax_etb / deposit_etb, NULL) AS tax_ratio
FROM flows WHERE trim(tin, ' ') != '' GROUP BY 1
"""
