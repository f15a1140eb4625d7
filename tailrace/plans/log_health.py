"""Message log audits and maintenance: row loss, offset gaps, skew, lag and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailrace.deployment import CHANGE_PREFIXES
from tailrace.functions.sketches import distinct_sketch, task_group_key
from tailrace.functions.times import from_epoch_millis, utc_date, utc_month
from tailrace.operators.envelopes import decode_envelopes, unwrap_payload
from tailrace.operators.timeline import Timeline, previous_row
from tailrace.sinks.warehouse import Warehouse
from tailrace.sources.logs import LOG_COLUMNS, POSITION_COLUMNS, FileLog, Subscription
from tailrace.sources.registry import SchemaRegistry
from tailrace.sources.tables import read_table

PARTITION_COLUMNS = ("topic", "log_partition")

ANOMALY_SCORE_THRESHOLD = 5

# Keys with at least this share of all keyed messages are reported as hot. The sketch's count
# error is at most 0.00022 of all keyed messages.
HOT_KEY_SHARE = 0.0015
HOT_KEYS_TRACKED = 10_000


def compact_log(log: DataFrame) -> DataFrame:
    """Keep the latest message per partition and key, counting older ones in ``superseded``.

    Keys whose latest message is a tombstone are dropped. Null-key messages are not deduplicated.
    """
    null_key_offset = F.expr("IF(record_key IS NULL, log_offset, NULL) AS alone")
    latest_message = F.max_by(
        F.struct("log_offset", "log_time", "record_value"), "log_offset"
    )
    return (
        log.groupBy(*PARTITION_COLUMNS, "record_key", null_key_offset)
        .agg(latest_message.alias("newest"), F.expr("count(*) - 1 AS superseded"))
        .select("*", "newest.*")
        .filter("record_value IS NOT NULL")
        .select(*LOG_COLUMNS, "superseded")
    )


def log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the compacted log, preserving offsets and bytes, and list the retained messages."""
    table = Warehouse.for_new_run(spark).table("bronze.compacted_log")
    table.replace(compact_log(read_table(spark, data_dir, "topic_log")))
    return table.read().selectExpr(
        *POSITION_COLUMNS,
        "hex(record_key) AS key_hex",
        "length(record_value) AS value_bytes",
        "superseded",
    )


def row_conservation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile message counts with silver row counts for each CDC topic and day."""
    messages = FileLog.stored(spark, data_dir).read(
        Subscription(prefixes=CHANGE_PREFIXES)
    )
    envelopes = decode_envelopes(
        messages, SchemaRegistry.stored(spark, data_dir), "after struct<>"
    )
    return envelopes.groupBy("topic", utc_date("log_time").alias("log_date")).agg(
        F.expr("count(*) AS messages"),
        F.expr("count_if(record_value IS NULL) AS tombstones"),
        F.expr("count_if(record_value IS NOT NULL AND NOT readable) AS unreadable"),
        F.expr("count_if(readable AND after IS NULL) AS without_after"),
        F.expr("count_if(after IS NOT NULL) AS silver_rows"),
    )


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing offset ranges between consecutive messages in each partition."""
    log = read_table(spark, data_dir, "topic_log").select(*POSITION_COLUMNS, "log_time")
    timeline = Timeline(log, PARTITION_COLUMNS, ["log_offset"])
    with_previous = timeline.scan(log, before=previous_row("log_offset", "log_time"))
    return with_previous.filter("before.log_offset + 1 < log_offset").selectExpr(
        *PARTITION_COLUMNS,
        "before.log_offset + 1 AS gap_start",
        "log_offset - 1 AS gap_end",
        "log_offset - before.log_offset - 1 AS missing",
        "before.log_time AS time_before",
        "log_time AS time_after",
    )


def partition_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's load relative to the topic mean, and its most frequent key."""
    per_key = (
        read_table(spark, data_dir, "topic_log")
        .groupBy(*PARTITION_COLUMNS, "record_key")
        .agg(
            F.expr("count(*) AS copies"),
            F.expr("sum(nvl(length(record_value), 0)) AS bytes"),
        )
    )
    per_partition = per_key.groupBy(*PARTITION_COLUMNS).agg(
        F.expr("sum(copies) AS messages"),
        F.expr("sum(bytes) AS value_bytes"),
        F.expr("sum(IF(record_key IS NULL, copies, 0)) AS null_keys"),
        F.expr(
            "min(struct(-copies AS rank, record_key)) FILTER (WHERE record_key IS NOT NULL) AS top"
        ),
    )
    return per_partition.selectExpr(
        *PARTITION_COLUMNS,
        "messages",
        "value_bytes",
        "null_keys",
        "messages / avg(messages) OVER (PARTITION BY topic) AS load_ratio",
        "hex(top.record_key) AS top_key_hex",
        "nvl(-top.rank, 0) AS top_key_messages",
    )


def topic_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag surges and drops in daily topic volume using the median absolute deviation (MAD).

    The log is first aggregated to daily counts, so a topic's window has one row per calendar day.
    """
    log = read_table(spark, data_dir, "topic_log")
    active_days = log.groupBy("topic", utc_date("log_time").alias("busy_date")).count()
    next_active_date = "lead(busy_date) OVER (PARTITION BY topic ORDER BY busy_date)"
    daily_counts = (
        active_days.selectExpr(
            "*", f"nvl({next_active_date} - 1, busy_date) AS quiet_until"
        )
        .selectExpr("*", "explode(sequence(busy_date, quiet_until)) AS log_date")
        .selectExpr(
            "topic", "log_date", "IF(log_date = busy_date, count, 0) AS messages"
        )
    )
    topic_window = Window.partitionBy("topic")
    deviation = F.expr("messages - median_messages")
    return (
        daily_counts.withColumn(
            "median_messages", F.median("messages").over(topic_window)
        )
        .withColumn("mad", F.median(F.abs(deviation)).over(topic_window))
        .withColumn("score", deviation / F.expr("greatest(mad, 1)"))
        .filter(F.abs("score") > ANOMALY_SCORE_THRESHOLD)
        .withColumn("direction", F.expr("IF(score > 0, 'surge', 'drop')"))
    )


def distinct_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each topic's distinct keys per month and overall. Only sketches are shuffled."""
    keyed_messages = read_table(spark, data_dir, "topic_log").filter(
        "record_key IS NOT NULL"
    )
    monthly_sketches = keyed_messages.groupBy(
        "topic", utc_month("log_time").alias("month")
    ).agg(F.count("*").alias("messages"), distinct_sketch("record_key").alias("sketch"))
    period_sketches = monthly_sketches.selectExpr(
        "*", "explode(array(date_format(month, 'yyyy-MM'), 'all')) AS period"
    )
    return period_sketches.groupBy("topic", "period").agg(
        F.sum("messages").alias("keyed_messages"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_keys"),
    )


def hot_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the log's hot keys in a single pass using a frequent-items sketch."""
    keyed_messages = read_table(spark, data_dir, "topic_log").filter(
        "record_key IS NOT NULL"
    )
    partial_sketches = keyed_messages.groupBy(task_group_key()).agg(
        F.expr(
            f"approx_top_k_accumulate(hex(record_key), {HOT_KEYS_TRACKED}) AS sketch"
        ),
        F.count("*").alias("messages"),
    )
    merged_sketch = f"approx_top_k_combine(sketch, {HOT_KEYS_TRACKED})"
    max_hot_keys = int(2 / HOT_KEY_SHARE)
    top_k = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_estimate({merged_sketch}, {max_hot_keys}) AS top"),
        F.sum("messages").alias("keyed_messages"),
    )
    key_counts = top_k.selectExpr(
        "inline(top) AS (key_hex, approx_messages)", "keyed_messages"
    )
    return key_counts.filter(
        F.col("approx_messages") >= HOT_KEY_SHARE * F.col("keyed_messages")
    )


def capture_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly percentiles of commit-to-capture lag for both source databases."""

    def read_lags(source_name: str, table: str) -> DataFrame:
        changes = unwrap_payload(read_table(spark, data_dir, table)).filter(
            "op IS DISTINCT FROM 'r'"
        )
        return changes.select(
            F.lit(source_name).alias("source_name"),
            F.trunc(utc_date(from_epoch_millis("source.ts_ms")), "week").alias(
                "week_start"
            ),
            F.expr("ts_ms - source.ts_ms AS lag"),
            "log_offset",
        )

    lags = read_lags("accounts", "account_changes").union(
        read_lags("permits", "permit_changes")
    )
    weekly_stats = (
        lags.filter("lag IS NOT NULL")
        .distinct()
        .groupBy("source_name", "week_start")
        .agg(
            F.count("*").alias("changes"),
            F.max("lag").alias("max_lag_ms"),
            F.percentile_approx("lag", [0.5, 0.95, 0.99], 2_000).alias("found"),
        )
    )
    percentiles = "found[0] AS p50_ms", "found[1] AS p95_ms", "found[2] AS p99_ms"
    return weekly_stats.selectExpr("*", *percentiles).drop("found")


COMPACTED_LOG_SQL = """
SELECT topic, log_partition, log_offset, hex(record_key) AS key_hex,
       octet_length(record_value)::INT AS value_bytes,
       IF(record_key IS NULL, 0, count(*) OVER same_key - 1) AS superseded
FROM topic_log
WINDOW same_key AS (PARTITION BY topic, log_partition, record_key)
QUALIFY record_value IS NOT NULL
    AND (record_key IS NULL OR log_offset = max(log_offset) OVER same_key)
"""

OFFSET_GAPS_SQL = """
SELECT topic, log_partition, lag(log_offset) OVER by_offset + 1 AS gap_start,
       log_offset - 1 AS gap_end, gap_end - gap_start + 1 AS missing,
       lag(log_time) OVER by_offset AS time_before, log_time AS time_after
FROM topic_log
WINDOW by_offset AS (PARTITION BY topic, log_partition ORDER BY log_offset)
QUALIFY missing > 0
"""

PARTITION_SKEW_SQL = """
WITH partitions AS (
    SELECT topic, log_partition, count(*) AS messages,
           coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes,
           count(*) - count(record_key) AS null_keys
    FROM topic_log GROUP BY ALL
), top_keys AS (
    SELECT topic, log_partition, hex(record_key) AS top_key_hex, count(*) AS copies
    FROM topic_log WHERE record_key IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY topic, log_partition ORDER BY copies DESC, top_key_hex) = 1
)
SELECT partitions.*, messages / avg(messages) OVER (PARTITION BY topic) AS load_ratio,
       top_key_hex, coalesce(copies, 0) AS top_key_messages
FROM partitions LEFT JOIN top_keys USING (topic, log_partition)
"""

VOLUME_ANOMALIES_SQL = """
WITH counts AS (
    SELECT topic, log_time::DATE AS log_date, count(*) AS messages FROM topic_log GROUP BY ALL
), calendar AS (
    SELECT topic,
           unnest(generate_series(min(log_date), max(log_date), INTERVAL 1 DAY))::DATE AS log_date
    FROM counts GROUP BY topic
), days AS (
    SELECT topic, log_date, coalesce(messages, 0) AS messages
    FROM calendar LEFT JOIN counts USING (topic, log_date)
), centred AS (
    SELECT *, median(messages) OVER (PARTITION BY topic) AS median_messages FROM days
)
SELECT *, median(abs(messages - median_messages)) OVER (PARTITION BY topic) AS mad,
       (messages - median_messages) / greatest(mad, 1) AS score,
       IF(score > 0, 'surge', 'drop') AS direction
FROM centred QUALIFY abs(score) > 5
"""
