"""Data quality checks, late-arrival metrics and volume rollups for the agency feeds."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField

from tailrace.deployment import QUARANTINE_NAMESPACE
from tailrace.functions.text import quote_identifier, quote_literal
from tailrace.functions.times import MICROS_PER_MINUTE, utc_month
from tailrace.operators.events import FEEDS
from tailrace.operators.timeline import Timeline, preceding_max
from tailrace.plans.events import read_feed_events
from tailrace.session import run_concurrently
from tailrace.sinks.commits import Commit
from tailrace.sinks.warehouse import Warehouse
from tailrace.sources.tables import read_table
from tailrace.streaming.unify import EVENT_KEYS_SQL

# Regex patterns that the values of these columns must match in full.
TEXT_FORMATS = {"tin": "[0-9]{10}", "currency": "[A-Z]{3}", "pair": "[A-Z]{3}/[A-Z]{3}"}

# A minute, an hour, a day and a week.
LATENESS_THRESHOLDS_MINUTES = (1, 60, 1_440, 10_080)

_VALIDATION_ERRORS_DDL = "problems array<struct<column_name string, problem string>>"


def _build_validation_expr(field: StructField) -> str | None:
    """Return SQL that reports a column's first failed rule, or None if no rules apply."""
    column = quote_identifier(field.name)
    if isinstance(field.dataType, StringType) and field.name != "record_key":
        rules = {"blank": f"trim({column}) = ''"}
        if field.name in TEXT_FORMATS:
            rules["bad_format"] = (
                rf"{column} NOT RLIKE r'\A{TEXT_FORMATS[field.name]}\z'"
            )
    elif isinstance(field.dataType, DoubleType):
        rules = {
            "not_finite": f"abs({column}) >= double('inf')",
            "not_positive": f"{column} <= 0",
        }
    elif isinstance(field.dataType, IntegerType):
        rules = {"negative": f"{column} < 0"}
    else:
        return None
    cases = " ".join(
        f"WHEN {condition} THEN '{error}'" for error, condition in rules.items()
    )
    return f"struct({quote_literal(field.name)} AS column_name, CASE {cases} END AS problem)"


def with_validation_errors(records: DataFrame) -> DataFrame:
    """Add a ``problems`` array listing each column of the record that fails validation."""
    checks = ", ".join(filter(None, map(_build_validation_expr, records.schema)))
    return records.withColumn(
        "problems", F.expr(f"filter(array({checks}), c -> c.problem IS NOT NULL)")
    )


def validate_feed(
    records: DataFrame, name: str, warehouse: Warehouse, commit: Commit
) -> None:
    """Append valid records to ``clean.<name>`` and quarantine invalid ones with their errors.

    A single partitioned write splits the records, so each is read once and goes to exactly one table.
    """
    validated = with_validation_errors(records)
    flagged = validated.withColumn("sound", F.size("problems") == 0)
    with warehouse.root.staging_area() as staging_dir:
        flagged.write.partitionBy("sound").parquet(str(staging_dir))
        for partition_dir, namespace, schema in (
            (staging_dir / "sound=true", "clean", records.schema),
            (staging_dir / "sound=false", QUARANTINE_NAMESPACE, validated.schema),
        ):
            partition_dir.make_folder()
            warehouse.table(f"{namespace}.{name}").append_files(
                partition_dir, schema, commit
            )


def feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the five feeds into clean and quarantined records and return all validation errors."""
    warehouse = Warehouse.for_new_run(spark)
    commit = Commit.once()
    feeds = {feed.name: read_table(spark, data_dir, feed.name) for feed in FEEDS}
    run_concurrently(
        spark,
        [
            partial(validate_feed, df, name, warehouse, commit)
            for name, df in feeds.items()
        ],
    )
    quarantine_tables = [f"{QUARANTINE_NAMESPACE}.{name}" for name in feeds]
    return warehouse.read_together(
        quarantine_tables, f"log_offset bigint, {_VALIDATION_ERRORS_DDL}"
    ).selectExpr(
        "substring_index(table_name, '.', -1) AS feed", "log_offset", "inline(problems)"
    )


def feed_late_arrivals(
    spark: SparkSession,
    data_dir: str,
    thresholds_minutes: Sequence[int] = LATENESS_THRESHOLDS_MINUTES,
) -> DataFrame:
    """Count the records per feed that would be dropped at each lateness threshold.

    Lateness is how far a record's event time lags the maximum event time seen before it arrived.
    Transport permits are excluded because their event time is an expiry time.
    """
    arrivals = reduce(
        DataFrame.union,
        (
            read_table(spark, data_dir, feed.name).selectExpr(
                f"'{feed.name}' AS feed",
                "unix_micros(log_time) AS arrived",
                "log_offset",
                f"unix_micros({feed.time_column}) AS happened",
            )
            for feed in FEEDS
            if feed.name != "transport_permits"
        ),
    )
    timeline = Timeline(arrivals, ["feed"], ["arrived", "log_offset"])
    late_counts_sql = ", ".join(
        f"{m}, count_if(lateness > {m * MICROS_PER_MINUTE})" for m in thresholds_minutes
    )
    feed_stats = (
        timeline.scan(arrivals, frontier=preceding_max("happened"))
        .withColumn("lateness", F.expr("greatest(frontier - happened, 0)"))
        .groupBy("feed")
        .agg(
            F.expr("count(*) AS records"),
            F.expr(f"map({late_counts_sql}) AS late"),
            F.expr("max(lateness) div 1000 AS max_lateness_ms"),
        )
    )
    threshold_stats = feed_stats.selectExpr(
        "*", "explode(late) AS (allowance_minutes, late_records)"
    )
    return threshold_stats.select(
        "feed", "allowance_minutes", "records", "late_records", "max_lateness_ms"
    )


def unified_events_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and business keys per agency and month, with ``ALL`` rows for the totals."""
    events = read_feed_events(spark, data_dir)
    key_stats = events.groupBy(
        "sourceSystem", "key", utc_month("eventTime").alias("month")
    ).agg(
        F.count("*").alias("events"),
        F.min("eventTime").alias("first"),
        F.max("eventTime").alias("last"),
    )
    totals = (
        key_stats.withColumn("agency", F.col("sourceSystem"))
        .rollup("agency", "month")
        .agg(
            F.sum("events").alias("events"),
            F.count_distinct("sourceSystem", "key").alias("business_keys"),
            F.min("first").alias("first_event"),
            F.max("last").alias("last_event"),
        )
    )
    return totals.selectExpr(
        "nvl(agency, 'ALL') AS source_system",
        "nvl(date_format(month, 'yyyy-MM'), 'ALL') AS event_month",
        *totals.columns[2:],
    )


FEED_VALIDATION_SQL = """
WITH cells AS (
    SELECT 'tax_payments' AS feed, log_offset, unnest(['payment_id', 'tin', 'currency', 'amount'])
               AS column_name, unnest([payment_id, tin, currency, amount::TEXT]) AS cell
    FROM tax_payments
    UNION ALL
    SELECT 'trade_permits', log_offset,
           unnest(['permit_id', 'company_name', 'commodity', 'value_usd']),
           unnest([permit_id, company_name, commodity, value_usd::TEXT])
    FROM trade_permits
    UNION ALL
    SELECT 'transport_permits', log_offset, unnest(['permit_no', 'vehicle_plate', 'route']),
           unnest([permit_no, vehicle_plate, route])
    FROM transport_permits
    UNION ALL
    SELECT 'fx_rates', log_offset, unnest(['pair', 'rate']), unnest([pair, rate::TEXT])
    FROM fx_rates
    UNION ALL
    SELECT 'education_stats', log_offset, unnest(['school_id', 'region', 'students', 'teachers']),
           unnest([school_id, region, students::TEXT, teachers::TEXT])
    FROM education_stats
)
SELECT feed, log_offset, column_name,
       CASE WHEN trim(cell, ' ') = '' THEN 'blank'
            WHEN NOT regexp_full_match(cell, CASE column_name WHEN 'tin' THEN '[0-9]{10}'
                WHEN 'currency' THEN '[A-Z]{3}' WHEN 'pair' THEN '[A-Z]{3}/[A-Z]{3}' END)
                THEN 'bad_format'
            WHEN column_name IN ('amount', 'value_usd', 'rate') THEN
                CASE WHEN NOT isfinite(try_cast(cell AS DOUBLE)) THEN 'not_finite'
                     WHEN try_cast(cell AS DOUBLE) <= 0 THEN 'not_positive' END
            WHEN column_name IN ('students', 'teachers') AND cell LIKE '-%' THEN 'negative'
       END AS problem
FROM cells WHERE problem IS NOT NULL
"""

LATE_ARRIVALS_SQL = """
WITH arrivals AS (
    SELECT 'tax_payments' AS feed, log_time, log_offset, paid_at AS happened FROM tax_payments
    UNION ALL SELECT 'trade_permits', log_time, log_offset, issued_at FROM trade_permits
    UNION ALL SELECT 'fx_rates', log_time, log_offset, as_of FROM fx_rates
    UNION ALL SELECT 'education_stats', log_time, log_offset, reported_at FROM education_stats
), measured AS (
    SELECT feed, max(epoch_us(happened)) OVER (PARTITION BY feed ORDER BY log_time, log_offset)
                 - epoch_us(happened) AS lateness
    FROM arrivals
)
SELECT feed, allowance_minutes, count(*) AS records,
       count(*) FILTER (lateness > allowance_minutes::BIGINT * 60000000) AS late_records,
       max(lateness) // 1000 AS max_lateness_ms
FROM (SELECT *, unnest([1, 60, 1440, 10080]) AS allowance_minutes FROM measured)
GROUP BY ALL
"""

EVENTS_ROLLUP_SQL = f"""
SELECT coalesce(agency, 'ALL') AS source_system, coalesce(month, 'ALL') AS event_month,
       count(*) AS events, count(DISTINCT (agency, event_key)) AS business_keys,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM (
    SELECT source_system AS agency, strftime(event_time, '%Y-%m') AS month, event_key, event_time
    FROM ({EVENT_KEYS_SQL})
)
GROUP BY ROLLUP (agency, month)
"""
