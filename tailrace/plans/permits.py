"""Tables and reports built from stored, decoded permit CDC envelopes."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailrace.functions.sketches import distinct_sketch
from tailrace.functions.text import quote_identifier, quote_literal
from tailrace.functions.times import parse_compact_date, from_epoch_millis
from tailrace.operators.envelopes import (
    to_silver_rows,
    unwrap_payload,
    filter_has_after_image,
    with_readable_image,
)
from tailrace.operators.groups import latest_per_key
from tailrace.sources.tables import PERMIT_COLUMNS, read_changes, read_table


def read_current_permits(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Return each permit's key and latest ``fields`` values, excluding hard and soft deletes."""
    envelopes = unwrap_payload(
        read_changes(spark, data_dir, "permit_changes", (*fields, "DEL_YN"))
    )
    changes = envelopes.filter("before IS NOT NULL OR after IS NOT NULL")
    projected = changes.select("record_key", "source.ts_ms", "log_offset", "after")
    latest = latest_per_key(projected, ["record_key"], ["ts_ms", "log_offset"])
    current_permits = latest.filter(
        "after IS NOT NULL AND after.DEL_YN IS DISTINCT FROM 'Y'"
    )
    return current_permits.select("record_key", "after.*")


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile all columns as strings in one pass: null, blank and distinct counts, max length."""
    cast_exprs = ", ".join(f"string({quote_identifier(name)})" for name in df.columns)
    unpivoted = df.selectExpr(f"posexplode(array({cast_exprs})) AS (number, text)")
    profiles = unpivoted.groupBy("number").agg(
        F.expr("count(*) AS total_rows"),
        F.expr("count_if(text IS NULL) AS null_rows"),
        F.expr("count_if(trim(text) = '') AS blank_rows"),
        F.expr("max(length(text)) AS max_length"),
        F.hll_sketch_estimate(distinct_sketch("text")).alias("approx_distinct"),
    )
    names = ", ".join(quote_literal(name.lower()) for name in df.columns)
    columns = df.sparkSession.sql(
        f"SELECT posexplode(array({names})) AS (number, column_name)"
    )
    count_columns = ["total_rows", "null_rows", "blank_rows", "approx_distinct"]
    return (
        columns.join(profiles, "number", "left").drop("number").fillna(0, count_columns)
    )


def explode_changed_fields(envelopes: DataFrame) -> DataFrame:
    """Explode updates to one row per changed field: ``column_name, old_value, new_value``."""

    def build_diff_expr(name: str) -> str:
        old = f"before.{quote_identifier(name)}"
        new = f"after.{quote_identifier(name)}"
        values = f"string({old}) AS old_value, string({new}) AS new_value"
        entry = f"struct({quote_literal(name.lower())} AS column_name, {values})"
        return f"IF({old} <=> {new}, NULL, {entry})"

    diff_exprs = ", ".join(
        map(build_diff_expr, envelopes.schema["after"].dataType.names)
    )
    updates = envelopes.filter("before IS NOT NULL AND after IS NOT NULL")
    return updates.selectExpr("*", f"inline(array_compact(array({diff_exprs})))")


def unwrap_after_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the permits' silver rows in batch, each with its envelope's offset and key."""
    envelopes = read_table(spark, data_dir, "permit_changes")
    return to_silver_rows(
        envelopes, "silver.tb_cb_lpco", keep=["log_offset", "record_key"]
    )


def before_images_readable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the before image of each permit change, with audit timestamps as ISO 8601 strings."""
    fields = [
        "lpco_no",
        "lpco_sn",
        "del_yn",
        "use_yn",
        "last_modfr_id",
        "frst_rgsr_dttm",
        "last_mod_dttm",
    ]
    envelopes = unwrap_payload(read_changes(spark, data_dir, "permit_changes", fields))
    changes = envelopes.withColumn(
        "envelope", F.struct("before", "after", "source", "op", "ts_ms")
    )
    return with_readable_image(changes, "envelope", "before").selectExpr(
        "log_offset",
        "op",
        "image IS NOT NULL AS has_image",
        *(f"image.{name}" for name in fields),
    )


def silver_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the proposed silver permit table before it is approved."""
    images = filter_has_after_image(read_table(spark, data_dir, "permit_changes"))
    return profile_columns(images.select("after.*"))


def permit_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a column-level audit trail of permit updates: old and new values, user and time."""
    audit = explode_changed_fields(
        unwrap_payload(read_table(spark, data_dir, "permit_changes"))
    ).select(
        "log_offset",
        "column_name",
        "record_key",
        "old_value",
        "new_value",
        F.col("after.LAST_MODFR_ID").alias("changed_by"),
        from_epoch_millis("source.ts_ms").alias("changed_at"),
    )
    return audit.distinct()


def permits_in_force(
    spark: SparkSession, data_dir: str, day: date = date(2025, 6, 30)
) -> DataFrame:
    """List the active permits that are issued and not expired as of ``day``.

    Permits with a missing or invalid issue date, or an invalid non-null expiry date, are excluded.
    """
    fields = (
        "LPCO_NO",
        "LPCO_SN",
        "ISAGC_CD",
        "LPCO_CD",
        "LPCO_ISSU_DT",
        "LPCO_EXDT",
        "USE_YN",
    )
    permits = read_current_permits(spark, data_dir, *fields)
    issued_on = parse_compact_date("LPCO_ISSU_DT")
    days_left = F.datediff(parse_compact_date("LPCO_EXDT"), F.lit(day))
    in_force = (issued_on <= day) & (F.isnull("LPCO_EXDT") | (days_left >= 0))
    return (
        permits.filter("USE_YN IS DISTINCT FROM 'N'")
        .filter(in_force)
        .select(
            "record_key",
            F.col("LPCO_NO").alias("lpco_no"),
            F.col("LPCO_SN").alias("lpco_sn"),
            F.col("ISAGC_CD").alias("agency"),
            F.col("LPCO_CD").alias("kind"),
            issued_on.alias("issued_on"),
            days_left.alias("days_left"),
        )
    )


def permit_release_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each agency's release funnel (permits, requests, grants) and turnaround in days.

    The exact percentile keeps one counter per distinct number of days, not one entry per permit.
    """
    fields = (
        "ISAGC_CD",
        "CDRELS_RQST_YN",
        "CDRELS_APRVL_YN",
        "CDRELS_RQST_DT",
        "CDRELS_PERM_ISSU_DT",
    )
    days = F.datediff(
        parse_compact_date("CDRELS_PERM_ISSU_DT"), parse_compact_date("CDRELS_RQST_DT")
    )
    releases = (
        read_current_permits(spark, data_dir, *fields)
        .withColumn("answer", F.expr("IF(CDRELS_RQST_YN = 'Y', CDRELS_APRVL_YN, NULL)"))
        .withColumn("days", days)
        .withColumn("wait", F.expr("IF(answer = 'Y' AND days >= 0, days, NULL)"))
    )
    return releases.groupBy(F.col("ISAGC_CD").alias("agency")).agg(
        F.expr("count(*) AS permits"),
        F.expr("count_if(CDRELS_RQST_YN = 'Y') AS requested"),
        F.expr("count_if(answer = 'Y') AS granted"),
        F.expr("count_if(answer = 'N') AS refused"),
        F.expr("count(wait) AS timed"),
        F.expr("avg(wait) AS mean_days"),
        F.expr("int(percentile_disc(0.9) WITHIN GROUP (ORDER BY wait)) AS p90_days"),
    )


_ENVELOPES_SQL = """
    SELECT log_offset, record_key,
           IF(payload IS NULL, before, payload.before) AS before,
           IF(payload IS NULL, after, payload.after) AS after,
           IF(payload IS NULL, source.ts_ms, payload.source.ts_ms) AS committed_ms,
           IF(payload IS NULL, op, payload.op) AS op
    FROM permit_changes
"""

_CURRENT_PERMITS_SQL = f"""
    SELECT record_key, after.* FROM ({_ENVELOPES_SQL})
    WHERE before IS NOT NULL OR after IS NOT NULL
    QUALIFY after IS NOT NULL AND after.DEL_YN IS DISTINCT FROM 'Y' AND row_number() OVER (
        PARTITION BY record_key ORDER BY committed_ms DESC NULLS LAST, log_offset DESC) = 1
"""

_AS_DATE = (
    "IF(regexp_full_match({0}, '[0-9]{{8}}'), try_strptime({0}, '%Y%m%d')::DATE, NULL)"
)

_AS_ISO_TEXT = """
    CASE WHEN {0} BETWEEN -62135596800000000 AND 253402300799999999
         THEN replace(strftime(make_timestamp({0}), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')
         ELSE {0}::TEXT END
"""

_LOWER_CASE_FIELDS = re.sub(r"(\w+) \w+", r"after.\1 AS \1", PERMIT_COLUMNS.lower())

AFTER_IMAGES_SQL = f"""
SELECT log_offset, record_key, 'silver.tb_cb_lpco' AS __iceberg_table, {_LOWER_CASE_FIELDS}
FROM ({_ENVELOPES_SQL}) WHERE after IS NOT NULL
"""

BEFORE_IMAGES_SQL = f"""
SELECT log_offset, op, before IS NOT NULL AS has_image, before.LPCO_NO AS lpco_no,
       before.LPCO_SN AS lpco_sn, before.DEL_YN AS del_yn, before.USE_YN AS use_yn,
       before.LAST_MODFR_ID AS last_modfr_id,
       {_AS_ISO_TEXT.format("before.FRST_RGSR_DTTM")} AS frst_rgsr_dttm,
       {_AS_ISO_TEXT.format("before.LAST_MOD_DTTM")} AS last_mod_dttm
FROM ({_ENVELOPES_SQL})
"""

COLUMN_AUDIT_SQL = f"""
SELECT DISTINCT log_offset, lower(name) AS column_name, record_key,
       json_extract_string(to_json(before), name) AS old_value,
       json_extract_string(to_json(after), name) AS new_value,
       after.LAST_MODFR_ID AS changed_by, epoch_ms(committed_ms) AS changed_at
FROM (SELECT *, unnest(json_keys(to_json(after))) AS name FROM ({_ENVELOPES_SQL}))
WHERE before IS NOT NULL AND old_value IS DISTINCT FROM new_value
"""

PERMITS_IN_FORCE_SQL = f"""
SELECT record_key, LPCO_NO AS lpco_no, LPCO_SN AS lpco_sn, ISAGC_CD AS agency, LPCO_CD AS kind,
       {_AS_DATE.format("LPCO_ISSU_DT")} AS issued_on,
       ({_AS_DATE.format("LPCO_EXDT")} - DATE '2025-06-30')::INT AS days_left
FROM ({_CURRENT_PERMITS_SQL})
WHERE USE_YN IS DISTINCT FROM 'N' AND issued_on <= DATE '2025-06-30'
  AND (LPCO_EXDT IS NULL OR days_left >= 0)
"""

RELEASE_TURNAROUND_SQL = f"""
WITH releases AS (
    SELECT ISAGC_CD AS agency, CDRELS_RQST_YN = 'Y' AS asked, CDRELS_APRVL_YN AS answer,
           {_AS_DATE.format("CDRELS_PERM_ISSU_DT")} - {_AS_DATE.format("CDRELS_RQST_DT")} AS span,
           IF(asked AND answer = 'Y' AND span >= 0, span, NULL) AS wait
    FROM ({_CURRENT_PERMITS_SQL})
)
SELECT agency, count(*) AS permits, count(*) FILTER (asked) AS requested,
       count(*) FILTER (asked AND answer = 'Y') AS granted,
       count(*) FILTER (asked AND answer = 'N') AS refused,
       count(wait) AS timed, avg(wait) AS mean_days, quantile_disc(wait, 0.9)::INT AS p90_days
FROM releases GROUP BY agency
"""
