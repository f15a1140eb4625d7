"""Parse application customer CDC envelopes from JSON lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailrace.functions.json_text import extract_members, untag_value, tag_json_object
from tailrace.functions.times import from_epoch_millis


def with_document(lines: DataFrame) -> DataFrame:
    """Add ``document``, the tagged ``line_text``, or null unless it is exactly one JSON object."""
    return _with_columns_evaluated_once(lines, document=tag_json_object("line_text"))


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns via a generator so Catalyst cannot inline them into filters or projections."""
    aliased_cols = (column.alias(name) for name, column in columns.items())
    return df.select("*", F.inline(F.array(F.struct(*aliased_cols))))


def parse_customer_lines(lines: DataFrame) -> DataFrame:
    """Parse each line and add the envelope fields used by the customer jobs.

    ``customer`` is null unless the top-level ``after`` is an object. Ids are strings, so 7 and
    "7" are equal and numeric ids lose no precision. JSON keys are case-sensitive, duplicate keys
    resolve to the last value, and unknown keys are ignored.
    """
    fields = ("id", "name", "email")
    envelopes = _with_columns_evaluated_once(
        with_document(lines),
        top=extract_members("document", ("before", "after", "payload", "ts_ms")),
    )
    images = _with_columns_evaluated_once(
        envelopes,
        after=extract_members("top.after", fields),
        before=extract_members("top.before", ["id"]),
    )
    customer = F.struct(
        *(untag_value(F.col("after")[name]).alias(name) for name in fields)
    )
    return images.select(
        *lines.columns,
        F.expr("document IS NOT NULL AS is_object"),
        F.expr("startswith(top.payload, '{') AS is_wrapped"),
        F.expr("top.after IS NOT NULL AS has_after"),
        F.when(F.isnotnull("after"), customer).alias("customer"),
        untag_value(F.col("before.id")).alias("before_id"),
        untag_value(F.col("top.ts_ms"))
        .try_cast("decimal(38,9)")
        .try_cast("bigint")
        .alias("ts_ms"),
    )


def cleanse_customers(lines: DataFrame) -> DataFrame:
    """Return ``id, name, email, updated_at`` for each line whose after image has an id.

    Rows are not deduplicated. Deletes, wrapped envelopes and malformed lines are dropped.
    """
    updated_at = from_epoch_millis("ts_ms").alias("updated_at")
    return (
        parse_customer_lines(lines)
        .select("customer.*", updated_at)
        .dropna(subset=["id"])
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return exactly the lines that ``cleanse_customers`` drops, each with a ``reason``."""
    reason = (
        F.when(F.btrim("line_text", F.lit(" \t")) == "", "blank")
        .when(~F.col("is_object"), "malformed")
        .when(F.isnotnull("customer"), "null_id")
        .when(F.col("is_wrapped"), "wrapped")
        .otherwise("no_after")
    )
    rejected = parse_customer_lines(lines).filter("customer.id IS NULL")
    return rejected.select(*lines.columns, reason.alias("reason"))


def customer_changes(lines: DataFrame) -> DataFrame:
    """Return customer upserts and deletes, distinguished by the ``deleted`` flag."""
    changes = parse_customer_lines(lines).select(
        *lines.columns,
        F.expr("IF(has_after, customer.id, before_id) AS id"),
        "customer.name",
        "customer.email",
        from_epoch_millis("ts_ms").alias("updated_at"),
        "ts_ms",
        F.expr("NOT has_after AS deleted"),
    )
    return changes.dropna(subset=["id"])
