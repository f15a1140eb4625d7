"""Tests for message inspection jobs against a reference that decodes one message at a time."""

import json
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Context, Decimal
from itertools import pairwise

import pytest

from tailrace.plans import capture, log_health, schema_review
from tests.support import plain_avro
from tests.support.compare import assert_same_rows, canonical_json
from tests.support.plain_values import (
    b64,
    describe_key,
    to_display_value,
    format_decimal,
    calendar_micros_or_none,
    instant,
    probe_header,
)

FEED_TOPICS = (
    "mor.tax.payments",
    "ecc.trade.permits",
    "motri.transport.permits",
    "nbe.fx.rates",
    "moe.education.stats",
)


def expected_peek_rows(tables, topic, limit, image):
    schema = tables.latest_schema(topic)
    messages = sorted(
        (m for m in tables.log if m.topic == topic),
        key=lambda m: (m.offset, m.partition),
    )
    for message in messages[:limit]:
        decoded = to_display_value(schema, probe_header(schema, message.value)[1])
        raw = (
            b64(message.value)
            if decoded is None and message.value is not None
            else None
        )
        if image != "envelope" and (
            decoded := decoded and (decoded.get("payload") or decoded).get(image)
        ):
            for name, value in decoded.items():
                if name.endswith(("_DTTM", "_TS")) and value is not None:
                    decoded[name] = (
                        instant(value).isoformat() if instant(value) else str(value)
                    )
        key = (
            None
            if message.key is None
            else canonical_json(describe_key(message.key)[1])
        )
        value = decoded and canonical_json(decoded)
        yield message.partition, message.offset, topic, message.time // 1000, key, value, raw


def convert_tagged_value(field_schema, value):
    """Convert a value with a Connect or Avro logical type to (kind, date, timestamp, decimal)."""
    connect_name = field_schema.get("connect.name", "")
    if connect_name.endswith("time.Date"):
        midnight = instant(value * 86_400_000_000)
        return "days", midnight and midnight.date(), None, None
    if connect_name.endswith("time.Timestamp"):
        return "millis", None, calendar_micros_or_none(value * 1000), None
    if connect_name.endswith("time.MicroTimestamp"):
        return "micros", None, calendar_micros_or_none(value), None
    if connect_name.endswith("VariableScaleDecimal"):
        kind = "variable"
        text = format_decimal(value["value"], value["scale"])
    elif field_schema.get("logicalType") == "decimal":
        kind = "decimal"
        text = format_decimal(value, field_schema["scale"])
    else:
        return None
    rounded = Decimal(text).quantize(Decimal("1e-10"), ROUND_HALF_UP, Context(prec=200))
    return kind, None, None, rounded if rounded.copy_abs() < 10**28 else None


def test_audit_counts_each_message_in_exactly_one_category(spark, tables):
    daily_counts = defaultdict(Counter)
    for m in tables.starting_with("raw-", "pg1."):
        category = (
            0 if m.value is None else 1 if m.reason else 2 if m.after is None else 3
        )
        daily_counts[m.topic, instant(m.time).date()][category] += 1
    expected = [
        (*key, counts.total(), *(counts[k] for k in range(4)))
        for key, counts in daily_counts.items()
    ]
    assert_same_rows(log_health.row_conservation_audit(spark, tables.folder), expected)


def test_capture_filters_and_reroutes_included_tables(spark, tables):
    def is_included(schema, table):
        if schema == "nbe_mock":
            return table in (
                "accounts",
                "banks",
                "branches",
                "customers",
                "transactions",
            )
        return (
            schema == "ESW"
            and f"{table}_".startswith("TB_CB_LPCO_")
            and table != "TB_CB_LPCO_CMDT"
        )

    expected = []
    for message in tables.starting_with("oracle_esw.", "pg1."):
        source = message.envelope.get("source")
        if source and is_included(source["schema"], source["table"]):
            suffix = message.topic.removeprefix("oracle_esw.ESW.")
            target_topic = suffix if suffix == message.topic else f"raw-{suffix}"
            expected.append(
                (*message.position, source["schema"], source["table"], target_topic)
            )
    assert_same_rows(capture.capture_filter_and_route(spark, tables.folder), expected)


def test_schema_change_events_are_flattened(spark, tables):
    expected = []
    for m in tables.readable("oracle_esw"):
        for change_index, change in enumerate(m.record["tableChanges"], 1):
            table = change["table"] or {"columns": []}
            for ordinal, column in list(enumerate(table["columns"], 1)) or [(0, None)]:
                details = [None] * 6
                if column:
                    details = [
                        column[name]
                        for name in ("name", "typeName", "length", "scale", "optional")
                    ]
                    details.append(
                        column["name"] in (table["primaryKeyColumnNames"] or [])
                    )
                event = m.record["ts_ms"] * 1000, change["type"], change["id"]
                expected.append(
                    (m.partition, m.offset, change_index, ordinal, *event, *details)
                )
    assert_same_rows(
        schema_review.schema_change_columns(spark, tables.folder), expected
    )


def test_proposal_lists_columns_of_schemas_in_use(spark, tables, caplog):
    expected, skipped_ids = [], []
    for schema_id in {m.schema_id for m in tables.starting_with("raw-TB_")} & set(
        tables.schemas
    ):
        schema = tables.schemas[schema_id]
        if schema["name"] != "Envelope":
            skipped_ids.append(schema_id)
            continue
        table = schema["namespace"].split(".")[-1]
        names = (
            table,
            f"raw-{table}",
            f"silver.oracle_esw.{table}",
            f"silver.{table.lower()}",
        )
        columns = [
            field["name"].lower()
            for field in plain_avro.get_field_type(schema, "after")["fields"]
        ]
        expected += [
            (schema_id, n, *names, c)
            for n, c in enumerate(["__iceberg_table", *columns], 1)
        ]
    assert_same_rows(schema_review.column_proposal(spark, tables.folder), expected)
    assert skipped_ids and all(
        f"schema {schema_id} " in caplog.text for schema_id in skipped_ids
    )


def test_schema_drift_compares_consecutive_versions(spark, tables):
    def get_column_types(entry):
        node = tables.schemas[int(entry["content_id"])]
        while node["name"] != "Value":
            node = plain_avro.unwrap_nullable(node["fields"][0]["type"])
        return {
            f["name"].lower(): plain_avro.unwrap_nullable(f["type"])["type"]
            for f in node["fields"]
        }

    raw_entries = [
        e for e in tables.rows("schema_registry") if e["artifact_id"].startswith("raw-")
    ]
    expected = []
    for previous, current in pairwise(
        sorted(raw_entries, key=lambda e: (e["artifact_id"], e["artifact_version"]))
    ):
        if previous["artifact_id"] != current["artifact_id"]:
            continue
        old_types = get_column_types(previous)
        new_types = get_column_types(current)
        times = [
            m.time for m in tables.log if m.schema_id == int(current["content_id"])
        ]
        for name in dict(old_types.items() ^ new_types.items()):
            drift = (
                "added"
                if name not in old_types
                else "dropped" if name not in new_types else "retyped"
            )
            change = (
                name,
                drift,
                old_types.get(name),
                new_types.get(name),
                len(times),
                min(times, default=None),
            )
            expected.append(
                (current["artifact_id"], current["artifact_version"], *change)
            )
    assert_same_rows(schema_review.schema_version_drift(spark, tables.folder), expected)
