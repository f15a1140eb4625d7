"""Normalize agency feeds to a common event schema."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailrace.functions.json_text import KEEP_NULLS_OPTIONS


@dataclass(frozen=True)
class Feed:
    """Mapping from a feed's records to events. ``payload`` maps JSON keys to source columns."""

    name: str
    topic: str
    source_system: str
    event_type: str
    time_column: str
    key_column: str
    payload: tuple[tuple[str, str], ...]


# Topics and event mappings for the five agency feeds.
FEEDS = (
    Feed(
        name="tax_payments",
        topic="mor.tax.payments",
        source_system="MoR",
        event_type="tax_payment",
        time_column="paid_at",
        key_column="payment_id",
        payload=(("tin", "tin"), ("amount", "amount"), ("currency", "currency")),
    ),
    Feed(
        name="trade_permits",
        topic="ecc.trade.permits",
        source_system="ECC",
        event_type="trade_permit",
        time_column="issued_at",
        key_column="permit_id",
        payload=(
            ("company", "company_name"),
            ("commodity", "commodity"),
            ("valueUsd", "value_usd"),
        ),
    ),
    # A transport permit's event time is its expiry, so event times can be far in the future.
    Feed(
        name="transport_permits",
        topic="motri.transport.permits",
        source_system="MoTRI",
        event_type="transport_permit",
        time_column="valid_until",
        key_column="permit_no",
        payload=(("plate", "vehicle_plate"), ("route", "route")),
    ),
    Feed(
        name="fx_rates",
        topic="nbe.fx.rates",
        source_system="NBE",
        event_type="fx_rate",
        time_column="as_of",
        key_column="pair",
        payload=(("rate", "rate"),),
    ),
    Feed(
        name="education_stats",
        topic="moe.education.stats",
        source_system="MoE",
        event_type="education_stat",
        time_column="reported_at",
        key_column="school_id",
        payload=(
            ("region", "region"),
            ("students", "students"),
            ("teachers", "teachers"),
        ),
    ),
)


def build_event(feed: Feed, resolve_column: Callable[[str], Column] = F.col) -> Column:
    """Build ``struct<sourceSystem, eventType, eventTime, key, payload>`` from a feed's record.

    ``resolve_column`` looks up a field by column name. The payload is compact, escaped JSON.
    """
    payload_fields = [
        resolve_column(name).alias(json_key) for json_key, name in feed.payload
    ]
    return F.struct(
        F.lit(feed.source_system).alias("sourceSystem"),
        F.lit(feed.event_type).alias("eventType"),
        resolve_column(feed.time_column).alias("eventTime"),
        resolve_column(feed.key_column).alias("key"),
        F.to_json(F.struct(*payload_fields), KEEP_NULLS_OPTIONS).alias("payload"),
    )


def normalize_feed(records: DataFrame, feed: Feed) -> DataFrame:
    """Return one event per record, along with the record's key and offset."""
    events = records.select(
        build_event(feed).alias("event"), "record_key", "log_offset"
    )
    return events.select("event.*", "record_key", "log_offset")


def union_feeds(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Normalize and union batch or streaming feeds, without shuffling or deduplicating."""
    return reduce(
        DataFrame.unionByName, (normalize_feed(df, feed) for feed, df in feeds.items())
    )


def with_report_column_names(events: DataFrame) -> DataFrame:
    """Rename event columns to the snake_case names used in reports."""
    return events.selectExpr(
        "sourceSystem AS source_system",
        "log_offset",
        "eventType AS event_type",
        "eventTime AS event_time",
        "key AS event_key",
        "payload",
        "record_key",
    )


def build_event_by_topic(feeds: tuple[Feed, ...], record: Column) -> Column:
    """Build an event from a decoded Avro record with camelCase fields, using its topic's feed."""

    def get_field(name: str) -> Column:
        first, *rest = name.split("_")
        return record[first + "".join(map(str.capitalize, rest))]

    return F.coalesce(
        *(F.when(F.col("topic") == f.topic, build_event(f, get_field)) for f in feeds)
    )
