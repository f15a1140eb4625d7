"""Normalize stored feeds to the common event schema in batch, to backfill one or all agencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tailrace.operators.events import FEEDS, union_feeds, with_report_column_names
from tailrace.sources.tables import read_table


def read_feed_events(spark: SparkSession, data_dir: str, *feed_names: str) -> DataFrame:
    """Return the events from the named feeds, or from all five if no names are given."""
    selected_feeds = [
        feed for feed in FEEDS if feed.name in feed_names or not feed_names
    ]
    return union_feeds(
        {feed: read_table(spark, data_dir, feed.name) for feed in selected_feeds}
    )


def unify_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all five feeds. Duplicates are kept, and ordering across feeds is not guaranteed."""
    return with_report_column_names(read_feed_events(spark, data_dir))


def normalize_tax_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tax payment events keyed by payment id, with payment time as the event time."""
    return with_report_column_names(read_feed_events(spark, data_dir, "tax_payments"))


def normalize_trade_permit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trade permit events keyed by permit id, with issue time as the event time."""
    return with_report_column_names(read_feed_events(spark, data_dir, "trade_permits"))


def normalize_transport_permit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transport permit events keyed by permit number, with expiry as the event time."""
    return with_report_column_names(
        read_feed_events(spark, data_dir, "transport_permits")
    )


def normalize_fx_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exchange rate events keyed by currency pair, with quote time as the event time."""
    return with_report_column_names(read_feed_events(spark, data_dir, "fx_rates"))


def normalize_education_stat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return school report events keyed by school id, with report time as the event time."""
    return with_report_column_names(
        read_feed_events(spark, data_dir, "education_stats")
    )
