"""Exchange-rate quote validation and point-in-time rate lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailrace.functions.text import normalize_code
from tailrace.functions.times import utc_date
from tailrace.operators.asof import asof_join


def is_finite_and_positive(amount_col: str) -> Column:
    """Check that a double is finite and positive. NaN fails, as Spark sorts it above infinity."""
    return (F.col(amount_col) > 0) & (F.col(amount_col) < float("inf"))


def get_valid_quotes(rates: DataFrame) -> DataFrame:
    """Return ``rate_date, pair, as_of, rate, quote_offset`` for finite, positive rates."""
    return rates.filter(is_finite_and_positive("rate")).select(
        utc_date("as_of").alias("rate_date"),
        normalize_code("pair").alias("pair"),
        "as_of",
        "rate",
        F.col("log_offset").alias("quote_offset"),
    )


def join_quotes_as_of(
    records: DataFrame, timestamp_col: str, quotes: DataFrame
) -> DataFrame:
    """Add the latest ``quote`` for each record's ``pair`` at or before its timestamp, or null.

    If several quotes share a timestamp, the one with the highest offset is used.
    """
    joined = asof_join(
        records,
        quotes,
        key=["pair"],
        event_time=F.unix_micros(timestamp_col),
        event_id="log_offset",
        state_time=F.unix_micros("as_of"),
        state_order=["quote_offset"],
        values=["as_of", "rate", "quote_offset"],
    )
    return joined.withColumnRenamed("state", "quote")
