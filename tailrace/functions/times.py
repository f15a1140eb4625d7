"""Epoch, date and timestamp helpers. Results are in UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 1_440 * MICROS_PER_MINUTE

# Epoch days of 0001-01-01 and 9999-12-31, the date range that SQL clients support.
_FIRST_DAY, _LAST_DAY = -719_162, 2_932_896


def is_in_calendar_range(micros: Column) -> Column:
    """Check whether epoch microseconds fall within years 1 to 9999."""
    return micros.between(
        _FIRST_DAY * MICROS_PER_DAY, (_LAST_DAY + 1) * MICROS_PER_DAY - 1
    )


def null_if_out_of_range(timestamp: Column) -> Column:
    """Replace timestamps outside years 1 to 9999 with null, so clients can display the result."""
    return F.when(is_in_calendar_range(F.unix_micros(timestamp)), timestamp)


def from_epoch_days(days: Column | str) -> Column:
    """Convert epoch days to a date, or to null if the value overflows a 32-bit integer."""
    days = F.col(days) if isinstance(days, str) else days
    return F.date_from_unix_date(days.try_cast("int"))


def from_epoch_millis(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp, or to null on overflow (about 292,000 years)."""
    return F.timestamp_micros(F.try_multiply(millis, F.lit(1_000).cast("bigint")))


def period_number(timestamp: Column | str, period_micros: int) -> Column:
    """Count the whole periods between the epoch and a timestamp, rounding down."""
    micros = F.unix_micros(timestamp)
    period = F.lit(period_micros)
    return F.call_function("div", micros - F.pmod(micros, period), period)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(timestamp, MICROS_PER_DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def format_iso_timestamp(micros: Column) -> Column:
    """Format epoch microseconds as ISO 8601, e.g. ``2025-01-02T03:04:05.250000+00:00``.

    Fractional seconds are omitted when zero. Values outside years 1 to 9999 are returned as
    integer strings.
    """
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    timestamp_ntz = F.timestamp_add(
        "MICROSECOND", F.when(is_in_calendar_range(micros), micros), epoch
    )
    datetime_text = F.translate(
        F.substring(timestamp_ntz.cast("string"), 1, 19), " ", "T"
    )
    fraction = F.pmod(micros, F.lit(MICROS_PER_SECOND))
    fraction_text = F.when(fraction == 0, "").otherwise(
        F.concat(F.lit("."), F.lpad(fraction.cast("string"), 6, "0"))
    )
    return F.coalesce(
        F.concat(datetime_text, fraction_text, F.lit("+00:00")), micros.cast("string")
    )


def parse_compact_date(text: Column | str) -> Column:
    """Parse manually entered ``yyyyMMdd`` text. Return null unless it is a valid 8-digit date."""
    parts = [F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2)]
    is_well_formed = F.regexp_like(text, F.lit(r"\A(?!0000)[0-9]{8}\z"))
    return F.when(is_well_formed, F.concat_ws("-", *parts).try_cast("date"))
