"""The five-byte frame header before an Avro body: a zero magic byte and a big-endian schema id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FRAME_LENGTH = 5

# Header lengths of common serializers, in the order they are tried.
KNOWN_HEADER_LENGTHS = (0, 5, 9, 10, 13)


def frame_kind(value: Column | str) -> Column:
    """Classify a value as ``null_value``, ``too_short``, ``bad_magic`` or ``framed``."""
    return (
        F.when(F.isnull(value), "null_value")
        .when(F.length(value) < FRAME_LENGTH, "too_short")
        .when(F.substring(value, 1, 1) != F.lit(b"\0"), "bad_magic")
        .otherwise("framed")
    )


def frame_schema_id(value: Column | str) -> Column:
    """Return the unsigned schema id of a framed value, or null if the value is not framed."""
    is_framed = (F.length(value) >= FRAME_LENGTH) & (
        F.substring(value, 1, 1) == F.lit(b"\0")
    )
    return F.when(
        is_framed, F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("bigint")
    )


def frame_body(value: Column | str) -> Column:
    """Return the payload after the frame header."""
    return F.substr(value, F.lit(FRAME_LENGTH + 1))


def frame_header(schema_id: int) -> bytes:
    """Build the frame header for a schema id."""
    return b"\0" + schema_id.to_bytes(4, "big")
