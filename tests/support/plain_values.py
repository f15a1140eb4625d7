"""Pure-Python reference conversions for decimals, timestamps and JSON, to verify Spark results."""

from __future__ import annotations

import base64
import json
import math
import re
from datetime import timedelta

from tests.support import plain_avro
from tests.support.compare import EPOCH


def b64(content: bytes) -> str:
    return base64.b64encode(content).decode()


def format_decimal(unscaled: bytes, scale: int) -> str:
    number = int.from_bytes(unscaled, "big", signed=True)
    if scale <= 0:
        return str(number * 10**-scale)
    integer_part, fractional_part = divmod(abs(number), 10**scale)
    return f"{'-' * (number < 0)}{integer_part}.{fractional_part:0{scale}d}"


def instant(epoch_micros: int):
    """Convert epoch microseconds to a datetime, or return None outside years 1 to 9999."""
    try:
        return EPOCH + timedelta(microseconds=epoch_micros)
    except OverflowError:
        return None


def calendar_micros_or_none(epoch_micros: int) -> int | None:
    return epoch_micros if instant(epoch_micros) else None


def timestamp_micros_or_none(epoch_micros: int) -> int | None:
    return epoch_micros if -(2**63) <= epoch_micros < 2**63 else None


def to_display_value(node, value):
    """Convert a decoded Avro value to its human-readable, JSON-serializable form."""
    if value is None:
        return None
    node = plain_avro.unwrap_nullable(node)
    if node["type"] == "record" and set(value) == {"scale", "value"}:
        return format_decimal(value["value"], value["scale"])
    if node["type"] == "record":
        return {
            f["name"]: to_display_value(f["type"], value[f["name"]])
            for f in node["fields"]
        }
    if node["type"] == "array":
        return [to_display_value(node["items"], item) for item in value]
    if node["type"] == "map":
        return {
            key: to_display_value(node["values"], item) for key, item in value.items()
        }
    if node.get("logicalType") == "decimal":
        return format_decimal(value, node["scale"])
    if isinstance(value, bytes):
        return {"__bytes__": b64(value)}
    return (
        json.dumps(value)
        if isinstance(value, float) and not math.isfinite(value)
        else value
    )


def describe_key(key: bytes | None):
    """Return a message key's format (absent, bytes, json or text) and its display value."""

    def decode_decimal(obj):
        if set(obj) == {"scale", "value"} and type(obj["scale"]) is int:
            encoded = str(obj["value"])
            if len(encoded) % 4 == 0 and re.fullmatch(r"[A-Za-z0-9+/]*={0,2}", encoded):
                return format_decimal(base64.b64decode(encoded), obj["scale"])
        return obj

    if key is None:
        return "absent", None
    try:
        text = key.decode()
    except UnicodeDecodeError:
        return "bytes", {"__bytes__": b64(key)}
    try:
        return "json", json.loads(text, object_hook=decode_decimal, parse_constant=int)
    except ValueError:
        return "text", text


def probe_header(schema, value: bytes | None):
    """Return the first header length after which exactly one record decodes, and that record."""
    for header_length in (0, 5, 9, 10, 13):
        try:
            return header_length, plain_avro.decode(
                schema, (value or b"")[header_length:]
            )
        except plain_avro.DecodeError:
            continue
    return None, None
