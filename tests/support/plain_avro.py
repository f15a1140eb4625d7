"""Value-at-a-time reference Avro codec that follows the spec and shares no code with tailrace."""

from __future__ import annotations

import io
import json
import struct


class DecodeError(ValueError):
    pass


def expand_schema(schema, named_types=None):
    """Inline named types and normalize every type to a dict or a list."""
    named_types = {} if named_types is None else named_types
    if isinstance(schema, list):
        return [expand_schema(branch, named_types) for branch in schema]
    if isinstance(schema, str):
        return named_types.get(schema.rpartition(".")[2], {"type": schema})
    node = dict(schema)
    if "fields" in node:
        node["fields"] = [
            {**f, "type": expand_schema(f["type"], named_types)} for f in node["fields"]
        ]
    for child_key in {"items", "values"} & set(node):
        node[child_key] = expand_schema(node[child_key], named_types)
    if "name" in node:
        named_types[node["name"].rpartition(".")[2]] = node
    return node


def load(schema_json):
    return expand_schema(json.loads(schema_json))


def unwrap_nullable(node):
    return (
        next(b for b in node if b["type"] != "null") if isinstance(node, list) else node
    )


def get_field_type(record_schema, name):
    return next(
        unwrap_nullable(f["type"]) for f in record_schema["fields"] if f["name"] == name
    )


def encode_varint(number):
    zigzag = (number << 1) ^ (number >> 63)
    encoded = bytearray()
    while zigzag > 0x7F:
        encoded.append(zigzag & 0x7F | 0x80)
        zigzag >>= 7
    return bytes([*encoded, zigzag])


def encode(node, value):
    if isinstance(node, list):
        index = next(
            i for i, b in enumerate(node) if (b["type"] == "null") == (value is None)
        )
        return encode_varint(index) + encode(node[index], value)
    match node["type"]:
        case "null":
            return b""
        case "boolean":
            return bytes([value])
        case "int" | "long":
            return encode_varint(value)
        case "float" | "double":
            return struct.pack("<" + node["type"][0], value)
        case "string":
            return encode_varint(len(value.encode())) + value.encode()
        case "bytes":
            return encode_varint(len(value)) + value
        case "fixed":
            return value
        case "enum":
            return encode_varint(node["symbols"].index(value))
        case "record":
            return b"".join(
                encode(f["type"], value.get(f["name"])) for f in node["fields"]
            )
        case "array":
            items = [encode(node["items"], item) for item in value]
        case "map":
            items = [
                encode({"type": "string"}, k) + encode(node["values"], value[k])
                for k in value
            ]
    return (encode_varint(len(items)) + b"".join(items) if items else b"") + b"\0"


def frame_message(schema_id, body):
    return b"\0" + schema_id.to_bytes(4, "big") + body


def decode(node, body):
    """Decode exactly one value. Decimals are returned as raw bytes."""
    stream = io.BytesIO(body)
    value = _read(node, stream)
    if stream.read(1):
        raise DecodeError("bytes left over")
    return value


def _read_bytes(stream, size):
    data = stream.read(size) if 0 <= size < 2**31 else b""
    if len(data) != size:
        raise DecodeError("impossible length")
    return data


def _read_long(stream, lower_bound=-(2**63), upper_bound=2**63):
    zigzag = 0
    for shift in range(0, 70, 7):
        (byte,) = _read_bytes(stream, 1)
        zigzag |= (byte & 0x7F) << shift
        if byte < 0x80:
            number = (zigzag >> 1) ^ -(zigzag & 1)
            if lower_bound <= number < upper_bound:
                return number
            break
    raise DecodeError("number out of range")


def _read_items(stream, read_item):
    items = []
    while count := _read_long(stream):
        if count < 0:
            _read_long(stream)
        items += [read_item() for _ in range(abs(count))]
    return items


def _read(node, stream):
    if isinstance(node, list):
        return _read(node[_read_long(stream, 0, len(node))], stream)
    match node["type"]:
        case "null":
            return None
        case "boolean":
            if (byte := _read_bytes(stream, 1)) > b"\1":
                raise DecodeError("no boolean")
            return byte == b"\1"
        case "int":
            return _read_long(stream, -(2**31), 2**31)
        case "long":
            return _read_long(stream)
        case "float":
            return struct.unpack("<f", _read_bytes(stream, 4))[0]
        case "double":
            return struct.unpack("<d", _read_bytes(stream, 8))[0]
        case "bytes":
            return _read_bytes(stream, _read_long(stream))
        case "fixed":
            return _read_bytes(stream, node["size"])
        case "string":
            try:
                return _read_bytes(stream, _read_long(stream)).decode()
            except UnicodeDecodeError as error:
                raise DecodeError("no UTF-8") from error
        case "enum":
            return node["symbols"][_read_long(stream, 0, len(node["symbols"]))]
        case "record":
            return {f["name"]: _read(f["type"], stream) for f in node["fields"]}
        case "array":
            return _read_items(stream, lambda: _read(node["items"], stream))
        case "map":
            key_schema = {"type": "string"}
            entries = _read_items(
                stream,
                lambda: (_read(key_schema, stream), _read(node["values"], stream)),
            )
            return dict(entries)
