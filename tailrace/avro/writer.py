"""Encode an Arrow array as Avro payloads, column by column."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tailrace.avro.arrays import sizes_to_offsets, scatter, non_null_indices
from tailrace.avro.schema import AvroType

_FIXED_WIDTH_DTYPES = {"boolean": "u1", "float": "<f4", "double": "<f8"}


def write_batch(values: pa.Array, node: AvroType, path: str = "value") -> pa.Array:
    """Encode each value as an Avro payload. Raise ValueError for nulls in non-nullable types."""
    if node.kind == "union":
        return _write_union(values, node, path)
    if values.null_count:
        raise ValueError(f"{path} is null, but its Avro type is not nullable")
    if node.kind == "record":
        return _write_record(values, node, path)
    if node.kind in ("array", "map"):
        return _write_collection(values, node, path)
    if node.kind in ("int", "long"):
        return _write_longs(
            values.cast(pa.int32() if node.kind == "int" else pa.int64()).to_numpy()
        )
    if node.kind == "enum":
        symbol_indices = pc.index_in(values, pa.array(node.attributes["symbols"]))
        return write_batch(symbol_indices, AvroType("int"), f"the symbol of {path}")
    if node.kind in _FIXED_WIDTH_DTYPES:
        numbers = values.to_numpy(zero_copy_only=False).astype(
            _FIXED_WIDTH_DTYPES[node.kind]
        )
        matrix = numbers.view(np.uint8).reshape(len(values), numbers.itemsize)
        return _pack_bytes(matrix, np.ones(matrix.shape, bool))
    size = node.attributes["size"] if node.kind == "fixed" else None
    content = (
        _write_unscaled_decimals(values, size)
        if pa.types.is_decimal(values.type)
        else values
    )
    if size is not None:
        return content.cast(pa.binary(size)).cast(pa.binary())
    return _concat_binary(
        _write_longs(pc.binary_length(content).to_numpy()), content.cast(pa.binary())
    )


def _concat_binary(*parts: pa.Array | bytes) -> pa.Array:
    return pc.binary_join_element_wise(*parts, b"")


def _pack_bytes(matrix: np.ndarray, mask: np.ndarray) -> pa.Array:
    """Pack the bytes selected by ``mask`` into one binary value per matrix row."""
    buffers = [
        None,
        sizes_to_offsets(mask.sum(axis=1)).buffers()[1],
        pa.py_buffer(matrix[mask]),
    ]
    return pa.Array.from_buffers(pa.binary(), len(matrix), buffers)


def _write_longs(numbers: np.ndarray) -> pa.Array:
    """Encode integers as zigzag varints."""
    signed = numbers.astype(np.int64)
    zigzag = ((signed << 1) ^ (signed >> 63)).view(np.uint64)
    max_bits = int(zigzag.max(initial=1)).bit_length()
    shifted = zigzag[:, None] >> np.arange(0, max_bits, 7, dtype=np.uint64)
    mask = shifted > 0
    mask[:, 0] = True
    continuation_bits = (shifted > 0x7F).view(np.uint8) << 7
    return _pack_bytes(shifted.astype(np.uint8) & 0x7F | continuation_bits, mask)


def _write_unscaled_decimals(decimals: pa.Array, size: int | None) -> pa.Array:
    """Encode unscaled values in two's complement, using ``size`` bytes or the minimum if None."""
    little_endian = np.frombuffer(decimals.buffers()[1], np.uint8)[
        16 * decimals.offset :
    ]
    matrix = little_endian[: 16 * len(decimals)].reshape(-1, 16)[:, ::-1]
    mask = np.ones(matrix.shape, bool)
    mask[:, :-1] = matrix[:, :-1] != np.where(matrix[:, 1:] > 0x7F, 0xFF, 0)
    mask[:, -(size or 1) :] = True
    return _pack_bytes(matrix, np.logical_or.accumulate(mask, axis=1))


def _write_union(values: pa.Array, node: AvroType, path: str) -> pa.Array:
    branch_kinds = [branch.kind for branch in node.branches]
    if len(branch_kinds) != 2 or "null" not in branch_kinds:
        raise ValueError(
            f"{path}: only unions of null and one other type can be written"
        )
    null_branch = branch_kinds.index("null")
    non_null = non_null_indices(values)
    branch_indices = np.full(len(values), null_branch)
    branch_indices[non_null] = 1 - null_branch
    if not non_null.size:
        return _write_longs(branch_indices)
    payloads = write_batch(values.drop_null(), node.required, path)
    payloads = scatter([(non_null, payloads)], len(values), pa.binary())
    return _concat_binary(_write_longs(branch_indices), payloads.fill_null(b""))


def _write_record(values: pa.StructArray, node: AvroType, path: str) -> pa.Array:
    """Encode fields in schema order, using defaults for fields missing from the struct."""
    columns = {
        field.name.lower(): column
        for field, column in zip(values.type, values.flatten())
    }
    parts = [pa.repeat(b"", len(values))]
    for field in node.fields:
        column = columns.get(field.name.lower())
        field_path = f"{path}.{field.name}"
        if column is not None:
            parts.append(write_batch(column, field.type, field_path))
            continue
        default = field.attributes.get("default")
        if isinstance(default, str) and field.type.required.kind in ("bytes", "fixed"):
            default = default.encode("latin-1")
        parts.append(write_batch(pa.array([default]), field.type, field_path)[0])
    return _concat_binary(*parts)


def _write_collection(values: pa.Array, node: AvroType, path: str) -> pa.Array:
    """Encode each array or map as a single block followed by a zero-count terminator."""
    offsets = values.offsets.to_numpy()
    sizes = np.diff(offsets)
    items = values.values[offsets[0] : offsets[-1]]
    if node.kind == "map":
        keys, items = items.flatten()
        encoded = _concat_binary(
            write_batch(keys, AvroType("string")), write_batch(items, node.item, path)
        )
    else:
        encoded = write_batch(items, node.item, path)
    block = pc.binary_join(
        pa.ListArray.from_arrays(sizes_to_offsets(sizes), encoded), b""
    )
    return _concat_binary(
        _write_longs(sizes), block, pc.if_else(pa.array(sizes > 0), b"\0", b"")
    )
