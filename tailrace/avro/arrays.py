"""Arrow array helpers shared by the Avro reader and writer."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def scatter(
    chunks: Sequence[tuple[np.ndarray, pa.Array]], size: int, kind: pa.DataType
) -> pa.Array:
    """Assemble one array from ``(row indices, values)`` chunks. Unassigned rows are null."""
    if not chunks:
        return pa.nulls(size, kind)
    if len(chunks) == 1 and len(chunks[0][0]) == size:
        return chunks[0][1]
    row_indices = np.concatenate([indices for indices, _ in chunks])
    take_indices = np.full(size, -1)
    take_indices[row_indices] = np.arange(len(row_indices))
    values = pa.concat_arrays([values for _, values in chunks])
    return values.take(pa.array(take_indices, mask=take_indices < 0))


def sizes_to_offsets(sizes: np.ndarray) -> pa.Array:
    """Return the Arrow offsets of consecutive runs with the given sizes."""
    return pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32())


def group_by_row_index(
    row_indices: np.ndarray, values: pa.Array, size: int
) -> pa.ListArray:
    """Group values into one list per row, given the row index of each value."""
    sorted_values = values.take(np.argsort(row_indices, kind="stable"))
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(row_indices, minlength=size)), sorted_values
    )


def non_null_indices(values: pa.Array) -> np.ndarray:
    """Return the indices of the non-null values."""
    return np.flatnonzero(values.is_valid().to_numpy(zero_copy_only=False))
