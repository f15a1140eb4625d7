"""Run NumPy code over text columns in chunks of bounded size."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

from tailrace.llm.ragged import chunk_slices

# Intermediate arrays are many times larger than the input text and should fit in the CPU cache.
CHUNK_BYTES = 1 << 19
# Overhead added to each row's size, so that chunks of short rows are also bounded.
ROW_BYTES = 64
ELEMENTS_PER_BLOCK = 1 << 13


@dataclass(frozen=True)
class TextBatch:
    """Texts in a contiguous byte buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBatch:
        """Create a view of a string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)


def sliding_byte_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a sliding-window view with a ``dtype`` value at each byte offset where one fits."""
    count = max(len(data) - np.dtype(dtype).itemsize + 1, 0)
    return np.ndarray((count,), dtype, data, strides=(1,))


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``chunk_bytes`` bytes. Individual texts are never split."""
    return chunk_slices(
        pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES, chunk_bytes
    )


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def valid_utf8_text(name: str = "text") -> Column:
    """Like ``text_or_empty``, but replace invalid UTF-8 with U+FFFD so it is safe to decode."""
    return F.make_valid_utf8(text_or_empty(name)).alias(name)


def map_text_batches(
    func: Callable[[pa.Array], Sequence],
    fields: str,
    text: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to each chunk of texts and return its columns as a struct of ``fields``."""
    struct = StructType.fromDDL(fields)
    arrow_type = to_arrow_type(struct)

    def process_chunks(texts: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for chunk in iter_text_chunks(texts, chunk_bytes):
            columns = zip(func(texts[chunk]), arrow_type, strict=True)
            arrays = [pa.array(column, field.type) for column, field in columns]
            results.append(pa.StructArray.from_arrays(arrays, fields=list(arrow_type)))
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic so Catalyst doesn't duplicate it in every filter on its result.
    return F.arrow_udf(process_chunks, struct).asNondeterministic()(text)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Append a struct's fields as columns, replacing existing columns with the same names."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    return (
        df.drop(*df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def sum_partition_arrays(
    df: DataFrame,
    partial_sum: Callable[[Iterable[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Return the element-wise sum of the length-``size`` arrays computed for each partition.

    The arrays are summed block by block on the executors, so the driver collects only the total.
    """

    def to_record_batch(offset: int, values: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"block": [offset], "numbers": [values.tobytes()]})

    def compute_partial_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        values = partial_sum(batches).astype(np.float64).ravel()
        for offset in range(0, size if values.any() else 0, ELEMENTS_PER_BLOCK):
            yield to_record_batch(offset, values[offset : offset + ELEMENTS_PER_BLOCK])

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            total += sum(
                np.frombuffer(values.as_buffer()) for values in batch["numbers"]
            )
        yield to_record_batch(batch["block"][0].as_py(), total)

    schema = "block bigint, numbers binary"
    grouped_blocks = df.mapInArrow(compute_partial_blocks, schema).groupBy("block")
    total = np.zeros(size)
    for offset, values in grouped_blocks.applyInArrow(sum_blocks, schema).collect():
        total[offset : offset + ELEMENTS_PER_BLOCK] = np.frombuffer(values)
    return total
