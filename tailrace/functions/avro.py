"""Column functions that decode and encode Avro, with a writer schema per row."""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type

from tailrace.avro import arrays, reader, schema, views, writer
from tailrace.avro.arrays import scatter
from tailrace.avro.reader import Batch, read_batch
from tailrace.avro.schema import AvroType, parse_schema, to_spark_type
from tailrace.avro.views import LEAF_TYPE, LeafPredicate, extract_leaves, prune_schema
from tailrace.avro.writer import write_batch
from tailrace.functions.frames import frame_header

# Pickle the UDF modules by value so executors don't need this package installed.
for module in (arrays, reader, schema, views, writer, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(module)


@dataclass(frozen=True)
class Projection:
    """The Spark type to decode records into, and the batch reader that produces it.

    The reader takes the encoded values, writer schema, header length and schema id.
    """

    data_type: DataType
    read: Callable[[pa.Array, AvroType, int, int], Batch]


def struct_projection(fields: StructType | str) -> Projection:
    """Decode into a struct of the given fields, ignoring the rest of the writer schema.

    Column pruning happens here: only these fields are built and returned to Spark.
    """
    struct = (
        StructType.fromDDL(fields)
        if isinstance(fields, str)
        else _strip_metadata(fields)
    )
    arrow_type = to_arrow_type(struct)
    return Projection(
        struct,
        lambda batch, avro_type, header_length, _: read_batch(
            batch, avro_type, arrow_type, header_length
        ),
    )


def per_schema_projection(types_by_id: Mapping[int, StructType]) -> Projection:
    """Decode each record into the struct type mapped to its schema id, in a single pass.

    The result has one ``schema_<id>`` field per schema, holding a single-record array or null.
    Unlike a null struct, a null array allocates no space for its fields, so additional schemas
    add almost no overhead.
    """
    struct = StructType()
    for schema_id, fields in types_by_id.items():
        struct.add(f"schema_{schema_id}", ArrayType(_strip_metadata(fields)))
    list_types = dict(zip(types_by_id, (field.type for field in to_arrow_type(struct))))

    def read(batch, avro_type, header_length, schema_id):
        decoded = read_batch(
            batch, avro_type, list_types[schema_id].value_type, header_length
        )
        columns = {
            other_id: pa.nulls(len(decoded.values), list_type)
            for other_id, list_type in list_types.items()
        }
        offsets = np.arange(len(decoded.values) + 1)
        columns[schema_id] = pa.ListArray.from_arrays(
            offsets, decoded.values, list_types[schema_id]
        )
        return decoded._replace(
            values=pa.StructArray.from_arrays(columns.values(), struct.names)
        )

    return Projection(struct, read)


def leaf_projection(predicate: LeafPredicate) -> Projection:
    """Decode into an array of the leaf values that match ``predicate(field names, Avro type)``.

    Each entry has the value's ``path`` and ``tag``, and either a ``number`` or the ``unscaled``
    bytes and ``scale`` of a decimal.
    """

    def read(batch, avro_type, header_length, _):
        pruned = prune_schema(avro_type, predicate)
        decoded = read_batch(
            batch, avro_type, _lossless_arrow_type(pruned), header_length
        )
        return decoded._replace(
            values=extract_leaves(decoded.values, pruned, predicate)
        )

    return Projection(ArrayType(from_arrow_type(LEAF_TYPE)), read)


def _strip_metadata(struct: StructType) -> StructType:
    """Recursively remove field metadata, which Arrow UDF return types do not support."""

    def clear_metadata(node: dict) -> dict:
        return {**node, "metadata": {}} if "nullable" in node else node

    return StructType.fromJson(json.loads(struct.json(), object_hook=clear_metadata))


def _lossless_arrow_type(avro_type: AvroType) -> pa.DataType:
    return to_arrow_type(to_spark_type(avro_type, exact_decimals=True))


def from_avro(
    value: Column | str,
    schema_id: Column | str,
    schemas: Mapping[int, str],
    projection: Projection,
    header_lengths: Sequence[int],
) -> Column:
    """Decode values with ``schemas[schema_id]`` into ``struct<header_length, record, oversized>``.

    Header lengths are tried in order until the remaining bytes decode to exactly one record.
    The result is null if no length works, or if the id is null or not in ``schemas``.
    """
    result_type = (
        StructType().add("header_length", "integer").add("record", projection.data_type)
    )
    result_type.add("oversized", "boolean")
    arrow_type = to_arrow_type(result_type)
    schema_jsons, schema_cache = dict(schemas), {}

    def decode_avro(values: pa.Array, schema_ids: pa.Array) -> pa.Array:
        ids = schema_ids.fill_null(-1).to_numpy()
        chunks = []
        for writer_id in schema_jsons.keys() & np.unique(ids).tolist():
            if writer_id not in schema_cache:
                schema_cache[writer_id] = parse_schema(
                    schema_jsons[writer_id]
                ).as_record()
            row_indices = np.flatnonzero(ids == writer_id)
            for header_length in header_lengths:
                batch = values.take(row_indices)
                is_valid, records, oversized = projection.read(
                    batch, schema_cache[writer_id], header_length, writer_id
                )
                if is_valid.any():
                    columns = [
                        np.full(len(records), header_length, np.int32),
                        records,
                        oversized,
                    ]
                    decoded = pa.StructArray.from_arrays(columns, result_type.names)
                    chunks.append((row_indices[is_valid], decoded))
                row_indices = row_indices[~is_valid]
                if not row_indices.size:
                    break
        return scatter(chunks, len(values), arrow_type)

    # Mark the UDF nondeterministic so Catalyst doesn't duplicate it in every filter on its result.
    return F.arrow_udf(decode_avro, result_type).asNondeterministic()(value, schema_id)


def to_framed_avro(record: Column | str, schema_id: int, schema_json: str) -> Column:
    """Encode a struct as a frame header and an Avro body. Fields match by name, ignoring case."""
    avro_type = parse_schema(schema_json)

    def encode_avro(records: pa.Array) -> pa.Array:
        return write_batch(records, avro_type)

    return F.concat(
        F.lit(frame_header(schema_id)), F.arrow_udf(encode_avro, "binary")(record)
    )


def describe_envelope(schema_json: Column | str) -> Column:
    """Describe an envelope schema as ``struct<namespace, row_at_top, columns>``.

    ``columns`` lists the lowercase ``name`` and Avro ``type`` of each field in the row record,
    which is named ``Value``. ``row_at_top`` is true if a top-level ``before`` or ``after`` field
    holds that record.
    """

    def describe(schema_text: str) -> tuple:
        envelope = parse_schema(schema_text)
        row_schema = envelope.find_record("Value")
        is_top_level = row_schema is not None and row_schema in map(
            envelope.child_record, ("before", "after")
        )
        columns = [
            (f.name.lower(), f.type.required.kind)
            for f in (row_schema.fields if row_schema else ())
        ]
        return envelope.name.rpartition(".")[0], is_top_level, columns

    result_type = "namespace string, row_at_top boolean, columns array<struct<name string, type string>>"
    return F.udf(describe, result_type, useArrow=False).asNondeterministic()(
        schema_json
    )
