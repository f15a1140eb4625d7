"""Extract selected values from decoded records into a schema-independent type.

This lets a single scan of a log inspect messages with any number of schemas without growing
the query plan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tailrace.avro.arrays import group_by_row_index, non_null_indices
from tailrace.avro.schema import AvroType

LEAF_TYPE = pa.struct(
    [
        ("path", pa.string()),
        ("tag", pa.string()),
        ("number", pa.int64()),
        ("unscaled", pa.binary()),
        ("scale", pa.int32()),
    ]
)

LeafPredicate = Callable[[tuple[str, ...], AvroType], bool]


def _concat(*parts: pa.Array | str) -> pa.Array:
    return pc.binary_join_element_wise(*parts, "")


def prune_schema(
    schema: AvroType, predicate: LeafPredicate, names: tuple[str, ...] = ()
) -> AvroType | None:
    """Prune a schema to the nodes matching ``predicate`` and their enclosing records and arrays."""
    node = schema.required
    if node.kind == "array":
        item = prune_schema(node.item, predicate, (*names, "*"))
        return item and replace(node, item=item)
    if node.kind != "record" or node.is_variable_decimal:
        return node if predicate(names, node) else None
    pruned = [
        (field, prune_schema(field.type, predicate, (*names, field.name)))
        for field in node.fields
    ]
    fields = tuple(
        replace(field, type=field_type) for field, field_type in pruned if field_type
    )
    return (
        replace(node, fields=fields)
        if fields or not names or predicate(names, node)
        else None
    )


def extract_leaves(
    records: pa.Array, pruned_schema: AvroType, predicate: LeafPredicate
) -> pa.Array:
    """List each record's non-null values matching ``predicate``, with dotted paths and tags."""
    row_indices = [np.arange(0)]
    leaves = [pa.array([], LEAF_TYPE)]
    root_args = (np.arange(len(records)), pa.repeat("", len(records)))
    for rows, paths, values, node in _walk_leaves(
        *root_args, records, pruned_schema, predicate, ()
    ):
        columns = {field.name: pa.nulls(len(rows), field.type) for field in LEAF_TYPE}
        columns["path"] = pc.utf8_slice_codeunits(paths, 1)
        columns["tag"] = pa.repeat(pa.scalar(node.tag, pa.string()), len(rows))
        if node.kind in ("int", "long"):
            columns["number"] = values.cast(pa.int64())
        elif node.is_variable_decimal or node.tag == "decimal":
            columns["unscaled"], columns["scale"] = values.field("value"), values.field(
                "scale"
            )
        row_indices.append(rows)
        leaves.append(
            pa.StructArray.from_arrays(list(columns.values()), fields=list(LEAF_TYPE))
        )
    return group_by_row_index(
        np.concatenate(row_indices), pa.concat_arrays(leaves), len(records)
    )


def _walk_leaves(rows, paths, values, node, predicate, names) -> Iterator[tuple]:
    non_null = non_null_indices(values)
    if not non_null.size:
        return
    if values.null_count:
        rows = rows[non_null]
        paths = paths.take(non_null)
        values = values.take(non_null)
    if predicate(names, node):
        yield rows, paths, values, node
    if node.kind == "array":
        sizes = values.value_lengths().to_numpy()
        items = values.flatten()
        parents = np.repeat(np.arange(len(values)), sizes)
        item_indices = np.arange(len(items)) - (np.cumsum(sizes) - sizes)[parents]
        item_paths = _concat(
            paths.take(parents), ".", pa.array(item_indices).cast(pa.string())
        )
        yield from _walk_leaves(
            rows[parents], item_paths, items, node.item, predicate, (*names, "*")
        )
    elif node.kind == "record" and not node.is_variable_decimal:
        for field, column in zip(node.fields, values.flatten()):
            field_paths = _concat(paths, f".{field.name}")
            yield from _walk_leaves(
                rows, field_paths, column, field.type, predicate, (*names, field.name)
            )
