"""Test the batch codec against known bytes, a reference codec and Spark's bundled Java library."""

import json
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql.pandas.types import to_arrow_type
from tailrace.avro.schema import parse_schema, to_spark_type
from tailrace.avro.views import extract_leaves, prune_schema
from tailrace.avro.writer import write_batch
from tailrace.functions.avro import from_avro, struct_projection
from tests.support import plain_avro


def record(name, **fields):
    avro_fields = [
        {"name": field_name, "type": field_type}
        for field_name, field_type in fields.items()
    ]
    return {"type": "record", "name": name, "fields": avro_fields}


def decimal_type(precision, scale, **overrides):
    return {
        "type": "bytes",
        "logicalType": "decimal",
        "precision": precision,
        "scale": scale,
    } | overrides


PAIR_SCHEMA = json.dumps(record("Pair", a="long", b=["null", "string"]))

ALL_TYPES_SCHEMA = json.dumps(
    record(
        "test.Everything",
        flag="boolean",
        small="int",
        large=["long", "null"],
        single="float",
        wide=["null", "double"],
        text="string",
        raw=["null", "bytes"],
        pair={"type": "fixed", "name": "Two", "size": 2},
        colour={"type": "enum", "name": "Colour", "symbols": ["RED", "GREEN"]},
        amount=["null", record("other.Amount", scale="int", value="bytes")],
        grid=[
            "null",
            {
                "type": "array",
                "items": {"type": "array", "items": ["null", "other.Amount"]},
            },
        ],
        labels=["null", {"type": "map", "values": ["null", "string"]}],
    )
)

AMOUNTS = st.none() | st.fixed_dictionaries(
    {"scale": st.integers(-3, 45), "value": st.binary(max_size=20)}
)
RECORDS = st.lists(
    st.fixed_dictionaries(
        {
            "flag": st.booleans(),
            "small": st.integers(-(2**31), 2**31 - 1),
            "large": st.none() | st.integers(-(2**63), 2**63 - 1),
            "single": st.floats(width=32, allow_nan=False),
            "wide": st.none() | st.floats(allow_nan=False),
            "text": st.text(),
            "raw": st.none() | st.binary(max_size=200),
            "pair": st.binary(min_size=2, max_size=2),
            "colour": st.sampled_from(["RED", "GREEN"]),
            "amount": AMOUNTS,
            "grid": st.none() | st.lists(st.lists(AMOUNTS, max_size=3), max_size=3),
            "labels": st.none()
            | st.dictionaries(st.text(), st.none() | st.text(), max_size=3),
        }
    ),
    min_size=1,
    max_size=8,
)

property_test = settings(deadline=None, database=None, derandomize=True)


def encode_records(records):
    return [
        plain_avro.encode(plain_avro.load(ALL_TYPES_SCHEMA), datum) for datum in records
    ]


def test_leaf_paths_include_array_indices():
    def is_variable_decimal(_, node):
        return node.is_variable_decimal

    pruned = prune_schema(parse_schema(ALL_TYPES_SCHEMA), is_variable_decimal)
    amount = {"scale": 0, "value": b"\1"}
    records = [
        {"amount": amount, "grid": [[], [None, amount]]},
        {},
        {"grid": [[amount]]},
    ]
    extracted = extract_leaves(
        pa.array(records, to_arrow_type(to_spark_type(pruned))),
        pruned,
        is_variable_decimal,
    )
    paths = [[leaf["path"] for leaf in leaves] for leaves in extracted.to_pylist()]
    assert paths == [["amount", "grid.1.1"], [], ["grid.0.0"]]


def test_write_batch_rejects_null_in_required_field():
    with pytest.raises(ValueError, match=r"value\.a is null"):
        write_batch(pa.array([{"a": 1}, {"a": None}]), parse_schema(PAIR_SCHEMA))


def test_parse_schema_rejects_recursive_schemas():
    with pytest.raises(ValueError, match="recursive"):
        parse_schema(json.dumps(record("Node", next=["null", "Node"])))


def test_from_avro_wraps_non_record_value_in_struct(spark):
    df = spark.sql("SELECT X'00000000070278' AS value, 7L AS id")
    decoded = df.select(
        from_avro("value", "id", {7: '"string"'}, struct_projection("_ string"), (0, 5))
    ).first()[0]
    assert tuple(decoded) == (5, ("x",), False)
