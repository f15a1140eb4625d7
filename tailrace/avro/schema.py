"""Parse Avro schemas, resolve named types and map them to Spark types."""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    StringType,
    StructType,
)

# Spark type for each non-nested Avro type.
_SIMPLE_TYPES = {
    "null": NullType(),
    "boolean": BooleanType(),
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "bytes": BinaryType(),
    "string": StringType(),
    "fixed": BinaryType(),
    "enum": StringType(),
}

# Logical type tags, keyed by connect.name suffix or by logicalType.
_CONNECT_TAGS = {
    "time.Date": "days",
    "time.Timestamp": "millis",
    "time.MicroTimestamp": "micros",
    "VariableScaleDecimal": "variable",
}
_LOGICAL_TAGS = {
    "date": "days",
    "timestamp-millis": "millis",
    "timestamp-micros": "micros",
    "decimal": "decimal",
}

_ITEM_ATTRIBUTE = {"array": "items", "map": "values"}
_STRUCTURAL_KEYS = {"type", "name", "namespace", "fields", "items", "values"}

TAG_METADATA = "logical_type"

# Maximum precision of Spark's DecimalType. Wider decimals are mapped like variable-scale decimals.
MAX_PRECISION = 38


@dataclass(frozen=True)
class AvroField:
    """A field of a record. ``attributes`` holds its default, doc and other properties."""

    name: str
    type: AvroType
    attributes: dict[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class AvroType:
    """A schema node. ``name`` is the full name of a record, enum or fixed type."""

    kind: str
    name: str = ""
    fields: tuple[AvroField, ...] = ()
    branches: tuple[AvroType, ...] = ()
    item: AvroType | None = None
    attributes: dict[str, Any] = field(default_factory=dict)

    @property
    def required(self) -> AvroType:
        """The non-null branch if this is a union with exactly one, otherwise this type."""
        non_null_branches = [
            branch for branch in self.branches if branch.kind != "null"
        ]
        return non_null_branches[0] if len(non_null_branches) == 1 else self

    @property
    def tag(self) -> str | None:
        """The logical type tag: days, millis, micros, decimal, variable (decimal) or None."""
        for suffix, tag in _CONNECT_TAGS.items():
            if self.attributes.get("connect.name", "").endswith(suffix):
                return tag
        return _LOGICAL_TAGS.get(self.attributes.get("logicalType"))

    @property
    def is_variable_decimal(self) -> bool:
        """Whether this is a record with only an integer ``scale`` and a binary ``value``."""
        field_kinds = {
            avro_field.name: avro_field.type.kind for avro_field in self.fields
        }
        return field_kinds == {"scale": "int", "value": "bytes"}

    def as_record(self) -> AvroType:
        """Wrap a non-record schema in a record with the single field ``_``."""
        return (
            self
            if self.kind == "record"
            else AvroType("record", fields=(AvroField("_", self),))
        )

    def child_record(self, name: str) -> AvroType | None:
        """Return the named field's record type, or None if it is missing or not a record."""
        for avro_field in self.fields:
            if avro_field.name == name and avro_field.type.required.kind == "record":
                return avro_field.type.required
        return None

    def find_record(self, short_name: str) -> AvroType | None:
        """Return the first record with the given unqualified name, searching depth-first."""
        if self.kind == "record" and self.name.rpartition(".")[2] == short_name:
            return self
        children = [avro_field.type for avro_field in self.fields] + [
            *self.branches,
            self.item,
        ]
        matches = (child.find_record(short_name) for child in children if child)
        return next(filter(None, matches), None)


def parse_schema(text: str) -> AvroType:
    """Parse a schema from JSON. Recursive types have no Spark equivalent and are rejected."""
    return _parse_node(json.loads(text), "", {})


def _parse_node(
    node: Any, namespace: str, named_types: dict[str, AvroType]
) -> AvroType:
    if isinstance(node, list):
        return AvroType(
            "union",
            branches=tuple(_parse_node(n, namespace, named_types) for n in node),
        )
    if isinstance(node, str):
        node = {"type": node}
    kind = node["type"]
    attributes = {
        key: value for key, value in node.items() if key not in _STRUCTURAL_KEYS
    }
    if kind in _ITEM_ATTRIBUTE:
        item = _parse_node(node[_ITEM_ATTRIBUTE[kind]], namespace, named_types)
        return AvroType(kind, item=item, attributes=attributes)
    if kind in ("record", "enum", "fixed"):
        name = _full_name(node["name"], node.get("namespace", namespace))
        fields = tuple(
            AvroField(
                field_def["name"],
                _parse_node(field_def["type"], name.rpartition(".")[0], named_types),
                {
                    key: value
                    for key, value in field_def.items()
                    if key not in ("name", "type")
                },
            )
            for field_def in node.get("fields", ())
        )
        named_types[name] = AvroType(kind, name, fields, attributes=attributes)
        return named_types[name]
    if kind in _SIMPLE_TYPES:
        return AvroType(kind, attributes=attributes)
    resolved_type = named_types.get(_full_name(kind, namespace)) or named_types.get(
        kind
    )
    if resolved_type is None:
        raise ValueError(f"Avro type {kind} is undefined or recursive")
    return resolved_type


def _full_name(name: str, namespace: str | None) -> str:
    return f"{namespace}.{name}" if namespace and "." not in name else name


def schema_to_json(schema: AvroType) -> str:
    """Serialize a schema to JSON, defining each named type where it is first used."""
    return json.dumps(_serialize_node(schema, set()), separators=(",", ":"))


def _serialize_node(node: AvroType, defined_names: set[str]) -> Any:
    if node.kind == "union":
        return [_serialize_node(branch, defined_names) for branch in node.branches]
    if node.name in defined_names:
        return node.name
    serialized: dict[str, Any] = {"type": node.kind}
    if node.name:
        defined_names.add(node.name)
        namespace, _, short_name = node.name.rpartition(".")
        serialized.update(name=short_name, namespace=namespace)
    if node.kind == "record":
        serialized["fields"] = [
            {
                "name": f.name,
                "type": _serialize_node(f.type, defined_names),
                **f.attributes,
            }
            for f in node.fields
        ]
    if node.item:
        serialized[_ITEM_ATTRIBUTE[node.kind]] = _serialize_node(
            node.item, defined_names
        )
    serialized.update(node.attributes)
    return serialized if len(serialized) > 1 else node.kind


def to_spark_type(schema: AvroType, exact_decimals: bool = False) -> DataType:
    """Map a schema to a Spark type. Temporal types stay numeric and are tagged in field metadata.

    With ``exact_decimals``, fixed-scale decimals become arbitrary-precision (scale, value) structs.
    """
    node = schema.required
    if node.kind == "union":
        raise ValueError("only unions of null and one other type map to a Spark type")
    if node.kind == "record":
        struct = StructType()
        for avro_field in node.fields:
            tag = avro_field.type.required.tag
            metadata = {TAG_METADATA: tag} if tag else {}
            if avro_field.attributes.get("doc"):
                metadata["comment"] = avro_field.attributes["doc"]
            struct.add(
                avro_field.name,
                to_spark_type(avro_field.type, exact_decimals),
                True,
                metadata,
            )
        return struct
    if node.kind == "array":
        return ArrayType(to_spark_type(node.item, exact_decimals))
    if node.kind == "map":
        return MapType(StringType(), to_spark_type(node.item, exact_decimals))
    if node.tag == "decimal" and (
        exact_decimals or node.attributes["precision"] > MAX_PRECISION
    ):
        return StructType().add("scale", "integer").add("value", "binary")
    if node.tag == "decimal":
        return DecimalType(
            node.attributes["precision"], node.attributes.get("scale", 0)
        )
    return _SIMPLE_TYPES[node.kind]
