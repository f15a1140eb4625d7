"""Schema evolution rules for tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StructField,
    StructType,
)

from tailrace.functions.text import quote_identifier

_TYPE_PROMOTIONS = {
    frozenset({IntegerType(), LongType()}): LongType(),
    frozenset({FloatType(), DoubleType()}): DoubleType(),
}


class SchemaConflict(ValueError):
    """Raised when rows cannot be stored in a table without data loss or ambiguity."""


def as_struct(schema: StructType | str) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def lower_case_names(names: Iterable[str]) -> list[str]:
    """Lower-case column names, raising ``SchemaConflict`` if the result has duplicates."""
    lowered = [name.lower() for name in names]
    collisions = sorted(name for name, count in Counter(lowered).items() if count > 1)
    if collisions:
        raise SchemaConflict(
            f"columns collide once lower-cased: {', '.join(collisions)}"
        )
    return lowered


def merge_schemas(schemas: Iterable[StructType]) -> StructType:
    """Merge the schemas into one that is compatible with all of them.

    Names match case-insensitively and keep their first casing, new columns are appended, and every
    column is nullable. int widens to long and float to double; any other type change raises
    ``SchemaConflict``.
    """
    return reduce(
        lambda merged, schema: _merge_types(merged, schema, ""), schemas, StructType()
    )


def _merge_types(old: DataType, new: DataType, path: str) -> DataType:
    if isinstance(old, StructType) and isinstance(new, StructType):
        fields = {field.name.lower(): field for field in old}
        for name, field in zip(lower_case_names(new.names), new):
            base_field = fields.get(name, field)
            merged_type = _merge_types(
                base_field.dataType, field.dataType, f"{path}.{name}"
            )
            fields[name] = StructField(
                base_field.name, merged_type, True, base_field.metadata
            )
        return StructType(list(fields.values()))
    if isinstance(old, ArrayType) and isinstance(new, ArrayType):
        return ArrayType(_merge_types(old.elementType, new.elementType, path))
    if (
        isinstance(old, MapType)
        and isinstance(new, MapType)
        and old.keyType == new.keyType
    ):
        return MapType(old.keyType, _merge_types(old.valueType, new.valueType, path))
    if old == new:
        return old
    if frozenset({old, new}) in _TYPE_PROMOTIONS:
        return _TYPE_PROMOTIONS[frozenset({old, new})]
    change = f"from {old.simpleString()} to {new.simpleString()}"
    raise SchemaConflict(f"column {path[1:]} cannot change {change}")


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Align a DataFrame to a schema by name, widening types and adding missing columns as null."""
    schema = as_struct(schema)
    existing_names = {name.lower() for name in df.columns}
    missing_fields = [
        field for field in schema if field.name.lower() not in existing_names
    ]
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in missing_fields
    ]
    return df.select(*map(quote_identifier, df.columns), *null_columns).to(schema)
